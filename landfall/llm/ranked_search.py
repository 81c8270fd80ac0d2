"""Ranked lexical search: the best documents for each of many queries.

A term is a longest run of letters and digits, where every character outside
ASCII counts as a letter; only A to Z are lower-cased.  A document scores, for
each distinct term of the query that it holds, the term's weight times its
impact.  The weight falls with the number of documents that hold the term.
The impact grows with the term's count and falls with the document's length.
Both are whole numbers, so scores are exact and ties are real.

Queries are known before the documents are read.  Their terms form a compact
vocabulary, and a task keeps of a document only its counts of those terms.
Scoring is then dense matrix multiplication: a tile of documents by the terms
of a tile of queries, holding impacts, times those terms by the queries,
holding weights.  Tiles are cut so that no sum reaches 2^53, up to which
float64 holds every whole number.  Each task returns its best documents per
query.

The queries pass through Spark's driver as numbers of terms, in blocks of
bounded size.  Each block reads the documents once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.words import Words, chunks
from landfall.streaming.state import checkpoint_state

#: Distinct terms of the queries of one block, summed over its queries.
BLOCK_TERMS = 1 << 18
TILE_ITEMS = 64
TILE_TERMS = 1 << 12
TILE_DOCUMENTS = 1 << 10
#: Longer texts are cut between terms into pieces of about this size.
PIECE_BYTES = 1 << 19
EXACT = 1 << 53
#: Parts of the impact of a term, as whole numbers: scale, weight of the count and of the length.
IMPACT_SCALE, COUNT_WEIGHT, LENGTH_WEIGHT = 1_000_000_000, 1000, 8
#: How much of the length counts as fixed, in percent.
FIXED_PERCENT = 10
LAST = np.iinfo(np.int64).max

_LETTERS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_SPACED = bytes(b if b >= 128 or b in _LETTERS else 32 for b in range(256))


def pieces(texts: Sequence[bytes | None], size: int = PIECE_BYTES) -> Iterator[tuple[int, bytes]]:
    """Texts with a space for every character outside terms, cut between terms; each with the number of its text."""
    for i, text in enumerate(texts):
        spaced = (text or b"").translate(_SPACED)
        start = 0
        while len(spaced) - start > size:
            cut = spaced.find(b" ", start + size)
            if cut < 0:
                break
            yield i, spaced[start:cut]
            start = cut
        yield i, spaced[start:]


def terms_of(texts: Sequence[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The 64-bit hash of every term and the number of the text that it is in, a few texts at a time."""
    owners, parts = zip(*pieces(texts)) if len(texts) else ((), ())
    for start, end in chunks(parts, PIECE_BYTES):
        words = Words(parts[start:end], lower=True)
        yield words.hashes(), np.array(owners[start:end])[words.owner]


def _lists(owner: np.ndarray, n: int, *columns: np.ndarray) -> list[pa.Array]:
    """Columns sorted by ``owner`` as one list for each of ``n`` rows."""
    edges = pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32())
    return [pa.ListArray.from_arrays(edges, pa.array(c)) for c in columns]


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each query."""
    for b in batches:
        found = [np.unique(np.stack([owner, h.view(np.int64)], 1), axis=0) for h, owner in terms_of(b[1].cast(pa.binary()).to_pylist())]
        owner, h = np.unique(np.concatenate(found), axis=0).T if found else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([b[0], *_lists(owner, len(b), h)], ["item", "terms"])


def _count_terms(vocabulary: np.ndarray):
    """A function that counts, in batches of documents, all terms and each term of the sorted ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length = np.zeros(len(b), np.int64)
            keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for h, owner in terms_of(b[1].cast(pa.binary()).to_pylist()):
                length += np.bincount(owner, minlength=len(b))
                at = np.minimum(np.searchsorted(vocabulary, h), len(vocabulary) - 1)
                known = vocabulary[at] == h
                key, n = np.unique(owner[known] * len(vocabulary) + at[known], return_counts=True)
                keys.append(key)
                counts.append(n)
            # Pieces of one text may share terms.
            key, which = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(which, np.concatenate(counts), len(key)).astype(np.int64)
            owner, term = np.divmod(key, len(vocabulary))
            yield pa.RecordBatch.from_arrays([b[0], pa.array(length), *_lists(owner, len(b), term.astype(np.int32), total)], ["id", "length", "terms", "counts"])

    return count


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """Impact of a term by its count in a document and the document's length, beside the mean length."""
    relative = FIXED_PERCENT + (100 - FIXED_PERCENT) * lengths * documents // terms
    return IMPACT_SCALE * counts // (COUNT_WEIGHT * counts + LENGTH_WEIGHT * relative)


class Tile:
    """Some queries with the terms they use: ``column`` places a term of the vocabulary, ``weights`` is terms by queries."""

    def __init__(self, items: Sequence[np.ndarray], weights: np.ndarray):
        terms = np.unique(np.concatenate(items))
        self.column = np.full(len(weights), -1, np.int32)
        self.column[terms] = np.arange(len(terms))
        self.weights = np.zeros((len(terms), len(items)))
        for i, own in enumerate(items):
            self.weights[self.column[own], i] = weights[own]
        # A sum over this many terms stays below 2^53.
        most = int(self.weights.max(initial=1)) * (IMPACT_SCALE // COUNT_WEIGHT)
        self.step = max(1, min(TILE_TERMS, (EXACT - 1) // max(most, 1)))

    def scores(self, row: np.ndarray, term: np.ndarray, impact: np.ndarray, n: int) -> np.ndarray:
        """Scores of ``n`` documents (rows) for the queries of this tile (columns)."""
        column = self.column[term]
        total = np.zeros((n, self.weights.shape[1]), np.int64)
        for start in range(0, len(self.weights), self.step):
            part = self.weights[start : start + self.step]
            here = (column >= start) & (column < start + len(part))
            dense = np.zeros((n, len(part)))
            dense[row[here], column[here] - start] = impact[here]
            total += (dense @ part).astype(np.int64)
        return total


def keep_best(found: np.ndarray, keep: int) -> np.ndarray:
    """The best ``keep`` rows of every query among columns item, score, id: high scores, then small ids."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    first = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - first < keep]


def _score_documents(items: Sequence[np.ndarray], weights: np.ndarray, documents: int, terms: int, keep: int):
    """A function that returns the best documents of its batches for every query."""

    def counts_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        for start in range(0, len(batch), TILE_DOCUMENTS):
            b = batch.slice(start, TILE_DOCUMENTS)
            row = np.repeat(np.arange(len(b)), b["terms"].value_lengths().to_numpy())
            impact = impacts(b["counts"].flatten().to_numpy(), b["length"].to_numpy()[row], documents, terms)
            yield b["id"].fill_null(LAST).to_numpy(), row, b["terms"].flatten().to_numpy(), impact

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((0, 3), np.int64)
        for batch in batches:
            held = list(counts_of(batch))
            for first in range(0, len(items), TILE_ITEMS):
                tile = Tile(items[first : first + TILE_ITEMS], weights)
                found = [best]
                for ids, row, term, impact in held:
                    scores = tile.scores(row, term, impact, len(ids))
                    # All documents that tie with the last of a tile's best stay, as ids decide later.
                    least = np.partition(scores, -min(keep, len(ids)), axis=0)[-min(keep, len(ids))]
                    r, item = np.nonzero((scores >= least) & (scores > 0))
                    found.append(np.stack([item + first, scores[r, item], ids[r]], 1))
                best = keep_best(np.concatenate(found), keep)
        ids = pa.array(best[:, 2], mask=best[:, 2] == LAST)
        yield pa.RecordBatch.from_arrays([pa.array(best[:, 0].astype(np.int32)), pa.array(best[:, 1]), ids], ["item", "score", "id"])

    return score


def search(
    documents: DataFrame, items: DataFrame, best: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents with a score above 0 for every query of ``items``.

    Equal scores go by smaller document id; a document without an id comes
    last among equals.  ``rank`` counts from 1.  A NULL or empty text has no
    terms: such a query finds nothing, such a document is never found and
    counts in no statistic.  Rows of ``items`` that share an id, NULL
    included, form one query of all their terms; rows of ``documents`` that
    repeat one each count.  Empty tables give no rows.  Terms are told apart
    by a hash of 64 bits.  Other columns are ignored.
    """
    spark = documents.sparkSession
    kind = items.schema[item_id].dataType.simpleString()
    per_row = items.select(F.col(item_id).alias("item"), F.col(text).cast("string").alias("text")).mapInArrow(_item_terms, f"item {kind}, terms array<bigint>")
    queries = checkpoint_state(spark, per_row.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")))
    blocks = -(-(queries.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    docs = documents.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    found = None
    for block in range(blocks):
        own = queries.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).filter(F.size("terms") > 0).collect()
        if own:
            part = _search_block(docs, [r["item"] for r in own], [np.array(r["terms"], np.int64).view(np.uint64) for r in own], kind, best)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], f"{item_id} {kind}, rank int, {doc_id} bigint, score bigint")
    return found.select(F.col("name").alias(item_id), "rank", F.col("id").alias(doc_id), "score")


def _search_block(docs: DataFrame, names: Sequence, hashes: Sequence[np.ndarray], kind: str, best: int) -> DataFrame:
    """The best documents for some queries, given as their ids and the hashes of their terms."""
    spark = docs.sparkSession
    vocabulary = np.unique(np.concatenate(hashes))
    counted = checkpoint_state(spark, docs.mapInArrow(_count_terms(vocabulary), "id bigint, length bigint, terms array<int>, counts array<bigint>"))
    n, terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(n, holding)

    items = [np.searchsorted(vocabulary, h) for h in hashes]
    scored = counted.mapInArrow(_score_documents(items, weights, n, max(terms, 1), best), "item int, score bigint, id bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    named = spark.createDataFrame(list(enumerate(names)), f"item int, name {kind}")
    return ranked.join(named, "item")
