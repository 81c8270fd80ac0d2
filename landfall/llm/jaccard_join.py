"""Exact Jaccard join of documents on five-word shingles, by metric regions.

The Jaccard distance is a metric, but unrelated texts all lie at distance 1
from each other and from any pivot, so pivots alone can't tell them apart.
The join therefore begins with cells: two linked sets must share one of the
first few shingles of each, in any common order.  Each cell names a pivot,
and a document joins the regions of the pivots with which it shares most cells.
Documents within the radius of a pivot are connected through it, however
many there are, without pairing them.  This repeats with new pivots for
cells that still hold more than one component, until a bounded number of
pairs per document is left across components, or a turn fails to halve them.
What can then still link are documents on the boundary between components of
a cell; the triangle inequality on their distances to a common pivot, and
bounds on set sizes and on counts per hash bucket, leave few of those pairs
to compare in full.

No link is lost: every linked pair shares a cell, and a cell is done only
when all its documents are connected or all pairs across are excluded or
compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.bloom import contains, probes, seen
from landfall.llm.words import SHINGLE_BITS, chunks, mix, shingle_sets
from landfall.streaming.state import checkpoint_state

PERCENT = 80
#: Another turn is worth its reading of texts only while an open document has more pairs across components than this.
PAIRS_PER_DOCUMENT = 500
#: Pivots that a document is compared with in each round.
PIVOTS = 8
BINS = 64
#: Shingles known to be frequent, at most. They come last in the common order; any list gives the same links.
FREQUENT = 200_000
#: Bytes of text whose shingles a task holds at once.
SET_BYTES = 1 << 18


def _sets(batch: pa.RecordBatch, column: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, shingle hashes and edges for each run of texts of a batch."""
    texts = [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]
    for first, last in chunks(texts, SET_BYTES):
        yield first, *shingle_sets(texts[first:last])


def frequent_shingles(docs: DataFrame, one_in: int = 8, least: int = 4) -> np.ndarray:
    """Shingles that at least ``least`` of one in ``one_in`` documents hold, sorted."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values, _ in _sets(batch, 0):
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64))], ["shingle"])

    sample = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(one_in)) == 0).select("text")
    counts = sample.mapInArrow(each, "shingle long").groupBy("shingle").count().filter(F.col("count") >= least)
    rows = counts.orderBy(F.col("count").desc(), "shingle").limit(FREQUENT).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def cells_of(values: np.ndarray, edges: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of each set of which linked sets share one, the set each belongs to, and its rank there.

    The numbers of the cells grow in the common order of shingles.
    """
    sizes = np.diff(edges)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.searchsorted(frequent, values)
    common = np.zeros(len(values), bool)
    inside = at < len(frequent)
    common[inside] = frequent[at[inside]] == values[inside]
    # Ranks with the common shingles last: those before, without and with the common ones.
    plain = np.append(0, np.cumsum(~common))
    begin, end = edges[:-1], edges[1:]
    before = plain[:-1] - np.repeat(plain[begin], sizes)
    place = np.arange(len(values)) - np.repeat(begin, sizes)
    rank = np.where(common, np.repeat(plain[end] - plain[begin], sizes) + place - before, before)
    # An overlap of at least PERCENT of a set can miss this many of its shingles and no more.
    first = rank < (sizes - (PERCENT * sizes + 99) // 100 + 1)[owner]
    return values[first] | common[first].astype(np.uint64) << np.uint64(SHINGLE_BITS), owner[first], rank[first]


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A number for each set of shingles, equal for equal sets."""
    return np.array([xxhash.xxh3_64_intdigest(x.tobytes()) for x in sets], np.uint64).view(np.int64)


def count_bins(values: np.ndarray) -> bytes:
    """Number of shingles per bucket of their hash, 255 at most."""
    counts = np.bincount((values >> np.uint64(SHINGLE_BITS - 6)).astype(np.int64), minlength=BINS)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def pack_set(values: np.ndarray) -> bytes:
    """Sorted shingle hashes in six bytes each."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack_set(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 6, 8), np.uint8)
    whole[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return whole.view("<u8").ravel()


def connect(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), the least node reachable.

    Labels spread along links and then jump to their own label's label, so
    long chains take few rounds.  They begin at ``known``, the components of
    a part of the links, where it is given.
    """
    spark = links.sparkSession
    both = checkpoint_state(spark, links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component"))
    if known is not None:
        labels = labels.join(known.withColumnRenamed("component", "known"), "node", "left").select("node", F.least("component", "known").alias("component"))
    labels = checkpoint_state(spark, labels)
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        spread = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("mid"))
        jump = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        moved = checkpoint_state(spark, spread.join(jump, "mid").select("node", "old", F.least("mid", "far").alias("component")))
        labels = moved.select("node", "component")
        if moved.filter("old <> component").isEmpty():
            return labels


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a, b``) with the size of their intersection and union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = unpack_set(x), unpack_set(y)
                same = len(np.intersect1d(x, y, assume_unique=True))
                both.append((same, len(x) + len(y) - same))
            same, union = np.array(both, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(same), pa.array(union)], ["a", "b", "same", "union"])

    first = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")), "a")
    second = first.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    return second.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long, same long, union long")


def _near(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``pairs`` without those whose counts per bucket already differ too much.

    Counts per bucket, cut at 255, differ by at most the number of shingles
    that only one set has, and linked sets have at most a ninth of their
    sizes' sum of those.
    """

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int64) for i in (2, 3))
            sizes = np.asarray(batch.column(4))
            keep = pa.array((100 + PERCENT) * np.abs(x - y).sum(axis=1) <= (100 - PERCENT) * sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    first = pairs.join(sketches.select(F.col("set_id").alias("a"), F.col("bins").alias("of_a"), F.col("size").alias("size_a")), "a")
    second = first.join(sketches.select(F.col("set_id").alias("b"), F.col("bins").alias("of_b"), F.col("size").alias("size_b")), "b")
    return second.select("a", "b", "of_a", "of_b", F.col("size_a") + F.col("size_b")).mapInArrow(near, "a long, b long")


def shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id, shingles`` of the documents whose ids are in ``wanted``.

    A Bloom filter of the ids picks the texts, so they are not shuffled.  It
    may let a few more through.
    """

    def id_keys(ids: pa.Array) -> np.ndarray:
        return mix(np.asarray(ids.cast(pa.int64()).fill_null(-1)).astype(np.int64).view(np.uint64))

    def all_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield id_keys(batch.column(0))

    picked = docs.sparkSession.sparkContext.broadcast(seen(wanted, all_ids, 8, times=1))

    def keep_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = contains(picked.value, probes(id_keys(batch.column(0)), len(picked.value)))
            for _, values, edges in _sets(batch.filter(pa.array(hit))):
                own = [values[a:b] for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(own)), pa.array([pack_set(x) for x in own], pa.binary())], ["set_id", "shingles"])

    # Equal sets have equal rows, so any of them will do.
    return docs.mapInArrow(keep_sets, "set_id long, shingles binary").dropDuplicates(["set_id"])


def join_similar(docs: DataFrame, filter_mb: int = 32) -> DataFrame:
    """Connected groups of documents whose shingle sets overlap by 80 percent or more.

    Returns ``doc_id, n_shingles, component_id`` for every row of ``docs``.
    Words are split at white space and lower-cased in A to Z.  A text of one
    to four words has its word sequence as its only shingle.  Texts without
    words have none and stay alone.  ``component_id`` is the least ``doc_id``
    of the component.  Other columns are not read.  ``filter_mb`` is the size
    of the Bloom filters that hold back cells of a single document.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs))

    def cells(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, values, edges in _sets(batch):
            yield cells_of(values, edges, frequent.value)[0]

    shared = spark.sparkContext.broadcast(seen(docs, cells, filter_mb))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, edges in _sets(batch):
                cell, owner, rank = cells_of(values, edges, frequent.value)
                hit = contains(shared.value, probes(cell, filter_mb << 20))
                cell, owner, rank = cell[hit].view(np.int64), owner[hit], rank[hit]
                n = len(edges) - 1
                own = [values[a:b] for a, b in zip(edges, edges[1:])]
                offsets = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(np.diff(edges).astype(np.int64)), pa.array(set_ids(own)), pa.array([count_bins(x) for x in own], pa.binary()), *[pa.ListArray.from_arrays(pa.array(offsets), pa.array(x)) for x in (cell, rank)]],
                    ["doc_id", "n_shingles", "set_id", "bins", "cells", "ranks"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = checkpoint_state(spark, docs.mapInArrow(describe, f"doc_id {id_type}, n_shingles long, set_id long, bins binary, cells array<long>, ranks array<long>"))
    # The rows are stored, so nothing reads these again.
    shared.destroy()
    frequent.destroy()
    # Equal sets are one node from here on.
    nodes = rows.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first(F.arrays_zip("cells", "ranks")).alias("cells"))
    held = nodes.select("set_id", "size", F.explode("cells").alias("c")).select("set_id", "size", F.col("c.cells").alias("cell"), F.col("c.ranks").alias("rank"))
    # Copies share many cells; of those with the same members the first stays, with their number.
    members = held.groupBy("cell").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.bit_xor(F.xxhash64("set_id")).alias("members"), F.count(F.lit(1)).alias("n"))
    real = members.filter("low < high").groupBy("members", "n", "low").agg(F.min("cell").alias("cell"), F.count(F.lit(1)).alias("weight"))
    held = checkpoint_state(spark, held.join(real.select("cell", "weight"), "cell"))

    sketches = checkpoint_state(spark, rows.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bins").alias("bins")))

    def measure(pairs: DataFrame) -> DataFrame:
        """Compare the pairs whose sketches are near, with shingles from the texts of just those."""
        near = checkpoint_state(spark, _near(pairs, sketches))
        ids = near.select(F.col("a").alias("set_id")).union(near.select("b"))
        return checkpoint_state(spark, _compare(near, shingles_of(docs, sketches.join(ids, "set_id", "left_semi").select("doc_id"))))

    compared = components = before = None
    open_cells = held.withColumn("component", F.col("set_id"))
    for turn in itertools.count():
        # The pivot of a cell is the document with the fewest shingles before it. Those are rare ones, which in a
        # copy come from its own edits, so the pivot is the least edited copy and lies nearest to the others.
        draw = F.struct("rank", F.xxhash64(F.lit(turn), "set_id").alias("draw"), F.col("set_id").alias("pivot"), F.col("component").alias("of"))
        pivots = open_cells.groupBy("cell").agg(F.min(draw).alias("p")).select("cell", "p.pivot", "p.of")
        met = open_cells.join(pivots, "cell").filter("component <> of").groupBy("set_id", "pivot").agg(F.sum("weight").alias("count"))
        closest = Window.partitionBy("set_id").orderBy(F.col("count").desc(), "pivot")
        nearest = met.withColumn("turn", F.row_number().over(closest)).filter(F.col("turn") <= PIVOTS).select(F.col("set_id").alias("a"), F.col("pivot").alias("b"))
        found = measure(nearest)
        compared = found if compared is None else compared.union(found)
        links = compared.filter(F.col("same") * 100 >= F.col("union") * PERCENT).select("a", "b")
        components = connect(links, components)
        labelled = held.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        parts = labelled.groupBy("cell", "component").agg(F.count(F.lit(1)).cast("double").alias("n")).groupBy("cell")
        # Each document of a cell stands for its share of the pairs across.
        mixed = parts.agg(((F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n")) / 2).alias("across"), F.count(F.lit(1)).alias("parts")).filter("parts > 1")
        open_cells = checkpoint_state(spark, labelled.join(mixed.select("cell", "across"), "cell"))
        pairs, documents = open_cells.agg(F.coalesce(F.sum("across"), F.lit(0.0)), F.count(F.lit(1))).first()
        if pairs <= PAIRS_PER_DOCUMENT * documents or (before is not None and 2 * pairs > before):
            break
        before = pairs

    # Distances to the pivot that each document was compared with first.
    distance = found_distance(compared)
    edge = open_cells.join(distance.withColumnRenamed("a", "set_id"), "set_id", "left")
    left, right = (edge.select("cell", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "size", "rank", "component", "pivot", "distance")]) for side in "ab")
    across = left.join(right, "cell").filter(
        (F.col("component_a") < F.col("component_b"))
        & (F.col("size_a") * 100 >= F.col("size_b") * PERCENT)
        & (F.col("size_b") * 100 >= F.col("size_a") * PERCENT)
        # In the first cell that two linked sets share, all they have in common is still to come.
        & (F.least(F.col("size_a") - F.col("rank_a"), F.col("size_b") - F.col("rank_b")) * (100 + PERCENT) >= (F.col("size_a") + F.col("size_b")) * PERCENT)
        & ~F.coalesce((F.col("pivot_a") == F.col("pivot_b")) & (F.abs(F.col("distance_a") - F.col("distance_b")) > 1 - PERCENT / 100 + 1e-9), F.lit(False))
    )
    rest = measure(across.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct())
    more = rest.filter(F.col("same") * 100 >= F.col("union") * PERCENT).select("a", "b")
    if not more.isEmpty():
        components = connect(links.union(more), components)

    of_set = components.withColumnRenamed("node", "set_id")
    placed = rows.drop("bins", "cells", "ranks").join(of_set, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = placed.filter("n_shingles > 0").groupBy(F.col("component").alias("of")).agg(F.min("doc_id").alias("least"))
    joined = placed.join(least, (F.col("component") == F.col("of")) & (F.col("n_shingles") > 0), "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def found_distance(compared: DataFrame) -> DataFrame:
    """One pivot per document (``a``) and the distance to it, out of all comparisons."""
    each = compared.groupBy("a").agg(F.min(F.struct("b", "same", "union")).alias("p"))
    return each.select("a", F.col("p.b").alias("pivot"), (1 - F.col("p.same") / F.col("p.union")).alias("distance"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the least ``doc_id`` of each component of :func:`join_similar`.

    Rows that share a ``doc_id`` stay together.
    """
    kept = join_similar(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("of")).distinct()
    return docs.select(F.struct("*").alias("doc")).join(kept, F.col("doc.doc_id").eqNullSafe(F.col("of")), "left_semi").select("doc.*")
