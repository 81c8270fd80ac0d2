"""Packing tokenized documents into training sequences with little padding.

Documents are cut into full sequences and one shorter rest.  Only the number
of pieces of each length matters for the packing, so it runs on that
histogram, which has one entry per length at most: longest first, each length
goes to the sequences with the most room left.  Sequences with equal content
move as one group of consecutive ids.  Pieces then find their sequence by
their rank among pieces of equal length, counted per part of the table, so
no length is ever gathered in one task.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.tokens import word_tokenizer
from landfall.llm.words import CHUNK_BYTES, chunks
from landfall.streaming.state import checkpoint_state

SEQUENCE = 2048
END = 1


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end: int = END, with_ids: bool = False) -> DataFrame:
    """Token ids of every document, ended by id ``end`` and cut into pieces of at most ``size``.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens`` per piece, and
    the ``ids`` themselves on request.  ``start`` counts the document's ids
    before the piece, ``ids_crc32`` is the CRC-32 of the ids as little-endian
    32-bit numbers.  Null and empty texts are one piece with only the end id.
    ``tokenizer`` is the path of a byte-level BPE file on every executor.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer).encode
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for first, last in chunks(texts, CHUNK_BYTES // 2):
                ids, edges = encode(texts[first:last])
                row, start, length, crc, total, held = [], [], [], [], [], []
                for i in range(last - first):
                    own = np.append(ids[edges[i] : edges[i + 1]], np.uint32(end)).astype("<u4")
                    for begin in range(0, len(own), size):
                        piece = own[begin : begin + size]
                        row.append(first + i)
                        start.append(begin)
                        length.append(len(piece))
                        crc.append(zlib.crc32(piece))
                        total.append(len(own))
                        if with_ids:
                            held.append(piece.astype(np.int32))
                numbers = [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
                more = [pa.array(held, pa.list_(pa.int32()))] if with_ids else []
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *numbers, *more], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select("doc_id", "text").mapInArrow(tokenize, schema + (", ids array<int>" if with_ids else ""))


class Packing(NamedTuple):
    """Where pieces go.

    ``places`` has rows of length, first rank, first sequence and offset: the
    pieces of that length from that rank on lie at that offset of consecutive
    sequences, up to the next row.  ``filled`` has rows of first sequence and
    tokens held, for groups of consecutive sequences.
    """

    places: np.ndarray
    filled: np.ndarray


def pack_histogram(histogram: dict[int, int], size: int = SEQUENCE) -> Packing:
    """Shortest-pack-first packing of ``histogram[length]`` pieces of each length."""
    groups: list[tuple[int, int, int]] = []  # (-room, first sequence, sequences), most room first
    places, opened = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if not groups or -groups[0][0] < length:
                count = -(-left // (size // length))
                heapq.heappush(groups, (-size, opened, count))
                opened += count
            room, first, count = heapq.heappop(groups)
            taken = min(left, count)
            places.append((length, rank, first, size + room))
            heapq.heappush(groups, (room + length, first, taken))
            if taken < count:
                heapq.heappush(groups, (room, first + taken, count - taken))
            rank, left = rank + taken, left - taken
    filled = sorted((first, size + room) for room, first, _ in groups)
    return Packing(np.array(sorted(places), np.int64).reshape(-1, 4), np.array(filled, np.int64).reshape(-1, 2))


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with the training sequence and offset of each.

    ``pieces`` needs ``doc_id, start`` and a ``length`` of 1 to ``size``; all
    its columns are kept.  Added are ``sequence_id`` and ``offset``, and
    ``padded_length``, to which a batch pads the sequence: its own length if
    that is a power of two, else ``size``.  Pieces of a sequence follow each
    other without gaps from offset 0.  An empty table gives an empty result.
    """
    pieces = checkpoint_state(pieces.sparkSession, pieces.withColumn("part", F.spark_partition_id()))
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.col("length").alias("of length"), F.col("part").alias("in part"), F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    # One row per length at most, so never more than ``size``.
    packing = pack_histogram({r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}, size)
    inside = Window.partitionBy("part", "length").orderBy("doc_id", "start")
    ranked = pieces.withColumn("row", F.row_number().over(inside)).join(before, (F.col("part") == F.col("in part")) & (F.col("length") == F.col("of length")))
    ranked = ranked.select(*[c for c in pieces.columns if c != "part"], (F.col("before") + F.col("row") - 1).alias("rank"))
    names = ranked.columns[:-1]
    length_at = names.index("length")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, offsets = packing.places.T
        order = lengths << 44 | ranks
        for batch in batches:
            length, rank = (np.asarray(batch.column(i)).astype(np.int64) for i in (length_at, len(names)))
            at = np.searchsorted(order, length << 44 | rank, side="right") - 1
            sequence = sequences[at] + rank - ranks[at]
            held = packing.filled[np.searchsorted(packing.filled[:, 0], sequence, side="right") - 1, 1]
            padded = np.where(held & (held - 1) == 0, held, size)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, (sequence, offsets[at], padded))], [*names, "sequence_id", "offset", "padded_length"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema.fields[:-1])
    return ranked.mapInArrow(place, f"{kept}, sequence_id long, offset long, padded_length long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """Tokenize ``docs`` and pack them: :func:`token_pieces`, then :func:`pack_pieces`."""
    return pack_pieces(token_pieces(docs, tokenizer, size), size)
