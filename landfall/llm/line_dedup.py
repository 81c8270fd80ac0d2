"""Removing lines that many documents share.

Three passes read the texts.  The first keeps two Bloom filters per task,
for lines seen once and lines seen twice, and merges them bit by bit.  The
second sends on only the lines that the merged twice-seen filter suspects,
as 16-byte digests with their ``doc_id``; grouping those confirms exactly
which lines repeat and which document keeps them.  The third rewrites the
texts.

The filters have a fixed size, so what is broadcast never grows.  With more
lines than the filters were sized for, more lines are suspected and grouped;
the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.bloom import contains, probes, seen
from landfall.llm.words import SPACES
from landfall.streaming.state import checkpoint_state


def line_key(line: bytes) -> bytes:
    """What makes lines equal: no white space at the ends, A to Z in lower case."""
    return line.strip(SPACES).lower()


def _digests(text: bytes, min_chars: int) -> list[bytes]:
    """Digest of each line's key, empty for keys under ``min_chars`` characters."""
    out = []
    for line in text.split(b"\n"):
        key = line_key(line)
        # A character takes one to four bytes, so most lines need no decoding.
        long = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)
        out.append(xxhash.xxh3_128_digest(key) if long else b"")
    return out


def _texts(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def _keys(digests: list[bytes]) -> np.ndarray:
    """The first half of each digest, as a key for the Bloom filters."""
    return np.frombuffer(b"".join(digests), np.uint64)[::2]


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, filter_mb: int = 8) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    A shared line stays in the document with the greatest ``doc_id`` that
    holds it, and goes from all others.  Lines are equal when they are so
    without white space at their ends and with A to Z in lower case; those
    shorter than ``min_chars`` characters always stay.  ``text`` holds the
    other lines in order, and ``n_lines`` and ``n_dropped`` (new, or
    replaced) count the lines before and those dropped.

    Null text becomes an empty text of one line.  Rows that share a
    ``doc_id`` count as one document, a null ``doc_id`` as the smallest.
    ``filter_mb`` is the size of each Bloom filter.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")

    def line_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield _keys([d for text in _texts(batch.column(0)) for d in set(_digests(text, min_chars)) if d])

    suspected = spark.sparkContext.broadcast(seen(docs.select("text"), line_keys, filter_mb))
    id_type = docs.schema["doc_id"].dataType

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(_texts(batch.column(1))):
                own = {d for d in _digests(text, min_chars) if d}
                rows += [row] * len(own)
                found += own
            if found:
                hit = np.flatnonzero(contains(suspected.value, probes(_keys(found), filter_mb << 20)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.array(rows)[hit])), pa.array([found[i] for i in hit], pa.binary())], ["doc_id", "line"])

    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("line", T.BinaryType())])
    held = checkpoint_state(spark, docs.select("doc_id", "text").mapInArrow(suspects, schema).distinct())
    # Saved, so that the join can deal the documents of one frequent line to many tasks.
    shared = checkpoint_state(spark, held.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper")).filter(F.col("docs") >= min_docs))
    dropped = held.join(shared, "line").filter(~F.col("doc_id").eqNullSafe(F.col("keeper"))).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("line").alias("lines"))

    names = docs.columns
    text_at = names.index("text")
    out_schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            kept, n_lines, n_dropped = [], [], []
            for text, out in zip(_texts(columns[text_at]), columns.pop().to_pylist()):
                n_lines.append(text.count(b"\n") + 1)
                if out:
                    gone = set(out)
                    lines = [line for line, d in zip(text.split(b"\n"), _digests(text, min_chars)) if d not in gone]
                    n_dropped.append(n_lines[-1] - len(lines))
                    text = b"\n".join(lines)
                else:
                    n_dropped.append(0)
                kept.append(text)
            columns[text_at] = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], [*names, "n_lines", "n_dropped"])

    joined = docs.select(F.struct("*").alias("doc")).join(dropped, F.col("doc.doc_id").eqNullSafe(F.col("of")), "left").select("doc.*", F.col("lines").alias("dropped lines"))
    return joined.mapInArrow(rewrite, out_schema)
