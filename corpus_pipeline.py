"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, so that a run can
write every stage's result and continue from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import jaccard_join, line_dedup, mixing, packing, quality
from landfall.llm.queries import tokenizer_file
from landfall.streaming.state import checkpoint_state


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text."""
    kept = line_dedup.dedup_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.one_of_each(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources come near their target weights."""
    return mixing.emit_copies(docs, mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("mixing sources", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each saved before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = checkpoint_state(spark, stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
