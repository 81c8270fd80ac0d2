"""Streaming reports over the raw orders table and its dead letters.

The hourly landing report keeps, per micro-batch, partial aggregates keyed
by arrival hour (and by hour and customer, for the distinct count) under a
folder named for the query and the batch id.  A replayed batch overwrites its
own folder, so a restart from the checkpoint never counts rows twice.  A query
with a new checkpoint reads all rows again, so only the newest query's folders
count.  The report is their aggregate, equal to the batch computation.

The reject counts are kept in the state of a streaming aggregation, which the
checkpoint holds.  Each micro-batch appends the counts that it changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landfall.functions import json_values as jv
from landfall.functions.times import trunc_ntz
from landfall.plans import orders as od
from landfall.streaming.jobs import APPENDED, CHANGE_SCHEMA, RAW_SCHEMA
from landfall.streaming.state import query_id
from landfall.streaming.tables import read_or_empty

COUNTS_SCHEMA = "hour timestamp_ntz, error_message string, rejects bigint, query string, batch bigint, counted_at timestamp_ntz"


def _partials(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    docs = od.typed_documents(rows)
    hour = trunc_ntz("hour", "arrived_at").alias("hour")
    n_items = F.coalesce(F.size(jv.array_elements(F.col("doc"), "$.items")), F.lit(0))
    per_hour = docs.groupBy(hour).agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum(n_items).cast("bigint").alias("item_elements"),
        F.count_if(F.col("customer_id") == 1).alias("hot_docs"),
    )
    per_customer = docs.filter(F.col("customer_id").isNotNull()).groupBy(hour, "customer_id").agg(F.count(F.lit(1)).alias("docs"))
    return per_hour, per_customer


def start_hourly_landing_report(
    spark: SparkSession, raw_dir: str, state_dir: str, checkpoint_dir: str, available_now: bool = False, every: str = "1 minute"
) -> StreamingQuery:
    """Keep the per-hour partial aggregates of newly landed order rows under ``state_dir``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        for name, part in zip(("per_hour", "per_customer"), _partials(batch)):
            part = part.withColumn("counted_at", F.localtimestamp())
            part.write.mode("overwrite").parquet(os.path.join(state_dir, name, f"query={query_id(batch)}", f"batch={batch_id}"))

    rows = spark.readStream.schema(RAW_SCHEMA).parquet(raw_dir)
    return _start(rows.writeStream.foreachBatch(run), checkpoint_dir, every, available_now)


def _start(writer: DataStreamWriter, checkpoint_dir: str, every: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def _newest_query(rows: DataFrame) -> DataFrame:
    """The rows that the query which counted last has written."""
    return rows.join(rows.agg(F.max_by("query", "counted_at").alias("query")), "query", "left_semi")


def hourly_landing_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """``hour, docs, item_elements, customers, hot_share`` from the partial aggregates."""
    per_hour = _newest_query(spark.read.parquet(os.path.join(state_dir, "per_hour"))).groupBy("hour").agg(
        F.sum("docs").alias("docs"), F.sum("item_elements").alias("item_elements"), F.sum("hot_docs").alias("hot_docs")
    )
    customers = (
        _newest_query(spark.read.parquet(os.path.join(state_dir, "per_customer")))
        .select("hour", "customer_id")
        .distinct()
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return per_hour.join(customers, "hour", "left").select(
        "hour",
        F.col("docs").cast("bigint").alias("docs"),
        F.col("item_elements").cast("bigint").alias("item_elements"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        (F.col("hot_docs") / F.col("docs")).cast("double").alias("hot_share"),
    )


def start_dead_letters(
    spark: SparkSession, changes_dir: str, rejects_dir: str, checkpoint_dir: str, available_now: bool = False, every: str = "1 minute"
) -> StreamingQuery:
    """Append the dead letters of newly written change rows to ``rejects_dir``, each once."""
    changes = spark.readStream.schema(CHANGE_SCHEMA).parquet(changes_dir)
    rejects = od.dead_letters(changes).select(*od.DEAD_LETTER_COLUMNS)
    return _start(rejects.writeStream.format("parquet").option("path", rejects_dir), checkpoint_dir, every, available_now)


def start_reject_counts(
    spark: SparkSession, rejects_dir: str, counts_dir: str, checkpoint_dir: str, available_now: bool = False, every: str = "1 minute"
) -> StreamingQuery:
    """Count the dead letters appended to ``rejects_dir`` per hour and reason.

    No dead letter is too late: the state holds every hour, a few rows each.
    """

    def run(counts: DataFrame, batch_id: int) -> None:
        counts.withColumns({"query": F.lit(query_id(counts)), "batch": F.lit(batch_id).cast("bigint"), "counted_at": F.localtimestamp()}).write.mode("append").parquet(counts_dir)

    rejects = spark.readStream.schema(APPENDED["rejected_records"]).parquet(rejects_dir)
    counts = rejects.groupBy(trunc_ntz("hour", "rejected_at").alias("hour"), "error_message").agg(F.count(F.lit(1)).alias("rejects"))
    return _start(counts.writeStream.outputMode("update").foreachBatch(run), checkpoint_dir, every, available_now)


def reject_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """``hour, error_message, rejects`` as of the last micro-batch.

    A count is a total, so one written twice for a repeated batch is the same.
    """
    counts = _newest_query(read_or_empty(spark, counts_dir, COUNTS_SCHEMA))
    return counts.groupBy("hour", "error_message").agg(F.max_by("rejects", "batch").alias("rejects"))
