"""Continuous ingest of stage objects into a raw table.

New objects under the stage folder are picked up by Spark's file source,
whose checkpointed log of seen files guarantees that after a stop and
restart no file is loaded twice and none is missed.  Large objects are read in
splits by many tasks; their lines keep their numbers.  Objects are routed by
stage-relative path, and every line holding exactly one JSON value is
appended to the raw table with its arrival time and source file.  Blank and
malformed lines are skipped without stopping the rest of the file.

Each micro-batch writes a folder of its own, named for the query and the
batch.  A batch that is repeated after a failure finds its folder complete and
leaves it, so readers of the table see its files once.

The one-off backfill runs the same query with ``availableNow`` on the same
checkpoint, so files it loads are never loaded again by the continuous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.json_values import is_single_json_value, trim_line
from landfall.sources.stage import BLOCK_COLUMNS, FEED_PATTERNS, full_match, relative_path, with_line_numbers
from landfall.streaming.state import query_id
from landfall.streaming.tables import is_complete


def stage_lines_stream(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Streaming lines of every new object under ``stage_dir``, with the block of the file that holds them."""
    text = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(stage_dir)
    return text.selectExpr(*BLOCK_COLUMNS, "CAST(_metadata.file_modification_time AS timestamp_ntz) AS arrived_at")


def landed_lines(lines: DataFrame, stage_root: str, feed: str) -> DataFrame:
    """The landed rows of ``feed`` among the stage lines of one batch."""
    routed = lines.filter(full_match(relative_path(F.col("path"), stage_root), FEED_PATTERNS[feed]))
    return (
        with_line_numbers(routed)
        .select(F.col("path").alias("source_file"), F.col("line_no").cast("int").alias("line_no"), trim_line(F.col("line")).alias("raw_json"), "arrived_at")
        .filter(is_single_json_value(F.col("raw_json")))
    )


def start_ingest(
    spark: SparkSession,
    stage_dir: str,
    raw_dir: str,
    checkpoint_dir: str,
    feed: str,
    stage_root: str | None = None,
    available_now: bool = False,
    every: str = "10 seconds",
) -> StreamingQuery:
    """Start appending the landed rows of ``feed`` to the Parquet table at ``raw_dir``.

    ``stage_root`` is the prefix removed before routing (default: the stage
    folder URI as Spark reports file paths).  With ``available_now`` the query
    loads what is there and stops: the one-off backfill.
    """
    root = stage_root if stage_root is not None else _as_uri(stage_dir)

    def land(batch: DataFrame, batch_id: int) -> None:
        folder = f"{raw_dir}/query={query_id(batch)}/batch={batch_id}"
        if not is_complete(spark, folder):
            landed_lines(batch, root, feed).write.mode("overwrite").parquet(folder)

    writer = stage_lines_stream(spark, stage_dir).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def _as_uri(folder: str) -> str:
    folder = folder.rstrip("/") + "/"
    return folder if "://" in folder else "file:" + folder
