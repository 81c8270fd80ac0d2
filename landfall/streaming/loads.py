"""One record of loaded objects, shared by the backfill and the continuous ingest.

Each feed keeps a raw table and writes down every object that it loaded, with
the rows that landed and the lines that were skipped.  Whatever is in the
record isn't loaded again, by either way:

* :func:`backfill` loads the objects that arrived before a given time, all or
  nothing: one malformed line fails it, and then nothing is loaded or recorded;
* :func:`start_ingest` takes notices of new objects as a stream and loads
  those that aren't recorded, skipping malformed lines.

:func:`withdraw` takes objects back for good: their rows leave the raw table
and neither way loads them again.

A load writes its rows to a folder of its own and its record last.  The raw
table is made of the loads that the record names, so a load that stops half
way leaves nothing in it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.json_values import is_blank, is_single_json_value, trim_line
from landfall.sources import stage
from landfall.streaming.tables import read_or_empty, remove_folder

RECORD_SCHEMA = "path string, feed string, loaded_by string, rows_loaded bigint, malformed bigint, loaded_at timestamp_ntz, load string"
RAW_SCHEMA = "source_file string, line_no int, raw_json string, arrived_at timestamp_ntz, loaded_at timestamp_ntz"
WITHDRAWN_SCHEMA = "path string, feed string, withdrawn_at timestamp_ntz"
BACKFILL, AUTO_INGEST = "backfill", "auto_ingest"


def load_record(spark: SparkSession, folder: str) -> DataFrame:
    """Every object that was loaded into the raw tables under ``folder``, once for each feed."""
    return read_or_empty(spark, f"{folder}/load_record", RECORD_SCHEMA)


def raw_table(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The raw table of ``feed``: the rows of all recorded loads, without those of withdrawn objects."""
    loads = load_record(spark, folder).filter(F.col("feed") == feed).select("load").distinct()
    rows = read_or_empty(spark, f"{folder}/{feed}_raw", RAW_SCHEMA + ", load string")
    gone = withdrawn(spark, folder, feed).select(F.col("path").alias("source_file"))
    return rows.join(loads, "load", "left_semi").join(gone, "source_file", "left_anti").select(*[c for c in rows.columns if c != "load"])


def withdrawn(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The objects that were taken back from ``feed``."""
    return read_or_empty(spark, f"{folder}/withdrawn", WITHDRAWN_SCHEMA).filter(F.col("feed") == feed)


def withdraw(objects: DataFrame, folder: str, feed: str) -> None:
    """Take ``objects`` (``path``) back from the raw table of ``feed``, loaded or not, and keep them out from now on."""
    now = F.lit(dt.datetime.now()).cast("timestamp_ntz")
    # One file, so that all of them go or none.
    objects.select("path", F.lit(feed).alias("feed"), now.alias("withdrawn_at")).coalesce(1).write.mode("append").parquet(f"{folder}/withdrawn")


def _load(objects: DataFrame, lines: DataFrame, folder: str, feed: str, loaded_by: str) -> int:
    """Load the objects (``path, last_modified``) that aren't recorded for ``feed``; returns how many."""
    spark = objects.sparkSession
    load, now = str(uuid.uuid4()), F.lit(dt.datetime.now()).cast("timestamp_ntz")
    known = load_record(spark, folder).filter(F.col("feed") == feed).select("path").union(withdrawn(spark, folder, feed).select("path"))
    new = objects.dropDuplicates(["path"]).join(known, "path", "left_anti").persist()
    text = trim_line(F.col("line"))
    # The number of lines that each object has of each kind decides before anything is written.
    rows = lines.join(new, "path").select(
        F.col("path").alias("source_file"), "line_no", text.alias("raw_json"), F.col("last_modified").alias("arrived_at"),
        F.when(F.col("last_modified").isNotNull(), is_single_json_value(text)).alias("lands"), is_blank(F.col("line")).alias("blank"),
    ).persist()
    path = f"{folder}/{feed}_raw/load={load}"
    record = None
    try:
        counts = rows.groupBy(F.col("source_file").alias("path")).agg(
            F.count_if("lands").alias("rows_loaded"), F.count_if(~F.col("lands") & ~F.col("blank")).alias("malformed")
        )
        # Kept, so that the task that writes it as one file counts nothing.
        record = new.select("path").join(counts, "path", "left").select(
            "path", F.lit(feed).alias("feed"), F.lit(loaded_by).alias("loaded_by"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_loaded", "malformed")], now.alias("loaded_at"), F.lit(load).alias("load"),
        ).persist()
        n, malformed, first_bad = record.agg(F.count(F.lit(1)), F.sum("malformed"), F.min(F.when(F.col("malformed") > 0, F.col("path")))).first()
        if loaded_by == BACKFILL and malformed:
            raise stage.MalformedLineError(f"{malformed} malformed lines, the first in {first_bad}; the {feed} backfill loaded nothing")
        if n:
            rows.filter("lands").select(*rows.columns[:4], now.alias("loaded_at")).write.parquet(path)
            record.coalesce(1).write.mode("append").parquet(f"{folder}/load_record")
        return n
    except stage.MalformedLineError:
        raise
    except Exception:
        remove_folder(spark, path)
        raise
    finally:
        for kept in (record, rows, new):
            if kept is not None:
                kept.unpersist()


def backfill(files: DataFrame, lines: DataFrame, root: str, feed: str, before: str, folder: str) -> int:
    """Load the objects of ``feed`` that arrived before a time, all or nothing; returns how many.

    Raises :class:`landfall.sources.stage.MalformedLineError` when any of
    their lines is malformed.
    """
    objects = stage.feed_files(files, root, feed).filter(F.col("last_modified") < F.lit(before).cast("timestamp_ntz"))
    return _load(objects, lines, folder, feed, BACKFILL)


def start_ingest(
    notices: DataFrame, lines: DataFrame, root: str, folder: str, checkpoint_dir: str, every: str = "10 seconds", available_now: bool = False
) -> StreamingQuery:
    """Load the objects that ``notices`` (a stream of ``path, last_modified``) names into the raw tables of their feeds.

    An object of both feeds is loaded into both; one that is recorded, from a
    backfill or an earlier notice, is left out.
    """

    def load(batch: DataFrame, _: int) -> None:
        for feed in stage.FEED_PATTERNS:
            _load(stage.feed_files(batch, root, feed), lines, folder, feed, AUTO_INGEST)

    writer = notices.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
