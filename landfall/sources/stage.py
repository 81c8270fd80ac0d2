"""The stage: objects under one root, their lines, and how each feed lands them.

A stage is described by two tables: ``stage_files`` (``path``,
``size_bytes``, ``last_modified``) lists the objects and ``stage_lines``
(``path``, ``line_no``, ``line``) holds their text, one row per line.  A feed
picks the objects whose stage-relative path fully matches its pattern and
lands every line that is exactly one JSON value; blank and malformed lines
are skipped and never stop the rest of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.json_values import is_blank, is_single_json_value, once, single_value, trim_line

# Patterns that route a stage-relative path to a feed.  The whole path must
# match, case-sensitively; a path may match both.
ORDERS_PATTERN = ".*orders.*[.]json"
ACCOUNTS_PATTERN = ".*accounts.*[.]json"
FEED_PATTERNS = {"orders": ORDERS_PATTERN, "accounts": ACCOUNTS_PATTERN}

LANDED_COLUMNS = ["source_file", "line_no", "raw_json", "arrived_at"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def full_match(text, pattern: str):
    """Whole-string regular-expression match ('.' does not cross a line break)."""
    return text.rlike(f"^(?:{pattern})\\z")


def relative_path(path, root: str):
    """``path`` with ``root`` removed from its start; unchanged when it does not start with it."""
    return F.when(path.startswith(root), F.substr(path, F.lit(len(root) + 1))).otherwise(path)


def route_files(files: DataFrame, root: str) -> DataFrame:
    """``path, rel_path, to_orders, to_accounts`` for every stage object."""
    rel = relative_path(F.col("path"), root)
    return files.select(
        "path",
        rel.alias("rel_path"),
        full_match(rel, ORDERS_PATTERN).alias("to_orders"),
        full_match(rel, ACCOUNTS_PATTERN).alias("to_accounts"),
    )


def list_prefix(files: DataFrame, root: str, prefix: str) -> DataFrame:
    """Objects whose path starts with ``root + prefix`` (exact, case-sensitive), at any depth."""
    return files.filter(F.col("path").startswith(root + prefix)).select("path", "size_bytes", "last_modified")


def feed_files(files: DataFrame, root: str, feed: str) -> DataFrame:
    """Objects one feed loads, with their arrival time: ``path, last_modified``."""
    rel = relative_path(F.col("path"), root)
    return files.filter(full_match(rel, FEED_PATTERNS[feed])).select("path", "last_modified")


def land_lines(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Landed rows of ``objects`` (``path, last_modified``): one per line holding one JSON value.

    The landed text is the line with spaces, tabs and carriage returns
    trimmed from both ends; equal texts on different lines all land.
    """
    return _routed_lines(lines, objects).filter(_after_routing(F.col("arrived_at"), is_single_json_value(F.col("raw_json"))))


def land_values(lines: DataFrame, objects: DataFrame, path: str, kind: str, name: str) -> DataFrame:
    """The rows of :func:`land_lines` with ``name``: what ``path`` holds in their value, as ``kind``, or NULL.

    One parse both checks the line and reads it.
    """
    rows = _routed_lines(lines, objects)
    value = once(F.when(F.col("arrived_at").isNotNull(), single_value(F.col("raw_json"))))
    return rows.select("*", value.alias("value")).filter("value IS NOT NULL").select(*rows.columns, F.try_variant_get("value", "$.v" + path[1:], kind).alias(name))


def _routed_lines(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """All lines of ``objects``, trimmed, with the columns of landed rows."""
    return lines.join(objects, "path").select(
        F.col("path").alias("source_file"),
        "line_no",
        trim_line(F.col("line")).alias("raw_json"),
        F.col("last_modified").alias("arrived_at"),
    )


def skipped_lines(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """``path, line_no, raw_line`` of the lines that :func:`land_lines` skips as malformed; blank ones are left out."""
    text = trim_line(F.col("line"))
    rows = lines.join(objects, "path").select("path", "line_no", text.alias("raw_line"), "last_modified")
    return rows.filter(_after_routing(F.col("last_modified"), ~is_single_json_value(F.col("raw_line")) & ~is_blank(F.col("raw_line")))).drop("last_modified")


#: What :func:`with_line_numbers` needs of the lines of text files.
BLOCK_COLUMNS = ("_metadata.file_path AS path", "_metadata.file_block_start AS block", "value AS line")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, line_no, line`` of text files of any size, read in splits.

    Spark cuts a large file into blocks that many tasks read.  Each task
    numbers the lines of its blocks; the lines of the blocks before, one count
    for each, then give their place in the file.  Only a newline ends a line.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return with_line_numbers(lines.selectExpr(*BLOCK_COLUMNS)).select("path", "line_no", "line")


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """``lines`` (``path, block`` and others, as read) with ``line_no``, their place in the whole file."""
    lines = lines.withColumn("at", F.monotonically_increasing_id())
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    blocks = blocks.select("path", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, ["path", "block"]).withColumn("line_no", F.col("at") + F.col("shift")).drop("at", "shift", "block")


def land_file(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, raw_json`` of every line of a text file that is exactly one JSON value; others are skipped."""
    return numbered_lines(spark, path).select("line_no", trim_line(F.col("line")).alias("raw_json")).filter(is_single_json_value(F.col("raw_json")))


def _after_routing(routed_column, check):
    """``check`` tied to a column of the routed objects.

    Naming a column of the object side keeps the optimizer from pushing the
    JSON test below the join into the scan: it then parses
    only lines of routed objects, in parallel tasks.
    """
    return F.when(routed_column.isNotNull(), check).otherwise(F.lit(False))


def landed_rows(files: DataFrame, lines: DataFrame, root: str, feed: str) -> DataFrame:
    """The raw table of ``feed`` after every stage object has been ingested."""
    return land_lines(lines, feed_files(files, root, feed))


def ingest_status(files: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Per (object, feed): lines, landed, blank and malformed counts, and arrival time.

    Objects routed to both feeds appear twice; objects routed to neither are
    absent; an empty object has zero lines.
    """
    routed = route_files(files, root).join(files.select("path", "last_modified"), "path")
    per_feed = routed.select(
        "path",
        "last_modified",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("to_orders"), F.lit("orders")),
                    F.when(F.col("to_accounts"), F.lit("accounts")),
                )
            )
        ).alias("feed"),
    )
    text = trim_line(F.col("line"))
    per_object = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_single_json_value(text)).alias("landed"),
        F.count_if(is_blank(F.col("line"))).alias("blank"),
    )
    return (
        per_feed.join(per_object, "path", "left")
        .select(
            "path",
            "feed",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
            F.coalesce("blank", F.lit(0)).cast("bigint").alias("blank"),
            F.col("last_modified").alias("arrived_at"),
        )
        .withColumn("malformed", F.col("lines") - F.col("landed") - F.col("blank"))
        .select("path", "feed", "lines", "landed", "blank", "malformed", "arrived_at")
    )


def backfill_rows(files: DataFrame, lines: DataFrame, root: str, feed: str, before) -> DataFrame:
    """One-off load of the feed's objects that arrived before ``before``.

    Unlike the continuous ingest, no error option is set: a non-blank line
    that is not exactly one JSON value fails the whole load and nothing is
    returned.  The check runs as one distributed count before any row is
    produced, so the result is all rows or an error.
    """
    objects = feed_files(files, root, feed).filter(F.col("last_modified") < F.lit(before).cast("timestamp_ntz"))
    candidate = _routed_lines(lines, objects)
    bad = candidate.filter(_after_routing(F.col("arrived_at"), ~is_single_json_value(F.col("raw_json")) & ~is_blank(F.col("raw_json"))))
    first_bad = bad.select("source_file", "line_no").orderBy("source_file", "line_no").limit(1).collect()
    if first_bad:
        row = first_bad[0]
        raise MalformedLineError(f"malformed line {row['line_no']} in {row['source_file']}; backfill aborted")
    return candidate.filter(_after_routing(F.col("arrived_at"), is_single_json_value(F.col("raw_json"))))


class MalformedLineError(ValueError):
    """Raised by a load that has no skip option when it meets a malformed line."""
