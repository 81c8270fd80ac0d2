"""The accounts feed: typed account records and the type 2 account dimension.

Account records land like order documents, one row per parsable line of an
account object.  Each minute of arrival is one batch; the dimension tracks
``status``, ``balance`` and ``branch`` and closes a version at the
``updated_at`` of the record that changed it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import json_values as jv
from landfall.functions.times import trunc_ntz
from landfall.operators import scd2
from landfall.plans.orders import STAGE_ROOT, stage_tables
from landfall.sources import stage

ACCOUNT_VALUES = ["account_id", "customer_id", "account_type", "status", "balance", "branch"]
TRACKED = ["status", "balance", "branch"]
DIMENSION_COLUMNS = [*ACCOUNT_VALUES, "valid_from", "valid_to", "is_current"]


def landed_accounts(spark: SparkSession, folder: str, root: str = STAGE_ROOT) -> DataFrame:
    """The raw accounts table: every parsable line of every account object."""
    files, lines, _ = stage_tables(spark, folder)
    return stage.landed_rows(files, lines, root, "accounts")


def typed_accounts(landed: DataFrame, strict: bool = True) -> DataFrame:
    """Landed rows with the seven typed account values and their ``batch_minute``."""
    docs = landed.select("*", jv.once(jv.parse(F.col("raw_json"))).alias("doc"))
    return docs.select(
        "source_file",
        "line_no",
        "arrived_at",
        trunc_ntz("minute", "arrived_at").alias("batch_minute"),
        *jv.values(F.col("doc"), jv.ACCOUNT_FIELDS, strict),
    )


def account_rows(spark: SparkSession, folder: str, root: str = STAGE_ROOT) -> DataFrame:
    """Typed account rows of the whole raw accounts table."""
    return typed_accounts(landed_accounts(spark, folder, root))


def latest_per_batch(rows: DataFrame) -> DataFrame:
    """Per batch and account keep the newest row: greatest ``updated_at`` (NULL lowest),
    then ``source_file``, then ``line_no``; rows without an account id are dropped."""
    w = Window.partitionBy("batch_minute", "account_id").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("source_file").desc(), F.col("line_no").desc()
    )
    return rows.filter(F.col("account_id").isNotNull()).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def dimension_versions(rows: DataFrame, null_safe: bool = False) -> DataFrame:
    """All versions with bookkeeping columns ``opened_in`` and ``closed_in``."""
    return scd2.replay(rows, "account_id", TRACKED, "batch_minute", "updated_at", close_time="updated_at", null_safe=null_safe)


def dimension(rows: DataFrame, null_safe: bool = False, dedupe: bool = False) -> DataFrame:
    """The type 2 account dimension after every batch of ``rows``."""
    if dedupe:
        rows = latest_per_batch(rows)
    return dimension_versions(rows, null_safe).select(*DIMENSION_COLUMNS)


def initial_load(rows: DataFrame, before) -> DataFrame:
    """Seed versions: every row that arrived before ``before`` opens, with no comparison."""
    return rows.filter(F.col("arrived_at") < F.lit(before).cast("timestamp_ntz")).select(
        *ACCOUNT_VALUES,
        F.col("updated_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def batch_runs(rows: DataFrame) -> DataFrame:
    """One record per batch with rows: versions closed and opened, and sizes after it."""
    versions = dimension_versions(rows)
    opened = versions.groupBy(F.col("opened_in").alias("batch_minute")).agg(F.count(F.lit(1)).alias("opened"))
    closed = versions.filter(F.col("closed_in").isNotNull()).groupBy(F.col("closed_in").alias("batch_minute")).agg(
        F.count(F.lit(1)).alias("closed")
    )
    runs = (
        rows.groupBy("batch_minute")
        .agg(F.count(F.lit(1)).alias("rows_in"))
        .join(opened, "batch_minute", "left")
        .join(closed, "batch_minute", "left")
        .select("batch_minute", "rows_in", F.coalesce("closed", F.lit(0)).alias("closed"), F.coalesce("opened", F.lit(0)).alias("opened"))
    )
    upto = Window.orderBy("batch_minute").rowsBetween(Window.unboundedPreceding, 0)
    return runs.select(
        "batch_minute",
        F.col("rows_in").cast("bigint").alias("rows_in"),
        F.col("closed").cast("bigint").alias("closed"),
        F.col("opened").cast("bigint").alias("opened"),
        F.sum(F.col("opened") - F.col("closed")).over(upto).cast("bigint").alias("current_after"),
        F.sum("opened").over(upto).cast("bigint").alias("total_after"),
        F.lit("SCD2 load complete").alias("status"),
    )


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Newest record of each account over all rows: greatest ``updated_at`` (NULL lowest),
    then later arrival, then greater ``source_file`` and ``line_no``."""
    order = F.struct(
        F.col("updated_at").isNotNull().alias("has_ts"), "updated_at", "arrived_at", "source_file", "line_no"
    )
    return (
        rows.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max_by(F.struct(*ACCOUNT_VALUES[1:], "updated_at"), order).alias("r"))
        .select("account_id", *[F.col(f"r.{c}").alias(c) for c in [*ACCOUNT_VALUES[1:], "updated_at"]])
    )


def scd1_upsert(rows: DataFrame) -> DataFrame:
    """Type 1 table after every batch: each batch's newest row per account overwrites or inserts.

    The last batch that touches an account decides its row, even when that
    row's ``updated_at`` is older than what it replaces.
    """
    order = F.struct(
        "batch_minute", F.col("updated_at").isNotNull().alias("has_ts"), "updated_at", "arrived_at", "source_file", "line_no"
    )
    return (
        rows.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max_by(F.struct(*ACCOUNT_VALUES[1:], "updated_at"), order).alias("r"))
        .select("account_id", *[F.col(f"r.{c}").alias(c) for c in [*ACCOUNT_VALUES[1:], "updated_at"]])
    )


LATE_SCHEMA = (
    "batch_minute timestamp_ntz, source_file string, line_no int, account_id bigint, "
    "updated_at timestamp_ntz, current_from timestamp_ntz"
)


def late_rows(rows: DataFrame) -> DataFrame:
    """Rows the ``late='reject'`` option refuses: a NULL ``updated_at``, or one older than the
    newest version current for its account when its batch starts.

    Whether a row is refused depends on every earlier batch of its account,
    so each task streams through the rows of its accounts in batch order.  It
    remembers the tracked values of the current versions, each with the
    newest start, so a long history takes no memory.  Rows without an account
    id match no version, so only a NULL ``updated_at`` refuses them.
    """
    cols = ["batch_minute", "source_file", "line_no", "account_id", "updated_at"]

    def after(current: dict, applied: dict) -> dict:
        """The current versions after a batch: those that no row differs from, or else its rows."""
        came = [{values[i] for values in applied} - {None} for i in range(len(TRACKED))]
        kept = {v: ts for v, ts in current.items() if all(x is None or new <= {x} for x, new in zip(v, came))}
        return kept or applied

    def walk(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        account = minute = newest = None
        current, applied = {}, {}
        for part in parts:
            refused, starts = [], []
            for batch, _, _, key, ts, *values in zip(*(column.to_pylist() for column in part.columns)):
                if key != account:
                    account, minute, newest, current, applied = key, batch, None, {}, {}
                elif batch != minute:
                    minute, current, applied = batch, after(current, applied), {}
                    newest = max(current.values(), default=None)
                refused.append(ts is None or (newest is not None and ts < newest))
                if refused[-1]:
                    starts.append(newest)
                else:
                    applied[tuple(values)] = max(ts, applied.get(tuple(values), ts))
            kept = part.select(cols).filter(pa.array(refused, pa.bool_()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(starts, pa.timestamp("us"))], [*cols, "current_from"])

    keyed = rows.filter(F.col("account_id").isNotNull()).select(*cols, *TRACKED)
    refused = keyed.repartition("account_id").sortWithinPartitions("account_id", "batch_minute").mapInArrow(walk, LATE_SCHEMA)
    loose = rows.filter(F.col("account_id").isNull() & F.col("updated_at").isNull()).select(
        "batch_minute", "source_file", "line_no", "account_id", "updated_at", F.lit(None).cast("timestamp_ntz").alias("current_from")
    )
    return refused.unionByName(loose)
