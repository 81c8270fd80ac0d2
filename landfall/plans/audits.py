"""Checks and corrections that look across the tables of the landing zone.

Each query takes a Spark session and the folder of the stage tables, like
those of :mod:`landfall.plans.queries`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import json_values as jv
from landfall.functions import rules
from landfall.operators import json_profile
from landfall.plans import accounts as acc
from landfall.plans import orders as od
from landfall.plans.queries import ROOT
from landfall.sources import changes as chg
from landfall.sources import stage
from landfall.streaming.state import checkpoint_state, ensure_checkpoint_dir

#: Later than any arrival or edit.
END = "9999-12-31 00:00:00"


def _orders_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The raw orders table after all edits, and all its change rows."""
    edits = od.stage_tables(spark, folder)[2]
    landed = od.store_landed(spark, folder)
    # Without edits the state of a row is the row.
    states = [chg.state_at(landed.filter(F.col("edited") == edited), edits.filter(F.lit(edited)), END) for edited in (True, False)]
    return states[0].unionByName(states[1]), od.change_rows(landed, edits)


def document_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and value type in the landed documents of both feeds, to see when an upstream format changes."""
    files, lines, _ = od.stage_tables(spark, folder)
    landed = None
    for feed in stage.FEED_PATTERNS:
        rows = stage.landed_rows(files, lines, ROOT, feed).select(F.lit(feed).alias("feed"), "arrived_at", jv.once(jv.parse(F.col("raw_json"))).alias("doc"))
        landed = rows if landed is None else landed.unionByName(rows)
    return json_profile.profile_fields(landed, "feed", "arrived_at")


# ---------------------------------------------------------------- drift


def table_drift(clean: DataFrame, reload: DataFrame, keys: list[str], repeats: bool = False) -> DataFrame:
    """Keys whose distinct rows differ between two builds of a table; with ``repeats``, their numbers count too.

    Rows are counted on both sides by all their columns, then by key, so no
    key's rows ever meet in one place, however many it has.  Returns the
    keys, ``drift`` (``missing``, ``stale`` or ``changed``), ``clean_rows``
    and ``reload_rows``.
    """
    sides = clean.withColumns({"c": F.lit(1), "r": F.lit(0)}).unionByName(reload.withColumns({"c": F.lit(0), "r": F.lit(1)}))
    counts = [F.sum(c).alias(c) for c in ("c", "r")]
    rows = sides.groupBy(*clean.columns).agg(*counts)
    differs = F.col("c") != F.col("r") if repeats else (F.col("c") == 0) | (F.col("r") == 0)
    by_key = rows.groupBy(*keys).agg(*counts, F.max(differs).alias("differs"))
    drift = F.when(F.col("c") == 0, "missing").when(F.col("r") == 0, "stale").otherwise("changed")
    return by_key.filter("differs").select(*keys, drift.alias("drift"), F.col("c").alias("clean_rows"), F.col("r").alias("reload_rows"))


def clean_tables_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the clean tables that a reload of today's raw table would give other rows.

    The merge ignores documents sent again and keeps customers whose orders
    are gone, so the tables move away from what is in the raw table.
    """
    raw, changes = _orders_tables(spark, folder)
    batch = od.read_documents(od.one_pass_changes(raw))
    none = F.lit(None).cast("bigint")
    parts = [
        ("orders", od.clean_orders, od.ORDER_KEY, F.col("order_id"), none),
        ("customers", od.clean_customers, od.CUSTOMER_KEY, F.col("customer_id"), none),
        ("order_items", od.clean_items, od.ITEM_KEY, F.col("order_id"), F.col("item_id")),
    ]
    out = None
    for name, build, keys, first, second in parts:
        drift = table_drift(build(changes), build(batch), keys)
        part = drift.select(F.lit(name).alias("table_name"), first.alias("id"), second.alias("item_id"), "drift", "clean_rows", "reload_rows")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- dead letters


def dead_letter_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every rejected order document, and whether its order is in the clean table all the same.

    A document is settled by the first edit of its row after it was last
    rejected: ``fixed`` or ``deleted``.  Without one it is ``open``.
    """
    _, changes = _orders_tables(spark, folder)
    row = ["source_file", "line_no"]
    rejected = od.dead_letters(changes).filter(F.col("source_table") == rules.DOCUMENT_SOURCE)
    latest = F.max_by(F.struct("error_message", "raw_row"), "rejected_at")
    documents = rejected.groupBy(*row).agg(
        F.count(F.lit(1)).alias("rejections"), F.min("rejected_at").alias("first_rejected_at"), F.max("rejected_at").alias("last_rejected_at"), latest.alias("last")
    )
    later = changes.select(*row, "batch_minute", "is_update").join(documents.select(*row, "last_rejected_at"), row)
    settled = later.filter(F.col("batch_minute") > F.col("last_rejected_at")).groupBy(*row).agg(F.min(F.struct("batch_minute", "is_update")).alias("next"))
    loaded = od.clean_orders(changes).select("order_id").distinct().withColumn("in_clean", F.lit(True))
    order_id = jv.value(jv.parse(F.col("last.raw_row")), *jv.ORDER_FIELDS["order_id"])
    outcome = F.when(F.col("next").isNull(), "open").when(F.col("next.is_update"), "fixed").otherwise("deleted")
    return (
        documents.withColumn("order_id", order_id).join(settled, row, "left").join(loaded, "order_id", "left")
        .select(
            *row, "order_id", "rejections", "first_rejected_at", "last_rejected_at", F.col("last.error_message").alias("last_error"),
            outcome.alias("outcome"), F.col("next.batch_minute").alias("resolved_at"), F.coalesce("in_clean", F.lit(False)).alias("in_clean"),
        )
    )


# ---------------------------------------------------------------- erasure


def stored_tables(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The seven tables that hold customer data, and the change rows that they came from."""
    files, lines, _ = od.stage_tables(spark, folder)
    raw, changes = _orders_tables(spark, folder)
    accounts = checkpoint_state(spark, stage.landed_rows(files, lines, ROOT, "accounts"))
    return {
        "orders_raw": raw,
        "accounts_raw": accounts,
        "orders": od.clean_orders(changes),
        "customers": od.clean_customers(changes),
        "order_items": od.clean_items(changes),
        "rejected_records": od.dead_letters(changes),
        "accounts_scd2": acc.dimension(acc.typed_accounts(accounts)),
    }, changes


def erase_customer(tables: dict[str, DataFrame], changes: DataFrame, customer_id: int, to: str) -> DataFrame:
    """Write every table without the rows of one customer to a folder under ``to``; returns ``table_name, removed, kept``.

    Raw rows, clean rows and versions go by the customer they name.  Items
    and dead letters don't name one; they go with the documents that did, at
    any time: items by order id, dead letters by the change row they came from.
    """
    spark = changes.sparkSession

    def names(text: str, fields: dict) -> Column:
        return jv.value(jv.parse(F.col(text)), *fields["customer_id"]) == customer_id

    documents = changes.filter(names("raw_json", jv.ORDER_FIELDS)).select(
        F.col("batch_minute").alias("rejected_at"), "source_file", "line_no", jv.value(jv.parse(F.col("raw_json")), *jv.ORDER_FIELDS["order_id"]).alias("order_id")
    )
    documents = checkpoint_state(spark, documents)
    with_documents = {"order_items": ["order_id"], "rejected_records": ["rejected_at", "source_file", "line_no"]}
    by_value = {"orders_raw": names("raw_json", jv.ORDER_FIELDS), "accounts_raw": names("raw_json", jv.ACCOUNT_FIELDS)}
    counts = []
    for name, table in tables.items():
        if name in with_documents:
            keys = with_documents[name]
            marked = table.join(documents.select(*keys).distinct().withColumn("erased", F.lit(True)), keys, "left")
        else:
            marked = table.withColumn("erased", by_value[name] if name in by_value else F.col("customer_id") == customer_id)
        marked = checkpoint_state(spark, marked.withColumn("erased", F.coalesce("erased", F.lit(False))))
        marked.filter("NOT erased").select(*table.columns).write.parquet(f"{to}/{name}")
        counts.append((name, *marked.agg(F.count_if("erased"), F.count_if(~F.col("erased"))).first()))
    return spark.createDataFrame(counts, "table_name string, removed bigint, kept bigint")


def customer_erasure(spark: SparkSession, folder: str, customer_id: int = 1) -> DataFrame:
    """Rows that the erasure of one customer removes from each table; the tables without them go to a new folder."""
    return erase_customer(*stored_tables(spark, folder), customer_id, f"{ensure_checkpoint_dir(spark)}/erased-{uuid.uuid4()}")
