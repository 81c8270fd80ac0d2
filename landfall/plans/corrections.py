"""Jobs that mend what reached the landing zone damaged, late or by mistake.

Each query takes a Spark session and the folder of the stage tables, like
those of :mod:`landfall.plans.queries`.  The tables that a job writes go to a
new folder beside the session's checkpoints.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import json_values as jv
from landfall.functions import rules
from landfall.functions.json_damage import examine
from landfall.operators import bitemporal, cdc_merge
from landfall.plans import accounts as acc
from landfall.plans import orders as od
from landfall.plans.audits import END, table_drift
from landfall.plans.queries import ROOT
from landfall.sources import changes as chg
from landfall.sources import stage
from landfall.streaming import loads
from landfall.streaming.state import checkpoint_state, ensure_checkpoint_dir, store_rows
from landfall.streaming.tables import remove_folder

RECORD_ID = {"orders": "order_id", "accounts": "account_id"}


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4()}"


def write_all(tables: dict[str, DataFrame], under: str) -> str:
    """Write every table to its own folder in a new one under ``under``, or none; returns the new folder."""
    spark = next(iter(tables.values())).sparkSession
    made = f"{under}/tables-{uuid.uuid4()}"
    try:
        for name, table in tables.items():
            table.write.parquet(f"{made}/{name}")
    except Exception:
        remove_folder(spark, made)
        raise
    return made


# ---------------------------------------------------------------- malformed lines


def quarantined(lines: DataFrame, objects: DataFrame, feed: str) -> DataFrame:
    """Malformed lines of ``objects`` with their damage, the record they held and whether it arrived intact elsewhere."""
    member = RECORD_ID[feed]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [examine(text, member) for text in batch.column("raw_line").to_pylist()]
            damage, value = ([f[i] for f in found] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(damage, pa.string()), pa.array(value, pa.string())], [*batch.schema.names, "damage", "value"])

    skipped = stage.skipped_lines(lines, objects).select("path", F.col("line_no").cast("int").alias("line_no"), "raw_line")
    looked = skipped.mapInArrow(look, "path string, line_no int, raw_line string, damage string, value string")

    def read_id(text):
        return jv.value(jv.parse(text), f"$.{member}", "bigint", strict=False)

    held = read_id(F.concat(F.lit(f'{{"{member}":'), "value", F.lit("}")))
    landed = stage.land_lines(lines, objects).select(read_id(F.col("raw_json")).alias("record_id")).distinct().withColumn("there", F.lit(True))
    return looked.withColumn("record_id", held).join(landed, "record_id", "left").select(
        "path", "line_no", F.lit(feed).alias("feed"), "raw_line", "damage", "record_id",
        F.when(F.col("record_id").isNotNull(), F.coalesce("there", F.lit(False))).alias("arrived"),
    )


def malformed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that landing skips as malformed, so that no record is lost unseen.

    The lines are appended to a quarantine table; all others land as before.
    """
    files, lines, _ = od.stage_tables(spark, folder)
    to = _new_folder(spark, "quarantine")
    for feed in stage.FEED_PATTERNS:
        quarantined(lines, stage.feed_files(files, ROOT, feed), feed).write.mode("append").parquet(to)
    return spark.read.parquet(to)


# ---------------------------------------------------------------- rejected orders


def repair_statuses(raw: DataFrame, clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the order documents of ``raw`` that only their status keeps out of ``clean``, and merge them.

    A status is repaired when trimming spaces and turning a to z into capitals
    makes it a valid one.  Returns what became of each document and the clean
    orders with the repaired ones.  Orders that the table knows stay as they
    are, so a second run loads nothing.
    """
    docs = od.typed_documents(raw)
    reason = rules.document_reject_reason(*[F.col(c) for c in ("order_id", "customer_id", "email", "status")])
    tidy = F.translate(F.trim("status"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    rejected = docs.filter(reason == rules.INVALID_STATUS).withColumn("repaired_status", F.when(tidy.isin(*rules.VALID_ORDER_STATUSES), tidy))
    rejected = checkpoint_state(raw.sparkSession, rejected.select(*od.POSITION, *od.ORDER_KEY, *od.ORDER_VALUES, "repaired_status"))
    batch = rejected.filter("repaired_status IS NOT NULL").withColumns({"status": F.col("repaired_status"), "action": F.lit("INSERT"), "is_update": F.lit(False)})
    merged = cdc_merge.merge_batch(clean, batch, od.ORDER_KEY, od.ORDER_VALUES, od.POSITION)
    known = clean.select("order_id").distinct().withColumn("known", F.lit(True))
    outcome = F.when(F.col("repaired_status").isNull(), "unrepairable").when(F.col("known"), "known").otherwise("loaded")
    report = rejected.join(known, "order_id", "left").select("source_file", "line_no", "order_id", "status", "repaired_status", outcome.alias("outcome"))
    return report, merged


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """What became of the orders rejected for their status, once case and padding are repaired.

    The clean orders with the repaired ones are written to a new folder.
    """
    files, lines, edits = od.stage_tables(spark, folder)
    landed = store_rows(spark, stage.landed_rows(files, lines, ROOT, "orders"))
    clean = checkpoint_state(spark, od.clean_orders(od.read_documents(chg.change_stream(landed, edits))))
    report, merged = repair_statuses(chg.state_at(landed, edits, END), clean)
    write_all({"orders": merged}, _new_folder(spark, "repaired"))
    return report


# ---------------------------------------------------------------- faulty deliveries


def clean_tables(landed: DataFrame, edits: DataFrame) -> dict[str, DataFrame]:
    """The three clean tables after all arrivals and edits of a raw orders table."""
    changes = od.read_documents(chg.change_stream(landed, edits))
    return {"orders": od.clean_orders(changes), "customers": od.clean_customers(changes), "order_items": od.clean_items(changes)}


def recall(landed: DataFrame, edits: DataFrame, objects: DataFrame, to: str) -> DataFrame:
    """Take ``objects`` (``path``) back from the orders feed; returns the keys of the clean tables that this changes.

    Writes the raw orders without the rows of these objects, and the clean
    tables as they would be had the objects and all edits of their lines never
    existed, to a new folder under ``to``.  The objects are withdrawn from the load
    record there, so no ingest into ``to`` loads them again.
    """
    spark = landed.sparkSession
    kept = store_rows(spark, landed.join(objects.select(F.col("path").alias("source_file")), "source_file", "left_anti").select(*landed.columns))
    # Edits of lines that aren't there change nothing.
    before, after = clean_tables(landed, edits), clean_tables(kept, edits)
    made = write_all({"orders_raw": kept} | after, to)
    loads.withdraw(objects, to, "orders")
    change = F.when(F.col("reload_rows") == 0, "removed").when(F.col("clean_rows") == 0, "added").otherwise("changed")
    out = None
    for name, keys in (("orders", od.ORDER_KEY), ("customers", od.CUSTOMER_KEY), ("order_items", od.ITEM_KEY)):
        drift = table_drift(before[name], spark.read.parquet(f"{made}/{name}"), keys, repeats=True)
        item = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("bigint")
        part = drift.select(
            F.lit(name).alias("table_name"), F.col(keys[0]).alias("id"), item.alias("item_id"), change.alias("change"),
            F.col("clean_rows").alias("rows_before"), F.col("reload_rows").alias("rows_after"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def faulty_delivery_recall(spark: SparkSession, folder: str, bad_from: str = "2026-05-21 00:00:00", bad_to: str = "2026-06-04 00:00:00") -> DataFrame:
    """Keys of the clean tables that change when the order objects of a faulty delivery are taken back."""
    files, lines, edits = od.stage_tables(spark, folder)
    landed = store_rows(spark, stage.landed_rows(files, lines, ROOT, "orders"))
    when = F.col("last_modified")
    bad = stage.feed_files(files, ROOT, "orders").filter((when >= F.lit(bad_from).cast("timestamp_ntz")) & (when < F.lit(bad_to).cast("timestamp_ntz")))
    return recall(landed, edits, bad, _new_folder(spark, "recall"))


# ---------------------------------------------------------------- late account records


def accounts_bitemporal_history(spark: SparkSession, folder: str) -> DataFrame:
    """What was true of every account when, and since when it was known.

    Late records correct the history, while a report for an earlier minute
    still finds what was known then.
    """
    rows = acc.account_rows(spark, folder, ROOT)
    order = ["arrived_at", "source_file", "line_no"]
    return bitemporal.known_versions(rows, "account_id", acc.ACCOUNT_VALUES[1:], acc.TRACKED, "batch_minute", "updated_at", order)
