"""The orders feed: raw landing, change stream, clean tables and dead letters.

Each order document is split into three clean tables (orders, customers,
order items) by the change-aware merge of :mod:`landfall.operators.cdc_merge`,
and rows that break a business rule are appended to a dead-letter table
with one reason each.  The functions here take a stage folder (the Parquet
tables ``stage_files``, ``stage_lines`` and ``raw_edits``) and return the
final tables as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import json_values as jv
from landfall.functions import rules
from landfall.operators import cdc_merge
from landfall.sources import changes as chg
from landfall.sources import stage
from landfall.streaming.state import store_rows

# Root URI of the landing stage; paths are routed relative to it.
STAGE_ROOT = "s3://ridgeway-landing-01/stage/"

POSITION = ["arrived_at", "source_file", "line_no"]
ORDER_KEY = ["order_id"]
ORDER_VALUES = ["order_date", "status", "customer_id"]
CUSTOMER_KEY = ["customer_id"]
CUSTOMER_VALUES = ["name", "email", "country"]
ITEM_KEY = ["order_id", "item_id"]
ITEM_VALUES = ["product", "qty", "unit_price"]
DEAD_LETTER_COLUMNS = ["rejected_at", "source_file", "line_no", "item_no", "source_table", "error_message", "raw_row"]


def stage_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(stage_files, stage_lines, raw_edits)`` stored under ``folder``."""
    return (
        stage.read_table(spark, folder, "stage_files"),
        stage.read_table(spark, folder, "stage_lines"),
        stage.read_table(spark, folder, "raw_edits"),
    )


def landed_orders(spark: SparkSession, folder: str, root: str = STAGE_ROOT) -> DataFrame:
    """The raw orders table: every parsable line of every order object."""
    files, lines, _ = stage_tables(spark, folder)
    return stage.landed_rows(files, lines, root, "orders")


def with_texts(rows: DataFrame) -> DataFrame:
    """Add ``texts``, the texts of all fields of the document, to rows holding ``raw_json``."""
    return rows.select("*", jv.once(F.try_variant_get(jv.parse(F.col("raw_json")), "$", jv.DOCUMENT_TEXTS)).alias("texts"))


def read_documents(rows: DataFrame) -> DataFrame:
    """Store rows holding ``raw_json`` with their ``texts``.

    For plans that use the rows several times: each use then converts the
    fields that it needs and parses nothing.
    """
    return store_rows(rows.sparkSession, with_texts(rows))


def store_landed(spark: SparkSession, folder: str, texts: bool = True, root: str = STAGE_ROOT) -> DataFrame:
    """Store the raw orders table with ``edited`` (:func:`changes.mark_edited`) and, unless told not to, ``texts``."""
    files, lines, edits = stage_tables(spark, folder)
    objects = stage.feed_files(files, root, "orders")
    landed = stage.land_values(lines, objects, "$", jv.DOCUMENT_TEXTS, "texts") if texts else stage.land_lines(lines, objects)
    return store_rows(spark, chg.mark_edited(landed, edits))


def change_rows(landed: DataFrame, edits: DataFrame, unit: str = "minute") -> DataFrame:
    """The change stream of rows from :func:`store_landed`, with ``texts`` if they have them.

    Rows that no edit names are read from where they are stored; only what
    edits made of the others is parsed and stored anew.
    """
    plain = chg.inserts(landed.filter("NOT edited").drop("edited"), unit)
    edited = store_rows(landed.sparkSession, landed.filter("edited").select(*stage.LANDED_COLUMNS))
    changed = chg.change_stream(edited, edits, unit)
    return plain.unionByName(read_documents(changed) if "texts" in landed.columns else changed)


def typed_documents(rows: DataFrame, strict: bool = True) -> DataFrame:
    """Add the typed document fields to rows holding ``raw_json``, and the parsed ``doc`` VARIANT unless they have ``texts``."""
    fields = {**jv.ORDER_FIELDS, **{k: v for k, v in jv.CUSTOMER_FIELDS.items() if k != "customer_id"}}
    if "texts" in rows.columns:
        return rows.select("*", *jv.converted("texts", fields, strict))
    with_doc = rows.select("*", jv.once(jv.parse(F.col("raw_json"))).alias("doc"))
    return with_doc.select("*", *jv.values(F.col("doc"), fields, strict))


def typed_items(docs: DataFrame, strict: bool = True) -> DataFrame:
    """One row per element of ``$.items`` (when it is an array) with its 1-based ``item_no``."""
    read = "texts" in docs.columns
    elements = F.col("texts.items") if read else jv.array_elements(F.col("doc"), "$.items")
    exploded = docs.select("*", F.posexplode(elements).alias("item_pos", "elem")).withColumn("item_no", (F.col("item_pos") + 1).cast("int"))
    fields = jv.converted("elem", jv.ITEM_FIELDS, strict) if read else jv.values(F.col("elem"), jv.ITEM_FIELDS, strict)
    return exploded.select("*", *fields).drop("item_pos")


def clean_orders(changes: DataFrame, strict: bool = True, batch: str = "batch_minute") -> DataFrame:
    """Final clean orders after merging every batch of ``changes``."""
    docs = typed_documents(changes, strict)
    qualifying = docs.filter(rules.order_qualifies(F.col("order_id"), F.col("customer_id"), F.col("status")))
    return cdc_merge.replay(qualifying, ORDER_KEY, ORDER_VALUES, POSITION, batch).select(*ORDER_KEY, *ORDER_VALUES)


def customer_candidates(changes: DataFrame, strict: bool = True, batch: str = "batch_minute") -> DataFrame:
    """Qualifying customer change rows, de-duplicated within a batch on values and change kind."""
    return distinct_customers(typed_documents(changes, strict), batch)


def distinct_customers(docs: DataFrame, batch: str = "batch_minute") -> DataFrame:
    """The customer change rows of typed documents, de-duplicated like :func:`customer_candidates`."""
    docs = docs.filter(rules.customer_qualifies(F.col("customer_id"), F.col("email")))
    columns = [batch, *CUSTOMER_KEY, *CUSTOMER_VALUES, "action", "is_update"]
    updates = docs.filter("is_update").groupBy(*columns).agg(F.max(F.struct(*POSITION)).alias("pos"))
    # Only updates are ranked by position.
    others = docs.filter("NOT is_update").select(*columns).distinct()
    return updates.unionByName(others.withColumn("pos", F.lit(None).cast(updates.schema["pos"].dataType)))


def clean_customers(changes: DataFrame, strict: bool = True, batch: str = "batch_minute") -> DataFrame:
    """Final clean customers, from the customer object inside each order document."""
    cands = customer_candidates(changes, strict, batch)
    return cdc_merge.replay(cands, CUSTOMER_KEY, CUSTOMER_VALUES, ["pos"], batch).select(*CUSTOMER_KEY, *CUSTOMER_VALUES)


def item_candidates(changes: DataFrame, strict: bool = True) -> DataFrame:
    """Every item element that qualifies (quantity above zero, price not negative)."""
    items = typed_items(typed_documents(changes, strict), strict)
    return items.filter(rules.item_qualifies(F.col("qty"), F.col("unit_price")))


def clean_items(changes: DataFrame, strict: bool = True, batch: str = "batch_minute") -> DataFrame:
    """Final clean order items, merged on ``(order_id, item_id)``."""
    cands = item_candidates(changes, strict)
    return cdc_merge.replay(cands, ITEM_KEY, ITEM_VALUES, [*POSITION, "item_no"], batch).select(*ITEM_KEY, *ITEM_VALUES)


def _element(items: DataFrame) -> Column:
    """The element of typed items as a VARIANT."""
    if "doc" in items.columns:
        return F.col("elem")
    return F.get(jv.array_elements(jv.parse(F.col("raw_json")), "$.items"), F.col("item_no") - 1)


def dead_letters(changes: DataFrame, strict: bool = True, strict_nulls: bool = False) -> DataFrame:
    """Rejected documents and items of every ``INSERT`` change row, one reason each.

    Document rejects have ``item_no`` 0 and the document as ``raw_row``;
    item rejects carry the 1-based position and the element alone.
    """
    inserts = changes.filter(F.col("action") == F.lit("INSERT"))
    docs = typed_documents(inserts, strict)
    doc_reason = rules.document_reject_reason(
        F.col("order_id"), F.col("customer_id"), F.col("email"), F.col("status"), strict_nulls
    )
    doc_rejects = docs.select(
        F.col("batch_minute").alias("rejected_at"),
        "source_file",
        "line_no",
        F.lit(0).alias("item_no"),
        F.lit(rules.DOCUMENT_SOURCE).alias("source_table"),
        doc_reason.alias("error_message"),
        F.col("raw_json").alias("raw_row"),
    ).filter(F.col("error_message").isNotNull())
    items = typed_items(docs, strict)
    item_rejects = items.select(
        F.col("batch_minute").alias("rejected_at"),
        "source_file",
        "line_no",
        "item_no",
        F.lit(rules.ITEM_SOURCE).alias("source_table"),
        rules.item_reject_reason(F.col("qty"), F.col("unit_price"), strict_nulls).alias("error_message"),
        F.to_json(_element(items)).alias("raw_row"),
    ).filter(F.col("error_message").isNotNull())
    return doc_rejects.unionByName(item_rejects)


def has_cast_error(doc: Column) -> Column:
    """True when a document holds a value, of its own or of an item, that cannot convert to its column type."""
    doc_fields = {k: jv.ORDER_FIELDS[k] for k in ("order_id", "customer_id", "order_date")}
    elems = jv.array_elements(doc, "$.items")
    item_fields = {k: jv.ITEM_FIELDS[k] for k in ("item_id", "qty", "unit_price")}
    bad_item = F.exists(F.coalesce(elems, F.array().cast("array<variant>")), lambda e: jv.any_cast_failed(e, item_fields))
    return jv.any_cast_failed(doc, doc_fields) | bad_item


def cast_error_rows(changes: DataFrame) -> DataFrame:
    """``INSERT`` change rows holding a value that cannot convert to its column type.

    Under the lenient option these rows load nothing and are dead-lettered
    with ``Cast error`` instead of failing their batch.
    """
    inserts = changes.filter(F.col("action") == F.lit("INSERT"))
    docs = inserts.select("*", jv.once(jv.parse(F.col("raw_json"))).alias("doc"))
    return docs.filter(has_cast_error(F.col("doc"))).select(
        F.col("batch_minute").alias("rejected_at"),
        "source_file",
        "line_no",
        F.lit(rules.CAST_ERROR).alias("error_message"),
    )


def typed_changes(changes: DataFrame) -> DataFrame:
    """Change rows with all values of their document, read once, for jobs with several consumers.

    Adds the document's fields, ``items`` with the typed values of every
    element, its 1-based ``item_no`` and, where a rule rejects it,
    ``error_message`` and its text as ``raw_row``, and ``cast_error``: whether
    a value of the document or an item cannot convert to its column type.
    Such values read as NULL.
    """
    docs = typed_documents(with_texts(changes), strict=False)
    typed = lambda e: [jv.convert(e[name], t, strict=False).alias(name) for name, (_, t) in jv.ITEM_FIELDS.items()]
    elements = F.transform("texts.items", lambda e, i: F.struct((i + 1).alias("item_no"), *typed(e), e.alias("texts")))
    docs = docs.select("*", jv.once(elements).alias("elements"))

    def failed(pairs: list[tuple[Column, Column]]) -> Column:
        out = F.lit(False)
        for text, value in pairs:
            out = out | (text.isNotNull() & value.isNull())
        return out

    bad_item = F.coalesce(F.exists("elements", lambda x: failed([(x["texts"][c], x[c]) for c in ("item_id", "qty", "unit_price")])), F.lit(False))
    reason = lambda x: rules.item_reject_reason(x["qty"], x["unit_price"])
    items = F.transform(
        "elements",
        lambda x: F.struct(
            *[x[c].alias(c) for c in ("item_no", *jv.ITEM_FIELDS)], reason(x).alias("error_message"),
            F.when(reason(x).isNotNull(), F.to_json(F.get(jv.array_elements(jv.parse(F.col("raw_json")), "$.items"), x["item_no"] - 1))).alias("raw_row"),
        ),
    )
    bad_document = failed([(F.col("texts" + jv.ORDER_FIELDS[c][0][1:]), F.col(c)) for c in ("order_id", "order_date", "customer_id")])
    return docs.select("*", (bad_document | bad_item).alias("cast_error"), items.alias("items")).drop("texts", "elements")


def batch_runs(changes: DataFrame, strict: bool = True) -> DataFrame:
    """One record per minute with change rows: table sizes after it and rejects it added."""
    docs = typed_documents(changes, strict)
    orders = docs.filter(rules.order_qualifies(F.col("order_id"), F.col("customer_id"), F.col("status")))
    sizes = {
        "orders_after": cdc_merge.row_counts_by_batch(orders, ORDER_KEY, ORDER_VALUES, POSITION),
        "customers_after": cdc_merge.row_counts_by_batch(customer_candidates(changes, strict), CUSTOMER_KEY, CUSTOMER_VALUES, ["pos"]),
        "items_after": cdc_merge.row_counts_by_batch(item_candidates(changes, strict), ITEM_KEY, ITEM_VALUES, [*POSITION, "item_no"]),
    }
    runs = changes.groupBy("batch_minute").agg(F.count(F.lit(1)).alias("change_rows"))
    for name, df in sizes.items():
        runs = runs.join(df.withColumnRenamed("rows_after", name), "batch_minute", "left")
    rejects = dead_letters(changes, strict).groupBy(F.col("rejected_at").alias("batch_minute")).agg(F.count(F.lit(1)).alias("rejects_added"))
    runs = runs.join(rejects, "batch_minute", "left")
    upto = Window.orderBy("batch_minute").rowsBetween(Window.unboundedPreceding, 0)
    return runs.select(
        "batch_minute",
        "change_rows",
        *[F.coalesce(F.last(name, ignorenulls=True).over(upto), F.lit(0)).cast("bigint").alias(name) for name in sizes],
        F.coalesce("rejects_added", F.lit(0)).cast("bigint").alias("rejects_added"),
        F.lit("Load complete").alias("status"),
    )


def one_pass_changes(landed: DataFrame) -> DataFrame:
    """Every landed row as one ``INSERT``/false change row of a single batch."""
    return landed.select(
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz").alias("batch_minute"),
        "source_file",
        "line_no",
        F.lit("INSERT").alias("action"),
        F.lit(False).alias("is_update"),
        "raw_json",
        "arrived_at",
    )
