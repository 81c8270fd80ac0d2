"""Named queries over a stage folder.

Each function takes a Spark session and the folder holding the stage tables
(``stage_files``, ``stage_lines``, ``raw_edits`` as Parquet) and returns a
DataFrame.  They are the jobs and reports a data team runs on the landing
zone: the raw tables, the change stream, the clean tables and dead letters
of the orders feed, the account dimension and the reports built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import json_values as jv
from landfall.functions import rules
from landfall.functions.times import trunc_ntz
from landfall.operators import cdc_merge, ordering, scd2
from landfall.plans import accounts as acc
from landfall.plans import orders as od
from landfall.sources import changes as chg
from landfall.sources import stage
from landfall.streaming.state import checkpoint_state

ROOT = od.STAGE_ROOT
# The day incremental loading began: files that arrived earlier form the backfill and the initial load.
INCREMENTAL_START = "2026-06-01 00:00:00"
# Last day the daily merge covers.
DAILY_MERGE_LAST_DAY = "2026-06-28"
LANDED_SCHEMA = "source_file string, line_no int, raw_json string, arrived_at timestamp_ntz"


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def _changes(spark, folder):
    return od.change_rows(od.store_landed(spark, folder, texts=False), od.stage_tables(spark, folder)[2])


def _documents(spark, folder):
    # Staged once, like the staging table every consumer of a batch reads:
    # the merge, the rejects and the reports then share one copy of the
    # change rows instead of re-deriving them from the stage per use.
    return od.change_rows(od.store_landed(spark, folder), od.stage_tables(spark, folder)[2])


def _account_rows(spark, folder):
    return checkpoint_state(spark, acc.account_rows(spark, folder, ROOT))


def _landed_docs(spark, folder):
    return od.typed_documents(od.landed_orders(spark, folder, ROOT))


def _dimension(spark, folder):
    return acc.dimension(_account_rows(spark, folder))


def _scalar(df: DataFrame):
    return df.collect()[0][0]


# ---------------------------------------------------------------- stage


def stage_file_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Which feed loads each staged object: orders, accounts, both or neither."""
    files, _, _ = od.stage_tables(spark, folder)
    return stage.route_files(files, ROOT)


def stage_listing(spark: SparkSession, folder: str, prefix: str = "orders/") -> DataFrame:
    """Objects under one stage prefix with size and arrival time."""
    files, _, _ = od.stage_tables(spark, folder)
    return stage.list_prefix(files, ROOT, prefix)


def orders_raw_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The raw orders table: one row per parsable line of every order object."""
    return od.landed_orders(spark, folder, ROOT)


def accounts_raw_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The raw accounts table: one row per parsable line of every account object."""
    return acc.landed_accounts(spark, folder, ROOT)


def _backfill(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    files, lines, _ = od.stage_tables(spark, folder)
    try:
        return stage.backfill_rows(files, lines, ROOT, feed, INCREMENTAL_START)
    except stage.MalformedLineError:
        return spark.createDataFrame([], LANDED_SCHEMA)


def orders_backfill_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the one-off load of pre-existing order objects writes: all of them, or none
    when any line is malformed."""
    return _backfill(spark, folder, "orders")


def accounts_backfill_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the one-off load of pre-existing account objects writes: all or none."""
    return _backfill(spark, folder, "accounts")


def ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per routed object and feed: lines, landed, blank and malformed counts."""
    files, lines, _ = od.stage_tables(spark, folder)
    return stage.ingest_status(files, lines, ROOT)


# ---------------------------------------------------------------- change stream


def orders_change_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute change rows (inserts, update pairs, deletes) of the raw orders table."""
    return _changes(spark, folder).select(*chg.CHANGE_COLUMNS)


def pending_changes(
    spark: SparkSession, folder: str, last_consumed: str = "2026-06-14 12:00:00", now: str = "2026-06-14 13:00:00"
) -> DataFrame:
    """Change rows after the last consumed batch and up to ``now``, by kind, without consuming them."""
    ch = _changes(spark, folder)
    window = (F.col("batch_minute") > _ts(last_consumed)) & (F.col("batch_minute") <= _ts(now))
    return ch.filter(window).groupBy("action", "is_update").agg(F.count(F.lit(1)).alias("change_rows"))


def raw_changes_between(spark: SparkSession, folder: str, t1: str = "2026-06-10 00:00:00", t2: str = "2026-06-11 00:00:00") -> DataFrame:
    """Net change rows between two points in time, for a daily consumer."""
    files, lines, edits = od.stage_tables(spark, folder)
    landed = stage.landed_rows(files, lines, ROOT, "orders")
    return chg.changes_between(landed, edits, t1, t2).select("source_file", "line_no", "action", "is_update", "raw_json")


def raw_orders_state_at(spark: SparkSession, folder: str, t: str = "2026-06-15 00:00:00") -> DataFrame:
    """The raw orders table as it stood at ``t``, with the outside edits applied by then."""
    files, lines, edits = od.stage_tables(spark, folder)
    landed = stage.landed_rows(files, lines, ROOT, "orders")
    return chg.state_at(landed, edits, t)


def edit_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outside edits per day and action, and how many changed a landed order row."""
    files, lines, edits = od.stage_tables(spark, folder)
    landed = stage.landed_rows(files, lines, ROOT, "orders")
    applied = chg.applied_edits(landed, edits).select("edit_id", F.lit(1).alias("hit"))
    return (
        edits.join(applied, "edit_id", "left")
        .groupBy(F.to_date("edited_at").alias("day"), "action")
        .agg(F.count(F.lit(1)).alias("edits"), F.count("hit").alias("effective"))
        .withColumn("ineffective", F.col("edits") - F.col("effective"))
    )


# ---------------------------------------------------------------- clean tables


def orders_clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Final clean orders after the change-aware merge of every batch."""
    return od.clean_orders(_documents(spark, folder))


def orders_clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Final clean customers, from the customer object of each order document."""
    return od.clean_customers(_documents(spark, folder))


def orders_clean_items(spark: SparkSession, folder: str) -> DataFrame:
    """Final clean order items, merged on order and item id."""
    return od.clean_items(_documents(spark, folder))


def orders_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected document and item with one reason and its batch time."""
    return od.dead_letters(_documents(spark, folder)).select(*od.DEAD_LETTER_COLUMNS)


def orders_batch_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One record per orders run with the table sizes it left behind."""
    return od.batch_runs(_documents(spark, folder))


def orders_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders under the upsert option: a re-sent known order replaces the stored row."""
    docs = od.typed_documents(_documents(spark, folder))
    q = docs.filter(rules.order_qualifies(F.col("order_id"), F.col("customer_id"), F.col("status")))
    return cdc_merge.upsert_replay(q, od.ORDER_KEY, od.ORDER_VALUES, od.POSITION).select(*od.ORDER_KEY, *od.ORDER_VALUES)


def orders_scd2_dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders when each batch is first cut to the newest document of every order."""
    docs = od.typed_documents(_documents(spark, folder))
    good = docs.filter(rules.order_qualifies(F.col("order_id"), F.col("customer_id"), F.col("status")))
    columns = ["batch_minute", *od.ORDER_KEY, *od.ORDER_VALUES, "action", "is_update", *od.POSITION]
    rest = [c for c in columns if c not in ("batch_minute", "order_id", "action")]
    newest = good.filter("action = 'INSERT'").groupBy("batch_minute", "order_id", "action").agg(
        F.max_by(F.struct(*rest), F.struct(*od.POSITION)).alias("r")
    )
    rows = newest.select("batch_minute", "order_id", "action", "r.*").unionByName(good.filter("action = 'DELETE'").select(*columns))
    return cdc_merge.replay(rows, od.ORDER_KEY, od.ORDER_VALUES, od.POSITION).select(*od.ORDER_KEY, *od.ORDER_VALUES)


def orders_daily_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders when the merge runs once a day on the day's net changes."""
    daily = od.change_rows(od.store_landed(spark, folder), od.stage_tables(spark, folder)[2], "day")
    return od.clean_orders(daily.filter(F.col("batch_minute") <= _ts(DAILY_MERGE_LAST_DAY)))


def cast_error_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters of the lenient cast option: documents holding a value that cannot convert."""
    return od.cast_error_rows(_changes(spark, folder))


def dead_letters_strict_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters under the option that also rejects a missing status, quantity or price."""
    return od.dead_letters(_documents(spark, folder), strict_nulls=True).select(
        "rejected_at", "source_file", "line_no", "item_no", "source_table", "error_message"
    )


# ---------------------------------------------------------------- one full reload


def _one_pass(spark, folder):
    return od.one_pass_changes(od.landed_orders(spark, folder, ROOT))


def typed_orders_one_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders rebuilt from the whole raw table as one batch into an empty table.

    With a single batch of plain inserts the merge inserts every qualifying
    row, so the qualifying filter alone is the result.
    """
    docs = od.typed_documents(_one_pass(spark, folder))
    q = docs.filter(rules.order_qualifies(F.col("order_id"), F.col("customer_id"), F.col("status")))
    return q.select(*od.ORDER_KEY, *od.ORDER_VALUES)


def typed_items_one_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Every qualifying item element of every raw document, as one full reload flattens them."""
    return od.item_candidates(_one_pass(spark, folder)).select(*od.ITEM_KEY, *od.ITEM_VALUES)


def customer_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer records carried by the raw documents, compared exactly."""
    docs = od.typed_documents(_one_pass(spark, folder))
    return docs.filter(rules.customer_qualifies(F.col("customer_id"), F.col("email"))).select(
        *od.CUSTOMER_KEY, *od.CUSTOMER_VALUES
    ).distinct()


def rejects_one_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters one full reload of the raw orders table produces."""
    return od.dead_letters(_one_pass(spark, folder)).select("source_file", "line_no", "item_no", "source_table", "error_message")


def row_conservation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of documents and items loaded only, rejected only, both and neither."""
    docs = od.typed_documents(_one_pass(spark, folder))
    loaded = rules.order_qualifies(F.col("order_id"), F.col("customer_id"), F.col("status"))
    rejected = rules.document_reject_reason(F.col("order_id"), F.col("customer_id"), F.col("email"), F.col("status")).isNotNull()
    items = od.typed_items(docs)
    i_loaded = rules.item_qualifies(F.col("qty"), F.col("unit_price"))
    i_rejected = rules.item_reject_reason(F.col("qty"), F.col("unit_price")).isNotNull()

    def outcome(l, r):
        return F.when(l & r, "both").when(l, "loaded_only").when(r, "rejected_only").otherwise("neither")

    counted = (
        docs.select(F.lit("document").alias("level"), outcome(loaded, rejected).alias("outcome"))
        .unionByName(items.select(F.lit("item").alias("level"), outcome(i_loaded, i_rejected).alias("outcome")))
        .groupBy("level", "outcome")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = spark.createDataFrame(
        [(lv, oc) for lv in ("document", "item") for oc in ("loaded_only", "rejected_only", "both", "neither")],
        "level string, outcome string",
    )
    return grid.join(counted, ["level", "outcome"], "left").select(
        "level", "outcome", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


# ---------------------------------------------------------------- reports on clean tables


def _order_items(spark, folder):
    ch = _documents(spark, folder)
    return od.clean_orders(ch), od.clean_items(ch)


def order_value_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders, matched item rows, units and gross value of the clean tables."""
    orders, items = _order_items(spark, folder)
    it = items.select(F.col("order_id").alias("i_order_id"), "qty", "unit_price")
    j = orders.filter(F.col("order_date").isNotNull()).join(it, F.col("order_id") == F.col("i_order_id"), "left")
    return j.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("i_order_id").alias("item_rows"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.col("qty") * F.col("unit_price")), F.lit(0)).cast("decimal(38,2)").alias("gross"),
    )


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: clean orders, first and last order date and gross value."""
    orders, items = _order_items(spark, folder)
    value = items.groupBy("order_id").agg(F.sum(F.col("qty") * F.col("unit_price")).alias("value"))
    j = orders.filter(F.col("customer_id").isNotNull()).join(value, "order_id", "left")
    return j.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)").alias("gross"),
    )


def top_products_by_units(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """The products with the most units in the clean items (ties at the boundary included)."""
    items = od.clean_items(_documents(spark, folder))
    per = items.groupBy("product").agg(F.sum("qty").alias("units"), F.count(F.lit(1)).alias("item_rows"))
    return ordering.top_ranked(per, F.col("units"), limit).select("rank", "product", F.col("units").cast("bigint"), "item_rows")


def country_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customer rows and distinct customers per stored country text."""
    c = od.clean_customers(_documents(spark, folder))
    return c.groupBy("country").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers"))


def orders_missing_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders whose customer is not in the clean customers table."""
    ch = _documents(spark, folder)
    return od.clean_orders(ch).join(od.clean_customers(ch).select("customer_id"), "customer_id", "left_anti").select(
        *od.ORDER_KEY, *od.ORDER_VALUES
    )


def items_without_order(spark: SparkSession, folder: str) -> DataFrame:
    """Clean items whose order is not in the clean orders table."""
    orders, items = _order_items(spark, folder)
    return items.join(orders.select("order_id"), "order_id", "left_anti").select(*od.ITEM_KEY, *od.ITEM_VALUES)


def product_price_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Products sold at more than one unit price."""
    items = od.clean_items(_documents(spark, folder)).filter(F.col("product").isNotNull())
    return (
        items.groupBy("product")
        .agg(
            F.count_distinct("unit_price").alias("prices"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            F.count(F.lit(1)).alias("item_rows"),
        )
        .filter("prices > 1")
    )


def sorted_clean_items(spark: SparkSession, folder: str) -> DataFrame:
    """Clean items in composite key order (nulls last) with their position."""
    items = od.clean_items(_documents(spark, folder))
    orders = [F.col("order_id").asc_nulls_last(), F.col("item_id").asc_nulls_last()]
    out = ordering.positions(items, ["order_id", "item_id"], orders)
    return out.select("pos", *od.ITEM_KEY, *od.ITEM_VALUES).orderBy("pos")


def recent_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters newest first; rows of one batch share a rank."""
    dl = od.dead_letters(_documents(spark, folder))
    out = ordering.positions(dl, ["rejected_at"], [F.col("rejected_at").desc()], name="rank")
    return out.select("rank", "rejected_at", "source_file", "line_no", "item_no", "source_table", "error_message").orderBy("rank")


def dead_letter_reasons_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily dead-letter counts per source table and reason."""
    dl = od.dead_letters(_documents(spark, folder))
    return dl.groupBy(F.to_date("rejected_at").alias("day"), "source_table", "error_message").agg(
        F.count(F.lit(1)).alias("rejects"), F.count_distinct("source_file", "line_no").alias("documents")
    )


def reject_rate_monitor(spark: SparkSession, folder: str, limit: float = 2.0) -> DataFrame:
    """Hourly rejects per reason against the previous hour, flagged above ``limit`` times it."""
    dl = od.dead_letters(_documents(spark, folder))
    hourly = dl.groupBy(trunc_ntz("hour", "rejected_at").alias("hour"), "error_message").agg(F.count(F.lit(1)).alias("n"))
    everywhere = Window.partitionBy()
    spans = hourly.select(
        "error_message", F.min("hour").over(everywhere).alias("lo"), F.max("hour").over(everywhere).alias("hi")
    ).distinct()
    grid = spans.select("error_message", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = grid.join(hourly, ["hour", "error_message"], "left").select(
        "hour", "error_message", F.coalesce("n", F.lit(0)).cast("bigint").alias("rejects")
    )
    w = Window.partitionBy("error_message").orderBy("hour")
    out = filled.withColumn("previous", F.lag("rejects").over(w))
    return out.withColumn(
        "alert",
        (F.col("rejects") >= 10) & F.col("previous").isNotNull() & (F.col("rejects") > F.lit(limit) * F.col("previous")),
    ).withColumn("alert", F.coalesce("alert", F.lit(False)))


def top_customers_share(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Customers ranked by clean order count with their share of all orders."""
    orders = checkpoint_state(spark, od.clean_orders(_documents(spark, folder)))
    n = _scalar(orders.agg(F.count(F.lit(1))))
    per = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    top = ordering.top_ranked(per, F.col("orders"), limit)
    return top.select("rank", "customer_id", "orders", (F.col("orders") / F.lit(max(n, 1))).cast("double").alias("share"))


def table_counts(spark: SparkSession, folder: str, last_run: str | None = None) -> DataFrame:
    """Final row counts of the raw, pending and clean tables.

    Change rows after ``last_run`` are pending; without it every batch has run.
    """
    files, lines, _ = od.stage_tables(spark, folder)
    landed = stage.landed_rows(files, lines, ROOT, "orders")
    ch = _documents(spark, folder)
    pending = ch.filter(F.col("batch_minute") > _ts(last_run)) if last_run else ch.limit(0)
    parts = [
        ("orders_raw", landed),
        ("accounts_raw", stage.landed_rows(files, lines, ROOT, "accounts")),
        ("orders_pending", pending),
        ("orders", od.clean_orders(ch)),
        ("customers", od.clean_customers(ch)),
        ("order_items", od.clean_items(ch)),
        ("rejected_records", od.dead_letters(ch)),
        ("accounts_scd2", _dimension(spark, folder)),
    ]
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def approx_distinct_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers per order day, counted in two stages: day and customer, then day.

    The first stage shrinks to one row per customer and day before the second
    shuffle, so a day with many orders costs no more than its customers.
    """
    orders = od.clean_orders(_documents(spark, folder)).filter(F.col("order_date").isNotNull()).withColumn("day", F.to_date("order_date"))
    by_customer = orders.groupBy("day", "customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return by_customer.groupBy("day").agg(F.count("customer_id").alias("customers"), F.sum("orders").alias("orders"))


def approx_order_value_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per status."""
    orders, items = _order_items(spark, folder)
    value = items.groupBy("order_id").agg(F.sum(F.col("qty") * F.col("unit_price")).cast("double").alias("value"))
    j = orders.join(value, "order_id")
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return j.groupBy("status").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "status", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# ---------------------------------------------------------------- reports on raw documents


def duplicate_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids landed more than once: copies, distinct texts and files, first and last arrival."""
    docs = _landed_docs(spark, folder).filter(F.col("order_id").isNotNull())
    return (
        docs.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("raw_json").alias("texts"),
            F.count_distinct("source_file").alias("files"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .filter("copies >= 2")
    )


def customer_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose documents disagree on name, email or country."""
    docs = _landed_docs(spark, folder).filter(F.col("customer_id").isNotNull())
    email_ci = F.regexp_replace(F.lower("email"), r"^\s+|\s+$", "")
    return (
        docs.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.count_distinct("name").alias("names"),
            F.count_distinct("email").alias("emails"),
            F.count_distinct("country").alias("countries"),
            F.count_distinct(email_ci).alias("emails_ci"),
        )
        .filter("names > 1 OR emails > 1 OR countries > 1")
    )


def late_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed documents by whole days between order date and arrival."""
    docs = _landed_docs(spark, folder).filter(F.col("order_date").isNotNull())
    micros = F.expr("timestampdiff(MICROSECOND, order_date, arrived_at)")
    days = F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
    return docs.groupBy(days.alias("days_late")).agg(
        F.count(F.lit(1)).alias("docs"), F.count_distinct("order_id").alias("orders")
    )


def item_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose items repeat an item id or lack one."""
    docs = _landed_docs(spark, folder)
    elems = jv.array_elements(F.col("doc"), "$.items")
    ids = F.transform(elems, lambda e: jv.value(e, "$.item_id", "bigint"))
    docs = docs.select("source_file", "line_no", "order_id", jv.once(ids).alias("ids")).filter(F.col("ids").isNotNull())
    # In order, so that equal ids are neighbours.
    known = F.sort_array(F.filter("ids", lambda x: x.isNotNull()))
    docs = docs.select("*", jv.once(known).alias("known"))
    repeats = F.filter("known", lambda x, i: x == F.get("known", i - 1))
    return docs.select(
        "source_file",
        "line_no",
        "order_id",
        F.size("ids").cast("bigint").alias("elements"),
        (F.size("ids") - F.size("known")).cast("bigint").alias("null_ids"),
        F.size(F.array_distinct(repeats)).cast("bigint").alias("repeated_ids"),
    ).filter("null_ids > 0 OR repeated_ids > 0")


def items_per_order_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many item elements landed documents carry; -1 for a missing or non-array value."""
    docs = _landed_docs(spark, folder)
    n = F.coalesce(F.size(jv.array_elements(F.col("doc"), "$.items")), F.lit(-1)).cast("bigint")
    return docs.groupBy(n.alias("n_items")).agg(F.count(F.lit(1)).alias("docs"))


def approx_top_customers(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of the landed documents.

    Per-customer counts are exact: map-side partial aggregation already
    reduces each partition to one row per customer before the shuffle.
    """
    docs = _landed_docs(spark, folder).filter(F.col("customer_id").isNotNull())
    per = checkpoint_state(spark, docs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("docs")))
    n = _scalar(per.agg(F.sum("docs"))) or 0
    return per.filter(F.col("docs") >= F.lit(share * n)).select(
        "customer_id", "docs", (F.col("docs") / F.lit(max(n, 1))).cast("double").alias("share")
    )


def customer_latest_profile(spark: SparkSession, folder: str, t: str = "2026-06-29 00:00:00") -> DataFrame:
    """Latest name, email and country per customer from the raw documents after all edits."""
    state = raw_orders_state_at(spark, folder, t)
    docs = od.typed_documents(state).filter(F.col("customer_id").isNotNull())
    pos = F.struct("arrived_at", "source_file", "line_no")
    return docs.groupBy("customer_id").agg(
        F.max_by(F.struct("name", "email", "country"), pos).alias("p"), F.count(F.lit(1)).alias("docs")
    ).select("customer_id", "p.name", "p.email", "p.country", "docs")


def landed_orders_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Landed documents, item elements, distinct customers and customer 1's share per arrival hour."""
    docs = _landed_docs(spark, folder)
    return hourly_landing_report(docs)


def hourly_landing_report(docs: DataFrame) -> DataFrame:
    """Per arrival hour of typed landed documents: docs, item elements, customers and hot share."""
    n_items = F.coalesce(F.size(jv.array_elements(F.col("doc"), "$.items")), F.lit(0))
    return docs.groupBy(trunc_ntz("hour", "arrived_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum(n_items).cast("bigint").alias("item_elements"),
        F.count_distinct("customer_id").alias("customers"),
        (F.count_if(F.col("customer_id") == 1) / F.count(F.lit(1))).cast("double").alias("hot_share"),
    )


# ---------------------------------------------------------------- histories from the change stream


def order_status_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of order status, one version per status change, batch by batch."""
    docs = od.typed_documents(_documents(spark, folder)).filter(F.col("action") == F.lit("INSERT"))
    q = docs.filter(rules.order_qualifies(F.col("order_id"), F.col("customer_id"), F.col("status")))
    rows = q.select("order_id", "status", "customer_id", "order_date", "batch_minute")
    v = scd2.replay(rows, "order_id", ["status"], "batch_minute", "batch_minute")
    return v.select("order_id", "status", "customer_id", "order_date", "valid_from", "valid_to", "is_current")


def customer_scd2_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of customer name, email and country as the documents carry them."""
    cands = od.customer_candidates(_documents(spark, folder)).filter(F.col("action") == F.lit("INSERT"))
    rows = cands.select("customer_id", "name", "email", "country", "batch_minute")
    v = scd2.replay(rows, "customer_id", ["name", "email", "country"], "batch_minute", "batch_minute")
    return v.select("customer_id", "name", "email", "country", "valid_from", "valid_to", "is_current")


# ---------------------------------------------------------------- accounts


def accounts_scd2_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Final type 2 account dimension over every batch of landed account records."""
    return _dimension(spark, folder)


def accounts_scd2_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Seed versions from the account records that landed before incremental loading began."""
    return acc.initial_load(_account_rows(spark, folder), INCREMENTAL_START)


def accounts_batch_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One record per accounts run: rows in, versions closed and opened, sizes after."""
    return acc.batch_runs(_account_rows(spark, folder))


def scd2_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All, current and expired versions of the account dimension."""
    return scd2.version_counts(_dimension(spark, folder))


def scd2_key_history(spark: SparkSession, folder: str, account_id: int | None = None) -> DataFrame:
    """Version history of one account (default: the smallest account id), oldest first."""
    dim = checkpoint_state(spark, _dimension(spark, folder))
    if account_id is None:
        account_id = _scalar(dim.agg(F.min("account_id")))
    h = scd2.key_history(dim, "account_id", account_id)
    return h.select("version_no", "account_id", "status", "balance", "branch", "valid_from", "valid_to", "is_current")


def scd2_as_of(spark: SparkSession, folder: str, t: str = "2026-06-10") -> DataFrame:
    """Every account as of ``t`` (a bare date means midnight)."""
    return scd2.as_of(_dimension(spark, folder), t).select(*acc.DIMENSION_COLUMNS)


def scd2_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current versions of all accounts."""
    return scd2.current(_dimension(spark, folder)).select(*acc.DIMENSION_COLUMNS)


def typed_accounts_one_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Typed values of every raw account row, unchecked."""
    return _account_rows(spark, folder).select("source_file", "line_no", *acc.ACCOUNT_VALUES, "updated_at")


def account_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Newest record of each account across all landed records."""
    return acc.latest_per_key(_account_rows(spark, folder))


def scd1_accounts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 account table after every batch: overwrite on match, insert otherwise."""
    return acc.scd1_upsert(_account_rows(spark, folder))


def scd2_null_safe_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Account dimension where a change to or from NULL is a real change."""
    return acc.dimension(_account_rows(spark, folder), null_safe=True)


def scd2_dedupe_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Account dimension keeping only each account's newest record per batch."""
    return acc.dimension(_account_rows(spark, folder), dedupe=True)


def scd2_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Account records the late-data option refuses: older than the account's current version."""
    return acc.late_rows(_account_rows(spark, folder))


def account_current_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Current accounts, versions and total balance per branch and account type."""
    cur = scd2.current(_dimension(spark, folder))
    return cur.groupBy("branch", "account_type").agg(
        F.count_distinct("account_id").alias("accounts"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("balance").cast("decimal(38,2)").alias("balance"),
    )


def _at_midnights(dim: DataFrame, first: str, last: str) -> DataFrame:
    """The versions in force at each midnight from ``first`` to ``last``, given as ``as_of``.

    Each version is expanded to the midnights it covers (at most the days of
    the span), so no version is compared with a separate calendar table.
    """
    dim = dim.filter(F.col("valid_from").isNotNull())
    lo, hi = _ts(first), _ts(last)
    start = F.greatest(trunc_ntz("day", F.col("valid_from") + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND")), lo)
    end_excl = F.coalesce(F.col("valid_to"), hi + F.expr("INTERVAL 1 DAY"))
    stop = F.least(trunc_ntz("day", end_excl - F.expr("INTERVAL 1 MICROSECOND")), hi)
    expanded = dim.withColumn("_a", start).withColumn("_b", stop).filter(F.col("_a") <= F.col("_b"))
    days = expanded.withColumn("as_of", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 DAY")))).drop("_a", "_b")
    return days.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("as_of")))


def account_balance_history(spark: SparkSession, folder: str, first_day: str = "2026-06-01", last_day: str = "2026-06-28") -> DataFrame:
    """Balance of every account at each midnight, to reconcile with ledger totals.

    An account with several versions in force counts once, with the newest;
    ``versions`` tells how many there were.
    """
    days = _at_midnights(_dimension(spark, folder).filter(F.col("account_id").isNotNull()), first_day, last_day)
    open_end = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    newest = F.struct("valid_from", F.coalesce("valid_to", open_end).alias("valid_to"), "balance")
    return days.groupBy(F.to_date("as_of").alias("day"), "account_id").agg(
        F.max(newest)["balance"].alias("balance"), F.count(F.lit(1)).alias("versions")
    )


def account_daily_snapshot(spark: SparkSession, folder: str, first: str = "2026-06-01", last: str = "2026-06-28") -> DataFrame:
    """Accounts per status and their balance at each midnight from ``first`` to ``last``."""
    snaps = _at_midnights(_dimension(spark, folder), first, last)
    return snaps.groupBy("as_of", "status").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("balance").cast("decimal(38,2)").alias("balance"),
    )


def account_changes_between(spark: SparkSession, folder: str, t1: str = "2026-06-07", t2: str = "2026-06-14") -> DataFrame:
    """Accounts added, removed or changed between the as-of states at ``t1`` and ``t2``."""
    dim = checkpoint_state(spark, _dimension(spark, folder).filter(F.col("account_id").isNotNull()))
    tup = F.struct("status", "balance", "branch", "account_type", "customer_id")

    def side(t, n, s):
        return scd2.as_of(dim, t).groupBy("account_id").agg(
            F.count(F.lit(1)).alias(n), F.to_json(F.array_sort(F.collect_set(tup))).alias(s)
        )

    j = side(t1, "versions_before", "a").join(side(t2, "versions_after", "b"), "account_id", "full")
    change = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").when(F.col("a") != F.col("b"), "changed")
    return j.select(
        "account_id",
        change.alias("change"),
        F.coalesce("versions_before", F.lit(0)).cast("bigint").alias("versions_before"),
        F.coalesce("versions_after", F.lit(0)).cast("bigint").alias("versions_after"),
    ).filter(F.col("change").isNotNull())


def account_change_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """For consecutive versions of each account, which tracked values changed."""
    dim = _dimension(spark, folder).filter(F.col("account_id").isNotNull())
    w = Window.partitionBy("account_id").orderBy(
        "valid_from", F.col("valid_to").asc_nulls_last(), "balance", "status", "branch"
    )
    out = dim.select(
        "account_id",
        "valid_from",
        *[F.lag(c).over(w).alias(f"p_{c}") for c in ("status", "balance", "branch", "account_type")],
        "status",
        "balance",
        "branch",
        "account_type",
        F.row_number().over(w).alias("_n"),
    ).filter("_n > 1")
    return out.select(
        "account_id",
        "valid_from",
        *[(~F.col(c).eqNullSafe(F.col(f"p_{c}"))).alias(f"{n}_changed") for c, n in (("status", "status"), ("balance", "balance"), ("branch", "branch"), ("account_type", "type"))],
    )


def account_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Total hours accounts spent in each status, from closed versions."""
    dim = _dimension(spark, folder).filter(
        F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull() & (F.col("valid_to") >= F.col("valid_from"))
    )
    hours = F.expr("timestampdiff(MICROSECOND, valid_from, valid_to)") / F.lit(3_600_000_000.0)
    return dim.groupBy("status").agg(
        F.count(F.lit(1)).alias("versions"), F.sum(hours).cast("double").alias("hours"), F.count_distinct("account_id").alias("accounts")
    )


def scd2_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of broken invariants in the account dimension, one row per check."""
    return scd2.integrity_report(_dimension(spark, folder), "account_id")
