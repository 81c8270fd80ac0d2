"""Change capture on the raw orders table.

Landed rows are only ever appended by the ingest, but outside edits may
later replace a row's text (``UPDATE``) or remove it (``DELETE``).  Edits are
given as ``edit_id, path, line_no, action, new_line, edited_at``.

Rules shared by every function here:

* an edit names a landed row by ``(path, line_no)``; an edit of a line that
  never landed does nothing;
* edits of a row apply in ``edited_at`` order, ties broken by ``edit_id``;
* an edit whose minute is before the row's arrival minute does nothing;
* after a ``DELETE`` no later edit of that row does anything.

The change stream groups rows and edits into batches by truncating their
times (one batch per minute by default) and emits, per batch, the rows a
change-tracking stream would: ``INSERT``/false for new rows, a
``DELETE``/true plus ``INSERT``/true pair for an updated row, and
``DELETE``/false for a removed row.  Everything is computed set-based with
window functions partitioned by the row, so each row's edits are handled
together and no batch has to be replayed one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.times import trunc_ntz
from landfall.streaming.state import store_rows

ROW_KEY = ["source_file", "line_no"]
CHANGE_COLUMNS = ["batch_minute", "source_file", "line_no", "action", "is_update", "raw_json"]


def mark_edited(landed: DataFrame, edits: DataFrame) -> DataFrame:
    """``landed`` with ``edited``: false for rows that no edit names, so that only the others have to meet the edits.

    Edits are known by a hash of their row's place.  Four bytes for each stay
    small enough for Spark to send to all tasks, where the edits themselves
    would make it shuffle every landed text.  Rows that share a hash with an
    edit are marked too.
    """
    place = lambda path: F.hash(path, F.col("line_no").cast("bigint"))
    places = store_rows(landed.sparkSession, edits.select(place("path").alias("place")).distinct())
    marked = landed.join(places, place("source_file") == F.col("place"), "left")
    return marked.select(*landed.columns, F.col("place").isNotNull().alias("edited"))


def inserts(landed: DataFrame, unit: str = "minute") -> DataFrame:
    """The change rows of landed rows that no edit names; further columns stay."""
    rest = [c for c in landed.columns if c not in (*ROW_KEY, "raw_json", "arrived_at")]
    return landed.select(
        trunc_ntz(unit, "arrived_at").alias("batch_minute"), *ROW_KEY, F.lit("INSERT").alias("action"), F.lit(False).alias("is_update"), "raw_json", "arrived_at", *rest
    )


def applied_edits(landed: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits that take effect, each with the row's text before and after it.

    Columns: ``source_file, line_no, arrived_at, edit_id, edited_at,
    is_delete, text_before, text_after, edit_no`` where ``edit_no`` counts
    the row's applied edits from 1.
    """
    rows = landed.select(*ROW_KEY, "arrived_at", F.col("raw_json").alias("landed_text"))
    e = (
        edits.select(
            F.col("path").alias("source_file"),
            "line_no",
            "edit_id",
            "edited_at",
            (F.col("action") == F.lit("DELETE")).alias("is_delete"),
            (F.col("action") == F.lit("UPDATE")).alias("is_replace"),
            "new_line",
        )
        .join(rows, ROW_KEY)
        .filter(trunc_ntz("minute", "edited_at") >= trunc_ntz("minute", "arrived_at"))
    )
    order = Window.partitionBy(*ROW_KEY).orderBy("edited_at", "edit_id")
    deletes_before = F.sum(F.col("is_delete").cast("int")).over(
        order.rowsBetween(Window.unboundedPreceding, -1)
    )
    e = e.withColumn("deletes_before", F.coalesce(deletes_before, F.lit(0))).filter("deletes_before = 0")
    # Text after each applied edit: the newest replacement so far, else the landed text.
    last_replace = F.last(F.when(F.col("is_replace"), F.struct(F.col("new_line").alias("t"))), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, 0)
    )
    e = e.withColumn("text_after", F.when(last_replace.isNull(), F.col("landed_text")).otherwise(last_replace["t"]))
    e = e.withColumn("edit_no", F.row_number().over(order))
    e = e.withColumn(
        "text_before",
        F.when(F.col("edit_no") == 1, F.col("landed_text")).otherwise(F.lag("text_after").over(order)),
    )
    return e.select(
        *ROW_KEY, "arrived_at", "edit_id", "edited_at", "is_delete", "text_before", "text_after", "edit_no"
    )


def change_stream(landed: DataFrame, edits: DataFrame, unit: str = "minute") -> DataFrame:
    """Change rows of the raw table, one frozen batch per ``unit`` of time.

    Columns: ``batch_minute, source_file, line_no, action, is_update,
    raw_json, arrived_at``.  ``batch_minute`` is the start of the batch
    (a minute by default, or a day with ``unit='day'``); ``arrived_at`` is
    kept so that consumers can rank change rows by the landed row's position.
    """
    applied = applied_edits(landed, edits)
    by = F.struct("edited_at", "edit_id")
    per_batch = applied.groupBy(*ROW_KEY, trunc_ntz(unit, "edited_at").alias("batch_minute")).agg(
        F.first("arrived_at").alias("arrived_at"),
        F.min_by("text_before", by).alias("start_text"),
        F.max_by("text_after", by).alias("end_text"),
        F.max(F.col("is_delete").cast("int")).alias("deleted"),
    )
    row_batch = trunc_ntz(unit, "arrived_at")
    first = per_batch.filter(F.col("batch_minute") == row_batch).select(
        *ROW_KEY, "end_text", "deleted"
    )
    inserts = (
        landed.select(*ROW_KEY, "raw_json", "arrived_at", row_batch.alias("batch_minute"))
        .join(first, ROW_KEY, "left")
        .filter(F.coalesce(F.col("deleted"), F.lit(0)) == 0)
        .select(
            "batch_minute",
            *ROW_KEY,
            F.lit("INSERT").alias("action"),
            F.lit(False).alias("is_update"),
            F.when(F.col("deleted").isNull(), F.col("raw_json")).otherwise(F.col("end_text")).alias("raw_json"),
            "arrived_at",
        )
    )
    later = per_batch.filter(F.col("batch_minute") > row_batch)
    pair = F.array(
        F.struct(F.lit("DELETE").alias("action"), F.col("start_text").alias("raw_json")),
        F.struct(F.lit("INSERT").alias("action"), F.col("end_text").alias("raw_json")),
    )
    removal = F.array(F.struct(F.lit("DELETE").alias("action"), F.col("start_text").alias("raw_json")))
    edits_out = later.select(
        "batch_minute",
        *ROW_KEY,
        "arrived_at",
        (F.col("deleted") == 0).alias("is_update"),
        F.explode(F.when(F.col("deleted") == 1, removal).otherwise(pair)).alias("c"),
    ).select(
        "batch_minute", *ROW_KEY, F.col("c.action").alias("action"), "is_update", F.col("c.raw_json").alias("raw_json"), "arrived_at"
    )
    return inserts.unionByName(edits_out)


def state_at(landed: DataFrame, edits: DataFrame, t) -> DataFrame:
    """The raw table as it stood at time ``t``.

    One row per landed row that arrived before ``t`` and was not deleted by
    an edit before ``t``: ``source_file, line_no, arrived_at, raw_json,
    edits`` where ``raw_json`` is the text of its last replacement before
    ``t`` (else the landed text) and ``edits`` counts its applied edits
    before ``t``.
    """
    t = F.lit(t).cast("timestamp_ntz")
    applied = applied_edits(landed, edits).filter(F.col("edited_at") < t)
    by = F.struct("edited_at", "edit_id")
    last = applied.groupBy(*ROW_KEY).agg(
        F.max_by("text_after", by).alias("text"),
        F.max(F.col("is_delete").cast("int")).alias("deleted"),
        F.count(F.lit(1)).alias("edits"),
    )
    return (
        landed.filter(F.col("arrived_at") < t)
        .join(last, ROW_KEY, "left")
        .filter(F.coalesce(F.col("deleted"), F.lit(0)) == 0)
        .select(
            *ROW_KEY,
            "arrived_at",
            F.when(F.col("edits").isNull(), F.col("raw_json")).otherwise(F.col("text")).alias("raw_json"),
            F.coalesce(F.col("edits"), F.lit(0)).cast("bigint").alias("edits"),
        )
    )


def changes_between(landed: DataFrame, edits: DataFrame, t1, t2) -> DataFrame:
    """Net change rows between the states at ``t1`` and ``t2`` (``t1 < t2``).

    New rows give ``INSERT``/false with the ``t2`` text, rows removed give
    ``DELETE``/false with the ``t1`` text, and rows present at both times
    with an edit in ``[t1, t2)`` give a ``DELETE``/true (``t1`` text) and
    ``INSERT``/true (``t2`` text) pair.  Columns: ``source_file, line_no,
    action, is_update, raw_json, arrived_at``.
    """
    a = state_at(landed, edits, t1).select(*ROW_KEY, F.col("raw_json").alias("t1_text"), F.col("edits").alias("e1"), F.col("arrived_at").alias("a1"))
    b = state_at(landed, edits, t2).select(*ROW_KEY, F.col("raw_json").alias("t2_text"), F.col("edits").alias("e2"), F.col("arrived_at").alias("a2"))
    j = a.join(b, ROW_KEY, "full")
    in_a, in_b = F.col("e1").isNotNull(), F.col("e2").isNotNull()
    out = F.when(
        in_b & ~in_a,
        F.array(F.struct(F.lit("INSERT").alias("action"), F.lit(False).alias("is_update"), F.col("t2_text").alias("raw_json"))),
    ).when(
        in_a & ~in_b,
        F.array(F.struct(F.lit("DELETE").alias("action"), F.lit(False).alias("is_update"), F.col("t1_text").alias("raw_json"))),
    ).when(
        in_a & in_b & (F.col("e2") > F.col("e1")),
        F.array(
            F.struct(F.lit("DELETE").alias("action"), F.lit(True).alias("is_update"), F.col("t1_text").alias("raw_json")),
            F.struct(F.lit("INSERT").alias("action"), F.lit(True).alias("is_update"), F.col("t2_text").alias("raw_json")),
        ),
    )
    return j.select(*ROW_KEY, F.coalesce("a2", "a1").alias("arrived_at"), F.explode(out).alias("c")).select(
        *ROW_KEY, "c.action", "c.is_update", "c.raw_json", "arrived_at"
    )
