"""Every state that a table passes through while batches of changes are merged into it.

:mod:`landfall.operators.cdc_merge` gives the rules of the merge and the table
that it leaves behind.  Here the way there is kept: for each key, its rows from
the batch that made them to the batch that changed or removed them.  One such
list of states tells what a run inserted, updated and deleted in each batch,
what changed for a reader who follows the table, and which rows are left.

Several batches are merged at once, on top of stored rows.  The outcome is the
same as merging them one after another, so a job that has been down catches up
in one run, however its input is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators import cdc_merge
from landfall.operators.cdc_merge import DELETE, INSERT

#: Batch of the rows that were stored before the first batch.
STORED = "0001-01-01 00:00:00"


def merge_states(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], values: Sequence[str], position: Sequence[str], batch: str = "batch_minute"
) -> DataFrame:
    """Merge all batches of ``changes`` into ``stored`` (``keys + values``) and return the states of every key.

    Columns: the keys and values of a row and how many ``copies`` of it there
    are; ``since``, the batch that made the state, or NULL for stored rows;
    ``until``, the batch that ended it, or NULL for rows that are left;
    ``updated``, whether an update made it, else an insert; ``removed``,
    whether it ended with the removal of the key.
    """
    cols = [*keys, *values]
    types = changes.schema
    first = F.lit(STORED).cast("timestamp_ntz")
    old = stored.select(
        first.alias(batch), *cols, F.lit(INSERT).alias("action"), F.lit(False).alias("is_update"),
        *[F.lit(None).cast(types[p].dataType).alias(p) for p in position if p not in cols],
    )
    rows = changes.select(*old.columns).unionByName(old)
    inserts = rows.filter(F.col("action") == INSERT).groupBy(batch, *cols).agg(F.count(F.lit(1)).alias("copies"))

    order = Window.partitionBy(*keys).orderBy(batch)
    events = cdc_merge.presence(cdc_merge.key_events(rows, keys, values, position, batch), keys, batch)
    had_rows = F.coalesce(F.lag("rows_after").over(order), F.lit(0)) > 0
    events = events.withColumn("updated", had_rows & F.col("present") & F.col("update_values").isNotNull())
    events = events.withColumn("removes", had_rows & ~F.col("present"))
    steps = events.filter(F.col("became_present") | F.col("updated") | F.col("removes")).select(
        *keys, batch, "became_present", "updated", "update_values", "rows_after",
        F.lead(batch).over(order).alias("until"), F.coalesce(F.lead("removes").over(order), F.lit(False)).alias("removed"),
    )
    by_update = steps.filter("updated").select(
        batch, "until", "updated", "removed", *keys, *[F.col("update_values")[v].alias(v) for v in values], F.col("rows_after").alias("copies")
    )
    by_insert = steps.filter("became_present").select(batch, *keys, "until", "updated", "removed").join(inserts, [batch, *keys])
    # A row whose key has a NULL part meets no other: it stays for good.
    loose = inserts.filter(cdc_merge._any_null(keys)).select(
        "*", F.lit(None).cast("timestamp_ntz").alias("until"), F.lit(False).alias("updated"), F.lit(False).alias("removed")
    )
    states = by_update.unionByName(by_insert).unionByName(loose)
    return states.select(*cols, "copies", F.when(F.col(batch) != first, F.col(batch)).alias("since"), "until", "updated", "removed")


def remaining_rows(states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of the table after the last batch."""
    left = states.filter(F.col("until").isNull())
    return left.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))).select(*columns)


def merge_counts(states: DataFrame, batch: str = "batch_minute") -> DataFrame:
    """``inserted, updated, deleted`` rows of each ``batch`` that had any."""
    n = F.col("copies")
    none = F.lit(0).cast("bigint")
    made = F.struct(
        F.col("since").alias(batch), F.when(~F.col("updated"), n).otherwise(none).alias("inserted"),
        F.when(F.col("updated"), n).otherwise(none).alias("updated"), none.alias("deleted"),
    )
    ended = F.struct(
        F.when(F.col("removed"), F.col("until")).alias(batch), none.alias("inserted"), none.alias("updated"), n.alias("deleted")
    )
    sums = [F.sum(c).alias(c) for c in ("inserted", "updated", "deleted")]
    return states.select(F.explode(F.array(made, ended)).alias("e")).select("e.*").filter(F.col(batch).isNotNull()).groupBy(batch).agg(*sums)


def net_changes(states: DataFrame, keys: Sequence[str], values: Sequence[str], batch: str = "batch_minute") -> DataFrame:
    """What each batch changed in the table, for readers who follow it.

    Per batch and key, the rows before and after are compared in all columns,
    counting repeats.  A row that is gone gives a ``DELETE`` row, a new one an
    ``INSERT`` row, and ``is_update`` tells that the key has both.  Rows that
    stay the same give nothing.  Removing and adding these rows, batch by
    batch, turns the stored table into the final one.
    """
    cols = [*keys, *values]
    sides = F.array(F.struct(F.col("since").alias(batch), F.col("copies").alias("n")), F.struct(F.col("until").alias(batch), (-F.col("copies")).alias("n")))
    moved = states.select(*cols, F.explode(sides).alias("e")).select(*cols, "e.*").filter(F.col(batch).isNotNull())
    net = moved.groupBy(batch, *cols).agg(F.sum("n").alias("n")).filter("n != 0")
    of_key = Window.partitionBy(batch, *keys)
    net = net.withColumn("is_update", (F.min("n").over(of_key) < 0) & (F.max("n").over(of_key) > 0))
    return net.select(
        batch, F.when(F.col("n") > 0, INSERT).otherwise(DELETE).alias("action"), "is_update", *cols,
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("n"))).alias("copy"),
    ).drop("copy")
