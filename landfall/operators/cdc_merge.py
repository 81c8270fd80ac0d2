"""Change-aware merge of change rows into a keyed table.

A change row carries the new values plus ``action`` (``INSERT`` or
``DELETE``) and ``is_update``.  Against the table as it was before the
batch, per key:

* a present key met by a ``DELETE``/false row loses all its rows (a delete
  wins over updates in the same batch);
* otherwise a present key met by ``INSERT``/true rows takes the values of
  the one with the greatest position;
* an absent key gets one row per ``INSERT`` row of the batch, either flag,
  so a key inserted twice in one batch has two rows;
* ``DELETE``/true rows and ``INSERT``/false rows of a present key do
  nothing, and a key with a NULL part never matches: each of its ``INSERT``
  rows is inserted and is never updated or deleted.

Two implementations share these rules:

* :func:`merge_batch` applies one batch to a materialised table, which is
  what the scheduled job does each minute;
* :func:`replay` computes the table after *all* batches at once.  Per key,
  each batch is an event that sets the key present, sets it absent, toggles
  it (a delete and an insert together), or does nothing; the presence after
  every event follows from the last set/reset event and the parity of the
  toggles since, which window functions give without visiting batches one
  by one.  The rows of a present key are the inserts of the batch that last
  made it present, carrying the values of the last update after that.  Only
  keys that an edit updates or deletes go through this; any other keeps the
  inserts of its first batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT = "INSERT"
DELETE = "DELETE"

# Event kinds of one key in one batch.
_SET, _RESET, _TOGGLE = 1, 2, 3


def _any_null(keys: Sequence[str]) -> Column:
    out = F.col(keys[0]).isNull()
    for k in keys[1:]:
        out = out | F.col(k).isNull()
    return out


def _is(action: str, update: bool) -> Column:
    return (F.col("action") == F.lit(action)) & (F.col("is_update") == F.lit(update))


def key_events(changes: DataFrame, keys: Sequence[str], values: Sequence[str], position: Sequence[str], batch: str) -> DataFrame:
    """One row per (key, batch) with its event kind and the winning update values.

    Map-side partial aggregation runs before the shuffle, so a hot key sends
    one small record per batch rather than all of its change rows.  Values
    are only compared among the updates, which are few.
    """
    known = changes.filter(~_any_null(keys))
    updates = known.filter(_is(INSERT, True)).groupBy(*keys, batch).agg(F.max_by(F.struct(*values), F.struct(*position)).alias("update_values"))
    return (
        known.groupBy(*keys, batch)
        .agg(
            F.max(_is(DELETE, False).cast("int")).alias("has_delete"),
            F.count_if(F.col("action") == F.lit(INSERT)).alias("n_insert"),
        )
        .join(updates, [*keys, batch], "left")
        .withColumn(
            "kind",
            F.when((F.col("has_delete") == 1) & (F.col("n_insert") > 0), F.lit(_TOGGLE))
            .when(F.col("has_delete") == 1, F.lit(_RESET))
            .when(F.col("n_insert") > 0, F.lit(_SET)),
        )
        .filter(F.col("kind").isNotNull())
    )


def presence(events: DataFrame, keys: Sequence[str], batch: str) -> DataFrame:
    """Add ``present`` (after the event), ``became_present`` and ``rows_after``.

    ``rows_after`` is the key's row count after the event: the insert count
    of the batch that last made it present, or 0 when absent.
    """
    order = Window.partitionBy(*keys).orderBy(batch)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    toggles = F.sum((F.col("kind") == _TOGGLE).cast("int")).over(upto)
    ev = events.withColumn("toggles", toggles)
    base = F.last(
        F.when(F.col("kind") != _TOGGLE, F.struct((F.col("kind") == _SET).alias("p"), F.col("toggles").alias("t"))),
        ignorenulls=True,
    ).over(upto)
    ev = ev.withColumn("base", base)
    since = F.col("toggles") - F.coalesce(F.col("base.t"), F.lit(0))
    ev = ev.withColumn(
        "present", F.coalesce(F.col("base.p"), F.lit(False)) != ((since % 2) == 1)
    )
    ev = ev.withColumn(
        "became_present", F.col("present") & ~F.coalesce(F.lag("present").over(order), F.lit(False))
    )
    last_inserts = F.last(F.when(F.col("became_present"), F.col("n_insert")), ignorenulls=True).over(upto)
    return ev.withColumn("rows_after", F.when(F.col("present"), last_inserts).otherwise(F.lit(0)).cast("bigint")).drop("base")


def replay(
    changes: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    position: Sequence[str],
    batch: str = "batch_minute",
) -> DataFrame:
    """The table after applying every batch of ``changes`` in ``batch`` order to an empty table.

    ``changes`` holds ``batch``, the ``keys``, the ``values``, ``action``,
    ``is_update`` and the ``position`` columns that rank rows of one batch
    (greatest wins).  Returns ``keys + values``.
    """
    known = changes.filter(~_any_null(keys))
    inserts = changes.filter(F.col("action") == F.lit(INSERT))
    edited = known.filter(_is(DELETE, False) | _is(INSERT, True)).select(*keys).distinct()
    ev = presence(key_events(known.join(edited, list(keys), "left_semi"), keys, values, position, batch), keys, batch)
    whole = Window.partitionBy(*keys)
    ev = ev.withColumn("start", F.max(F.when(F.col("became_present"), F.col(batch))).over(whole))
    by_edits = ev.groupBy(*keys).agg(
        F.max_by("present", batch).alias("present"),
        F.first("start").alias("start"),
        F.max_by("update_values", F.when(F.col("update_values").isNotNull() & (F.col(batch) > F.col("start")), F.col(batch))).alias("latest"),
    ).select(*keys, F.when(F.col("present"), F.col("start")).alias("start"), "latest")
    # Without edits the first batch that inserts a key gives its rows, and later ones do nothing.
    repeated = (
        inserts.filter(~_any_null(keys)).groupBy(*keys).agg(F.min(batch).alias("start"), F.max(batch).alias("last"))
        .filter("start < last").join(edited, list(keys), "left_anti")
        .select(*keys, "start", F.lit(None).cast(by_edits.schema["latest"].dataType).alias("latest"))
    )
    # All other keys, and those with a NULL part, keep every insert, so only these few have to be looked up.
    special = by_edits.unionByName(repeated).withColumn("special", F.lit(True))
    left = inserts.select(batch, *keys, *values).join(special, list(keys), "left").filter(F.col("special").isNull() | (F.col(batch) == F.col("start")))
    return left.select(*keys, *[F.when(F.col("latest").isNull(), F.col(v)).otherwise(F.col("latest")[v]).alias(v) for v in values])


def row_counts_by_batch(changes: DataFrame, keys: Sequence[str], values: Sequence[str], position: Sequence[str], batch: str = "batch_minute") -> DataFrame:
    """Row count of the merged table after each batch: ``batch, rows_after``.

    The change of each key's row count is summed per batch and accumulated
    over batches; only the per-batch totals (one row per batch) meet in the
    final running sum.
    """
    ev = presence(key_events(changes, keys, values, position, batch), keys, batch)
    order = Window.partitionBy(*keys).orderBy(batch)
    delta = ev.select(batch, (F.col("rows_after") - F.coalesce(F.lag("rows_after").over(order), F.lit(0))).alias("delta"))
    loose = changes.filter((F.col("action") == F.lit(INSERT)) & _any_null(keys)).select(batch, F.lit(1).cast("bigint").alias("delta"))
    per_batch = delta.unionByName(loose).groupBy(batch).agg(F.sum("delta").alias("delta"))
    running = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(batch, F.sum("delta").over(running).cast("bigint").alias("rows_after"))


def merge_batch(target: DataFrame, batch_changes: DataFrame, keys: Sequence[str], values: Sequence[str], position: Sequence[str]) -> DataFrame:
    """The next state of ``target`` after one batch of change rows.

    ``target`` holds ``keys + values``.  Rows of the target whose key the
    batch does not touch pass through a ``left_anti`` join untouched; the
    touched keys are resolved with one aggregate per key.
    """
    cols = list(keys) + list(values)
    pos = F.struct(*position)
    clean = batch_changes.filter(~_any_null(keys))
    per_key = clean.groupBy(*keys).agg(
        F.max(_is(DELETE, False).cast("int")).alias("has_delete"),
        F.max_by(F.struct(*values), F.when(_is(INSERT, True), pos)).alias("latest"),
    )
    existing = target.filter(~_any_null(keys)).select(*keys).distinct()
    touched_present = per_key.join(existing, list(keys), "left_semi")
    updated = (
        target.join(touched_present, list(keys))
        .filter(F.col("has_delete") == 0)
        .select(*keys, *[F.when(F.col("latest").isNull(), F.col(v)).otherwise(F.col("latest")[v]).alias(v) for v in values])
    )
    untouched = target.join(touched_present.select(*keys), list(keys), "left_anti")
    inserts = clean.filter(F.col("action") == F.lit(INSERT)).join(existing, list(keys), "left_anti").select(*cols)
    loose = batch_changes.filter((F.col("action") == F.lit(INSERT)) & _any_null(keys)).select(*cols)
    return untouched.select(*cols).unionByName(updated).unionByName(inserts).unionByName(loose)


def upsert_replay(changes: DataFrame, keys: Sequence[str], values: Sequence[str], position: Sequence[str], batch: str = "batch_minute") -> DataFrame:
    """The table after every batch under the upsert option.

    Per batch the ``INSERT`` rows of a key keep one row, the greatest
    position, which replaces the stored row or is inserted; a ``DELETE``/false
    row deletes the key and wins over inserts of the same batch.  Each key
    ends with at most one row: the one from its last batch, unless that
    batch deleted it.
    """
    pos = F.struct(*position)
    ev = (
        changes.filter(~_any_null(keys))
        .groupBy(*keys, batch)
        .agg(
            F.max(_is(DELETE, False).cast("int")).alias("has_delete"),
            F.max_by(F.struct(*values), F.when(F.col("action") == F.lit(INSERT), pos)).alias("latest"),
        )
        .filter((F.col("has_delete") == 1) | F.col("latest").isNotNull())
    )
    last = ev.groupBy(*keys).agg(F.max_by(F.struct("has_delete", "latest"), batch).alias("e"))
    return last.filter(F.col("e.has_delete") == 0).select(*keys, *[F.col("e.latest")[v].alias(v) for v in values])
