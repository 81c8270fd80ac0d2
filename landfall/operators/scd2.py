"""Type 2 slowly changing dimension.

Rows arrive in batches.  Per batch and key:

1. each current version that *differs* from at least one row of the batch
   closes: ``valid_to`` becomes the closing time of the earliest differing
   row (its ``updated_at``, or the batch time) and ``is_current`` false;
2. each batch row whose key has no current version left opens a version:
   ``valid_from`` from the row, ``valid_to`` NULL, ``is_current`` true.

*Differs* means some tracked column is non-NULL on both sides and unequal
(so a change to or from NULL makes no version), or, with ``null_safe``,
not equal where two NULLs are equal.  A NULL key never matches and always
opens.

:func:`replay` builds the dimension after all batches in a fixed number of
Spark jobs.  Every version closes at the first later batch holding a row
that differs from it, which window functions find per tracked column by
labelling runs of equal values.  The versions of a key live in *epochs*: a
batch opens its rows only when every earlier version has closed, so the
next opening batch after batch ``b`` is the latest closing batch of ``b``'s
rows.  Following those pointers is one pass over each key's batches (never
its rows) in order.

:func:`apply_batch` applies one batch to a materialised dimension, for the
scheduled job and for options whose outcome depends on the state at each
batch (``late='reject'``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCD2_COLUMNS = ["valid_from", "valid_to", "is_current"]


def _token(c: str, null_safe: bool) -> Column:
    """Comparable text of a tracked value; NULL stays NULL unless ``null_safe``."""
    s = F.col(c).cast("string")
    return F.coalesce(F.concat(F.lit("v"), s), F.lit("n")) if null_safe else s


def _least(cols: list[Column]) -> Column:
    return cols[0] if len(cols) == 1 else F.least(*cols)


def _differs(x: Column, lo: Column, hi: Column) -> Column:
    """A version with token ``x`` differs from a set of tokens spanning ``[lo, hi]``."""
    return x.isNotNull() & lo.isNotNull() & ((lo != hi) | (lo != x))


def _closing_candidates(rows: DataFrame, group: Sequence[str], toks: Sequence[str], close_time: str) -> DataFrame:
    """Per group and tracked column, the two distinct tokens with the earliest closing time.

    The earliest differing row of a version with token ``x`` is the first of
    the two whose token is not ``x``.  Returns ``group`` plus ``c{i}`` =
    array of at most two ``(v, ts)`` structs per tracked column.
    """
    long = rows.select(
        *group,
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("f"), F.col(t).alias("v"), F.col(close_time).alias("ts")) for i, t in enumerate(toks)])
        ).alias("e"),
    ).filter(F.col("e.v").isNotNull())
    per_value = long.groupBy(*group, F.col("e.f").alias("f"), F.col("e.v").alias("v")).agg(F.min("e.ts").alias("ts"))
    w = Window.partitionBy(*group, "f").orderBy(F.col("ts").asc_nulls_last(), "v")
    top = per_value.withColumn("rn", F.row_number().over(w)).filter("rn <= 2")
    return top.groupBy(*group).agg(
        *[
            F.array_sort(F.collect_list(F.when(F.col("f") == i, F.struct("rn", "v", "ts")))).alias(f"c{i}")
            for i in range(len(toks))
        ]
    )


def _close_time_from(cands: list[Column], xs: list[Column]) -> Column:
    """Earliest closing time among rows that differ from the version's tokens ``xs``."""
    per_col = []
    for c, x in zip(cands, xs):
        first, second = F.try_element_at(c, F.lit(1)), F.try_element_at(c, F.lit(2))
        per_col.append(
            F.when(x.isNull() | first.isNull(), F.lit(None))
            .when(first["v"] != x, first["ts"])
            .otherwise(second["ts"])
        )
    return _least(per_col)


def _opening_batches(batches: DataFrame, key: str, batch: str) -> DataFrame:
    """The batches of ``batches`` (``key, batch, n``) that open versions.

    A key's first batch does, and after it the batch that ``n`` of the last
    opening one names.  Each task streams through its keys in batch order and
    remembers one pointer, so a long history takes no memory.
    """

    def walk(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = pending = None
        for part in parts:
            opens = []
            for k, b, n in zip(*(column.to_pylist() for column in part.columns)):
                opens.append(k != at or b == pending)
                if opens[-1]:
                    at, pending = k, n
            yield part.select([0, 1]).filter(pa.array(opens, pa.bool_()))

    ordered = batches.select(key, batch, "n").repartition(key).sortWithinPartitions(key, batch)
    return ordered.mapInArrow(walk, batches.select(key, batch).schema)


def replay(
    rows: DataFrame,
    key: str,
    tracked: Sequence[str],
    batch: str,
    valid_from: str,
    close_time: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """The dimension after applying every batch of ``rows`` in ``batch`` order.

    Returns every input column plus ``valid_from, valid_to, is_current`` and
    the bookkeeping columns ``opened_in`` and ``closed_in`` (the batches that
    opened and closed the version).  ``close_time`` names the column whose
    value closes a version; when omitted the batch value itself is used.
    """
    toks = [f"_tok{i}" for i in range(len(tracked))]
    base = rows.select("*", *[_token(f, null_safe).alias(t) for f, t in zip(tracked, toks)])
    loose = base.filter(F.col(key).isNull())
    keyed = base.filter(F.col(key).isNotNull())

    # Batch level: the span of tokens each tracked column shows in each batch.
    summary = keyed.groupBy(key, batch).agg(
        *[F.min(t).alias(f"{t}_lo") for t in toks], *[F.max(t).alias(f"{t}_hi") for t in toks]
    )
    order = Window.partitionBy(key).orderBy(batch)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Later batches are read newest first, so that the frame only grows: each row costs the same.
    after = Window.partitionBy(key).orderBy(F.col(batch).desc()).rowsBetween(Window.unboundedPreceding, -1)
    for t in toks:
        lo, hi = F.col(f"{t}_lo"), F.col(f"{t}_hi")
        prev = F.last(F.when(lo.isNotNull(), F.struct(lo.alias("lo"), hi.alias("hi"))), ignorenulls=True).over(before)
        summary = summary.withColumn(
            f"{t}_start",
            lo.isNotNull() & (prev.isNull() | (prev["lo"] != prev["hi"]) | (lo != hi) | (lo != prev["lo"])),
        )
        summary = summary.withColumn(f"{t}_change", F.min(F.when(F.col(f"{t}_start"), F.col(batch))).over(after))
    nxt = [
        F.last(
            F.when(
                F.col(f"{t}_lo").isNotNull(),
                F.struct(F.col(batch).alias("b"), F.col(f"{t}_lo").alias("lo"), F.col(f"{t}_hi").alias("hi"), F.col(f"{t}_change").alias("change")),
            ),
            ignorenulls=True,
        )
        .over(after)
        .alias(f"{t}_next")
        for t in toks
    ]
    pointers = summary.select(key, batch, *nxt)

    # Row level: the first later batch holding a differing row.
    v = keyed.join(pointers, [key, batch])
    firsts = []
    for t in toks:
        n = F.col(f"{t}_next")
        firsts.append(
            F.when(F.col(t).isNull() | n.isNull(), F.lit(None))
            .when((n["lo"] != n["hi"]) | (n["lo"] != F.col(t)), n["b"])
            .otherwise(n["change"])
        )
    v = v.withColumn("closed_in", _least(firsts)).drop(*[f"{t}_next" for t in toks])

    # Epochs: a batch opens its rows only once every earlier version closed.
    batches = v.groupBy(key, batch).agg(
        F.when(F.count_if(F.col("closed_in").isNull()) > 0, F.lit(None)).otherwise(F.max("closed_in")).alias("n")
    )
    opening = _opening_batches(batches, key, batch)
    versions = v.join(opening, [key, batch], "left_semi")

    if close_time is None:
        valid_to = F.col("closed_in")
    else:
        cands = _closing_candidates(keyed, [key, batch], toks, close_time).withColumnRenamed(batch, "closed_in")
        versions = versions.join(cands, [key, "closed_in"], "left")
        valid_to = F.when(
            F.col("closed_in").isNotNull(),
            _close_time_from([F.col(f"c{i}") for i in range(len(toks))], [F.col(t) for t in toks]),
        )
    out_cols = [c for c in rows.columns]
    versions = versions.select(
        *out_cols,
        F.col(valid_from).alias("valid_from"),
        valid_to.cast(rows.schema[valid_from].dataType).alias("valid_to"),
        F.col("closed_in").isNull().alias("is_current"),
        F.col(batch).alias("opened_in"),
        "closed_in",
    )
    loose_versions = loose.select(
        *out_cols,
        F.col(valid_from).alias("valid_from"),
        F.lit(None).cast(rows.schema[valid_from].dataType).alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.col(batch).alias("opened_in"),
        F.lit(None).cast(rows.schema[batch].dataType).alias("closed_in"),
    )
    return versions.unionByName(loose_versions)


def apply_batch(
    dim: DataFrame,
    batch_rows: DataFrame,
    key: str,
    tracked: Sequence[str],
    valid_from: str,
    close_time: str | None = None,
    batch_time=None,
    null_safe: bool = False,
    late: str = "keep",
) -> tuple[DataFrame, DataFrame]:
    """Apply one batch to the dimension ``dim``; returns ``(next_dim, rejected_rows)``.

    The arguments are those of :func:`batch_parts`.
    """
    kept, opened, rejected = batch_parts(dim, batch_rows, key, tracked, valid_from, close_time, batch_time, null_safe, late)
    return kept.unionByName(opened), rejected


def batch_parts(
    dim: DataFrame,
    batch_rows: DataFrame,
    key: str,
    tracked: Sequence[str],
    valid_from: str,
    close_time: str | None = None,
    batch_time=None,
    null_safe: bool = False,
    late: str = "keep",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The versions of ``dim`` after closing what a batch changes, the versions that it opens, and its rejected rows.

    ``dim`` has the value columns plus ``valid_from, valid_to, is_current``.
    ``close_time`` names the batch column whose value closes a version;
    without it ``batch_time`` (a literal) is used.  With ``late='reject'`` a
    row whose ``valid_from`` value is NULL or older than the newest current
    version of its key is not applied and is returned in ``rejected_rows``
    with that version's start as ``current_from``.
    """
    cols = [c for c in dim.columns if c not in SCD2_COLUMNS]
    current = dim.filter(F.col("is_current") & F.col(key).isNotNull())
    if late == "reject":
        newest = current.groupBy(key).agg(F.max("valid_from").alias("current_from"))
        judged = batch_rows.join(newest, key, "left")
        is_late = F.col(valid_from).isNull() | F.coalesce(F.col(valid_from) < F.col("current_from"), F.lit(False))
        rejected = judged.filter(is_late)
        batch_rows = judged.filter(~is_late).drop("current_from")
    else:
        rejected = batch_rows.limit(0).withColumn("current_from", F.col(valid_from))

    toks = [f"_tok{i}" for i in range(len(tracked))]
    rows = batch_rows.select("*", *[_token(f, null_safe).alias(t) for f, t in zip(tracked, toks)])
    keyed = rows.filter(F.col(key).isNotNull())
    span = keyed.groupBy(key).agg(*[F.min(t).alias(f"{t}_lo") for t in toks], *[F.max(t).alias(f"{t}_hi") for t in toks])
    cur = current.select("*", *[_token(f, null_safe).alias(t) for f, t in zip(tracked, toks)]).join(span, key, "left")
    diff = [_differs(F.col(t), F.col(f"{t}_lo"), F.col(f"{t}_hi")) for t in toks]
    any_diff = diff[0]
    for d in diff[1:]:
        any_diff = any_diff | d
    cur = cur.withColumn("_closes", F.coalesce(any_diff, F.lit(False)))
    if close_time is None:
        closing = F.lit(batch_time).cast(dim.schema["valid_from"].dataType)
    else:
        cands = _closing_candidates(keyed, [key], toks, close_time)
        cur = cur.join(cands, key, "left")
        closing = _close_time_from([F.col(f"c{i}") for i in range(len(toks))], [F.col(t) for t in toks])
    closed = cur.filter("_closes").select(*cols, "valid_from", closing.cast(dim.schema["valid_to"].dataType).alias("valid_to"), F.lit(False).alias("is_current"))
    kept = cur.filter(~F.col("_closes")).select(*cols, *SCD2_COLUMNS)
    still = kept.select(key).distinct()
    opened = (
        batch_rows.join(still, key, "left_anti")
        .select(*cols, F.col(valid_from).alias("valid_from"), F.lit(None).cast(dim.schema["valid_to"].dataType).alias("valid_to"), F.lit(True).alias("is_current"))
    )
    history = dim.filter(~F.col("is_current") | F.col(key).isNull())
    return history.select(*cols, *SCD2_COLUMNS).unionByName(closed).unionByName(kept), opened, rejected


def as_of(dim: DataFrame, t) -> DataFrame:
    """Versions valid at ``t``: ``valid_from <= t`` and ``valid_to`` later than ``t`` or NULL."""
    t = F.lit(t).cast("timestamp_ntz")
    return dim.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def current(dim: DataFrame) -> DataFrame:
    """Current versions only."""
    return dim.filter(F.col("is_current"))


def key_history(dim: DataFrame, key: str, value) -> DataFrame:
    """All versions of one key with ``version_no`` = 1 + versions starting earlier (NULL start last)."""
    rows = dim.filter(F.col(key) == F.lit(value))
    w = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_last())
    return rows.withColumn("version_no", F.rank().over(w).cast("int"))


def version_counts(dim: DataFrame) -> DataFrame:
    """One row: all, current and expired versions."""
    return dim.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_current")).alias("current"),
        F.count_if(~F.col("is_current")).alias("expired"),
    )


def integrity_report(dim: DataFrame, key: str) -> DataFrame:
    """Counts of broken invariants: several current rows, overlaps, reversed intervals,
    closed rows without an end, and NULL keys.

    Overlaps are found without pairing versions: sorted by start, a key
    overlaps when some version starts before the latest end seen so far
    (an open end counts as infinitely late).
    """
    keyed = dim.filter(F.col(key).isNotNull())
    multi = keyed.filter("is_current").groupBy(key).count().filter("count > 1").agg(F.count(F.lit(1)).alias("n"))
    far = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    iv = keyed.filter(F.col("valid_from").isNotNull()).select(
        key, "valid_from", F.coalesce("valid_to", far).alias("end")
    )
    w = Window.partitionBy(key).orderBy("valid_from", "end").rowsBetween(Window.unboundedPreceding, -1)
    # Empty intervals (a reversed or zero-length range) intersect nothing.
    iv = iv.filter(F.col("valid_from") < F.col("end")).withColumn("reach", F.max("end").over(w))
    # Sorted by start, an interval intersects an earlier one when it starts before the latest end so far.
    overlap = (
        iv.filter(F.col("reach").isNotNull() & (F.col("valid_from") < F.col("reach")))
        .select(key)
        .distinct()
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rest = dim.agg(
        F.count_if(F.col("valid_to") < F.col("valid_from")).alias("reversed"),
        F.count_if(~F.col("is_current") & F.col("valid_to").isNull()).alias("closed_open"),
        F.count_if(F.col(key).isNull()).alias("null_key"),
    )
    return (
        multi.select(F.lit("multi_current").alias("check"), F.col("n").alias("violations"))
        .unionByName(overlap.select(F.lit("overlap").alias("check"), F.col("n").alias("violations")))
        .unionByName(rest.select(F.lit("reversed").alias("check"), F.col("reversed").alias("violations")))
        .unionByName(rest.select(F.lit("closed_open").alias("check"), F.col("closed_open").alias("violations")))
        .unionByName(rest.select(F.lit("null_key").alias("check"), F.col("null_key").alias("violations")))
    )
