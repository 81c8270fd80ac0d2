"""Global positions and top-k over large tables.

A global ``rank()`` window moves every row into one task.  :func:`positions`
computes the same numbers with range partitioning instead: distinct sort
keys are counted, range-partitioned in sort order, numbered inside each
partition, and shifted by the row totals of the earlier partitions (one
small row per partition).  Rows with equal sort keys share a position,
which is 1 + the number of rows strictly before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.streaming.state import checkpoint_state


def positions(df: DataFrame, keys: Sequence[str], orders: Sequence[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name`` = 1 + rows strictly before in the order ``orders`` over ``keys``.

    ``orders`` are sort expressions over ``keys`` (for example
    ``F.col('k').asc_nulls_last()``).  Keys are matched null-safely.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranged = groups.repartitionByRange(n, *orders).withColumn("_part", F.spark_partition_id())
    inside = Window.partitionBy("_part").orderBy(*orders).rowsBetween(Window.unboundedPreceding, -1)
    # Saved, as range borders come from a sample: the totals must be of the same partitions.
    ranged = checkpoint_state(spark, ranged.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0))))
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_total"))
    offset = totals.select(
        "_part",
        F.coalesce(F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    numbered = ranged.join(offset, "_part").select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], (F.col("_offset") + F.col("_before") + 1).cast("bigint").alias(name)
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return df.join(numbered, cond).drop(*[f"_k{i}" for i in range(len(keys))])


def top_ranked(df: DataFrame, measure: Column, limit: int, name: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` by ``measure`` descending is at most ``limit`` (ties included).

    The rank filter lets Spark keep only each partition's leaders before the
    final single-partition ranking, so just ``limit`` rows plus ties per
    partition reach it.
    """
    w = Window.orderBy(measure.desc())
    return df.withColumn(name, F.rank().over(w).cast("bigint")).filter(F.col(name) <= limit)
