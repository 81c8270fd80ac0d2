"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's
target over its size.  The expected copies are summed over the source's
documents in size order, one random offset is added, and a document is
emitted once for every whole number that its stretch of the sum crosses.
Size order makes the draw a stratified one, so the words taken stay within
about one long document of the target.

Ranks come from one range-partitioned sort of small rows (no text), whose
positions are saved before they are used, so a source may hold any share of
the table and lost tasks change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.streaming.state import checkpoint_state

WORD = r"[^\x20\x09-\x0D]+"
#: One copy in the fixed-point sums, which are exact at any table size.
ONE = 1 << 24


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    one_each = F.regexp_replace(text, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")
    edge = F.when(text.rlike(r"^[\x20\x09-\x0D]"), F.length(F.regexp_extract(text, r"^[\x20\x09-\x0D]+", 0))).otherwise(0)
    return F.coalesce(F.length(one_each) - edge, F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target of each source: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``).  The weights
    go round the sources in code point order, null last.  Together the
    targets come to ``share`` of all sizes.  None exceeds ``most`` times its
    source's size; what a source can't take is shared again by weight among
    the others.  Filling sources in order of limit over weight gives the
    level at which that sharing ends, without repeating it.
    """
    if share > most:
        raise ValueError("share exceeds what the sources may give")
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    filling = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", level)
        # The level of the first source that stays under its limit holds for all later ones.
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
        .select("source", "source_size", F.coalesce(F.least(F.col("limit"), F.col("level") * F.col("weight")), F.col("limit")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Copies that a weighted mix takes of each document.

    Returns one row per row of ``docs`` (which needs ``doc_id, text,
    source``): ``doc_id, source, size, source_size, target, copies, taken``,
    where ``size`` counts words and ``taken`` is ``copies * size``.  Equal
    input gives equal output, whatever the partitioning.

    Null text has size 0, a null source is a source of its own, and repeated
    rows are drawn one by one.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    sized = checkpoint_state(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    order = [F.col("source").asc_nulls_first(), F.col("size"), F.col("doc_id").asc_nulls_first()]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = sized.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ordered = checkpoint_state(spark, ordered.withColumn("place", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("part", F.shiftright("place", 33))

    held = ordered.groupBy("source", "part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size"), F.min("place").alias("begin"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    targets = source_targets(held.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * ONE)).otherwise(0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), F.col("source")), F.lit(ONE))
    plan = held.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("part").alias("in"), "begin", "before", "source_size", "target", rate.alias("rate"), offset.alias("offset")
    )
    rank = F.col("before") + F.col("place") - F.col("begin")
    reached = F.col("offset") + rank * F.col("rate")
    copies = F.shiftright(reached + F.col("rate"), 24) - F.shiftright(reached, 24)
    return (
        ordered.join(plan, (F.col("part") == F.col("in")) & F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def emit_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as ``mix`` takes it.

    Rows that share a ``doc_id`` are one document here: each is repeated as
    often as the most taken of them.
    """
    taken = mix.filter("copies > 0").groupBy(F.col("doc_id").alias("of")).agg(F.max("copies").cast("int").alias("copies"))
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(taken, F.col("doc.doc_id").eqNullSafe(F.col("of")))
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc.*")
    )
