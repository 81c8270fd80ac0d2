"""Hard negatives for contrastive training.

For every anchor row, the rows of its own label with the highest scores are
its positives.  For each positive, its hard negatives are the best rows of
other labels whose score is at most the positive's and at least a given
percentage of it.  A score is the inner product of two vectors of whole
numbers, so limits and ties are exact.

Most rows need no score.  The angle of every row to a few reference
directions is stored.  On the sphere, the angle between two vectors is at
least the difference of their angles to any direction, and at most the sum.
The cosine of that interval, times both lengths, bounds the score.  Rows are
kept in the order of their nearest direction and their angle to it, in tiles
of neighbours; an anchor is scored against the tiles whose bounds overlap the
scores that it still looks for.

Rows and anchors meet in a grid: a task holds one range of rows and one group
of anchors and returns its best few per anchor, so no task, broadcast or
collected result grows with the table.  The time grows with the number of
anchors times the number of rows where vectors have no clusters, as the
bounds then exclude little.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.streaming.state import checkpoint_state

DIRECTIONS = 16
#: Rows and anchors that meet in one task, at most on average.
PART_ROWS = 1 << 16
GROUP_ANCHORS = 1 << 11
TILE = 256
#: Angles are stored as floats; this covers their rounding, in radians.
SLACK = 1e-5
#: Up to this bound a product of float64 matrices of whole numbers is exact in any order.
EXACT = float(1 << 53)
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

_POINT = "id bigint, label {label}, is_anchor boolean, numbers array<int>"
_PLACED = _POINT + ", cell int, angle float, angles array<float>"
_ANCHOR = _POINT + ", angles array<float>, least bigint"
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, window int, score bigint, id bigint"


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, in double precision; NULL for a vector that can't take part.

    That is a vector that is NULL, has a NULL or non-finite component, or is
    so long (2^31 after scaling) that scores might not fit 64 bits.
    """
    v = vector.cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float(1 << 31)))
    numbers = F.transform(v, lambda x: F.floor(x * F.lit(float(scale))))
    square = F.aggregate(numbers, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    return F.when(finite & (square < F.lit(float(1 << 62))), numbers.cast("array<int>"))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix; shorter vectors end in zeros."""
    column = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def angles_to(numbers: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of every row to every direction of length one; a zero vector is at a right angle to all."""
    d = min(numbers.shape[1], directions.shape[1])
    length = np.linalg.norm(numbers, axis=1)[:, None]
    return np.arccos(np.clip(numbers[:, :d] @ directions[:, :d].T / np.maximum(length, 1), -1, 1))


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, exact as 64-bit integers."""
    d = min(a.shape[1], b.shape[1])
    longest = [np.linalg.norm(x, axis=1).max(initial=0) for x in (a, b)]
    if longest[0] * longest[1] < EXACT / 2:
        return (a[:, :d] @ b[:, :d].T).astype(np.int64)
    return a[:, :d].astype(np.int64) @ b[:, :d].astype(np.int64).T


def keep_best(found: np.ndarray, keep: int) -> np.ndarray:
    """The best ``keep`` of every (anchor, window) among columns anchor, window, score, id: high scores, then small ids."""
    found = found[np.lexsort((found[:, 3], -found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    first = np.flatnonzero(new)
    return found[np.arange(len(found)) - first[np.cumsum(new) - 1] < keep]


class Rows:
    """A table of rows as arrays, with angles to the reference directions."""

    def __init__(self, table: pa.Table, labels: np.ndarray):
        self.ids = table["id"].to_numpy()
        self.labels = labels
        self.numbers = matrix(table["numbers"])
        self.length = np.linalg.norm(self.numbers, axis=1)
        self.angles = matrix(table["angles"])

    def take(self, at) -> Rows:
        out = object.__new__(Rows)
        out.__dict__ = {name: value[at] for name, value in self.__dict__.items()}
        return out


def both(anchors: pa.Table, rows: pa.Table) -> tuple[Rows, Rows]:
    """Anchors and rows as arrays, with labels numbered alike."""
    codes = pa.chunked_array(anchors["label"].chunks + rows["label"].chunks, rows["label"].type).combine_chunks()
    codes = codes.dictionary_encode().indices.to_numpy()
    return Rows(anchors, codes[: len(anchors)]), Rows(rows, codes[len(anchors) :])


def score_bounds(anchors: Rows, tile: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that any row of the tile can have with each anchor."""
    near, far = tile.angles.min(0), tile.angles.max(0)
    a = anchors.angles
    least = np.maximum(near - a, a - far).max(1, initial=0)
    most = np.minimum(a + far, 2 * np.pi - a - near).min(1, initial=np.pi)
    high, low = np.cos(np.maximum(least - SLACK, 0)), np.cos(np.minimum(most + SLACK, np.pi))
    shortest, longest = tile.length.min(), tile.length.max()
    high *= anchors.length * np.where(high > 0, longest, shortest)
    low *= anchors.length * np.where(low > 0, shortest, longest)
    room = 1 + 1e-12 * anchors.length * longest
    return low - room, high + room


def best_in_windows(anchors: Rows, rows: Rows, low: np.ndarray, high: np.ndarray, same: bool, keep: int) -> np.ndarray:
    """The best ``keep`` rows whose score lies in ``low[a, w]..high[a, w]``, for each anchor ``a`` and window ``w``.

    ``same`` takes rows of the anchor's label (never the anchor itself), else
    those of other labels.  Returns columns anchor, window, score, id.
    """
    low = low.copy()
    best = np.zeros((0, 4), np.int64)
    for start in range(0, len(rows.ids), TILE):
        tile = rows.take(slice(start, start + TILE))
        least, most = score_bounds(anchors, tile)
        near = np.flatnonzero(((most[:, None] >= low) & (least[:, None] <= high)).any(1))
        if not len(near):
            continue
        score = scores(anchors.numbers[near], tile.numbers)
        fits = (anchors.labels[near, None] == tile.labels) == same
        if same:
            fits &= anchors.ids[near, None] != tile.ids
        found = [best]
        for w in range(low.shape[1]):
            a, r = np.nonzero(fits & (score >= low[near, w, None]) & (score <= high[near, w, None]))
            found.append(np.stack([near[a], np.full(len(a), w), score[a, r], tile.ids[r]], 1))
        best = keep_best(np.concatenate(found), keep)
        # A window that has all its rows takes no lower score from now on; equal ones may have a smaller id.
        place = best[:, 0] * low.shape[1] + best[:, 1]
        windows, last, count = np.unique(place[::-1], return_index=True, return_counts=True)
        full = windows[count == keep]
        low.ravel()[full] = best[len(best) - 1 - last[count == keep], 2]
    return best


def lowest_score(score: np.ndarray, percent: int) -> np.ndarray:
    """The least whole number that is ``percent`` of ``score`` or more, without leaving 64 bits."""
    return score // 100 * percent - (-(score % 100) * percent) // 100


def _meet(rows: DataFrame, anchors: DataFrame, parts: int, groups: int, find: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """``find`` over every range of rows with every group of anchors."""
    spread = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    copied = anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )
    return spread.groupBy("group", "part").cogroup(copied.groupBy("group", "part")).applyInArrow(find, _FOUND)


def _rank(found: DataFrame, keep: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def _result(found: np.ndarray, anchors: pa.Table, positives: Sequence[np.ndarray] | None = None) -> pa.Table:
    a, w = found[:, 0], found[:, 1]
    of = [x[a, w] for x in positives] if positives else [found[:, 3], found[:, 2]]
    return pa.table(
        {
            "anchor_id": anchors["id"].to_numpy()[a], "positive_id": of[0], "positive_score": of[1],
            "window": w.astype(np.int32), "score": found[:, 2], "id": found[:, 3],
        }
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
    scale: int = 256, row_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor and positive.

    ``is_anchor`` tells the anchors among ``vectors``.  An anchor's positives
    are its ``positives`` best other rows of the same label.  For each, the
    ``negatives`` best rows of other labels are returned whose score is from
    ``percent`` to 100 percent of the positive's; ``rank`` counts them from 1.
    Equal scores go by smaller id.

    Rows without an id or label, and vectors that :func:`whole_numbers`
    refuses, take no part.  A shorter vector counts as if it ended in zeros.
    Rows that repeat an id each count, but only the least of them, by label
    and vector, is an anchor.  A positive score below 0 has no negatives, and
    an empty table none at all.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[label].dataType.simpleString()
    points = vectors.select(
        F.col(row_id).cast("bigint").alias("id"), F.col(label).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        whole_numbers(F.col(vector), scale).alias("numbers"),
    ).filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("numbers").isNotNull())
    count, n_anchors = points.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // PART_ROWS))
    groups = max(1, -(-n_anchors // GROUP_ANCHORS))

    # A bounded sample gives the directions. They decide how much is skipped, never what is found.
    sample = points.filter(F.exists("numbers", lambda x: x != 0)).orderBy(F.xxhash64("id"), "id").limit(DIRECTIONS).select("numbers").collect()
    directions = matrix(pa.array([r[0] for r in sample], pa.list_(pa.int32())))
    directions /= np.linalg.norm(directions, axis=1)[:, None]

    def place(batches):
        for b in batches:
            angles = angles_to(matrix(b["numbers"]), directions).astype(np.float32)
            cell = angles.argmin(1).astype(np.int32) if angles.shape[1] else np.zeros(len(b), np.int32)
            angle = angles.min(1, initial=np.pi)
            lists = pa.ListArray.from_arrays(np.arange(len(b) + 1, dtype=np.int32) * angles.shape[1], angles.ravel())
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(cell), pa.array(angle, pa.float32()), lists], [*b.schema.names, "cell", "angle", "angles"])

    placed = points.mapInArrow(place, _PLACED.format(label=kind)).repartitionByRange(parts, "cell", "angle", "id")
    placed = checkpoint_state(spark, placed.sortWithinPartitions("cell", "angle", "id").withColumn("part", F.spark_partition_id()))

    def first_scores(batches):
        """Anchors with the score that their neighbours already reach."""
        for b in batches:
            table = pa.Table.from_batches([b])
            own = table.filter(table["is_anchor"])
            if not len(own):
                continue
            anchors, rows = both(own, table)
            low, high = np.full((len(own), 1), LEAST), np.full((len(own), 1), MOST)
            best = best_in_windows(anchors, rows, low, high, True, positives)
            a, n = np.unique(best[:, 0], return_counts=True)
            low[a[n == positives], 0] = best[np.cumsum(n)[n == positives] - 1, 2]
            yield from own.select(["id", "label", "is_anchor", "numbers", "angles"]).append_column("least", pa.array(low[:, 0])).to_batches()

    neighbours = placed.drop("part", "cell", "angle").mapInArrow(first_scores, _ANCHOR.format(label=kind))
    one = neighbours.groupBy("id").agg(F.min(F.struct("label", "numbers", "angles", "least")).alias("a"))
    anchors = checkpoint_state(spark, one.select("id", "a.*"))

    def find_positives(rows: pa.Table, own: pa.Table) -> pa.Table:
        a, r = both(own, rows)
        low = own["least"].to_numpy()[:, None]
        return _result(best_in_windows(a, r, low, np.full_like(low, MOST), True, positives), own)

    rows = placed.select("id", "label", "numbers", "angles", "part")
    found = _rank(_meet(rows, anchors, parts, groups, find_positives), positives, "anchor_id")
    chosen = found.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("p"))
    with_positives = checkpoint_state(spark, anchors.join(chosen.select("id", F.col("p.id").alias("positive_ids"), F.col("p.score").alias("positive_scores")), "id"))

    def find_negatives(rows: pa.Table, own: pa.Table) -> pa.Table:
        a, r = both(own, rows)
        n = own["positive_ids"].combine_chunks().value_lengths().to_numpy()
        ids, high = (np.zeros((len(own), positives), np.int64) for _ in range(2))
        there = np.arange(positives) < n[:, None]
        ids[there] = own["positive_ids"].combine_chunks().flatten().to_numpy()
        high[there] = own["positive_scores"].combine_chunks().flatten().to_numpy()
        low = np.where(there, lowest_score(high, percent), MOST)
        return _result(best_in_windows(a, r, low, high, False, negatives), own, [ids, high])

    best = _rank(_meet(rows, with_positives, parts, groups, find_negatives), negatives, "anchor_id", "window")
    return best.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
