"""Histories in two times: what was true when, and since when it was known."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Versions that a task gathers before it hands them on.
OUTPUT_ROWS = 10_000


class _Timeline:
    """The versions of one key as known so far.

    ``at`` has the values at every time a row names and ``starts`` the times
    at which a version begins.  A row only changes the versions next to it.
    """

    def __init__(self, tracked: Sequence[int]) -> None:
        self.tracked = tracked
        self.at: dict = {}
        self.times: list = []
        self.starts: list = []
        self.held: dict = {}

    def _begins(self, time) -> bool:
        i = bisect_left(self.times, time)
        if i == 0:
            return True
        before, own = self.at[self.times[i - 1]], self.at[time]
        return any(before[c] != own[c] for c in self.tracked)

    def learn(self, rows: dict, known) -> Iterator[tuple]:
        """Take the rows (values by time) of one moment; gives the versions that end being known then."""
        for time, values in rows.items():
            if time not in self.at:
                insort(self.times, time)
            self.at[time] = values
        near = set(rows)
        for time in rows:
            near.update(self.times[(i := bisect_right(self.times, time)) : i + 1])
        for time in near:
            i = bisect_left(self.starts, time)
            begun = self.starts[i : i + 1] == [time]
            if self._begins(time) and not begun:
                self.starts.insert(i, time)
            elif begun and not self._begins(time):
                del self.starts[i]
        # The version before each of them may now end at another time.
        for time in list(near):
            i = bisect_left(self.starts, time)
            near.update(self.starts[max(i - 1, 0) : i])
        for time in near:
            i = bisect_left(self.starts, time)
            here = self.starts[i : i + 2]
            now = (self.at[time], here[1] if len(here) > 1 else None) if here[:1] == [time] else None
            old = self.held.get(time)
            if old and old[:2] == now:
                continue
            if old:
                yield (*old[0], time, old[1], old[2], known)
                del self.held[time]
            if now:
                self.held[time] = (*now, known)

    def rest(self) -> Iterator[tuple]:
        """The versions that are still known."""
        for time, (values, until, since) in self.held.items():
            yield (*values, time, until, since, None)


def known_versions(rows: DataFrame, key: str, values: Sequence[str], tracked: Sequence[str], known: str, valid: str, order: Sequence[str]) -> DataFrame:
    """Versions of every ``key`` with ``valid_from``, ``valid_to``, ``known_from`` and ``known_to``.

    At any moment of ``known``, a key's timeline holds its rows up to then by
    ``valid`` time.  Of rows with equal times the last by ``known`` and
    ``order`` counts, and a row that equals the one before it in the
    ``tracked`` columns, nulls included, is no version.  A version is returned
    once for each span in which it was known unchanged.

    Keys spread over tasks, and each task streams through its rows in order.
    It holds the timeline of one key at a time, one entry for each valid time.
    Rows without a key or valid time take no part.
    """
    columns = [key, *values]
    at = [columns.index(c) for c in tracked]
    kinds = {f.name: f.dataType for f in rows.schema}
    schema = T.StructType(
        [T.StructField(c, kinds[c]) for c in columns]
        + [T.StructField(c, kinds[valid]) for c in ("valid_from", "valid_to")] + [T.StructField(c, kinds[known]) for c in ("known_from", "known_to")]
    )

    def walk(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        own = moment = types = line = None
        news: dict = {}

        def batch() -> pa.RecordBatch:
            done = [pa.array(column, kind) for column, kind in zip(zip(*out), types)]
            out.clear()
            return pa.RecordBatch.from_arrays(done, schema.names)

        for part in parts:
            kind = [f.type for f in part.schema]
            types = [*kind[: len(columns)], kind[-1], kind[-1], kind[-2], kind[-2]]
            for *record, seen, time in zip(*(column.to_pylist() for column in part.columns)):
                if line is None or record[0] != own or seen != moment:
                    if line is not None:
                        out.extend(line.learn(news, moment))
                        news = {}
                    if line is None or record[0] != own:
                        if line is not None:
                            out.extend(line.rest())
                        line = _Timeline(at)
                    own, moment = record[0], seen
                    if len(out) >= OUTPUT_ROWS:
                        yield batch()
                news[time] = tuple(record)
        if line is not None:
            out.extend(line.learn(news, moment))
            out.extend(line.rest())
        if out:
            yield batch()

    dated = rows.dropna(subset=[key, valid]).repartition(key).sortWithinPartitions(key, known, *order)
    return dated.select(*columns, known, valid).mapInArrow(walk, schema)
