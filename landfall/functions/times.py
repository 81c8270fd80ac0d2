"""Times without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Units a time can be cut to, from the longest.
UNITS = ("day", "hour", "minute")


def trunc_ntz(unit: str, column: str | Column) -> Column:
    """Start of the day, hour or minute of a ``timestamp_ntz``, as ``timestamp_ntz``.

    ``date_trunc`` goes through the session's time zone, which moves times
    that a change to summer time skips; building the value from its parts
    doesn't.
    """
    t = F.col(column) if isinstance(column, str) else column
    kept = UNITS.index(unit)
    parts = [F.year(t), F.month(t), F.day(t), F.hour(t) if kept >= 1 else F.lit(0), F.minute(t) if kept >= 2 else F.lit(0)]
    return F.make_timestamp_ntz(*parts, F.lit(0).cast("decimal(8,6)"))
