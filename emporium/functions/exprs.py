"""Column expressions shared by the models.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
The aggregates here are written so that their result does not depend on how rows are split
across partitions: money is summed as decimal, and means are one division of exact sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Least common multiple of 1..16: an order mean of up to 16 integer scores times this is an
# integer, so means of order means can be summed exactly as bigint.
SCORE_SCALE = 720720


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day_diff(end: ColumnLike, start: ColumnLike) -> Column:
    """Whole calendar days from ``start``'s date to ``end``'s date (23:59 to 00:01 is 1).

    Null when either side is null; negative when ``end`` falls on an earlier day.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("bigint")


def month_start(ts: ColumnLike) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts: ColumnLike) -> Column:
    """The Monday on or before the date of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "week")


def money_mean(c: ColumnLike) -> Column:
    """Mean of a decimal column as double: exact decimal sum divided by the non-null count."""
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def integral_mean(c: ColumnLike) -> Column:
    """Mean of an integer column as double: exact bigint sum divided by the non-null count."""
    c = _col(c)
    return F.try_divide(F.sum(c.cast("bigint")).cast("double"), F.count(c))


def score_mean(c: ColumnLike) -> Column:
    """Mean of order review means (each a mean of integer scores), independent of row order.

    Each value is scaled by ``SCORE_SCALE`` and rounded to a bigint, which is exact for means of
    up to 16 scores; the exact sum is divided once at the end.
    """
    c = _col(c)
    scaled = F.sum(F.round(c * F.lit(SCORE_SCALE)).cast("bigint"))
    return F.try_divide(scaled.cast("double"), F.count(c) * F.lit(SCORE_SCALE))


def share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_clock_as_instant(ts: ColumnLike) -> Column:
    """A zone-less timestamp as the instant with the same wall-clock reading in UTC.

    Event-time operators (watermarks, windows) need zoned timestamps; this mapping is exact and
    does not depend on the session time zone, so no wall-clock hour is lost or doubled by a
    daylight-saving change.
    """
    micros = F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), _col(ts))
    return F.timestamp_micros(micros)


def instant_as_wall_clock(ts: ColumnLike) -> Column:
    """Inverse of ``wall_clock_as_instant``: a UTC instant back to a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_NTZ_EPOCH))
