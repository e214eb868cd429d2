"""UTC time bucketing and arithmetic, computed from the Unix epoch to be independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def period_index(ts: Column | str, period_s: int) -> Column:
    """Return the index of the ``period_s``-second period containing ``ts``, counted from the epoch."""
    return floor(unix_seconds(ts) / period_s)


def period_start(ts: Column | str, period_s: int) -> Column:
    """Truncate ``ts`` to the start of its period."""
    return timestamp_seconds(period_index(ts, period_s) * period_s)


def next_grid_index(ts: Column | str, step_s: int) -> Column:
    """Return the index of the first grid point (a multiple of ``step_s`` seconds) at or after ``ts``."""
    return period_index(timestamp_micros(unix_micros(ts) - 1), step_s) + 1


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``ts``."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def lookback_bounds(
    ts: Column | str, lookback_s: Column | int = DAY, tolerance_s: Column | int = HOUR
) -> Column:
    """Return the time range ``struct(lo, hi)`` used to look up the reference price.

    The range starts ``lookback_s`` before ``ts`` (truncated to seconds) and spans ``tolerance_s``.
    Both bounds are inclusive.
    """
    lo = unix_seconds(ts) - lookback_s
    return struct(
        timestamp_seconds(lo).alias("lo"),
        timestamp_seconds(lo + tolerance_s).alias("hi"),
    )
