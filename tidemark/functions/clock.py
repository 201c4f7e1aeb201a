"""Time arithmetic on timestamps without zone that ignores the session time zone.

Signal times are wall-clock values without zone. Casting them to Spark's
zoned timestamp would reinterpret them in the session time zone, and a
daylight-saving change would then add or remove an hour from a
difference. These helpers work on the wall-clock values directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (wall clock, no zone)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes, fractional, from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(60e6)


def utc_instant(ts: Column) -> Column:
    """A zoned timestamp for the wall-clock value read as UTC (for watermarks)."""
    return F.timestamp_micros(micros_between(_epoch(), ts))


def hour_start(ts: Column) -> Column:
    """The wall-clock hour that contains ``ts``, without zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def wall_time_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Smallest and largest wall time of a column as literals, NULL for no rows.

    They travel as text: as Python datetimes they would become instants, read
    in the time zone of the driver's machine.
    """
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    low, high = (F.lit(b).cast("timestamp_ntz") for b in bounds)
    return low, high
