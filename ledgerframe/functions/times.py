"""Time conversions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(c: Column | str) -> Column:
    """Zone-less timestamp to milliseconds since 1970-01-01 00:00, rounded down.

    Built from calendar fields, so the session zone (and any daylight-saving gap
    in it) plays no part; sub-millisecond digits are floored, also before 1970.
    """
    t = _col(c)
    return (
        F.unix_date(t.cast("date")).cast("bigint") * F.lit(MILLIS_PER_DAY)
        + F.hour(t).cast("bigint") * F.lit(3_600_000)
        + F.minute(t).cast("bigint") * F.lit(60_000)
        + F.floor(F.extract(F.lit("SECOND"), t) * F.lit(1000)).cast("bigint")
    )


def utc_day_from_millis(c: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(MILLIS_PER_DAY)).cast("int"))


def calendar_day(c: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return _col(c).cast("date")
