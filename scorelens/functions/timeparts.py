"""Calendar parts of wall-clock (``timestamp_ntz``) times.

Truncation goes through dates and ``make_timestamp_ntz`` so the result stays a
zone-less timestamp whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Monday (ISO 1) to Sunday (ISO 7).
WEEKDAY_NAMES = ["月", "火", "水", "木", "金", "土", "日"]

UNITS = ("hour", "day", "week", "month")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the month as a DATE."""
    return F.trunc(_col(c).cast("date"), "month")


def truncate_time(c: Column | str, unit: str) -> Column:
    """Start of the hour, day, week (Monday) or month, as ``timestamp_ntz``."""
    t = _col(c)
    if unit == "hour":
        return F.make_timestamp_ntz(
            F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
        )
    if unit == "day":
        d = t.cast("date")
    elif unit == "week":
        d = F.trunc(t.cast("date"), "week")
    elif unit == "month":
        d = F.trunc(t.cast("date"), "month")
    else:
        raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")
    return d.cast("timestamp_ntz")


def iso_weekday(c: Column | str) -> Column:
    """ISO weekday, 1 = Monday .. 7 = Sunday."""
    return F.extract(F.lit("DAYOFWEEK_ISO"), _col(c))


def weekday_name(iso_day: Column | str) -> Column:
    """Name of an ISO weekday number."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _col(iso_day).cast("int"))
