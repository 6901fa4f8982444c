"""Calendar rules as Column expressions (session time zone must be UTC).

``dayofweek`` is Sunday=1 .. Saturday=7; ``weekday`` is Monday=0 .. Sunday=6.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.scalars import col


def is_weekday(ts: str | Column) -> Column:
    """Monday to Friday, with no holiday calendar."""
    return F.weekday(col(ts)) < 5


def is_open_fx_hour(ts: str | Column) -> Column:
    """FX market open: not Friday 23:00 or later, not Saturday, not Sunday before 21:00."""
    t = col(ts)
    wd, hr = F.weekday(t), F.hour(t)
    closed = ((wd == 4) & (hr >= 23)) | (wd == 5) | ((wd == 6) & (hr < 21))
    return ~closed


def week_ending_friday(day: str | Column) -> Column:
    """The Friday that closes the Saturday-to-Friday week holding ``day``."""
    return F.next_day(F.date_sub(F.to_date(col(day)), 1), "Fri")


def week_ending_sunday(day: str | Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``day``."""
    return F.next_day(F.date_sub(F.to_date(col(day)), 1), "Sun")


def iso_week_monday(day: str | Column) -> Column:
    """The Monday that opens the ISO week holding ``day``."""
    return F.date_trunc("week", F.to_date(col(day)).cast("timestamp")).cast("date")


def month_end(day: str | Column) -> Column:
    return F.last_day(F.to_date(col(day)))


def month_start(day: str | Column) -> Column:
    return F.trunc(F.to_date(col(day)), "month")


def month_index(day: str | Column) -> Column:
    """Months since year 0, a dense index for monthly calendars."""
    d = F.to_date(col(day))
    return F.year(d) * 12 + F.month(d) - 1


def week_index(friday: str | Column) -> Column:
    """Weeks since the Friday 1970-01-02, a dense index for weekly calendars."""
    return F.floor(F.datediff(F.to_date(col(friday)), F.lit("1970-01-02").cast("date")) / 7).cast("bigint")


def session_date(ts: str | Column, day_start_hour: int = 22) -> Column:
    """Trading date of a session that starts at ``day_start_hour`` UTC.

    The session date of ``ts`` is the UTC date of ``ts + (24 - start) % 24`` hours,
    so with a 22:00 start, Sunday 22:00 begins Monday's session.
    """
    shift = (24 - day_start_hour) % 24
    return F.to_date(col(ts) + F.expr(f"INTERVAL {shift} HOURS"))


def fold_weekend_to_friday(day: str | Column) -> Column:
    """Saturday and Sunday dates move back to the preceding Friday."""
    d = F.to_date(col(day))
    wd = F.weekday(d)
    return F.when(wd == 5, F.date_sub(d, 1)).when(wd == 6, F.date_sub(d, 2)).otherwise(d)


def bucket_start(ts: str | Column, width_us: int) -> Column:
    """Start of the fixed-width bucket holding ``ts``, buckets aligned to the epoch."""
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(F.floor(us / F.lit(width_us)).cast("bigint") * F.lit(width_us))


def hour_start(ts: str | Column) -> Column:
    return F.date_trunc("hour", col(ts))


WIDTHS_US = {
    "1s": 1_000_000,
    "1min": 60_000_000,
    "5min": 300_000_000,
    "15min": 900_000_000,
    "30min": 1_800_000_000,
    "1h": 3_600_000_000,
    "4h": 14_400_000_000,
    "1d": 86_400_000_000,
}


def width_us(width: str | int) -> int:
    """A bar width given as microseconds or as one of ``WIDTHS_US``."""
    if isinstance(width, int):
        return width
    if width not in WIDTHS_US:
        raise ValueError(f"unknown bar width {width!r}; use one of {sorted(WIDTHS_US)}")
    return WIDTHS_US[width]
