"""Time and predicate expressions over epoch columns.

All functions return ``Column`` expressions built from Spark's built-in
functions, so they stay inside whole-stage code generation. Text and date
results are rendered in the session time zone; the jobs run in a UTC session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshift.specs import LAKE_ZONE

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, divisor: int) -> Column:
    """Integer division rounded toward negative infinity (``floor(c / d)``).

    Exact for epoch milliseconds: the double quotient of a value below 2**53
    never rounds across an integer when the divisor is at most 86,400,000.
    """
    return F.floor(_col(c) / F.lit(divisor)).cast("long")


def epoch_seconds(millis) -> Column:
    """Epoch milliseconds to whole epoch seconds, rounding down (pre-1970 too)."""
    return floor_div(millis, 1000)


def to_second_precision(millis) -> Column:
    """Epoch milliseconds to a timestamp without fractional seconds."""
    return F.timestamp_seconds(epoch_seconds(millis))


def to_milli_precision(millis) -> Column:
    """Epoch milliseconds to a timestamp keeping the milliseconds."""
    return F.timestamp_millis(_col(millis))


def format_epoch_millis(millis, fmt: str = DATETIME_FORMAT) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` text, fraction dropped."""
    return F.date_format(to_second_precision(millis), fmt)


def minutes_between(a, b, mode: str = "boundary") -> Column:
    """Signed minutes from ``a`` to ``b``, both epoch milliseconds.

    ``boundary`` counts minute boundaries crossed (10:00:59 -> 10:01:00 is 1);
    ``elapsed`` counts whole minutes, truncated toward zero (same pair is 0).
    NULL when either end is NULL.
    """
    a, b = _col(a), _col(b)
    if mode == "boundary":
        return floor_div(b, 60000) - floor_div(a, 60000)
    if mode == "elapsed":
        return ((b - a) / F.lit(60000)).cast("long")
    raise ValueError(f"unknown mode {mode!r}; use 'boundary' or 'elapsed'")


def minutes_between_seconds(a, b) -> Column:
    """Minute boundaries crossed between two epoch-second values."""
    return floor_div(b, 60) - floor_div(a, 60)


def value_if(cond: Column, value) -> Column:
    """``value`` where ``cond`` holds, else NULL (a NULL condition gives NULL)."""
    return F.when(cond, _col(value))


def local_timestamp(millis, tz: str = LAKE_ZONE) -> Column:
    """Wall-clock time of epoch milliseconds in zone ``tz``."""
    return F.from_utc_timestamp(F.timestamp_millis(_col(millis)), tz)


def local_date(millis, tz: str = LAKE_ZONE) -> Column:
    """Calendar date of epoch milliseconds in zone ``tz`` (UTC session)."""
    return F.to_date(local_timestamp(millis, tz))


def local_day_range(day, tz: str = LAKE_ZONE) -> tuple[int, int]:
    """Epoch-millisecond bounds ``[start, end)`` of one local calendar day.

    Computed with the zone's rules for that day, so days with a clock change
    get their true length.
    """
    import datetime as dt
    from zoneinfo import ZoneInfo

    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    zone = ZoneInfo(tz)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=zone)
    end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), tzinfo=zone)
    return int(start.timestamp() * 1000), int(end.timestamp() * 1000)


def on_local_day(millis, day, tz: str = LAKE_ZONE) -> Column:
    """True for epoch milliseconds falling on local ``day`` in zone ``tz``.

    A range on the raw column rather than a computed date, so Parquet scans
    can push it down and skip row groups by their min/max statistics.
    """
    start, end = local_day_range(day, tz)
    c = _col(millis)
    return (c >= F.lit(start)) & (c < F.lit(end))


def day_partition_columns(millis, tz: str = LAKE_ZONE) -> list[Column]:
    """Zero-padded ``year``, ``month`` and ``day`` strings of a record time."""
    local = local_timestamp(millis, tz)
    return [
        F.date_format(local, "yyyy").alias("year"),
        F.date_format(local, "MM").alias("month"),
        F.date_format(local, "dd").alias("day"),
    ]
