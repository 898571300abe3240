"""Calendar columns from epoch milliseconds at a fixed UTC offset.

Business dates of the shop are in UTC+8.  All functions work on epoch
milliseconds with integer arithmetic, so results do not depend on the session
time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
DEFAULT_OFFSET_HOURS = 8

_UNITS = {
    "millisecond": 1, "second": MS_PER_SECOND, "minute": MS_PER_MINUTE,
    "hour": MS_PER_HOUR, "day": MS_PER_DAY, "week": 7 * MS_PER_DAY,
}


def duration_ms(value: int | str) -> int:
    """``90000``, ``"2 minutes"``, ``"1 day"`` -> milliseconds."""
    if isinstance(value, int):
        return value
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", value.lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"unsupported duration: {value!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: int) -> Column:
    """Integer floor division, exact for negative values too."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def local_ms(ms: Column | str, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    return _col(ms).cast("bigint") + F.lit(offset_hours * MS_PER_HOUR)


def local_date(ms: Column | str, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """DATE of the instant at the offset."""
    return F.date_from_unix_date(
        floor_div(local_ms(ms, offset_hours), MS_PER_DAY).cast("int")
    )


def date_text(ms: Column | str, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """``yyyy-MM-dd`` of the instant at the offset."""
    return F.date_format(local_date(ms, offset_hours), "yyyy-MM-dd")


def local_hour(ms: Column | str, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    return F.pmod(floor_div(local_ms(ms, offset_hours), MS_PER_HOUR), F.lit(24)).cast(
        "int"
    )


def _text_of_local(local: Column) -> Column:
    """Format an already-shifted millisecond value as ``yyyy-MM-dd HH:mm:ss``."""
    day = floor_div(local, MS_PER_DAY)
    sec_of_day = floor_div(F.pmod(local, F.lit(MS_PER_DAY)), MS_PER_SECOND)
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        (sec_of_day / 3600).cast("int"),
        F.pmod((sec_of_day / 60).cast("int"), F.lit(60)),
        F.pmod(sec_of_day, F.lit(60)).cast("int"),
    )


def datetime_text(ms: Column | str, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of the instant at the offset."""
    return _text_of_local(local_ms(ms, offset_hours))


def window_start_ms(
    ms: Column | str,
    length: int | str = "1 day",
    offset_hours: int = DEFAULT_OFFSET_HOURS,
) -> Column:
    """Start (epoch ms) of the tumbling window holding the instant.

    Windows are aligned to local midnight of 1970-01-01 at the offset, so one
    day windows are calendar days in local time.
    """
    width = duration_ms(length)
    shift = offset_hours * MS_PER_HOUR
    local = local_ms(ms, offset_hours)
    return (local - F.pmod(local, F.lit(width))) - F.lit(shift)


def window_texts(
    start_ms: Column | str,
    length: int | str = "1 day",
    offset_hours: int = DEFAULT_OFFSET_HOURS,
) -> tuple[Column, Column, Column]:
    """``stt``, ``edt`` and ``cur_date`` for windows starting at ``start_ms``."""
    width = duration_ms(length)
    start = _col(start_ms)
    return (
        datetime_text(start, offset_hours).alias("stt"),
        datetime_text(start + F.lit(width), offset_hours).alias("edt"),
        date_text(start, offset_hours).alias("cur_date"),
    )


def millis_to_timestamp(ms: Column | str) -> Column:
    return F.timestamp_millis(_col(ms).cast("bigint"))
