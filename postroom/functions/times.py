"""Convert epoch milliseconds to UTC dates, times and durations, regardless of session time zone.

Days and months are integer offsets from 1970, so any 64-bit timestamp is supported, even far
outside Spark's date range. Years outside 0 to 9999 are formatted with a sign.
"""

import time

from pyspark.sql import Column
from pyspark.sql import functions as F

from postroom.functions.text import ColumnOrName, as_column, ascii_lower

MINUTE_MS = 60_000
DAY_MS = 86_400_000
RECENT_DAYS = 180

# The Gregorian calendar repeats every 400 years.
_CYCLE_YEARS = 400
_CYCLE_DAYS = 146_097
# Month abbreviations used in Date headers.
_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_DATE_HEADER_PATTERN = (
    r"(?i)\A\s*+(?:[a-z]{3},\s++)?"
    rf"(\d\d?\s++(?:{'|'.join(_MONTHS)})\s++\d{{4}}\s++\d\d:\d\d:[0-5]\d"
    r"\s++(?:[+-]\d\d[0-5]\d|gmt))"
    r"(?:\s++\([^()]*+\))?\s*+\z"
)


def trunc_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return trunc_div(value, divisor) - (as_column(value) % divisor < 0).cast("int")


def to_epoch_day(epoch_ms: ColumnOrName) -> Column:
    """Return the UTC epoch day, after truncating the timestamp toward zero to whole seconds."""
    return floor_div(trunc_div(epoch_ms, 1000), DAY_MS // 1000)


def hour_of_week(epoch_ms: ColumnOrName) -> Column:
    """Return the hour of the week (0 to 167), starting at Monday 00:00 UTC."""
    return F.pmod(floor_div(trunc_div(epoch_ms, 1000), 3600) + 3 * 24, F.lit(7 * 24))


def _to_first_cycle_date(epoch_day: ColumnOrName) -> Column:
    return F.date_from_unix_date(F.pmod(epoch_day, F.lit(_CYCLE_DAYS)).cast("int"))


def _extract_year(epoch_day: ColumnOrName) -> Column:
    return (
        F.year(_to_first_cycle_date(epoch_day))
        + floor_div(epoch_day, _CYCLE_DAYS) * _CYCLE_YEARS
    )


def _format_year(year: Column) -> Column:
    padded_year = F.when(year.between(0, 9999), F.lpad(year.cast("string"), 4, "0"))
    return padded_year.when(F.isnotnull(year), F.format_string("%+05d", year))


def to_month_index(epoch_day: ColumnOrName) -> Column:
    """Convert an epoch day to a month index (months since January 1970)."""
    return (
        (_extract_year(epoch_day) - 1970) * 12
        + F.month(_to_first_cycle_date(epoch_day))
        - 1
    )


def format_epoch_day(epoch_day: ColumnOrName) -> Column:
    """Format an epoch day as `yyyy-MM-dd`."""
    return F.concat(
        _format_year(_extract_year(epoch_day)),
        F.substring(_to_first_cycle_date(epoch_day).cast("string"), 5, 6),
    )


def format_month_index(month_index: ColumnOrName) -> Column:
    """Format a month index as `yyyy-MM`."""
    month_of_year = F.lpad((F.pmod(month_index, F.lit(12)) + 1).cast("string"), 2, "0")
    return F.concat(
        _format_year(floor_div(month_index, 12) + 1970), F.lit("-"), month_of_year
    )


def utc_date(epoch_ms: ColumnOrName) -> Column:
    """Format epoch milliseconds as `yyyy-MM-dd` in UTC."""
    return format_epoch_day(to_epoch_day(epoch_ms))


def utc_datetime(epoch_ms: ColumnOrName) -> Column:
    """Format epoch milliseconds as `yyyy-MM-dd HH:mm:ss` in UTC."""
    seconds = trunc_div(epoch_ms, 1000)
    cycle_seconds = _CYCLE_DAYS * DAY_MS // 1000
    cycle_offset = F.expr("INTERVAL 1 SECOND") * F.pmod(seconds, F.lit(cycle_seconds))
    first_cycle_ts = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + cycle_offset
    year = (
        F.year(first_cycle_ts.cast("date"))
        + floor_div(seconds, cycle_seconds) * _CYCLE_YEARS
    )
    return F.concat(
        _format_year(year), F.substring(first_cycle_ts.cast("string"), 5, 15)
    )


def days_span(latest_ms: ColumnOrName, earliest_ms: ColumnOrName) -> Column:
    """Format the days between two timestamps, rounded half up to two decimals; `0.00` for null."""
    span_ms = F.coalesce(
        as_column(latest_ms).cast("decimal(20,0)") - as_column(earliest_ms), F.lit(0)
    )
    hundredths = trunc_div(span_ms + DAY_MS // 200, DAY_MS // 100)
    return (hundredths * F.expr("0.01BD")).cast("string")


def recent_cutoff(
    as_of_ms: Column | int | None = None, days: int = RECENT_DAYS
) -> Column:
    """Return the recency cutoff in epoch milliseconds: `days` before `as_of_ms` (default: now)."""
    as_of = F.lit(time.time_ns() // 1_000_000 if as_of_ms is None else as_of_ms)
    return F.try_subtract(trunc_div(as_of, 1000) * 1000, F.lit(days * DAY_MS))


def header_time(value: ColumnOrName) -> Column:
    """A Date header such as `Tue, 4 Oct 2022 16:37:20 +0800` in epoch milliseconds.

    The weekday and a closing comment are optional and the zone may be `GMT`. Any other form, and
    an impossible date or time, gives null.
    """
    fields = F.split(F.regexp_extract(value, _DATE_HEADER_PATTERN, 1), r"[\s:]++")
    month = F.find_in_set(ascii_lower(F.get(fields, 1)), F.lit(",".join(_MONTHS)))
    day, year, hour, minute, second, utc_offset = (
        F.get(fields, index).try_cast("int") for index in (0, 2, 3, 4, 5, 6)
    )
    local_ts = F.try_make_timestamp(
        year, month, day, hour, minute, second, F.lit("UTC")
    )
    offset_minutes = F.coalesce(
        trunc_div(utc_offset, 100) * 60 + utc_offset % 100, F.lit(0)
    )
    return F.unix_millis(local_ts) - offset_minutes * MINUTE_MS
