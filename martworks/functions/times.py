"""Timezone-naive timestamp arithmetic.

`date_trunc`, `date_format`, `unix_millis` and Python datetime literals all apply a time zone
conversion, which shifts timestamps in a daylight-saving gap. These replacements avoid it.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    floor,
    lit,
    replace,
    rpad,
    timestamp_add,
    to_date,
    trunc,
    when,
)

EPOCH = datetime(1970, 1, 1)
MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS

GRAINS = ("day", "week", "month", "quarter", "year")


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    if getattr(value, "tzinfo", None) is not None:
        raise ValueError(f"Times are zoneless UTC, but {value} has a zone")
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_epoch_ms(timestamp: datetime) -> int:
    """Convert a naive Python datetime to integer epoch milliseconds."""
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def day_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to midnight, returning a TIMESTAMP_NTZ."""
    return to_date(timestamp).cast("timestamp_ntz")


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Return the first day of the period containing the timestamp. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    day = to_date(timestamp)
    return day if grain == "day" else trunc(day, grain)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return period_start(timestamp, "month")


def epoch_ms(timestamp: Column) -> Column:
    """Convert a timestamp column to integer epoch milliseconds."""
    seconds = (timestamp - timestamp_literal(EPOCH)).cast("decimal(20,6)")
    return floor(seconds * 1000).cast("bigint")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    quotient = call_function("div", dividend, lit(divisor))
    return quotient - (dividend % divisor < 0).cast("int")


def epoch_ms_to_hour(ms: Column) -> Column:
    """Convert epoch milliseconds to the start of the hour; null outside the years 1 to 9999."""
    in_range = ms.between(to_epoch_ms(datetime.min), to_epoch_ms(datetime.max))
    return when(
        in_range,
        timestamp_add("HOUR", floor_div(ms, HOUR_MS), timestamp_literal(EPOCH)),
    )


def epoch_ms_to_date(ms: Column) -> Column:
    """Convert epoch milliseconds to a date; null outside the years 1 to 9999."""
    return to_date(epoch_ms_to_hour(ms))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as `YYYY-MM-DDTHH:MM:SS`, adding six-digit microseconds if they are nonzero."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
