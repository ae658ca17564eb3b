"""Date and time expressions for timestamps without a time zone (`timestamp_ntz`).

`date_format`, `date_trunc` and `unix_micros` convert through the session time zone, which shifts timestamps
that fall into a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    hour,
    least,
    lit,
    make_dt_interval,
    pmod,
    replace,
    rpad,
    split_part,
    substring_index,
    trunc,
    unix_date,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)

# Days from Monday 1969-12-29 to the epoch, which was a Thursday.
_EPOCH_WEEKDAY = 3


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def time_literal(dt: datetime) -> Column:
    """Return `dt` as a `timestamp_ntz` literal, keeping its wall-clock time and dropping any time zone."""
    return lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    """Return the calendar date of `ts`."""
    return _to_column(ts).cast("date")


def week_of(ts: Column | str) -> Column:
    """Return the Monday of the week containing `ts`."""
    return trunc(day_of(ts), "week")


def month_of(ts: Column | str) -> Column:
    """Return the first day of the month containing `ts`."""
    return trunc(day_of(ts), "month")


def hour_of(ts: Column | str) -> Column:
    """Truncate `ts` to the hour."""
    return day_of(ts).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return call_function(
        "div", _to_column(end) - _to_column(start), expr("INTERVAL 1 MICROSECOND")
    )


def epoch_micros(ts: Column | str) -> Column:
    """Convert `ts` to microseconds since 1970-01-01 00:00."""
    return micros_between(time_literal(_EPOCH), ts)


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `epoch_micros`."""
    return time_literal(_EPOCH) + _to_column(micros) * expr("INTERVAL 1 MICROSECOND")


def weekdays_before(day: Column) -> Column:
    """Return a running count of weekdays (Mon-Fri) before `day`. Subtract two counts to get the weekdays between."""
    days = unix_date(day) + _EPOCH_WEEKDAY
    return floor_divide(days, 7) * 5 + least(pmod(days, lit(7)), lit(5))


def format_timestamp_micros(ts: Column | str) -> Column:
    """Format `ts` like `2024-01-05 00:00:00.000000`, always with six fractional digits."""
    text = _to_column(ts).cast("string")
    fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
    return concat(substring_index(text, ".", 1), lit("."), fraction)


def iso_text(ts: Column | str) -> Column:
    """Format `ts` as ISO 8601 (`2024-01-05T00:00:00`), adding six fractional digits if the fraction is non-zero."""
    return replace(
        replace(format_timestamp_micros(ts), lit(".000000")), lit(" "), lit("T")
    )
