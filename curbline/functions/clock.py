"""Date and time expressions.

All timestamps are timezone-naive. ``date_format``, ``date_trunc`` and ``timestamp_diff`` convert
them through the session time zone, so this module uses casts for formatting and subtraction for
durations. A time of day is a sortable ``HH:mm:ss`` string.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    convert_timezone,
    dayname,
    dayofmonth,
    expr,
    lit,
    lpad,
    make_date,
    monthname,
    pmod,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    translate,
    try_make_timestamp_ntz,
    upper,
    when,
    year,
)

from curbline.functions.columns import ColumnOrName, as_column

_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
_TWELVE_HOUR_TIME_PATTERN = (
    r"(?i)\A(?!0000)\d{4} [a-z]{3} \d\d (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)
_YEAR_MONTH_PATTERN = r"\A(?!0000)\d{4}(0[1-9]|1[0-2])\z"
_RUN_ID_PATTERN = r"\A(?!0000)\d{8}_\d{4}[0-5]\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

UNKNOWN_MONTH = "unknown"


def _substring_as_int(text: ColumnOrName, position: int, length: int = 2) -> Column:
    return substring(text, position, length).try_cast("int")


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")


def pad_hhmm(value: ColumnOrName) -> Column:
    """Left-pad with zeros to four characters, truncating longer strings to the first four."""
    return lpad(value, 4, "0")


def normalize_hhmm(value: ColumnOrName) -> Column:
    """Strip non-digits from a raw time and pad to ``HHMM``, so ``9:30`` becomes ``0930``."""
    return pad_hhmm(regexp_replace(value, "[^0-9]", ""))


def split_hhmm(hhmm: ColumnOrName) -> tuple[Column, Column]:
    """Split ``HHMM`` into hour and minute without range validation."""
    return _substring_as_int(hhmm, 1), _substring_as_int(hhmm, 3)


def is_valid_time(hour: Column, minute: Column) -> Column:
    """Check whether the hour and minute form a valid 24-hour time."""
    return hour.between(0, 23) & minute.between(0, 59)


def time_from_parts(hour: Column, minute: Column) -> Column:
    """Format an hour and minute as ``HH:mm:00``, or return null if invalid."""
    text = concat(_pad_two_digits(hour), lit(":"), _pad_two_digits(minute), lit(":00"))
    return when(is_valid_time(hour, minute), text)


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Extract ``HH:mm:ss`` from a timestamp, dropping fractional seconds."""
    return substring(as_column(timestamp).cast("string"), 12, 8)


def time_parts(time: ColumnOrName) -> dict[str, Column]:
    """Extract ``hour`` and ``minute`` from a time of day."""
    return {"hour": _substring_as_int(time, 1), "minute": _substring_as_int(time, 4)}


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def date_parts(date: ColumnOrName) -> dict[str, Column]:
    """Extract ``day``, ``month`` and ``year`` from a date."""
    return {"day": dayofmonth(date), "month": F.month(date), "year": year(date)}


def date_names(date: ColumnOrName) -> dict[str, Column]:
    """Return a date's ``day_of_week`` and ``month_name`` as three-letter English abbreviations."""
    return {"day_of_week": dayname(date), "month_name": monthname(date)}


def format_year_month(date: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM``, or return ``unknown`` if null."""
    return coalesce(substring(date_of(date).cast("string"), 1, 7), lit(UNKNOWN_MONTH))


def expiry_month(value: ColumnOrName) -> Column:
    """Parse ``yyyyMM`` as the first day of that month, or return null if invalid."""
    first_day = make_date(
        _substring_as_int(value, 1, 4), _substring_as_int(value, 5), lit(1)
    )
    return when(as_column(value).rlike(_YEAR_MONTH_PATTERN), first_day)


def twelve_hour_to_iso(value: ColumnOrName) -> Column:
    """Rewrite ``2023 Mar 09 02:53:49 PM`` as ``2023-03-09T14:53:49.000``; null if no real time."""
    text = as_column(value)
    month = array_position(lit(list(_MONTHS)), upper(substring(text, 6, 3)))
    pm_offset = when(substring(text, 22, 1).isin("P", "p"), 12).otherwise(0)
    timestamp = try_make_timestamp_ntz(
        _substring_as_int(text, 1, 4),
        month.cast("int"),
        _substring_as_int(text, 10),
        _substring_as_int(text, 13) % 12 + pm_offset,
        _substring_as_int(text, 16),
        _substring_as_int(text, 19),
    )
    iso = concat(replace(timestamp.cast("string"), lit(" "), lit("T")), lit(".000"))
    return when(text.rlike(_TWELVE_HOUR_TIME_PATTERN), iso)


def local_to_utc(date: ColumnOrName, time: ColumnOrName, time_zone: str) -> Column:
    """Convert a local date and time of day to UTC, using the earlier offset at DST transitions."""
    local_ts = concat(as_column(date).cast("string"), lit(" "), time).try_cast(
        "timestamp_ntz"
    )
    return convert_timezone(lit(time_zone), lit("UTC"), local_ts)


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock microseconds from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return micros_between(start, end) / 1e6


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the wall-clock microseconds since 1970-01-01."""
    return micros_between(expr(_EPOCH), timestamp)


def floor_micros(microseconds: Column, step: timedelta) -> Column:
    """Round microseconds down to a multiple of ``step``."""
    return microseconds - pmod(microseconds, lit(micros(step)))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = date_of(timestamp).cast("timestamp_ntz")
    return timestamp_add("HOUR", F.hour(timestamp), midnight)


def make_run_id(started_at: datetime) -> str:
    """Format a start time as a sortable UTC run ID. Naive datetimes are treated as UTC."""
    started_at_utc = started_at.astimezone(UTC) if started_at.tzinfo else started_at
    return started_at_utc.strftime("%Y%m%d_%H%M%S")


def format_as_run_id(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` for comparison with run IDs."""
    return translate(substring(as_column(timestamp).cast("string"), 1, 19), " -:", "_")


def run_time(run_id: ColumnOrName) -> Column:
    """Parse the start time from a run ID, or return null if the ID is not a valid timestamp."""
    remaining_parts = (
        _substring_as_int(run_id, position) for position in (5, 7, 10, 12, 14)
    )
    started_at = try_make_timestamp_ntz(
        _substring_as_int(run_id, 1, 4), *remaining_parts
    )
    return when(as_column(run_id).rlike(_RUN_ID_PATTERN), started_at)
