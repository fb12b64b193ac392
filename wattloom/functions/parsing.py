"""Parsers for string columns. Each returns null for invalid input instead of raising an error."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnParser = Callable[[Column], Column]

_NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+$"
_DATETIME_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_ISO_TIME_PATTERN = rf"^\s*({_DATETIME_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?)(?:{_OFFSET_PATTERN})?\s*$"

ISO_TIME_WITH_SECONDS_PATTERN = (
    rf"^{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:{_OFFSET_PATTERN})?\z"
)


def to_text(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def to_number(text: Column) -> Column:
    """Parse a decimal number as a double. Unlike a cast, this rejects 'NaN', 'inf', '1d' and hexadecimal."""
    return F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")


def to_spanish_number(text: Column) -> Column:
    """Parse a number with dots as thousands separators and a decimal comma: '1.234,56' becomes 1234.56."""
    return to_number(F.replace(F.replace(text, F.lit(".")), F.lit(","), F.lit(".")))


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return text.try_cast("int")


def to_long(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return text.try_cast("bigint")


def to_flag(text: Column) -> Column:
    """Parse 'true' or 'false' as a boolean."""
    return F.when(text.isin("true", "false"), text == "true")


def to_day(text: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Parse a date that strictly matches `pattern`, which must contain only numeric fields."""
    return F.try_to_date(_null_unless_matches_format(text, pattern), pattern)


def to_wall_time(text: Column, pattern: str) -> Column:
    """Parse a `timestamp_ntz` that strictly matches `pattern`, whose fields must be in ISO order (year first)."""
    return _null_unless_matches_format(text, pattern).try_cast("timestamp_ntz")


def to_compact_wall_time(text: Column) -> Column:
    """Parse a 14-digit yyyyMMddHHmmss string as a `timestamp_ntz`."""
    digits = _null_unless_matches_format(text, "yyyyMMddHHmmss")
    return F.regexp_replace(
        digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")


def to_instant(text: Column) -> Column:
    """Parse an ISO timestamp. Seconds are optional, and the offset defaults to UTC."""
    with_seconds = F.regexp_replace(
        text, rf"^\s*({_DATETIME_MINUTE_PATTERN})(?!:)", "$1:00"
    )
    with_offset = F.regexp_replace(
        with_seconds, rf"({_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN})\s*$", "$1Z"
    )
    is_complete = text.rlike(
        rf"^{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:{_OFFSET_PATTERN})$"
    )
    return (
        F.when(is_complete, text)
        .when(text.rlike(_ISO_TIME_PATTERN), with_offset)
        .try_cast("timestamp")
    )


def to_written_time(text: Column) -> Column:
    """Parse an ISO timestamp as a `timestamp_ntz`, ignoring its UTC offset."""
    return F.regexp_extract(text, _ISO_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integer columns, returning null if the date is invalid."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(year.between(1, 9999), midnight.cast("date"))


def _null_unless_matches_format(text: Column, pattern: str) -> Column:
    return F.when(text.rlike("^" + re.sub("[A-Za-z]", "[0-9]", pattern) + r"\z"), text)
