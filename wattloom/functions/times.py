"""Date and time arithmetic that is independent of the session time zone.

`date_trunc` and casts between dates and timestamps depend on the session time zone, so these functions
use epoch seconds instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

PARIS = "Europe/Paris"
MADRID = "Europe/Madrid"

_FIXED_PERIODS = {
    "five_minutes": 5 * MINUTE,
    "ten_minutes": 10 * MINUTE,
    "fifteen_minutes": 15 * MINUTE,
    "hour": HOUR,
    "day": DAY,
}
PERIODS = (*_FIXED_PERIODS, "month", "year")

_DAYS_FROM_YEAR_ONE_TO_EPOCH = 719_162
_TICKS_PER_DAY = DAY * 10_000_000


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the start of its UTC period. `period` must be one of `PERIODS`."""
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose from {', '.join(PERIODS)}")
    if period not in _FIXED_PERIODS:
        return utc_midnight(F.trunc(utc_day(timestamp), period))
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_FIXED_PERIODS[period])))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return period_start(timestamp, "hour")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on `day`."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of DST transitions."""
    return F.timestamp_seconds(F.unix_seconds(timestamp) + seconds)


def local_hour_start(day: Column | str, time_zone: str, hour: int = 0) -> Column:
    """Return the UTC timestamp of `hour` (midnight by default) on `day` in `time_zone`."""
    return F.to_utc_timestamp(add_seconds(utc_midnight(day), hour * HOUR), time_zone)


def local_time_to_utc(local_time: Column, time_zone: str) -> Column:
    """Convert a local time in `time_zone` to a UTC timestamp with second precision.

    Ambiguous times in the autumn DST overlap use the later occurrence; times in the spring gap use the winter offset.
    """
    since_epoch = local_time - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    local_as_utc = F.timestamp_seconds(since_epoch.cast("bigint"))
    earlier = F.to_utc_timestamp(local_as_utc, time_zone)
    later = add_seconds(earlier, HOUR)
    return F.when(
        F.from_utc_timestamp(later, time_zone) == local_as_utc, later
    ).otherwise(earlier)


def ticks_since_year_one(day: Column | str) -> Column:
    """Convert a date to ticks (100-nanosecond intervals since 0001-01-01), as expected by .NET services."""
    return (
        F.unix_date(day).cast("bigint") + _DAYS_FROM_YEAR_ONE_TO_EPOCH
    ) * _TICKS_PER_DAY
