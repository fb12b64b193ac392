"""Operators on half-open time intervals, [start, end).

Intervals are first split by UTC day. This turns range joins into equi-joins and distributes long
intervals and skewed keys across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import HOUR, add_seconds, utc_day

_HOUR_MICROS = HOUR * 1_000_000


def join_points_in_range(
    intervals: DataFrame, points: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Join each interval to the points with the same key whose `for_date` falls within it.

    Intervals are first clipped to the time range of their key's points, so open-ended ones add no cost.
    Both joins are hinted as sort-merge: every side grows with the data, however small its compressed files are.
    """
    point_bounds = points.groupBy(key).agg(
        F.min("for_date").alias("_first"), F.max("for_date").alias("_last")
    )
    clip_exprs = {
        "_first": F.greatest(start, "_first"),
        "_last": F.least(end, add_seconds("_last", 1)),
    }
    clipped_df = (
        intervals.filter(f"{start} < {end}")
        .join(point_bounds.hint("merge"), key)
        .withColumns(clip_exprs)
    )
    daily_df = (
        _explode_by_day(clipped_df, "_first", "_last")
        .withColumnRenamed(key, "_key")
        .drop("_first", "_last")
    )
    same_day = F.col("_day") == F.unix_date(utc_day("for_date"))
    in_range = F.expr(f"_key = {key} AND for_date >= {start} AND for_date < {end}")
    return daily_df.join(points.hint("merge"), same_day & in_range).drop("_key", "_day")


def compute_hourly_coverage(
    intervals: DataFrame, key: str, start: str, end: str, value: str
) -> DataFrame:
    """Return the count (`intervals`) and maximum value of active intervals per key and hour boundary (`for_date`).

    Identical daily segments are aggregated before being exploded into hours, so overlapping intervals
    each produce one row per day rather than one per hour.
    """
    segments = _explode_by_day(intervals, start, end).groupBy(
        key,
        F.expr(f"greatest({_ceil_epoch_hour_sql(start)}, _day * 24) AS _first"),
        F.expr(f"least({_ceil_epoch_hour_sql(end)}, _day * 24 + 24) - 1 AS _last"),
    )
    merged_df = segments.agg(
        F.count("*").alias("intervals"), F.max(value).alias(value)
    ).filter("_first <= _last")
    hourly_df = merged_df.withColumn("_mark", F.explode(F.sequence("_first", "_last")))
    by_hour = hourly_df.groupBy(
        key, F.timestamp_seconds(F.col("_mark") * HOUR).alias("for_date")
    )
    return by_hour.agg(F.sum("intervals").alias("intervals"), F.max(value).alias(value))


def _explode_by_day(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each non-empty interval into one row per UTC day, with `_day` as days since the epoch."""
    epoch_days = F.sequence(F.unix_date(utc_day(start)), F.unix_date(utc_day(end)))
    return intervals.filter(f"{start} < {end}").withColumn(
        "_day", F.explode(epoch_days)
    )


def _ceil_epoch_hour_sql(timestamp_col: str) -> str:
    """Return a SQL expression that rounds a timestamp up to whole hours since the epoch."""
    return f"(unix_micros({timestamp_col}) + pmod(-unix_micros({timestamp_col}), {_HOUR_MICROS})) DIV {_HOUR_MICROS}"
