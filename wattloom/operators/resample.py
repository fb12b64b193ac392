"""Operators for downsampling time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import PERIODS, period_start, utc_hour


def compute_hourly_means(
    series: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Average `value_cols` per key and UTC hour, ignoring nulls. `for_date` is truncated to the hour."""
    by_hour = series.groupBy(*key, utc_hour("for_date").alias("for_date"))
    return by_hour.agg(*(F.avg(name).alias(name) for name in value_cols))


def resample(
    series: DataFrame, key: Sequence[str], periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Count, average and sum `value` per key at several time granularities.

    All granularities share one scan and one shuffle of partial aggregates. Empty periods are not filled.
    """
    buckets = [
        F.struct(
            F.lit(period).alias("time_trunc"),
            period_start("for_date", period).alias("period_start"),
        )
        for period in periods
    ]
    return (
        series.select(*key, "value", F.inline(F.array(*buckets)))
        .groupBy("time_trunc", *key, "period_start")
        .agg(
            F.count("value").alias("value_count"),
            F.avg("value").alias("value_avg"),
            F.sum("value").alias("value_sum"),
        )
    )
