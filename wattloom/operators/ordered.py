"""Order-dependent window operations that avoid processing an unbounded group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.operators.reshape import union_by_name


def add_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_by: Column,
    sum_cols: Mapping[str, str],
    bucket_width: float,
) -> DataFrame:
    """Add cumulative sums per key, ordered by numeric `order_by`. `sum_cols` maps output names to input columns.

    Rows are bucketed by `order_by`. Each bucket is summed independently and offset by the total of the
    preceding buckets, so a large group can use one task per bucket. Keys and `order_by` must not be null.
    The input is scanned twice.
    """
    bucket_key = [*key, "_band"]
    bucketed_df = df.withColumn("_band", F.floor(order_by / bucket_width))
    preceding = (
        Window.partitionBy(*key)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = [
        F.coalesce(F.sum(F.sum(col)).over(preceding), F.lit(0)).alias(name)
        for name, col in sum_cols.items()
    ]
    bucket_window = Window.partitionBy(*bucket_key).orderBy(order_by)
    totals = [
        (F.col(name) + F.sum(col).over(bucket_window)).alias(name)
        for name, col in sum_cols.items()
    ]
    return bucketed_df.join(
        bucketed_df.groupBy(*bucket_key).agg(*offsets), bucket_key
    ).select(*df.columns, *totals)


def join_as_of_day(
    daily_df: DataFrame, changes_df: DataFrame, key: str, day: str, value: str
) -> DataFrame:
    """Add to each daily row the `value` of its key's latest change on or before that day, or null if none.

    Both inputs have at most one row per key and day, so the number of days bounds each window partition.
    The inputs are unioned and forward-filled, which avoids joining every day to every change.
    """
    tagged_changes = changes_df.selectExpr(key, day, value, "false AS _is_daily")
    timeline = union_by_name(
        [tagged_changes, daily_df.withColumn("_is_daily", F.lit(True))]
    )
    window = (
        Window.partitionBy(key)
        .orderBy(day, "_is_daily")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = timeline.withColumn(value, F.last(value, ignorenulls=True).over(window))
    return filled_df.filter("_is_daily").drop("_is_daily")
