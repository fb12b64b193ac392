"""Hourly means that are emitted once and never revised, for consumers that cannot handle corrections.

State is stored in a table, for open hours only: a point whose hour is finalized in the micro-batch it arrives in is
never stored. `series.track_exchange_means` is the counterpart that never finalizes an hour.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.functions.times import DAY, HOUR, MINUTE, add_seconds, utc_hour
from wattloom.operators.dedupe import NEWEST_BATCH_PRIORITY, has_non_null_key
from wattloom.operators.sizing import ROWS_PER_TASK
from wattloom.sinks.specs import ByValue, TableSpec
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.inputs import KEYS
from wattloom.streaming.pieces import follow, state_settings

FINALIZED_MEANS = TableSpec(
    "settled_exchange_means",
    partitioning=ByValue("piece"),
    sorted_by=("hour_start",),
    arrives_grouped=True,
)
# Pending points from each of the last two micro-batches, so that a replayed batch starts from the same state.
PENDING_POINTS = TableSpec(
    "open_exchange_points", partitioning=ByValue("piece"), arrives_grouped=True
)

_POINT_KEY = KEYS["border_exchanges"]
_SERIES_HOUR_KEY = (*_POINT_KEY[1:], "hour_start")
_DELIVERY_KEY = ("comes_last", "delivery")
_UNIT_SECONDS = {
    "year": 12 * 31 * DAY,
    "month": 31 * DAY,
    "day": DAY,
    "hour": HOUR,
    "minute": MINUTE,
    "second": 1,
}


def settle_exchange_means(
    border_exchanges: DataFrame,
    warehouse: Warehouse,
    delay: str = "24 hours",
    interval: str | None = None,
    state_partitions: int | None = None,
    delivery: Column | str | None = None,
) -> DataFrame:
    """Append each border's hourly mean once the maximum event time across all series is `delay` past the hour's end.

    Until then, a republished point replaces its earlier value. Points that arrive later are dropped.

    The watermark advances after each delivery, which by default is one micro-batch. If `delivery` (a column or SQL
    expression) identifies the deliveries, in ascending order with nulls last, a micro-batch may contain several
    complete deliveries. A backlog then needs few micro-batches and yields the same means as one delivery at a time.
    """
    means_table = warehouse.table(FINALIZED_MEANS)
    pending_table = warehouse.table(PENDING_POINTS)
    delay_seconds = _parse_delay_seconds(warehouse.spark, delay)

    def process_batch(points: DataFrame, batch_id: int) -> None:
        if pending_table.exists():
            previous_state = pending_table.read([str(batch_id - 1)]).drop("piece")
            points = points.unionByName(previous_state, allowMissingColumns=True)
        # Attach the batch ID and watermark with a join; literals would force new code generation for each batch.
        watermarks = (
            _compute_delivery_watermarks(points, delay_seconds)
            .withColumn("piece", F.lit(batch_id).cast("bigint"))
            .persist()
        )
        try:
            n_points, watermark_seconds = watermarks.agg(
                F.sum("n_points"), F.unix_seconds(F.max("open_at_end"))
            ).first()
            on_time_points = _drop_late_points(points, watermarks)
            if str(batch_id) not in means_table.partitions():
                means_table.replace_partitions(
                    _compute_hourly_means(
                        on_time_points.filter("for_date < open_at_end"), n_points or 0
                    )
                )
            # A literal is worth it here: predicate pushdown skips row groups that contain only finalized hours.
            pending_points = on_time_points.filter(
                F.col("for_date") >= F.timestamp_seconds(F.lit(watermark_seconds or 0))
            )
            pending_table.replace_partitions(
                _get_latest_points(pending_points), emptied=[str(batch_id - 2)]
            )
        finally:
            watermarks.unpersist()

    delivery_order = (
        delivery if isinstance(delivery, Column) else F.expr(delivery or "0")
    )
    ordering_columns = {
        "recency": F.expr(NEWEST_BATCH_PRIORITY),
        "comes_last": delivery_order.isNull(),
        "delivery": delivery_order,
    }
    stream = (
        border_exchanges.filter(has_non_null_key(_POINT_KEY))
        .withColumns(ordering_columns)
        .select(*_POINT_KEY, "value", *ordering_columns)
    )
    follow(
        stream,
        process_batch,
        means_table,
        warehouse,
        interval,
        state_settings(warehouse, state_partitions),
        "append",
    )
    return means_table.read().drop("piece")


def _parse_delay_seconds(spark: SparkSession, delay: str) -> int:
    """Parse a delay into seconds, rounded up. As in Spark's own watermarks, a month counts as 31 days."""
    delay_interval = F.lit(delay).try_cast("interval")
    total_seconds = sum(
        F.date_part(F.lit(unit), delay_interval).cast("double") * unit_seconds
        for unit, unit_seconds in _UNIT_SECONDS.items()
    )
    (seconds,) = spark.range(1, numPartitions=1).select(F.ceil(total_seconds)).first()
    if seconds is None or seconds < 0:
        raise ValueError(f"{delay!r} is no delay; give one such as '24 hours'")
    return seconds


def _compute_delivery_watermarks(points: DataFrame, delay_seconds: int) -> DataFrame:
    """Return one row per delivery, with the watermark (first open hour) before it and after all deliveries.

    Points restored from state have a null `comes_last`, which sorts first. They always include the latest point
    seen so far, so they also restore the previous watermark.
    """
    delivery_watermark = utc_hour(add_seconds(F.max("for_date"), -delay_seconds))
    delivery_stats = points.groupBy(*_DELIVERY_KEY).agg(
        F.count("*").alias("n_points"), delivery_watermark.alias("open_after")
    )
    preceding_window = Window.orderBy(*_DELIVERY_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_watermark = F.max("open_after")
    return delivery_stats.withColumns(
        {
            "open_before": max_watermark.over(preceding_window),
            "open_at_end": max_watermark.over(full_window),
        }
    )


def _drop_late_points(points: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Drop points whose hour was finalized before their delivery."""
    join_conditions = [
        F.col(f"points.{name}").eqNullSafe(F.col(f"deliveries.{name}"))
        for name in _DELIVERY_KEY
    ]
    joined = points.alias("points").join(
        F.broadcast(watermarks).alias("deliveries"), join_conditions
    )
    return joined.filter("open_before IS NULL OR for_date >= open_before")


def _get_latest_points(points: DataFrame, *extra_keys: str) -> DataFrame:
    versions = points.groupBy(*_POINT_KEY, "piece", *extra_keys)
    return versions.agg(
        F.max_by("value", "recency").alias("value"), F.max("recency").alias("recency")
    )


def _compute_hourly_means(points: DataFrame, n_points: int) -> DataFrame:
    """Deduplicate and average each hour's points with one shuffle, in tasks of up to roughly `ROWS_PER_TASK` rows."""
    points_with_hour = points.withColumn("hour_start", utc_hour("for_date"))
    n_partitions = -(-n_points // ROWS_PER_TASK)
    needs_more_partitions = n_partitions > int(
        points.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = (
        points_with_hour.repartition(n_partitions, *_SERIES_HOUR_KEY)
        if needs_more_partitions
        else points_with_hour.repartition(*_SERIES_HOUR_KEY)
    )
    hourly_groups = _get_latest_points(repartitioned, "hour_start").groupBy(
        *_SERIES_HOUR_KEY, "piece"
    )
    return hourly_groups.agg(
        F.count("value").alias("points"), F.avg("value").alias("avg_value")
    )
