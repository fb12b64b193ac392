"""Data quality metrics: revisions, forecast errors, gaps and cross-source agreement."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.times import HOUR, utc_day, utc_hour, utc_month
from wattloom.models.belgian_balance import BELGIUM, NATIONAL_SOURCES
from wattloom.operators.dedupe import (
    NEWEST_BATCH_PRIORITY,
    OLDEST_BATCH_PRIORITY,
    has_non_null_key,
)
from wattloom.operators.reshape import melt, union_with_source
from wattloom.operators.sizing import repartition_if_needed, estimate_num_partitions
from wattloom.sources.inputs import FORECAST_HORIZONS, KEYS


def revision_stats(fuel_generation: DataFrame) -> DataFrame:
    """Compute the count and magnitude of generation revisions per zone and day, to help size the reload window."""
    record_key = KEYS["fuel_generation"]
    zone_day_key = ["bidding_zone", "for_day"]
    versions = fuel_generation.filter(has_non_null_key(record_key)).withColumn(
        "for_day", utc_day("for_date")
    )
    points = (
        repartition_if_needed(
            versions, zone_day_key, estimate_num_partitions(fuel_generation)
        )
        .groupBy(*record_key, "for_day")
        .agg(
            F.expr(f"max_by(generation_mw, {OLDEST_BATCH_PRIORITY})").alias("first_mw"),
            F.expr(f"max_by(generation_mw, {NEWEST_BATCH_PRIORITY})").alias("last_mw"),
            F.expr("min(batch_id) < max(batch_id)").alias("is_republished"),
        )
    )
    return points.groupBy(*zone_day_key).agg(
        F.count("*").alias("points"),
        F.count_if("is_republished").alias("republished"),
        F.expr("count_if(first_mw IS DISTINCT FROM last_mw)").alias("revised"),
        F.expr("max(abs(last_mw - first_mw))").alias("max_abs_revision"),
    )


def forecast_errors(renewables: DataFrame) -> DataFrame:
    """Compute error metrics for the published wind and solar forecasts per region, horizon and month.

    `band_share` is the share of measurements within the P10-P90 interval; a well-calibrated forecast gives 0.8.
    """
    horizon_structs = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            F.expr(f"{horizon}forecast - measured").alias("error"),
            F.expr(
                f"INT(measured >= {horizon}confidence10) * INT(measured <= {horizon}confidence90)"
            ).alias("in_band"),
        )
        for horizon in FORECAST_HORIZONS
    ]
    errors = renewables.select(
        "dataset", "region", "for_date", F.inline(F.array(*horizon_structs))
    ).filter("error IS NOT NULL")
    return errors.groupBy(
        "dataset", "region", "horizon", utc_month("for_date").alias("for_month")
    ).agg(
        F.count("*").alias("points"),
        F.avg("error").alias("bias"),
        F.expr("avg(abs(error))").alias("mae"),
        F.expr("sqrt(avg(error * error))").alias("rmse"),
        F.avg("in_band").alias("band_share"),
    )


def hourly_gaps(series: Mapping[str, DataFrame]) -> DataFrame:
    """Find runs of missing hours between the first and last observation of each zone's series.

    Each input must have `bidding_zone`, `for_date` and `value` columns. Rows are deduplicated to one per
    hour first, so the sort in each window partition is bounded by the number of hours covered.
    """
    observations = union_with_source(series, "series").filter("value IS NOT NULL")
    distinct_hours = observations.select(
        "series", "bidding_zone", F.unix_seconds(utc_hour("for_date")).alias("start")
    ).distinct()
    previous_start = F.lag("start").over(
        Window.partitionBy("series", "bidding_zone").orderBy("start")
    )
    gaps = distinct_hours.withColumn("first", previous_start + HOUR).filter(
        "first < start"
    )
    return gaps.selectExpr(
        "series",
        "bidding_zone",
        "timestamp_seconds(first) AS gap_start",
        "timestamp_seconds(start) AS gap_end",
        f"(start - first) DIV {HOUR} AS missing_hours",
    )


def source_agreement(
    hourly_generation: DataFrame, national_generation: DataFrame
) -> DataFrame:
    """Measure each Belgian feed's deviation from the European feed's hourly mean, per fuel and month.

    This shows which feed is the better fallback for a fuel, and whether its priority rule is still valid.
    """
    european = hourly_generation.filter(f"bidding_zone = '{BELGIUM}'")
    national = melt(
        national_generation, ["psr_type", "for_date"], NATIONAL_SOURCES, "source", "mw"
    )
    differences = european.join(national, ["psr_type", "for_date"]).withColumn(
        "difference", F.expr("mw - generation_mw")
    )
    valid_differences = differences.filter("difference IS NOT NULL").withColumn(
        "for_month", utc_month("for_date")
    )
    return valid_differences.groupBy("psr_type", "source", "for_month").agg(
        F.count("*").alias("hours"),
        F.avg("generation_mw").alias("european_mw"),
        F.avg("difference").alias("bias_mw"),
        F.expr("avg(abs(difference))").alias("mean_distance_mw"),
    )
