"""Outage, output and utilisation analytics for power plants and generation units."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import utc_day, utc_hour
from wattloom.operators.dedupe import get_latest_records
from wattloom.operators.intervals import compute_hourly_coverage, join_points_in_range
from wattloom.operators.ordered import join_as_of_day
from wattloom.operators.reshape import union_by_name
from wattloom.sources.inputs import KEYS


def hourly_unavailability(active_outages_df: DataFrame) -> DataFrame:
    """Compute unavailable capacity at the start of each hour, using the maximum loss where a unit's outages overlap."""
    losses_df = active_outages_df.withColumn(
        "loss", F.expr("technicalpmax - availablepowerduringoutage")
    )
    valid_losses_df = losses_df.filter("uniteic IS NOT NULL AND loss > 0")
    unit_hourly_df = compute_hourly_coverage(
        valid_losses_df, "uniteic", "startdatetime", "enddatetime", "loss"
    )
    return unit_hourly_df.groupBy("for_date").agg(
        F.sum("intervals").alias("outages"),
        F.count("*").alias("units"),
        F.sum("loss").alias("unavailable_mw"),
    )


def output_during_outages(
    active_outages_df: DataFrame, unit_generation_df: DataFrame
) -> DataFrame:
    """Aggregate unit output during each outage and count readings above the declared available capacity.

    Outages are joined to readings by unit and day and aggregated in the same task, so joined rows are never shuffled.
    """
    readings_df = _unit_readings(unit_generation_df).selectExpr(
        "for_date", "psr_mrid AS uniteic", "value"
    )
    matched_df = join_points_in_range(
        active_outages_df, readings_df, "uniteic", "startdatetime", "enddatetime"
    )
    return (
        union_by_name([matched_df, active_outages_df])
        .groupBy("outage_kind", "mrid", "uniteic")
        .agg(
            F.count("value").alias("readings"),
            F.count_if(F.col("value") > F.col("availablepowerduringoutage")).alias(
                "readings_above"
            ),
            F.avg("value").alias("avg_mw"),
            F.max("value").alias("max_mw"),
        )
    )


def reconcile_unit_and_fuel_generation(
    unit_generation_df: DataFrame, fuel_generation_df: DataFrame
) -> DataFrame:
    """Compare each zone's hourly generation by fuel with the total output of its reporting units."""
    group_keys = ["bidding_zone_code", "psr_type", "hour_start"]
    hour_start = utc_hour("for_date")
    readings_df = get_latest_records(
        unit_generation_df, KEYS["unit_generation"], ["domain", "psr_type", "value"]
    ).dropna()
    readings_df = readings_df.withColumns(
        {"bidding_zone_code": F.col("domain"), "hour_start": hour_start}
    )
    units_df = readings_df.groupBy(*group_keys, "registered_resource", "psr_mrid").agg(
        F.avg("value").alias("unit_mw")
    )
    latest_fuels_df = get_latest_records(
        fuel_generation_df, KEYS["fuel_generation"], ["generation_mw"]
    )
    fuels_df = latest_fuels_df.filter(
        "flow_type = 'generation' AND generation_mw IS NOT NULL"
    )
    fuels_df = fuels_df.withColumns(
        {"bidding_zone_code": F.col("bidding_zone"), "hour_start": hour_start}
    )
    combined_df = (
        union_by_name([units_df, fuels_df])
        .groupBy(*group_keys)
        .agg(
            F.count("unit_mw").alias("units"),
            F.sum("unit_mw").alias("units_mw"),
            F.avg("generation_mw").alias("fuel_mw"),
        )
    )
    return combined_df.withColumn(
        "unexplained_mw", F.col("fuel_mw") - F.col("units_mw")
    )


def capacity_factors(
    unit_generation_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Compute each plant's monthly capacity factor using its registered capacity as of each day."""
    plant_key = "registered_resource"
    plant_output_df = (
        _unit_readings(unit_generation_df)
        .groupBy(plant_key, "for_date")
        .agg(F.sum("value").alias("mw"))
    )
    daily_df = plant_output_df.groupBy(plant_key, utc_day("for_date").alias("day")).agg(
        F.count("*").alias("instants"), F.sum("mw").alias("mw")
    )
    capacity_df = registry_df.selectExpr(
        f"resource_mrid AS {plant_key}", "implementation_date AS day", "nominal_power"
    )
    daily_with_capacity_df = join_as_of_day(
        daily_df, capacity_df, plant_key, "day", "nominal_power"
    )
    return daily_with_capacity_df.groupBy(
        plant_key, F.trunc("day", "month").alias("for_month")
    ).agg(
        F.sum("instants").alias("instants"),
        F.expr("sum(IF(nominal_power > 0, instants, 0))").alias("rated_instants"),
        F.expr("sum(mw) / sum(instants)").alias("avg_mw"),
        F.try_divide(
            F.expr("sum(mw) FILTER (WHERE nominal_power > 0)"),
            F.expr("sum(instants * nominal_power) FILTER (WHERE nominal_power > 0)"),
        ).alias("capacity_factor"),
    )


def _unit_readings(unit_generation_df: DataFrame) -> DataFrame:
    return get_latest_records(
        unit_generation_df, KEYS["unit_generation"], ["value"]
    ).filter("value IS NOT NULL")
