"""Generation, demand and prices for all bidding zones, with codes resolved to names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import utc_hour
from wattloom.operators.dedupe import get_latest_records
from wattloom.operators.lookups import (
    build_code_lookup,
    with_code_description,
    with_zone_name,
)
from wattloom.operators.sizing import estimate_num_partitions
from wattloom.sinks.specs import ByPeriod, TableSpec
from wattloom.sources.inputs import KEYS

NET_GENERATION = TableSpec(
    "net_generation_by_fuel",
    partitioning=ByPeriod("for_date"),
    sorted_by=("bidding_zone", "for_date"),
)

# Power with an unknown flow direction is treated as consumption and negated.
_SIGNED_MW = "IF(flow_type = 'generation', generation_mw, 0 - generation_mw)"


def signed_generation(
    generation_df: DataFrame, areas: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Add zone and fuel names to keyed generation rows, drop unknown codes and negate non-generation values."""
    return _with_names(generation_df, areas, code_lists).selectExpr(
        "bidding_zone_code",
        "psr_type",
        "bidding_zone",
        "fuel",
        "flow_type",
        "for_date",
        f"{_SIGNED_MW} AS generation_mw",
    )


def net_generation(
    fuel_generation: DataFrame, areas: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Compute generation net of self-consumption per zone, fuel and timestamp, dropping unknown zones and fuels."""
    latest_df = get_latest_records(
        fuel_generation, KEYS["fuel_generation"], ["generation_mw"]
    )
    net_df = latest_df.groupBy("for_date", "bidding_zone", "psr_type").agg(
        F.sum(F.expr(_SIGNED_MW)).alias("generation_mw")
    )
    enriched_df = _with_names(net_df, areas, code_lists)
    return enriched_df.select(
        "bidding_zone_code",
        "bidding_zone",
        "psr_type",
        "fuel",
        "for_date",
        "generation_mw",
    )


def hourly_net_generation(
    fuel_generation: DataFrame, areas: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Compute the hourly mean of `net_generation` per zone name and fuel.

    After deduplication, each zone and hour has only a few rows per known fuel. Repartitioning once on
    that key avoids further shuffles for netting, averaging and any downstream step keyed by zone and hour.
    """
    latest_df = get_latest_records(
        fuel_generation, KEYS["fuel_generation"], ["generation_mw"]
    )
    signed_df = signed_generation(latest_df, areas, code_lists).withColumnRenamed(
        "for_date", "instant"
    )
    with_hour_df = signed_df.withColumn("for_date", utc_hour("instant"))
    partition_cols = ["bidding_zone", "for_date"]
    n_partitions = estimate_num_partitions(fuel_generation)
    with_hour_df = (
        with_hour_df.repartition(n_partitions, *partition_cols)
        if n_partitions
        else with_hour_df.repartition(*partition_cols)
    )
    group_cols = ["bidding_zone", "psr_type", "for_date"]
    net_df = with_hour_df.groupBy(*group_cols, "instant").agg(
        F.sum("generation_mw").alias("generation_mw")
    )
    return net_df.groupBy(*group_cols).agg(
        F.avg("generation_mw").alias("generation_mw")
    )


def demand(zone_demand: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the latest demand records for each known zone, at the zone's native resolution."""
    latest_df = get_latest_records(zone_demand, KEYS["zone_demand"], ["load_mw"])
    enriched_df = _with_zone(latest_df, "out_bidding_zone_mrid", areas)
    return enriched_df.select(
        "bidding_zone_code", "bidding_zone", "for_date", "load_mw"
    )


def prices(day_ahead_prices: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the latest day-ahead prices for each known zone, at every resolution and in the zone's own currency."""
    latest_df = get_latest_records(
        day_ahead_prices, KEYS["day_ahead_prices"], ["currency", "unit", "price"]
    )
    enriched_df = _with_zone(latest_df, "bidding_zone", areas)
    return enriched_df.select(
        "bidding_zone_code",
        "bidding_zone",
        "resolution",
        "currency",
        "unit",
        "for_date",
        "price",
    )


def hourly_product(zone_prices: DataFrame) -> DataFrame:
    """Filter to hourly auction prices. Sub-hourly prices are separate products and are not averaged in."""
    return zone_prices.filter("resolution = '60min'")


def _with_zone(df: DataFrame, code_col: str, areas: DataFrame) -> DataFrame:
    return with_zone_name(
        df.withColumnRenamed(code_col, "bidding_zone_code"),
        "bidding_zone_code",
        areas,
        "bidding_zone",
    )


def _with_names(
    generation_df: DataFrame, areas: DataFrame, code_lists: DataFrame
) -> DataFrame:
    with_zone_df = _with_zone(generation_df, "bidding_zone", areas)
    return with_code_description(
        with_zone_df, "psr_type", build_code_lookup(code_lists, "psr_type"), "fuel"
    )
