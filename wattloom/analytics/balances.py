"""Hourly supply-demand balances, renewable flow tracing and generation duration curves per zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.models.belgian_feeds import OFFSHORE_TYPE, ONSHORE_TYPE, SOLAR_TYPE
from wattloom.operators.flows import NEGLIGIBLE_FLOW, TO_ZONE_COL, FROM_ZONE_COL
from wattloom.operators.networks import trace_supply_shares
from wattloom.operators.reconcile import union_and_sum
from wattloom.operators.resample import compute_hourly_means
from wattloom.operators.reshape import union_by_name

PERCENTILES = (5, 25, 50, 75, 95)
# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000

_ZONE_HOUR = ("bidding_zone", "for_date")


def hourly_balance(
    hourly_generation: DataFrame, zone_demand: DataFrame, flows: DataFrame
) -> DataFrame:
    """Compute generation, net imports, demand and the resulting imbalance per zone and hour.

    `imbalance_mw` would be zero with complete feeds and no grid losses. `residual_load_mw` is
    demand minus wind and solar generation.
    """
    is_wind_or_solar = F.col("psr_type").isin(SOLAR_TYPE, OFFSHORE_TYPE, ONSHORE_TYPE)
    generation = hourly_generation.groupBy(*_ZONE_HOUR).agg(
        F.sum("generation_mw").alias("generation_mw"),
        F.sum(F.when(is_wind_or_solar, F.col("generation_mw"))).alias("wind_solar_mw"),
    )
    demand = compute_hourly_means(
        zone_demand, ["bidding_zone"], ["load_mw"]
    ).withColumnRenamed("load_mw", "demand_mw")
    imports = flows.filter(F.isnotnull(FROM_ZONE_COL)).selectExpr(
        f"{FROM_ZONE_COL} AS bidding_zone", "for_date", "0 - value AS net_import_mw"
    )
    return (
        union_and_sum([generation, demand, imports], _ZONE_HOUR)
        .withColumn("wind_solar_mw", F.expr("coalesce(wind_solar_mw, 0D)"))
        .selectExpr(
            "*",
            "generation_mw + net_import_mw - demand_mw AS imbalance_mw",
            "demand_mw - wind_solar_mw AS residual_load_mw",
        )
    )


def green_shares(balance: DataFrame, flows: DataFrame) -> DataFrame:
    """Compute the wind and solar share of each zone's supply, tracing imports through multi-hop and cyclic flows."""
    local_supply = balance.withColumn(
        "amount", F.expr("greatest(generation_mw, 0D)")
    ).selectExpr(
        "for_date",
        "bidding_zone AS node",
        "amount",
        "least(greatest(wind_solar_mw, 0D), amount) AS marked",
    )
    imports = flows.filter(
        f"{FROM_ZONE_COL} != {TO_ZONE_COL} AND value > {NEGLIGIBLE_FLOW}"
    ).selectExpr(
        "for_date",
        f"{TO_ZONE_COL} AS node",
        f"{FROM_ZONE_COL} AS sender",
        "value AS amount",
    )
    traced = trace_supply_shares(union_by_name([local_supply, imports]))
    return traced.selectExpr(
        "node AS bidding_zone", "for_date", "total AS supply_mw", "share AS green_share"
    )


def duration_curves(
    net_generation: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate net generation percentiles per zone and fuel, using mergeable sketches to avoid a sort."""
    quantiles = F.percentile_approx(
        "generation_mw",
        [percentile / 100 for percentile in percentiles],
        _RANK_ACCURACY,
    )
    by_zone_fuel = net_generation.filter("generation_mw IS NOT NULL").groupBy(
        "bidding_zone", "psr_type"
    )
    curves = by_zone_fuel.agg(
        F.count("*").alias("points"),
        F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("levels"),
    )
    exploded = curves.select(
        "*", F.explode("levels").alias("percentile", "generation_mw")
    )
    return exploded.select(
        "bidding_zone", "psr_type", "percentile", "points", "generation_mw"
    )
