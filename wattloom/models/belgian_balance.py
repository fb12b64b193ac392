"""Belgian demand and generation from ENTSO-E, with nulls filled from Elia's national feeds.

ENTSO-E determines the output rows; Elia-only rows are included only when `add_missing` is set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.reconcile import (
    coalesce_with_source,
    coalesce_with_source_by_code,
)
from wattloom.operators.resample import compute_hourly_means

BELGIUM = "BE"

# Sources for each fuel type, highest priority first.
GENERATION_PRIORITY = {
    "B01": ("entsoe",),
    "B04": ("entsoe", "elia_rt", "elia_da"),
    "B06": ("entsoe", "elia_rt"),
    "B10": ("entsoe", "elia_rt", "elia_da"),
    "B11": ("entsoe",),
    "B14": ("entsoe", "elia_rt", "elia_da"),
    "B16": ("entsoe", "elia_rt_solar"),
    "B17": ("entsoe",),
    "B18": ("entsoe", "elia_rt_wind", "elia_rt"),
    "B19": ("entsoe", "elia_rt_wind"),
    "B20": ("entsoe", "elia_rt"),
}

NATIONAL_SOURCES = ("elia_rt", "elia_da", "elia_rt_wind", "elia_rt_solar")


def reconciled_demand(
    zone_demand: DataFrame, belgian_loads: DataFrame, add_missing: bool = False
) -> DataFrame:
    """Reconcile Belgian demand into a single series, recording the `data_source` of each value."""
    entsoe_df = zone_demand.filter(f"bidding_zone = '{BELGIUM}'").selectExpr(
        "for_date", "load_mw AS entsoe"
    )
    elia_df = belgian_loads.selectExpr(
        "for_date", "grid_load AS elia_grid_load", "total_load AS elia_total_load"
    )
    joined_df = entsoe_df.join(elia_df, "for_date", "full" if add_missing else "left")
    coalesced = coalesce_with_source(["entsoe", "elia_total_load"])
    return joined_df.withColumns(
        {"demand": coalesced["value"], "data_source": coalesced["source"]}
    )


def hourly_national_generation(generation_sources: DataFrame) -> DataFrame:
    """Compute the hourly mean of each national source per fuel type."""
    quarter_hourly_df = generation_sources.withColumnsRenamed(
        {"elia_rt_generation": "elia_rt", "elia_da_generation": "elia_da"}
    )
    return compute_hourly_means(quarter_hourly_df, ["psr_type"], NATIONAL_SOURCES)


def reconciled_generation(
    net_generation: DataFrame, generation_sources: DataFrame, add_missing: bool = False
) -> DataFrame:
    """Reconcile Belgian generation per fuel using `GENERATION_PRIORITY`. Unlisted fuels get a null value and source."""
    entsoe_df = net_generation.filter(f"bidding_zone = '{BELGIUM}'").withColumnRenamed(
        "generation_mw", "entsoe"
    )
    elia_df = hourly_national_generation(generation_sources)
    joined_df = entsoe_df.join(
        elia_df, ["psr_type", "for_date"], "full" if add_missing else "left"
    )
    coalesced = coalesce_with_source_by_code("psr_type", GENERATION_PRIORITY)
    return joined_df.select(
        F.lit(BELGIUM).alias("bidding_zone"),
        "psr_type",
        "for_date",
        "entsoe",
        *NATIONAL_SOURCES,
        coalesced["value"].alias("generation_mw"),
        coalesced["source"].alias("generation_source"),
    )
