"""Quarter-hour readings from Elia, the Belgian grid operator, cleaned and mapped to the standard fuel types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.text import snake_case
from wattloom.operators.dedupe import get_latest_records
from wattloom.operators.lookups import build_code_lookup, with_code_description
from wattloom.operators.reconcile import union_and_sum
from wattloom.operators.reshape import (
    get_column_labels,
    melt,
    pivot_with_total,
    union_by_name,
    union_with_source,
    sum_where,
)
from wattloom.sinks.specs import ByPeriod, TableSpec
from wattloom.sources.inputs import FORECASTS

REAL_TIME = "rt_gen_byfuel"
DAY_AHEAD = "da_gen_byfuel"
WIND = "wind_generation_hist"
SOLAR = "solar_generation_hist"
# Standard fuel type codes (`psr_type`) for solar and wind.
SOLAR_TYPE = "B16"
OFFSHORE_TYPE = "B18"
ONSHORE_TYPE = "B19"

FUEL_PIVOTS = {
    dataset: TableSpec(
        f"{dataset}_wide",
        partitioning=ByPeriod("for_date"),
        sorted_by=("psr_type", "for_date"),
        small_partitions=True,
    )
    for dataset in (REAL_TIME, DAY_AHEAD)
}

_WIND_SERIES = ("offshoreonshore", "region", "gridconnectiontype")
# Key columns that identify a reading, in addition to its dataset and timestamp.
READING_SERIES = {
    REAL_TIME: ("fuelcode",),
    DAY_AHEAD: ("fuelcode",),
    "itc_phys_flow": ("controlarea",),
    WIND: _WIND_SERIES,
    SOLAR: ("region",),
}
_RENEWABLE_MEASURES = ("measured", *FORECASTS, "monitoredcapacity", "loadfactor")


def get_latest_quarter_hour_readings(
    readings: DataFrame,
    datasets: Sequence[str],
    series: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the latest reading per dataset, series and timestamp (`for_date`), if its resolution is 15 minutes.

    The resolution filter runs after deduplication, so a newer reading at another resolution supersedes an older one.
    """
    filtered_df = readings.filter(F.col("dataset").isin(*datasets))
    flagged_df = filtered_df.selectExpr(
        "*", "datetime AS for_date", "resolutioncode = 'PT15M' AS is_quarter_hour"
    )
    latest_df = get_latest_records(
        flagged_df, ["for_date", "dataset", *series], [*value_cols, "is_quarter_hour"]
    )
    return latest_df.filter("is_quarter_hour").select(
        "dataset", "for_date", *series, *value_cols
    )


def fuel_generation(readings: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return real-time and day-ahead generation per Elia fuel code. Unmapped codes get a null `psr_type`."""
    generation_expr = F.expr(
        f"IF(dataset = '{REAL_TIME}', generatedpower, dayaheadgenerationschedule)"
    )
    generation_df = readings.withColumn("generation", generation_expr)
    latest_df = get_latest_quarter_hour_readings(
        generation_df, [REAL_TIME, DAY_AHEAD], ["fuelcode"], ["generation"]
    )
    mapped_df = with_code_description(
        latest_df,
        "fuelcode",
        build_code_lookup(code_lists, "elia_fuel"),
        "psr_type",
        "left",
    )
    return mapped_df.selectExpr(
        "dataset", "for_date", "fuelcode AS elia_fuel_code", "psr_type", "generation"
    )


def fuel_pivot(
    fuels: DataFrame, dataset: str, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Pivot one `fuel_generation` dataset on fuel code, with a row per timestamp and fuel type and a total column."""
    dataset_df = fuels.filter(F.col("dataset") == dataset)
    wide_df = pivot_with_total(
        dataset_df,
        ["for_date", "psr_type"],
        "elia_fuel_code",
        "generation",
        "total_generation",
        labels,
    )
    return wide_df.filter("psr_type IS NOT NULL")


def fuel_pivot_cells(
    real_time_pivot: DataFrame, day_ahead_pivot: DataFrame
) -> DataFrame:
    """Unpivot both fuel pivots to long format, so the output schema does not depend on the data."""
    id_cols = ["for_date", "psr_type", "total_generation"]
    pivots = {REAL_TIME: real_time_pivot, DAY_AHEAD: day_ahead_pivot}
    long_dfs = {
        name: melt(df, id_cols, get_column_labels(df), "elia_fuel_code", "generation")
        for name, df in pivots.items()
    }
    return union_with_source(long_dfs, "dataset").select(
        "dataset",
        "for_date",
        "psr_type",
        "elia_fuel_code",
        snake_case("elia_fuel_code").alias("fuel_column"),
        F.col("generation").cast("double"),
        "total_generation",
    )


def fuel_pivot_totals(
    real_time_pivot: DataFrame, day_ahead_pivot: DataFrame
) -> DataFrame:
    """Return the totals of both fuel pivots, which can replace `fuel_generation` as input to `generation_sources`."""
    pivots = {REAL_TIME: real_time_pivot, DAY_AHEAD: day_ahead_pivot}
    totals = {
        name: df.selectExpr("for_date", "psr_type", "total_generation AS generation")
        for name, df in pivots.items()
    }
    return union_with_source(totals, "dataset")


def renewables(readings: DataFrame) -> DataFrame:
    """Return wind and solar readings for every region, including all forecasts."""
    wind_df = get_latest_quarter_hour_readings(
        readings, [WIND], _WIND_SERIES, [*_RENEWABLE_MEASURES, "decrementalbidid"]
    )
    return union_by_name(
        [
            wind_df,
            get_latest_quarter_hour_readings(
                readings, [SOLAR], ["region"], _RENEWABLE_MEASURES
            ),
        ]
    )


def wind_totals(readings: DataFrame) -> DataFrame:
    """Sum national offshore and onshore wind per timestamp. Load factor is total generation over total capacity."""
    wind_df = get_latest_quarter_hour_readings(
        readings, [WIND], _WIND_SERIES, ["measured", "monitoredcapacity"]
    )
    agg_exprs = []
    for label in ("Offshore", "Onshore"):
        generation = sum_where("measured", "offshoreonshore", label)
        capacity = sum_where("monitoredcapacity", "offshoreonshore", label)
        measures = {
            "generation": generation,
            "capacity": capacity,
            "loadfactor": F.try_divide(generation, capacity),
        }
        agg_exprs += [
            expr.alias(f"{label.lower()}_{name}") for name, expr in measures.items()
        ]
    return wind_df.groupBy("for_date").agg(*agg_exprs)


def solar_totals(readings: DataFrame) -> DataFrame:
    """Return national solar generation per timestamp, using the feed's own total because its regions overlap."""
    solar_df = get_latest_quarter_hour_readings(
        readings, [SOLAR], ["region"], ["measured", "monitoredcapacity", "loadfactor"]
    )
    national_df = solar_df.filter("region = 'Belgium'")
    return national_df.selectExpr(
        "for_date",
        "measured AS generation",
        "monitoredcapacity AS capacity",
        "loadfactor",
    )


def generation_sources(
    fuels: DataFrame, wind_df: DataFrame, solar_df: DataFrame
) -> DataFrame:
    """Combine the real-time, day-ahead, wind and solar feeds into one row per fuel type and quarter-hour."""
    fuels_by_type_df = fuels.filter("psr_type IS NOT NULL").selectExpr(
        "psr_type",
        "for_date",
        f"IF(dataset = '{REAL_TIME}', generation, NULL) AS elia_rt_generation",
        f"IF(dataset = '{DAY_AHEAD}', generation, NULL) AS elia_da_generation",
    )
    wind_types = {
        "offshore_generation": OFFSHORE_TYPE,
        "onshore_generation": ONSHORE_TYPE,
    }
    wind_by_type_df = melt(
        wind_df, ["for_date"], wind_types, "psr_type", "elia_rt_wind"
    )
    solar_by_type_df = solar_df.selectExpr(
        f"'{SOLAR_TYPE}' AS psr_type", "for_date", "generation AS elia_rt_solar"
    )
    return union_and_sum(
        [fuels_by_type_df, wind_by_type_df, solar_by_type_df], ["psr_type", "for_date"]
    )


def loads(readings: DataFrame) -> DataFrame:
    """Return Elia grid load and total load per timestamp. Total load includes the distribution grids."""
    load_expr = F.expr("IF(dataset = 'grid_load', eliagridload, totalload)")
    datasets = ["grid_load", "total_load"]
    latest_df = get_latest_quarter_hour_readings(
        readings.withColumn("load", load_expr), datasets, [], ["load"]
    )
    return latest_df.groupBy("for_date").agg(
        *(sum_where("load", "dataset", name).alias(name) for name in datasets)
    )
