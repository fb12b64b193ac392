"""Daily job for the French feeds, which reloads a window of days to pick up revisions."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.days import ALL_DAYS, DayRange
from wattloom.feeds import eco2mix, rte
from wattloom.operators.reshape import union_with_source
from wattloom.session import run_concurrently
from wattloom.sinks.tables import Load
from wattloom.sinks.warehouse import Warehouse

# Measure column for each table's daily totals, if it is not `value`.
_PRIMARY_MEASURES = {
    eco2mix.BALANCES.name: "consumption",
    rte.PHYSICAL_FLOWS.name: "net_imports",
}


def load_recent_french_days(
    json_files: DataFrame,
    flat_files: DataFrame,
    warehouse: Warehouse,
    run_day: date,
    days_back: int = 10,
    days_forward: int = 0,
) -> dict[str, Load]:
    """Run all six French loads on the files for the days around `run_day`, preserving other existing rows."""
    return load_french_days(
        json_files,
        flat_files,
        warehouse,
        DayRange.around(run_day, days_back, days_forward),
    )


def load_french_days(
    json_files: DataFrame,
    flat_files: DataFrame,
    warehouse: Warehouse,
    days: DayRange = ALL_DAYS,
) -> dict[str, Load]:
    """Run all six French loads concurrently. A failed load does not block the others."""
    loads = {
        "eco2mix_balances_load": (eco2mix.load_balances, flat_files),
        "rte_unit_generation_load": (rte.load_unit_generation, json_files),
        "rte_generation_15min_load": (rte.load_generation_15min, json_files),
        "rte_generation_by_type_load": (rte.load_generation_by_type, json_files),
        "rte_consumption_load": (rte.load_consumption, json_files),
        "rte_physical_flows_load": (rte.load_physical_flows, json_files),
    }

    def run_load(name: str) -> tuple[str, Load]:
        loader, files = loads[name]
        return name, loader(files, warehouse, days)

    return dict(run_concurrently(warehouse.spark, run_load, loads))


def compute_daily_totals(loads: Mapping[str, Load]) -> DataFrame:
    """Count stored rows and sum the primary measure per load and UTC day, as a quick check for gaps."""

    def read_measure(load: Load) -> DataFrame:
        spec, df = load.table.spec, load.table.read()
        measure = F.col(_PRIMARY_MEASURES.get(spec.name, "value")).cast("double")
        return df.select(spec.periods.day(df).alias("utc_day"), measure.alias("value"))

    unioned_df = union_with_source(
        {name: read_measure(load) for name, load in loads.items()}, "load_name"
    )
    return unioned_df.groupBy("load_name", "utc_day").agg(
        F.count("*").alias("row_count"), F.sum("value").alias("value_sum")
    )
