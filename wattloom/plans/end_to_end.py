"""End-to-end pipeline from landed files to keyed tables to models."""

from functools import partial

from pyspark.sql import DataFrame

from wattloom.days import ALL_DAYS, DayRange
from wattloom.feeds import elia
from wattloom.feeds.entsoe import loads as entsoe
from wattloom.feeds.entsoe import series
from wattloom.models.belgian_feeds import DAY_AHEAD, REAL_TIME
from wattloom.plans.model_build import Build, get_top_level_models
from wattloom.plans.model_refresh import read_persisted_models, refresh_stored_models
from wattloom.session import run_concurrently
from wattloom.sinks.warehouse import Warehouse


def files_to_models(
    xml_files: DataFrame,
    json_files: DataFrame,
    areas: DataFrame,
    code_lists: DataFrame,
    warehouse: Warehouse,
    days: DayRange = ALL_DAYS,
) -> Build:
    """Load the European and Belgian files for `days`, refresh the persisted models, and report on those days."""
    doc_types = entsoe.SERIES_TABLES.keys() - {series.UNIT_GENERATION}
    loaders = (
        partial(
            entsoe.load_series, lambda _: days.select(xml_files), warehouse, doc_types
        ),
        partial(elia.load_realtime_history, json_files, warehouse, days),
        partial(elia.load_day_ahead_history, json_files, warehouse, days),
    )
    european, real_time, day_ahead = run_concurrently(
        warehouse.spark, lambda loader: loader(), loaders
    )
    fuel_partitions = {
        *real_time[REAL_TIME].partitions,
        *day_ahead[DAY_AHEAD].partitions,
    }
    changed = {
        "fuel_generation": european[entsoe.GENERATION.name].partitions,
        "belgian_readings": fuel_partitions,
    }
    refresh_stored_models(
        warehouse, changed, {"areas": areas, "code_lists": code_lists}
    )

    models = read_persisted_models(warehouse, days)
    build = Build(warehouse.spark)
    run_concurrently(
        warehouse.spark,
        lambda name: build.summarise(name, models[name]),
        get_top_level_models(),
    )
    return build
