"""Persisted models: the warehouse stores their keyed inputs, and new data refreshes only the affected days.

Net generation and the two fuel pivots are tables. The other models are views over those tables and the inputs,
so any later session can read them all without a build. Inputs come either from batch tables or from tables
loaded from landed files; if a warehouse has both, the batch tables take precedence.

Every step recomputes whole partitions from the stored inputs, so a rerun completes an interrupted refresh.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.days import ALL_DAYS, DayRange
from wattloom.feeds import elia
from wattloom.feeds.entsoe import loads as entsoe
from wattloom.functions.times import utc_day
from wattloom.models import belgian_feeds, zones
from wattloom.models.belgian_feeds import FUEL_PIVOTS, READING_SERIES
from wattloom.operators.dedupe import NEWEST_BATCH
from wattloom.operators.reshape import get_column_labels, melt, union_with_source
from wattloom.plans.model_build import build_model_views
from wattloom.session import run_concurrently
from wattloom.sinks.specs import ByPeriod, TableSpec
from wattloom.sinks.tables import Load, Table
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.inputs import KEYS

BATCH_INPUTS = {
    **{
        name: TableSpec(
            f"model_input_{name}", None, KEYS[name], ByPeriod("for_date"), NEWEST_BATCH
        )
        for name in (
            "fuel_generation",
            "zone_demand",
            "day_ahead_prices",
            "border_exchanges",
        )
    },
    "belgian_readings": TableSpec(
        "model_input_belgian_readings",
        None,
        ("datetime", "dataset", "series"),
        ByPeriod("datetime"),
        NEWEST_BATCH,
    ),
}
CODE_INPUTS = {
    name: TableSpec(f"model_input_{name}") for name in ("areas", "code_lists")
}

# Used to detect changes to a pivot's columns without scanning the full history.
FUEL_CODES = TableSpec(
    "elia_fuel_codes_by_day", partitioning=ByPeriod("for_day"), small_partitions=True
)

# Partition names to select from a table, or None for all partitions.
Partitions = Collection[str] | None


def refresh_from_batches(
    inputs: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[str, Load]:
    """Upsert new batches into the stored inputs and refresh the persisted models for the affected days.

    The first run needs all inputs, including `areas` and `code_lists`; later runs need only those with new data.
    """

    def upsert_input(name: str) -> tuple[str, Load]:
        batches = (
            _with_series_key(inputs[name])
            if name == "belgian_readings"
            else inputs[name]
        )
        return name, warehouse.table(BATCH_INPUTS[name]).upsert_batches(batches)

    load_results = dict(
        run_concurrently(
            warehouse.spark, upsert_input, BATCH_INPUTS.keys() & inputs.keys()
        )
    )
    refresh_stored_models(
        warehouse,
        {name: result.partitions for name, result in load_results.items()},
        inputs,
    )
    return load_results


def refresh_stored_models(
    warehouse: Warehouse,
    affected_partitions: Mapping[str, Collection[str]],
    code_tables: Mapping[str, DataFrame],
) -> None:
    """Refresh the persisted models for each input's `affected_partitions`, or in full if a code table changed."""
    stored = {name: warehouse.table(spec) for name, spec in CODE_INPUTS.items()}
    changed = [
        name
        for name in stored.keys() & code_tables.keys()
        if _has_changed(stored[name], code_tables[name])
    ]
    areas, code_lists = (
        code_tables[name] if name in changed else table.read()
        for name, table in stored.items()
    )
    generation_partitions = (
        None if changed else affected_partitions.get("fuel_generation", ())
    )
    readings_partitions = (
        None if changed else affected_partitions.get("belgian_readings", ())
    )

    def refresh_net_generation() -> None:
        net_df = zones.net_generation(
            _read_affected_partitions(
                warehouse, "fuel_generation", generation_partitions
            ),
            areas,
            code_lists,
        )
        _overwrite_partitions(
            warehouse.table(zones.NET_GENERATION), net_df, generation_partitions
        )

    steps = refresh_net_generation, lambda: _refresh_pivots(
        warehouse, code_lists, readings_partitions
    )
    run_concurrently(warehouse.spark, lambda step: step(), steps)
    # Write the code tables last, so that a rerun after an interruption still detects them as changed.
    run_concurrently(
        warehouse.spark, lambda name: stored[name].overwrite(code_tables[name]), changed
    )


def has_persisted_models(warehouse: Warehouse) -> bool:
    """Return whether at least one refresh has completed."""
    return all(warehouse.table(spec).exists() for spec in CODE_INPUTS.values())


def read_persisted_models(
    warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> dict[str, DataFrame]:
    """Read every model from the warehouse for the given UTC days, pruning all other partitions."""
    inputs = {
        name: _read_stored_input(
            warehouse, name, lambda table: table.read_days(days, True)
        )
        for name in BATCH_INPUTS
    }
    code_tables = {
        name: warehouse.table(spec).read() for name, spec in CODE_INPUTS.items()
    }
    return build_model_views(inputs | code_tables, warehouse, days)


def register_persisted_models(warehouse: Warehouse) -> None:
    """Register every model as a temporary view in this session, without computing it."""
    for name, df in read_persisted_models(warehouse).items():
        df.createOrReplaceTempView(name)


def compute_daily_measures(models: Mapping[str, DataFrame]) -> DataFrame:
    """Count and sum every measure of the given models per UTC day, to show what a refresh changed."""

    def unpivot_measures(df: DataFrame) -> DataFrame:
        return melt(
            df,
            ["for_date"],
            [name for name, dtype in df.dtypes if dtype == "double"],
            "measure",
            "value",
        )

    measures_df = union_with_source(
        {name: unpivot_measures(df) for name, df in models.items()}, "model"
    )
    return measures_df.groupBy(
        "model", utc_day("for_date").alias("utc_day"), "measure"
    ).agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        F.sum(F.greatest("value", F.lit(0.0))).alias("positive_sum"),
        F.sum(F.least("value", F.lit(0.0))).alias("negative_sum"),
    )


def _read_affected_partitions(
    warehouse: Warehouse, name: str, partitions: Partitions
) -> DataFrame:
    return _read_stored_input(
        warehouse, name, lambda table: table.read(partitions, provenance=True)
    )


def _read_stored_input(
    warehouse: Warehouse, name: str, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Read an input as a batch table using `read_table`. Each loaded file is treated as a batch."""

    def read_as_batches(spec: TableSpec) -> DataFrame:
        return read_table(warehouse.table(spec)).withColumnRenamed(
            "file_id", "batch_id"
        )

    if warehouse.table(BATCH_INPUTS[name]).exists():
        # The upsert already left one row per key, so the models do not need to deduplicate.
        return read_as_batches(BATCH_INPUTS[name]).drop("batch_id", "row_no")
    if name == "border_exchanges":
        return union_with_source(
            {kind: read_as_batches(spec) for kind, spec in entsoe.EXCHANGES.items()},
            "exchange_type",
        )
    if name == "belgian_readings":
        feeds = (*elia.REALTIME_FEEDS, *elia.DAY_AHEAD_FEEDS)
        return union_with_source(
            {feed.name: read_as_batches(feed.table) for feed in feeds}, "dataset"
        )
    specs = {
        "fuel_generation": entsoe.GENERATION,
        "zone_demand": entsoe.DEMAND,
        "day_ahead_prices": entsoe.PRICES,
    }
    return read_as_batches(specs[name])


def _refresh_pivots(
    warehouse: Warehouse, code_lists: DataFrame, partitions: Partitions
) -> None:
    def read_generation(selected_partitions: Partitions) -> DataFrame:
        return belgian_feeds.fuel_generation(
            _read_affected_partitions(
                warehouse, "belgian_readings", selected_partitions
            ),
            code_lists,
        )

    daily_codes = (
        read_generation(partitions)
        .select("dataset", "elia_fuel_code", utc_day("for_date").alias("for_day"))
        .distinct()
    )
    all_codes = _overwrite_partitions(
        warehouse.table(FUEL_CODES), daily_codes, partitions
    ).table.read()

    def refresh_pivot(dataset: str) -> None:
        table = warehouse.table(FUEL_PIVOTS[dataset])
        if partitions is not None:
            labels = get_column_labels(table.read())
            used_codes = (
                all_codes.filter(F.col("dataset") == dataset)
                .select("elia_fuel_code")
                .distinct()
                .take(len(labels) + 1)
            )
            if {code for (code,) in used_codes} == set(labels.values()):
                table.replace_partitions(
                    belgian_feeds.fuel_pivot(
                        read_generation(partitions), dataset, labels
                    ),
                    partitions,
                )
                return
        table.overwrite(belgian_feeds.fuel_pivot(read_generation(None), dataset))

    run_concurrently(warehouse.spark, refresh_pivot, FUEL_PIVOTS)


def _overwrite_partitions(table: Table, df: DataFrame, partitions: Partitions) -> Load:
    return (
        table.overwrite(df)
        if partitions is None
        else table.replace_partitions(df, emptied=partitions)
    )


def _has_changed(table: Table, df: DataFrame) -> bool:
    return (
        not table.exists()
        or not table.read().exceptAll(df).union(df.exceptAll(table.read())).isEmpty()
    )


def _with_series_key(readings: DataFrame) -> DataFrame:
    """Add the dataset-specific part of the key as one string column, which is null if any component is null."""
    series_key = F.lit("")
    for dataset, key_cols in READING_SERIES.items():
        dataset_key = F.when(
            F.concat(*key_cols).isNotNull(), F.to_json(F.array(*key_cols))
        )
        series_key = F.when(F.col("dataset") == dataset, dataset_key).otherwise(
            series_key
        )
    return readings.withColumn("series", series_key)
