"""Build models in dependency order and register each as a temporary view."""

import logging
from collections import Counter
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattloom.days import DayRange
from wattloom.models import belgian_balance, belgian_feeds, transmission, zones
from wattloom.models.belgian_feeds import DAY_AHEAD, FUEL_PIVOTS, REAL_TIME
from wattloom.operators.flows import net_imports
from wattloom.session import run_concurrently, staged
from wattloom.sinks.specs import TableSpec
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.inputs import SCHEMAS, read_input

log = logging.getLogger(__name__)

ModelSelection = Sequence[str] | None

_SUMMARY_TYPES = {
    "model": pa.string(),
    "row_count": pa.int64(),
    "first_micros": pa.int64(),
    "last_micros": pa.int64(),
}


@dataclass(frozen=True)
class Model:
    """A transformation of input tables and upstream models.

    Attributes:
        derive: Transformation that takes one DataFrame per entry in `reads`, in that order.
        reads: Names of the input tables and models that this model depends on.
        table: Table to materialise the model into, or None for a view.
        part: Whether this is a sub-model of another model, reported only when explicitly selected.
    """

    derive: Callable[..., DataFrame]
    reads: Sequence[str]
    table: TableSpec | None = None
    part: bool = False


def _derive_generation_sources(
    real_time: DataFrame, day_ahead: DataFrame, wind: DataFrame, solar: DataFrame
) -> DataFrame:
    return belgian_feeds.generation_sources(
        belgian_feeds.fuel_pivot_totals(real_time, day_ahead), wind, solar
    )


def _make_pivot_model(dataset: str) -> Model:
    derive = partial(belgian_feeds.fuel_pivot, dataset=dataset)
    return Model(derive, ["elia_fuel_staging"], FUEL_PIVOTS[dataset], part=True)


def _make_net_flow_model(flow_type: str, part: bool = False) -> Model:
    return Model(
        lambda df: df.filter(df["flow_type"] == flow_type),
        ["historic_transmission"],
        part=part,
    )


MODELS = {
    "net_generation_by_fuel": Model(
        zones.net_generation,
        ["fuel_generation", "areas", "code_lists"],
        zones.NET_GENERATION,
    ),
    "elia_fuel_staging": Model(
        belgian_feeds.fuel_generation, ["belgian_readings", "code_lists"]
    ),
    "elia_renewables_staging": Model(belgian_feeds.renewables, ["belgian_readings"]),
    "elia_wind_clean": Model(belgian_feeds.wind_totals, ["belgian_readings"]),
    "elia_solar_clean": Model(belgian_feeds.solar_totals, ["belgian_readings"]),
    "elia_demand": Model(belgian_feeds.loads, ["belgian_readings"]),
    "elia_border_flows": Model(transmission.belgian_border_flows, ["belgian_readings"]),
    "physical_flows_netted": _make_net_flow_model("physical_flow"),
    "rt_gen_byfuel_wide": _make_pivot_model(REAL_TIME),
    "da_gen_byfuel_wide": _make_pivot_model(DAY_AHEAD),
    "da_comex_netted": _make_net_flow_model("da_comex", part=True),
    "da_total_comex_netted": _make_net_flow_model("da_total_comex", part=True),
    "historic_transmission": Model(
        transmission.netted_flows, ["border_exchanges", "areas"]
    ),
    "prices_by_zone": Model(zones.prices, ["day_ahead_prices", "areas"]),
    "demand_by_zone": Model(zones.demand, ["zone_demand", "areas"]),
    "interchange_multisource": Model(
        transmission.reconciled_flows, ["physical_flows_netted", "elia_border_flows"]
    ),
    "hourly_prices": Model(zones.hourly_product, ["prices_by_zone"]),
    "be_demand_multisource": Model(
        belgian_balance.reconciled_demand, ["demand_by_zone", "elia_demand"]
    ),
    "net_import_position": Model(net_imports, ["interchange_multisource"]),
    "elia_fuel_pivots": Model(
        belgian_feeds.fuel_pivot_cells, ["rt_gen_byfuel_wide", "da_gen_byfuel_wide"]
    ),
    "elia_generation_multisource": Model(
        _derive_generation_sources,
        [
            "rt_gen_byfuel_wide",
            "da_gen_byfuel_wide",
            "elia_wind_clean",
            "elia_solar_clean",
        ],
    ),
    "be_generation_multisource": Model(
        belgian_balance.reconciled_generation,
        ["net_generation_by_fuel", "elia_generation_multisource"],
    ),
}


@dataclass
class Build:
    """The outcome of each model in a build: summarised, failed, or skipped due to an upstream failure."""

    spark: SparkSession
    summaries: list[dict] = field(default_factory=list)
    failed: dict[str, Exception] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    def summarise(self, name: str, df: DataFrame) -> None:
        """Add a model's row count and time range to the report."""
        summary = df.selectExpr(
            "count(*)", "unix_micros(min(for_date))", "unix_micros(max(for_date))"
        ).first()
        self.summaries.append(dict(zip(_SUMMARY_TYPES, (name, *summary), strict=True)))

    def report(self) -> DataFrame:
        """Return the row count and time range of each summarised model."""
        return self.spark.createDataFrame(
            pa.Table.from_pylist(self.summaries, pa.schema(_SUMMARY_TYPES))
        ).selectExpr(
            "model",
            "row_count",
            "timestamp_micros(first_micros) AS first_for_date",
            "timestamp_micros(last_micros) AS last_for_date",
        )

    def raise_on_failure(self) -> "Build":
        """Raise a RuntimeError if any model failed."""
        if self.failed:
            cause = next(iter(self.failed.values()))
            raise RuntimeError(
                f"failed: {sorted(self.failed)}; skipped: {sorted(self.skipped)}"
            ) from cause
        return self


def get_top_level_models(models: Mapping[str, Model] = MODELS) -> list[str]:
    """Return the names of all models except sub-models."""
    return [name for name, model in models.items() if not model.part]


def build_model_views(
    inputs: Mapping[str, DataFrame], warehouse: Warehouse, days: DayRange
) -> dict[str, DataFrame]:
    """Return all models lazily: persisted ones are read for `days`, the rest are views over those and the inputs."""
    dfs = dict(inputs)
    for name in _sort_topologically(MODELS, MODELS, inputs):
        if spec := MODELS[name].table:
            dfs[name] = warehouse.table(spec).read_days(days)
        else:
            dfs[name] = MODELS[name].derive(*(dfs[dep] for dep in MODELS[name].reads))
    return {name: dfs[name] for name in MODELS}


def read_model_inputs(
    spark: SparkSession, data_dir: str, selection: ModelSelection = None
) -> dict[str, DataFrame]:
    """Read the input tables that the selected models need."""
    deps = {
        dep
        for name in _sort_topologically(selection or MODELS, MODELS, SCHEMAS)
        for dep in MODELS[name].reads
    }
    return {name: read_input(spark, data_dir, name) for name in deps & SCHEMAS.keys()}


def build_models(
    inputs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    selection: ModelSelection = None,
    *,
    models: Mapping[str, Model] = MODELS,
) -> Build:
    """Build the selected models (all by default) and their dependencies, registering each as a temporary view.

    Independent models run concurrently, and a view with multiple consumers is materialised once in scratch space.
    A failure skips only the downstream models.
    """
    reported_models = set(selection or get_top_level_models(models))
    futures: dict[str, Future] = {
        name: Future()
        for name in _sort_topologically(selection or models, models, inputs)
    }
    ref_counts = Counter(
        [*reported_models, *(dep for name in futures for dep in models[name].reads)]
    )
    build = Build(warehouse.spark)

    def build_model(name: str) -> DataFrame | None:
        model = models[name]
        sources = [
            futures[dep].result() if dep in futures else inputs[dep]
            for dep in model.reads
        ]
        if any(source is None for source in sources):
            build.skipped.append(name)
            return None
        df = model.derive(*sources)
        if model.table:
            df = warehouse.table(model.table).overwrite(df).table.read()
        elif ref_counts[name] > 1:
            df = staged(df)
        if name in reported_models:
            build.summarise(name, df)
        df.createOrReplaceTempView(name)
        return df

    def try_build_model(name: str) -> None:
        try:
            futures[name].set_result(build_model(name))
        except Exception as error:
            log.exception("model %s failed", name)
            build.failed[name] = error
            futures[name].set_result(None)

    # Models start in topological order to avoid deadlock: each waits only on models that have already started.
    run_concurrently(warehouse.spark, try_build_model, futures)
    return build


def _sort_topologically(
    names: Iterable[str], models: Mapping[str, Model], inputs: Container[str]
) -> list[str]:
    """Return the given models and their transitive model dependencies, upstream first."""
    ordered = []
    for name in names:
        if name not in models:
            raise ValueError(
                f"{name!r} is no model; choose from {', '.join(sorted(models))}"
            )
        upstream = (dep for dep in models[name].reads if dep not in inputs)
        ordered += [*_sort_topologically(upstream, models, inputs), name]
    return list(dict.fromkeys(ordered))
