"""Command-line interface with one subcommand per job, for manual or scheduled runs.

A job's options are derived from its function signature: inputs are resolved by parameter name, and every
other parameter has an entry in `OPTIONS`.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import queries as analytics_queries
from wattloom.days import DayRange
from wattloom.feeds import (
    code_tables,
    eco2mix,
    elia,
    jao,
    ned,
    raw_zone,
    ren,
    rte,
    spain,
)
from wattloom.feeds import queries as feed_queries
from wattloom.feeds.entsoe import audit
from wattloom.feeds.entsoe import loads as entsoe
from wattloom.feeds.omie import archives, results
from wattloom.models import queries as model_queries
from wattloom.plans import (
    backfills,
    change_sets,
    daily,
    end_to_end,
    model_build,
    model_refresh,
)
from wattloom.plans import queries as plan_queries
from wattloom.plans.bound_sql import run_sql
from wattloom.session import build_session
from wattloom.sinks.database import SETTINGS_PREFIX, Database
from wattloom.sinks.specs import GRAINS
from wattloom.sinks.tables import Load, count_rejected_records
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.files import find_misplaced_downloads, read_download_folder
from wattloom.sources.inputs import (
    FILE_TABLES,
    SCHEMAS,
    read_file_tables,
    read_input,
    stream_input,
)
from wattloom.streaming import outages, series, windows

JOBS = {
    "raw-zone": raw_zone.land_files,
    "code-tables": code_tables.refresh_code_tables,
    "mapping-sheets": code_tables.refresh_mapping_sheets,
    "entsoe-audit": audit.audit_files,
    "entsoe-generation": entsoe.load_generation,
    "entsoe-generation-facts": entsoe.refresh_generation_facts,
    "entsoe-demand": entsoe.load_demand,
    "entsoe-prices": entsoe.load_prices,
    "entsoe-unit-generation": entsoe.load_unit_generation,
    "entsoe-plants": entsoe.load_plants,
    "entsoe-exchanges": entsoe.load_exchanges,
    "entsoe-from-raw-zone": entsoe.load_from_raw_zone,
    "eco2mix-unpack": eco2mix.land_archives,
    "eco2mix-balances": eco2mix.load_balances,
    "eco2mix-archives": eco2mix.load_archives,
    "rte-unit-generation": rte.load_unit_generation,
    "rte-generation-15min": rte.load_generation_15min,
    "rte-generation-by-type": rte.load_generation_by_type,
    "rte-consumption": rte.load_consumption,
    "rte-physical-flows": rte.load_physical_flows,
    "rte-recent-days": daily.load_recent_french_days,
    "omie-unpack": archives.land_archives,
    "omie-archives": archives.load_month_archives,
    "omie-archive-bids": archives.load_bids_and_schedules,
    "omie-curves": results.load_curves,
    "omie-schedules": results.load_schedules,
    "omie-prices": results.load_marginal_prices,
    "omie-totals": results.load_totals,
    "esios-indicators": spain.load_indicators,
    "esios-catalogue": spain.refresh_catalogue,
    "elia-realtime": elia.load_realtime_history,
    "elia-day-ahead": elia.load_day_ahead_history,
    "elia-outages": elia.load_outages,
    "elia-units": elia.load_generation_units,
    "ren-water-balance": ren.load_water_balance,
    "ren-capacity": ren.load_capacity,
    "ren-power-balance": ren.load_power_balance,
    "ren-hydro": ren.load_hydro,
    "ned-generation": ned.load_generation,
    "jao-resources": jao.merge_resources,
    "merge-generation": change_sets.merge_generation,
    "sync-demand": change_sets.sync_demand,
    "demand-history": backfills.store_first_publications,
    "backfill-demand": backfills.backfill_demand,
    "net-generation": backfills.rebuild_net_generation,
    "build-models": model_build.build_models,
    "refresh-models": model_refresh.refresh_from_batches,
    "files-to-models": end_to_end.files_to_models,
}
STREAMS = {
    "stream-generation-files": series.ingest_generation_files,
    "stream-unit-generation": series.upsert_unit_generation,
    "stream-exchange-means": series.track_exchange_means,
    "stream-settled-means": windows.settle_exchange_means,
    "stream-outages": outages.track_outages,
    "stream-belgian-demand": series.track_belgian_demand,
}
QUERIES = {
    name: function
    for module in (feed_queries, model_queries, plan_queries, analytics_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

OPTIONS = {
    "regions": {"nargs": "+", "help": "only files of these regions"},
    "exchange_types": {"nargs": "+", "choices": list(entsoe.EXCHANGES)},
    "months": {"nargs": "+", "metavar": "yyyyMM"},
    "kinds": {"nargs": "+", "choices": list(archives.LINE_READERS)},
    "groups": {"nargs": "+", "help": "names of indicator groups"},
    "type_codes": {"nargs": "+", "type": int},
    "resources": {"nargs": "+"},
    "zone_names": {"nargs": "+"},
    "selection": {
        "nargs": "+",
        "choices": list(model_build.MODELS),
        "metavar": "MODEL",
    },
    "run_day": {"type": date.fromisoformat},
    "days_back": {"type": int},
    "days_forward": {"type": int},
    "change_set": {"help": "a name for this merge; give the same one to repeat it"},
    "fail_on_repeats": {"action": "store_true"},
    "interval": {
        "help": "keep running, and look for input this often, e.g. '5 minutes'"
    },
    "delay": {"help": "how long an hour stays open, e.g. '24 hours'"},
    "state_partitions": {"type": int},
    "delivery": {
        "help": "an SQL expression that orders the deliveries within a piece, e.g. 'batch_id'"
    },
}

_FILE_INPUTS = {f"{source}_files": table for source, table in FILE_TABLES.items()}
_STATIC_TABLES = ("areas", "code_lists")
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(SparkSession.getActiveSession() or build_session(), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wattloom",
        description="Load, harmonise and analyse European power-market data.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, doc_source: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("--data", default=".", help="the folder of input tables")
        subparser.set_defaults(run=handler)
        return subparser

    for name, job in (JOBS | STREAMS).items():
        _add_job_options(
            add_command(name, _run_job, job), job, is_stream=name in STREAMS
        )

    query_parser = add_command("query", _run_query, _run_query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help=", ".join(sorted(QUERIES))
    )
    sql_parser = add_command("sql", _run_sql, _run_sql)
    sql_parser.add_argument("text", help="the query; :name is a parameter")
    sql_parser.add_argument("--parameters", type=json.loads, help="a JSON object")
    sql_parser.add_argument(
        "--warehouse",
        help="a warehouse whose tables and lasting models the query may read",
    )
    sql_parser.add_argument(
        "--models", **OPTIONS["selection"], help="models to build for the query"
    )
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--out", help="a new folder for the whole result as Parquet"
        )
    return parser


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable, is_stream: bool
) -> None:
    subparser.set_defaults(job=job, downloads=None, selection=None)
    parameters = inspect.signature(job).parameters
    if "warehouse" in parameters:
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of stored tables"
        )
        subparser.add_argument(
            "--grain",
            choices=GRAINS,
            default="day",
            help="the warehouse's shortest time partition",
        )
    if is_stream:
        subparser.add_argument(
            "--files-per-piece", type=int, help="take this many input files at a time"
        )
    elif parameters.keys() & {*_FILE_INPUTS, "file_tables"}:
        subparser.add_argument(
            "--downloads",
            help="read loose files, <dataset>/<yyyyMMdd>[/<region>]/<name>, from here",
        )
    if "days" in parameters:
        subparser.add_argument("--first-day", type=date.fromisoformat)
        subparser.add_argument("--last-day", type=date.fromisoformat)
    for name in filter(OPTIONS.get, parameters):
        default = parameters[name].default
        flag = "--" + name.replace("_", "-")
        subparser.add_argument(
            flag,
            default=default,
            required=default is inspect.Parameter.empty,
            **OPTIONS[name],
        )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if (
        arguments.downloads
        and not (
            skipped_files := find_misplaced_downloads(spark, arguments.downloads)
        ).isEmpty()
    ):
        print("These files are left out, since their folders name no dataset and day:")
        skipped_files.show(_MAX_DISPLAY_ROWS, truncate=False)
    result = arguments.job(
        *(
            _resolve_argument(spark, arguments, name)
            for name in inspect.getfullargspec(arguments.job).args
        )
    )
    if isinstance(result, model_build.Build):
        result.report().orderBy("model").show(_MAX_DISPLAY_ROWS, truncate=False)
        result.raise_on_failure()
    elif result and isinstance(result, Load | Mapping):
        load_results = [result] if isinstance(result, Load) else result.values()
        for load_result in load_results:
            print(
                f"{load_result.table.spec.name}: rows for {len(load_result.partitions)} partitions"
            )
        count_rejected_records(load_results).orderBy("table_name", "problem").show(
            _MAX_DISPLAY_ROWS, truncate=False
        )


def _resolve_argument(
    spark: SparkSession, arguments: argparse.Namespace, name: str
) -> object:
    if name == "warehouse":
        return Warehouse(spark, arguments.warehouse, arguments.grain)
    if name == "database":
        return Database.configured(spark) or sys.exit(
            f"set {SETTINGS_PREFIX}url to name the database"
        )
    if name == "days":
        return DayRange(arguments.first_day, arguments.last_day)
    if name == "inputs":
        return model_build.read_model_inputs(spark, arguments.data, arguments.selection)
    if arguments.downloads and name in (*_FILE_INPUTS, "file_tables"):
        downloaded_files = read_download_folder(spark, arguments.downloads)
        return (
            {"downloads": downloaded_files}
            if name == "file_tables"
            else downloaded_files
        )
    if name == "file_tables":
        return read_file_tables(spark, arguments.data)
    table = _FILE_INPUTS.get(name, name)
    if table not in SCHEMAS:
        return getattr(arguments, name)
    if arguments.command in STREAMS and table not in _STATIC_TABLES:
        return stream_input(spark, arguments.data, table, arguments.files_per_piece)
    return read_input(spark, arguments.data, table)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one of the named queries over the input tables."""
    _write_or_show(QUERIES[arguments.name](spark, arguments.data), arguments.out)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run SQL with bound parameters over stored tables and models."""
    if arguments.warehouse:
        warehouse = Warehouse(spark, arguments.warehouse)
        warehouse.register_views()
        if model_refresh.has_persisted_models(warehouse):
            model_refresh.register_persisted_models(warehouse)
    if arguments.models:
        inputs = model_build.read_model_inputs(spark, arguments.data, arguments.models)
        model_build.build_models(
            inputs, Warehouse.scratch(spark), arguments.models
        ).raise_on_failure()
    _write_or_show(run_sql(spark, arguments.text, arguments.parameters), arguments.out)


def _write_or_show(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
