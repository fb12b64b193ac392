"""JSON feeds from the Spanish grid operator: system indicators, the indicator catalogue and daily balances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.days import ALL_DAYS, DayRange
from wattloom.feeds import NoValidInput
from wattloom.functions.parsing import to_wall_time, to_written_time
from wattloom.functions.text import strip_markup
from wattloom.operators.dedupe import has_non_null_key, keep_first
from wattloom.operators.records import (
    MALFORMED_FILE,
    NULL_KEY,
    PROBLEM_COL,
    PROVENANCE_COLUMNS,
    filter_keeping_invalid,
    explode_records,
    filter_valid,
    with_columns_evaluated_once,
)
from wattloom.operators.reshape import union_by_name
from wattloom.sinks.specs import ByPeriod, TableSpec, columns
from wattloom.sinks.tables import Load
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.files import get_latest_files, select_files
from wattloom.sources.json_files import (
    build_array_schema,
    build_object_schema,
    parse_json,
    read_fields,
    read_json_records,
)

DEFAULT_GROUPS = ("REALTIME_HISTORY",)

# Corrections appear after the original value in a response, so the last record takes precedence.
INDICATORS = TableSpec(
    "esios_indicators",
    columns(
        """indicator_id int, short_name string, geo_id bigint, geo_name string, for_date timestamp,
        for_date_cet timestamp_ntz, value double, composited boolean, step_type string, disaggregated boolean,
        values_updated_at timestamp"""
    ),
    ("for_date", "indicator_id", "geo_id"),
    ByPeriod("for_date", "month"),
    precedence="file_id DESC, row_no DESC",
)
CATALOGUE = TableSpec(
    "esios_catalogue",
    columns(
        "indicator_id int, short_name string, long_name string, description string"
    ),
)

_INDICATOR_COLUMNS = columns(
    """id int, short_name string, composited boolean, step_type string, disaggregated boolean,
    values_updated_at timestamp"""
)
_VALUE_COLUMNS = columns(
    "value double, datetime string, datetime_utc timestamp, geo_id bigint, geo_name string"
)
# Demand, wind, nuclear, hydro, solar and international exchanges.
_BALANCE_MEASURES = dict.fromkeys(
    ("dem", "eol", "nuc", "hid", "sol", "inter"), "double"
)


def read_indicators(
    json_files: DataFrame, code_lists: DataFrame, groups: Sequence[str] = DEFAULT_GROUPS
) -> DataFrame:
    """Return one record per indicator value, filtered to `groups` using the 'esios_group' code list."""
    schema = build_object_schema(
        _INDICATOR_COLUMNS,
        {"values": build_array_schema(build_object_schema(_VALUE_COLUMNS))},
    )
    responses = parse_json(
        select_files(json_files, "esios_indicator"), schema, "indicator"
    )
    indicators = responses.withColumns(
        {
            **read_fields("payload", _INDICATOR_COLUMNS),
            "values": F.col("payload.values"),
        }
    )
    group_codes = code_lists.filter(
        (F.col("list_name") == "esios_group") & F.col("meaning").isin(*groups)
    )
    joined = indicators.join(
        group_codes.select("code").distinct(),
        F.expr("CAST(id AS STRING) = code"),
        "left",
    )
    entries = explode_records(
        filter_keeping_invalid(joined, F.isnotnull("code")), "values", "entry"
    )
    fields = {
        **read_fields("entry", _VALUE_COLUMNS),
        "for_date_cet": to_written_time(F.col("entry.datetime")),
    }
    values = with_columns_evaluated_once(entries, fields).withColumnsRenamed(
        {"id": "indicator_id", "datetime_utc": "for_date"}
    )
    return values.select(*PROVENANCE_COLUMNS, *INDICATORS.columns)


def indicator_values(
    json_files: DataFrame, code_lists: DataFrame, groups: Sequence[str] = DEFAULT_GROUPS
) -> DataFrame:
    """Return the valid, deduplicated rows that a load into an empty table would produce, without writing them."""
    valid_records = filter_valid(
        read_indicators(json_files, code_lists, groups)
    ).filter(has_non_null_key(INDICATORS.key))
    return keep_first(valid_records, INDICATORS.key, INDICATORS.precedence).select(
        *INDICATORS.columns
    )


def load_indicators(
    json_files: DataFrame,
    code_lists: DataFrame,
    warehouse: Warehouse,
    days: DayRange = ALL_DAYS,
    groups: Sequence[str] = DEFAULT_GROUPS,
) -> Load:
    """Upsert the Spanish indicators in `groups`. Report empty indicators, and raise `NoValidInput` if all are empty."""
    result = warehouse.table(INDICATORS).upsert(
        read_indicators(days.select(json_files), code_lists, groups)
    )
    if (
        not result.partitions
        and result.rejects().filter(F.col(PROBLEM_COL) == NULL_KEY).isEmpty()
    ):
        raise NoValidInput(
            f"no indicator of {', '.join(groups)} has data for the chosen days"
        )
    return result


def refresh_catalogue(json_files: DataFrame, warehouse: Warehouse) -> Load:
    """Overwrite the Spanish indicator catalogue with the latest parseable download, stripping markup.

    Downloads older than the one already loaded are skipped.
    """
    files = select_files(json_files, "esios_catalogue")
    table = warehouse.table(CATALOGUE)
    if table.exists():
        loaded = union_by_name(
            [
                table.read(provenance=True),
                table.rejects().filter(F.col(PROBLEM_COL) != MALFORMED_FILE),
            ]
        )
        (last_loaded_file_id,) = loaded.agg(F.max("file_id")).first()
        files = (
            files
            if last_loaded_file_id is None
            else files.filter(F.col("file_id") >= last_loaded_file_id)
        )
    parsed_records = _read_catalogues(files).filter(
        ~F.col(PROBLEM_COL).eqNullSafe(MALFORMED_FILE)
    )
    (latest_file_id,) = parsed_records.agg(F.max("file_id")).first()
    if latest_file_id is None:
        return table.replace_partitions(_read_catalogues(files))
    return table.overwrite(
        _read_catalogues(files.filter(F.col("file_id") >= latest_file_id))
    )


def day_balances(json_files: DataFrame) -> DataFrame:
    """Return balances from the latest download for each system and day, with local wall-clock timestamps.

    Responses are wrapped in a JSONP callback. The hour repeated at the end of DST is labelled '2A' and '2B';
    those rows are dropped because their timestamps cannot be parsed.
    """
    files = get_latest_files(
        select_files(json_files, "ree_balance"), ["for_day", "region"]
    )
    unwrapped = files.withColumn(
        "content", F.expr("replace(replace(CAST(content AS STRING), 'null('), ');')")
    )
    responses = parse_json(
        unwrapped,
        build_array_schema(build_object_schema(["ts", *_BALANCE_MEASURES])),
        "valoresHorariosGeneracion",
    )
    fields = {
        "ts": to_wall_time(F.col("entry.ts"), "yyyy-MM-dd HH:mm"),
        **read_fields("entry", _BALANCE_MEASURES),
    }
    entries = (
        explode_records(responses, "payload", "entry")
        .withColumns(fields)
        .filter("ts IS NOT NULL")
    )
    return entries.selectExpr(
        *fields, "region AS requested_system", "for_day AS requested_date"
    )


def _read_catalogues(files: DataFrame) -> DataFrame:
    fields = columns("id int, short_name string, name string, description string")
    entries = read_json_records(files, fields, "indicators")
    renamed = entries.withColumnsRenamed({"id": "indicator_id", "name": "long_name"})
    return renamed.withColumn("description", strip_markup(F.col("description")))
