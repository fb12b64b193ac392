"""Ingest JSON responses from RTE, the French grid operator: generation, consumption, border flows and reservoirs.

Every response is a list of series, each with a `values` array whose entries hold start, end and update
timestamps and a numeric value.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.days import ALL_DAYS, DayRange
from wattloom.functions.times import PARIS, local_hour_start
from wattloom.operators.dedupe import add_occurrence_counts, has_non_null_key
from wattloom.operators.records import (
    NULL_KEY,
    PROBLEM_COL,
    PROVENANCE_COLUMNS,
    DUPLICATE_KEY,
    flag_invalid,
    format_invalid_reason,
    explode_records,
    filter_valid,
    with_columns_evaluated_once,
)
from wattloom.operators.reshape import union_with_source
from wattloom.sinks.specs import ByPeriod, TableSpec, columns
from wattloom.sinks.tables import Load
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.files import get_latest_files, select_files
from wattloom.sources.json_files import (
    build_array_schema,
    build_object_schema,
    parse_json,
    read_fields,
    scalar_text,
)

OUTSIDE_DAY = "outside the requested day"
HOME_COUNTRY = "France"
# Great Britain is also reported per interconnector, so including its total would double-count the flows.
EXCLUDED_COUNTERPARTY = "GB"

_VALUE_COLUMNS = columns(
    "start_date timestamp, end_date timestamp, updated_date timestamp, value double"
)
_VALUES_FIELD = {"values": build_array_schema(build_object_schema(_VALUE_COLUMNS))}

UNIT_GENERATION = TableSpec(
    "rte_generation_by_unit",
    columns("production_type string, unit_name string, unit_code string")
    | _VALUE_COLUMNS
    | {"value": "bigint"},
    ("start_date", "unit_code"),
    ByPeriod("start_date", "month"),
)
GENERATION_15MIN = TableSpec(
    "rte_generation_15min",
    _VALUE_COLUMNS | columns("production_type string, production_subtype string"),
    ("start_date", "production_type", "production_subtype"),
    ByPeriod("start_date", "year"),
)
GENERATION_BY_TYPE = TableSpec(
    "rte_generation_by_type",
    {"production_type": "string"} | _VALUE_COLUMNS,
    ("start_date", "production_type"),
    ByPeriod("start_date", "year"),
)
CONSUMPTION = TableSpec(
    "rte_consumption",
    columns(
        "data_type string, updated_date timestamp, start_date timestamp, end_date timestamp, value double"
    ),
    ("start_date",),
    ByPeriod("start_date", "year"),
)
PHYSICAL_FLOWS = TableSpec(
    "rte_physical_flows",
    columns(
        "counterparty string, for_date timestamp, imports double, exports double, net_imports double"
    ),
    ("for_date", "counterparty"),
    ByPeriod("for_date", "year"),
)


def read_unit_generation(json_files: DataFrame) -> DataFrame:
    """Read generation per unit, flagging records outside the requested day."""
    unit_field = {"unit": build_object_schema(["eic_code", "name", "production_type"])}
    files = select_files(json_files, "rte_units")
    series = _read_series(
        files,
        "actual_generations_per_unit",
        build_object_schema((), unit_field | _VALUES_FIELD),
    )
    labels = {
        "production_type": _series_label("unit.production_type"),
        "unit_name": _series_label("unit.name"),
        "unit_code": _series_label("unit.eic_code"),
    }
    return _flag_outside_day(_read_values(series, labels, "bigint")).drop("for_day")


def read_generation_15min(json_files: DataFrame) -> DataFrame:
    """Read the 15-minute generation mix by type and subtype, including totals."""
    labels = {
        name: _series_label(name) for name in ("production_type", "production_subtype")
    }
    files = select_files(json_files, "rte_mix_15min")
    series = _read_series(
        files,
        "generation_mix_15min_time_scale",
        build_object_schema(labels, _VALUES_FIELD),
    )
    return _read_values(series, labels).drop("for_day")


def read_generation_by_type(json_files: DataFrame) -> DataFrame:
    """Read hourly generation by type, excluding the TOTAL series."""
    labels = {"production_type": _series_label("production_type")}
    files = select_files(json_files, "rte_by_type")
    series = _read_series(
        files,
        "actual_generations_per_production_type",
        build_object_schema(labels, _VALUES_FIELD),
    )
    return _read_values(
        series.filter("series.production_type IS DISTINCT FROM 'TOTAL'"), labels
    ).drop("for_day")


def read_consumption(json_files: DataFrame) -> DataFrame:
    """Read observed real-time consumption from the first series of each response; the others are forecasts."""
    series = _read_first_series(
        select_files(json_files, "rte_consumption"), "short_term"
    )
    return _read_values(series, {"data_type": F.lit("observed")}).drop("for_day")


def read_physical_flows(json_files: DataFrame) -> DataFrame:
    """Read imports, exports and net imports per file and timestamp, using the file's region as the counterparty.

    A file with multiple values for the same direction and timestamp is ambiguous and is flagged as invalid.
    """
    files = select_files(json_files, "rte_flows").filter(
        F.col("region") != EXCLUDED_COUNTERPARTY
    )
    series = _read_series(
        files,
        "physical_flows",
        build_object_schema(["receiver_country_name"], _VALUES_FIELD),
    )
    is_import = _series_label("receiver_country_name").eqNullSafe(HOME_COUNTRY)
    records = _read_values(
        series, {"counterparty": F.col("region"), "inward": is_import}
    )
    flows = (
        flag_invalid(records, {NULL_KEY: F.isnull("start_date")})
        .withColumns(
            {
                "for_date": F.col("start_date"),
                "apart": F.nvl2(PROBLEM_COL, "row_no", F.lit(None)),
            }
        )
        .repartition("file_id")
        .groupBy("file_id", PROBLEM_COL, "apart", "counterparty", "for_date")
        .agg(
            F.min("row_no").alias("row_no"),
            F.expr("max(value) FILTER (WHERE inward)").alias("imports"),
            F.expr("max(value) FILTER (WHERE NOT inward)").alias("exports"),
            F.expr(
                "greatest(count(IF(inward, start_date, NULL)), count(IF(inward, NULL, start_date)))"
            ).alias("given"),
        )
    )
    file_has_duplicates = F.max("given").over(Window.partitionBy("file_id")) > 1
    validated = flag_invalid(
        flows,
        {
            format_invalid_reason(
                "a direction has two values for one instant"
            ): file_has_duplicates
        },
    )
    return validated.withColumn("net_imports", F.expr("imports - exports")).drop(
        "apart", "given"
    )


def consolidated_consumption(json_files: DataFrame) -> DataFrame:
    """Return consolidated consumption from the latest download for each day, filtered to that day."""
    files = get_latest_files(select_files(json_files, "rte_consolidated"), ["for_day"])
    records = _read_values(
        _read_first_series(files, "consolidated_power_consumption"), {}
    )
    return filter_valid(_flag_outside_day(records)).select(
        "updated_date", "start_date", "end_date", "value"
    )


def water_reserves(json_files: DataFrame) -> DataFrame:
    """Return weekly reservoir stocks from the latest download for each day."""
    files = get_latest_files(select_files(json_files, "rte_reserves"), ["for_day"])
    series = parse_json(
        files, build_object_schema((), _VALUES_FIELD), "water_reserves"
    ).withColumnRenamed("payload", "series")
    return filter_valid(_read_values(series, {})).select("for_day", *_VALUE_COLUMNS)


def find_duplicate_values(json_files: DataFrame) -> DataFrame:
    """Return every value whose key is duplicated within its response, numbered in file order."""
    feeds: dict[str, tuple[Callable[[DataFrame], DataFrame], TableSpec]] = {
        "rte_mix_15min": (read_generation_15min, GENERATION_15MIN),
        "rte_by_type": (read_generation_by_type, GENERATION_BY_TYPE),
        "rte_consumption": (read_consumption, CONSUMPTION),
    }
    records_by_dataset = {
        dataset: filter_valid(reader(json_files)).filter(has_non_null_key(spec.key))
        for dataset, (reader, spec) in feeds.items()
    }
    key_columns = ["production_type", "production_subtype", "start_date"]
    with_counts = add_occurrence_counts(
        union_with_source(records_by_dataset, "dataset"), key_columns
    )
    return with_counts.filter("occurrences > 1").select(
        "dataset", "file_id", *key_columns, "occurrence", "value"
    )


def load_unit_generation(
    json_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Upsert French generation per unit."""
    return warehouse.table(UNIT_GENERATION).upsert(
        read_unit_generation(days.select(json_files))
    )


def load_generation_15min(
    json_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Upsert the French 15-minute generation mix."""
    return _upsert_reporting_duplicates(
        read_generation_15min(days.select(json_files)), warehouse, GENERATION_15MIN
    )


def load_generation_by_type(
    json_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Upsert French hourly generation by type."""
    return _upsert_reporting_duplicates(
        read_generation_by_type(days.select(json_files)), warehouse, GENERATION_BY_TYPE
    )


def load_consumption(
    json_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Upsert French observed consumption."""
    return _upsert_reporting_duplicates(
        read_consumption(days.select(json_files)), warehouse, CONSUMPTION
    )


def load_physical_flows(
    json_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Upsert French imports and exports per counterparty."""
    return warehouse.table(PHYSICAL_FLOWS).upsert(
        read_physical_flows(days.select(json_files))
    )


def _upsert_reporting_duplicates(
    records: DataFrame, warehouse: Warehouse, spec: TableSpec
) -> Load:
    with_counts = add_occurrence_counts(records, spec.key)
    validated = flag_invalid(
        with_counts,
        {DUPLICATE_KEY: has_non_null_key(spec.key) & F.expr("occurrence > 1")},
    )
    return warehouse.table(spec).upsert(validated.drop("occurrence", "occurrences"))


def _read_series(files: DataFrame, root_key: str, schema: str) -> DataFrame:
    return explode_records(
        parse_json(files, build_array_schema(schema), root_key), "payload", "series"
    )


def _read_first_series(files: DataFrame, root_key: str) -> DataFrame:
    return parse_json(
        files, build_array_schema(build_object_schema((), _VALUES_FIELD)), root_key
    ).withColumn("series", F.get("payload", 0))


def _series_label(path: str) -> Column:
    return scalar_text(F.col(f"series.{path}"))


def _read_values(
    series: DataFrame, labels: Mapping[str, Column], value_type: str = "double"
) -> DataFrame:
    """Explode `series.values` into one record per value, adding `labels` as extra columns."""
    passthrough_columns = [*PROVENANCE_COLUMNS, "for_day"]
    labelled = series.select(
        *passthrough_columns,
        "series.values",
        *(label.alias(name) for name, label in labels.items()),
    )
    records = with_columns_evaluated_once(
        explode_records(labelled, "values", "entry"),
        read_fields("entry", _VALUE_COLUMNS | {"value": value_type}),
    )
    return records.select(*passthrough_columns, *labels, *_VALUE_COLUMNS)


def _flag_outside_day(records: DataFrame) -> DataFrame:
    """Flag records starting outside 00:00 to 23:00 Paris time; the API returns extra hours for short ranges."""
    is_within_day = F.col("start_date").between(
        local_hour_start("for_day", PARIS), local_hour_start("for_day", PARIS, 23)
    )
    return flag_invalid(
        records, {NULL_KEY: F.isnull("start_date"), OUTSIDE_DAY: ~is_within_day}
    )
