"""Ingest files from REN, the Portuguese grid operator: water balance, installed capacity, power balance and hydro."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.days import ALL_DAYS, DayRange
from wattloom.functions.parsing import to_number, to_wall_time
from wattloom.functions.text import snake_case
from wattloom.operators.records import (
    PROBLEM_COL,
    PROVENANCE_COLUMNS,
    flag_invalid,
    format_invalid_reason,
    filter_keeping_invalid,
    explode_records,
    with_columns_evaluated_once,
)
from wattloom.sinks.specs import ByPeriod, TableSpec, columns
from wattloom.sinks.tables import Load
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.files import select_files
from wattloom.sources.json_files import (
    build_array_schema,
    leaf_to_text,
    build_object_schema,
    parse_json,
    scalar_text,
)
from wattloom.sources.text_files import (
    SKIPPED_FIELD,
    WRONG_FIELD_COUNT,
    DelimitedLayout,
    Field,
    get_fields_at,
    find_header_indices,
    lines_of,
    read_delimited,
    read_text,
    cast_fields,
    trim_array,
)

HYDRO_TYPES = ("reservoir", "run_of_river", "small_hydro", "total_hydro")
# The water balance repeats each item as a percentage on a line with this label.
PERCENT_LINE = "[%]"
# Map hydro chart series to column names. The pumping series is unnamed in the payload.
PUMPING = "Pumping"
HYDRO_SERIES = {
    PUMPING: "pumped_storage",
    "Small Hydro": "small_hydro",
    "Run-of-River": "run_of_river",
    "Reservoirs": "reservoir",
}

WATER_BALANCE = TableSpec(
    "ren_water_balance",
    columns("field string, for_day date, hydro_type string, value double"),
    ("for_day", "field", "hydro_type"),
    ByPeriod("for_day", "year"),
)
CAPACITY = TableSpec(
    "ren_capacity",
    columns("for_day date, field string, capacity double"),
    ("for_day", "field"),
    ByPeriod("for_day", "year"),
)
POWER_BALANCE = TableSpec(
    "ren_power_balance",
    columns(
        """date_and_time timestamp_ntz, hydro double, wind double, solar double, biomass double, wave double,
        natural_gas_combined_cycle double, natural_gas_cogeneration double, coal double, other_thermal double,
        imports double, exports double, pumping double, consumption double"""
    ),
    ("date_and_time",),
    ByPeriod("date_and_time", "year"),
)
HYDRO = TableSpec(
    "ren_hydro_production",
    {"for_date": "timestamp_ntz"}
    | dict.fromkeys([*HYDRO_SERIES.values(), "total_hydro"], "double"),
    ("for_date",),
    ByPeriod("for_date", "year"),
)

_WATER_LAYOUT = DelimitedLayout(
    [Field("field"), *(Field(name, to_number) for name in HYDRO_TYPES)],
    "utf-8",
    title_lines=1,
)
_CAPACITY_LAYOUT = DelimitedLayout(
    [Field("field"), Field("capacity", to_number), SKIPPED_FIELD, SKIPPED_FIELD],
    "utf-8",
    title_lines=1,
)
_POWER_TITLE_LINES = 2
_POWER_FIELDS = [
    Field(
        name,
        (
            to_number
            if data_type == "double"
            else partial(to_wall_time, pattern="yyyy-MM-dd HH:mm:ss")
        ),
    )
    for name, data_type in POWER_BALANCE.columns.items()
]


def read_water_balance(flat_files: DataFrame) -> DataFrame:
    """Read the daily water balance, unpivoted to one record per item and hydro type."""
    lines = read_delimited(select_files(flat_files, "ren_water_balance"), _WATER_LAYOUT)
    items = filter_keeping_invalid(lines, ~F.col("field").eqNullSafe(PERCENT_LINE))
    values_by_type = F.when(
        F.isnull(PROBLEM_COL),
        F.map_from_arrays(F.lit(list(HYDRO_TYPES)), F.array(*HYDRO_TYPES)),
    )
    return items.select(
        *PROVENANCE_COLUMNS,
        "field",
        "for_day",
        F.explode_outer(values_by_type).alias("hydro_type", "value"),
    )


def read_capacity(flat_files: DataFrame) -> DataFrame:
    """Read one record per energy source with its installed capacity as of the file's date."""
    lines = read_delimited(select_files(flat_files, "ren_capacities"), _CAPACITY_LAYOUT)
    return lines.select(*PROVENANCE_COLUMNS, *CAPACITY.columns)


def read_power_balance(flat_files: DataFrame) -> DataFrame:
    """Read one record per 15-minute interval in local time, resolving columns by normalised header name."""
    decoded_files = read_text(select_files(flat_files, "ren_power_balance"), "utf-8")
    files = with_columns_evaluated_once(
        decoded_files, {"lines": lines_of(F.col("text"))}
    ).select(*PROVENANCE_COLUMNS, "lines")
    header = F.split(
        snake_case(
            F.replace(F.get("lines", _POWER_TITLE_LINES), F.lit(" - "), F.lit(" "))
        ),
        ";",
    )
    with_indices = with_columns_evaluated_once(
        files,
        {
            "places": find_header_indices(header, POWER_BALANCE.columns),
            "width": F.size(header),
        },
    )
    validated_files = flag_invalid(
        with_indices,
        {
            format_invalid_reason("a header is missing"): F.expr(
                "coalesce(array_min(places), -1) < 0"
            )
        },
    )
    lines = explode_records(
        validated_files, trim_array(F.col("lines"), _POWER_TITLE_LINES + 1), "line"
    )
    split_lines = with_columns_evaluated_once(lines, {"given": F.split("line", ";")})
    validated_lines = flag_invalid(
        split_lines, {WRONG_FIELD_COUNT: F.expr("size(given) != width")}
    )
    reordered = with_columns_evaluated_once(
        validated_lines, {"fields": get_fields_at(F.col("given"), F.col("places"))}
    )
    return cast_fields(reordered, _POWER_FIELDS).select(
        *PROVENANCE_COLUMNS, *POWER_BALANCE.columns
    )


def read_hydro(json_files: DataFrame) -> DataFrame:
    """Read one record per index of the chart's series, in 15-minute steps of local time from midnight.

    Pumping is converted to its absolute value and excluded from the total, which also includes unknown series.
    """
    charts = parse_json(
        select_files(json_files, "ren_hydro"),
        build_array_schema(build_object_schema(["name", "data"])),
        "series",
    )
    series_exprs = [
        f"coalesce(try_element_at(map_from_entries(series), '{name}'), array()) AS {column}"
        for name, column in HYDRO_SERIES.items()
    ]
    total_expr = f"""aggregate(filter(series, s -> s.name != '{PUMPING}'), CAST(array() AS ARRAY<DOUBLE>),
        (sums, s) -> zip_with(sums, s.data, (sum, value) -> coalesce(sum, 0) + coalesce(value, 0))) AS total_hydro"""
    series_arrays = _with_series(charts).selectExpr(
        *PROVENANCE_COLUMNS, "for_day", *series_exprs, total_expr
    )
    intervals = explode_records(
        series_arrays, F.arrays_zip(*HYDRO_SERIES.values(), "total_hydro"), "quarter"
    )
    local_time_expr = (
        "CAST(for_day AS TIMESTAMP_NTZ) + row_no * INTERVAL 15 MINUTES AS for_date"
    )
    normalised_columns = {
        "pumped_storage": F.abs("pumped_storage"),
        "total_hydro": F.expr("coalesce(total_hydro, 0D)"),
    }
    return intervals.selectExpr(
        *PROVENANCE_COLUMNS, local_time_expr, "quarter.*"
    ).withColumns(normalised_columns)


def load_water_balance(
    flat_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Upsert the Portuguese daily water balance."""
    return warehouse.table(WATER_BALANCE).upsert(
        read_water_balance(days.select(flat_files))
    )


def load_capacity(
    flat_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Upsert Portuguese installed capacity."""
    return warehouse.table(CAPACITY).upsert(read_capacity(days.select(flat_files)))


def load_power_balance(
    flat_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Upsert the Portuguese power balance. The key is local time, so the repeated DST hour is deduplicated."""
    return warehouse.table(POWER_BALANCE).upsert(
        read_power_balance(days.select(flat_files))
    )


def load_hydro(
    json_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Upsert Portuguese hydro production."""
    return warehouse.table(HYDRO).upsert(read_hydro(days.select(json_files)))


def _with_series(charts: DataFrame) -> DataFrame:
    """Add parsed `series`, keeping the last per name, and flag charts with unparseable or unequal-length series."""

    def parse_series(raw_series: Column) -> Column:
        name = F.coalesce(scalar_text(raw_series["name"]), F.lit(PUMPING))
        return F.struct(
            name.alias("name"),
            _parse_number_array(leaf_to_text(raw_series["data"])).alias("data"),
        )

    with_reversed_series = with_columns_evaluated_once(
        charts, {"sent": F.reverse(F.transform("payload", parse_series))}
    )
    deduplicated_series = F.expr(
        "filter(sent, (s, place) -> array_position(sent.name, s.name) = place + 1)"
    )
    checks = {
        format_invalid_reason("unreadable series"): F.expr(
            "exists(sent, s -> s.data IS NULL)"
        ),
        format_invalid_reason("series differ in length"): F.expr(
            "exists(series, s -> size(s.data) != size(series[0].data))"
        ),
    }
    return flag_invalid(
        with_columns_evaluated_once(
            with_reversed_series, {"series": deduplicated_series}
        ),
        checks,
    )


def _parse_number_array(text: Column) -> Column:
    """Parse a JSON array of numbers and nulls, returning null for any other input."""
    flat_array = F.when(text.rlike(r'^\s*\[[^\[\]"]*+\]\s*$'), text)
    return F.from_json(flat_array, "ARRAY<DOUBLE>", {"allowNonNumericNumbers": "false"})
