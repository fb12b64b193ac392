"""Generation records from the Dutch national energy dashboard (NED)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.days import ALL_DAYS, DayRange
from wattloom.functions.parsing import to_long
from wattloom.operators.lookups import build_code_lookup, with_code_description
from wattloom.operators.records import (
    PROVENANCE_COLUMNS,
    filter_keeping_invalid,
    with_columns_evaluated_once,
)
from wattloom.sinks.specs import ByPeriod, TableSpec, columns
from wattloom.sinks.tables import Load
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.files import select_files
from wattloom.sources.json_files import read_json_records

# Type codes for gas rather than electricity.
EXCLUDED_TYPES = (23, 31, 53, 54, 55, 56)
# Maps columns to source fields holding a link such as '/v1/points/0'; codes are looked up in the 'ned_<column>' list.
_LINKS = {
    "point": "point",
    "type": "type",
    "granularity": "granularity",
    "activity": "activity",
    "classification": "classification",
    "timezone": "granularitytimezone",
}
_MEASURES = columns(
    """capacity double, volume double, percentage double, emission double, emissionfactor double,
    validfrom timestamp, validto timestamp, lastupdate timestamp"""
)

GENERATION = TableSpec(
    "ned_generation",
    columns(
        "row_id bigint, point string, type string, granularity string, activity string, classification string"
    )
    | _MEASURES
    | {"timezone": "string"},
    ("validfrom", "point", "type", "granularity", "activity", "classification"),
    ByPeriod("validfrom", "month"),
)


def read_generation(
    json_files: DataFrame,
    code_lists: DataFrame,
    type_codes: Sequence[int] | None = None,
) -> DataFrame:
    """Return one record per entry, resolving links to names and falling back to the numeric code if there is no name."""
    source_schema = (
        {"id": "bigint"} | dict.fromkeys(_LINKS.values(), "string") | _MEASURES
    )
    entries = read_json_records(
        select_files(json_files, "ned"), source_schema, "hydra:member"
    )
    code_columns = {
        f"{name}_code": to_long(F.substring_index(link, "/", -1)).cast("string")
        for name, link in _LINKS.items()
    }
    type_filter = F.isnull("type_code") | ~F.col("type_code").isin(
        *map(str, EXCLUDED_TYPES)
    )
    if type_codes is not None:
        type_filter &= F.col("type_code").isin(*map(str, type_codes))
    records = filter_keeping_invalid(
        with_columns_evaluated_once(entries, code_columns), type_filter
    )

    # Combine all code lists into one table keyed by code, so Spark builds one lookup and reuses it for every column.
    code_lookup = (
        build_code_lookup(code_lists, *(f"ned_{name}" for name in _LINKS))
        .groupBy("code")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("list_name", "meaning"))).alias(
                "meaning"
            )
        )
    )
    for name in _LINKS:
        records = with_code_description(
            records, f"{name}_code", code_lookup, f"{name}_meanings", "left"
        )
    name_exprs = (
        f"coalesce(try_element_at({name}_meanings, 'ned_{name}'), {name}_code) AS {name}"
        for name in _LINKS
    )
    return records.selectExpr(
        *PROVENANCE_COLUMNS, "id AS row_id", *name_exprs, *_MEASURES
    )


def load_generation(
    json_files: DataFrame,
    code_lists: DataFrame,
    warehouse: Warehouse,
    days: DayRange = ALL_DAYS,
    type_codes: Sequence[int] | None = None,
) -> Load:
    """Upsert Dutch generation records, optionally filtered by type code."""
    return warehouse.table(GENERATION).upsert(
        read_generation(days.select(json_files), code_lists, type_codes)
    )
