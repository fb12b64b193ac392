"""Lookup tables: the published code lists and the manually maintained mapping sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.parsing import to_text
from wattloom.functions.text import make_unique_column_names, snake_case
from wattloom.operators.lookups import build_code_lookup
from wattloom.operators.records import (
    PROVENANCE_COLUMNS,
    explode_records,
    with_columns_evaluated_once,
)
from wattloom.operators.reshape import (
    LABEL_METADATA_KEY,
    collect_pivot_columns,
    get_column_labels,
    melt,
)
from wattloom.session import run_concurrently
from wattloom.sinks.specs import TableSpec, columns
from wattloom.sinks.tables import RESERVED_COLUMNS, Load, Table
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.files import get_latest_files, select_files
from wattloom.sources.text_files import parse_csv_rows, read_text, trim_array

CODE_LISTS = (
    "psr_type",
    "doc_status",
    "business_type",
    "document_type",
    "process_type",
)
SHEETS = ("unit_mapping", "elia_fuel_codes")

AREAS = TableSpec(
    "areas", columns("code string, meaning string, name string, tz string"), ("code",)
)
CODE_TABLES = (
    AREAS,
    *(
        TableSpec(name, columns("code string, meaning string"), ("code",))
        for name in CODE_LISTS
    ),
)


def refresh_code_tables(
    areas: DataFrame, code_lists: DataFrame, warehouse: Warehouse
) -> dict[str, Load]:
    """Overwrite the areas table and each code list table, deduplicating by code."""

    def refresh_table(spec: TableSpec) -> tuple[str, Load]:
        codes = (
            areas
            if spec is AREAS
            else build_code_lookup(code_lists, spec.name).drop("list_name")
        )
        return spec.name, warehouse.table(spec).overwrite(codes)

    return dict(run_concurrently(warehouse.spark, refresh_table, CODE_TABLES))


def refresh_mapping_sheets(
    flat_files: DataFrame, warehouse: Warehouse
) -> dict[str, Load]:
    """Overwrite each mapping table with the latest version of its CSV sheet."""

    def refresh_sheet(sheet: str) -> tuple[str, Load]:
        versions = select_files(flat_files, "mapping_sheet").filter(
            F.col("file_name") == f"{sheet}.csv"
        )
        return sheet, warehouse.table(TableSpec(sheet)).overwrite(
            read_sheet(get_latest_files(versions, []))
        )

    return dict(run_concurrently(warehouse.spark, refresh_sheet, SHEETS))


def read_sheet(csv_file: DataFrame) -> DataFrame:
    """Parse a single CSV file into one string column per header, keeping the first of any duplicate headers."""
    sheet = with_columns_evaluated_once(
        read_text(csv_file, "utf-8"), {"rows": parse_csv_rows(F.col("text"))}
    ).select(*PROVENANCE_COLUMNS, "rows")
    headers = sheet.select(F.posexplode(F.transform(F.get("rows", 0), snake_case)))
    header_indices: dict[str, int] = {}
    for index, header in sorted(collect_pivot_columns(headers)):
        header_indices.setdefault(header, index)
    data_columns = [
        to_text(F.get("row", index)).alias(name, metadata={LABEL_METADATA_KEY: header})
        for (header, index), name in zip(
            header_indices.items(),
            make_unique_column_names(header_indices, RESERVED_COLUMNS),
            strict=True,
        )
    ]
    return explode_records(sheet, trim_array(F.col("rows"), 1), "row").select(
        *data_columns, *PROVENANCE_COLUMNS
    )


def sheet_cells(table: Table) -> DataFrame:
    """Unpivot a stored sheet to one row per record and column, with a 1-based `row_no`."""
    wide_df = table.read(provenance=True).withColumn(
        "row_no", F.expr("CAST(row_no + 1 AS INT)")
    )
    long_df = melt(
        wide_df, ["row_no"], get_column_labels(wide_df), "column_name", "cell"
    )
    return long_df.withColumn("cell", F.col("cell").cast("string"))
