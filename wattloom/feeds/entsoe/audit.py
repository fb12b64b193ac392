"""Dry-run audit of mixed document types: report each file's record count, or why it produces no records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.days import ALL_DAYS, DayRange
from wattloom.feeds import NoValidInput
from wattloom.feeds.entsoe.documents import named_as, read_documents
from wattloom.feeds.entsoe.plants import PLANT_IS_COMPLETE, PLANTS, parse_plants
from wattloom.feeds.entsoe.series import LAYOUTS, with_periods
from wattloom.operators.records import (
    MALFORMED_FILE,
    NO_RECORDS,
    PROBLEM_COL,
    flag_invalid,
    with_columns_evaluated_once,
)
from wattloom.sinks.specs import ByValue, TableSpec, columns
from wattloom.sinks.tables import Load
from wattloom.sinks.warehouse import Warehouse

UNKNOWN_KIND = "no parser for this file name"

# Partitioned by status so that queries for invalid files can skip the valid ones.
AUDIT = TableSpec(
    "entsoe_file_audit",
    columns(
        "file_id bigint, file_name string, doc_kind string, status string, row_count bigint, reason string"
    ),
    key=("file_id",),
    partitioning=ByValue("status"),
)

_ROW_COUNT = f"""IF(doc_kind = '{PLANTS}',
    size(filter(plants, plant -> {PLANT_IS_COMPLETE})),
    aggregate(periods, 0L, (total, period) -> total + size(period.points)))"""

_STATUS = f"""CASE
    WHEN reason IS NULL THEN 'ok'
    WHEN reason = '{UNKNOWN_KIND}' THEN 'unknown_type'
    WHEN reason = '{MALFORMED_FILE}' THEN 'malformed'
    WHEN reason = '{NO_RECORDS}' THEN 'empty'
    ELSE 'invalid' END"""


def inspect_files(xml_files: DataFrame) -> DataFrame:
    """Return one row per file with its `status`, its point or plant count, and a `reason` if the status is not 'ok'."""
    is_known_type = named_as([*LAYOUTS, PLANTS])
    documents = read_documents(
        xml_files.withColumn("content", F.when(is_known_type, F.col("content")))
    )
    parsed_df = with_periods(documents, list(LAYOUTS)).withColumn(
        "plants", parse_plants(F.col("document"))
    )
    validated_df = flag_invalid(
        with_columns_evaluated_once(parsed_df, {"row_count": F.expr(_ROW_COUNT)}),
        {NO_RECORDS: F.expr("row_count = 0")},
    )
    return validated_df.withColumn(
        "reason", F.when(is_known_type, F.col(PROBLEM_COL)).otherwise(UNKNOWN_KIND)
    ).selectExpr(
        "file_id",
        "file_name",
        "doc_kind",
        f"{_STATUS} AS status",
        "IF(reason IS NULL, row_count, 0) AS row_count",
        "reason",
    )


def audit_files(
    xml_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Overwrite the audit table with each document's result, then fail if no document is valid."""
    result = warehouse.table(AUDIT).overwrite(inspect_files(days.select(xml_files)))
    if not {"ok", "empty"} & set(result.partitions):
        raise NoValidInput(
            f"no market document is valid; table {AUDIT.name} has the reasons"
        )
    return result
