"""Flow-based market coupling publications from the Joint Allocation Office (JAO).

There are about thirty resources, each landed with its name in `region`. They have no declared schema
and their fields change as borders and hubs are added, so each table's schema evolves by adding a typed
column for every new field. A field with mixed value types gets one column per type.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.days import ALL_DAYS, DayRange
from wattloom.functions.parsing import ISO_TIME_WITH_SECONDS_PATTERN, to_instant
from wattloom.functions.text import make_unique_column_names, quoted
from wattloom.operators.dedupe import NEWEST_FILE
from wattloom.operators.records import PROVENANCE_COLUMNS, deduplicate_records
from wattloom.operators.reshape import (
    LABEL_METADATA_KEY,
    collect_pivot_columns,
    get_column_labels,
    union_by_name,
)
from wattloom.session import run_concurrently, staged
from wattloom.sinks.specs import ByValue, TableSpec
from wattloom.sinks.tables import RESERVED_COLUMNS, Load, Table
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.files import filter_by_regions, select_files
from wattloom.sources.json_files import read_schemaless_objects

TABLE_PREFIX = "jao_"
KIND = "kind"
KINDS = {
    "number_value": "double",
    "flag_value": "boolean",
    "time_value": "timestamp",
    "text_value": "string",
    "json_value": "string",
}

# IDs increase over time, so a day's items span only a few partitions of 16,384 IDs, and a merge rewrites only those.
_BY_ID_RANGE = ByValue("shiftright(id, 14)")

Field = tuple[str, str]


def resource_table(warehouse: Warehouse, resource: str) -> Table:
    """Return the table for a resource, keyed by `id`."""
    return warehouse.table(
        TableSpec(
            TABLE_PREFIX + quote(resource, safe=""),
            key=("id",),
            partitioning=_BY_ID_RANGE,
        )
    )


def read_items(json_files: DataFrame) -> DataFrame:
    """Return one record per item with its `resource`, integer `id` and a map of its other non-null `fields`."""
    files = select_files(json_files, "jao").filter("region IS NOT NULL")
    raw_id = F.col("members")["id"]
    item_id = F.when(~raw_id["is_string"], raw_id["text"].try_cast("bigint"))
    non_null_fields = F.expr(
        "map_filter(members, (name, value) -> name != 'id' AND value.text IS NOT NULL)"
    )
    fields = F.when(
        item_id.isNotNull(),
        F.transform_values(non_null_fields, lambda _, value: _classify_value(value)),
    )
    items = read_schemaless_objects(files, "data")
    return items.select(
        *PROVENANCE_COLUMNS,
        F.col("region").alias("resource"),
        item_id.alias("id"),
        fields.alias("fields"),
    )


def merge_resources(
    json_files: DataFrame,
    warehouse: Warehouse,
    days: DayRange = ALL_DAYS,
    resources: Sequence[str] | None = None,
) -> dict[str, Load]:
    """Upsert items by `id` into one table per resource; a newer item replaces the entire existing row.

    All resources are parsed and deduplicated together, then loaded individually from a shared staging table.
    """
    deduplicated_df = deduplicate_records(
        read_items(filter_by_regions(days.select(json_files), resources)),
        ["resource", "id"],
        NEWEST_FILE,
    )
    # Partition the staging table by a hash of the resource, since not every string round-trips as a partition name.
    items = staged(
        deduplicated_df.withColumn("bucket", F.xxhash64("resource")), "bucket"
    )

    exploded_df = items.select(
        "resource", F.explode_outer("fields").alias("field", "cell")
    )
    distinct_fields = exploded_df.select("resource", "field", "cell.kind").distinct()
    fields_by_resource: dict[str, list[Field]] = defaultdict(list)
    for resource, field, kind in collect_pivot_columns(distinct_fields, "resource"):
        fields_by_resource[resource] += [(field, kind)] if kind else []

    def merge_resource(resource: str) -> tuple[str, Load]:
        table = resource_table(warehouse, resource)
        resource_items = items.filter(
            (F.col("bucket") == F.xxhash64(F.lit(resource)))
            & (F.col("resource") == resource)
        )
        wide_df = resource_items.select(
            "id",
            *_typed_columns(table, sorted(fields_by_resource[resource])),
            *PROVENANCE_COLUMNS,
        )
        return resource, table.upsert_winners(wide_df)

    return dict(
        run_concurrently(warehouse.spark, merge_resource, sorted(fields_by_resource))
    )


def read_stored_fields(warehouse: Warehouse) -> DataFrame:
    """Unpivot and union all resource tables: one row per item and non-null field, with one value column per type."""
    schema = {"resource": "string", "id": "bigint", "field": "string", **KINDS}
    long_dfs = [
        warehouse.spark.range(0).selectExpr(
            *(
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in schema.items()
            )
        )
    ]
    for table_name in warehouse.table_names(f"{TABLE_PREFIX}*"):
        wide_df = warehouse.read(table_name)
        if column_names := _columns_by_field(wide_df):
            resource = F.lit(unquote(table_name.removeprefix(TABLE_PREFIX)))
            long_dfs.append(
                wide_df.select(
                    resource, "id", F.inline(_build_cell_array(column_names))
                ).toDF(*schema)
            )
    return union_by_name(long_dfs).dropna("all", subset=list(KINDS))


def _classify_value(value: Column) -> Column:
    """Convert a JSON value to a struct with its inferred `kind` and one field per type; objects and arrays stay JSON text."""
    text = value["text"]
    timestamp = F.when(text.rlike(ISO_TIME_WITH_SECONDS_PATTERN), to_instant(text))

    def build_cell(kind: str, content: Column) -> Column:
        typed_values = (
            (content if name == kind else F.lit(None)).try_cast(KINDS[name]).alias(name)
            for name in KINDS
        )
        return F.struct(F.lit(kind).alias(KIND), *typed_values)

    return (
        F.when(timestamp.isNotNull(), build_cell("time_value", timestamp))
        .when(value["is_string"], build_cell("text_value", text))
        .when(text.isin("true", "false"), build_cell("flag_value", text))
        .when(
            text.startswith("{") | text.startswith("["), build_cell("json_value", text)
        )
        .otherwise(build_cell("number_value", text))
    )


def _columns_by_field(wide_df: DataFrame) -> dict[Field, str]:
    return {
        (label, wide_df.schema[column].metadata[KIND]): column
        for column, label in get_column_labels(wide_df).items()
    }


def _typed_columns(table: Table, fields: Sequence[Field]) -> list[Column]:
    """Build one column per field and type, reusing the table's column name or generating a unique new one."""
    column_names = _columns_by_field(table.read()) if table.exists() else {}
    new_fields = [field for field in fields if field not in column_names]
    reserved_names = ["id", *RESERVED_COLUMNS, *column_names.values()]
    column_names |= zip(
        new_fields,
        make_unique_column_names((label for label, _ in new_fields), reserved_names),
        strict=True,
    )
    field_map = F.col("fields")
    return [
        field_map[label][kind].alias(
            column_names[label, kind], metadata={LABEL_METADATA_KEY: label, KIND: kind}
        )
        for label, kind in fields
    ]


def _build_cell_array(column_names: Mapping[Field, str]) -> Column:
    """Build an array with one struct per column: the field name and one value per type, null for non-matching types."""
    array_exprs = (
        f"array({', '.join(quoted(name) if kind == target_kind else 'NULL' for (_, kind), name in column_names.items())})"
        for target_kind in KINDS
    )
    return F.arrays_zip(
        F.lit([label for label, _ in column_names]), *map(F.expr, array_exprs)
    )
