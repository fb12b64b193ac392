"""Helpers to build small inputs and to compare results."""

import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wattloom.definitions import build_definition_sql
from wattloom.sinks.specs import columns
from wattloom.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
DAY = date(2024, 10, 27)


def at(text: str) -> datetime:
    """Parse 'HH:MM' on `DAY`, or a full ISO date and time, as a UTC timestamp."""
    return datetime.fromisoformat(text if "-" in text else f"{DAY}T{text}").replace(
        tzinfo=timezone.utc
    )


def sample_data(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_input(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table from partial rows.

    IDs and row numbers follow input order, ingestion metadata gets defaults, and other missing columns are null.
    """
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in columns(SCHEMAS[table_name]).items()
    )
    defaults = {
        "batch_id": 1,
        "loaded_at": at("23:00"),
        "landed_at": at("23:00"),
        "for_day": DAY,
        "file_name": "file",
    }
    numbered_rows = [
        {**defaults, "row_no": row_no, "file_id": row_no, "entry_id": row_no, **row}
        for row_no, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build an input DataFrame from partial rows using `arrow_input`."""
    return spark.createDataFrame(arrow_input(table_name, rows))


def write_data_dir(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_input(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@cache
def input_rows(data_dir: str) -> dict[str, list[dict]]:
    """Read each input table in a data directory as a list of dicts."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def reference_rows(data_dir: str, name: str) -> list[dict]:
    """Return the result of `reference_table` as a list of dicts."""
    return reference_table(data_dir, name).to_pylist()


def reference_table(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(build_definition_sql(name)))


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail the first attempt of every task after it has emitted all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    rows = collect_rows(df.select(*column_names) if column_names else df)
    return sorted(
        (
            tuple(_normalize_value(name, value) for name, value in row.items())
            for row in rows
        ),
        key=_nulls_first_key,
    )


def assert_same_rows(df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that the rows match, ignoring row and column order and comparing doubles with a tolerance."""
    column_names, expected = sorted(df.columns), list(expected)
    assert all(
        sorted(row) == column_names for row in expected
    ), f"{column_names} != {sorted(expected[0])}"
    double_columns = {name for name, dtype in df.dtypes if dtype == "double"}

    def normalize_and_sort(rows: list[Mapping]) -> list[dict]:
        normalized = [
            {
                name: _normalize_value(name, row[name])
                for name in sorted(column_names, key=double_columns.__contains__)
            }
            for row in rows
        ]
        return sorted(
            normalized,
            key=lambda row: [
                _sort_key(value, name in double_columns) for name, value in row.items()
            ],
        )

    actual = collect_rows(df)
    for actual_row, expected_row in zip(
        normalize_and_sort(actual), normalize_and_sort(expected), strict=False
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name], name in double_columns)
            for name in column_names
        ), f"\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_value(column_name: str, value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc)
    if column_name == "json_value" and value is not None:
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return value


def _nulls_first_key(values: tuple) -> list:
    return [(value is not None, value) for value in values]


def _sort_key(value, is_double: bool) -> tuple:
    return (value is not None, round(value or 0, 5) if is_double else str(value))


def _values_match(actual, expected, is_double: bool) -> bool:
    if is_double and None not in (actual, expected):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
