"""Deduplication by key and duplicate key detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.text import quoted
from wattloom.operators.sizing import repartition_if_needed, estimate_num_partitions

# SQL ORDER BY clauses for deduplication; the first row per key is kept.
NEWEST_BATCH = "batch_id DESC, row_no"
OLDEST_BATCH = "batch_id, row_no"
NEWEST_FILE = "file_id DESC, row_no"
OLDEST_FILE = "file_id, row_no"

# NEWEST_BATCH and OLDEST_BATCH as numeric priorities, highest for the row to keep; 10^19 exceeds any row number.
NEWEST_BATCH_PRIORITY = (
    "CAST(batch_id AS DECIMAL(19, 0)) * 10000000000000000000BD - row_no"
)
OLDEST_BATCH_PRIORITY = (
    "CAST(batch_id AS DECIMAL(19, 0)) * -10000000000000000000BD - row_no"
)

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}


def has_non_null_key(key_cols: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in key_cols) or "true"
    )


def keep_first(df: DataFrame, key_cols: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row per key according to the SQL sort order `order_by`. Null keys are grouped together.

    Spark applies the one-row limit both before and after the shuffle, so even a heavily duplicated
    key shuffles at most one row per task.
    """
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(map(quoted, key_cols))} ORDER BY {order_by})"
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the key and value columns from each key's first row in its newest batch. Null keys are dropped.

    If all value columns are fixed-width, hash aggregation is used to avoid both sorts in `keep_first`. Large
    tables are then repartitioned by key first, to bound the number of keys per task.
    Input without a `batch_id` column is treated as a keyed table, which already holds only the latest records.
    """
    valid_df = df.filter(has_non_null_key(key_cols))
    if "batch_id" not in df.columns:
        return valid_df.select(*key_cols, *value_cols)
    dtypes = dict(df.dtypes)
    if any(dtypes[name] not in _FIXED_WIDTH_TYPES for name in value_cols):
        return keep_first(valid_df, key_cols, NEWEST_BATCH).select(
            *key_cols, *value_cols
        )
    ranked_df = repartition_if_needed(
        valid_df, key_cols, estimate_num_partitions(df)
    ).withColumn("_recency", F.expr(NEWEST_BATCH_PRIORITY))
    return ranked_df.groupBy(*key_cols).agg(
        *(F.max_by(name, "_recency").alias(name) for name in value_cols)
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key and batch where the key occurs at multiple row numbers, with the highest as `row_no`."""
    grouped = df.filter(has_non_null_key(key_cols)).groupBy(*key_cols, "batch_id")
    row_bounds_df = grouped.agg(
        F.min("row_no").alias("_first"), F.max("row_no").alias("row_no")
    )
    return row_bounds_df.filter("_first < row_no").drop("_first")


def add_occurrence_counts(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add the row number (`occurrence`) and row count (`occurrences`) for each key within each file."""
    key_window = Window.partitionBy("file_id", *key_cols).orderBy("row_no")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "occurrence": F.row_number().over(key_window),
            "occurrences": F.count("*").over(unbounded_window),
        }
    )
