"""Operators on records: parsed rows that carry their provenance and validation error.

Parsers retain invalid input. Every record has a `file_id`, a `row_no` that increases within its file, and
a `problem` that is null for valid records. A file with no data yields one placeholder record holding
only its error. A single pass over the files therefore produces both the data and the error report.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.operators.dedupe import has_non_null_key, keep_first

PROBLEM_COL = "problem"
PROVENANCE_COLUMNS = ("file_id", "row_no", PROBLEM_COL)

MALFORMED_FILE = "malformed file"
INVALID_FILE = "invalid file"
NO_RECORDS = "no records"
NULL_KEY = "null key"
DUPLICATE_KEY = "repeated key"


def format_invalid_reason(reason: str) -> str:
    """Format the error message for a well-formed file that is skipped entirely."""
    return f"{INVALID_FILE}: {reason}"


def files_to_records(files: DataFrame) -> DataFrame:
    """Convert each file to a single valid record, ready for parsing."""
    return files.selectExpr(
        "*", "0L AS row_no", f"CAST(NULL AS STRING) AS {PROBLEM_COL}"
    )


def flag_invalid(records: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Flag each record with the first error whose condition is true, preserving any existing error."""
    errors = (F.when(condition, error) for error, condition in checks.items())
    return records.withColumn(PROBLEM_COL, F.coalesce(PROBLEM_COL, *errors))


def filter_valid(records: DataFrame) -> DataFrame:
    """Keep only valid records and drop the `problem` column."""
    return records.filter(f"{PROBLEM_COL} IS NULL").drop(PROBLEM_COL)


def filter_keeping_invalid(records: DataFrame, condition: Column) -> DataFrame:
    """Filter valid records by `condition`, keeping all invalid records so they are still reported."""
    return records.filter(F.col(PROBLEM_COL).isNotNull() | condition)


def flag_null_keys(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Flag records with a null in any key column. Input without a `problem` column starts out as valid."""
    if PROBLEM_COL not in records.columns:
        records = records.withColumn(PROBLEM_COL, F.lit(None).cast("string"))
    return flag_invalid(records, {NULL_KEY: ~has_non_null_key(key)})


def deduplicate_records(
    records: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the first valid record per key and all invalid records, including those with a null key column.

    Batch rows, which have a `batch_id` instead of a `file_id`, start out as valid records.
    """
    flagged_df = flag_null_keys(records, key)
    provenance = ", ".join(
        name for name in ("batch_id", *PROVENANCE_COLUMNS) if name in flagged_df.columns
    )
    keyed_df = flagged_df.withColumn(
        "_apart",
        F.expr(f"IF({PROBLEM_COL} IS NULL, NULL, concat_ws(' ', {provenance}))"),
    )
    return keep_first(keyed_df, [*key, "_apart"], order_by).drop("_apart")


def explode_records(
    parents: DataFrame, array_col: Column | str, alias: str
) -> DataFrame:
    """Explode `array_col` into one record per element, as column `alias`. Supports two levels of nesting.

    A parent that is invalid or has no elements is kept as a single record with the corresponding error.
    """
    array_col = F.col(array_col) if isinstance(array_col, str) else array_col
    prepared_df = parents.withColumn("_items", F.when(F.isnull(PROBLEM_COL), array_col))
    exploded_df = prepared_df.select(
        "*", F.posexplode_outer("_items").alias("_place", alias)
    )
    provenance_exprs = {
        "row_no": F.expr("shiftleft(row_no, 32) + coalesce(_place, 0)"),
        PROBLEM_COL: F.expr(
            f"coalesce({PROBLEM_COL}, IF(_place IS NULL, '{NO_RECORDS}', NULL))"
        ),
    }
    return exploded_df.withColumns(provenance_exprs).drop("_items", "_place")


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown inlines a regular column's expression into every filter on it, which would parse
    a document several times. Spark does not inline the output of a generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once even if it is referenced repeatedly or inside a lambda."""
    return F.transform(F.array(expr), lambda x: func(x))[0]
