"""Operators for reshaping between long and wide formats.

A pivoted column may be renamed to keep column names unique. The original pivot value is recorded as
its *label* in the schema metadata, which is preserved when the table is written.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattloom.functions.text import make_unique_column_names, quoted, snake_case

LABEL_METADATA_KEY = "label"
_MAX_COLUMNS_SETTING = "spark.sql.pivotMaxValues"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(sources: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Apply `union_by_name`, prepending a `source_col` column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(source).alias(source_col), "*")
        for source, df in sources.items()
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str] | Mapping[str, str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot `columns` to long format, keeping nulls. Each row is labelled with its column's name or mapped label."""
    labels = F.lit(list(columns.values() if isinstance(columns, Mapping) else columns))
    long_df = df.select(
        *id_cols,
        F.posexplode(F.array(*map(quoted, columns))).alias("_column", value_col),
    )
    return long_df.select(
        *id_cols, F.get(labels, "_column").cast("string").alias(label_col), value_col
    )


def get_column_labels(df: DataFrame) -> dict[str, str]:
    """Map the name of each labelled column to its label."""
    return {
        field.name: field.metadata[LABEL_METADATA_KEY]
        for field in df.schema
        if LABEL_METADATA_KEY in field.metadata
    }


def sum_where(value_col: str, pivot_col: str, pivot_value: str) -> Column:
    """Sum `value_col` over rows where `pivot_col` equals `pivot_value`. Returns null if no rows match."""
    return F.sum(F.when(F.col(pivot_col) == pivot_value, F.col(value_col)))


def collect_pivot_columns(candidates: DataFrame, *table_key: str) -> list[Row]:
    """Collect the rows describing pivot columns, raising if any table (per `table_key`) exceeds the column limit."""
    limit = int(candidates.sparkSession.conf.get(_MAX_COLUMNS_SETTING))
    rows = candidates.take(limit + 1)
    if len(rows) <= limit:
        return rows
    if (
        not candidates.groupBy(*table_key)
        .count()
        .filter(F.col("count") > limit)
        .isEmpty()
    ):
        raise ValueError(
            f"the data asks for over {limit} columns; raise {_MAX_COLUMNS_SETTING} if that is intended"
        )
    return candidates.collect()


def build_pivot_labels(
    frequencies: DataFrame, code_col: str, reserved_names: Sequence[str]
) -> dict[str, str]:
    """Map a unique column name to each code, most frequent first, given rows with `code_col` and `count`."""
    totals = (
        frequencies.filter(F.col(code_col).isNotNull())
        .groupBy(code_col)
        .agg(F.sum("count").alias("count"))
    )
    codes = collect_pivot_columns(
        totals.orderBy(F.desc("count"), code_col).select(code_col, snake_case(code_col))
    )
    names = make_unique_column_names((name for _, name in codes), reserved_names)
    return {name: label for name, (label, _) in zip(names, codes, strict=True)}


def pivot_with_total(
    df: DataFrame,
    key: Sequence[str],
    code: str,
    value: str,
    total: str,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pivot on `code`, summing `value` per key into one labelled column per code plus a `total` column.

    `labels` defaults to the codes in the data. Non-matching rows count as 0, so a missing code yields 0, not null.
    """
    labels = (
        build_pivot_labels(df.groupBy(code).count(), code, [*key, total])
        if labels is None
        else labels
    )
    pivot_exprs = [
        F.sum(F.when(F.col(code) == label, F.col(value)).otherwise(0.0)).alias(
            name, metadata={LABEL_METADATA_KEY: label}
        )
        for name, label in labels.items()
    ]
    return df.groupBy(*key).agg(*pivot_exprs, F.sum(value).alias(total))
