"""Lookup joins that resolve codes to names.

None of these joins forces a broadcast. Spark broadcasts a lookup table that is below the session's
threshold; otherwise it shuffles both sides and adaptive query execution handles skewed codes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_code_lookup(code_lists: DataFrame, *list_names: str) -> DataFrame:
    """Return `list_name`, `code` and `meaning` for the given lists. Duplicate codes keep their first meaning."""
    entries = code_lists.filter(F.col("list_name").isin(*list_names)).filter(
        "code IS NOT NULL"
    )
    return entries.groupBy("list_name", "code").agg(
        F.min_by("meaning", "entry_id").alias("meaning")
    )


def with_code_description(
    df: DataFrame, code_col: str, lookup: DataFrame, alias: str, how: str = "inner"
) -> DataFrame:
    """Add the description of `code_col` as `alias`. With `how="left"`, unmatched codes are kept with a null."""
    return df.join(
        lookup.select("code", "meaning").toDF(code_col, alias), code_col, how
    )


def with_zone_name(
    df: DataFrame, code_col: str, areas: DataFrame, alias: str, how: str = "inner"
) -> DataFrame:
    """Add the area name of `code_col` as `alias`. With `how="left"`, unmatched codes are kept with a null."""
    return df.join(areas.select("code", "name").toDF(code_col, alias), code_col, how)


def filter_by_zones(
    df: DataFrame, code_col: str, areas: DataFrame, zone_names: Sequence[str]
) -> DataFrame:
    """Keep the rows whose `code_col` matches the area code of one of the given zones."""
    return df.join(
        areas.filter(F.col("name").isin(*zone_names)).select("code").toDF(code_col),
        code_col,
        "left_semi",
    )
