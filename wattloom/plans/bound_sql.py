"""Execution of user-supplied SQL with bound parameters instead of string interpolation."""

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.session import settings

_TABLE_PARAMETER = re.compile(r"\bIDENTIFIER\s*\(\s*:(\w+)\s*\)", re.IGNORECASE)
_SQL_ON_FILES_SETTING = "spark.sql.runSQLOnFiles"


def run_sql(
    spark: SparkSession, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL with named parameters such as `:threshold`.

    Lists are bound as arrays, e.g. `array_contains(:zones, bidding_zone)`. Table parameters use
    `IDENTIFIER(:table)` and must name a table or view in the catalog. Spark would also accept a file path as a
    table, so SQL on files is disabled during query analysis, regardless of how the parameter is written.
    """
    parameters = parameters or {}
    for name in _TABLE_PARAMETER.findall(query):
        if name in parameters and not _table_exists(spark, parameters[name]):
            raise ValueError(f"parameter {name} names no table: {parameters[name]!r}")
    bound_args = {
        name: F.lit(list(value)) if isinstance(value, list | tuple | set) else value
        for name, value in parameters.items()
    }
    with settings(spark, {_SQL_ON_FILES_SETTING: "false"}):
        return spark.sql(query, args=bound_args)


def _table_exists(spark: SparkSession, name: object) -> bool:
    try:
        return isinstance(name, str) and spark.catalog.tableExists(name)
    except AnalysisException:
        return False
