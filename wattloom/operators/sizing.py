"""Partition sizing that bounds per-task memory when aggregating by high-cardinality keys.

By default, tasks on both sides of the shuffle hold nearly all of their rows in a hash table. Spark sizes
those tasks by compressed bytes, and a time series point compresses to only a few bytes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
# Skip the row count for tables up to this size.
SMALL_BYTES = 8 << 20


def estimate_num_partitions(rows: DataFrame) -> int | None:
    """Return the partition count for `ROWS_PER_TASK` rows each, or None if one per core is enough.

    Triggers a count on large tables.
    """
    if (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= SMALL_BYTES
    ):
        return None
    num_partitions = -(-rows.count() // ROWS_PER_TASK)
    return (
        num_partitions
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )


def repartition_if_needed(
    rows: DataFrame, columns: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by `columns` if `num_partitions` is set. Grouping by them or a superset then needs no shuffle."""
    return rows.repartition(num_partitions, *columns) if num_partitions else rows
