"""Directed flows between zones: reverse flows, netting and net positions.

A flow has the columns `FROM_ZONE_COL`, `TO_ZONE_COL`, `for_date` and `value`. A null zone represents all
unnamed zones and is netted like any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import utc_hour

FROM_ZONE_COL = "bidding_zone_from"
TO_ZONE_COL = "bidding_zone_to"
# Tolerance in MW: net flows up to this size are rounding error from equal and opposite flows.
NEGLIGIBLE_FLOW = 0.001


def add_reverse_flows(flows_df: DataFrame) -> DataFrame:
    """Add a reverse row for each flow, with zones swapped and the value negated. Intra-zone flows get no reverse row."""
    is_reversed = F.expr(
        f"explode(IF({FROM_ZONE_COL} <=> {TO_ZONE_COL}, array(false), array(false, true)))"
    )
    reversal_exprs = {
        FROM_ZONE_COL: F.expr(f"IF(_reversed, {TO_ZONE_COL}, {FROM_ZONE_COL})"),
        TO_ZONE_COL: F.expr(f"IF(_reversed, {FROM_ZONE_COL}, {TO_ZONE_COL})"),
        "value": F.expr("IF(_reversed, 0 - value, value)"),
    }
    return (
        flows_df.withColumn("_reversed", is_reversed)
        .withColumns(reversal_exprs)
        .drop("_reversed")
    )


def compute_hourly_net_flows(
    flows_df: DataFrame, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the net flow in both directions: each direction's hourly mean minus that of the opposite direction.

    Means of 150 from A to B and 20 from B to A give 130 and -130. The result is null only if both means are null.
    Grouping by the unordered zone pair does the averaging and netting in a single shuffle.
    """
    is_canonical_order = F.expr(
        f"{FROM_ZONE_COL} IS NULL OR coalesce({FROM_ZONE_COL} <= {TO_ZONE_COL}, false)"
    )
    canonical_df = flows_df.select(
        *key_cols,
        F.when(is_canonical_order, F.col(FROM_ZONE_COL))
        .otherwise(F.col(TO_ZONE_COL))
        .alias(FROM_ZONE_COL),
        F.when(is_canonical_order, F.col(TO_ZONE_COL))
        .otherwise(F.col(FROM_ZONE_COL))
        .alias(TO_ZONE_COL),
        utc_hour("for_date").alias("for_date"),
        F.when(is_canonical_order, F.col("value")).alias("outward"),
        F.when(
            ~is_canonical_order | F.expr(f"{FROM_ZONE_COL} <=> {TO_ZONE_COL}"),
            F.col("value"),
        ).alias("inward"),
    )
    group_cols = [*key_cols, FROM_ZONE_COL, TO_ZONE_COL, "for_date"]
    net_flow = F.expr(
        "coalesce(avg(outward) - avg(inward), avg(outward), 0 - avg(inward))"
    )
    return add_reverse_flows(
        canonical_df.groupBy(*group_cols).agg(net_flow.alias("value"))
    )


def net_imports(mirrored_flows: DataFrame) -> DataFrame:
    """Compute net imports per zone and timestamp as the negated sum of the zone's outgoing flows."""
    return mirrored_flows.groupBy(FROM_ZONE_COL, "for_date").agg(
        (0 - F.sum("value")).alias("value")
    )
