"""Hourly exchanges between bidding zones, from the European (ENTSO-E) and Belgian (Elia) sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.text import map_codes
from wattloom.models.belgian_balance import BELGIUM
from wattloom.models.belgian_feeds import get_latest_quarter_hour_readings
from wattloom.operators.dedupe import get_latest_records
from wattloom.operators.flows import (
    TO_ZONE_COL,
    FROM_ZONE_COL,
    add_reverse_flows,
    compute_hourly_net_flows,
)
from wattloom.operators.lookups import with_zone_name
from wattloom.operators.reconcile import coalesce_with_source, full_outer_join
from wattloom.operators.resample import compute_hourly_means
from wattloom.sources.inputs import KEYS

BORDER_HOUR_KEY = (FROM_ZONE_COL, TO_ZONE_COL, "for_date")

# Maps each flow type that supports netting to its published exchange type.
FLOW_TYPES = {
    "da_comex": "da_scheduled_exchange",
    "da_total_comex": "da_total_scheduled_exchange",
    "physical_flow": "crossborder_flows",
}
# Maps each control area bordering Belgium to its bidding zone.
NEIGHBOUR_ZONES = {
    "France": "FR",
    "Germany": "DE_LU",
    "Luxembourg": "DE_LU",
    "Netherlands": "NL",
    "UnitedKingdom": "GB",
}


def exchanges_with_zone_names(
    border_exchanges: DataFrame, areas: DataFrame, exchange_types: Sequence[str]
) -> DataFrame:
    """Return the latest exchanges of the given types with from/to zone names. Unknown zones get a null name."""
    filtered_df = border_exchanges.filter(F.col("exchange_type").isin(*exchange_types))
    latest_df = get_latest_records(filtered_df, KEYS["border_exchanges"], ["value"])
    with_from_zone_df = with_zone_name(
        latest_df, "out_domain", areas, FROM_ZONE_COL, "left"
    )
    return with_zone_name(with_from_zone_df, "in_domain", areas, TO_ZONE_COL, "left")


def netted_flows(
    border_exchanges: DataFrame,
    areas: DataFrame,
    flow_types: Sequence[str] = tuple(FLOW_TYPES),
) -> DataFrame:
    """Compute the net flow per flow type, hour and zone pair, in both directions."""
    exchange_to_flow_type = {
        FLOW_TYPES[flow_type]: flow_type for flow_type in flow_types
    }
    exchanges_df = exchanges_with_zone_names(
        border_exchanges, areas, list(exchange_to_flow_type)
    )
    net_df = compute_hourly_net_flows(exchanges_df, ["exchange_type"])
    return net_df.select(
        map_codes("exchange_type", exchange_to_flow_type).alias("flow_type"),
        *BORDER_HOUR_KEY,
        "value",
    )


def belgian_border_flows(readings: DataFrame) -> DataFrame:
    """Compute hourly cross-border flows from Elia's readings, in both directions.

    Two control areas share a zone, so areas are summed per quarter-hour before taking the hourly mean.
    """
    area_flows_df = get_latest_quarter_hour_readings(
        readings, ["itc_phys_flow"], ["controlarea"], ["physicalflowatborder"]
    )
    by_zone = area_flows_df.groupBy(
        map_codes("controlarea", NEIGHBOUR_ZONES).alias(TO_ZONE_COL), "for_date"
    )
    exports_df = compute_hourly_means(
        by_zone.agg(F.sum("physicalflowatborder").alias("value")),
        [TO_ZONE_COL],
        ["value"],
    )
    return add_reverse_flows(
        exports_df.select(F.lit(BELGIUM).alias(FROM_ZONE_COL), "*")
    )


def reconciled_flows(european_flows: DataFrame, belgian_flows: DataFrame) -> DataFrame:
    """Reconcile physical flows, preferring ENTSO-E over Elia and recording the `data_source` of each value."""
    sources = {"entsoe": european_flows, "elia": belgian_flows}
    source_dfs = [
        df.selectExpr(*BORDER_HOUR_KEY, f"value AS {name}")
        for name, df in sources.items()
    ]
    joined_df = full_outer_join(source_dfs, BORDER_HOUR_KEY)
    coalesced = coalesce_with_source(list(sources))
    return joined_df.withColumns(
        {"value": coalesced["value"], "data_source": coalesced["source"]}
    )
