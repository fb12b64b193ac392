"""Cross-border analytics: capacity utilisation, congestion income and price coupling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import utc_month
from wattloom.models.transmission import (
    BORDER_HOUR_KEY,
    FLOW_TYPES,
    exchanges_with_zone_names,
    netted_flows,
)
from wattloom.operators.flows import NEGLIGIBLE_FLOW, TO_ZONE_COL, FROM_ZONE_COL
from wattloom.operators.lookups import with_zone_name
from wattloom.operators.networks import find_connected_components
from wattloom.operators.resample import compute_hourly_means
from wattloom.operators.reshape import sum_where


def border_report(
    border_exchanges: DataFrame, hourly_prices: DataFrame, areas: DataFrame
) -> DataFrame:
    """Report schedules, physical flow, capacity and price spread per border direction and hour.

    Capacity is directional and is not netted. The spread is null unless both prices use the same currency.
    """
    flows = netted_flows(border_exchanges, areas).filter(
        f"{FROM_ZONE_COL} IS NOT NULL AND {TO_ZONE_COL} IS NOT NULL"
    )
    report = flows.groupBy(*BORDER_HOUR_KEY).agg(
        *(
            sum_where("value", "flow_type", flow_type).alias(flow_type)
            for flow_type in FLOW_TYPES
        )
    )
    capacities = compute_hourly_means(
        exchanges_with_zone_names(border_exchanges, areas, ["dayahead_ntc"]),
        [FROM_ZONE_COL, TO_ZONE_COL],
        ["value"],
    )
    report = report.join(
        capacities.withColumnRenamed("value", "ntc_mw"), list(BORDER_HOUR_KEY), "left"
    )
    return _with_prices(report, hourly_prices).selectExpr(
        *BORDER_HOUR_KEY,
        *FLOW_TYPES,
        "physical_flow - da_total_comex AS unscheduled_mw",
        "ntc_mw",
        "try_divide(da_comex, ntc_mw) AS utilisation",
        "price_spread",
    )


def congestion_income(
    day_ahead_flows: DataFrame, hourly_prices: DataFrame
) -> DataFrame:
    """Compute congestion income (flow times price spread) per border direction and month.

    `adverse_hours` counts hours with flow scheduled towards the lower-priced zone, which yields negative income.
    """
    exports = _with_prices(
        day_ahead_flows.filter(f"value > {NEGLIGIBLE_FLOW}"), hourly_prices
    )
    priced_exports = exports.filter("price_spread IS NOT NULL").withColumn(
        "for_month", utc_month("for_date")
    )
    return priced_exports.groupBy(
        FROM_ZONE_COL, TO_ZONE_COL, "sending.currency", "for_month"
    ).agg(
        F.count("*").alias("hours"),
        F.expr("count_if(price_spread < 0)").alias("adverse_hours"),
        F.sum("value").alias("energy_mwh"),
        F.expr("sum(value * price_spread)").alias("income"),
    )


def coupled_regions(
    hourly_prices: DataFrame, border_exchanges: DataFrame, areas: DataFrame
) -> DataFrame:
    """Group adjacent zones that cleared at the same price in each hour. Region boundaries indicate congestion."""
    borders = border_exchanges.select("in_domain", "out_domain").distinct()
    edges = with_zone_name(
        with_zone_name(borders, "in_domain", areas, "node"),
        "out_domain",
        areas,
        "neighbour",
    )
    neighbours = edges.groupBy("node").agg(
        F.collect_list("neighbour").alias("neighbours")
    )
    valid_prices = hourly_prices.filter("price IS NOT NULL AND currency IS NOT NULL")
    nodes = valid_prices.selectExpr(
        "for_date", "bidding_zone AS node", "struct(price, currency) AS colour"
    )
    return find_connected_components(nodes.join(neighbours, "node", "left")).selectExpr(
        "for_date",
        "node AS bidding_zone",
        "colour.price",
        "group_name AS region_name",
        "group_size AS region_size",
    )


def _with_prices(borders: DataFrame, hourly_prices: DataFrame) -> DataFrame:
    """Add the price and currency of the `sending` and `receiving` markets, and the spread between them."""
    prices = hourly_prices.select(
        "bidding_zone", "for_date", F.struct("price", "currency")
    )
    for zone_col, market_col in (
        (FROM_ZONE_COL, "sending"),
        (TO_ZONE_COL, "receiving"),
    ):
        borders = borders.join(
            prices.toDF(zone_col, "for_date", market_col),
            [zone_col, "for_date"],
            "left",
        )
    spread = F.expr(
        "IF(sending.currency = receiving.currency, receiving.price - sending.price, NULL)"
    )
    return borders.withColumn("price_spread", spread)
