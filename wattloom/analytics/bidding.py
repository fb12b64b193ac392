"""Bid analysis for the Iberian day-ahead auction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.dedupe import has_non_null_key, keep_first
from wattloom.operators.ordered import add_running_totals
from wattloom.session import staged

# OMIE file codes for sell bids, buy bids and offered (as opposed to matched) curve steps.
SELL, BUY, OFFERED = "V", "C", "O"

_MARKET = ["for_day", "hour_ending", "country"]
_PRICE_BAND = 10.0


def merit_order(curves: DataFrame) -> DataFrame:
    """Build the supply and demand curves for each hour and country, with one step per price.

    `cumulative_volume` is the sell volume at or below the price, or the buy volume at or above it.
    """
    curve_key = [*_MARKET, "offer_type"]
    steps = (
        _filter_offered(curves)
        .groupBy(*curve_key, "price")
        .agg(F.count("*").alias("bids"), F.sum("volume").alias("volume"))
    )
    sort_key = F.expr(f"IF(offer_type = '{SELL}', price, -price)")
    return add_running_totals(
        staged(steps), curve_key, sort_key, {"cumulative_volume": "volume"}, _PRICE_BAND
    )


def clear_markets(curves: DataFrame, marginal_prices: DataFrame) -> DataFrame:
    """Compute the clearing price and volume per hour and country from offered curves, and join the published price.

    A market clears at the lowest price at which supply covers all demand bid above that price. The clearing price
    is null if no volume trades there. Portugal has its own published price; all other countries use the Spanish one.
    """
    sides = {"sold": SELL, "bought": BUY}
    volume_aggs = (
        F.expr(f"sum(IF(offer_type = '{side}', volume, 0)) AS {name}")
        for name, side in sides.items()
    )
    steps = staged(_filter_offered(curves).groupBy(*_MARKET, "price").agg(*volume_aggs))
    total_demand = steps.groupBy(*_MARKET).agg(F.sum("bought").alias("all_demand"))
    running_total_cols = {"supply": "sold", "priced_out": "bought"}
    cumulative = add_running_totals(
        steps, _MARKET, F.col("price"), running_total_cols, _PRICE_BAND
    ).join(total_demand, _MARKET)
    supply = F.round("supply", 3)
    demand_above_price = F.col("all_demand") - F.col("priced_out")
    traded = F.struct(
        "price",
        F.least(supply, F.round(demand_above_price + F.col("bought"), 3)).alias(
            "volume"
        ),
    )
    clearing_points = cumulative.groupBy(*_MARKET).agg(
        F.min(F.when(supply >= F.round(demand_above_price, 3), traded)).alias(
            "crossing"
        )
    )

    published_prices = marginal_prices.groupBy("for_day", "hour_ending").agg(
        F.avg("pt").alias("pt"), F.avg("es").alias("es")
    )
    return clearing_points.join(
        published_prices, ["for_day", "hour_ending"], "left"
    ).selectExpr(
        *_MARKET,
        "IF(crossing.volume > 0, crossing.price, NULL) AS clearing_price",
        "IF(crossing.volume > 0, crossing.volume, 0) AS cleared_volume",
        "IF(country = 'PT', pt, es) AS published_price",
    )


def compare_offers_to_schedule(
    headers: DataFrame, details: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Aggregate the latest version of each sell offer per unit and hour, and join the matched energy."""
    offer_key = ["offer_code", "for_day"]
    unit_hour_key = ["for_day", "unit_code", "hour_ending"]
    latest_headers = keep_first(
        headers.filter("version IS NOT NULL"),
        offer_key,
        "version DESC, file_id DESC, line_no",
    )
    sell_offers = latest_headers.filter(
        f"cv = '{SELL}' AND code IS NOT NULL"
    ).selectExpr(*offer_key, "version", "code AS unit_code")
    blocks = details.filter(
        has_non_null_key(["period", "price", "volume"])
    ).withColumnRenamed("period", "hour_ending")
    hourly_offers = blocks.groupBy(*offer_key, "version", "hour_ending").agg(
        F.count("*").alias("blocks"),
        F.sum("volume").alias("volume"),
        F.expr("sum(price * volume)").alias("amount"),
    )
    offers_by_unit = hourly_offers.join(sell_offers, [*offer_key, "version"]).groupBy(
        *unit_hour_key
    )
    offered = offers_by_unit.agg(
        F.sum("blocks").alias("blocks"),
        F.sum("volume").alias("offered_volume"),
        F.expr("try_divide(sum(amount), sum(volume))").alias("avg_price"),
    )
    matched = schedules.filter("schedule = 'pdbc'").groupBy(*unit_hour_key)
    return offered.join(
        matched.agg(F.sum("assigned_energy").alias("assigned_energy")),
        unit_hour_key,
        "left",
    )


def _filter_offered(curves: DataFrame) -> DataFrame:
    offered = curves.filter(
        f"bid_offer = '{OFFERED}' AND offer_type IN ('{SELL}', '{BUY}')"
    )
    return offered.filter(has_non_null_key([*_MARKET, "price"]))
