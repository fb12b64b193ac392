"""Day-ahead price analytics: capture prices per fuel and sensitivity to residual load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import utc_month
from wattloom.session import staged

# Minimum residual load range, in MW, for a regression. Below this, the slope would only fit noise.
MIN_LOAD_SPAN = 1

_ZONE_HOUR = ["bidding_zone", "for_date"]


def capture_prices(hourly_generation: DataFrame, hourly_prices: DataFrame) -> DataFrame:
    """Compute the generation-weighted and unweighted mean price over the same hours, per zone, fuel and month."""
    valid_generation = hourly_generation.filter("generation_mw IS NOT NULL")
    priced_generation = valid_generation.withColumn(
        "mwh", F.expr("greatest(generation_mw, 0D)")
    ).join(_valid_prices(hourly_prices), _ZONE_HOUR)
    return priced_generation.groupBy(
        "bidding_zone", "psr_type", "currency", utc_month("for_date").alias("for_month")
    ).agg(
        F.count("*").alias("hours"),
        F.sum("mwh").alias("energy_mwh"),
        F.avg("price").alias("base_price"),
        F.expr("try_divide(sum(mwh * price), sum(mwh))").alias("capture_price"),
    )


def price_response(hourly_prices: DataFrame, balance: DataFrame) -> DataFrame:
    """Fit a least-squares regression of price on residual load, per zone and currency.

    The fit uses moments that support partial aggregation, so no task has to collect all of a zone's rows.
    RMSE is computed in a second pass because deriving it from the moments loses precision for a close fit.
    """
    market_key = ["bidding_zone", "currency"]
    residual_loads = balance.filter("residual_load_mw IS NOT NULL").selectExpr(
        *_ZONE_HOUR, "residual_load_mw AS load"
    )
    observations = staged(
        residual_loads.join(_valid_prices(hourly_prices), _ZONE_HOUR).drop("for_date")
    )
    has_min_load_span = F.max("load") - F.min("load") >= MIN_LOAD_SPAN
    coefficients = observations.groupBy(*market_key).agg(
        F.when(has_min_load_span, F.regr_intercept("price", "load")).alias("intercept"),
        F.when(has_min_load_span, F.regr_slope("price", "load")).alias("slope"),
    )
    by_market = observations.join(coefficients, market_key).groupBy(*market_key)
    return by_market.agg(
        F.count("*").alias("hours"),
        F.min("intercept").alias("intercept"),
        F.min("slope").alias("slope"),
        F.expr("sqrt(avg(pow(price - intercept - slope * load, 2)))").alias("rmse"),
    )


def _valid_prices(hourly_prices: DataFrame) -> DataFrame:
    return hourly_prices.filter("price IS NOT NULL AND currency IS NOT NULL").select(
        *_ZONE_HOUR, "currency", "price"
    )
