"""Query entry points that run each analysis on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import (
    assets,
    balances,
    bidding,
    borders,
    forecast,
    prices,
    quality,
)
from wattloom.feeds import spain
from wattloom.feeds.entsoe.plants import plant_registry
from wattloom.feeds.omie import bids, results
from wattloom.models import outages, zones
from wattloom.models.belgian_balance import BELGIUM, hourly_national_generation
from wattloom.models.queries import (
    da_comex_netted,
    demand_by_zone,
    elia_generation_multisource,
    elia_renewables_staging,
    hourly_prices,
    interchange_multisource,
)
from wattloom.models.transmission import BORDER_HOUR_KEY
from wattloom.operators.lookups import filter_by_zones
from wattloom.operators.records import filter_valid
from wattloom.operators.resample import resample
from wattloom.session import staged
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.inputs import read_input, read_inputs


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generation, net imports, demand and residual load per zone and hour."""
    return _build_hourly_balance(
        spark, data_dir, interchange_multisource(spark, data_dir)
    )


def renewable_flow_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wind and solar share of each zone's hourly supply, including imports."""
    flows = staged(
        interchange_multisource(spark, data_dir).select(*BORDER_HOUR_KEY, "value")
    )
    return balances.green_shares(_build_hourly_balance(spark, data_dir, flows), flows)


def generation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generation duration curve per zone and fuel over the full history."""
    return balances.duration_curves(
        zones.net_generation(*_read_generation_inputs(spark, data_dir))
    )


def border_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schedules, physical flow, capacity and price spread per border and hour."""
    exchanges, areas = read_inputs(spark, data_dir, "border_exchanges", "areas")
    return borders.border_report(exchanges, hourly_prices(spark, data_dir), areas)


def border_congestion_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly congestion income from day-ahead exchanges per border direction."""
    return borders.congestion_income(
        da_comex_netted(spark, data_dir), hourly_prices(spark, data_dir)
    )


def price_coupled_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of adjacent zones that cleared at the same price, per hour."""
    exchanges, areas = read_inputs(spark, data_dir, "border_exchanges", "areas")
    return borders.coupled_regions(hourly_prices(spark, data_dir), exchanges, areas)


def fuel_capture_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capture price per zone, fuel and month."""
    generation = zones.hourly_net_generation(*_read_generation_inputs(spark, data_dir))
    return prices.capture_prices(generation, hourly_prices(spark, data_dir))


def price_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each zone's price on its residual load."""
    return prices.price_response(
        hourly_prices(spark, data_dir), zone_hourly_balance(spark, data_dir)
    )


def omie_merit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly supply and demand curves of the Iberian day-ahead market."""
    files = results.select_curve_files(read_input(spark, data_dir, "market_flat_files"))
    return bidding.merit_order(filter_valid(results.read_curves(files)))


def omie_market_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly Iberian clearing prices and volumes from the bid curves, and join the published prices."""
    files = read_input(spark, data_dir, "market_flat_files")
    published_prices = results.read_marginal_prices(
        results.get_latest_downloads(files, "omie_marginalpdbc")
    )
    return bidding.clear_markets(
        filter_valid(results.read_curves(results.select_curve_files(files))),
        filter_valid(published_prices),
    )


def omie_unit_offers_vs_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Iberian unit's hourly sell offers with its assigned energy."""
    files = read_input(spark, data_dir, "market_flat_files")
    schedules = filter_valid(
        results.read_schedules(results.get_latest_downloads(files, "omie_pdbc"))
    )
    return bidding.compare_offers_to_schedule(
        bids.bid_headers(files), bids.bid_details(files), schedules
    )


def esios_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the Spanish real-time indicators to means and sums at each resolution from five minutes to a year."""
    values = spain.indicator_values(
        *read_inputs(spark, data_dir, "market_json_files", "code_lists")
    )
    return resample(values, ["indicator_id", "geo_id"])


def outage_hourly_unavailability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unavailable capacity at the start of each hour."""
    return assets.hourly_unavailability(
        outages.get_active_outages(read_input(spark, data_dir, "outage_messages"))
    )


def unit_output_during_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each active outage with the unit's actual generation."""
    messages, unit_generation = read_inputs(
        spark, data_dir, "outage_messages", "unit_generation"
    )
    return assets.output_during_outages(
        outages.get_active_outages(messages), unit_generation
    )


def unit_fuel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly generation per zone and fuel with the sum of its reporting units."""
    return assets.reconcile_unit_and_fuel_generation(
        *read_inputs(spark, data_dir, "unit_generation", "fuel_generation")
    )


def plant_capacity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly capacity factors per plant."""
    unit_generation, xml_files = read_inputs(
        spark, data_dir, "unit_generation", "market_xml_files"
    )
    return assets.capacity_factors(unit_generation, plant_registry(xml_files))


def generation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and magnitude of revisions to published generation, per zone and day."""
    return quality.revision_stats(read_input(spark, data_dir, "fuel_generation"))


def renewable_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly error metrics for the Belgian wind and solar forecasts, per horizon."""
    return quality.forecast_errors(elia_renewables_staging(spark, data_dir))


def hourly_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each zone's hourly demand and price series."""
    demand = demand_by_zone(spark, data_dir).withColumnRenamed("load_mw", "value")
    price = hourly_prices(spark, data_dir).withColumnRenamed("price", "value")
    return quality.hourly_gaps({"demand": demand, "price": price})


def be_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Belgian generation feed with the European feed, per fuel and month."""
    fuel_generation, areas, code_lists = _read_generation_inputs(spark, data_dir)
    european = zones.hourly_net_generation(
        filter_by_zones(fuel_generation, "bidding_zone", areas, [BELGIUM]),
        areas,
        code_lists,
    )
    return quality.source_agreement(
        european,
        hourly_national_generation(elia_generation_multisource(spark, data_dir)),
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the demand model: train on each zone's earlier hours and predict its latest hours."""
    areas = read_input(spark, data_dir, "areas")
    return forecast.backtest(
        demand_by_zone(spark, data_dir), areas, Warehouse.scratch(spark)
    )


def _read_generation_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "fuel_generation", "areas", "code_lists")


def _build_hourly_balance(
    spark: SparkSession, data_dir: str, flows: DataFrame
) -> DataFrame:
    generation = zones.hourly_net_generation(*_read_generation_inputs(spark, data_dir))
    return balances.hourly_balance(generation, demand_by_zone(spark, data_dir), flows)
