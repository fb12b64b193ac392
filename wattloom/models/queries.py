"""Query entry points that build each model from a directory of batch tables."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.models import belgian_balance, belgian_feeds, outages, transmission, zones
from wattloom.models.belgian_balance import BELGIUM
from wattloom.operators.flows import net_imports
from wattloom.operators.lookups import filter_by_zones
from wattloom.session import run_concurrently, staged
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.inputs import read_input, read_inputs


def prices_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day-ahead prices at every resolution, by zone name."""
    return zones.prices(*read_inputs(spark, data_dir, "day_ahead_prices", "areas"))


def hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly day-ahead auction prices by zone name."""
    return zones.hourly_product(prices_by_zone(spark, data_dir))


def demand_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest demand records by zone name."""
    return zones.demand(*read_inputs(spark, data_dir, "zone_demand", "areas"))


def net_generation_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write generation net of self-consumption per zone, fuel and timestamp to a table, and read it back."""
    net_df = zones.net_generation(
        *read_inputs(spark, data_dir, "fuel_generation", "areas", "code_lists")
    )
    return (
        Warehouse.scratch(spark)
        .table(zones.NET_GENERATION)
        .overwrite(net_df)
        .table.read()
    )


def elia_fuel_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Belgian real-time and day-ahead generation, with fuel codes mapped to standard fuel types."""
    return belgian_feeds.fuel_generation(
        *read_inputs(spark, data_dir, "belgian_readings", "code_lists")
    )


def elia_fuel_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both Belgian generation tables pivoted on fuel code, and return them in long format."""
    fuels_df = staged(elia_fuel_staging(spark, data_dir))
    warehouse = Warehouse.scratch(spark)

    def write_pivot(dataset: str) -> DataFrame:
        table = warehouse.table(belgian_feeds.FUEL_PIVOTS[dataset])
        return table.overwrite(belgian_feeds.fuel_pivot(fuels_df, dataset)).table.read()

    real_time_df, day_ahead_df = run_concurrently(
        spark, write_pivot, [belgian_feeds.REAL_TIME, belgian_feeds.DAY_AHEAD]
    )
    return belgian_feeds.fuel_pivot_cells(real_time_df, day_ahead_df)


def elia_renewables_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Belgian wind and solar readings, including all forecasts."""
    return belgian_feeds.renewables(read_input(spark, data_dir, "belgian_readings"))


def elia_wind_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Belgian offshore and onshore wind totals per quarter-hour."""
    return belgian_feeds.wind_totals(read_input(spark, data_dir, "belgian_readings"))


def elia_solar_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Belgian solar generation per quarter-hour."""
    return belgian_feeds.solar_totals(read_input(spark, data_dir, "belgian_readings"))


def elia_generation_multisource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the four Belgian generation feeds into one row per fuel type and quarter-hour."""
    readings, code_lists = read_inputs(
        spark, data_dir, "belgian_readings", "code_lists"
    )
    fuels_df = belgian_feeds.fuel_generation(readings, code_lists)
    wind_df = belgian_feeds.wind_totals(readings)
    solar_df = belgian_feeds.solar_totals(readings)
    return belgian_feeds.generation_sources(fuels_df, wind_df, solar_df)


def elia_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Belgian grid load and total load per quarter-hour."""
    return belgian_feeds.loads(read_input(spark, data_dir, "belgian_readings"))


def be_demand_multisource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Belgian demand from two sources into a single series, with provenance."""
    batches, areas = read_inputs(spark, data_dir, "zone_demand", "areas")
    demand_df = zones.demand(
        filter_by_zones(batches, "out_bidding_zone_mrid", areas, [BELGIUM]), areas
    )
    return belgian_balance.reconciled_demand(demand_df, elia_demand(spark, data_dir))


def be_generation_multisource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Belgian generation per fuel from five sources, with provenance."""
    batches, areas, code_lists = read_inputs(
        spark, data_dir, "fuel_generation", "areas", "code_lists"
    )
    net_df = zones.net_generation(
        filter_by_zones(batches, "bidding_zone", areas, [BELGIUM]), areas, code_lists
    )
    return belgian_balance.reconciled_generation(
        net_df, elia_generation_multisource(spark, data_dir)
    )


def elia_border_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly Belgian cross-border flows as measured by Elia, in both directions."""
    return transmission.belgian_border_flows(
        read_input(spark, data_dir, "belgian_readings")
    )


def physical_flows_netted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly net physical flow for each zone pair, in both directions."""
    return transmission.netted_flows(
        *read_inputs(spark, data_dir, "border_exchanges", "areas"), ["physical_flow"]
    )


def da_comex_netted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly net day-ahead schedule for each zone pair, in both directions."""
    return transmission.netted_flows(
        *read_inputs(spark, data_dir, "border_exchanges", "areas"), ["da_comex"]
    )


def da_total_comex_netted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly net total schedule for each zone pair, in both directions."""
    return transmission.netted_flows(
        *read_inputs(spark, data_dir, "border_exchanges", "areas"), ["da_total_comex"]
    )


def historic_transmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined history of hourly net day-ahead schedules, total schedules and physical flows."""
    return transmission.netted_flows(
        *read_inputs(spark, data_dir, "border_exchanges", "areas")
    )


def interchange_multisource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly physical flows from ENTSO-E and Elia, with provenance."""
    return transmission.reconciled_flows(
        physical_flows_netted(spark, data_dir), elia_border_flows(spark, data_dir)
    )


def net_import_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly physical net imports for each zone."""
    return net_imports(interchange_multisource(spark, data_dir))


def outage_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each outage message."""
    return outages.get_latest_versions(read_input(spark, data_dir, "outage_messages"))
