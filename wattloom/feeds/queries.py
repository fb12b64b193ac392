"""Expose each feed as a query over a data directory of file tables.

A query loads all files into a scratch warehouse and returns the stored rows. To persist the tables, or
to filter by day or region, use the feed's `load_*` function or the CLI.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import code_tables, eco2mix, elia, jao, ned, ren, rte, spain
from wattloom.feeds.entsoe import audit
from wattloom.feeds.omie import archives, bids, results
from wattloom.operators.reshape import union_with_source
from wattloom.sinks.tables import Load
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.inputs import read_file_tables, read_input, read_inputs


def entsoe_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit result for each XML document."""
    return (
        audit.audit_files(_read_xml_files(spark, data_dir), Warehouse.scratch(spark))
        .table.read()
        .drop("reason")
    )


def code_tables_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six code tables and return their union."""
    inputs = read_inputs(spark, data_dir, "areas", "code_lists")
    return _stored(
        code_tables.refresh_code_tables(*inputs, Warehouse.scratch(spark)), "table_name"
    )


def mapping_sheets_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the mapping tables from their latest sheets and return their cells."""
    load_results = code_tables.refresh_mapping_sheets(
        _read_flat_files(spark, data_dir), Warehouse.scratch(spark)
    )
    return union_with_source(
        {
            sheet: code_tables.sheet_cells(result.table)
            for sheet, result in load_results.items()
        },
        "table_name",
    )


def eco2mix_zip_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the CSV files extracted from the French generation mix archives."""
    warehouse = Warehouse.scratch(spark)
    eco2mix.land_archives(_read_flat_files(spark, data_dir), warehouse)
    return eco2mix.csv_lines(eco2mix.read_landed_csv_files(warehouse))


def eco2mix_balances_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the French national balance with typed columns and UTC timestamps."""
    return eco2mix.load_balances(
        _read_flat_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def eco2mix_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the French national balance, loaded end to end from the downloaded archives."""
    return eco2mix.load_archives(
        _read_flat_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def rte_unit_generation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return French generation per unit."""
    return rte.load_unit_generation(
        _read_json_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def rte_generation_15min_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the French 15-minute generation mix."""
    return rte.load_generation_15min(
        _read_json_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def rte_generation_by_type_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return French hourly generation by type."""
    return rte.load_generation_by_type(
        _read_json_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def rte_consumption_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return French observed consumption."""
    return rte.load_consumption(
        _read_json_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def rte_physical_flows_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return French imports, exports and net imports per counterparty."""
    return rte.load_physical_flows(
        _read_json_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def rte_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values whose key is duplicated within a single RTE response."""
    return rte.find_duplicate_values(_read_json_files(spark, data_dir))


def rte_consolidated_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return French consolidated consumption."""
    return rte.consolidated_consumption(_read_json_files(spark, data_dir))


def rte_water_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily snapshots of French weekly reservoir stocks."""
    return rte.water_reserves(_read_json_files(spark, data_dir))


def omie_archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata for the files extracted from the Iberian monthly archives."""
    members = archives.land_archives(
        _read_flat_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read(provenance=True)
    return members.select(
        "endpoint", "folder_month", "member_name", "file_id", "size_bytes", "sha256"
    )


def omie_curves_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Iberian bid curves from standalone daily files."""
    return results.load_curves(
        _read_flat_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def omie_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Iberian bid curves from the monthly archives."""
    return archives.load_month_archives(
        _read_flat_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def omie_archive_bids_schedules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main fields of the Iberian bids and unit schedules in the monthly archives, one row per line."""
    load_results = archives.load_bids_and_schedules(
        _read_flat_files(spark, data_dir), Warehouse.scratch(spark)
    )
    column_renames = {"code": "unit_code", "period": "hour_ending"}
    tables = {
        endpoint: load_results[endpoint].table.read().withColumnsRenamed(column_renames)
        for endpoint in archives.LINE_READERS
    }
    output_columns = """endpoint folder_month member_name line_no offer_code version unit_code cv max_power for_day hour_ending
        block_number price volume assigned_energy bilateral_counterparty_id offer_type"""
    return union_with_source(tables, "endpoint").select(output_columns.split())


def omie_bid_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of Iberian day-ahead offers."""
    return bids.bid_headers(_read_flat_files(spark, data_dir))


def omie_bid_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks of Iberian day-ahead offers."""
    return bids.bid_details(_read_flat_files(spark, data_dir))


def omie_intraday_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks of Iberian intraday offers with their headers."""
    return bids.intraday_bids(read_input(spark, data_dir, "intraday_bid_files"))


def omie_unit_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched and operational Iberian schedules per unit and hour."""
    return results.load_schedules(
        _read_flat_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def omie_marginal_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Iberian clearing prices with UTC timestamps."""
    return results.load_marginal_prices(
        _read_flat_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def omie_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Iberian market totals per technology, country and hour."""
    return results.load_totals(
        _read_flat_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def esios_indicators_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Spanish real-time system indicators."""
    inputs = read_inputs(spark, data_dir, "market_json_files", "code_lists")
    return spain.load_indicators(*inputs, Warehouse.scratch(spark)).table.read()


def esios_catalogue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue of Spanish indicators with markup stripped."""
    return spain.refresh_catalogue(
        _read_json_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def ree_day_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Spanish daily balances per system."""
    return spain.day_balances(_read_json_files(spark, data_dir))


def elia_realtime_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven Belgian real-time tables in long format, one row per record and measure."""
    warehouse = Warehouse.scratch(spark)
    elia.load_realtime_history(_read_json_files(spark, data_dir), warehouse)
    return elia.read_stored_measures(warehouse, elia.REALTIME_FEEDS)


def elia_day_ahead_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two Belgian day-ahead tables in long format, one row per record and measure."""
    warehouse = Warehouse.scratch(spark)
    elia.load_day_ahead_history(_read_json_files(spark, data_dir), warehouse)
    return elia.read_stored_measures(warehouse, elia.DAY_AHEAD_FEEDS)


def elia_outages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of the Belgian forced and planned outage messages."""
    return _stored(
        elia.load_outages(_read_json_files(spark, data_dir), Warehouse.scratch(spark)),
        "outage_kind",
    )


def elia_generation_units_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily snapshots of Belgian generating units."""
    return elia.load_generation_units(
        _read_json_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def ren_water_balance_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Portuguese daily water balance per item and hydro type."""
    return ren.load_water_balance(
        _read_flat_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def ren_capacity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Portuguese installed capacity per day and energy source."""
    return ren.load_capacity(
        _read_flat_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def ren_power_balance_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Portuguese 15-minute power balance."""
    return ren.load_power_balance(
        _read_flat_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def ren_hydro_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Portuguese 15-minute hydro production."""
    return ren.load_hydro(
        _read_json_files(spark, data_dir), Warehouse.scratch(spark)
    ).table.read()


def ned_generation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Dutch generation with its codes decoded."""
    inputs = read_inputs(spark, data_dir, "market_json_files", "code_lists")
    return ned.load_generation(*inputs, Warehouse.scratch(spark)).table.read()


def jao_resources_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged capacity allocation tables in long format, one row per item and field."""
    warehouse = Warehouse.scratch(spark)
    jao.merge_resources(_read_json_files(spark, data_dir), warehouse)
    return jao.read_stored_fields(warehouse)


def _read_xml_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "market_xml_files")


def _read_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "market_json_files")


def _read_flat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "market_flat_files")


def _stored(load_results: Mapping[str, Load], name: str) -> DataFrame:
    return union_with_source(
        {label: result.table.read() for label, result in load_results.items()}, name
    )
