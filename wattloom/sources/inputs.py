"""Read the input tables of a data directory with explicit schemas.

*File tables* contain one row per downloaded file; later downloads have a greater `file_id`. *Batch
tables* contain parsed rows as delivered, including revisions and duplicates; later batches have
a greater `batch_id`, and `row_no` is the row's position within its batch.
"""

from pyspark.sql import DataFrame, SparkSession

FORECAST_HORIZONS = ("mostrecent", "dayahead11h", "dayahead", "weekahead")
FORECAST_PARTS = ("forecast", "confidence10", "confidence90")
FORECASTS = tuple(
    horizon + part for horizon in FORECAST_HORIZONS for part in FORECAST_PARTS
)

FILE_TABLES = {
    "xml": "market_xml_files",
    "json": "market_json_files",
    "flat": "market_flat_files",
}

_BATCH_METADATA_SCHEMA = "batch_id BIGINT, row_no BIGINT, loaded_at TIMESTAMP"
_FILE_METADATA_SCHEMA = "file_id BIGINT, dataset STRING, for_day DATE, region STRING, file_name STRING, landed_at TIMESTAMP"

SCHEMAS = {
    "market_xml_files": f"{_FILE_METADATA_SCHEMA}, content STRING",
    "market_json_files": f"{_FILE_METADATA_SCHEMA}, content STRING",
    "market_flat_files": f"{_FILE_METADATA_SCHEMA}, content BINARY",
    "intraday_bid_files": f"{_FILE_METADATA_SCHEMA}, content BINARY",
    "fuel_generation": f"""{_BATCH_METADATA_SCHEMA}, for_date TIMESTAMP, generation_mw DOUBLE, bidding_zone STRING, unit STRING,
        psr_type STRING, doc_type STRING, flow_type STRING""",
    "zone_demand": f"""{_BATCH_METADATA_SCHEMA}, for_date TIMESTAMP, load_mw DOUBLE, mrid STRING, business_type STRING,
        object_aggregation STRING, out_bidding_zone_mrid STRING, quantity_measure_unit STRING, curve_type STRING""",
    "day_ahead_prices": f"""{_BATCH_METADATA_SCHEMA}, for_date TIMESTAMP, price DOUBLE, currency STRING, unit STRING,
        bidding_zone STRING, resolution STRING""",
    "border_exchanges": f"""{_BATCH_METADATA_SCHEMA}, exchange_type STRING, for_date TIMESTAMP, value DOUBLE, unit STRING,
        in_domain STRING, out_domain STRING, doc_type STRING""",
    "unit_generation": f"""{_BATCH_METADATA_SCHEMA}, for_date TIMESTAMP, value DOUBLE, unit STRING, domain STRING, psr_type STRING,
        business_type STRING, registered_resource STRING, psr_name STRING, psr_mrid STRING""",
    "belgian_readings": f"""{_BATCH_METADATA_SCHEMA}, dataset STRING, datetime TIMESTAMP, resolutioncode STRING, fuelcode STRING,
        controlarea STRING, offshoreonshore STRING, region STRING, gridconnectiontype STRING, eliagridload DOUBLE,
        totalload DOUBLE, generatedpower DOUBLE, dayaheadgenerationschedule DOUBLE, physicalflowatborder DOUBLE,
        measured DOUBLE, {", ".join(f"{name} DOUBLE" for name in FORECASTS)}, monitoredcapacity DOUBLE,
        loadfactor DOUBLE, decrementalbidid STRING""",
    "outage_messages": f"""{_BATCH_METADATA_SCHEMA}, outage_kind STRING, mrid STRING, version BIGINT, startdatetime TIMESTAMP,
        enddatetime TIMESTAMP, startoutagetstime TIMESTAMP, endoutagetstime TIMESTAMP, productionunitname STRING,
        uniteic STRING, technicalpmax DOUBLE, availablepowerduringoutage DOUBLE, outagereason STRING,
        outagestatus STRING, lastupdated TIMESTAMP""",
    "areas": "code STRING, name STRING, meaning STRING, tz STRING",
    "code_lists": "entry_id BIGINT, list_name STRING, code STRING, meaning STRING",
}

# Business keys of the batch tables. Rows with the same key are versions of the same record.
KEYS = {
    "fuel_generation": ("for_date", "bidding_zone", "psr_type", "flow_type"),
    "zone_demand": ("for_date", "out_bidding_zone_mrid"),
    "day_ahead_prices": ("for_date", "bidding_zone", "resolution"),
    "border_exchanges": ("for_date", "exchange_type", "in_domain", "out_domain"),
    "unit_generation": ("for_date", "registered_resource", "psr_mrid"),
    "outage_messages": ("mrid", "outage_kind", "version"),
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def read_file_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three file tables, keyed by source: 'xml', 'json' and 'flat'."""
    return {
        source: read_input(spark, data_dir, table_name)
        for source, table_name in FILE_TABLES.items()
    }


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_piece: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they are added to the directory `<data_dir>/<table_name>.parquet`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_piece:
        reader = reader.option("maxFilesPerTrigger", files_per_piece)
    return reader.parquet(f"{data_dir}/{table_name}.parquet")
