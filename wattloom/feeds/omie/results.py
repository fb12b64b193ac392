"""Day-ahead market results: bid curves, unit schedules, marginal prices and totals by technology.

These records have no primary key, so loads overwrite rows by source: a whole month at a time for curves,
and file by file for the rest. A file's day and month are those requested when it was downloaded.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.days import ALL_DAYS, DayRange
from wattloom.feeds.omie import layouts
from wattloom.functions.parsing import try_make_date
from wattloom.functions.times import HOUR, MADRID, local_hour_start, add_seconds
from wattloom.operators.records import (
    PROBLEM_COL,
    PROVENANCE_COLUMNS,
    flag_invalid,
    filter_keeping_invalid,
)
from wattloom.sinks.specs import ByPeriod, ByValue, TableSpec, columns
from wattloom.sinks.tables import Load
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.files import get_latest_files
from wattloom.sources.text_files import DelimitedLayout, read_delimited

CURVES_DATASET = "omie_curva_pbc_uof"
SCHEDULE_DATASETS = ("omie_pdbc", "omie_pdbf")
# The file extension is the version number; only the first version of the curves is loaded.
FIRST_VERSION_SUFFIX = ".1"

_HOUR_KEY = ("for_day", "hour_ending")
_DOWNLOAD_KEY = ("dataset", "download_day", "file_name")

CURVES = TableSpec(
    "omie_curves",
    columns(
        """partition_month string, for_day date, hour_ending int, country string, unit_code string,
        offer_type string, volume double, price double, bid_offer string"""
    ),
    partitioning=ByValue("partition_month"),
    arrives_grouped=True,
)
SCHEDULES = TableSpec(
    "omie_unit_schedules",
    columns(
        """schedule string, for_day date, hour_ending int, unit_code string, assigned_energy double,
        bilateral_counterparty_id string, offer_type int, offer_code bigint"""
    ),
    partitioning=ByPeriod("download_day", "month"),
    arrives_grouped=True,
)
MARGINAL_PRICES = TableSpec(
    "omie_marginal_prices",
    columns("for_day date, hour_ending int, for_date timestamp, pt double, es double"),
    partitioning=ByPeriod("download_day", "year"),
    sorted_by=_HOUR_KEY,
)
TOTALS = TableSpec(
    "omie_market_totals",
    columns(
        "for_day date, code string, field string, country string, hour_ending int, value double"
    ),
    partitioning=ByPeriod("download_day", "year"),
    sorted_by=_HOUR_KEY,
)

Months = Sequence[str] | None


def market_hour_start(day: Column, hour_ending: Column) -> Column:
    """Return the market hour's start, using elapsed time from Madrid midnight so DST days have no gap or overlap."""
    return add_seconds(
        local_hour_start(day, MADRID), (hour_ending.cast("bigint") - 1) * HOUR
    )


def get_latest_downloads(flat_files: DataFrame, *datasets: str) -> DataFrame:
    """Return the latest download of each file in the given datasets."""
    return get_latest_files(
        flat_files.filter(F.col("dataset").isin(*datasets)),
        ["dataset", "for_day", "file_name"],
    )


def filter_by_months(files: DataFrame, months: Months) -> DataFrame:
    """Filter files to the given months (yyyyMM), or return all files if `months` is None."""
    if months is None:
        return files
    month_starts = [datetime.strptime(month, "%Y%m").date() for month in months]
    day = F.col("for_day")
    predicates = (
        (day >= start) & (day < (start + timedelta(31)).replace(day=1))
        for start in month_starts
    )
    return files.filter(reduce(or_, predicates, F.lit(False)))


def select_curve_files(flat_files: DataFrame) -> DataFrame:
    """Select the latest download of each standalone bid curve file, first version only."""
    return get_latest_downloads(
        flat_files.filter(F.col("file_name").endswith(FIRST_VERSION_SUFFIX)),
        CURVES_DATASET,
    )


def read_curves(files: DataFrame) -> DataFrame:
    """Read one record per step of a unit's offered or matched curve, dropping padding lines with no volume."""
    lines = read_delimited(
        files.select("file_id", "file_name", _partition_month(), "content"),
        layouts.CURVES,
    )
    return filter_keeping_invalid(lines, F.isnotnull("volume")).select(
        *PROVENANCE_COLUMNS, *CURVES.columns
    )


def read_schedules(files: DataFrame) -> DataFrame:
    """Read scheduled energy per unit and hour: 'pdbc' is the matched schedule, 'pdbf' adds bilateral contracts."""
    lines = _with_market_day(_read_lines(files, layouts.SCHEDULES)).withColumns(
        {
            "schedule": F.substring_index("dataset", "_", -1),
            "bilateral_counterparty_id": F.expr(
                "IF(dataset = 'omie_pdbf', bilateral_counterparty_id, NULL)"
            ),
        }
    )
    return _select_batch_columns(lines, SCHEDULES)


def read_marginal_prices(files: DataFrame) -> DataFrame:
    """Read the Portuguese and Spanish clearing prices for each market hour, with its start timestamp."""
    lines = _with_market_day(_read_lines(files, layouts.MARGINAL_PRICES))
    prices = lines.withColumn(
        "for_date", market_hour_start(F.col("for_day"), F.col("hour_ending"))
    )
    return _select_batch_columns(prices, MARGINAL_PRICES)


def read_totals(files: DataFrame) -> DataFrame:
    """Read one record per technology, country and hour, dropping hours with no value."""
    hourly_values = F.when(F.isnull(PROBLEM_COL), F.col("hours"))
    exploded = _read_lines(files, layouts.TOTALS).select(
        "*", F.posexplode_outer(hourly_values).alias("hour", "value")
    )
    time_columns = {"for_day": F.col("download_day"), "hour_ending": F.expr("hour + 1")}
    return _select_batch_columns(
        filter_keeping_invalid(exploded, F.isnotnull("value")).withColumns(
            time_columns
        ),
        TOTALS,
    )


def load_curves(
    flat_files: DataFrame, warehouse: Warehouse, months: Months = None
) -> Load:
    """Overwrite monthly partitions of the Iberian bid curves from standalone daily files."""
    files = select_curve_files(filter_by_months(flat_files, months))
    return replace_curves(read_curves(files), files, warehouse)


def replace_curves(curves: DataFrame, files: DataFrame, warehouse: Warehouse) -> Load:
    """Overwrite every monthly partition covered by `files`, even if it no longer has any curve rows."""
    table = warehouse.table(CURVES)
    months = (
        files.select(_partition_month()).distinct().collect() if table.exists() else []
    )
    return table.replace_partitions(curves, emptied=[month for (month,) in months])


def load_schedules(
    flat_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Load both Iberian unit schedules."""
    files = get_latest_downloads(days.select(flat_files), *SCHEDULE_DATASETS)
    return _replace_file_rows(files, read_schedules, SCHEDULES, warehouse)


def load_marginal_prices(
    flat_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Load the Iberian clearing prices."""
    files = get_latest_downloads(days.select(flat_files), "omie_marginalpdbc")
    return _replace_file_rows(files, read_marginal_prices, MARGINAL_PRICES, warehouse)


def load_totals(
    flat_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Load the Iberian market totals by technology."""
    files = get_latest_downloads(days.select(flat_files), "omie_pdbc_stota")
    return _replace_file_rows(files, read_totals, TOTALS, warehouse)


def _replace_file_rows(
    files: DataFrame,
    reader: Callable[[DataFrame], DataFrame],
    spec: TableSpec,
    warehouse: Warehouse,
) -> Load:
    """Replace the rows loaded from older downloads of `files`, skipping incoming files that are stale.

    A download may produce no rows, so the latest downloads are tracked in a separate table.
    """
    table = warehouse.table(spec)
    download_index = warehouse.table(
        TableSpec(
            f"{spec.name}_downloads",
            None,
            _DOWNLOAD_KEY,
            spec.partitioning,
            "file_id DESC",
        )
    )
    upsert_result = download_index.upsert_winners(
        _with_download_day(files).select(*_DOWNLOAD_KEY, "file_id")
    )
    latest_downloads = download_index.read(upsert_result.partitions, provenance=True)
    files = files.join(latest_downloads.select("file_id"), "file_id", "left_semi")
    download_keys = _with_download_day(files).select(*_DOWNLOAD_KEY)
    if not table.exists() or download_keys.isEmpty():
        return table.replace_partitions(reader(files))
    days = DayRange(
        *download_keys.agg(F.min("download_day"), F.max("download_day")).first()
    )
    return table.rewrite_days(
        days,
        reader(files),
        lambda existing: existing.join(download_keys, list(_DOWNLOAD_KEY), "left_anti"),
    )


def _partition_month() -> Column:
    return F.date_format("for_day", "yyyyMM").alias("partition_month")


def _with_download_day(files: DataFrame) -> DataFrame:
    return files.withColumnRenamed("for_day", "download_day")


def _read_lines(files: DataFrame, layout: DelimitedLayout) -> DataFrame:
    return read_delimited(_with_download_day(files), layout)


def _with_market_day(lines: DataFrame) -> DataFrame:
    with_date = lines.withColumn(
        "for_day", try_make_date(F.col("year"), F.col("month"), F.col("day"))
    )
    return flag_invalid(with_date, {"no such date": F.isnull("for_day")})


def _select_batch_columns(lines: DataFrame, spec: TableSpec) -> DataFrame:
    return lines.select(*PROVENANCE_COLUMNS, *_DOWNLOAD_KEY, *spec.columns)
