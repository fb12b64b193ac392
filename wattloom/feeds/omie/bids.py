"""Submitted bids in fixed-width format: one header per offer, and one block per offer, hour and price step."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.feeds.omie import layouts
from wattloom.feeds.omie.results import get_latest_downloads, market_hour_start
from wattloom.functions.parsing import try_make_date, to_int
from wattloom.operators.dedupe import keep_first
from wattloom.operators.records import PROVENANCE_COLUMNS, flag_invalid, filter_valid
from wattloom.sources.text_files import Field, read_fixed_width


def bid_headers(flat_files: DataFrame) -> DataFrame:
    """Read day-ahead offer headers: unit, buy/sell side, and technical and economic conditions."""
    return _read_bids(flat_files, "omie_cab", layouts.BID_HEADERS)


def bid_details(flat_files: DataFrame) -> DataFrame:
    """Read the price and volume blocks of day-ahead offers."""
    return _read_bids(flat_files, "omie_det", layouts.BID_DETAILS)


def intraday_headers(intraday_bid_files: DataFrame) -> DataFrame:
    """Read intraday offer headers for each `session`: unit, buy/sell side, and technical and economic conditions."""
    return _read_bids(
        intraday_bid_files,
        "omie_icab",
        layouts.INTRADAY_HEADERS,
        _session_from_file_name(),
    )


def intraday_details(intraday_bid_files: DataFrame) -> DataFrame:
    """Read the price and volume blocks of intraday offers for each `session`."""
    return _read_bids(
        intraday_bid_files,
        "omie_idet",
        layouts.INTRADAY_DETAILS,
        _session_from_file_name(),
    )


def intraday_bids(intraday_bid_files: DataFrame) -> DataFrame:
    """Add the delivery timestamp to each intraday block and full outer join to the first header of each offer.

    Offer codes are reused across sessions. `code` is the header's unit and `unit_code` is the block's unit.
    An offer without blocks produces one row with null block fields.
    """
    join_keys = ["for_day", "session", "offer_code", "version"]
    headers = keep_first(
        intraday_headers(intraday_bid_files), join_keys, "file_id DESC, line_no"
    )
    headers = headers.withColumnsRenamed(
        {name: f"header_{name}" for name in ("file_id", "line_no", "offer_number")}
    )
    delivery_day = try_make_date(
        F.col("offer_year"), F.col("offer_month"), F.col("offer_day")
    )
    for_date = market_hour_start(delivery_day, F.col("offer_hour"))
    return (
        intraday_details(intraday_bid_files)
        .withColumn("for_date", for_date)
        .join(headers, join_keys, "full")
    )


def read_bid_lines(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse one record per line, flagging lines with no offer code. `line_no` is the 1-based line number in the file."""
    lines = flag_invalid(
        read_fixed_width(files, fields, layouts.ENCODING),
        {"no offer code": F.isnull("offer_code")},
    )
    lineage_exprs = (
        "for_day AS download_day",
        "file_name",
        "CAST(row_no + 1 AS INT) AS line_no",
    )
    return lines.selectExpr(
        *PROVENANCE_COLUMNS,
        *lineage_exprs,
        *(field.name for field in fields if field.name),
    )


def _read_bids(
    files: DataFrame, dataset: str, fields: Sequence[Field], *extra_columns: Column
) -> DataFrame:
    lines = filter_valid(
        read_bid_lines(get_latest_downloads(files, dataset), fields)
    ).withColumnRenamed("download_day", "for_day")
    return lines.select(
        "file_id",
        "line_no",
        "for_day",
        *extra_columns,
        *(field.name for field in fields if field.name),
    )


def _session_from_file_name() -> Column:
    """Extract the two-digit session number that follows the date in the file name, defaulting to 0."""
    return F.coalesce(
        to_int(F.regexp_extract("file_name", r"_\d{8}(\d\d)\b", 1)), F.lit(0)
    ).alias("session")
