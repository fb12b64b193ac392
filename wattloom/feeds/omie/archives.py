"""Monthly archives: each contains the daily files of one kind, identified by its `region`."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.feeds.omie import layouts
from wattloom.feeds.omie.bids import read_bid_lines
from wattloom.feeds.omie.results import (
    FIRST_VERSION_SUFFIX,
    Months,
    filter_by_months,
    read_curves,
    read_schedules,
    replace_curves,
)
from wattloom.operators.records import PROBLEM_COL, deduplicate_records, filter_valid
from wattloom.operators.reshape import union_by_name
from wattloom.session import run_concurrently, staged
from wattloom.sinks.file_store import LOCATION_COL, escape_path_component
from wattloom.sinks.specs import ByPeriod, ByValue, TableSpec
from wattloom.sinks.tables import Load
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.archives import list_members
from wattloom.sources.files import filter_by_regions, select_files

FILE_TREE = "omie"
CURVES_ENDPOINT = "curva_pbc_uof"

MEMBERS = TableSpec(
    "omie_archive_members",
    key=("member_name", "endpoint", "folder_month"),
    partitioning=ByPeriod("for_day", "year"),
    precedence="file_id DESC, row_no DESC",
)


def _read_schedule_lines(files: DataFrame) -> DataFrame:
    lines = read_schedules(files).drop("schedule", "dataset")
    return lines.withColumn(
        "line_no", (F.col("row_no") + layouts.SCHEDULES.title_lines + 1).cast("int")
    )


# Readers for bid headers (cab), bid blocks (det), matched schedules (pdbc) and operational schedules (pdbf).
LINE_READERS = {
    "cab": partial(read_bid_lines, fields=layouts.BID_HEADERS),
    "det": partial(read_bid_lines, fields=layouts.BID_DETAILS),
    "pdbc": _read_schedule_lines,
    "pdbf": _read_schedule_lines,
}


def land_archives(
    flat_files: DataFrame, warehouse: Warehouse, months: Months = None
) -> Load:
    """Extract archive members unchanged to `<kind>/<yyyy-MM>/<member>` and upsert the member index.

    A later archive overwrites matching members; those found only in an earlier one are retained. Members are
    deduplicated by name first, so only the latest version of each is extracted.
    """
    archives = filter_by_months(
        select_files(flat_files, "omie_zip"), months
    ).selectExpr(
        "file_id",
        "for_day",
        "region AS endpoint",
        "date_format(for_day, 'yyyy-MM') AS folder_month",
        "content",
    )
    index_table = warehouse.table(MEMBERS)
    members = staged(
        index_table.newer_than_stored(
            deduplicate_records(list_members(archives), MEMBERS.key, MEMBERS.precedence)
        )
    )
    location = F.concat_ws(
        "/",
        escape_path_component("endpoint"),
        "folder_month",
        escape_path_component("member_name"),
    )
    written_files = warehouse.files(FILE_TREE).extract(
        filter_valid(members).withColumn(LOCATION_COL, location), archives
    )
    return index_table.upsert_winners(
        union_by_name([written_files, members.filter(F.isnotnull(PROBLEM_COL))])
    )


def load_month_archives(
    flat_files: DataFrame, warehouse: Warehouse, months: Months = None
) -> Load:
    """Extract archives of every kind, then overwrite the bid curves for those months from the extracted files."""
    members = land_archives(flat_files, warehouse, months).table.read(provenance=True)
    curve_members = members.filter(
        (F.col("endpoint") == CURVES_ENDPOINT)
        & F.col("member_name").endswith(FIRST_VERSION_SUFFIX)
    )
    manifest = filter_by_months(curve_members, months).select(
        "file_id", "for_day", "member_name", LOCATION_COL
    )
    files = warehouse.files(FILE_TREE).read(
        manifest.withColumnRenamed("member_name", "file_name")
    )
    return replace_curves(read_curves(files), manifest, warehouse)


def load_bids_and_schedules(
    flat_files: DataFrame,
    warehouse: Warehouse,
    kinds: Sequence[str] = tuple(LINE_READERS),
    months: Months = None,
) -> dict[str, Load]:
    """Extract bid and unit schedule archives, then overwrite their monthly partitions in one table per kind.

    The result under the 'archives' key reports any unreadable archives.
    """
    landing_result = land_archives(
        filter_by_regions(flat_files, kinds), warehouse, months
    )
    members = filter_by_months(landing_result.table.read(provenance=True), months)

    def load_table(kind: str) -> tuple[str, Load]:
        table = warehouse.table(
            TableSpec(f"omie_archive_{kind}", partitioning=ByValue("folder_month"))
        )
        endpoint_members = members.filter(F.col("endpoint") == kind)
        manifest = endpoint_members.selectExpr(
            "file_id",
            f"'omie_{kind}' AS dataset",
            "for_day",
            "member_name AS file_name",
            LOCATION_COL,
        )
        lines = LINE_READERS[kind](warehouse.files(FILE_TREE).read(manifest))
        lines_with_month = lines.withColumn(
            "download_day", F.date_format("download_day", "yyyy-MM")
        )
        batch = lines_with_month.withColumnsRenamed(
            {"download_day": "folder_month", "file_name": "member_name"}
        )
        landed_months = (
            endpoint_members.select("folder_month").distinct().collect()
            if table.exists()
            else []
        )
        return kind, table.replace_partitions(
            batch, emptied=[month for (month,) in landed_months]
        )

    return {
        "archives": landing_result,
        **dict(run_concurrently(warehouse.spark, load_table, dict.fromkeys(kinds))),
    }
