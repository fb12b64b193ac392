"""Backfill jobs that find days that were never downloaded and reload existing partitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.days import ALL_DAYS, DayRange
from wattloom.functions.times import (
    PARIS,
    local_hour_start,
    ticks_since_year_one,
    utc_day,
)
from wattloom.models import zones
from wattloom.operators.dedupe import (
    OLDEST_BATCH,
    get_latest_records,
    has_non_null_key,
    keep_first,
)
from wattloom.operators.lookups import filter_by_zones
from wattloom.operators.reshape import union_with_source
from wattloom.sinks.specs import ByPeriodAndCode, TableSpec, columns
from wattloom.sinks.tables import Load
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.inputs import KEYS

# Maximum date range that the providers accept in one request.
DAYS_PER_REQUEST = 5

_FEED_KEY = ("source", "dataset", "region")

DEMAND_HISTORY = TableSpec(
    "demand_history",
    columns(
        "for_day date, out_bidding_zone_mrid string, for_date timestamp, load_mw double, batch_id bigint"
    ),
    KEYS["zone_demand"],
    ByPeriodAndCode("for_day", code="out_bidding_zone_mrid"),
)


def plan_backfill_requests(
    file_tables: Mapping[str, DataFrame], days_per_request: int = DAYS_PER_REQUEST
) -> DataFrame:
    """Return the request ranges needed to fill the gaps between each feed's first and last day."""
    has_content = "coalesce(octet_length(content) > 0, false) AS has_content"
    listings = {
        name: df.selectExpr("dataset", "region", "for_day", has_content)
        for name, df in file_tables.items()
    }
    gaps = _find_gaps(union_with_source(listings, "source"))

    offsets = F.sequence(
        F.lit(0), F.date_diff("hole_end", "hole_start"), F.lit(days_per_request)
    )
    first_day = F.date_add("hole_start", F.col("offset"))
    last_day = F.least(F.date_add(first_day, days_per_request - 1), "hole_end")
    return gaps.withColumn("offset", F.explode(offsets)).select(
        *_FEED_KEY,
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        local_hour_start(first_day, PARIS).alias("from_utc"),
        local_hour_start(F.date_add(last_day, 1), PARIS).alias("to_utc"),
        ticks_since_year_one(first_day).alias("start_ticks"),
    )


def store_first_publications(zone_demand: DataFrame, warehouse: Warehouse) -> Load:
    """Write the demand history as it was first published, before any revision."""
    earliest_df = keep_first(
        zone_demand.filter(has_non_null_key(DEMAND_HISTORY.key)),
        DEMAND_HISTORY.key,
        OLDEST_BATCH,
    )
    return warehouse.table(DEMAND_HISTORY).overwrite(_to_demand_history(earliest_df))


def backfill_demand(
    zone_demand: DataFrame,
    areas: DataFrame,
    warehouse: Warehouse,
    days: DayRange,
    zone_names: Sequence[str],
) -> Load:
    """Overwrite the given days and zones of the demand history with the latest records; other files are untouched."""
    zone_col = "out_bidding_zone_mrid"
    filtered_df = filter_by_zones(
        days.select_instants(zone_demand, "for_date"), zone_col, areas, zone_names
    )
    latest_df = _to_demand_history(
        get_latest_records(filtered_df, DEMAND_HISTORY.key, ["load_mw", "batch_id"])
    )
    codes = areas.filter(F.col("name").isin(*zone_names)).select("code").collect()
    table = warehouse.table(DEMAND_HISTORY)
    partitions = [
        name
        for name in table.partitions(days)
        if ByPeriodAndCode.holds(name, (row.code for row in codes))
    ]
    return table.rewrite_days(
        days,
        latest_df,
        kept=lambda existing_df: existing_df.limit(0),
        within=partitions,
    )


def rebuild_net_generation(
    fuel_generation: DataFrame,
    areas: DataFrame,
    code_lists: DataFrame,
    warehouse: Warehouse,
    days: DayRange = ALL_DAYS,
) -> Load:
    """Overwrite the net generation table, either in full or for the given days using only their batches."""
    net_df = zones.net_generation(
        days.select_instants(fuel_generation, "for_date"), areas, code_lists
    )
    table = warehouse.table(zones.NET_GENERATION)
    return (
        table.overwrite(net_df)
        if days == ALL_DAYS
        else table.rewrite_days(days, net_df, lambda df: df.filter("false"))
    )


def _find_gaps(files: DataFrame) -> DataFrame:
    """Find each feed's consecutive days without a non-empty file, from `hole_start` to `hole_end`.

    Files are first aggregated to one row per feed and day, so the number of days bounds each task's sort.
    """
    daily_df = files.groupBy(*_FEED_KEY, "for_day").agg(
        F.bool_or("has_content").alias("present")
    )
    day = F.col("for_day")
    is_present = F.col("present")
    window = Window.partitionBy(*_FEED_KEY).orderBy(day)
    last_present_day = F.max(F.when(is_present, day)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.coalesce(F.date_add(last_present_day, 1), F.min(day).over(window))
    # A gap ends the day before data resumes, or on the feed's last day.
    end = F.when(is_present, F.date_sub(day, 1)).when(
        F.lead(day).over(window).isNull(), day
    )
    return daily_df.select(
        *_FEED_KEY, start.alias("hole_start"), end.alias("hole_end")
    ).filter("hole_start <= hole_end")


def _to_demand_history(demand_df: DataFrame) -> DataFrame:
    return demand_df.withColumn("for_day", utc_day("for_date")).select(
        *DEMAND_HISTORY.columns
    )
