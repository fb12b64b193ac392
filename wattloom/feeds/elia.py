"""Open data from Elia, the Belgian grid operator: nine time series, outage messages and generating units."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.days import ALL_DAYS, DayRange
from wattloom.operators.reshape import melt, union_with_source
from wattloom.session import run_concurrently
from wattloom.sinks.specs import ByPeriod, TableSpec, columns
from wattloom.sinks.tables import Load
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.files import select_files
from wattloom.sources.inputs import FORECASTS
from wattloom.sources.json_files import read_json_records

# The first day on which generation by fuel comes from the new feed rather than the old one.
FUEL_FEED_CUT_OVER = date(2024, 5, 22)


@dataclass(frozen=True)
class SeriesFeed:
    """A time series feed, keyed by `datetime` and its `series` fields."""

    name: str
    measures: Sequence[str]
    series: Sequence[str] = ()
    remarks: Sequence[str] = ()
    cut_over: date | None = None
    grain: str = "year"

    @property
    def table(self) -> TableSpec:
        """The feed's table spec, with one column per field."""
        schema = {
            "datetime": "timestamp",
            **dict.fromkeys(("resolutioncode", *self.series), "string"),
            **dict.fromkeys(self.measures, "double"),
            **dict.fromkeys(self.remarks, "string"),
        }
        return TableSpec(
            f"elia_{self.name}",
            schema,
            ("datetime", *self.series),
            ByPeriod("datetime", self.grain),
        )

    def files(self, json_files: DataFrame) -> DataFrame:
        """Select the feed's files. The old and new datasets overlap, so switch between them on the cutover date."""
        dataset = f"elia_{self.name}"
        if self.cut_over is None:
            return select_files(json_files, dataset)
        before_cutover = F.col("for_day") < self.cut_over
        return json_files.filter(
            before_cutover & (F.col("dataset") == f"{dataset}_old")
            | ~before_cutover & (F.col("dataset") == dataset)
        )


# The fuel feeds use the same partitioning as the materialized models that are refreshed from them.
_by_fuel = partial(
    SeriesFeed, series=["fuelcode"], cut_over=FUEL_FEED_CUT_OVER, grain="day"
)

_RENEWABLE_MEASURES = ("measured", *FORECASTS, "monitoredcapacity", "loadfactor")
_LOAD_MEASURES = (
    "totalload",
    "mostrecentforecast",
    "mostrecentconfidence10",
    "mostrecentconfidence90",
    "dayaheadforecast",
    "dayaheadconfidence10",
    "dayaheadconfidence90",
    "weekaheadforecast",
)

REALTIME_FEEDS = (
    SeriesFeed("total_load", _LOAD_MEASURES),
    SeriesFeed("grid_load", ["eliagridload"]),
    _by_fuel("rt_gen_byfuel", ["generatedpower", "totalgeneratedpower"]),
    SeriesFeed(
        "wind_generation_hist",
        _RENEWABLE_MEASURES,
        ["offshoreonshore", "region", "gridconnectiontype"],
        remarks=["decrementalbidid"],
    ),
    SeriesFeed("solar_generation_hist", _RENEWABLE_MEASURES, ["region"]),
    SeriesFeed("itc_phys_flow", ["physicalflowatborder"], ["controlarea"]),
    SeriesFeed("itc_total_comex", ["import_value", "export_value"], ["country"]),
)
DAY_AHEAD_FEEDS = (
    _by_fuel("da_gen_byfuel", ["dayaheadgenerationschedule"]),
    SeriesFeed("itc_da_comex", ["commercialschedule"], ["country", "direction"]),
)

OUTAGES = {
    outage_type: TableSpec(
        f"elia_{outage_type}_outages",
        columns(
            """mrid string, version bigint, startdatetime timestamp, enddatetime timestamp,
            startoutagetstime timestamp, endoutagetstime timestamp, productionunitname string, uniteic string,
            technicalpmax double, availablepowerduringoutage double, outagereason string, outagestatus string,
            lastupdated timestamp"""
        ),
        ("mrid", "version"),
    )
    for outage_type in ("forced", "planned")
}
GENERATION_UNITS = TableSpec(
    "elia_generation_units",
    columns(
        """for_day date, technicalunitname string, unittype string, technicalpmax double,
        fueltypepublication string"""
    ),
    ("for_day", "technicalunitname"),
    ByPeriod("for_day", "year"),
)


def load_realtime_history(
    json_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> dict[str, Load]:
    """Upsert Belgian load, generation, wind, solar, border flows and total exchanges."""
    return _load_series(days.select(json_files), warehouse, REALTIME_FEEDS)


def load_day_ahead_history(
    json_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> dict[str, Load]:
    """Upsert the Belgian day-ahead generation and exchange schedules."""
    return _load_series(days.select(json_files), warehouse, DAY_AHEAD_FEEDS)


def load_outages(
    json_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> dict[str, Load]:
    """Upsert every version of the Belgian outage messages into separate forced and planned outage tables."""

    def load_outage_type(outage_type: str) -> tuple[str, Load]:
        files = select_files(json_files, f"elia_{outage_type}_outages", days)
        return outage_type, warehouse.table(OUTAGES[outage_type]).upsert(
            read_json_records(files, OUTAGES[outage_type].columns, "results")
        )

    return dict(run_concurrently(warehouse.spark, load_outage_type, OUTAGES))


def load_generation_units(
    json_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Upsert the daily lists of Belgian generating units, using each record's `date` as `for_day`."""
    source_schema = {
        "date" if name == "for_day" else name: data_type
        for name, data_type in GENERATION_UNITS.columns.items()
    }
    units = read_json_records(
        select_files(json_files, "elia_generation_units", days),
        source_schema,
        "results",
    )
    return warehouse.table(GENERATION_UNITS).upsert(
        units.withColumnRenamed("date", "for_day")
    )


def read_stored_measures(
    warehouse: Warehouse, feeds: Sequence[SeriesFeed]
) -> DataFrame:
    """Unpivot and union the feed tables: one row per record and measure, with series fields concatenated by '|'."""

    def unpivot_feed(feed: SeriesFeed) -> DataFrame:
        wide_df = (
            warehouse.table(feed.table)
            .read()
            .withColumn("series", F.concat_ws("|", *feed.series))
        )
        long_df = melt(
            wide_df,
            ["datetime", "series", "resolutioncode"],
            feed.measures,
            "measure",
            "value",
        )
        return long_df.select(
            "datetime", "series", "measure", "resolutioncode", "value"
        )

    return union_with_source(
        {feed.name: unpivot_feed(feed) for feed in feeds}, "table_name"
    )


def _load_series(
    json_files: DataFrame, warehouse: Warehouse, feeds: Sequence[SeriesFeed]
) -> dict[str, Load]:
    def load_feed(feed: SeriesFeed) -> tuple[str, Load]:
        records = read_json_records(feed.files(json_files), feed.table.columns)
        return feed.name, warehouse.table(feed.table).upsert(records)

    return dict(run_concurrently(warehouse.spark, load_feed, feeds))
