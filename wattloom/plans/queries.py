"""Multi-step jobs exposed as queries over a data directory. Each runs in a scratch warehouse and returns its result.

The default arguments describe a worked example around the October 2024 daylight saving time transition.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.days import DayRange
from wattloom.models.queries import hourly_prices
from wattloom.operators.reshape import union_with_source
from wattloom.plans import backfills, daily, end_to_end, model_build, model_refresh
from wattloom.plans.bound_sql import run_sql
from wattloom.session import staged
from wattloom.sinks.database import Database, embedded_database
from wattloom.sinks.tables import count_rejected_records
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.inputs import KEYS, read_file_tables, read_input, read_inputs

LAST_MERGE = datetime(2024, 10, 28, 6, tzinfo=timezone.utc)
RUN_DAY = date(2024, 10, 31)
BACKFILL_DAYS = DayRange(date(2024, 5, 22), date(2024, 10, 27))
CORE_ZONES = ("BE", "FR", "DE_LU")
# A name that would match every row if parameters were interpolated into the SQL string.
SQL_INJECTION_NAME = "x' OR '1'='1"

MONTHLY_PRICES_SQL = """
SELECT bidding_zone,
       trunc(date_from_unix_date(floor(unix_seconds(for_date) / 86400)), 'month') AS for_month,
       array_contains(:zones, bidding_zone) AS listed,
       count(*) AS hours,
       count_if(price < :threshold) AS hours_below,
       avg(price) AS avg_price
FROM IDENTIFIER(:prices)
WHERE price IS NOT NULL
GROUP BY 1, 2
"""


def models_build(
    spark: SparkSession, data_dir: str, selection: Sequence[str] | None = None
) -> DataFrame:
    """Build the models from the batch tables and report each model's row count and time range."""
    inputs = model_build.read_model_inputs(spark, data_dir, selection)
    return (
        model_build.build_models(inputs, Warehouse.scratch(spark), selection)
        .raise_on_failure()
        .report()
    )


def files_to_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the European and Belgian files, build the models from the loaded tables, and report on each."""
    inputs = read_inputs(
        spark, data_dir, "market_xml_files", "market_json_files", "areas", "code_lists"
    )
    return (
        end_to_end.files_to_models(*inputs, Warehouse.scratch(spark))
        .raise_on_failure()
        .report()
    )


def models_incremental_refresh(
    spark: SparkSession, data_dir: str, last_merge: datetime = LAST_MERGE
) -> DataFrame:
    """Return daily model measures before and after an incremental refresh with the batches from `last_merge` on."""
    warehouse = Warehouse.scratch(spark, "day")
    inputs = model_build.read_model_inputs(spark, data_dir)
    splits = {
        name: _split_batches_by_load_time(inputs[name], last_merge)
        for name in model_refresh.BATCH_INPUTS
    }

    def refresh_and_measure(new_inputs: dict[str, DataFrame]) -> DataFrame:
        model_refresh.refresh_from_batches(new_inputs, warehouse)
        model_refresh.register_persisted_models(warehouse)
        return staged(
            model_refresh.compute_daily_measures(
                {name: spark.table(name) for name in model_build.get_top_level_models()}
            )
        )

    before_df = refresh_and_measure(
        inputs | {name: earlier for name, (earlier, _) in splits.items()}
    )
    after_df = refresh_and_measure({name: later for name, (_, later) in splits.items()})
    return union_with_source({"before": before_df, "after": after_df}, "stage")


def french_load_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six French loads on all files and count each load's rejected records by reason."""
    files = read_inputs(spark, data_dir, "market_json_files", "market_flat_files")
    return count_rejected_records(
        daily.load_french_days(*files, Warehouse.scratch(spark)).values()
    )


def rte_recent_days_job(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    days_back: int = 10,
    days_forward: int = 0,
) -> DataFrame:
    """Run the daily French job and return daily totals for each of its six tables."""
    files = read_inputs(spark, data_dir, "market_json_files", "market_flat_files")
    load_results = daily.load_recent_french_days(
        *files, Warehouse.scratch(spark), run_day, days_back, days_forward
    )
    return daily.compute_daily_totals(load_results)


def demand_partition_backfill(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = BACKFILL_DAYS,
    zone_names: Sequence[str] = CORE_ZONES,
) -> DataFrame:
    """Store demand as first published, then backfill the given days and zones with the latest values."""
    warehouse = Warehouse.scratch(spark)
    zone_demand, areas = read_inputs(spark, data_dir, "zone_demand", "areas")
    backfills.store_first_publications(zone_demand, warehouse)
    return backfills.backfill_demand(
        zone_demand, areas, warehouse, days, zone_names
    ).table.read()


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download requests needed to backfill the gaps in every feed."""
    return backfills.plan_backfill_requests(read_file_tables(spark, data_dir))


def prices_bound_query(
    spark: SparkSession,
    data_dir: str,
    zones: Sequence[str] = (*CORE_ZONES, SQL_INJECTION_NAME),
    threshold: float = 50,
) -> DataFrame:
    """Compute monthly price statistics per zone, binding the table name, zones and threshold as SQL parameters."""
    hourly_prices(spark, data_dir).createOrReplaceTempView("hourly_prices")
    return run_sql(
        spark,
        MONTHLY_PRICES_SQL,
        {"prices": "hourly_prices", "zones": zones, "threshold": threshold},
    )


def _split_batches_by_load_time(
    batches: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    return batches.filter(F.col("loaded_at") < cutoff), batches.filter(
        F.col("loaded_at") >= cutoff
    )
