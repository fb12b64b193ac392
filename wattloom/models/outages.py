"""Models for outage messages, which are republished with a new version on every change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.dedupe import NEWEST_BATCH, has_non_null_key, keep_first
from wattloom.sources.inputs import KEYS

OUTAGE_KEY = ("mrid", "outage_kind")

_DETAIL_COLUMNS = (
    "startdatetime",
    "enddatetime",
    "productionunitname",
    "uniteic",
    "technicalpmax",
    "availablepowerduringoutage",
    "outagereason",
    "outagestatus",
    "lastupdated",
)


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the highest version of each outage, regardless of arrival order, with its `version_count`."""
    by_outage = messages.filter(has_non_null_key(KEYS["outage_messages"])).groupBy(
        *OUTAGE_KEY
    )
    latest_df = _keep_latest_version(messages).join(
        by_outage.agg(F.count_distinct("version").alias("version_count")),
        list(OUTAGE_KEY),
    )
    return latest_df.select(
        "outage_kind", "mrid", "version", "version_count", *_DETAIL_COLUMNS
    )


def get_active_outages(messages: DataFrame) -> DataFrame:
    """Return outages whose latest version is active (neither cancelled nor withdrawn)."""
    return (
        _keep_latest_version(messages)
        .filter("outagestatus = 'Active'")
        .select(*OUTAGE_KEY, *_DETAIL_COLUMNS)
    )


def _keep_latest_version(messages: DataFrame) -> DataFrame:
    return keep_first(
        messages.filter(has_non_null_key(KEYS["outage_messages"])),
        OUTAGE_KEY,
        f"version DESC, {NEWEST_BATCH}",
    )
