"""Track outages from a stream of versions that may arrive out of order.

Outages have no natural time partition, so each micro-batch would rewrite every partition of a keyed table.
Instead, Spark's state store holds running aggregates, and each micro-batch appends the summaries it updates
to a changelog. The cost of a micro-batch therefore does not grow with the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.dedupe import (
    NEWEST_BATCH_PRIORITY,
    has_non_null_key,
    keep_first,
)
from wattloom.sinks.specs import ByValue, TableSpec
from wattloom.sinks.tables import Table
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.inputs import KEYS
from wattloom.streaming.pieces import follow, state_settings

SUMMARY_LOG = TableSpec(
    "outage_summaries",
    key=("mrid", "outage_kind", "block"),
    partitioning=ByValue("piece"),
    arrives_grouped=True,
)
# Above this many micro-batch partitions, the changelog is compacted into one partition that sorts as the oldest.
PIECES_BEFORE_FOLDING = 32


def track_outages(
    outage_messages: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Track each outage's latest status and the change in its end time.

    The number of `state_partitions` is fixed on the first run and defaults to one per core.
    """
    changelog = warehouse.table(SUMMARY_LOG)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        changelog.replace_partitions(
            updates_df.withColumn("piece", F.lit(batch_id).cast("bigint"))
        )
        if len(changelog.partitions()) > PIECES_BEFORE_FOLDING:
            changelog.overwrite(
                _read_latest_summaries(changelog).withColumn(
                    "piece", F.lit(-1).cast("bigint")
                )
            )

    follow(
        _summarize_messages(outage_messages),
        write_batch,
        changelog,
        warehouse,
        interval,
        state_settings(warehouse, state_partitions),
    )
    return outage_states(warehouse)


def outage_states(warehouse: Warehouse) -> DataFrame:
    """Return each tracked outage's latest version and the change in its end time since the first version."""
    grouped_by_outage = _read_latest_summaries(warehouse.table(SUMMARY_LOG)).groupBy(
        "outage_kind", "mrid"
    )
    outages_df = grouped_by_outage.agg(
        F.max_by("latest", "block").alias("latest"),
        F.min_by("first_end", "block").alias("first_end"),
        F.sum(F.bit_count("versions")).alias("version_count"),
    )
    return outages_df.selectExpr(
        "outage_kind",
        "mrid",
        "latest.version",
        "version_count",
        "latest.outagestatus",
        "latest.enddatetime",
        "(unix_micros(latest.enddatetime) - unix_micros(first_end)) DIV 1000000 AS end_shift_seconds",
    )


def _summarize_messages(messages_df: DataFrame) -> DataFrame:
    """Aggregate to one fixed-size row per outage and block of 64 versions, with a bitmask of the versions seen."""
    keyed_df = messages_df.filter(has_non_null_key(KEYS["outage_messages"])).withColumn(
        "block", F.shiftright("version", 6)
    )
    return keyed_df.groupBy(*SUMMARY_LOG.key).agg(
        F.expr("bit_or(shiftleft(1L, INT(version & 63)))").alias("versions"),
        F.expr(
            f"max_by(struct(version, outagestatus, enddatetime), struct(version, {NEWEST_BATCH_PRIORITY}))"
        ).alias("latest"),
        F.expr(f"max_by(enddatetime, struct(~version, {NEWEST_BATCH_PRIORITY}))").alias(
            "first_end"
        ),
    )


def _read_latest_summaries(changelog: Table) -> DataFrame:
    return keep_first(changelog.read(), SUMMARY_LOG.key, "piece DESC")
