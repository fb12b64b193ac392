"""Parquet tables with upsert, insert-if-absent, partition replacement and full refresh.

Each load computes its batch once and performs a single write, containing the affected partitions merged with
their existing rows and a folder of rejected records. A load becomes visible when its snapshot is published.
Concurrent writers to the same table are not supported.
"""

import logging
import uuid
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wattloom.days import ALL_DAYS, DayRange
from wattloom.folders import Folder
from wattloom.functions.text import quoted
from wattloom.operators.records import (
    PROBLEM_COL,
    PROVENANCE_COLUMNS,
    flag_null_keys,
    deduplicate_records,
)
from wattloom.operators.reshape import union_by_name, union_with_source
from wattloom.sinks.snapshots import (
    PARTITION_COL,
    Snapshot,
    get_partition_path,
    get_partition_paths,
)
from wattloom.sinks.specs import TableSpec

log = logging.getLogger(__name__)

# Column names derived from data must not collide with these internal columns.
RESERVED_COLUMNS = (*PROVENANCE_COLUMNS, PARTITION_COL, "_apart", "_place")
_REJECTED = "rejected"
_DEFAULT_PARTITION = "all"

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Load:
    """The result of one load: the partitions its batch was written to and its rejected records."""

    table: "Table"
    name: str
    partitions: list[str]

    def rejects(self) -> DataFrame:
        """Return the records rejected by this load, with the reason in `problem`."""
        return self.table.rejects(self.name)


def count_rejected_records(loads: Iterable[Load]) -> DataFrame:
    """Count the records rejected by the given loads, by table and rejection reason."""
    rejected_df = union_with_source(
        {load.table.spec.name: load.rejects().select(PROBLEM_COL) for load in loads},
        "table_name",
    )
    return rejected_df.groupBy("table_name", PROBLEM_COL).agg(
        F.count("*").alias("records")
    )


class Table:
    """A Parquet table. A batch is a DataFrame with the table's columns; its invalid records are stored as rejects."""

    def __init__(self, spark: SparkSession, folder: Folder, spec: TableSpec):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._partitioning = asdict(spec.partitioning) if spec.partitioning else {}

    def exists(self) -> bool:
        """Return whether any snapshot has been published."""
        return Snapshot.latest(self.folder).number > 0

    def partitions(self, days: DayRange = ALL_DAYS) -> list[str]:
        """List the partition names, optionally limited to those overlapping a date range."""
        names = sorted(self._as_declared().loads)
        return (
            names
            if days == ALL_DAYS
            else [name for name in names if self.spec.periods.overlaps(name, days)]
        )

    def read(
        self, partitions: Iterable[str] | None = None, provenance: bool = False
    ) -> DataFrame:
        """Read all or selected partitions of the current snapshot. Later loads do not affect the result."""
        snapshot = self._published()
        df = self._scan(
            get_partition_paths(snapshot.loads, partitions), snapshot.schema
        )
        return df if provenance else df.drop(*snapshot.hidden)

    def read_days(self, days: DayRange, provenance: bool = False) -> DataFrame:
        """Read the rows in a date range, pruning partitions outside it."""
        if days == ALL_DAYS:
            return self.read(provenance=provenance)
        df = self.read(self.partitions(days), provenance=True)
        filtered_df = df.filter(days.covers(self.spec.periods.day(df)))
        return (
            filtered_df if provenance else filtered_df.drop(*self._published().hidden)
        )

    def rejects(self, load_id: str = "*") -> DataFrame:
        """Return rejected records with the reason in `problem`, deduplicated across reruns."""
        schema = StructType(
            [*self._published().schema, StructField(PROBLEM_COL, StringType())]
        )
        return self._scan(
            self.folder.find(get_partition_path(load_id, _REJECTED)), schema
        ).distinct()

    def obsolete_folders(self) -> list[str]:
        """List unreferenced folders, which a retention policy may delete while no job is running."""
        active_paths = {
            *get_partition_paths(Snapshot.latest(self.folder).loads),
            *self.folder.find(get_partition_path("*", _REJECTED)),
        }
        return [
            f"{self.folder.uri}/{path}"
            for path in self.folder.find(get_partition_path("*", "*"))
            if path not in active_paths
        ]

    def newer_than_stored(
        self, batch_df: DataFrame, days: DayRange = ALL_DAYS
    ) -> DataFrame:
        """Filter a batch for `days` to rows whose key is new or was loaded from an older file.

        Jobs that write files must apply this first; `upsert` alone would only keep their index correct.
        """
        if not self.exists():
            return batch_df
        existing_df = self.read(self.partitions(days), provenance=True).selectExpr(
            *self.spec.key, "file_id AS _stored"
        )
        joined_df = batch_df.join(existing_df, list(self.spec.key), "left")
        return joined_df.filter("_stored IS NULL OR _stored < file_id").drop("_stored")

    def upsert(self, batch_df: DataFrame) -> Load:
        """Upsert a batch, keeping the existing or new row with the highest precedence for each key.

        Precedence is stored with the rows, so loads are idempotent and order-independent.
        """
        return self.upsert_winners(
            deduplicate_records(batch_df, self.spec.key, self.spec.precedence)
        )

    def upsert_batches(self, batches_df: DataFrame) -> Load:
        """Upsert batch table rows, which are cheap to reread, unlike rows parsed from files.

        Nothing is cached: new and existing rows share one shuffle, whose sort both deduplicates and orders the output.
        """
        base_snapshot = self._as_declared()
        records_df, _ = self._conform(flag_null_keys(batches_df, self.spec.key))
        if base_snapshot.loads:
            schema = base_snapshot.schema_with(records_df.drop(PROBLEM_COL).schema)
            records_df = union_by_name(
                [
                    self._scan(
                        get_partition_paths(
                            base_snapshot.loads, self._partitions_of(records_df)
                        ),
                        schema,
                    ),
                    records_df,
                ]
            )
        return self._commit(base_snapshot, self.pick(records_df))

    def upsert_winners(self, deduplicated_df: DataFrame) -> Load:
        """Upsert a batch that is already deduplicated to one valid row per key."""
        return self._commit(
            self._as_declared(),
            deduplicated_df,
            lambda existing_df, new_df: self.pick(existing_df.union(new_df)),
        )

    def merge_versions(self, versions_df: DataFrame, merge_fn: MergeFn) -> Load:
        """Merge a batch with a few rows per key, applying `merge_fn(existing_df, new_df)` to all affected partitions."""
        return self._commit(
            self._as_declared(), versions_df, merge_fn, always_combine=True
        )

    def pick(
        self, df: DataFrame, order_by: str | None = None, **aggregates: str
    ) -> DataFrame:
        """Deduplicate to the first row per key, using one range shuffle that also determines the file layout.

        Expects few rows per key. `aggregates` maps column names to SQL aggregates over all rows of a key.
        All invalid records are kept.
        """
        partition_cols = [PARTITION_COL, *self.spec.key]
        window = f"PARTITION BY {', '.join(map(quoted, partition_cols))} ORDER BY {order_by or self.spec.precedence}"
        unbounded_window = (
            f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        window_cols = {
            name: F.expr(f"{aggregate} OVER ({unbounded_window})")
            for name, aggregate in aggregates.items()
        }
        window_cols["_place"] = F.expr(f"row_number() OVER ({window})")
        repartitioned_df = self._with_partition(df).repartitionByRange(*partition_cols)
        keep_condition = (
            f"_place = 1 OR {PROBLEM_COL} IS NOT NULL"
            if PROBLEM_COL in df.columns
            else "_place = 1"
        )
        return (
            repartitioned_df.withColumns(window_cols)
            .filter(keep_condition)
            .drop("_place")
        )

    def insert_absent(self, batch_df: DataFrame) -> Load:
        """Insert rows with new keys, leaving existing rows unchanged."""
        key_cols = list(self.spec.key)
        return self.merge(
            batch_df,
            lambda existing_df, new_df: existing_df.unionByName(
                new_df.join(existing_df, key_cols, "left_anti")
            ),
        )

    def merge(self, batch_df: DataFrame, merge_fn: MergeFn) -> Load:
        """Deduplicate the batch by key and write it, applying `merge_fn(existing_df, new_df)` to existing partitions."""
        return self._commit(
            self._as_declared(),
            deduplicate_records(batch_df, self.spec.key, self.spec.precedence),
            merge_fn,
        )

    def replace_partitions(
        self, batch_df: DataFrame, emptied: Iterable[str] = ()
    ) -> Load:
        """Overwrite the partitions in the batch, plus those in `emptied` even if the batch has no rows for them."""
        return self._commit(self._as_declared(), batch_df, also_touched=emptied)

    def rewrite_days(
        self,
        days: DayRange,
        batch_df: DataFrame,
        kept: Callable[[DataFrame], DataFrame],
        within: list[str] | None = None,
    ) -> Load:
        """Replace the rows in `days` with the batch plus the existing rows that `kept` returns.

        Other dates are unchanged. If `within` is given, only those partitions and the batch's own are rewritten.
        """

        def merge_date_range(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            in_range = days.covers(self.spec.periods.day(existing_df))
            return union_by_name(
                [
                    existing_df.filter(~in_range),
                    kept(existing_df.filter(in_range)),
                    new_df,
                ]
            )

        return self._commit(
            self._as_declared(),
            batch_df,
            merge_date_range,
            self.partitions(days) if within is None else within,
        )

    def overwrite(self, batch_df: DataFrame) -> Load:
        """Overwrite the entire table, including its schema."""
        return self._commit(Snapshot(Snapshot.latest(self.folder).number), batch_df)

    def _commit(
        self,
        base_snapshot: Snapshot,
        batch_df: DataFrame,
        merge_fn: MergeFn | None = None,
        also_touched: Iterable[str] = (),
        always_combine: bool = False,
    ) -> Load:
        """Write the batch, replacing or merging with the affected partitions, and publish a new snapshot."""
        batch_df, hidden_cols = self._conform(batch_df)
        schema = base_snapshot.schema_with(
            batch_df.drop(PROBLEM_COL, PARTITION_COL).schema
        )
        extra_partitions = set(also_touched)
        batch_partitions = None
        with ExitStack() as cleanup:
            if merge_fn and (base_snapshot.loads or always_combine):
                cleanup.callback(batch_df.persist().unpersist)
                batch_partitions = self._partitions_of(batch_df)
                if always_combine or not base_snapshot.loads.keys().isdisjoint(
                    extra_partitions | batch_partitions
                ):
                    existing_df = self._scan(
                        get_partition_paths(
                            base_snapshot.loads, extra_partitions | batch_partitions
                        ),
                        schema,
                    )
                    batch_df = self._combined(
                        existing_df,
                        batch_df,
                        merge_fn,
                        has_problems=_REJECTED in batch_partitions,
                    )
            load_id, written_partitions = self._write(batch_df)

        batch_partitions = (
            set(written_partitions)
            if batch_partitions is None
            else batch_partitions - {_REJECTED}
        )
        loads = (
            _exclude_partitions(
                base_snapshot.loads, extra_partitions | batch_partitions
            )
            | written_partitions
        )
        hidden_cols = sorted({*base_snapshot.hidden, *hidden_cols})
        Snapshot(
            base_snapshot.number + 1, schema, hidden_cols, self._partitioning, loads
        ).publish(self.folder)
        return Load(self, load_id, sorted(batch_partitions))

    def _combined(
        self,
        existing_df: DataFrame,
        batch_df: DataFrame,
        merge_fn: MergeFn,
        has_problems: bool,
    ) -> DataFrame:
        new_df = union_by_name(
            [
                existing_df.limit(0),
                batch_df.filter(F.isnull(PROBLEM_COL)) if has_problems else batch_df,
            ]
        )
        merged_df = self._arranged(
            merge_fn(existing_df, new_df.select(*map(quoted, existing_df.columns)))
        )
        return (
            union_by_name(
                [
                    merged_df,
                    self._with_partition(batch_df.filter(F.isnotnull(PROBLEM_COL))),
                ]
            )
            if has_problems
            else merged_df
        )

    def _conform(self, batch_df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Validate the batch's schema and return it in declared column order, along with its extra column names."""
        expected_types = self.spec.columns
        actual_types = dict(batch_df.dtypes)
        if expected_types is None:
            return batch_df, [
                name for name in actual_types if name in PROVENANCE_COLUMNS
            ]
        mismatched_cols = [
            f"{name} {dtype}"
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
        ]
        if mismatched_cols:
            raise ValueError(
                f"a batch for {self.spec.name} lacks the columns {', '.join(mismatched_cols)}"
            )
        extra_cols = [name for name in actual_types if name not in expected_types]
        return batch_df.selectExpr(*expected_types, *extra_cols), [
            name for name in extra_cols if name != PARTITION_COL
        ]

    def _with_partition(self, df: DataFrame) -> DataFrame:
        partitioning = self.spec.partitioning
        partition_value = (
            partitioning.name(df).cast("string")
            if partitioning
            else F.lit(_DEFAULT_PARTITION)
        )
        return df.withColumn(
            PARTITION_COL,
            (
                F.nvl2(PROBLEM_COL, F.lit(_REJECTED), partition_value)
                if PROBLEM_COL in df.columns
                else partition_value
            ),
        )

    def _partitions_of(self, df: DataFrame) -> set[str]:
        return {
            name
            for (name,) in self._with_partition(df)
            .select(PARTITION_COL)
            .distinct()
            .collect()
        }

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Add the partition column and distribute rows for writing. Input with that column is already distributed."""
        if PARTITION_COL in df.columns:
            return df
        df = self._with_partition(df)
        if self.spec.small_partitions:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, PARTITION_COL
            )
        # Rebalancing produces well-sized files for each partition and splits large partitions across tasks.
        return (
            df.hint("rebalance", PARTITION_COL)
            if self.spec.partitioning and not self.spec.arrives_grouped
            else df
        )

    def _write(self, df: DataFrame) -> tuple[str, dict[str, str]]:
        """Write to a new load folder and return its load ID and a mapping of written partitions to that ID."""
        load_id = uuid.uuid4().hex
        sort_cols = map(quoted, self.spec.sorted_by or self.spec.key)
        sorted_df = self._arranged(df).sortWithinPartitions(PARTITION_COL, *sort_cols)
        sorted_df.write.partitionBy(PARTITION_COL).parquet(
            f"{self.folder.uri}/data/{load_id}"
        )
        written_partitions = {
            path.partition("=")[2]: load_id
            for path in self.folder.find(get_partition_path(load_id, "*"))
        }
        if written_partitions.pop(_REJECTED, None):
            log.info("%s: load %s set some of its input aside", self.spec.name, load_id)
        return load_id, written_partitions

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            null_cols = (
                F.lit(None)
                .cast(field.dataType)
                .alias(field.name, metadata=field.metadata)
                for field in schema
            )
            return self.spark.range(1).select(*null_cols).filter("false")
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder.uri}/{path}" for path in paths)
        )

    def _published(self) -> Snapshot:
        snapshot = Snapshot.latest(self.folder)
        if not snapshot.number:
            raise FileNotFoundError(f"no table has been written to {self.folder.uri}")
        return snapshot

    def _as_declared(self) -> Snapshot:
        snapshot = Snapshot.latest(self.folder)
        if snapshot.number and snapshot.partitioning != self._partitioning:
            raise ValueError(
                f"{self.spec.name} is partitioned by {snapshot.partitioning}, not {self._partitioning}"
            )
        return snapshot


def _exclude_partitions(loads: dict[str, str], partitions: set[str]) -> dict[str, str]:
    return {
        partition: load_id
        for partition, load_id in loads.items()
        if partition not in partitions
    }
