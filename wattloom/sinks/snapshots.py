"""Table snapshots, which make writes across multiple Parquet directories atomic.

Spark's built-in overwrite deletes old files before the new ones are in place, so an interruption can lose rows.
Instead, every load writes a new directory and then commits a small manifest that maps each partition to its
directory. Readers see all of a load or none of it, and nothing has to be deleted:

    <table>/data/<load>/_partition=2024-10-27/*.parquet
    <table>/snapshots/0000000007.json
"""

import json
from bisect import bisect
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from wattloom.folders import Folder

PARTITION_COL = "_partition"


@dataclass(frozen=True)
class Snapshot:
    """A committed version of a table; version 0 represents a table that has never been written.

    Attributes:
        number: The version number, incremented by one with every load.
        schema: The schema of all stored columns.
        hidden: The columns that are only read on request.
        partitioning: The partition spec used to write the table.
        loads: Maps each partition to the ID of the load that last wrote it.
    """

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    hidden: list[str] = field(default_factory=list)
    partitioning: dict[str, str] = field(default_factory=dict)
    loads: dict[str, str] = field(default_factory=dict)

    @classmethod
    def latest(cls, table_dir: Folder) -> "Snapshot":
        """Return the table's latest snapshot. Versions are contiguous, so binary search avoids a directory listing."""
        upper_bound = 1
        while table_dir.has(_get_snapshot_path(upper_bound)):
            upper_bound *= 2
        version = (
            bisect(
                range(upper_bound),
                False,
                upper_bound // 2 + 1,
                key=lambda v: not table_dir.has(_get_snapshot_path(v)),
            )
            - 1
        )
        if not version:
            return cls()
        manifest = json.loads(table_dir.read_text(_get_snapshot_path(version)))
        return cls(**{**manifest, "schema": StructType.fromJson(manifest["schema"])})

    def publish(self, table_dir: Folder) -> None:
        """Commit this snapshot; fail if a concurrent load has already committed the same version."""
        manifest = {**vars(self), "schema": self.schema.jsonValue()}
        table_dir.publish_text(_get_snapshot_path(self.number), json.dumps(manifest))

    def schema_with(self, new_schema: StructType) -> StructType:
        """Merge new columns into the stored schema, rejecting type changes. New columns read as null in older files."""
        stored_types = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        mismatched_cols = [
            column.name
            for column in new_schema
            if stored_types.get(column.name)
            not in (None, column.dataType.simpleString())
        ]
        if mismatched_cols:
            raise ValueError(
                f"the columns {', '.join(mismatched_cols)} are stored with another type"
            )
        return StructType(
            [
                *self.schema,
                *(column for column in new_schema if column.name not in stored_types),
            ]
        )


def get_partition_path(load_id: str, partition: str) -> str:
    """Return the directory to which a load wrote a partition, relative to the table root."""
    return f"data/{load_id}/{PARTITION_COL}={partition}"


def get_partition_paths(
    load_ids: Mapping[str, str], partitions: Iterable[str] | None = None
) -> list[str]:
    """Return the directories of the partitions in `load_ids`, optionally filtered to `partitions`."""
    names = load_ids.keys() if partitions is None else load_ids.keys() & partitions
    return [get_partition_path(load_ids[name], name) for name in sorted(names)]


def _get_snapshot_path(version: int) -> str:
    return f"snapshots/{version:010d}.json"
