"""The warehouse: a root folder on shared storage that contains all tables and landed files."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.folders import Folder
from wattloom.functions.text import quoted
from wattloom.session import create_temp_dir
from wattloom.sinks.file_store import FileStore
from wattloom.sinks.specs import TableSpec
from wattloom.sinks.tables import Table


class Warehouse:
    """Access to tables under `<root>/tables`, plain files under `<root>/files`, and streaming checkpoints.

    `grain` is the finest time partition granularity of any table. Daily partitions keep rewrites of a large history
    small; monthly ones avoid small files for low-volume data. It cannot be changed once a table has been written.
    """

    def __init__(self, spark: SparkSession, root: str, grain: str = "day"):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.grain = grain

    @classmethod
    def scratch(cls, spark: SparkSession, grain: str = "month") -> "Warehouse":
        """Create an empty warehouse in the cluster's checkpoint directory for the lifetime of the application.

        Defaults to monthly partitions because most temporary warehouses receive no daily loads.
        """
        return cls(spark, create_temp_dir(spark).uri, grain)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for a spec. The table is created on its first load."""
        if spec.name in ("", ".", "..") or "/" in spec.name:
            raise ValueError(f"{spec.name!r} cannot name a table")
        return Table(
            self.spark,
            self.folder / f"tables/{spec.name}",
            spec.no_finer_than(self.grain),
        )

    def table_names(self, pattern: str = "*") -> list[str]:
        """List the names of existing tables that match a glob pattern."""
        names = (
            path.removeprefix("tables/")
            for path in self.folder.find(f"tables/{pattern}")
        )
        return [name for name in names if self.table(TableSpec(name)).exists()]

    def read(self, name: str) -> DataFrame:
        """Read a stored table by name."""
        return self.table(TableSpec(name)).read()

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(quoted(name))

    def files(self, name: str) -> FileStore:
        """Return the file store with the given name."""
        return FileStore(f"{self.folder.uri}/files/{name}")

    def stream_progress(self, name: str) -> str:
        """Return a stream's checkpoint location, which shares the tables' root so that both are retained together."""
        return f"{self.folder.uri}/streams/{name}"
