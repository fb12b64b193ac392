"""JDBC sink for keyed tables in a relational database.

Tasks write a batch to a staging table in parallel; a single plain SQL transaction then moves it into
the target table. The JDBC driver JAR must be on the application's classpath.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from wattloom.operators.dedupe import has_non_null_key, keep_first
from wattloom.session import is_local_mode
from wattloom.sinks.specs import TableSpec

SETTINGS_PREFIX = "spark.wattloom.jdbc."

_COMMON_TYPES = {
    "boolean": "BOOLEAN",
    "int": "INT",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL types and syntax.

    Attributes:
        text: The SQL type for strings of any length.
        key_text: The SQL type for string key columns, compared exactly. Databases index only short strings.
        key_length: The maximum number of characters in a `key_text` value.
        serial: The definition of an auto-increment column.
        instant: The SQL type for timestamps. None stores epoch microseconds, as no type is independent of time zone.
        quote: The identifier quote character.
        pads_text: Whether comparisons ignore trailing spaces, so that keys must also include the string length.
    """

    text: str
    key_text: str
    key_length: int
    serial: str
    instant: str | None
    quote: str = '"'
    pads_text: bool = False

    def names(self, *identifiers: str) -> str:
        """Return the identifiers as a quoted, comma-separated list."""
        return ", ".join(
            self.quote + name.replace(self.quote, self.quote * 2) + self.quote
            for name in identifiers
        )

    def columns(self, df: DataFrame, key_cols: Sequence[str]) -> str:
        """Return the DDL column definitions for the DataFrame's schema."""
        key_types = {
            **_COMMON_TYPES,
            "string": self.key_text,
            "timestamp": self.instant,
        }
        non_key_types = {**key_types, "string": self.text}
        return ", ".join(
            f"{self.names(name)} {key_types[dtype] + ' NOT NULL' if name in key_cols else non_key_types[dtype]}"
            for name, dtype in df.dtypes
        )

    def checked_key(self, name: str) -> Column:
        """Return a string key column with a length check that fails the load rather than truncating a value."""
        length_error = F.raise_error(
            f"the key column {name} holds a text of over {self.key_length} characters"
        )
        return F.when(F.length(name) > self.key_length, length_error).otherwise(
            F.col(name)
        )


_IDENTITY = "BIGINT GENERATED ALWAYS AS IDENTITY"
DIALECTS = {
    "derby": Dialect("CLOB", "VARCHAR(4000)", 2000, _IDENTITY, None, pads_text=True),
    "mysql": Dialect(
        "LONGTEXT",
        "VARCHAR(255) COLLATE utf8mb4_0900_bin",
        255,
        "BIGINT AUTO_INCREMENT UNIQUE",
        "TIMESTAMP(6)",
        "`",
    ),
    "postgresql": Dialect("TEXT", "TEXT", 2000, _IDENTITY, "TIMESTAMP WITH TIME ZONE"),
}


class Database:
    """A database identified by a JDBC URL. At most `connections` tasks access it concurrently."""

    def __init__(
        self, spark: SparkSession, url: str, connections: int = 8, **properties: str
    ):
        scheme = url.removeprefix("jdbc:").partition(":")[0]
        if scheme not in DIALECTS:
            raise ValueError(
                f"unsupported database {scheme!r}; choose from {', '.join(DIALECTS)}"
            )
        self._spark = spark
        self.url = url
        self._connections = int(connections)
        self._properties = properties
        self._dialect = DIALECTS[scheme]

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by `spark.wattloom.jdbc.url`, `.user`, `.password` and so on, if any."""
        jdbc_options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, **jdbc_options) if "url" in jdbc_options else None

    def upsert(self, spec: TableSpec, batch: DataFrame) -> None:
        """Create the table if needed, then atomically replace rows with matching keys and insert the rest."""
        self._load(spec, batch, replace_all=False)

    def overwrite(self, spec: TableSpec, batch: DataFrame) -> None:
        """Create the table if needed, then atomically replace all its rows."""
        self._load(spec, batch, replace_all=True)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, range-partitioning the read on its first key column unless that is a string."""
        table = self._dialect.names(spec.name)
        partition_col = self._dialect.names(spec.key[0])
        reader = self._reader().options(dbtable=table, numPartitions=self._connections)
        if spec.columns[spec.key[0]] != "string":
            bounds = self.query(
                f"SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {table}"
            )
            low, high = bounds.selectExpr("STRING(low)", "STRING(high)").first()
            if low is not None:
                reader = reader.options(
                    partitionColumn=spec.key[0], lowerBound=low, upperBound=high
                )
        timestamp_cols = {
            name: F.timestamp_micros(name) for name in self._stored_as_micros(spec)
        }
        return reader.load().withColumns(timestamp_cols).select(*spec.columns)

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._reader().option("query", sql).load()

    def table_names(self) -> list[str]:
        """List the tables in the connection's current schema."""
        with self._connect() as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            return sorted(
                result_set.getString("TABLE_NAME") for _ in iter(result_set.next, False)
            )

    def _load(self, spec: TableSpec, batch: DataFrame, replace_all: bool) -> None:
        dialect = self._dialect
        df, key_cols = self._as_stored(spec, batch)
        target = dialect.names(spec.name)
        if spec.name not in self.table_names():
            self._transaction(
                f"CREATE TABLE {target} ({dialect.columns(df, key_cols)}, PRIMARY KEY ({dialect.names(*key_cols)}))"
            )

        target_match = " AND ".join(
            f"sent.{name} = {target}.{name}" for name in map(dialect.names, key_cols)
        )
        duplicate_match = " AND ".join(
            f"sent.{name} = again.{name}" for name in map(dialect.names, key_cols)
        )
        column_list = dialect.names(*df.columns)
        with self._staged(df, key_cols) as staging:
            delete_filter = (
                ""
                if replace_all
                else f"WHERE EXISTS (SELECT 1 FROM {staging} sent WHERE {target_match})"
            )
            # A task that is retried after committing leaves duplicate rows in the staging table.
            later_duplicates = f"SELECT 1 FROM {staging} again WHERE {duplicate_match} AND again.arrival > sent.arrival"
            self._transaction(
                f"DELETE FROM {target} {delete_filter}",
                f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {staging} sent WHERE NOT EXISTS ({later_duplicates})",
            )

    def _as_stored(
        self, spec: TableSpec, batch: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Return one row per non-null key in this database's storage format, and the primary key columns."""
        deduped_df = keep_first(
            batch.filter(has_non_null_key(spec.key)), spec.key, spec.precedence
        ).select(*spec.columns)
        string_keys = {
            name: self._dialect.checked_key(name)
            for name in spec.key
            if spec.columns[name] == "string"
        }
        length_cols = {
            f"{name}_length": F.length(name)
            for name in string_keys
            if self._dialect.pads_text
        }
        micros_cols = {
            name: F.unix_micros(name) for name in self._stored_as_micros(spec)
        }
        return deduped_df.withColumns(string_keys | length_cols | micros_cols), [
            *spec.key,
            *length_cols,
        ]

    def _stored_as_micros(self, spec: TableSpec) -> list[str]:
        return [
            name
            for name, dtype in spec.columns.items()
            if dtype == "timestamp" and not self._dialect.instant
        ]

    @contextmanager
    def _staged(self, df: DataFrame, key_cols: Sequence[str]) -> Iterator[str]:
        """Write a DataFrame to a new staging table and yield its name. The table is always dropped on exit."""
        dialect = self._dialect
        table = f"staging_{uuid.uuid4().hex}"
        self._transaction(
            f"CREATE TABLE {table} ({dialect.columns(df, key_cols)}, arrival {dialect.serial})"
        )
        try:
            df.write.option("numPartitions", self._connections).jdbc(
                self.url, table, "append", self._properties
            )
            self._transaction(
                f"CREATE INDEX {table}_key ON {table} ({dialect.names(*key_cols)})"
            )
            yield table
        finally:
            self._transaction(f"DROP TABLE {table}")

    def _reader(self) -> DataFrameReader:
        return (
            self._spark.read.format("jdbc")
            .options(url=self.url, fetchsize=10_000)
            .options(**self._properties)
        )

    def _transaction(self, *statements: str) -> None:
        with self._connect() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        connection = _open_connection(self._spark, self.url, self._properties)
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database for trying out a job. Only the driver process can access it."""
    if not is_local_mode(spark):
        raise ValueError(
            f"executors cannot reach an embedded database; name a shared one in {SETTINGS_PREFIX}url"
        )
    # Without this, Derby leaves a log file in the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    _open_connection(spark, url, {"create": "true"}).close()
    try:
        yield Database(spark, url)
    finally:
        # Derby signals a successful database drop by raising an exception.
        with suppress(Py4JJavaError):
            _open_connection(spark, url, {"drop": "true"})


def _open_connection(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> JavaObject:
    java_properties = spark._jvm.java.util.Properties()
    java_properties.putAll(dict(properties))
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)
