"""Table specifications: schema, key, partitioning and deduplication order."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from hashlib import sha1

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.days import DayRange
from wattloom.functions.times import utc_day
from wattloom.operators.dedupe import NEWEST_FILE

_PERIOD_START_FIELDS = {"day": {}, "month": {"day": 1}, "year": {"month": 1, "day": 1}}
GRAINS = tuple(_PERIOD_START_FIELDS)


@dataclass(frozen=True)
class ByPeriod:
    """One partition per day, month or year of a time column, named by its start date. Timestamps use UTC."""

    column: str
    grain: str = "day"

    def day(self, df: DataFrame) -> Column:
        """Return an expression for each row's date."""
        is_timestamp = dict(df.dtypes)[self.column] == "timestamp"
        return utc_day(self.column) if is_timestamp else F.col(self.column).cast("date")

    def name(self, df: DataFrame) -> Column:
        """Return an expression for each row's partition name."""
        return (
            self.day(df) if self.grain == "day" else F.trunc(self.day(df), self.grain)
        )

    def overlaps(self, partition_name: str, days: DayRange) -> bool:
        """Return whether the partition overlaps the date range."""
        period_start = (days.first or date.min).replace(
            **_PERIOD_START_FIELDS[self.grain]
        )
        return (
            period_start.isoformat()
            <= partition_name.partition("_")[0]
            <= (days.last or date.max).isoformat()
        )


@dataclass(frozen=True, kw_only=True)
class ByPeriodAndCode(ByPeriod):
    """One partition per period and value of the string column `code`, which is hashed in the partition name."""

    code: str

    def name(self, df: DataFrame) -> Column:
        """Return an expression for each row's partition name."""
        return F.concat(super().name(df).cast("string"), F.lit("_"), F.sha1(self.code))

    @staticmethod
    def holds(partition_name: str, codes: Iterable[str]) -> bool:
        """Return whether the partition matches any of the codes."""
        return any(
            partition_name.endswith(sha1(code.encode()).hexdigest()) for code in codes
        )


@dataclass(frozen=True)
class ByValue:
    """One partition per value of an SQL expression, which must have low cardinality."""

    expression: str

    def name(self, df: DataFrame) -> Column:
        """Return an expression for each row's partition name."""
        return F.expr(self.expression)


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a table.

    Attributes:
        name: The table's directory name in the warehouse.
        columns: Column names and types, or None to infer them from the data. Extra columns
            in a batch, such as `file_id`, are also stored but only read on request.
        key: The columns that uniquely identify a row.
        partitioning: The partition spec; loads rewrite whole partitions. In a keyed table it must derive from the key.
        precedence: The SQL sort order for deduplication; the first row for each key is kept.
        sorted_by: The sort order within files, which lets lookups skip row groups. Defaults to the key.
        arrives_grouped: Whether each task of a batch already holds few partitions, so that writing needs no shuffle.
        small_partitions: Whether all partitions are inherently small. If so, writes are spread across all cores,
            since sizing tasks by data volume alone would assign thousands of files to one task.
    """

    name: str
    columns: Mapping[str, str] | None = None
    key: Sequence[str] = ()
    partitioning: ByPeriod | ByValue | None = None
    precedence: str = NEWEST_FILE
    sorted_by: Sequence[str] = ()
    arrives_grouped: bool = False
    small_partitions: bool = False

    @property
    def periods(self) -> ByPeriod:
        """The time-based partition spec. Raises ValueError if the table is not partitioned by time."""
        if not isinstance(self.partitioning, ByPeriod):
            raise ValueError(f"{self.name} is not partitioned by time")
        return self.partitioning

    def no_finer_than(self, grain: str) -> "TableSpec":
        """Return this spec with any time partitioning coarsened to at least `grain`."""
        if not isinstance(self.partitioning, ByPeriod):
            return self
        coarser_grain = max(grain, self.partitioning.grain, key=GRAINS.index)
        return replace(
            self, partitioning=replace(self.partitioning, grain=coarser_grain)
        )


def columns(ddl: str) -> dict[str, str]:
    """Parse column names and types from a flat DDL string such as 'for_date timestamp, value double'."""
    return dict(column.split() for column in ddl.split(","))
