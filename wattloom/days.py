"""Date ranges for filtering the data that a job processes."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import utc_midnight


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`. A bound of `None` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self):
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its last day {self.last}"
            )

    @classmethod
    def around(cls, run_day: date, days_back: int, days_forward: int) -> "DayRange":
        """Return the window around `run_day` that a daily job reloads to pick up revised values."""
        return cls(run_day - timedelta(days_back), run_day + timedelta(days_forward))

    def covers(self, day: Column) -> Column:
        """Return a boolean column that is true where `day` is within the range."""
        meets_lower_bound = day >= self.first if self.first else F.lit(True)
        return (
            meets_lower_bound & (day <= self.last) if self.last else meets_lower_bound
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `for_day` is within the range."""
        return (
            df.filter(self.covers(F.col("for_day"))) if self.first or self.last else df
        )

    def select_instants(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Filter to rows whose timestamp falls within the range's UTC days. The filter supports predicate pushdown."""
        if self.first:
            df = df.filter(F.col(timestamp_col) >= utc_midnight(F.lit(self.first)))
        if self.last:
            df = df.filter(
                F.col(timestamp_col) < utc_midnight(F.date_add(F.lit(self.last), 1))
            )
        return df


ALL_DAYS = DayRange()
