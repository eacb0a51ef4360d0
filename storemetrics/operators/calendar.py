"""Date filtering and gap filling for sparse daily or weekly time series.

The window functions here run on series already aggregated to one row per period, so their size depends
on the date range rather than the number of fact rows.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.functions.dates import date_sequence, month_start, week_start
from storemetrics.functions.figures import zero_if_null
from storemetrics.operators.keys import join_null_safe


@dataclass(frozen=True)
class Days:
    """An inclusive date range with optional bounds, restricted to the ISO dates in `only` if set."""

    first: date | None = None
    last: date | None = None
    only: frozenset[str] | None = None

    @classmethod
    def of(cls, days: Iterable[date | str]) -> "Days":
        """Select exactly the given dates. The bounds are also set, since data skipping needs a range."""
        only = frozenset(map(str, days))
        return (
            cls(date.fromisoformat(min(only)), date.fromisoformat(max(only)), only)
            if only
            else cls(only=only)
        )

    @classmethod
    def spanning(cls, df: DataFrame, column: str) -> "Days | None":
        """Return the date range of a date or timestamp column, or None if it has no values."""
        first, last = df.agg(F.to_date(F.min(column)), F.to_date(F.max(column))).first()
        return None if first is None else cls(first, last)

    def __contains__(self, partition: str | None) -> bool:
        """Return whether an ISO date partition is selected. The null partition is only in `ALL_DAYS`."""
        if partition is None:
            return self == ALL_DAYS
        return (
            (self.only is None or partition in self.only)
            and (self.first is None or partition >= self.first.isoformat())
            and (self.last is None or partition <= self.last.isoformat())
        )

    def filter(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose date or timestamp `column` falls on a selected date."""
        if self.only == frozenset():
            return df.filter("false")
        if self.first:
            df = df.filter(F.to_date(column) >= self.first)
        if self.last:
            df = df.filter(F.to_date(column) <= self.last)
        if self.only and len(self.only) <= (self.last - self.first).days:
            date_literals = ", ".join(f"DATE '{day}'" for day in sorted(self.only))
            df = df.filter(f"date({column}) IN ({date_literals})")
        return df

    def each(self) -> list[date]:
        """List every date in the range. Both bounds must be set."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def exploded(self) -> Column:
        """Return an expression that generates one row per date in the range. Both bounds must be set."""
        return F.explode(date_sequence(F.lit(self.first), F.lit(self.last)))


ALL_DAYS = Days()


def parse_date(text: str | None, fallback: date | None) -> date | None:
    """Parse `text` as YYYY-MM-DD, returning `fallback` if it is missing, blank or invalid."""
    try:
        return datetime.strptime(str(text).strip(), "%Y-%m-%d").date()
    except ValueError:
        return fallback


def date_spine(spark: SparkSession, days: Days) -> DataFrame:
    """Return a DataFrame with one `date` row per day of a bounded range."""
    return spark.range(1, numPartitions=1).select(days.exploded().alias("date"))


def zero_fill(spine: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Left join each of `metric_dfs` to `spine`, filling missing metrics with zero."""
    df = spine
    for metric_df in metric_dfs:
        df = join_null_safe(df, metric_df, spine.columns, "left")
    return df.withColumns(
        {name: zero_if_null(name) for name in df.columns if name not in spine.columns}
    )


def fill_gaps(df: DataFrame, column: str = "date", step: int = 1) -> DataFrame:
    """Add a row of zeros for each missing period between the first and last period of `df`.

    Each row is exploded over the gap after it, which avoids rescanning the source to find the date range.
    """
    start = F.col(column)
    gap_end = F.coalesce(
        F.date_sub(F.lead(column).over(Window.orderBy(column)), step), start
    )
    periods = F.explode(date_sequence(start, F.col("_gap_end"), step))
    is_original_row = F.col("_period") == start
    filled_cols = {
        name: F.when(is_original_row, F.col(name)).otherwise(0)
        for name in df.columns
        if name != column
    }
    return (
        df.withColumn("_gap_end", gap_end)
        .withColumn("_period", periods)
        .withColumns({**filled_cols, column: F.col("_period")})
        .select(*df.columns)
    )


def explode_by_grain(daily_df: DataFrame) -> DataFrame:
    """Repeat each row at day, week and month grain, replacing `date` with `grain` and `period_start`."""
    periods = F.create_map(
        F.lit("day"),
        F.col("date"),
        F.lit("week"),
        week_start("date"),
        F.lit("month"),
        month_start("date"),
    )
    return daily_df.select(F.explode(periods).alias("grain", "period_start"), "*").drop(
        "date"
    )
