"""Exact distinct counts over trailing date windows, which Spark's window functions don't support."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemetrics.operators.calendar import fill_gaps


def trailing_distinct(
    df: DataFrame, key: str, window_lengths: Mapping[str, int]
) -> DataFrame:
    """Count the distinct non-null `key` values in each trailing window.

    `window_lengths` maps output column names to lengths in days. The result has one row per day from the
    first to the last `date` in `df`. A key is counted by its latest occurrence in a window, so each occurrence
    defines an interval that ends at the next one. Intervals with the same start and length are aggregated
    before being exploded, which avoids replicating per-key rows for every day of a window.
    """
    max_length = max(window_lengths.values())
    next_date = F.lead("date").over(Window.partitionBy(key).orderBy("date"))
    intervals_df = (
        df.select(key, "date")
        .distinct()
        .withColumn("days", F.least(F.datediff(next_date, "date"), F.lit(max_length)))
        .groupBy("date", "days")
        .agg(F.count(key).alias("keys"))
        .withColumn("last_day", F.max("date").over(Window.partitionBy()))
    )
    counts_df = (
        intervals_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .withColumn("date", F.date_add("date", "age"))
        .filter("date <= last_day")
        .groupBy("date")
        .agg(
            *(
                F.sum(F.when(F.col("age") < length, F.col("keys")).otherwise(0)).alias(
                    name
                )
                for name, length in window_lengths.items()
            )
        )
    )
    return fill_gaps(counts_df)
