"""Utilities for handling data skew caused by hot keys, such as a shared account, a bestseller or null."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLED_SHARE = 0.02
# A single task can handle this many rows, regardless of their share of the table.
_HARMLESS_ROWS = 20_000
_ROWS_PER_TASK = 500_000


def find_hot_keys(df: DataFrame, column: str) -> list:
    """Return the values of `column`, including null, that would fill over half of an average shuffle partition.

    This threshold keeps the number of hot keys below twice the partition count. Estimating from a sample is
    sufficient because hot keys only affect the execution strategy, not the result.
    """
    return find_hot_keys_from_summary(
        df.select(column).sample(_SAMPLED_SHARE, seed=0),
        column,
        F.lit(1 / _SAMPLED_SHARE),
    )


def find_hot_keys_from_summary(
    summary_df: DataFrame, column: str, weight: Column
) -> list:
    """Find hot keys (see `find_hot_keys`) from a summary in which each row represents `weight` source rows."""
    counts_df = summary_df.groupBy(column).agg(F.sum(weight).alias("count"))
    avg_partition_rows = counts_df.agg(
        F.sum("count") / _num_shuffle_partitions(summary_df)
    ).scalar()
    hot_keys_df = counts_df.filter(
        F.col("count") > F.greatest(avg_partition_rows / 2, F.lit(_HARMLESS_ROWS))
    )
    return [row[column] for row in hot_keys_df.collect()]


def repartition_by_size(df: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Repartition by `key` into enough partitions to bound rows per task, given the approximate row count `size`.

    By default, Spark sizes tasks by compressed bytes, up to a fixed number of tasks. Each task can then get millions
    of narrow rows, which take ten times the space or more once they are sorted or grouped.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(size / _ROWS_PER_TASK), parallelism), *key)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot: Sequence,
    size: int | None = None,
) -> DataFrame:
    """Left-join `lookup_df`, which must be unique on `key`, salting the `hot` keys across all shuffle partitions.

    The salt is derived from the source partition id, so it also distributes exact duplicates and is stable across
    task retries. A hot key's lookup row is replicated for each salt value. If `size`, the row count of `df`, is
    given, the join is partitioned with `repartition_by_size` and each task holds only its own part of `lookup_df`.
    """

    def left_join(
        left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if size is None:
            return left_df.join(right_df, join_keys, "left")
        return repartition_by_size(left_df, join_keys, size).join(
            right_df.hint("merge"), join_keys, "left"
        )

    if not hot:
        return left_join(df, lookup_df, [key])
    num_salts = F.when(isin_null_safe(key, hot), _num_shuffle_partitions(df)).otherwise(
        1
    )
    salted_df = df.withColumn("_lane", F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return left_join(salted_df, replicated_df, [key, "_lane"]).drop("_lane")


def isin_null_safe(column: str, values: Sequence) -> Column:
    """Null-safe `isin`: null matches null and the result is never null, so negating it selects all other rows."""
    is_match = F.col(column).isin([value for value in values if value is not None])
    return (
        F.col(column).isNull() | is_match
        if None in values
        else F.col(column).isNotNull() & is_match
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it to data that may be skewed on that key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from a shuffle.
    An aggregation on the join key would run in the join's stage; rebalancing adds a stage boundary after it.
    """
    return aggregated_df.hint("rebalance")


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
