"""Key-based joins, deduplication and lookups, in place of a database's unique indexes."""

from collections.abc import Sequence
from heapq import nlargest
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemetrics.scratch import materialize

_MAX_NAMES_IN_MESSAGE = 20
_SKIPPED_GAPS = 16


class UnknownNameError(LookupError):
    """Raised when a required name is not found in the stored data."""


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `key` using null-safe equality, keeping the key columns of `left`."""
    right_aliases = {name: f"_their_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose key is not in `right`, treating nulls as equal."""
    return join_null_safe(left, right.select(*key), key, "left_anti")


def id_range_filter(df: DataFrame, id_col: str, date_col: str) -> Column:
    """Build a predicate on `id_col` that covers all ids in `df` with a few ranges, for Parquet data skipping.

    Ids mostly increase over time, so each date has a narrow range. The largest gaps between ranges are excluded.
    """
    ranges = sorted(
        row[1:]
        for row in df.groupBy(date_col).agg(F.min(id_col), F.max(id_col)).collect()
    )
    if not ranges:
        return F.lit(False)
    running_max = list(accumulate((high for _, high in ranges), max))
    gaps = [(end, low) for end, (low, _) in zip(running_max, ranges[1:]) if end < low]
    predicate = F.col(id_col).between(ranges[0][0], running_max[-1])
    for end, low in nlargest(_SKIPPED_GAPS, gaps, key=lambda gap: gap[1] - gap[0]):
        predicate &= (F.col(id_col) <= end) | (F.col(id_col) >= low)
    return predicate


def find_duplicates(df: DataFrame, key: Sequence[str], id_col: str) -> DataFrame:
    """Return all rows with a duplicate `key`, adding each key's minimum id as `lowest`."""
    groups = df.groupBy(*key).agg(
        F.min(id_col).alias("lowest"), F.count("*").alias("_rows")
    )
    # Materialize the duplicate keys so Spark can broadcast them if there are few, or otherwise split a hot key.
    return join_null_safe(
        df, materialize(groups.filter("_rows > 1").drop("_rows")), key
    )


def first_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the row with the lowest `order_col` for each key. Uses an aggregation, so hot keys cause no skew."""
    return (
        df.groupBy(key)
        .agg(F.min_by(F.struct("*"), order_col).alias("row"))
        .select("row.*")
    )


def last_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the row with the highest `order_col` for each key."""
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct("*"), order_col).alias("row"))
        .select("row.*")
    )


def insert_if_absent(
    incoming: DataFrame, existing: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Return the rows to insert while keeping `key` unique: the first incoming row for each key not in `existing`."""
    return first_per_key(incoming, key, order_col).join(existing, key, "left_anti")


def resolve_names(
    df: DataFrame, name_col: str, dimension: DataFrame, id_col: str
) -> DataFrame:
    """Add `id_col` by looking up `name_col` in `dimension`. The id is null if there is no exact match."""
    ids = dimension.select(F.col("name").alias(name_col), F.col("id").alias(id_col))
    return df.join(ids, name_col, "left")


def require_resolved(df: DataFrame, name_col: str, id_col: str) -> None:
    """Raise `UnknownNameError`, listing the first unresolved names, if `resolve_names` left any id null."""
    unresolved = (
        df.filter(F.col(id_col).isNull()).select(name_col).distinct().orderBy(name_col)
    )
    examples = [row[name_col] for row in unresolved.take(_MAX_NAMES_IN_MESSAGE)]
    if examples:
        raise UnknownNameError(f"unknown {name_col}: {', '.join(map(repr, examples))}")
