"""Helpers for materializing intermediate tables and choosing a join strategy by measured table size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.llm.text import row_key
from storemetrics.operators.skew import find_hot_keys, salted_join
from storemetrics.scratch import materialize

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 48 << 20
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and have Spark clean up the upstream shuffle files immediately.

    This limits a multi-step job's peak executor disk usage to that of its largest step, not the sum of all steps.
    """
    conf = rows.sparkSession.conf
    # Only the caller that enables cleanup disables it again, so overlapping calls can't leave it enabled.
    if conf.get(_RELEASE_SHUFFLES).lower() == "true":
        return materialize(rows)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_RELEASE_SHUFFLES, "false")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table is within `BROADCAST_ROWS` and, serialized as JSON, `BROADCAST_BYTES`."""
    if df.count() > BROADCAST_ROWS:
        return False
    return (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def join_totals(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Left-join `totals`, which has one row per `key`, to `rows`, which may be arbitrarily skewed on that key.

    Broadcasts `totals` if it is small enough. Otherwise, uses a shuffle join with the hot keys salted.
    """
    totals = settle(totals)
    if fits_broadcast(totals):
        return rows.join(F.broadcast(totals), key, "left")
    return salted_join(rows, totals, key, find_hot_keys(rows, key))


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """Keep the documents whose `row_key` is in the single-column `keys`, or drop them if `keep` is false.

    The schema is unchanged. No text is shuffled if `keys` is small enough to broadcast.
    """
    keys = settle(keys.toDF("row"))
    lookup_df = F.broadcast(keys) if fits_broadcast(keys) else keys
    return docs.join(
        lookup_df,
        row_key(docs) == lookup_df["row"],
        "left_semi" if keep else "left_anti",
    )
