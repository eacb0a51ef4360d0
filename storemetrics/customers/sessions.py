"""Sessionization of customer views and orders by inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.functions.dates import time_slot
from storemetrics.operators.skew import (
    find_hot_keys,
    isin_null_safe,
    repartition_by_size,
)
from storemetrics.plans.activity import events
from storemetrics.sources.shop import Shop


def browsing_sessions(
    spark: SparkSession, data_dir: str, pause_minutes: int = 30
) -> DataFrame:
    """Return one row per session with its start and end time, views, orders and distinct products viewed.

    A gap of `pause_minutes` or more starts a new session. Non-skewed customers need a single shuffle. Hot keys,
    such as shared accounts or crawlers, are pre-aggregated into time buckets too short to contain such a gap.
    """
    shop = Shop(spark, data_dir)
    orders = shop.orders.withColumn("product_id", F.lit(None))
    activity = events(shop.views, orders, "product_id").filter(
        "customer_id IS NOT NULL"
    )
    hot_keys = find_hot_keys(activity, "customer_id")
    row_count = shop.views.count() + orders.count()
    non_skewed = repartition_by_size(
        activity.filter(~isin_null_safe("customer_id", hot_keys)),
        ["customer_id"],
        row_count,
    )
    sessions = _aggregate_sessions(
        _with_session_start(non_skewed, "time", "time", pause_minutes)
    )
    if hot_keys:
        hot_events = activity.filter(
            isin_null_safe("customer_id", hot_keys)
        ).withColumn("slot", time_slot("time", pause_minutes))
        buckets = hot_events.groupBy("customer_id", "slot").agg(
            F.min("time").alias("first"), F.max("time").alias("last")
        )
        session_starts = _with_session_start(buckets, "first", "last", pause_minutes)
        sessions = sessions.union(
            _aggregate_sessions(
                hot_events.join(session_starts, ["customer_id", "slot"])
            )
        )
    return sessions


def _with_session_start(
    intervals: DataFrame, start_col: str, end_col: str, pause_minutes: int
) -> DataFrame:
    """Add `session_start` to each activity interval bounded by `start_col` and `end_col`."""
    customer_window = Window.partitionBy("customer_id").orderBy(start_col)
    is_same_session = F.col(start_col) - F.lag(end_col).over(
        customer_window
    ) < F.make_dt_interval(mins=F.lit(pause_minutes))
    with_boundaries = intervals.withColumn(
        "opening", F.when(is_same_session, None).otherwise(F.col(start_col))
    )
    return with_boundaries.withColumn(
        "session_start", F.max("opening").over(customer_window)
    )


def _aggregate_sessions(activity: DataFrame) -> DataFrame:
    return activity.groupBy("customer_id", "session_start").agg(
        F.max("time").alias("session_end"),
        F.sum("views").alias("views"),
        F.sum("orders").alias("orders"),
        F.count_distinct("product_id").alias("products"),
    )
