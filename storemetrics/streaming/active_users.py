"""Streaming active user counts that stay exact with arbitrarily late data.

Without a watermark, Spark's streaming state could never be evicted and would grow unbounded on the executors.
Instead, each day's distinct customers are persisted in the store, and a micro-batch reads only nearby dates.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from storemetrics.operators.calendar import Days, date_spine
from storemetrics.operators.trailing import trailing_distinct
from storemetrics.plans.activity import events
from storemetrics.scratch import materialize
from storemetrics.sources.store import Change, collect_partition_values
from storemetrics.sources.tables import ORDERS, VIEWS, Table, stream_table
from storemetrics.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

LIVE_ACTIVE_USERS = Table(
    "live_active_users", "date date, dau bigint, wau bigint", key=("date",)
)
SEEN_USERS = Table(
    "live_active_users_seen",
    "customer_id bigint, date date",
    key=("customer_id", "date"),
    partition="date",
)

_USER_WINDOW_DAYS = {"dau": 1, "wau": 7}


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain exact DAU and trailing WAU, including the current day; late rows update the affected windows."""
    views_df, orders_df = (
        stream_table(spark, data_dir, table, pace.max_files)
        for table in (VIEWS, ORDERS)
    )
    activity_df = events(views_df, orders_df).select("customer_id", "date")
    return run_stream(
        "active_users", activity_df, store_dir, _update_active_users, pace
    ).read(LIVE_ACTIVE_USERS)


def _update_active_users(change: Change, batch: DataFrame) -> None:
    """Compute counts for missing dates, and recompute those whose trailing week includes a date in the batch."""
    deduped_df = materialize(batch.distinct())
    batch_dates = set(
        map(date.fromisoformat, collect_partition_values(deduped_df, "date"))
    )
    if not batch_dates:
        return
    stored_dates = set(map(date.fromisoformat, change.store.partitions(SEEN_USERS)))
    full_range = Days(min(stored_dates | batch_dates), max(stored_dates | batch_dates))
    computed_dates = (
        Days(min(stored_dates), max(stored_dates)).each() if stored_dates else []
    )
    offsets = [timedelta(n) for n in range(max(_USER_WINDOW_DAYS.values()))]
    target_dates = {day + offset for day in batch_dates for offset in offsets} | set(
        full_range.each()
    ).difference(computed_dates)
    lookback_days = Days.of(day - offset for day in target_dates for offset in offsets)

    # Union in a date spine with null customer ids, so that days without activity still get counts.
    spine_df = date_spine(deduped_df.sparkSession, full_range)
    activity_df = (
        change.store.read(SEEN_USERS, lookback_days)
        .union(deduped_df)
        .unionByName(spine_df, allowMissingColumns=True)
    )
    change.upsert(
        LIVE_ACTIVE_USERS,
        Days.of(target_dates).filter(
            trailing_distinct(activity_df, "customer_id", _USER_WINDOW_DAYS), "date"
        ),
    )
    change.append_new(SEEN_USERS, deduped_df)
