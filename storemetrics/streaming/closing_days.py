"""Streaming jobs that emit KPIs and alerts for each day as it closes.

A day closes when a row with a later load date arrives. Progress is therefore tracked by load date while
rows are grouped by event time, which a single watermark can't express: an outlier timestamp years ahead would
close every day. Instead, rows for open days are buffered in a pending table until their day closes.

The feeds must be delivered together, in load date order. Each micro-batch reads all available files from
both, since a per-trigger file limit could let one feed close a day that the other hasn't finished.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.alerts.checks import ALERT_LOG, raise_alerts
from storemetrics.operators.calendar import Days
from storemetrics.plans.activity import events
from storemetrics.plans.deliveries import (
    DELIVERY_DDL,
    DELIVERY_KEY,
    delivered_baskets,
    delivered_views,
    union_feeds,
)
from storemetrics.plans.kpis import compute_daily_kpis, with_empty_days
from storemetrics.plans.sales import basket_sales
from storemetrics.sources.shop import Shop
from storemetrics.sources.store import Change, Store
from storemetrics.sources.tables import BASKET_FEED, VIEW_FEED, Table, stream_table
from storemetrics.streaming.runner import TriggerConfig, run_stream

CLOSED_DAY_KPIS = Table(
    "closed_day_kpis",
    "date date, dau bigint, views bigint, orders bigint, conversion_pct double, revenue decimal(38,2)",
    key=("date",),
)


def stream_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each day's KPIs to `CLOSED_DAY_KPIS` once, when the day closes; days without rows are zero-filled."""

    def append_kpis(change: Change, kpis_df: DataFrame, closed_days: Days) -> None:
        change.append(CLOSED_DAY_KPIS, kpis_df)

    return _run_day_closing_stream(
        "daily_kpis", spark, data_dir, store_dir, every, append_kpis
    ).read(CLOSED_DAY_KPIS)


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Log breaches of the built-in minimum thresholds and write a digest as each day closes, including empty days."""
    store = _run_day_closing_stream(
        "alerts", spark, data_dir, store_dir, every, raise_alerts
    )
    return store.read(ALERT_LOG).select(
        "alert_date", "alert_type", "value", "threshold"
    )


def pending_table(stream_name: str) -> Table:
    """Return the table that buffers rows for days that are still open."""
    return Table(
        f"{stream_name}_waiting", DELIVERY_DDL, key=DELIVERY_KEY, partition="date"
    )


def quarantine_table(stream_name: str) -> Table:
    """Return the table of rows excluded from the KPIs, each with its rejection `reason`."""
    return Table(
        f"{stream_name}_set_aside",
        f"{DELIVERY_DDL}, reason string",
        key=DELIVERY_KEY,
        partition="load_date",
    )


def _run_day_closing_stream(
    stream_name: str,
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    every: str | None,
    on_close: Callable[[Change, DataFrame, Days], object],
) -> Store:
    def process_batch(change: Change, batch_df: DataFrame) -> None:
        closed_days, closed_df = _stage_batch_and_close_days(
            stream_name, change, batch_df
        )
        if closed_days:
            products_df = Shop(batch_df.sparkSession, data_dir).products
            views_df = (
                delivered_views(closed_df)
                .select("view_key", "customer_id", "view_timestamp")
                .distinct()
            )
            baskets_df = delivered_baskets(closed_df).drop("load_date").distinct()
            kpis_df = compute_daily_kpis(
                events(views_df, baskets_df), basket_sales(baskets_df, products_df)
            )
            on_close(change, with_empty_days(kpis_df, closed_days), closed_days)

    feeds_df = union_feeds(
        *map(partial(stream_table, spark, data_dir), (VIEW_FEED, BASKET_FEED))
    )
    return run_stream(
        stream_name, feeds_df, store_dir, process_batch, TriggerConfig(every)
    )


def _stage_batch_and_close_days(
    stream_name: str, change: Change, batch_df: DataFrame
) -> tuple[Days | None, DataFrame]:
    """Buffer rows for open days, quarantine invalid or late rows, and return any newly closed days with their rows."""
    load_range = Days.spanning(batch_df, "load_date")
    if load_range is None:
        return None, batch_df
    cursor_key = f"{stream_name}.first_open_day"
    pending = pending_table(stream_name)
    prev_first_open_day = date.fromisoformat(
        change.store.note(cursor_key, str(load_range.first))
    )
    first_open_day = max(prev_first_open_day, load_range.last)
    closed_days = Days(prev_first_open_day, first_open_day - timedelta(1))

    event_date = F.col("date")
    reason = (
        F.when(event_date.isNull(), "no timestamp")
        .when(event_date < F.col("load_date"), "late")
        .when(event_date < prev_first_open_day, "day closed")
    )
    valid_df = batch_df.filter(reason.isNull())
    change.append_new(
        quarantine_table(stream_name),
        batch_df.withColumn("reason", reason).dropna(subset="reason").distinct(),
    )
    change.retire(pending, closed_days)
    change.append(pending, valid_df.filter(event_date >= first_open_day))
    change.note(cursor_key, str(first_open_day))
    closed_df = change.store.read(pending, closed_days).unionByName(
        valid_df.filter(event_date < first_open_day)
    )
    return (closed_days if prev_first_open_day < first_open_day else None), closed_df
