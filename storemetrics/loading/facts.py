"""Idempotent batch jobs that load views and baskets. Reruns never insert duplicate rows."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.functions.figures import zero_if_null
from storemetrics.loading.feeds import Feeds
from storemetrics.loading.intake import (
    Intake,
    validate_feeds,
    screen_baskets,
    screen_views,
)
from storemetrics.operators.calendar import Days
from storemetrics.operators.keys import anti_join_null_safe
from storemetrics.session import create_local_df, run_concurrently
from storemetrics.sources.shop import Shop, extend_loaded_days
from storemetrics.sources.store import Change, Store
from storemetrics.sources.tables import (
    BASKET_FEED,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    STORED_ITEMS,
    STORED_ORDERS,
    STORED_VIEWS,
    VIEWS,
    VIEW_FEED,
    Table,
    read_verified,
)

_BATCH_DDL = "load_date date, views bigint, orders bigint, items bigint, bad_rows bigint, committed boolean"
LOAD_LOG = Table(
    "load_log",
    f"{_BATCH_DDL}, loaded_at timestamp_ntz",
    key=("load_date", "committed", "loaded_at"),
)

_COUNTED_TABLES = {"views": VIEWS, "orders": ORDERS, "items": ITEMS}


def append_views(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append valid views to their event date partitions with new ids, and quarantine invalid ones.

    Returns all stored views from the feed's batches after the load.
    """
    shop = Shop.for_loading(spark, data_dir, store_dir, CUSTOMERS, PRODUCTS, VIEWS)
    feed = read_verified(spark, data_dir, VIEW_FEED)
    with shop.store.change() as change:
        screen_views(shop, feed).write(change)
    (views,) = _read_loaded_rows(shop.store, feed, "view_timestamp", STORED_VIEWS)
    return views.select(
        "view_key", "id", "customer_id", "product_id", "view_timestamp", "event_date"
    )


def load_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split valid baskets into orders and items linked by a new order id, and quarantine invalid ones.

    Returns all stored items from the feed's batches after the load, joined to their orders. An order
    without items has one row with `item_no` 0.
    """
    shop = Shop.for_loading(
        spark, data_dir, store_dir, CUSTOMERS, PRODUCTS, ORDERS, ITEMS
    )
    feed = read_verified(spark, data_dir, BASKET_FEED)
    with shop.store.change() as change:
        screen_baskets(shop, feed).write(change)
    orders, items = _read_loaded_rows(
        shop.store, feed, "order_timestamp", STORED_ORDERS, STORED_ITEMS
    )
    return (
        orders.withColumnRenamed("id", "order_id")
        .join(items.withColumnRenamed("id", "item_id"), "order_id", "left")
        .select(
            "basket_key",
            zero_if_null("item_no").alias("item_no"),
            "order_id",
            "item_id",
            "customer_id",
            "order_timestamp",
            "product_id",
            "quantity",
            "price_at_purchase",
        )
    )


def load_daily_facts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Load each load date's views and baskets atomically, rejecting the batch if any row violates a constraint.

    A rejected batch has its invalid rows quarantined, doesn't block later batches, and is retried on the
    next run. Late-arriving data for a committed date forms a separate batch, which is also loaded or rejected
    atomically. Returns the load log aggregated by load date, with each fact table's cumulative row count.
    A date is `committed` if none of its batches is rejected.
    """
    shop = Shop.for_loading(
        spark, data_dir, store_dir, CUSTOMERS, PRODUCTS, VIEWS, ORDERS, ITEMS
    )
    count_tasks = (partial(shop.row_count, table) for table in _COUNTED_TABLES.values())
    feeds, *counts = run_concurrently(
        spark, partial(Feeds, shop.store, data_dir, "load_daily_facts"), *count_tasks
    )
    load_dates = Days(first_day, last_day)
    row_counts = dict(zip(_COUNTED_TABLES, counts))
    if pending_dates := feeds.waiting_dates(load_dates):
        intake = validate_feeds(shop, *feeds.waiting(load_dates))
        batches = _validate_batches(intake).collect()
        rejected_dates = {batch.load_date for batch in batches if not batch.committed}
        accepted_dates = Days.of(pending_dates - rejected_dates)
        with shop.store.change() as change:
            intake.write(change, accepted_dates)
            feeds.mark_taken(change, accepted_dates)
            _update_load_log(change, batches, load_dates)
            for name, table in _COUNTED_TABLES.items():
                row_counts[name] += sum(
                    batch[name] for batch in batches if batch.committed
                )
                change.note_row_count(table, row_counts[name])
            if accepted_dates.only:
                extend_loaded_days(change, accepted_dates)
    return load_dates.filter(_log_with_table_sizes(shop.store, row_counts), "load_date")


def _validate_batches(intake: Intake) -> DataFrame:
    bad_rows = intake.refusals.selectExpr("load_date", "1 AS bad_rows")
    return _sum_by_load_date(
        intake.offered.unionByName(bad_rows, allowMissingColumns=True)
    )


def _sum_by_load_date(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    sums = (
        zero_if_null(F.sum(name)).alias(name) for name in (*_COUNTED_TABLES, "bad_rows")
    )
    return counts.groupBy("load_date").agg(
        *sums, (zero_if_null(F.sum("bad_rows")) == 0).alias("committed"), *extra_aggs
    )


def _update_load_log(
    change: Change, batches: Sequence[Row], attempted_dates: Days
) -> None:
    """Log the batches. Committed entries are permanent; rejected ones are replaced when their date is retried."""
    new_entries = create_local_df(change.store.spark, batches, _BATCH_DDL).withColumn(
        "loaded_at", F.localtimestamp()
    )
    existing = change.store.read(LOAD_LOG)
    outdated = attempted_dates.filter(existing, "load_date").filter("NOT committed")
    change.replace(
        LOAD_LOG,
        anti_join_null_safe(existing, outdated, LOAD_LOG.key)
        .union(new_entries)
        .coalesce(1),
    )


def _log_with_table_sizes(store: Store, row_counts: Mapping[str, int]) -> DataFrame:
    """Aggregate the log by load date, deriving table sizes by subtracting later loads from the current row counts."""
    later_loads = Window.orderBy(F.desc("load_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    committed_counts = (
        F.sum(F.when(F.col("committed"), F.col(name))).alias(f"stored_{name}")
        for name in row_counts
    )
    cumulative_counts = {
        f"stored_{name}": row_counts[name]
        - zero_if_null(F.sum(f"stored_{name}").over(later_loads))
        for name in row_counts
    }
    return _sum_by_load_date(store.read(LOAD_LOG), *committed_counts).withColumns(
        cumulative_counts
    )


def _read_loaded_rows(
    store: Store, feed: DataFrame, timestamp_col: str, *tables: Table
) -> list[DataFrame]:
    """Read the rows of `tables` loaded from the feed's batches, scanning only the feed's event date partitions."""
    event_dates, load_dates = feed.selectExpr(
        f"collect_set(string(date({timestamp_col})))", "collect_set(load_date)"
    ).first()
    return [
        Days.of(load_dates).filter(store.read(table, set(event_dates)), "load_date")
        for table in tables
    ]
