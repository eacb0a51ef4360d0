"""Remove duplicates left in a store by retried loads, and recompute the affected downstream data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.alerts.checks import raise_alerts
from storemetrics.alerts.rules import built_in_rules, verdicts
from storemetrics.loading.history import replayed_views, rewrite_days
from storemetrics.operators.calendar import Days
from storemetrics.plans.kpis import shop_kpis
from storemetrics.quality.duplicates import replayed_orders
from storemetrics.reports.archive import archive_reports
from storemetrics.reports.weekly import shop_reports
from storemetrics.reports.weeks import CYCLE_START, Weeks
from storemetrics.scratch import materialize
from storemetrics.session import run_concurrently
from storemetrics.sources.shop import Shop, record_last_id
from storemetrics.sources.store import collect_partition_values
from storemetrics.sources.tables import (
    CUSTOMERS,
    FACTS,
    PRODUCTS,
    REMOVED_ORDERS,
    REMOVED_VIEWS,
    STORED_ITEMS,
    STORED_ORDERS,
    STORED_VIEWS,
    Table,
)

_REMOVED_COUNTS_DDL = (
    "date date, removed_views bigint, removed_orders bigint, removed_items bigint"
)
# Checkpoint of the days whose facts are deduplicated but whose metrics are not yet restated.
_REPAIRED_DAYS = Table(
    "repaired_days",
    f"{_REMOVED_COUNTS_DDL}, revenue_before decimal(38,2), alerts_before int",
    ("date",),
)
RESTATED_KPIS = Table(
    "restated_kpis",
    f"{_REMOVED_COUNTS_DDL}, dau bigint, orders bigint, conversion_pct double, revenue decimal(38,2),"
    " removed_revenue decimal(38,2), alerts_before int, alerts_after int",
    key=("date",),
)


def repair_and_restate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cycle_start: date = CYCLE_START,
) -> DataFrame:
    """Deduplicate stored views, orders and items, and restate the KPIs, alerts and reports of the affected days.

    The lowest id in each duplicate group is kept, and the removed rows are logged against it. Returns the removed
    counts and restated KPIs per affected day. If interrupted between the two steps, a rerun only does the restatement.
    """
    shop = Shop.for_loading(spark, data_dir, store_dir, CUSTOMERS, PRODUCTS, *FACTS)
    pending_dates = collect_partition_values(shop.store.read(_REPAIRED_DAYS), "date")
    affected_days = Days.of(pending_dates) if pending_dates else _repair(shop)
    if affected_days.only:
        _restate_kpis(shop, affected_days, cycle_start)
    return affected_days.filter(shop.store.read(RESTATED_KPIS), "date")


def _repair(shop: Shop) -> Days:
    duplicate_views, duplicate_orders, *last_ids = run_concurrently(
        shop.spark,
        partial(replayed_views, shop),
        partial(_find_replayed_orders, shop),
        *(partial(shop.last_id, table) for table in FACTS),
    )
    removed_counts = (
        duplicate_views.selectExpr(
            "event_date AS date", "1 AS views", "0 AS orders", "0 AS items"
        )
        .union(duplicate_orders.selectExpr("event_date", "0", "1", "items"))
        .groupBy("date")
        .agg(
            *(
                F.sum(metric).alias(f"removed_{metric}")
                for metric in ("views", "orders", "items")
            )
        )
    )
    affected_days = Days.of(collect_partition_values(removed_counts, "date"))
    if affected_days.only:
        kpis_before = _with_alert_count(
            shop_kpis(shop.during(affected_days)), "alerts_before"
        )
        transforms = {
            STORED_VIEWS: lambda df: df.join(duplicate_views, "id", "left_anti"),
            STORED_ORDERS: lambda df: df.join(duplicate_orders, "id", "left_anti"),
            STORED_ITEMS: lambda df: df.join(
                duplicate_orders.selectExpr("id AS order_id"), "order_id", "left_anti"
            ),
        }
        with shop.store.change() as change:
            rewrite_days(change, affected_days, transforms)
            change.append(REMOVED_VIEWS, duplicate_views)
            change.append(REMOVED_ORDERS, duplicate_orders)
            change.replace(
                _REPAIRED_DAYS,
                removed_counts.join(
                    kpis_before.withColumnRenamed("revenue", "revenue_before"), "date"
                ),
            )
            for table, last_id in zip(FACTS, last_ids):
                record_last_id(change, table, last_id)
    return affected_days


def _find_replayed_orders(shop: Shop) -> DataFrame:
    duplicates = replayed_orders(shop.spark, shop.store.folder).join(
        shop.orders, F.expr("order_id = id")
    )
    return materialize(
        duplicates.selectExpr(
            "id", "original_id AS kept_id", "basket_key", "date AS event_date", "items"
        )
    )


def _restate_kpis(shop: Shop, days: Days, cycle_start: date) -> None:
    kpis = materialize(shop_kpis(shop.during(days)))
    restated = _with_alert_count(kpis, "alerts_after").join(
        shop.store.read(_REPAIRED_DAYS), "date"
    )
    closed_weeks = Weeks.closing_in(shop.elapsed(), cycle_start)
    affected_weeks = Weeks(
        tuple(end for end in closed_weeks.ends if Weeks((end,)).days.only & days.only)
    )
    with shop.store.change() as change:
        change.upsert(
            RESTATED_KPIS,
            restated.withColumn("removed_revenue", F.expr("revenue_before - revenue")),
        )
        raise_alerts(change, kpis, days)
        if affected_weeks:
            archive_reports(change, affected_weeks, shop_reports(shop, affected_weeks))
        change.retire(_REPAIRED_DAYS, {None})


def _with_alert_count(kpis: DataFrame, output_col: str) -> DataFrame:
    rule_results = verdicts(
        kpis.select("*", F.struct("*").alias("day")), built_in_rules(kpis.sparkSession)
    )
    return (
        rule_results.groupBy("day")
        .agg(F.count_if("breached").alias(output_col))
        .select("day.*", output_col)
    )
