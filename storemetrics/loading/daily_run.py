"""Scheduled daily job: load pending days, run alert checks and report on completed weeks.

Each stage is idempotent and commits its tables atomically, and the cursor advances last. After a
failure at any point, the next run reprocesses the same days without losing or duplicating data.

Each day is evaluated on the facts delivered as of that day, and each week as of its last day.
A backlog can therefore be processed in one pass with the same result as running day by day.
"""

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.alerts.checks import raise_alerts
from storemetrics.functions.figures import zero_if_null
from storemetrics.loading.feeds import Feeds
from storemetrics.loading.intake import validate_feeds
from storemetrics.operators.calendar import Days, parse_date
from storemetrics.plans.activity import events
from storemetrics.plans.kpis import compute_daily_kpis, with_empty_days
from storemetrics.plans.sales import sold_items
from storemetrics.reports.archive import archive_reports, read_section
from storemetrics.reports.sections import build_reports
from storemetrics.reports.weeks import CYCLE_START, Weeks
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop, extend_loaded_days
from storemetrics.sources.store import Store
from storemetrics.sources.tables import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, VIEWS, Table

logger = logging.getLogger(__name__)

DAILY_RUNS = Table(
    "daily_runs",
    "date date, dau bigint, orders bigint, conversion_pct double, revenue decimal(38,2), alerts int,"
    " period string, wau bigint, week_revenue decimal(38,2)",
    key=("date",),
)
CURSOR_KEY = "daily_run.next_day"
# An explicit start date is persisted so that later runs also skip earlier load dates.
_START_DATE_KEY = "daily_run.start_date"


def scheduled_daily_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    max_days: int | None = None,
    start_date: date | None = None,
    cycle_start: date = CYCLE_START,
) -> DataFrame:
    """Process the days from the saved cursor to the feeds' latest load date, limited to `max_days` if set.

    A missing, blank or invalid cursor falls back to `start_date`, which defaults to the feeds' earliest load
    date. Late-arriving files for a processed day are loaded, but its results are not recomputed. Returns one row
    per day processed so far, with its KPIs, alert count and, if it ends a week, that week's period, WAU and revenue.
    """
    store = Shop.for_loading(
        spark, data_dir, store_dir, CUSTOMERS, PRODUCTS, VIEWS, ORDERS, ITEMS
    ).store
    feeds = daily_feeds(store, data_dir)

    def run_stage(stage: Callable, days: Days, *args):
        """Run a stage, retrying once on failure against the store's current state."""
        try:
            return stage(Shop(spark, store.folder), days, *args)
        except Exception:
            logger.exception(
                "Stage %s failed for %s to %s; retrying once",
                stage.__name__,
                days.first,
                days.last,
            )
            return stage(Shop(spark, store.folder), days, *args)

    if load_dates := feeds.load_dates():
        start_date = start_date or parse_date(
            store.note(_START_DATE_KEY), fallback=None
        )
        days = _pending_days(store, load_dates, start_date, max_days)
        run_stage(
            load_valid_rows,
            Days(min(start_date or load_dates.first, days.first), days.last),
            feeds,
        )
        if days.first <= days.last:
            checked_kpis = run_stage(_check, days)
            summaries = run_stage(_report, days, cycle_start)
            run_stage(_advance, days, checked_kpis, summaries, start_date)
    return Store(spark, store.folder).read(DAILY_RUNS).orderBy("date")


def daily_feeds(store: Store, data_dir: str) -> Feeds:
    """Return the daily run's feeds, which track the data that `load_valid_rows` has not yet ingested."""
    return Feeds(store, data_dir, "daily_run")


def load_valid_rows(shop: Shop, days: Days, feeds: Feeds) -> None:
    """Ingest pending data for these load dates, writing valid rows to the fact tables and quarantining the rest."""
    pending_dates = feeds.waiting_dates(days)
    loaded_days = shop.loaded_days()
    if pending_dates or (
        days.first <= days.last
        and (loaded_days is None or loaded_days.last < days.last)
    ):
        with shop.store.change() as transaction:
            if pending_dates:
                validate_feeds(shop, *feeds.waiting(days)).write(transaction)
                feeds.mark_taken(transaction, days)
            extend_loaded_days(transaction, days)


def _pending_days(
    store: Store, load_dates: Days, start_date: date | None, max_days: int | None
) -> Days:
    """Return the date range to process. If nothing is pending, its last day precedes its first."""
    first = parse_date(store.note(CURSOR_KEY), fallback=start_date or load_dates.first)
    return Days(
        first,
        (
            load_dates.last
            if max_days is None
            else min(load_dates.last, first + timedelta(max_days - 1))
        ),
    )


def _check(shop: Shop, days: Days) -> DataFrame:
    activity, sales = _facts_as_of(shop.during(days), lambda day: day)
    kpis = materialize(with_empty_days(compute_daily_kpis(activity, sales), days))
    with shop.store.change() as transaction:
        alerts = raise_alerts(transaction, kpis, days)
    alert_counts = alerts.groupBy(F.col("alert_date").alias("date")).count()
    return kpis.join(alert_counts, "date", "left").withColumn(
        "alerts", zero_if_null("count")
    )


def _report(shop: Shop, days: Days, cycle_start: date) -> DataFrame:
    if weeks := Weeks.closing_in(days, cycle_start):
        activity, sales = _facts_as_of(shop.during(weeks.days), weeks.end_of)
        baseline_activity, _ = _facts_as_of(
            shop.during(weeks.with_previous.days), lambda day: weeks.end_of(day) + 7
        )
        reports = build_reports(
            weeks, activity, sales, shop.customers, compared_with=baseline_activity
        )
        with shop.store.change() as transaction:
            archive_reports(transaction, weeks, reports)
    return read_section(shop.store, weeks.periods, "summary")


def _advance(
    shop: Shop,
    days: Days,
    checked: DataFrame,
    summaries: DataFrame,
    start_date: date | None,
) -> None:
    weekly_kpis = summaries.selectExpr(
        "end_date AS date", "period", "wau", "total_revenue AS week_revenue"
    )
    with shop.store.change() as transaction:
        transaction.upsert(DAILY_RUNS, checked.join(weekly_kpis, "date", "left"))
        transaction.note(CURSOR_KEY, str(days.last + timedelta(1)))
        transaction.note(_START_DATE_KEY, start_date and str(start_date))


def _facts_as_of(
    shop: Shop, get_cutoff: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the activity and sales delivered on or before the cutoff for their event date."""

    def drop_late_rows(facts: DataFrame, timestamp_col: str) -> DataFrame:
        return facts.filter(
            F.col("load_date").isNull()
            | (F.col("load_date") <= get_cutoff(F.to_date(timestamp_col)))
        )

    views = drop_late_rows(shop.views, "view_timestamp")
    orders = drop_late_rows(shop.orders, "order_timestamp")
    return events(views, orders), sold_items(orders, shop.items, shop.products)
