"""Alert re-evaluation for late-arriving facts: each load can also raise or clear alerts for earlier days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.alerts.checks import replace_digests
from storemetrics.alerts.rules import (
    breaches,
    built_in_rules,
    digests,
    verdicts,
    with_messages,
)
from storemetrics.functions.figures import zero_if_null
from storemetrics.loading.daily_run import daily_feeds, load_valid_rows
from storemetrics.operators.calendar import Days, date_spine
from storemetrics.plans.activity import events
from storemetrics.plans.kpis import conversion_pct
from storemetrics.plans.sales import with_revenue
from storemetrics.scratch import materialize
from storemetrics.sources.logs import log_once
from storemetrics.sources.shop import Shop
from storemetrics.sources.store import Store
from storemetrics.sources.tables import CUSTOMERS, FACTS, PRODUCTS, Table

ALERT_CHANGES = Table(
    "alert_changes",
    "id bigint, run_date date, alert_date date, alert_type string, event string, value double, threshold double,"
    " alert_message string, created_at timestamp_ntz",
    key=("run_date", "alert_date", "alert_type"),
)
_RESULT = [*ALERT_CHANGES.key, "event", "value", "threshold"]
# Checkpoint keys: the next run date to evaluate and the last fully processed store version.
_NEXT_RUN = "follow_up.next_run"
_SEEN_VERSION = "follow_up.seen_version"


def alert_follow_up(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load pending feed dates, re-evaluate alerts as of each load, and return the full alert change log."""
    shop = Shop.for_loading(spark, data_dir, store_dir, CUSTOMERS, PRODUCTS, *FACTS)
    feeds = daily_feeds(shop.store, data_dir)
    if load_dates := feeds.load_dates():
        load_valid_rows(shop, load_dates, feeds)
    check_loaded_days(spark, shop.store.folder)
    return Store(spark, shop.store.folder).read(ALERT_CHANGES).select(_RESULT)


def check_loaded_days(
    spark: SparkSession, store_dir: str, day: date | None = None
) -> DataFrame:
    """Log the alerts "raised" or "cleared" by each load up to `day` (default: the latest load date).

    For each load, its date and all earlier loaded dates are evaluated against the facts received so far, and their
    digests are updated. Only dates with new facts are read. Returns the state changes logged for `day`.
    """
    shop = Shop(spark, store_dir)
    store = shop.store
    loaded_days = shop.loaded_days()
    if loaded_days is None:
        return ALERT_CHANGES.empty(spark).select(_RESULT)
    run_dates = Days(
        date.fromisoformat(store.note(_NEXT_RUN, str(loaded_days.first))),
        min(day or loaded_days.last, loaded_days.last),
    )
    if run_dates.first <= run_dates.last:
        changed_days = set().union(
            *(store.partitions(table, store.note(_SEEN_VERSION, -1)) for table in FACTS)
        )
        days_to_check = Days.of(
            [
                *run_dates.each(),
                *(
                    d
                    for d in changed_days
                    if d in Days(loaded_days.first, run_dates.last)
                ),
            ]
        )
        kpis = materialize(_kpis_as_of_run_dates(shop.during(days_to_check), run_dates))
        rules = built_in_rules(spark)
        with store.change() as txn:
            log_once(
                txn,
                ALERT_CHANGES,
                _alert_state_changes(verdicts(kpis, rules), store.read(ALERT_CHANGES)),
                "created_at",
            )
            replace_digests(
                txn,
                days_to_check,
                rules,
                digests(with_messages(breaches(kpis.filter("is_latest"), rules))),
            )
            txn.note(_NEXT_RUN, str(run_dates.last + timedelta(1)))
            if run_dates.last == loaded_days.last:
                txn.note(_SEEN_VERSION, store.version)
    return (
        store.read(ALERT_CHANGES)
        .filter(F.col("run_date") == run_dates.last)
        .select(_RESULT)
    )


def _kpis_as_of_run_dates(shop: Shop, run_dates: Days) -> DataFrame:
    """Compute each day's KPIs as of every run date that added facts for it, in a single pass over all runs."""

    def with_run_date(facts: DataFrame) -> DataFrame:
        run_date = F.greatest("load_date", "date", F.lit(run_dates.first))
        return facts.withColumn("run_date", run_date).filter(
            F.col("run_date") <= run_dates.last
        )

    by_customer = with_run_date(events(shop.views, shop.orders, "load_date")).groupBy(
        "date", "run_date", "customer_id"
    )
    is_first_seen = F.col("run_date") == F.min("run_date").over(
        Window.partitionBy("date", "customer_id")
    )
    traffic = by_customer.agg(
        F.sum("views").alias("views"), F.sum("orders").alias("orders")
    ).withColumn("dau", (is_first_seen & F.isnotnull("customer_id")).cast("int"))
    orders = with_run_date(
        shop.orders.selectExpr(
            "id AS order_id", "date(order_timestamp) AS date", "load_date"
        )
    )
    sales = with_revenue(
        shop.items.drop("load_date").join(orders, "order_id"), shop.products
    )
    calendar = with_run_date(
        shop.days.filter(date_spine(shop.spark, shop.days), "date").withColumn(
            "load_date", F.col("date")
        )
    )

    metrics = ("dau", "views", "orders", "revenue")
    running_window = Window.partitionBy("date").orderBy("run_date")
    return (
        traffic.unionByName(sales, allowMissingColumns=True)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("date", "run_date")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumns(
            {name: zero_if_null(F.sum(name).over(running_window)) for name in metrics}
        )
        .select(
            "*",
            conversion_pct(),
            F.lead("run_date").over(running_window).isNull().alias("is_latest"),
        )
    )


def _alert_state_changes(evaluations: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the rule evaluations that change an alert's state, starting from its last logged state."""
    alert_key = ["alert_date", "alert_type"]
    logged_state = change_log.groupBy(alert_key).agg(
        (F.max_by("event", "run_date") == "raised").alias("standing")
    )
    was_breached = F.coalesce(
        F.lag("breached").over(Window.partitionBy(alert_key).orderBy("run_date")),
        "standing",
        F.lit(False),
    )
    transitions = (
        evaluations.join(logged_state, alert_key, "left")
        .withColumn("before", was_breached)
        .filter("breached != before")
    )
    cleared_message = F.format_string(
        "%s is no longer below its floor: %s", "alert_type", "value_text"
    )
    return with_messages(transitions).withColumns(
        {
            "event": F.expr("if(breached, 'raised', 'cleared')"),
            "alert_message": F.when(
                F.col("breached"), F.col("alert_message")
            ).otherwise(cleared_message),
        }
    )
