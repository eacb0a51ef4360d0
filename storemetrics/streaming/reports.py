"""Streaming weekly reports, generated as each week completes and refreshed for late-arriving facts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.operators.calendar import Days
from storemetrics.operators.keys import id_range_filter
from storemetrics.plans.activity import events
from storemetrics.plans.sales import with_revenue
from storemetrics.reports.archive import REPORTS, archive_reports
from storemetrics.reports.sections import build_reports
from storemetrics.reports.weeks import CYCLE_START, Weeks
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop
from storemetrics.sources.store import Change, Store, collect_partition_values
from storemetrics.sources.tables import ORDERS, VIEWS, Table, stream_table
from storemetrics.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

# Ingested facts pre-aggregated per customer, day and batch, which is all the reports need. Revenue is null where
# the customer bought no priced item.
INGESTED_ACTIVITY = Table(
    "weekly_reports_arrived",
    "customer_id bigint, views bigint, orders bigint, revenue decimal(38,2), date date",
    key=(),
    partition="date",
)


def stream_weekly_reports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    cycle_start: date = CYCLE_START,
) -> DataFrame:
    """Store and log a week's report once a later view or order arrives; replace it if late rows change it.

    Returns summary metrics for the archived reports.
    """

    def process_batch(change: Change, batch: DataFrame) -> None:
        shop = Shop(batch.sparkSession, data_dir)
        facts = batch.unionByName(
            _compute_order_revenue(shop, batch.filter("order_id IS NOT NULL")),
            allowMissingColumns=True,
        )
        totals = (F.sum(name).alias(name) for name in ("views", "orders", "revenue"))
        new_activity = materialize(facts.groupBy("customer_id", "date").agg(*totals))
        change.append(INGESTED_ACTIVITY, new_activity)
        if weeks := _find_weeks_to_refresh(
            change.store, collect_partition_values(new_activity, "date"), cycle_start
        ):
            input_days = weeks.with_previous.days
            activity = change.store.read(INGESTED_ACTIVITY, input_days).unionByName(
                input_days.filter(new_activity, "date")
            )
            archive_reports(
                change,
                weeks,
                build_reports(
                    weeks, activity, activity.dropna(subset="revenue"), shop.customers
                ),
            )

    views = stream_table(spark, data_dir, VIEWS, pace.max_files).withColumn(
        "order_id", F.lit(None).cast("bigint")
    )
    orders = stream_table(spark, data_dir, ORDERS, pace.max_files).withColumnRenamed(
        "id", "order_id"
    )
    store = run_stream(
        "weekly_reports",
        events(views, orders, "order_id").drop("time"),
        store_dir,
        process_batch,
        pace,
    )
    return (
        store.read(REPORTS)
        .groupBy("period")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("wau", "prev_wau", "orders", "total_revenue")
            ),
            F.count("city").alias("cities"),
        )
    )


def _find_weeks_to_refresh(
    store: Store, new_days: set[str], cycle_start: date
) -> Weeks:
    """Return the complete weeks whose report is missing or affected by `new_days`."""
    if not new_days:
        return Weeks()
    ingested_days = Days.of(store.partitions(INGESTED_ACTIVITY) | new_days)
    reported_periods = store.partitions(REPORTS)
    complete_weeks = Weeks.closing_in(
        Days(ingested_days.first, ingested_days.last - timedelta(1)), cycle_start
    )

    def is_up_to_date(week: Weeks) -> bool:
        return reported_periods.issuperset(week.periods) and new_days.isdisjoint(
            week.with_previous.days.only
        )

    return Weeks(
        tuple(end for end in complete_weeks.ends if not is_up_to_date(Weeks((end,))))
    )


def _compute_order_revenue(shop: Shop, orders: DataFrame) -> DataFrame:
    """Compute revenue for incoming orders. Items are looked up only on arrival, within those orders' id ranges."""
    items = shop.items.filter(id_range_filter(orders, "order_id", "date"))
    return with_revenue(items.join(orders, "order_id"), shop.products).select(
        "customer_id", "date", "revenue"
    )
