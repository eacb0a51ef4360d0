"""Daily KPI table, updated incrementally from new and late-arriving facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.operators.calendar import Days
from storemetrics.operators.keys import anti_join_null_safe
from storemetrics.plans.activity import events
from storemetrics.plans.deliveries import (
    DELIVERY_DDL,
    DELIVERY_KEY,
    delivered_baskets,
    delivered_views,
    union_feeds,
)
from storemetrics.plans.kpis import compute_daily_kpis
from storemetrics.plans.sales import basket_sales, sold_items
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop
from storemetrics.sources.store import Store, collect_partition_values
from storemetrics.sources.tables import BASKET_FEED, VIEW_FEED, Table, read_table

KPI_TABLE = Table(
    "kpi_table",
    "date date, dau bigint, views bigint, orders bigint, conversion_pct double, revenue decimal(38,2),"
    " action string",
    key=("date",),
)
# Distinct user counts aren't additive, so recomputing a day requires its previously ingested feed rows.
INGESTED_FACTS = Table(
    "kpi_table_fed_facts", DELIVERY_DDL, key=DELIVERY_KEY, partition="date"
)


def kpi_table_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the stored KPI table from the feeds, recomputing only the affected days.

    The first run builds the table from the shop's facts. `action` records the source of each day's facts:
    "kept" for the shop's tables only, "inserted" for feeds only, and "restated" for both.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, store_dir)
    if not store.has(KPI_TABLE):
        with store.change() as txn:
            txn.replace(
                KPI_TABLE,
                _compute_kpis(shop, INGESTED_FACTS.empty(spark)).withColumn(
                    "action", F.lit("kept")
                ),
            )
    feeds = union_feeds(
        read_table(spark, data_dir, VIEW_FEED), read_table(spark, data_dir, BASKET_FEED)
    )
    apply_deliveries(shop, store, feeds)
    return store.read(KPI_TABLE)


def apply_deliveries(shop: Shop, store: Store, batch: DataFrame) -> None:
    """Recompute KPIs for the days in `batch`. Rows with no timestamp and already ingested rows have no effect."""
    incoming = materialize(batch.filter("date IS NOT NULL").distinct())
    affected_days = Days.of(collect_partition_values(incoming, "date"))
    existing_facts = store.read(INGESTED_FACTS, affected_days)
    new_facts = anti_join_null_safe(incoming, existing_facts, DELIVERY_KEY)
    previous_actions = store.read(KPI_TABLE).select(
        "date", F.col("action").alias("was")
    )
    action = F.when(F.col("was").isin("kept", "restated"), "restated").otherwise(
        "inserted"
    )
    updated_kpis = _compute_kpis(
        shop.during(affected_days), existing_facts.unionByName(new_facts)
    ).join(previous_actions, "date", "left")
    with store.change() as txn:
        txn.append(INGESTED_FACTS, new_facts)
        txn.upsert(KPI_TABLE, updated_kpis.withColumn("action", action))


def _compute_kpis(shop: Shop, feed_facts: DataFrame) -> DataFrame:
    """Compute daily KPIs from the shop's facts and `feed_facts`, counting only positive quantities in both."""
    baskets = delivered_baskets(feed_facts)
    stored_sales = sold_items(
        shop.orders, shop.items.filter("quantity > 0"), shop.products
    )
    return compute_daily_kpis(
        events(shop.views, shop.orders).unionByName(
            events(delivered_views(feed_facts), baskets)
        ),
        stored_sales.unionByName(
            basket_sales(baskets, shop.products), allowMissingColumns=True
        ),
    )
