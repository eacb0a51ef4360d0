"""Full refresh of the dashboard serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.dashboards.users import USER_WINDOWS
from storemetrics.functions.figures import money_sum, zero_if_null
from storemetrics.operators.skew import (
    find_hot_keys_from_summary,
    salted_join,
    repartition_by_size,
)
from storemetrics.operators.trailing import trailing_distinct
from storemetrics.plans.activity import customer_days, events
from storemetrics.plans.catalogue import product_events, with_name
from storemetrics.plans.kpis import conversion_pct, compute_daily_kpis
from storemetrics.plans.sales import sold_items
from storemetrics.scratch import materialize
from storemetrics.sources.catalog import publish_catalog_version
from storemetrics.sources.shop import Shop
from storemetrics.sources.store import Store
from storemetrics.sources.tables import Table

# Partition by `day`, a copy of `date`, so that the data files contain every column an external reader needs.
DEMAND = Table(
    "dashboard_demand",
    "date date, city string, category string, brand string, views bigint, units bigint, revenue decimal(38,2),"
    " day date",
    key=("date", "city", "category", "brand"),
    partition="day",
)
DAILY = Table(
    "dashboard_daily",
    "date date, dau bigint, wau bigint, mau bigint, views bigint, orders bigint, conversion_pct double,"
    " revenue decimal(38,2)",
    key=("date",),
)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild both dashboard tables, commit them atomically, and return the demand table.

    `DEMAND` serves the popularity and city dashboards; `DAILY` serves users, sales and conversion. External
    tools find the current table paths in the latest file in ``<store_dir>/catalog``.
    """
    store = Store(spark, store_dir)
    tables = dashboard_tables(Shop(spark, data_dir))
    with store.change() as txn:
        for table, df in tables.items():
            txn.replace(table, df)
    entries = (
        {"table_name": table.name, "path": path}
        for table in tables
        for path in store.live_folders(table)
    )
    publish_catalog_version(spark, store.folder, entries)
    return store.read(DEMAND).drop("day")


def dashboard_tables(shop: Shop) -> dict[Table, DataFrame]:
    """Build both dashboard tables, each from a single scan of the product views."""
    daily_activity = materialize(customer_days(events(shop.views, shop.orders)))
    return {
        DEMAND: _build_demand(shop, daily_activity),
        DAILY: _build_daily(shop, daily_activity),
    }


def _build_demand(shop: Shop, daily_activity: DataFrame) -> DataFrame:
    """Build the demand table, joining names only after aggregating the facts to a few rows per day and city.

    `daily_activity` is used to detect hot customer keys, including null (anonymous), that would overload one task.
    """
    hot_keys = find_hot_keys_from_summary(
        daily_activity, "customer_id", F.col("views") + F.col("orders")
    )
    row_count = shop.views.count() + shop.items.count()
    cities = shop.customers.select(F.col("id").alias("customer_id"), "city")
    aggs = (
        F.sum("views").alias("views"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
    )
    demand_by_id = (
        salted_join(product_events(shop), cities, "customer_id", hot_keys, row_count)
        .join(shop.products.withColumnRenamed("id", "product_id"), "product_id")
        .withColumn(
            "revenue", F.when(F.col("units") != 0, F.col("units") * F.col("price"))
        )
        .groupBy("date", "city", "category_id", "brand_id")
        .agg(*aggs)
    )
    enriched = with_name(
        with_name(demand_by_id, shop.categories, "category"), shop.brands, "brand"
    )
    return enriched.groupBy(*DEMAND.key).agg(*aggs).withColumn("day", F.col("date"))


def _build_daily(shop: Shop, daily_activity: DataFrame) -> DataFrame:
    """Build the daily KPI table. Repartitioning by customer saves the distinct counts another large shuffle."""
    daily_activity = repartition_by_size(
        daily_activity, ["customer_id"], daily_activity.count()
    )
    active_users = trailing_distinct(daily_activity, "customer_id", USER_WINDOWS)
    kpis = compute_daily_kpis(
        daily_activity, sold_items(shop.orders, shop.items, shop.products)
    )
    metrics = ("views", "orders", "revenue")
    return (
        active_users.join(kpis.select("date", *metrics), "date", "left")
        .withColumns({name: zero_if_null(name) for name in metrics})
        .select("*", conversion_pct())
    )
