"""Order, conversion and revenue trends, and revenue broken down by the dashboard filter dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.functions.dates import month_start
from storemetrics.functions.figures import money_sum
from storemetrics.operators.calendar import explode_by_grain
from storemetrics.plans.activity import events, with_city
from storemetrics.plans.catalogue import with_name
from storemetrics.plans.kpis import conversion_pct
from storemetrics.plans.sales import with_revenue, sold_items
from storemetrics.sources.shop import Shop


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by day, week and month. Orders without items are still counted."""
    shop = Shop(spark, data_dir)
    daily_orders = shop.orders.groupBy(
        F.to_date("order_timestamp").alias("date")
    ).count()
    sales = sold_items(shop.orders, shop.items, shop.products)
    daily_totals = daily_orders.join(
        sales.groupBy("date").agg(F.sum("revenue").alias("revenue")), "date", "left"
    )
    return (
        explode_by_grain(daily_totals)
        .groupBy("grain", "period_start")
        .agg(F.sum("count").alias("orders"), money_sum("revenue").alias("revenue"))
    )


def conversion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate (orders per 100 views) by day, week and month from each period's totals."""
    shop = Shop(spark, data_dir)
    aggs = F.sum("views").alias("views"), F.sum("orders").alias("orders")
    daily_totals = events(shop.views, shop.orders).groupBy("date").agg(*aggs)
    return (
        explode_by_grain(daily_totals)
        .groupBy("grain", "period_start")
        .agg(*aggs)
        .select("*", conversion_pct())
    )


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, units and exact order and buyer counts for every grouping set of month, city and category.

    `level` is a bitmask of the rolled-up dimensions: 4 for month, 2 for city and 1 for category. A cube with two
    distinct counts would expand every item into 24 rows. Since an order has one month and a buyer has one city,
    plain counts suffice if categories are rolled up per order, months per buyer, and cities last.
    """
    shop = Shop(spark, data_dir)
    aggs = F.sum("units").alias("units"), money_sum("revenue").alias("revenue")
    order_lines = with_name(
        with_revenue(shop.items, shop.products), shop.categories, "category"
    ).selectExpr("0 AS level", "order_id", "category", "quantity AS units", "revenue")
    order_headers = shop.orders.select(
        F.col("id").alias("order_id"),
        "customer_id",
        month_start("order_timestamp").alias("month_start"),
    )
    per_order = (
        _with_rollup_rows(order_lines, "category", 1)
        .groupBy("level", "order_id", "category")
        .agg(*aggs)
    )
    per_buyer = (
        _with_rollup_rows(per_order.join(order_headers, "order_id"), "month_start", 4)
        .groupBy("level", "customer_id", "month_start", "category")
        .agg(F.count("*").alias("orders"), *aggs)
    )
    return (
        _with_rollup_rows(with_city(per_buyer, shop.customers, "left"), "city", 2)
        .groupBy("level", "month_start", "city", "category")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("customer_id").alias("buyers"),
            *aggs
        )
    )


def _with_rollup_rows(df: DataFrame, column: str, level_bit: int) -> DataFrame:
    """Return each row plus a rollup copy with `column` set to null and `level_bit` added to its level."""
    expanded = df.withColumn("_flag", F.explode(F.lit([0, level_bit])))
    rollup_cols = {
        column: F.when(F.col("_flag") == 0, F.col(column)),
        "level": F.col("level") + F.col("_flag"),
    }
    return expanded.withColumns(rollup_cols).drop("_flag")
