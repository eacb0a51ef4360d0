"""Sales by customer city. City names are matched exactly, and anonymous orders are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.functions.dates import week_start
from storemetrics.functions.figures import money_sum, ratio
from storemetrics.operators.calendar import explode_by_grain
from storemetrics.plans.activity import with_city
from storemetrics.plans.sales import city_stats, sold_items
from storemetrics.sources.shop import Shop


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily, weekly and monthly revenue, omitting periods in which it had no sales."""
    shop = Shop(spark, data_dir)
    sales = with_city(
        sold_items(shop.orders, shop.items, shop.products), shop.customers
    )
    revenue = money_sum("revenue").alias("revenue")
    return (
        explode_by_grain(sales.groupBy("date", "city").agg(revenue))
        .groupBy("grain", "period_start", "city")
        .agg(revenue)
    )


def weekly_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's buyers, revenue, share of all cities' revenue and rank per calendar week."""
    shop = Shop(spark, data_dir)
    sales = sold_items(shop.orders, shop.items, shop.products).withColumn(
        "week_start", week_start("date")
    )
    share = ratio(
        F.col("revenue"), F.sum("revenue").over(Window.partitionBy("week_start"))
    )
    return city_stats(sales, shop.customers, "week_start").select(
        "week_start",
        "city",
        "active_users",
        "revenue",
        share.alias("revenue_share"),
        "city_rank",
    )
