"""Popularity rankings for categories, brands and products, ordered by units sold and then by views."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.functions.dates import month_start, week_start
from storemetrics.functions.figures import MONEY, money_sum, ratio, zero_if_null
from storemetrics.operators.ordering import with_running_values
from storemetrics.plans.catalogue import product_demand, with_name
from storemetrics.plans.sales import ordered_items
from storemetrics.sources.shop import Shop


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories within each month. Products with no known category are ranked as one null group."""
    shop = Shop(spark, data_dir)
    demand = product_demand(shop, month_start("date").alias("month_start"))
    return _rank_by_popularity(
        with_name(demand, shop.categories, "category"), "month_start", "category"
    )


def brand_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands over the full history ("all") and in the latest report week ("last_week")."""
    shop = Shop(spark, data_dir)
    aggs = (F.sum(name).alias(name) for name in ("views", "units", "revenue"))
    # Unknown products and orders without items have no brand, but they may determine the latest date.
    daily_demand = (
        product_demand(shop, F.col("date"), "left")
        .unionByName(
            shop.orders.select(F.to_date("order_timestamp").alias("date")),
            allowMissingColumns=True,
        )
        .groupBy("date", "brand_id", F.isnotnull("id").alias("stored"))
        .agg(*aggs)
        .withColumn(
            "recent", F.col("date") > F.max("date").over(Window.partitionBy()) - 7
        )
    )
    periods = F.when(F.col("recent"), F.lit(["all", "last_week"])).otherwise(
        F.lit(["all"])
    )
    demand = with_name(daily_demand.filter("stored"), shop.brands, "brand")
    return _rank_by_popularity(
        demand.withColumn("period", F.explode(periods)), "period", "brand"
    )


def top_products_by_category(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top `places` products per category and week, breaking ties by lowest product id.

    Spark applies the limit before the shuffle, so even a large category shuffles only `places` rows per task.
    """
    shop = Shop(spark, data_dir)
    demand = product_demand(shop, week_start("date").alias("week_start"))
    rank_window = Window.partitionBy("week_start", "category").orderBy(
        F.desc("units"), F.desc("views"), "product_id"
    )
    return (
        with_name(demand, shop.categories, "category")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "week_start",
            "category",
            "place",
            "product_id",
            "product_name",
            "units",
            "views",
        )
    )


def product_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with each product's share and cumulative share of the total."""
    shop = Shop(spark, data_dir)
    units_sold = (
        ordered_items(shop.orders, shop.items)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    product_revenue = (
        shop.products.withColumnRenamed("id", "product_id")
        .join(units_sold, "product_id", "left")
        .select(
            "product_id",
            (F.col("price") * zero_if_null("units")).cast(MONEY).alias("revenue"),
        )
    )
    revenue = F.col("revenue")
    ranked = with_running_values(
        product_revenue,
        [revenue.desc(), "product_id"],
        sums={"products_ahead": F.lit(1), "revenue_ahead": revenue},
    )
    total_revenue = ranked.agg(F.sum("revenue")).scalar()
    return ranked.select(
        "product_id",
        (F.col("products_ahead") + 1).alias("place"),
        "revenue",
        ratio(revenue, total_revenue).alias("share"),
        ratio(F.col("revenue_ahead") + revenue, total_revenue).alias("running_share"),
    )


def _rank_by_popularity(
    demand: DataFrame, period_col: str, group_col: str
) -> DataFrame:
    totals = demand.groupBy(period_col, group_col).agg(
        F.sum("views").alias("views"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
    )
    rank_window = Window.partitionBy(period_col).orderBy(
        F.desc("units"), F.desc("views")
    )
    return totals.withColumn("popularity_rank", F.rank().over(rank_window))
