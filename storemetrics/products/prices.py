"""Price history reconstructed from purchase prices, since the catalogue stores only the current price."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.plans.sales import ordered_items
from storemetrics.sources.shop import Shop


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each product's consecutive sale days with the same price into validity periods.

    `valid_to` is exclusive, and null for the latest period. The daily price is the most frequently paid one,
    with ties going to the highest, which filters out occasional coupon discounts.
    """
    shop = Shop(spark, data_dir)
    daily_prices_df = (
        ordered_items(shop.orders, shop.items)
        .groupBy("product_id", "date", "price_at_purchase")
        .count()
        .groupBy("product_id", "date")
        .agg(
            F.max(F.struct("count", "price_at_purchase"))["price_at_purchase"].alias(
                "price"
            )
        )
    )
    product_window = Window.partitionBy("product_id")
    price_changed = ~F.col("price").eqNullSafe(
        F.lag("price").over(product_window.orderBy("date"))
    )
    periods_df = (
        daily_prices_df.withColumn("repriced_on", F.when(price_changed, F.col("date")))
        .withColumn(
            "valid_from", F.max("repriced_on").over(product_window.orderBy("date"))
        )
        .groupBy("product_id", "valid_from", "price")
        .agg(F.count("*").cast("int").alias("sale_days"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(product_window.orderBy("valid_from"))
        )
    )
    return periods_df.join(
        shop.products.selectExpr("id AS product_id", "price AS listed"), "product_id"
    ).selectExpr(
        "product_id",
        "valid_from",
        "valid_to",
        "price",
        "sale_days",
        "price = listed AS matches_catalog",
    )
