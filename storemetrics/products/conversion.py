"""Conversion rates based on unique customers rather than events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.functions.figures import percent
from storemetrics.plans.sales import ordered_items
from storemetrics.sources.shop import Shop


def product_viewer_conversion(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compute the percentage of each product's viewers who ordered it less than `days` days after a view.

    Events are grouped into time buckets of `days` days, keeping only the first and last view and order per
    customer, product and bucket. A viewer converted if an order follows a view in the same bucket, or if a
    bucket's first order is less than `days` days after the previous bucket's last view.
    """
    shop = Shop(spark, data_dir)
    key_cols = ["product_id", "customer_id"]
    views_df = shop.views.selectExpr(*key_cols, "view_timestamp AS viewed")
    orders_df = ordered_items(shop.orders, shop.items).selectExpr(
        *key_cols, "order_timestamp AS ordered"
    )
    time_bucket = F.floor(
        F.unix_date(F.to_date(F.coalesce("viewed", "ordered"))) / days
    )
    buckets_df = (
        views_df.unionByName(orders_df, allowMissingColumns=True)
        .dropna(subset=key_cols)
        .groupBy(*key_cols, time_bucket.alias("stretch"))
        .agg(
            F.min("viewed").alias("first_view"),
            F.max("viewed").alias("last_view"),
            F.min("ordered").alias("first_order"),
            F.max("ordered").alias("last_order"),
        )
    )
    time_to_order = F.col("first_order") - F.lag("last_view").over(
        Window.partitionBy(key_cols).orderBy("stretch")
    )
    is_converted = (F.col("first_view") <= F.col("last_order")) | (
        time_to_order < F.make_dt_interval(F.lit(days))
    )
    counts_df = (
        buckets_df.withColumn("in_time", is_converted)
        .groupBy(key_cols)
        .agg(
            F.count("first_view").alias("viewing_stretches"),
            F.bool_or("in_time").alias("converted"),
        )
        .groupBy("product_id")
        .agg(
            F.count_if(F.col("viewing_stretches") > 0).alias("viewers"),
            F.count_if("converted").alias("converted"),
        )
    )
    return (
        shop.products.selectExpr("id AS product_id")
        .join(counts_df, "product_id", "left")
        .fillna(0, ["viewers", "converted"])
        .withColumn("conversion_pct", percent(F.col("converted"), F.col("viewers")))
    )
