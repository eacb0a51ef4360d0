"""Sales transformations. Revenue is always quantity times the current catalogue price, never the price paid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemetrics.functions.figures import money_sum
from storemetrics.plans.activity import with_city


def ordered_items(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Inner-join items to their orders, adding the order's customer, timestamp and date."""
    headers_df = orders_df.selectExpr(
        "id AS order_id",
        "customer_id",
        "order_timestamp",
        "date(order_timestamp) AS date",
    )
    lines_df = items_df.selectExpr(
        "id AS item_id", "order_id", "product_id", "quantity", "price_at_purchase"
    )
    return lines_df.join(headers_df, "order_id")


def with_revenue(
    lines_df: DataFrame, products_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the product's price, category and brand, and compute each line's `revenue`."""
    catalogue_df = products_df.selectExpr(
        "id AS product_id", "price", "category_id", "brand_id"
    )
    return lines_df.join(catalogue_df, "product_id", how).withColumn(
        "revenue", F.col("price") * F.col("quantity")
    )


def sold_items(
    orders_df: DataFrame, items_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return the items with a matching order and product, on which all revenue metrics are based.

    Both joins read directly from shuffles, so AQE can split partitions skewed by a large order or a bestseller.
    """
    return with_revenue(ordered_items(orders_df, items_df), products_df)


def basket_lines(baskets_df: DataFrame) -> DataFrame:
    """Explode baskets into one row per item, with a 1-based `item_no`. An empty basket gets one row numbered 0."""
    exploded_df = baskets_df.select(
        "*", F.posexplode_outer("items").alias("_position", "_item")
    )
    lines_df = exploded_df.selectExpr(
        "*", "coalesce(_position + 1, 0) AS item_no", "_item.*"
    )
    return lines_df.drop("items", "_position", "_item")


def basket_sales(baskets_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return dated revenue lines for unvalidated baskets, keeping items with a known product and positive quantity."""
    lines_df = basket_lines(
        baskets_df.select(F.to_date("order_timestamp").alias("date"), "items")
    )
    return with_revenue(lines_df.filter("quantity > 0"), products_df)


def city_stats(sales_df: DataFrame, customers_df: DataFrame, period: str) -> DataFrame:
    """Compute buyers (as `active_users`), revenue and `city_rank` per `period` and city, breaking ties by name."""
    buyers_df = sales_df.groupBy(period, "customer_id").agg(
        F.sum("revenue").alias("revenue")
    )
    return (
        with_city(buyers_df, customers_df)
        .groupBy(period, "city")
        .agg(F.count("*").alias("active_users"), money_sum("revenue").alias("revenue"))
        .withColumn(
            "city_rank",
            F.row_number().over(
                Window.partitionBy(period).orderBy(F.desc("revenue"), "city")
            ),
        )
    )
