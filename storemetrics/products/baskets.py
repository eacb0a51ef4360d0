"""Market basket analysis. A basket is the set of distinct catalogue products in an order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.functions.figures import ratio
from storemetrics.operators.cooccurrence import frequent_itemsets, top_cooccurring_items
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop


def products_bought_together(
    spark: SparkSession, data_dir: str, places: int = 5, min_orders: int = 2
) -> DataFrame:
    """Return the products most frequently bought with each product, with confidence and lift."""
    basket_items_df = _basket_members(Shop(spark, data_dir))
    total_baskets = basket_items_df.agg(F.count_distinct("basket")).scalar()
    confidence = ratio(F.col("baskets"), F.col("item_baskets"))
    return top_cooccurring_items(basket_items_df, min_orders, places).select(
        F.col("item").alias("product_id"),
        "place",
        F.col("companion").alias("companion_id"),
        F.col("baskets").alias("orders_together"),
        confidence.alias("confidence"),
        (confidence * total_baskets / F.col("companion_baskets")).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Find bundle candidates: all itemsets of two to `max_size` products in at least `min_orders` baskets."""
    return frequent_itemsets(
        _basket_members(Shop(spark, data_dir)), min_orders, max_size
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("orders"),
    )


def _basket_members(shop: Shop) -> DataFrame:
    basket_items_df = shop.items.selectExpr(
        "order_id AS basket", "product_id AS item"
    ).distinct()
    matched_df = basket_items_df.join(shop.orders, F.expr("basket = id"), "left_semi")
    return materialize(matched_df.join(shop.products, F.expr("item = id"), "left_semi"))
