"""Last-touch attribution of order items to product views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.operators.ordering import with_running_values
from storemetrics.operators.skew import prepare_for_skew_join, find_hot_keys
from storemetrics.plans.sales import ordered_items
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop


def order_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order item to the buyer's last view of the product at or before the order time.

    Also counts all such views. The as-of join unions views and items into one timeline per customer and
    product and computes running aggregates over it, which avoids the fan-out of joining items to views.
    """
    shop = Shop(spark, data_dir)
    join_keys = ["customer_id", "product_id"]
    items = ordered_items(shop.orders, shop.items).selectExpr(
        *join_keys, "order_timestamp AS time", "item_id", "order_id"
    )
    views = shop.views.selectExpr(*join_keys, "view_timestamp AS time", "id AS view_id")
    matched_views = views.join(
        prepare_for_skew_join(items.select(join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    items_and_views = materialize(
        items.unionByName(matched_views, allowMissingColumns=True)
    )
    is_view = F.col("view_id").isNotNull()
    timeline = with_running_values(
        items_and_views,
        # Views have a null item_id and nulls sort first, so a view precedes an order with the same timestamp.
        order=["time", "item_id", "view_id"],
        by=join_keys,
        sums={"earlier_views": is_view.cast("int")},
        latest={"latest": F.when(is_view, F.struct("time", "view_id"))},
        hot=find_hot_keys(items_and_views, "customer_id"),
    )
    return timeline.filter(~is_view).select(
        "item_id",
        "order_id",
        *join_keys,
        "earlier_views",
        "latest.view_id",
        (F.col("time") - F.col("latest.time")).cast("bigint").alias("seconds_before"),
    )
