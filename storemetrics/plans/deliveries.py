"""A combined schema for the view and basket feeds, so that a single stream or table can hold both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.sources.tables import BASKET_FEED, VIEW_FEED

DELIVERY_KEY = ("view_key", "basket_key")
DELIVERY_DDL = (
    "view_key bigint, basket_key string, load_date date, customer_id bigint, product_id bigint,"
    " view_timestamp timestamp_ntz, order_timestamp timestamp_ntz,"
    " items array<struct<product_id: bigint, quantity: int>>, date date"
)


def union_feeds(view_feed_df: DataFrame, basket_feed_df: DataFrame) -> DataFrame:
    """Union both feeds, filling missing columns with null, and derive `date` from the event timestamp."""
    combined_df = view_feed_df.unionByName(basket_feed_df, allowMissingColumns=True)
    return combined_df.withColumn(
        "date", F.to_date(F.coalesce("view_timestamp", "order_timestamp"))
    )


def delivered_views(combined_df: DataFrame) -> DataFrame:
    """Extract the view feed rows from the output of `union_feeds`."""
    return combined_df.filter("view_key IS NOT NULL").select(*VIEW_FEED.columns)


def delivered_baskets(combined_df: DataFrame) -> DataFrame:
    """Extract the basket feed rows from the output of `union_feeds`."""
    return combined_df.filter("basket_key IS NOT NULL").select(*BASKET_FEED.columns)
