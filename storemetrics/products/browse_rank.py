"""Product popularity based on browsing transitions rather than raw view counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.operators.graph import page_rank
from storemetrics.operators.ordering import with_running_values
from storemetrics.operators.skew import find_hot_keys, repartition_by_size
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop


def product_browse_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the graph of customers' same-day transitions between products."""
    shop = Shop(spark, data_dir)
    products_df = shop.products.selectExpr("id AS product_id")
    ranks_df = page_rank(
        products_df, materialize(_product_transitions(shop.views, products_df)), damping
    )
    return ranks_df.selectExpr(
        "node AS product_id", "inflow AS moves_in", "outflow AS moves_out", "score"
    )


def _product_transitions(views_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Count transitions between different catalogue products in each customer's consecutive same-day views."""
    customer_views_df = views_df.filter("customer_id IS NOT NULL")
    valid_views_df = customer_views_df.join(
        products_df, "product_id", "left_semi"
    ).selectExpr(
        "customer_id",
        "date(view_timestamp) AS date",
        "view_timestamp",
        "id",
        "product_id",
    )
    partition_cols = ["customer_id", "date"]
    transitions_df = with_running_values(
        repartition_by_size(valid_views_df, partition_cols, views_df.count()),
        order=["view_timestamp", "id"],
        by=partition_cols,
        latest={"source": F.col("product_id")},
        hot=find_hot_keys(customer_views_df, "customer_id"),
    )
    return (
        transitions_df.withColumnRenamed("product_id", "target")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
