"""Duplicate detection: orders reinserted by a retried load, and accounts belonging to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.functions.figures import money_sum, zero_if_null
from storemetrics.functions.text import normalize_email, normalize_phone
from storemetrics.operators.graph import connected_components
from storemetrics.operators.keys import find_duplicates
from storemetrics.plans.sales import with_revenue
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop


def replayed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that duplicate a lower id's customer, timestamp and items, and report their excess revenue.

    Item lists are compared by two checksums, each the sum of a 60-bit slice of every item's SHA-256. Sums
    are order-independent, account for repeated items and support partial aggregation, so an order's items
    never have to be collected in a single task.
    """
    shop = Shop(spark, data_dir)
    key_cols = ["customer_id", "order_timestamp"]
    candidates_df = materialize(
        find_duplicates(shop.orders.select("id", *key_cols), key_cols, "id").drop(
            "lowest"
        )
    )
    digest = F.sha2(F.format_string("%s*%s", "product_id", "quantity"), 256)
    checksums = [
        F.sum(F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(19)"))
        for start in (1, 16)
    ]
    # Rebalance because grouping by order directly after this join would stop AQE from splitting a skewed order.
    candidate_items_df = shop.items.join(
        candidates_df.selectExpr("id AS order_id"), "order_id"
    ).hint("rebalance")
    order_summaries_df = (
        with_revenue(candidate_items_df, shop.products, "left")
        .withColumn("digest", digest)
        .groupBy(F.col("order_id").alias("id"))
        .agg(
            F.array(*checksums).alias("content"),
            F.count("*").alias("items"),
            money_sum("revenue").alias("revenue"),
        )
    )
    enriched_df = materialize(candidates_df.join(order_summaries_df, "id", "left"))
    return (
        find_duplicates(enriched_df, [*key_cols, "items", "content"], "id")
        .filter("id != lowest")
        .select(
            F.col("id").alias("order_id"),
            F.col("lowest").alias("original_id"),
            F.to_date("order_timestamp").alias("date"),
            zero_if_null("items").alias("items"),
            zero_if_null("revenue").alias("excess_revenue"),
        )
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts that share an email or phone number, directly or transitively.

    A group is identified by its lowest id. Each account is linked only to the lowest id with the same contact,
    so a phone number shared by many accounts produces a star graph instead of an edge for every pair.
    """
    customers_df = Shop(spark, data_dir).customers
    contacts = F.posexplode(
        F.array(normalize_email("email"), normalize_phone(F.col("phone")))
    )
    contacts_df = customers_df.select("id", contacts.alias("kind", "contact")).filter(
        "contact IS NOT NULL"
    )
    components_df = connected_components(
        find_duplicates(contacts_df, ["kind", "contact"], "id").select("id", "lowest")
    )
    sizes_df = materialize(components_df.groupBy("component").count())
    return customers_df.join(
        components_df.join(sizes_df, "component"), F.expr("id = node"), "left"
    ).select(
        F.col("id").alias("customer_id"),
        F.coalesce("component", "id").alias("group_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
    )
