"""Sampling jobs. Results depend only on the seed and the row keys, never on row order or partitioning."""

import math
from collections.abc import Mapping
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.functions.dates import timestamp_at
from storemetrics.functions.figures import clamp_price, zero_if_null
from storemetrics.functions.randomness import KeyedRandom
from storemetrics.operators.sampling import (
    assign_weighted,
    sample_exactly,
    sample_fraction,
    sample_per_group,
)
from storemetrics.plans.activity import customer_days, events
from storemetrics.sources.shop import Shop

# Default random seed and default groups with their relative weights.
SEED = 42
GROUP_WEIGHTS = {"a": 35, "b": 25, "c": 16, "d": 14, "e": 10}


def sample_customers(
    spark: SparkSession, data_dir: str, share: float = 0.04, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of exactly `share` of the customers, rounding the sample size up."""
    customers_df = Shop(spark, data_dir).customers.selectExpr(
        "id AS customer_id", "city"
    )
    sample_size = math.ceil(Fraction(str(share)) * customers_df.count())
    return sample_exactly(customers_df, ["customer_id"], sample_size, seed)


def sample_products_per_customer(
    spark: SparkSession, data_dir: str, most: int = 10, seed: int = SEED
) -> DataFrame:
    """Sample each customer's distinct viewed products: one, plus one per order, capped at `most`."""
    shop = Shop(spark, data_dir)
    viewed_products_df = (
        shop.views.select("customer_id", "product_id").dropna().distinct()
    )
    candidate_counts_df = viewed_products_df.groupBy("customer_id").agg(
        F.count("*").alias("candidates")
    )
    return (
        sample_per_group(
            viewed_products_df, ["customer_id"], ["product_id"], most, seed
        )
        .join(candidate_counts_df, "customer_id")
        .join(shop.orders.groupBy("customer_id").count(), "customer_id", "left")
        .filter(F.col("pick") <= 1 + zero_if_null("count"))
        .select("customer_id", "pick", "product_id", "candidates")
    )


def sample_active_customer_days(
    spark: SparkSession, data_dir: str, chance: float = 0.05, seed: int = SEED
) -> DataFrame:
    """Sample each active (customer, date) pair with probability `chance`, along with its views and orders."""
    shop = Shop(spark, data_dir)
    customer_events_df = events(shop.views, shop.orders).filter(
        "customer_id IS NOT NULL"
    )
    sampled_df = sample_fraction(
        customer_events_df, ["customer_id", "date"], chance, seed
    )
    return customer_days(sampled_df).withColumnRenamed("date", "activity_date")


def assign_weighted_groups(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = GROUP_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each customer to a weighted group, independently of the other customers."""
    customers_df = Shop(spark, data_dir).customers.selectExpr("id AS customer_id")
    return assign_weighted(customers_df, ["customer_id"], weights, seed)


def seeded_random_columns(
    spark: SparkSession, data_dir: str, day: date = date(2025, 6, 9), seed: int = SEED
) -> DataFrame:
    """Generate a random count, weight, catalogue price and timestamp (`day`'s midnight to the next) per product."""
    rng = KeyedRandom(seed, ("id",))
    return Shop(spark, data_dir).products.select(
        F.col("id").alias("product_id"),
        rng.integer("count", 1, 10).alias("random_count"),
        rng.uniform("weight", 0.5, 1.5).alias("random_weight"),
        clamp_price(rng.log_normal("price", median=8000, sigma=1.0)).alias(
            "random_price"
        ),
        timestamp_at(F.lit(day), rng.integer("second", 0, 86400)).alias("random_time"),
    )
