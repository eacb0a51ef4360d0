"""Exact active-user metrics. Per-customer windows see one row per day or week, regardless of event volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.functions.dates import date_sequence, week_start
from storemetrics.functions.figures import ratio, zero_if_null
from storemetrics.operators.calendar import fill_gaps
from storemetrics.operators.trailing import trailing_distinct
from storemetrics.plans.activity import events
from storemetrics.sources.shop import Shop

# Trailing window length, in days, for each active-user metric.
USER_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def all_activity(
    spark: SparkSession, data_dir: str, view_name: str = "all_activity"
) -> DataFrame:
    """Return the distinct dates on which each customer viewed or ordered, and register them as a temp view.

    Anonymous activity is kept as one row per day with a null customer ID.
    """
    shop = Shop(spark, data_dir)
    activity = (
        events(shop.views, shop.orders)
        .selectExpr("customer_id", "date AS activity_date")
        .distinct()
    )
    activity.createOrReplaceTempView(view_name)
    return activity


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU and MAU: distinct customers over the 1, 7 and 30 days ending on each date."""
    shop = Shop(spark, data_dir)
    return trailing_distinct(
        events(shop.views, shop.orders), "customer_id", USER_WINDOWS
    )


def wau_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly changes in WAU into new, retained, returned and lapsed customers."""
    customer_window = Window.partitionBy("customer_id").orderBy("week_start")
    gap_days = F.datediff("week_start", F.lag("week_start").over(customer_window))
    is_identified = F.col("customer_id").isNotNull()
    weekly_counts = (
        _customer_weeks(Shop(spark, data_dir))
        .withColumn("days_away", gap_days)
        .groupBy("week_start")
        .agg(
            F.count("customer_id").alias("wau"),
            F.count_if(is_identified & F.col("days_away").isNull()).alias("new_users"),
            F.count_if(is_identified & (F.col("days_away") == 7)).alias(
                "retained_users"
            ),
            F.count_if(is_identified & (F.col("days_away") > 7)).alias(
                "returned_users"
            ),
        )
    )
    previous_wau = F.lag("wau", 1, 0).over(Window.orderBy("week_start"))
    return fill_gaps(weekly_counts, "week_start", 7).withColumn(
        "lapsed_users", previous_wau - F.col("retained_users")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly active users, buyers and retention for customer cohorts, defined by first active week."""
    first_week = F.min("week_start").over(Window.partitionBy("customer_id"))
    weekly_counts = (
        _customer_weeks(Shop(spark, data_dir))
        .withColumn("cohort_week", F.when(F.col("customer_id").isNotNull(), first_week))
        .groupBy("cohort_week", "week_start")
        .agg(
            F.struct(
                F.count("*").alias("users"), F.count_if("ordered").alias("buyers")
            ).alias("cell")
        )
    )
    # Anonymous activity belongs to no cohort, but it can determine the last week in the data.
    cohorts = (
        weekly_counts.groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week_start", "cell"))).alias(
                "cells"
            ),
            F.max("week_start").alias("last_week"),
        )
        .withColumn("last_week", F.max("last_week").over(Window.partitionBy()))
        .filter("cohort_week IS NOT NULL")
    )
    cohort_size = F.col("cells")[F.col("cohort_week")]["users"]
    counts = F.col("cells")[F.col("week")]
    return cohorts.withColumn(
        "week", F.explode(date_sequence(F.col("cohort_week"), F.col("last_week"), 7))
    ).select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        cohort_size.alias("cohort_size"),
        zero_if_null(counts["users"]).alias("active_users"),
        zero_if_null(counts["buyers"]).alias("buyers"),
        ratio(zero_if_null(counts["users"]), cohort_size).alias("retention"),
    )


def _customer_weeks(shop: Shop) -> DataFrame:
    return (
        events(shop.views, shop.orders)
        .groupBy("customer_id", week_start("date").alias("week_start"))
        .agg(F.bool_or(F.col("orders") > 0).alias("ordered"))
    )
