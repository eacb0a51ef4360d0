"""Approximate metrics from mergeable sketches, where an exact result would shuffle every customer or order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.dashboards.users import USER_WINDOWS
from storemetrics.functions.dates import month_start, week_start
from storemetrics.functions.figures import money_sum
from storemetrics.operators.calendar import fill_gaps
from storemetrics.plans.activity import events
from storemetrics.plans.catalogue import with_name
from storemetrics.plans.sales import with_revenue
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop
from storemetrics.sources.store import Store
from storemetrics.sources.tables import Table

USER_SKETCHES = Table("daily_user_sketches", "date date, users binary", key=("date",))

# 2^15 HyperLogLog registers give a 0.6% standard error and use at most 32 KB per sketch.
_SKETCH_BITS = 15
# Quantile rank error is at most 1/accuracy; view count error is at most 3.5/accuracy of the total views.
_PERCENTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store a daily HLL sketch of active customers and estimate DAU, WAU and MAU from the sketches alone."""
    shop = Shop(spark, data_dir)
    store = Store(spark, store_dir)
    sketch = F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("users")
    with store.change() as txn:
        txn.replace(
            USER_SKETCHES, events(shop.views, shop.orders).groupBy("date").agg(sketch)
        )
    return estimate_active_users(store.read(USER_SKETCHES))


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate active users by merging daily sketches over each trailing window, for every date in their range."""
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(max(USER_WINDOWS.values()) - 1)))
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))
        ).alias(f"{name}_estimate")
        for name, days in USER_WINDOWS.items()
    )
    return fill_gaps(
        sketches.withColumn("age", day_offsets)
        .withColumn("date", F.date_add("date", "age"))
        .filter(F.col("date") <= sketches.agg(F.max("date")).scalar())
        .groupBy("date")
        .agg(*estimates)
    )


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's distinct viewers per month and overall (the row with a null `month_start`)."""
    shop = Shop(spark, data_dir)
    views = shop.views.filter("customer_id IS NOT NULL").join(
        shop.products.selectExpr("id AS product_id", "brand_id"), "product_id"
    )
    monthly = views.groupBy(
        "brand_id", month_start("view_timestamp").alias("month_start")
    ).agg(
        F.count("*").alias("views"),
        F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("viewers"),
    )
    return (
        with_name(monthly, shop.brands, "brand")
        .groupingSets([["brand", "month_start"], ["brand"]], "brand", "month_start")
        .agg(
            F.sum("views").alias("views"),
            F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("viewers_estimate"),
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly p50, p90 and p99 order values. Each estimate is the value of an actual order."""
    shop = Shop(spark, data_dir)
    order_values = (
        with_revenue(shop.items, shop.products)
        .groupBy("order_id")
        .agg(money_sum("revenue").alias("value"))
    )
    order_weeks = shop.orders.select(
        F.col("id").alias("order_id"), week_start("order_timestamp").alias("week_start")
    )
    orders = materialize(
        order_values.join(order_weeks, "order_id").select("week_start", "value")
    )
    estimates = orders.groupBy("week_start").agg(
        F.percentile_approx(
            F.col("value").cast("double"),
            list(_QUANTILES.values()),
            _PERCENTILE_ACCURACY,
        ).alias("at")
    )
    # The sketch uses doubles, so join the estimates (one row per week) back to recover the exact decimal amounts.
    quantile_aggs = (
        F.min(
            F.when(F.col("value").cast("double") == F.col("at")[i], F.col("value"))
        ).alias(name)
        for i, name in enumerate(_QUANTILES)
    )
    return (
        orders.join(F.broadcast(estimates), "week_start")
        .groupBy("week_start")
        .agg(F.count("*").alias("orders"), *quantile_aggs)
    )


def approx_most_viewed_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find products with at least `min_share` of a week's views, as estimated by a frequent-items sketch."""
    views = Shop(spark, data_dir).views.filter("product_id IS NOT NULL")
    # At most 1 / min_share products can reach the threshold; double that to allow for overestimates.
    k = int(2 / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("product_id"),
        F.lit(k),
        F.lit(max(_PERCENTILE_ACCURACY, 4 * k)),
    )
    return (
        views.groupBy(week_start("view_timestamp").alias("week_start"))
        .agg(F.count("*").alias("week_views"), top_k.alias("frequent"))
        .select(
            "week_start",
            F.inline("frequent").alias("product_id", "views_estimate"),
            "week_views",
        )
        .filter(F.col("views_estimate") >= min_share * F.col("week_views"))
    )
