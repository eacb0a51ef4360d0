"""Customer value metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.functions.figures import money_sum, zero_if_null
from storemetrics.operators.ordering import with_running_values
from storemetrics.plans.activity import customer_days, events
from storemetrics.plans.sales import sold_items
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known customer's activity, revenue, days since last order and revenue rank in their city.

    One city can hold a third of all customers, so ranks use running counts over its distinct revenue values
    rather than a window over its customers. Non-buyers all have the same revenue, which skews the join back to
    customers, so that join is salted and each rank is replicated only to the salt values that need it.
    """
    shop = Shop(spark, data_dir)
    totals = materialize(_customer_totals(shop))
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    customers = totals.filter("city IS NOT NULL").withColumn(
        "lane", F.pmod(F.xxhash64("customer_id"), F.lit(num_salts))
    )
    revenue_counts = customers.groupBy("city", "revenue").agg(
        F.count("*").alias("count"), F.collect_set("lane").alias("lanes")
    )
    ranks = with_running_values(
        revenue_counts, [F.desc("revenue")], by=["city"], sums={"ahead": F.col("count")}
    )
    return customers.join(
        ranks.withColumn("lane", F.explode("lanes")), ["city", "revenue", "lane"]
    ).select(
        "customer_id",
        "city",
        "views",
        "orders",
        "active_days",
        "revenue",
        F.datediff(totals.agg(F.max("last_active")).scalar(), "last_order").alias(
            "days_since_order"
        ),
        (F.col("ahead") + 1).alias("rank_in_city"),
    )


def _customer_totals(shop: Shop) -> DataFrame:
    """Aggregate activity and revenue per customer.

    Anonymous and unknown customers are kept with a null city because they may determine the latest activity date.
    """
    activity = (
        customer_days(events(shop.views, shop.orders))
        .groupBy("customer_id")
        .agg(
            F.sum("views").alias("views"),
            F.sum("orders").alias("orders"),
            F.count("*").cast("int").alias("active_days"),
            F.max("date").alias("last_active"),
            F.max(F.when(F.col("orders") > 0, F.col("date"))).alias("last_order"),
        )
    )
    sales = sold_items(shop.orders, shop.items, shop.products)
    customer_revenue = sales.groupBy("customer_id").agg(
        money_sum("revenue").alias("revenue")
    )
    return (
        shop.customers.selectExpr("id AS customer_id", "city")
        .join(
            activity.join(customer_revenue, "customer_id", "left"),
            "customer_id",
            "full",
        )
        .withColumns(
            {
                name: zero_if_null(name)
                for name in ("views", "orders", "active_days", "revenue")
            }
        )
    )
