"""Audits of the stored tables: constraint violations and revenue reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.functions.dates import week_start
from storemetrics.functions.figures import MONEY, money_sum, zero_if_null
from storemetrics.operators.constraints import count_violations
from storemetrics.plans.activity import with_city
from storemetrics.plans.catalogue import with_name
from storemetrics.plans.sales import with_revenue, sold_items
from storemetrics.quality.rules import UNIQUE_COLUMNS, get_stored_table_rules
from storemetrics.sources.shop import Shop
from storemetrics.sources.tables import FOREIGN_KEYS, Table


def store_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null references, orphan rows and unreferenced parent rows for each of the seven foreign keys."""
    shop = Shop(spark, data_dir)
    return reduce(
        DataFrame.union,
        (_audit_foreign_key(shop, *foreign_key) for foreign_key in FOREIGN_KEYS),
    )


def _audit_foreign_key(
    shop: Shop, child: Table, column: str, parent: Table
) -> DataFrame:
    references_df = shop.read(child).groupBy(F.col(column).alias("link")).count()
    counts_df = references_df.join(
        shop.read(parent).select("id"), F.expr("link = id"), "full"
    ).selectExpr(
        f"'{child.name}' AS table_name",
        f"'{column}' AS column_name",
        f"'{parent.name}' AS parent_table",
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(count) FILTER (WHERE link IS NULL), 0) AS null_rows",
        "coalesce(sum(count) FILTER (WHERE link IS NOT NULL AND id IS NULL), 0) AS orphan_rows",
        "count_if(count IS NULL) AS unused_parents",
    )
    return counts_df.selectExpr("*", "orphan_rows = 0 AS passed")


def store_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each schema constraint, excluding foreign keys.

    Returns one row per table, column and rule: "not_null", "length", "positive" or "unique".
    """
    shop = Shop(spark, data_dir)
    count_dfs = (
        count_violations(shop.read(table), rules, UNIQUE_COLUMNS[table]).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, rules in get_stored_table_rules().items()
    )
    return reduce(DataFrame.union, count_dfs).withColumn(
        "passed", F.col("bad_rows") == 0
    )


def priced_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold item with its order, current price, amount and buyer's city, for tracing revenue metrics."""
    shop = Shop(spark, data_dir)
    return with_city(
        sold_items(shop.orders, shop.items, shop.products), shop.customers, "left"
    ).select(
        "item_id",
        "order_id",
        F.col("date").alias("order_date"),
        "customer_id",
        "city",
        "product_id",
        "quantity",
        "price",
        F.col("revenue").cast(MONEY).alias("amount"),
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the reported order count, total revenue and city revenue for each day.

    Discrepancies come from orders without items (no revenue), items without a matching product (no price)
    and orders without a matching customer (no city).
    """
    shop = Shop(spark, data_dir)
    order_totals_df = (
        with_revenue(shop.items, shop.products, "left")
        .groupBy(F.col("order_id").alias("id"))
        .agg(
            F.count_if(F.col("price").isNull()).alias("unpriced"),
            F.sum("revenue").alias("revenue"),
        )
    )
    city_is_null = F.col("city").isNull()
    revenue = F.col("revenue")
    return (
        with_city(
            shop.orders.join(order_totals_df, "id", "left"), shop.customers, "left"
        )
        .groupBy(F.to_date("order_timestamp").alias("date"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("unpriced").isNull()).alias("itemless_orders"),
            F.count_if(city_is_null).alias("cityless_orders"),
            zero_if_null(F.sum("unpriced")).alias("unpriced_items"),
            money_sum(revenue).alias("total_revenue"),
            money_sum(F.when(~city_is_null, revenue)).alias("city_revenue"),
            money_sum(F.when(city_is_null, revenue)).alias("cityless_revenue"),
        )
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported revenue (at current prices) with the amount actually paid, per week and brand."""
    shop = Shop(spark, data_dir)
    return (
        with_name(
            sold_items(shop.orders, shop.items, shop.products), shop.brands, "brand"
        )
        .groupBy(week_start("date").alias("week_start"), "brand")
        .agg(
            F.count("*").alias("items"),
            F.count_if(F.col("price_at_purchase") != F.col("price")).alias(
                "repriced_items"
            ),
            money_sum("revenue").alias("reported_revenue"),
            money_sum(F.col("price_at_purchase") * F.col("quantity")).alias(
                "paid_revenue"
            ),
        )
        .withColumn("difference", F.col("reported_revenue") - F.col("paid_revenue"))
    )
