"""Data quality checks that run on the feeds before loading.

Each violation identifies the feed (`table_name`), the row key, the item's position in its basket (0 for
non-item columns) and the column. Redelivered rows are deduplicated after the checks, when few rows remain.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.functions.figures import ratio
from storemetrics.operators.constraints import (
    Rule,
    fits_type,
    count_occurrences,
    find_violations,
    with_orphan_ids,
)
from storemetrics.plans.sales import basket_lines
from storemetrics.quality.rules import (
    get_basket_rules,
    get_customer_rules,
    get_item_rules,
    get_product_rules,
    get_view_rules,
)
from storemetrics.sources.shop import Shop
from storemetrics.sources.tables import (
    BASKET_FEED,
    CUSTOMER_FEED,
    PRODUCT_FEED,
    VIEW_FEED,
    Table,
)


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in the required columns of the four feeds. Empty strings and empty item lists are allowed."""
    shop = Shop(spark, data_dir)
    checks = [
        (CUSTOMER_FEED, shop.read(CUSTOMER_FEED), get_customer_rules()),
        (PRODUCT_FEED, shop.read(PRODUCT_FEED), get_product_rules()),
        (VIEW_FEED, shop.read(VIEW_FEED), get_view_rules()),
        (BASKET_FEED, shop.read(BASKET_FEED), get_basket_rules()),
        (BASKET_FEED, _basket_items(shop), get_item_rules()),
    ]
    return _report_violations(checks, {"not_null"}).drop("found")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown customer and product ids in views, baskets and basket items. Nulls are allowed."""
    shop = Shop(spark, data_dir)
    views_df = shop.read(VIEW_FEED)
    baskets_df = shop.read(BASKET_FEED)
    items_df = _basket_items(shop)
    customer_fk = {"customer_id": shop.customers}
    product_fk = {"product_id": shop.products}
    checks = [
        (
            VIEW_FEED,
            with_orphan_ids(views_df, views_df, customer_fk | product_fk),
            get_view_rules(),
        ),
        (
            BASKET_FEED,
            with_orphan_ids(baskets_df, baskets_df, customer_fk),
            get_basket_rules(),
        ),
        (
            BASKET_FEED,
            with_orphan_ids(items_df, items_df, product_fk),
            get_item_rules(),
        ),
    ]
    return _report_violations(checks, {"foreign_key"}).selectExpr(
        "table_name", "row_key", "item_no", "column_name", "found AS missing_id", "rule"
    )


def check_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strings that are too long, prices that overflow the catalogue's type, and non-positive quantities."""
    shop = Shop(spark, data_dir)
    checks = [
        (CUSTOMER_FEED, shop.read(CUSTOMER_FEED), get_customer_rules()),
        (
            PRODUCT_FEED,
            shop.read(PRODUCT_FEED),
            [*get_product_rules(), fits_type("raw_price", "decimal(10,2)")],
        ),
        (BASKET_FEED, _basket_items(shop), get_item_rules()),
    ]
    return _report_violations(
        checks, {"length", "overflow", "positive"}, "decimal(18,4)"
    )


def check_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate feed keys and emails, and emails that already belong to a stored customer."""
    shop = Shop(spark, data_dir)

    def count_values(feed: Table, column: str) -> DataFrame:
        return count_occurrences(shop.read(feed), column).select(
            F.lit(feed.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            "occurrences",
        )

    existing_emails_df = shop.customers.selectExpr("email AS value", "id AS stored_id")
    emails_df = count_values(CUSTOMER_FEED, "email").join(
        existing_emails_df, "value", "left"
    )
    keys_df = count_values(VIEW_FEED, "view_key").union(
        count_values(BASKET_FEED, "basket_key")
    )
    return keys_df.unionByName(emails_df, allowMissingColumns=True).filter(
        "occurrences > 1 OR stored_id IS NOT NULL"
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's total and distinct rows by days late, to show how long a day must accept late data."""
    shop = Shop(spark, data_dir)

    def count_by_delay(feed: Table, timestamp_col: str) -> DataFrame:
        days_late = F.datediff("load_date", F.to_date(timestamp_col)).alias("days_late")
        return (
            shop.read(feed)
            .groupBy(F.lit(feed.name).alias("feed"), "load_date", days_late)
            .agg(
                F.count("*").alias("deliveries"),
                F.count_distinct(*feed.key).alias("facts"),
            )
        )

    batch_total = F.sum("facts").over(Window.partitionBy("feed", "load_date"))
    delays_df = count_by_delay(VIEW_FEED, "view_timestamp").union(
        count_by_delay(BASKET_FEED, "order_timestamp")
    )
    return delays_df.withColumn("share", ratio(F.col("facts"), batch_total))


def _basket_items(shop: Shop) -> DataFrame:
    return basket_lines(shop.read(BASKET_FEED)).filter("item_no > 0")


def _report_violations(
    checks: Iterable[tuple[Table, DataFrame, list[Rule]]],
    rule_names: set[str],
    found_type: str = "bigint",
) -> DataFrame:
    """Return the distinct violations for each (feed, df, rules) check, applying only the rules in `rule_names`."""
    violation_dfs = (
        find_violations(
            df, [rule for rule in rules if rule.name in rule_names], found_type
        ).select(
            F.lit(feed.name).alias("table_name"),
            F.col(feed.key[0]).cast("string").alias("row_key"),
            F.col("item_no") if "item_no" in df.columns else F.lit(0).alias("item_no"),
            "column_name",
            "rule",
            "found",
        )
        for feed, df, rules in checks
    )
    return reduce(DataFrame.union, violation_dfs).distinct()
