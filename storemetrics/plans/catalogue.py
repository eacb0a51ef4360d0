"""Product demand, and category and brand name lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemetrics.plans.sales import ordered_items
from storemetrics.sources.shop import Shop


def with_name(df: DataFrame, dimension_df: DataFrame, label: str) -> DataFrame:
    """Add the name for ``<label>_id`` as column `label` ("brand" or "category"); null for null or unknown ids."""
    return df.join(
        dimension_df.selectExpr(f"id AS {label}_id", f"name AS {label}"),
        f"{label}_id",
        "left",
    )


def product_events(shop: Shop) -> DataFrame:
    """Views and ordered items as one list of (date, customer_id, product_id, views, units, order_id)."""
    view_events_df = shop.views.selectExpr(
        "date(view_timestamp) AS date",
        "customer_id",
        "product_id",
        "1L AS views",
        "0L AS units",
    )
    order_events_df = ordered_items(shop.orders, shop.items).selectExpr(
        "date",
        "customer_id",
        "product_id",
        "0L AS views",
        "bigint(quantity) AS units",
        "order_id",
    )
    return view_events_df.unionByName(order_events_df, allowMissingColumns=True)


def product_demand(shop: Shop, period: Column, how: str = "inner") -> DataFrame:
    """Aggregate views, units and revenue by stored product and `period`, a named expression over `date`.

    Facts are aggregated before the catalogue join, so a bestseller contributes only one row per period. A left
    join also keeps null and unknown products, with a null `id`.
    """
    totals_df = (
        product_events(shop)
        .groupBy(period, "product_id")
        .agg(F.sum("views").alias("views"), F.sum("units").alias("units"))
    )
    catalogue_df = shop.products.withColumnRenamed("name", "product_name")
    return totals_df.join(catalogue_df, F.expr("product_id = id"), how).withColumn(
        "revenue", F.col("price") * F.col("units")
    )
