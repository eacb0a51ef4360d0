"""Drivers of week-over-week revenue changes."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.functions.figures import money_sum, ratio
from storemetrics.operators.calendar import Days
from storemetrics.plans.activity import with_city
from storemetrics.plans.catalogue import with_name
from storemetrics.plans.sales import sold_items
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop


def revenue_change_drivers(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top cities, categories, brands and products driving each day's week-over-week revenue change.

    Selects the segments with the largest declines if total revenue fell, and the largest gains otherwise. `share` is
    a segment's fraction of the total change. Null and unknown customers, categories and brands form null segments.
    """
    shop = Shop(spark, data_dir)
    history = shop.elapsed()
    days = Days(history.first + timedelta(7), history.last) if history else Days.of(())
    sales = sold_items(shop.orders, shop.items, shop.products)
    revenue = F.sum("revenue").alias("revenue")
    product_revenue = materialize(
        sales.groupBy("date", "product_id", "category_id", "brand_id").agg(revenue)
    )
    revenue_by_dimension = {
        "city": with_city(
            sales.groupBy("date", "customer_id").agg(revenue), shop.customers, "left"
        ),
        "category": with_name(product_revenue, shop.categories, "category"),
        "brand": with_name(product_revenue, shop.brands, "brand"),
        "product": product_revenue.withColumn(
            "product", F.col("product_id").cast("string")
        ),
    }
    segment_dfs = (
        df.select(
            "date",
            "revenue",
            F.lit(name).alias("dimension"),
            F.col(name).alias("segment"),
        )
        for name, df in revenue_by_dimension.items()
    )
    total_change = _week_on_week(product_revenue, days).select(
        "date", F.col("change").alias("shop_change")
    )
    rank_window = Window.partitionBy("date", "dimension").orderBy(
        F.abs("change").desc(), F.asc_nulls_last("segment")
    )
    return (
        _week_on_week(
            reduce(DataFrame.union, segment_dfs), days, "dimension", "segment"
        )
        .join(F.broadcast(total_change), "date")
        .filter("if(shop_change < 0, change < 0, change > 0)")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "date",
            "dimension",
            "place",
            "segment",
            "revenue",
            "prev_revenue",
            "change",
            "shop_change",
        )
        .withColumn("share", ratio(F.col("change"), F.col("shop_change")))
    )


def _week_on_week(sales: DataFrame, days: Days, *group_cols: str) -> DataFrame:
    """Compute the week-over-week revenue change in a single aggregation.

    Each sale is emitted twice: as current revenue on its own date, and as prior-week revenue seven days later.
    """
    stacked = sales.selectExpr(
        *group_cols,
        "stack(2, date, revenue, NULL, date + 7, NULL, revenue) AS (date, now, earlier)"
    )
    return (
        days.filter(stacked, "date")
        .groupBy("date", *group_cols)
        .agg(
            money_sum("now").alias("revenue"),
            money_sum("earlier").alias("prev_revenue"),
        )
        .withColumn("change", F.col("revenue") - F.col("prev_revenue"))
    )
