"""The four monitored KPIs: active users, conversion, orders and revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemetrics.functions.figures import money_sum, percent, zero_if_null
from storemetrics.operators.calendar import Days, date_spine, fill_gaps, zero_fill
from storemetrics.plans.activity import customer_days, events, with_city
from storemetrics.plans.sales import sold_items
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop


def conversion_pct() -> Column:
    """Return orders per 100 views, or 0 without views. Counts events, not customers, so it can exceed 100."""
    return percent(F.col("orders"), F.col("views")).alias("conversion_pct")


def compute_daily_kpis(activity_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Compute (date, dau, views, orders, conversion_pct, revenue) for each day in `activity_df`.

    `activity_df` holds raw or pre-aggregated `events`, and `sales_df` has `date` and `revenue`. Each is
    aggregated by day before the join, so items don't fan out order counts and the high-volume view rows
    avoid decimal arithmetic.
    """
    traffic_df = activity_df.groupBy("date").agg(
        F.count_distinct("customer_id").alias("dau"),
        F.sum("views").alias("views"),
        F.sum("orders").alias("orders"),
    )
    revenue_df = sales_df.groupBy("date").agg(money_sum("revenue").alias("revenue"))
    return traffic_df.join(revenue_df, "date", "left").select(
        "date",
        "dau",
        "views",
        "orders",
        conversion_pct(),
        zero_if_null("revenue").alias("revenue"),
    )


def shop_kpis(shop: Shop) -> DataFrame:
    """Run `compute_daily_kpis` for each day on which the shop has a view or an order."""
    orders_df = shop.orders
    return compute_daily_kpis(
        events(shop.views, orders_df), sold_items(orders_df, shop.items, shop.products)
    )


def with_empty_days(kpis_df: DataFrame, date_range: Days) -> DataFrame:
    """Zero-fill the missing dates in `date_range`. An open bound extends to the first or last date in `kpis_df`."""
    spark = kpis_df.sparkSession
    if date_range.first and date_range.last:
        return zero_fill(date_spine(spark, date_range), kpis_df)
    if bound := date_range.first or date_range.last:
        filled_metrics = {
            name: zero_if_null(name) for name in kpis_df.columns if name != "date"
        }
        kpis_df = kpis_df.join(
            date_spine(spark, Days(bound, bound)), "date", "full"
        ).withColumns(filled_metrics)
    return fill_gaps(kpis_df)


def city_traffic(shop: Shop) -> DataFrame:
    """Compute (date, city, dau, views, orders) for every city and day in the shop's history, zero-filling gaps."""
    activity_df = with_city(
        customer_days(events(shop.views, shop.orders)), shop.customers, "left"
    )
    totals_df = materialize(
        activity_df.groupBy("date", "city").agg(
            F.count("*").alias("dau"),
            F.sum("views").alias("views"),
            F.sum("orders").alias("orders"),
        )
    )
    # Rows with a null city are excluded from every city's series, but still count towards the date range.
    date_range = Days.spanning(totals_df, "date")
    if date_range is None:
        return totals_df
    cities_df = shop.customers.select("city").distinct()
    return zero_fill(
        cities_df.select(date_range.exploded().alias("date"), "city"), totals_df
    )
