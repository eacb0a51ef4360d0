"""Customer activity. A customer is active on a day if they viewed a product or placed an order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def events(views_df: DataFrame, orders_df: DataFrame, *shared_cols: str) -> DataFrame:
    """Union views and orders into (customer_id, time, date, views, orders), plus `shared_cols`.

    The `views` and `orders` columns are 1 or 0, so they can be summed at any grain. Accepts feeds or stored tables.
    """

    def to_events(
        df: DataFrame, time_col: str, count_exprs: tuple[str, str]
    ) -> DataFrame:
        return df.selectExpr(
            "customer_id",
            f"{time_col} AS time",
            f"date({time_col}) AS date",
            *count_exprs,
            *shared_cols,
        )

    view_events_df = to_events(
        views_df, "view_timestamp", ("1L AS views", "0L AS orders")
    )
    return view_events_df.unionByName(
        to_events(orders_df, "order_timestamp", ("0L AS views", "1L AS orders"))
    )


def customer_days(events_df: DataFrame) -> DataFrame:
    """Aggregate `events` by customer and day, reducing even the busiest account to one row per day."""
    return events_df.groupBy("customer_id", "date").agg(
        F.sum("views").alias("views"), F.sum("orders").alias("orders")
    )


def with_city(df: DataFrame, customers_df: DataFrame, how: str = "inner") -> DataFrame:
    """Add the customer's city. Anonymous and unknown customers have none; only a left join keeps them."""
    return df.join(
        customers_df.select(F.col("id").alias("customer_id"), "city"),
        "customer_id",
        how,
    )
