"""Streaming aggregates for dashboards. Each micro-batch, however late, is merged into the stored weekly partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.functions.dates import hour_start, week_start
from storemetrics.plans.activity import with_city
from storemetrics.plans.catalogue import with_name
from storemetrics.plans.sales import with_revenue
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop
from storemetrics.sources.store import Change, collect_partition_values
from storemetrics.sources.tables import ITEMS, ORDERS, VIEWS, Table, stream_table
from storemetrics.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

LIVE_CATEGORY_VIEWS = Table(
    "live_category_views",
    "hour_start timestamp_ntz, category string, views bigint, anonymous_views bigint, week date",
    key=("hour_start", "category"),
    partition="week",
)
LIVE_CITY_REVENUE = Table(
    "live_city_revenue",
    "date date, city string, items bigint, revenue decimal(38,2), week date",
    key=("date", "city"),
    partition="week",
)
SEEN_ORDERS = Table(
    "live_city_revenue_orders",
    "order_id bigint, customer_id bigint, date date, id_range int",
    key=("order_id",),
    partition="id_range",
)
PENDING_ITEMS = Table(
    "live_city_revenue_waiting",
    "order_id bigint, items bigint, revenue decimal(38,2), id_range int",
    key=("order_id",),
    partition="id_range",
)
# Assign ranges of about a million order ids round-robin to 512 partitions, so sparse ids can't inflate the count.
_ID_RANGE_EXPR = "int(pmod(order_id >> 20, 512))"


def stream_category_views(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain hourly view counts per category; unknown categories are grouped under null."""

    def process_batch(change: Change, views: DataFrame) -> None:
        shop = Shop(views.sparkSession, data_dir)
        hourly_views = (
            views.join(
                shop.products.selectExpr("id AS product_id", "category_id"),
                "product_id",
            )
            .groupBy(hour_start("view_timestamp").alias("hour_start"), "category_id")
            .agg(
                F.count("*").alias("views"),
                F.count_if(F.col("customer_id").isNull()).alias("anonymous_views"),
            )
        )
        category_views = with_name(hourly_views, shop.categories, "category")
        _merge_totals(
            change,
            LIVE_CATEGORY_VIEWS,
            category_views.withColumn("week", week_start("hour_start")),
        )

    views = stream_table(spark, data_dir, VIEWS, pace.max_files).drop("id")
    return (
        run_stream("category_views", views, store_dir, process_batch, pace)
        .read(LIVE_CATEGORY_VIEWS)
        .drop("week")
    )


def stream_city_revenue(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain daily revenue per city from orders and items that may arrive separately and out of order.

    An item is counted once both it and its order have arrived; until then it is buffered, aggregated per order.
    Orders and pending items are partitioned by order id range, and a batch reads only the partitions it has rows in.
    """

    def process_batch(change: Change, batch: DataFrame) -> None:
        shop = Shop(batch.sparkSession, data_dir)
        partitions = collect_partition_values(batch, "id_range")
        new_orders = SEEN_ORDERS.conform(batch.filter("date IS NOT NULL"))
        new_items = PENDING_ITEMS.conform(
            with_revenue(batch, shop.products).withColumn("items", F.lit(1))
        )
        orders = change.store.read(SEEN_ORDERS, partitions).union(new_orders)
        join_keys = ["order_id", "id_range"]
        items = _sum_by_key(
            change.store.read(PENDING_ITEMS, partitions).union(new_items), join_keys
        )
        items = materialize(items.join(orders, join_keys, "left"))
        _merge_totals(
            change,
            LIVE_CITY_REVENUE,
            with_city(items, shop.customers).withColumn("week", week_start("date")),
        )
        change.replace_partitions(
            PENDING_ITEMS, partitions, items.filter("date IS NULL")
        )
        change.append(SEEN_ORDERS, new_orders)

    orders, items = (
        stream_table(spark, data_dir, table, pace.max_files)
        for table in (ORDERS, ITEMS)
    )
    combined = orders.selectExpr(
        "id AS order_id", "customer_id", "date(order_timestamp) AS date"
    ).unionByName(
        items.filter("order_id IS NOT NULL").select(
            "order_id", "product_id", "quantity"
        ),
        allowMissingColumns=True,
    )
    stream_df = combined.withColumn("id_range", F.expr(_ID_RANGE_EXPR))
    return (
        run_stream("city_revenue", stream_df, store_dir, process_batch, pace)
        .read(LIVE_CITY_REVENUE)
        .drop("week")
    )


def _merge_totals(change: Change, table: Table, df: DataFrame) -> None:
    """Add the metrics in `df` to the totals in `table` by key, rewriting only the affected partitions."""
    keys = [*table.key, table.partition]
    deltas = materialize(_sum_by_key(table.conform(df), keys))
    partitions = collect_partition_values(deltas, table.partition)
    change.replace_partitions(
        table,
        partitions,
        _sum_by_key(change.store.read(table, partitions).unionByName(deltas), keys),
    )


def _sum_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )
