"""Streaming ingestion of the feeds into the fact tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.loading.intake import validate_feeds
from storemetrics.loading.quarantine import QUARANTINE
from storemetrics.plans.deliveries import (
    delivered_baskets,
    delivered_views,
    union_feeds,
)
from storemetrics.sources.shop import Shop
from storemetrics.sources.store import Change
from storemetrics.sources.tables import (
    BASKET_FEED,
    CUSTOMERS,
    PRODUCTS,
    STORED_ITEMS,
    STORED_ORDERS,
    STORED_VIEWS,
    VIEW_FEED,
    stream_table,
)
from storemetrics.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

_FACT_TABLES = (STORED_VIEWS, STORED_ORDERS, STORED_ITEMS)


def stream_load_facts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append incoming views and baskets, deduplicating across all batches and quarantining invalid records.

    A new store starts with empty fact tables. Deduplication uses the keys already in those tables, so no state
    grows in memory. Returns row counts per table and date (load date for the quarantine table).
    """

    def process_batch(change: Change, batch: DataFrame) -> None:
        validate_feeds(
            Shop(batch.sparkSession, change.store),
            delivered_views(batch),
            delivered_baskets(batch),
        ).write(change)

    shop = Shop.for_loading(
        spark, data_dir, store_dir, CUSTOMERS, PRODUCTS, start_empty=_FACT_TABLES
    )
    feeds = union_feeds(
        *(
            stream_table(spark, data_dir, feed, pace.max_files)
            for feed in (VIEW_FEED, BASKET_FEED)
        )
    )
    store = run_stream("load_facts", feeds, shop.store.folder, process_batch, pace)
    loaded_dfs = (
        store.read(table).select(
            F.lit(table.name).alias("table_name"), F.col(table.partition).alias("date")
        )
        for table in (*_FACT_TABLES, QUARANTINE)
    )
    return (
        reduce(DataFrame.union, loaded_dfs)
        .groupBy("table_name", "date")
        .agg(F.count("*").alias("row_count"))
    )
