"""Erase customers' personal data from a store, keeping their views and orders as anonymized facts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.loading.dimensions import DIMENSION_LOG
from storemetrics.loading.history import rewrite_days
from storemetrics.loading.quarantine import QUARANTINE
from storemetrics.operators.calendar import Days
from storemetrics.plans.activity import events
from storemetrics.scratch import materialize
from storemetrics.session import create_local_df
from storemetrics.sources.shop import Shop, record_last_id, overwrite_table
from storemetrics.sources.store import Change, collect_partition_values
from storemetrics.sources.tables import CUSTOMERS, STORED_ORDERS, STORED_VIEWS, Table

logger = logging.getLogger(__name__)

ERASURES = Table("erasures", "id bigint, erased_at timestamp_ntz")
FOLDERS_TO_PURGE = Table("folders_to_purge", "folder string", key=("folder",))


def erase_customers(
    spark: SparkSession, store_dir: str, requests_path: str
) -> DataFrame:
    """Erase customers whose email has an exact match in the `email` column of a Parquet table of requests.

    A single transaction deletes their rows from the customers table, dimension log and quarantine, nulls
    `customer_id` on their views and orders, and records only their ids. Returns daily fact counts, anonymized
    row counts, and active users before and after the erasure.

    The library never deletes files. The `folders_to_purge` table lists superseded store directories that may still
    contain the erased rows. Delete those, and clean up the original source data directory separately.
    """
    shop = Shop(spark, store_dir)
    if not shop.store.version:
        raise ValueError(f"{store_dir} is no store; load into one first")
    emails = spark.read.parquet(requests_path).select("email")
    erased_ids = materialize(
        shop.customers.join(emails, "email", "left_semi").selectExpr("id AS erased_id")
    )
    flagged_events = events(shop.views, shop.orders).join(
        erased_ids, F.expr("customer_id = erased_id"), "left"
    )
    anonymized_counts = (
        F.expr(f"sum(if(erased_id IS NULL, 0, {metric})) AS detached_{metric}")
        for metric in ("views", "orders")
    )
    stats_before = materialize(
        flagged_events.groupBy("date").agg(
            *anonymized_counts, F.count_distinct("customer_id").alias("dau_before")
        )
    )

    def anonymize(facts: DataFrame) -> DataFrame:
        joined = facts.join(erased_ids, F.expr("customer_id = erased_id"), "left")
        return joined.withColumn("customer_id", F.nullif("customer_id", "erased_id"))

    if not erased_ids.isEmpty():
        affected_days = Days.of(
            collect_partition_values(
                stats_before.filter("detached_views + detached_orders > 0"), "date"
            )
        )
        with shop.store.change() as change:
            _remove_personal_data(change, shop, emails)
            rewrite_days(
                change,
                affected_days,
                {STORED_VIEWS: anonymize, STORED_ORDERS: anonymize},
            )
            change.append(
                ERASURES,
                erased_ids.selectExpr(
                    "erased_id AS id", "localtimestamp() AS erased_at"
                ),
            )

    counts = (F.sum(metric).alias(metric) for metric in ("views", "orders"))
    stats_after = (
        events(shop.views, shop.orders)
        .groupBy("date")
        .agg(*counts, F.count_distinct("customer_id").alias("dau"))
    )
    return stats_after.join(stats_before, "date").selectExpr(
        "date", "views", "orders", *stats_before.columns[1:], "dau AS dau_after"
    )


def _remove_personal_data(change: Change, shop: Shop, emails: DataFrame) -> None:
    store = shop.store
    record_last_id(change, CUSTOMERS, shop.last_id(CUSTOMERS))
    overwrite_table(
        change, CUSTOMERS, shop.customers.join(emails, "email", "left_anti")
    )
    if store.has(DIMENSION_LOG):
        matches_email = F.expr(f"table_name = '{CUSTOMERS.name}' AND label = email")
        change.replace(
            DIMENSION_LOG,
            store.read(DIMENSION_LOG).join(emails, matches_email, "left_anti"),
        )
    if store.has(QUARANTINE):
        # Quarantined customer rows have no load date, so they are in the null partition.
        quarantined = store.read(QUARANTINE, {None})
        matches_email = F.expr("get_json_object(record, '$.email') = email")
        change.replace_partitions(
            QUARANTINE, {None}, quarantined.join(emails, matches_email, "left_anti")
        )
    pii_tables = (CUSTOMERS, DIMENSION_LOG, QUARANTINE)
    purge_paths = [
        path
        for table in pii_tables
        for path in store.live_folders(table, {None}) + store.unused_folders(table)
    ]
    change.replace(
        FOLDERS_TO_PURGE,
        create_local_df(shop.spark, zip(purge_paths), FOLDERS_TO_PURGE.ddl),
    )
    if purge_paths:
        logger.warning(
            "Delete the %d folders in %s to complete the erasure",
            len(purge_paths),
            FOLDERS_TO_PURGE.name,
        )
