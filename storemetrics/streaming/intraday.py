"""Hourly traffic KPIs for same-day detection of outages and checkout failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.functions.dates import time_slot, timestamp_at, week_start
from storemetrics.functions.figures import zero_if_null
from storemetrics.plans.activity import events
from storemetrics.plans.kpis import conversion_pct
from storemetrics.scratch import materialize
from storemetrics.sources.store import Change, collect_partition_values
from storemetrics.sources.tables import ORDERS, VIEWS, Table, stream_table
from storemetrics.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

LIVE_HOURLY_KPIS = Table(
    "live_hourly_kpis",
    "hour_start timestamp_ntz, users_estimate bigint, views bigint, orders bigint, conversion_pct double,"
    " users binary, week date",
    key=("hour_start",),
    partition="week",
)
_HOURS_COVERED_KEY = "hourly_kpis.hours_covered"
# HyperLogLog (HLL) sketches with 2 ** 14 registers have a relative error of about 1%.
_HLL_LG_CONFIG_K = 14


def stream_hourly_kpis(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain hourly views, orders, conversion and approximate distinct users, zero-filling hours with no events.

    Hours span the first event to the latest, so the last hour may be incomplete. Each hour stores an HLL sketch of
    its users plus view and order counts, so rows can be merged however late or early they arrive.
    """
    views, orders = (
        stream_table(spark, data_dir, table, pace.max_files)
        for table in (VIEWS, ORDERS)
    )
    activity = events(views, orders).select(
        time_slot("time", 60).alias("hour"), "customer_id", "views", "orders"
    )
    return (
        run_stream("hourly_kpis", activity, store_dir, _merge_hourly_kpis, pace)
        .read(LIVE_HOURLY_KPIS)
        .drop("users", "week")
    )


def _merge_hourly_kpis(change: Change, batch: DataFrame) -> None:
    counts = [zero_if_null(F.sum(name)).alias(name) for name in ("views", "orders")]
    sketch = F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("users")
    hourly_activity = materialize(batch.groupBy("hour").agg(sketch, *counts))
    min_hour, max_hour = hourly_activity.agg(F.min("hour"), F.max("hour")).first()
    if min_hour is None:
        return
    updates = (
        hourly_activity.unionByName(
            _find_missing_hours(change, min_hour, max_hour + 1),
            allowMissingColumns=True,
        )
        .withColumn(
            "hour_start",
            timestamp_at(F.date_from_unix_date(F.lit(0)), F.col("hour") * 3600),
        )
        .withColumn("week", week_start("hour_start"))
    )
    partitions = collect_partition_values(updates, "week")
    merged = (
        updates.unionByName(
            change.store.read(LIVE_HOURLY_KPIS, partitions), allowMissingColumns=True
        )
        .groupBy("hour_start", "week")
        .agg(
            F.when(F.count("users") > 0, F.hll_union_agg("users")).alias("users"),
            *counts
        )
        .select(
            "*",
            zero_if_null(F.hll_sketch_estimate("users")).alias("users_estimate"),
            conversion_pct(),
        )
    )
    change.replace_partitions(LIVE_HOURLY_KPIS, partitions, merged)


def _find_missing_hours(change: Change, start: int, stop: int) -> DataFrame:
    """Extend the table's recorded hour range to cover [`start`, `stop`) without gaps, and return the added hours."""
    covered_start, covered_stop = change.store.note(_HOURS_COVERED_KEY, (start, start))
    start = min(start, covered_start)
    stop = max(stop, covered_stop)
    change.note(_HOURS_COVERED_KEY, (start, stop))
    spark = change.store.spark
    return (
        spark.range(start, covered_start, 1, 1)
        .union(spark.range(covered_stop, stop, 1, 1))
        .toDF("hour")
    )
