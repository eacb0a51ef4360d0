"""Test that streaming results are independent of batch size, arrival order, stops and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from storemetrics.jobs import JOBS
from storemetrics.sources.shop import Shop
from storemetrics.sources.store import Store
from storemetrics.streaming import runner
from storemetrics.streaming.active_users import SEEN_USERS, stream_active_users
from storemetrics.streaming.dashboards import stream_category_views, stream_city_revenue
from storemetrics.streaming.intraday import stream_hourly_kpis
from storemetrics.streaming.reports import stream_weekly_reports
from storemetrics.streaming.runner import TriggerConfig
from tests.shops import append_parquet_files, june
from tests.support import SQL, assert_matches_sql, rows, stopping, unreadable

FEEDS = ("view_feed", "basket_feed")
FACTS = ("product_views", "shop_orders")


def assign_batch_round_robin(table, row_index, row):
    return row_index % 3


def assign_batch_by_load_date(table, row_index, row):
    """Assign a batch by load date, splitting the 2025-04-13 load across the second and third batches."""
    load_date = str(row[1])
    return (
        1 + row_index % 2
        if load_date == "2025-04-13"
        else (load_date > "2025-04-07") + (load_date > "2025-04-13")
    )


def assign_batch_middle_days_first(table, row_index, row):
    return {3: 0, 4: 1, 2: 2}[row[-1].month] if row_index % 10 else 2


def test_active_users_handles_date_gap_between_batches(spark, make_shop, store_dir):
    data_dir = make_shop()
    stream_active_users(spark, data_dir, store_dir)
    append_parquet_files(data_dir, product_views=[(9, 1, 1, june(30, "10:00"))])
    assert_matches_sql(
        stream_active_users(spark, data_dir, store_dir),
        SQL["stream_active_users"],
        data_dir,
    )


def test_ingests_new_file_with_epoch_modification_time(spark, make_shop, store_dir):
    data_dir = make_shop()
    stream_category_views(spark, data_dir, store_dir)
    (source_file,) = Path(data_dir, "product_views.parquet").iterdir()
    os.utime(shutil.copy(source_file, source_file.with_stem("restored")), (0, 0))
    assert_matches_sql(
        stream_category_views(spark, data_dir, store_dir),
        SQL["stream_category_views"],
        data_dir,
    )


def test_processing_time_trigger_ingests_files_until_stopped(
    spark, make_shop, store_dir
):
    data_dir = make_shop()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_category_views,
            spark,
            data_dir,
            store_dir,
            TriggerConfig(every="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_files(data_dir, product_views=[(9, 1, 1, june(9, "00:30"))])
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), SQL["stream_category_views"], data_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_missing_source_raises_error(spark, tmp_path, name):
    with pytest.raises((FileNotFoundError, AnalysisException), match="mistyped"):
        JOBS[name](spark, str(tmp_path / "mistyped"))


def test_hourly_kpis_fill_gaps_and_count_boundary_and_late_views(
    spark, make_shop, store_dir, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    view_times = ["10:00", "10:59:59.999999", "12:30"]
    data_dir = make_shop(
        product_views=[(n, n, 1, june(9, time)) for n, time in enumerate(view_times)],
        shop_orders=[],
    )
    assert [
        row[1:3] for row in rows(stream_hourly_kpis(spark, data_dir, store_dir))
    ] == [(2, 2), (0, 0), (1, 1)]

    append_parquet_files(
        data_dir,
        shop_orders=[
            (1, 1, june(9, "10:30")),
            (2, None, june(9, "00:00").replace(year=2026)),
        ],
    )
    with stopping({1}, after_publishing=True), pytest.raises(StreamingQueryException):
        stream_hourly_kpis(spark, data_dir, store_dir)

    append_parquet_files(
        data_dir,
        product_views=[(7, 1, 1, june(9, "10:15")), (8, 8, 1, june(9, "10:15"))],
    )
    append_parquet_files(data_dir, product_views=[(9, 9, 1, june(9, "08:00"))])
    hourly_rows = rows(
        stream_hourly_kpis(spark, data_dir, store_dir, TriggerConfig(max_files=1))
    )
    assert hourly_rows[:5] == [
        (june(9, "08:00"), 1, 1, 0, 0.0),
        (june(9, "09:00"), 0, 0, 0, 0.0),
        (june(9, "10:00"), 3, 4, 1, 25.0),
        (june(9, "11:00"), 0, 0, 0, 0.0),
        (june(9, "12:00"), 1, 1, 0, 0.0),
    ]
    assert len(hourly_rows) == 365 * 24 - 7 and hourly_rows[-1][1:] == (0, 0, 1, 0.0)


def test_hourly_kpis_zero_fill_full_day_outage(spark, sample_shop):
    hourly_df = stream_hourly_kpis(spark, sample_shop)
    assert (
        rows(hourly_df.filter("date(hour_start) = '2025-07-16'"), "views", "orders")
        == [(0, 0)] * 24
    )
    assert (
        sum(views for (views,) in rows(hourly_df, "views"))
        == Shop(spark, sample_shop).views.count()
    )


def test_late_item_reads_only_matching_order_id_partition(spark, make_shop, store_dir):
    old_id, middle_id, new_id = 1, 2**20, 2**21
    orders = [(n, 1, june(9, "10:00")) for n in (old_id, middle_id)]
    orphan_item = (1, middle_id + 1, 1, 1, Decimal(1))
    data_dir = make_shop(shop_orders=orders, order_items=[orphan_item])
    stream_city_revenue(spark, data_dir, store_dir)
    items = [(n + 1, n, 1, 1, Decimal(1)) for n in (old_id, new_id)]
    append_parquet_files(
        data_dir, shop_orders=[(new_id, 1, june(9, "11:00"))], order_items=items
    )
    with unreadable(*Path(store_dir).glob("*/id_range=1")):
        assert rows(stream_city_revenue(spark, data_dir, store_dir)) == [
            (june(9), "Москва", 2, 2000)
        ]


def test_late_view_restates_report_without_reading_order_items(
    spark, make_shop, store_dir
):
    data_dir = make_shop()
    append_parquet_files(data_dir, product_views=[(9, 1, 1, june(16, "00:00"))])
    stream_weekly_reports(spark, data_dir, store_dir)
    append_parquet_files(data_dir, product_views=[(10, 5, 1, june(10, "10:00"))])
    with unreadable(Path(data_dir, "order_items.parquet")):
        assert rows(
            stream_weekly_reports(spark, data_dir, store_dir), "wau", "total_revenue"
        )[-1] == (5, 155500.5)


def test_long_running_stream_compacts_writes_and_cleans_up_scratch_dir(
    spark, make_shop, store_dir, monkeypatch
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.iterdir())
    monkeypatch.setattr(runner, "_BATCHES_PER_COMPACTION", 2)
    data_dir = make_shop(product_views=[(1, 1, 1, june(9, "10:00"))], shop_orders=[])
    append_parquet_files(data_dir, product_views=[(2, 2, 1, june(9, "10:00"))])
    assert rows(
        stream_active_users(spark, data_dir, store_dir, TriggerConfig(max_files=1))
    ) == [(june(9), 2, 2)]
    assert (
        len(Store(spark, store_dir).live_folders(SEEN_USERS)) == 1
        and set(scratch_dir.iterdir()) == paths_before
    )
