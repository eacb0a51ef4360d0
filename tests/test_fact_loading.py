"""Tests for the fact loaders. Synthetic feed rows with unknown IDs and missing values exercise batch rejection."""

import json
from pathlib import Path

import pytest
from storemetrics.loading.facts import append_views, load_daily_facts
from storemetrics.quality.audits import store_constraint_audit, store_reference_audit
from tests.shops import append_parquet_files, june
from tests.support import rows

VIEW_FEED = [
    (20, june(16), 1, 1, june(16, "10:00")),
    (20, june(16), 1, 1, june(16, "10:00")),
    (30, june(16), None, None, june(9, "23:00")),
    (10, june(17), 6, 1, june(17, "10:00")),
    (11, june(18), 2, 2, june(18, "10:00")),
]
BASKET_FEED = [
    ("a", june(16), 1, june(16, "11:00"), [(2, 1), (2, 3)]),
    ("b", june(17), None, june(17, "11:00"), None),
    ("c", june(19), 404, None, [(1, 1), (404, 0), None]),
]


@pytest.fixture
def fed_shop(make_shop):
    return make_shop(view_feed=VIEW_FEED, basket_feed=BASKET_FEED)


def test_later_feed_is_assigned_higher_ids(spark, fed_shop, make_shop, store_dir):
    append_views(spark, fed_shop, store_dir)
    later_data_dir = make_shop(
        view_feed=[VIEW_FEED[-1], (1, june(18), 2, 2, june(18, "10:00"))]
    )
    assert rows(append_views(spark, later_data_dir, store_dir), "id", "view_key") == [
        (12, 11),
        (13, 1),
    ]


def test_rejected_batch_loads_after_missing_customer_is_added(
    spark, fed_shop, store_dir
):
    def run_load(**date_range):
        load_log_df = load_daily_facts(spark, fed_shop, store_dir, **date_range)
        return [
            (load_date.day, *rest)
            for load_date, *rest in rows(
                load_log_df, "load_date", "committed", "stored_views", "stored_orders"
            )
        ]

    assert run_load(last_day=june(17)) == [(16, True, 10, 5), (17, False, 10, 5)]
    assert run_load(first_day=june(18), last_day=june(18)) == [(18, True, 11, 5)]
    append_parquet_files(
        fed_shop, customers=[(6, "Customer 6", "c6@example.com", "006", "Казань")]
    )
    assert run_load() == [
        (16, True, 10, 5),
        (17, True, 11, 6),
        (18, True, 12, 6),
        (19, False, 12, 6),
    ]

    for audit in (store_constraint_audit, store_reference_audit):
        assert rows(audit(spark, store_dir).filter("NOT passed")) == []
