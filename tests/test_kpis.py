"""Tests for KPI definitions and stored KPI tables, using hand-calculated values for the small shop dataset."""

from decimal import Decimal

import pytest

from storemetrics.dashboards.ad_hoc import shop_sql
from storemetrics.dashboards.kpi_table import kpi_table_upsert
from storemetrics.dashboards.refresh import DAILY, DEMAND, dashboard_refresh
from storemetrics.dashboards.users import all_activity
from storemetrics.sources.store import Store
from tests.shops import append_parquet_files, june
from tests.support import SimulatedCrash, rows, stopping

ZERO_KPIS = (0, 0.0, 0, 0)


def test_all_activity_registers_sql_view(spark, small_shop):
    all_activity(spark, small_shop)
    assert rows(spark.sql("SELECT count(*), count(customer_id) FROM all_activity")) == [
        (10, 8)
    ]


def test_ad_hoc_sql_can_query_shop_tables(spark, small_shop):
    query = """
        SELECT order_timestamp::date, sum(price * quantity)
        FROM orders JOIN order_items ON order_id = orders.id JOIN products ON products.id = product_id
        WHERE order_timestamp::date IN (SELECT activity_date FROM all_activity WHERE customer_id = 1) GROUP BY 1
    """
    assert rows(shop_sql(spark, small_shop, query)) == [(june(9), Decimal("4500.50"))]


def test_kpi_table_upsert_applies_successive_feeds(spark, make_shop, store_dir):
    first_dir = make_shop(
        view_feed=[
            (1, june(16), 5, 1, june(9, "15:00")),
            (2, june(16), 5, 1, june(16, "10:00")),
        ]
    )
    second_dir = make_shop(
        basket_feed=[("b", june(17), 5, june(9, "16:00"), [(1, 1), (1, 0), (404, 1)])]
    )
    for data_dir in (first_dir, first_dir, second_dir):
        kpi_df = kpi_table_upsert(spark, data_dir, store_dir)

    assert rows(kpi_df.filter("action != 'kept'")) == [
        (june(9), 3, 5, 2, 40.0, Decimal("5500.50"), "restated"),
        (june(16), 1, 1, 0, 0.0, 0, "inserted"),
    ]
    assert kpi_df.count() == 8


def test_dashboard_refresh_replaces_both_tables_atomically(spark, make_shop, store_dir):
    def read_totals():
        store = Store(spark, store_dir)
        return [
            tuple(store.read(table).selectExpr("sum(views)", "sum(revenue)").first())
            for table in (DEMAND, DAILY)
        ]

    data_dir = make_shop()
    dashboard_refresh(spark, data_dir, store_dir)
    append_parquet_files(data_dir, product_views=[(9, 5, 1, june(16, "10:00"))])
    with stopping({1}), pytest.raises(SimulatedCrash):
        dashboard_refresh(spark, data_dir, store_dir)
    assert read_totals() == [(8, Decimal("155500.50"))] * 2

    dashboard_refresh(spark, data_dir, store_dir)
    assert read_totals() == [(9, Decimal("155500.50"))] * 2
    assert rows(Store(spark, store_dir).read(DAILY))[-1] == (
        june(16),
        1,
        4,
        5,
        1,
        0,
        0.0,
        0,
    )
