"""Test jobs run in sequence on a shared store: incremental loads, reruns, repairs and erasures."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from storemetrics.dashboards.refresh import dashboard_refresh
from storemetrics.loading.dimensions import load_dimensions
from storemetrics.loading.erasure import ERASURES, FOLDERS_TO_PURGE, erase_customers
from storemetrics.sources.store import Store
from storemetrics.sources.tables import STORED_VIEWS, read_table
from tests.shops import june
from tests.support import rows

WEEK = "2025-06-09_to_2025-06-15"
VIEW = (1, june(16), 1, 1, june(16, "10:00"))
BASKET = ("a", june(16), 1, june(16, "11:00"), [(1, 2)])


def make_high_volume_feeds(event_day: int, load_day: int) -> dict[str, list]:
    """Build feeds with enough volume for one day to exceed all four default minimum thresholds."""
    return {
        "view_feed": [
            (n, june(load_day), n, 1, june(event_day, "10:00"))
            for n in range(100, 1350)
        ],
        "basket_feed": [
            (str(n), june(load_day), n, june(event_day, "11:00"), [(3, 1)])
            for n in range(100, 160)
        ],
    }


MANY_CUSTOMERS = [(n, "Made up", f"{n}@example.com", "", "Казань") for n in range(1350)]


def read_published_table(store_dir: str, table_name: str) -> list[tuple]:
    """Read a table as an external tool would, using only the catalog to locate its files."""
    with duckdb.connect() as connection:
        latest_catalog_sql = f"SELECT * FROM '{store_dir}/catalog/*.json' QUALIFY edition = max(edition) OVER ()"
        paths = connection.sql(
            f"SELECT path FROM ({latest_catalog_sql}) WHERE table_name = '{table_name}'"
        ).fetchall()
        files = [f"{urlparse(path).path}/*.parquet" for (path,) in paths]
        return rows(
            connection.read_parquet(files, hive_partitioning=False).to_arrow_table()
        )


def test_external_readers_see_only_latest_refresh(
    spark, small_shop, make_shop, store_dir
):
    dashboard_refresh(
        spark, make_shop(shop_orders=[(1, 1, june(20, "10:00"))]), store_dir
    )
    demand = rows(dashboard_refresh(spark, small_shop, store_dir))
    assert (
        read_published_table(store_dir, "dashboard_demand") == demand
        and sum(row[-1] for row in demand) == 155500.5
    )
    assert len(read_published_table(store_dir, "dashboard_daily")) == 14


def test_erased_customers_remain_only_in_directories_marked_for_purge(
    spark, make_shop, store_dir, tmp_path
):
    customer_rows = [
        (1, "Made up", "new@example.com", "", ""),
        (2, "Made up", "c1@example.com", "", ""),
    ]
    load_dimensions(spark, make_shop(customer_feed=customer_rows), store_dir)
    requests_path = str(tmp_path / "requests")
    emails_df = spark.sql(
        "VALUES 'new@example.com', 'c1@example.com', 'C2@example.com', NULL"
    )
    emails_df.toDF("email").write.parquet(requests_path)

    assert rows(
        erase_customers(spark, store_dir, requests_path).filter(
            "dau_before != dau_after"
        )
    ) == [
        (june(2), 1, 0, 1, 0, 1, 0),
        (june(9), 4, 1, 2, 1, 2, 1),
    ]
    store = Store(spark, store_dir)
    assert rows(store.read(ERASURES), "id") == [(1,), (6,)]
    purge_dirs = {Path(path) for (path,) in rows(store.read(FOLDERS_TO_PURGE))}
    retained_files = (
        file
        for file in Path(store_dir).rglob("*.parquet")
        if file.parent not in purge_dirs
    )
    content = str([pq.read_table(file).to_pylist() for file in retained_files])
    assert (
        "c2@example.com" in content
        and "c1@example.com" not in content
        and "new@example.com" not in content
    )
    erase_customers(spark, store_dir, requests_path)
    assert Store(spark, store_dir).version == store.version
