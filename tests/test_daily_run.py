from decimal import Decimal

import pytest
from storemetrics.loading.daily_run import CURSOR_KEY, scheduled_daily_run
from storemetrics.sources.store import Store
from storemetrics.sources.tables import STORED_ITEMS, STORED_ORDERS, STORED_VIEWS
from tests.shops import june, small_shop_tables, write_shop
from tests.support import rows

# June 15 is a Sunday with no feed batch. Customer 404 is a deliberately unknown ID that should be rejected.
VIEW_FEED = [
    (1, june(14), 1, 1, june(14, "10:00")),
    (2, june(14), 404, 1, june(14, "10:00")),
    (3, june(14), 5, 1, june(3, "10:00")),
    (4, june(16), 5, 1, june(14, "10:00")),
    (5, june(16), 4, 1, june(4, "10:00")),
]
BASKET_FEED = [
    ("a", june(14), 1, june(15, "00:00"), [(1, 2)]),
    ("b", june(16), 2, june(15, "12:00"), [(3, 1)]),
]
EXPECTED_RUNS = [
    (june(14), 1, 0, 0.0, 0, 4, None, None, None),
    (
        june(15),
        2,
        1,
        100.0,
        2000,
        3,
        "2025-06-09_to_2025-06-15",
        4,
        Decimal("157500.50"),
    ),
    (june(16), 0, 0, 0.0, 0, 4, None, None, None),
]


@pytest.fixture(scope="module")
def fed_shop(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("fed")
    return write_shop(
        data_dir, **small_shop_tables(), view_feed=VIEW_FEED, basket_feed=BASKET_FEED
    )


@pytest.fixture(scope="module")
def undisturbed(spark, fed_shop, tmp_path_factory):
    baseline_dir = str(tmp_path_factory.mktemp("undisturbed"))
    assert rows(scheduled_daily_run(spark, fed_shop, baseline_dir)) == EXPECTED_RUNS
    return baseline_dir


def test_invalid_cursor_falls_back_to_start_date(spark, fed_shop, store_dir):
    with Store(spark, store_dir).change() as transaction:
        transaction.note(CURSOR_KEY, "yesterday")
    assert (
        rows(scheduled_daily_run(spark, fed_shop, store_dir, start_date=june(16)))
        == EXPECTED_RUNS[2:]
    )
    assert Store(spark, store_dir).note(CURSOR_KEY) == "2025-06-17"
