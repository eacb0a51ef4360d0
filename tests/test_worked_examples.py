"""Job tests with hand-calculated expected results, using the small shop dataset or minimal edge-case inputs."""

from decimal import Decimal

import pytest
from pytest import approx

from storemetrics.jobs import JOBS
from tests.shops import june
from tests.support import rows

MOSCOW, KAZAN = "Москва", "Казань"


@pytest.fixture
def run(spark, small_shop, make_shop):
    """Return a function that runs a job on the small shop dataset, with optional table overrides, and collects its rows."""

    def run_job(job_name, condition="true", **table_overrides):
        return rows(
            JOBS[job_name](
                spark, make_shop(**table_overrides) if table_overrides else small_shop
            ).filter(condition)
        )

    return run_job


def with_ids(records) -> list[tuple]:
    return [(row_id, *record) for row_id, record in enumerate(records, 1)]


def test_active_users(run):
    dates, dau, wau, mau = zip(*run("active_users"))
    assert dates == tuple(june(day) for day in range(2, 16))
    assert dau == (1, 0, 0, 1, 0, 0, 1, 2, 0, 2, 0, 0, 0, 1)
    assert wau == mau == (1, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 3, 3, 4)


def test_wau_and_mau_windows_span_exactly_7_and_30_days(run):
    views = with_ids(
        [(1, 1, june(1, "00:00")), (None, 1, june(1, "00:00").replace(month=7))]
    )
    counts = [
        row[1:] for row in run("active_users", product_views=views, shop_orders=[])
    ]
    assert counts == [(1, 1, 1)] + [(0, 1, 1)] * 6 + [(0, 0, 1)] * 23 + [(0, 0, 0)]


def test_sales_trend(run):
    assert run("sales_trend") == [
        ("day", june(9), 1, 4500.5),
        ("day", june(11), 2, 150000),
        ("day", june(13), 1, 1000),
        ("month", june(1), 4, 155500.5),
        ("week", june(9), 4, 155500.5),
    ]


def test_conversion_trend(run):
    assert run(
        "conversion_trend", "grain != 'day' OR period_start >= '2025-06-09'"
    ) == [
        ("day", june(9), 4, 1, 25),
        ("day", june(11), 0, 2, 0),
        ("day", june(13), 0, 1, 0),
        ("day", june(15), 1, 0, 0),
        ("month", june(1), 8, 4, 50),
        ("week", june(2), 3, 0, 0),
        ("week", june(9), 5, 4, 80),
    ]


def test_category_ranking_gives_ties_equal_rank_and_includes_null_category(run):
    views = with_ids(
        (1, product_id, june(9, "10:00")) for product_id in (1, 1, 2, 2, 3, 404)
    )
    assert run("category_popularity", product_views=views, order_items=[]) == [
        (june(1), None, 1, 0, 0, 3),
        (june(1), "Audio", 2, 0, 0, 1),
        (june(1), "Cables", 2, 0, 0, 1),
    ]


def test_brand_popularity(run):
    assert run("brand_popularity") == [
        ("all", None, 1, 1, 150000, 3),
        ("all", "Alpha", 4, 3, 3000, 1),
        ("all", "Beta", 3, 1, 2500.5, 2),
        ("last_week", None, 1, 1, 150000, 3),
        ("last_week", "Alpha", 2, 3, 3000, 1),
        ("last_week", "Beta", 2, 1, 2500.5, 2),
    ]


def test_order_without_items_shifts_last_week_window(run):
    orders = [(9, None, june(21, "00:00"))]
    assert run("brand_popularity", "period = 'last_week'", shop_orders=orders) == [
        ("last_week", None, 1, 0, 0, 1)
    ]


def test_city_revenue(run):
    assert run("city_revenue") == [
        ("day", june(9), MOSCOW, 4500.5),
        ("day", june(11), KAZAN, 150000),
        ("month", june(1), KAZAN, 150000),
        ("month", june(1), MOSCOW, 4500.5),
        ("week", june(9), KAZAN, 150000),
        ("week", june(9), MOSCOW, 4500.5),
    ]


def test_weekly_city_stats(run):
    assert run("weekly_city_stats") == [
        (june(9), KAZAN, 1, 150000, approx(150000 / 154500.5), 1),
        (june(9), MOSCOW, 1, 4500.5, approx(4500.5 / 154500.5), 2),
    ]


def test_drilldown_counts_an_order_once_at_every_level(run):
    assert run("revenue_drilldown", "level >= 5") == [
        (5, None, None, None, 1, 0, 1, 1000),
        (5, None, KAZAN, None, 1, 1, 1, 150000),
        (5, None, MOSCOW, None, 1, 1, 3, 4500.5),
        (6, None, None, None, 1, 1, 1, 150000),
        (6, None, None, "Audio", 2, 1, 3, 3000),
        (6, None, None, "Cables", 1, 1, 1, 2500.5),
        (7, None, None, None, 3, 2, 5, 155500.5),
    ]


def test_top_products_are_ranked_by_units_then_views_then_id(run):
    top_products = run(
        "top_products_by_category",
        products=with_ids([("Same name", 1, 1, Decimal(1))] * 7),
        product_views=with_ids(
            (1, product_id, june(9, "10:00")) for product_id in (1, 2, 3, 4, 5, 6, 6)
        ),
        order_items=[(1, 1, 7, 1, Decimal(1))],
    )
    assert [row[2:4] for row in top_products] == [
        (1, 7),
        (2, 6),
        (3, 1),
        (4, 2),
        (5, 3),
    ]


def test_product_revenue_shares(run):
    assert run("product_revenue_shares") == [
        (1, 2, 3000, approx(3000 / 155500.5), approx(153000 / 155500.5)),
        (2, 3, 2500.5, approx(2500.5 / 155500.5), 1),
        (3, 1, 150000, approx(150000 / 155500.5), approx(150000 / 155500.5)),
    ]


def test_wau_breakdown(run):
    views = with_ids(
        (customer_id, 1, june(day, "10:00"))
        for customer_id, day in [(1, 2), (1, 9), (2, 8), (2, 16), (3, 15)]
    )
    assert run("wau_breakdown", product_views=views, shop_orders=[]) == [
        (june(2), 2, 2, 0, 0, 0),
        (june(9), 2, 1, 1, 0, 1),
        (june(16), 1, 0, 0, 1, 2),
    ]


def test_cohort_retention(run):
    assert run("cohort_retention", shop_orders=[(1, 1, june(9, "08:00"))]) == [
        (june(2), 0, 3, 3, 0, 1),
        (june(2), 1, 3, 2, 1, approx(2 / 3)),
        (june(9), 0, 1, 1, 0, 1),
    ]


def test_customer_value(run):
    assert run("customer_value") == [
        (1, MOSCOW, 3, 1, 2, 4500.5, 6, 1),
        (2, MOSCOW, 2, 1, 3, 0, 4, 2),
        (3, KAZAN, 1, 1, 2, 150000, 4, 1),
        (4, "Новосибирск", 1, 0, 1, 0, None, 1),
        (5, "Екатеринбург", 0, 0, 0, 0, None, 1),
    ]


def test_gap_of_exactly_30_minutes_starts_new_session(run):
    first_ts, second_ts, third_ts = (
        june(9, time) for time in ("10:00", "10:29:59.999999", "10:59:59.999999")
    )
    views = with_ids(
        [(1, 1, first_ts), (1, 1, second_ts), (1, None, third_ts), (None, 1, first_ts)]
    )
    assert run(
        "browsing_sessions", product_views=views, shop_orders=[(1, 1, third_ts)]
    ) == [
        (1, first_ts, second_ts, 2, 0, 1),
        (1, third_ts, third_ts, 1, 1, 0),
    ]


def test_orders_are_attributed_only_to_earlier_views(run):
    assert run("order_view_attribution") == [
        (1, 1, 1, 1, 2, 4, 8 * 3600),
        (2, 1, 1, 2, 0, None, None),
        (3, 2, 3, 3, 0, None, None),
        (4, 4, None, 1, 0, None, None),
    ]


def test_conversion_window_excludes_order_exactly_168_hours_after_view(run):
    assert run(
        "product_viewer_conversion",
        product_views=with_ids(
            (customer_id, 1, june(2, "10:00")) for customer_id in (1, 2, 3, 4)
        ),
        shop_orders=with_ids(
            [
                (1, june(9, "09:59:59.999999")),
                (2, june(9, "10:00")),
                (3, june(2, "09:59")),
            ]
        ),
        order_items=with_ids((order_id, 1, 1, Decimal(1)) for order_id in (1, 2, 3)),
    ) == [(1, 4, 1, 25), (2, 0, 0, 0), (3, 0, 0, 0)]


def test_daily_price_is_mode_with_ties_broken_by_highest_price(run):
    paid_prices = [
        (1, 900),
        (3, 900),
        (3, 900),
        (3, 950),
        (4, 900),
        (4, 1000),
        (6, 900),
    ]
    assert run(
        "product_price_history",
        shop_orders=[(day, 1, june(day, "10:00")) for day in range(1, 7)],
        order_items=with_ids((day, 1, 1, Decimal(price)) for day, price in paid_prices),
    ) == [
        (1, june(1), june(4), 900, 2, False),
        (1, june(4), june(6), 1000, 1, True),
        (1, june(6), None, 900, 1, False),
    ]


def test_priced_order_lines(run):
    assert run("priced_order_lines") == [
        (1, 1, june(9), 1, MOSCOW, 1, 2, 1000, 2000),
        (2, 1, june(9), 1, MOSCOW, 2, 1, 2500.5, 2500.5),
        (3, 2, june(11), 3, KAZAN, 3, 1, 150000, 150000),
        (4, 4, june(13), None, None, 1, 1, 1000, 1000),
    ]


def test_revenue_reconciliation(run):
    assert run("revenue_reconciliation") == [
        (june(9), 1, 0, 0, 0, 4500.5, 4500.5, 0),
        (june(11), 2, 1, 0, 0, 150000, 150000, 0),
        (june(13), 1, 0, 1, 0, 1000, 0, 1000),
    ]


def test_revenue_restatement(run):
    assert run("revenue_restatement") == [
        (june(9), None, 1, 0, 150000, 150000, 0),
        (june(9), "Alpha", 2, 1, 3000, 2800, 200),
        (june(9), "Beta", 1, 0, 2500.5, 2500.5, 0),
    ]


def test_change_drivers_include_only_segments_matching_overall_direction(run):
    orders = with_ids([(1, june(2, "10:00")), (None, june(9, "10:00"))])
    items = with_ids([(1, 2, 2, Decimal(1)), (2, 1, 1, Decimal(1))])
    expected_metrics = (0, 5001, -5001, -4001, approx(5001 / 4001))
    assert run("revenue_change_drivers", shop_orders=orders, order_items=items) == [
        (june(9), dimension, 1, segment, *expected_metrics)
        for dimension, segment in [
            ("brand", "Beta"),
            ("category", "Cables"),
            ("city", MOSCOW),
            ("product", "2"),
        ]
    ]


def test_replayed_orders_match_on_item_counts_ignoring_item_order(run):
    products_by_order = {1: [1, 1, 2], 2: [2, 1, 1], 3: [1, 2, 2]}
    assert run(
        "replayed_orders",
        shop_orders=with_ids([(None, june(9, "10:00"))] * 5),
        order_items=with_ids(
            (order_id, product_id, 1, Decimal(order_id))
            for order_id in products_by_order
            for product_id in products_by_order[order_id]
        ),
    ) == [(2, 1, june(9), 3, 4500.5), (5, 4, june(9), 0, 0)]


def test_late_arrivals(run):
    event_times = {
        1: june(16, "00:00"),
        2: june(15, "23:59:59.999999"),
        3: june(17, "00:00"),
        4: None,
    }
    assert run(
        "late_arrivals",
        view_feed=[(key, june(16), 1, 1, event_times[key]) for key in (1, 1, 2, 3, 4)],
    ) == [
        ("view_feed", june(16), days_late, deliveries, 1, 0.25)
        for days_late, deliveries in [(None, 1), (-1, 1), (0, 2), (1, 1)]
    ]


def test_feed_data_quality_checks(run):
    basket = ("b", june(16), 404, None, [(1, 1), None, (405, 0)])
    feeds = {
        "basket_feed": [basket, basket],
        "view_feed": [(7, june(16), None, 406, june(16, "10:00"))],
        "customer_feed": [
            (1, "", "c1@example.com", "1" * 20, None),
            (2, "😀" * 100, "C1@example.com", "1" * 21, ""),
        ],
        "product_feed": with_ids(
            ("a", "b", "c", Decimal(price))
            for price in ("99999999.9949", "99999999.995")
        ),
    }
    assert run("check_required_values", **feeds) == [
        ("basket_feed", "b", 0, "order_timestamp", "not_null"),
        ("basket_feed", "b", 2, "items.product_id", "not_null"),
        ("basket_feed", "b", 2, "items.quantity", "not_null"),
        ("customer_feed", "1", 0, "city", "not_null"),
    ]
    assert run("check_unique_values", **feeds) == [
        ("basket_feed", "basket_key", "b", 2, None),
        ("customer_feed", "email", "c1@example.com", 1, 1),
    ]
    assert run("check_foreign_keys", **feeds) == [
        ("basket_feed", "b", 0, "customer_id", 404, "foreign_key"),
        ("basket_feed", "b", 3, "items.product_id", 405, "foreign_key"),
        ("view_feed", "7", 0, "product_id", 406, "foreign_key"),
    ]
    assert run("check_value_limits", **feeds) == [
        ("basket_feed", "b", 3, "items.quantity", "positive", 0),
        ("customer_feed", "2", 0, "phone", "length", 21),
        ("product_feed", "2", 0, "raw_price", "overflow", Decimal("99999999.995")),
    ]


def test_city_anomaly_requires_over_50_percent_deviation_from_baseline(run):
    order_counts = {
        (customer_id, start_day + 7 * week): 6
        for customer_id in (1, 3)
        for start_day in (1, 2)
        for week in range(4)
    }
    order_counts |= {(1, 29): 3, (3, 29): 2, (1, 30): 10, (3, 30): 9}
    orders = with_ids(
        (customer_id, june(day, "10:00"))
        for (customer_id, day), count in order_counts.items()
        for _ in range(count)
    )
    assert run("city_kpi_anomalies", shop_orders=orders) == [
        (june(29), KAZAN, "orders", 2, 6, "drop"),
        (june(30), MOSCOW, "orders", 10, 6, "spike"),
    ]
