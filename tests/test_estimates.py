"""Test sketch-based estimates against exact results."""

import pytest

from storemetrics.dashboards import estimates
from tests.support import rows, run_sql


@pytest.fixture(params=["large_shop", "odd_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_brand_reach(spark, shop):
    sql = """
        SELECT b.name, date_trunc('month', view_timestamp)::DATE AS month, count(*), count(DISTINCT customer_id)
        FROM product_views JOIN products p ON p.id = product_id LEFT JOIN brands b ON b.id = brand_id
        WHERE customer_id IS NOT NULL
        GROUP BY GROUPING SETS ((b.name, month), (b.name))
    """
    for actual, expected in zip(
        rows(estimates.approx_brand_reach(spark, shop)),
        rows(run_sql(sql, shop)),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert_close(actual[3], expected[3])


def test_order_value_quantiles_are_observed_values_within_rank_error(spark, shop):
    sql = """
        SELECT week, list(value ORDER BY value)
        FROM (SELECT o.id, date_trunc('week', order_timestamp)::DATE AS week,
                     sum(quantity * price::DECIMAL(38, 2)) AS value
              FROM order_items JOIN shop_orders o ON o.id = order_id JOIN products p ON p.id = product_id
              GROUP BY ALL)
        GROUP BY week
    """
    values_by_week = dict(rows(run_sql(sql, shop)))
    actual = rows(estimates.approx_order_value_quantiles(spark, shop))
    assert [row[:2] for row in actual] == [
        (week, len(values)) for week, values in values_by_week.items()
    ]
    for week, n, *quantiles in actual:
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in [
                value
                for rank, value in enumerate(values_by_week[week], 1)
                if abs(rank - q * n) <= 0.002 * n + 1
            ]


def test_most_viewed_products(spark, shop):
    sql = """
        SELECT date_trunc('week', view_timestamp)::DATE AS week, product_id, count(*),
               sum(count(*)) OVER (PARTITION BY week)::BIGINT
        FROM product_views WHERE product_id IS NOT NULL GROUP BY week, product_id
    """
    heavy_hitters = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_most_viewed_products(spark, shop))
    }
    for week, product_id, views, total_views in rows(run_sql(sql, shop)):
        if actual := heavy_hitters.pop((week, product_id), None):
            assert (
                views >= 0.001 * total_views >= abs(actual[0] - views)
                and actual[1] == total_views
            )
        else:
            assert views <= 0.002 * total_views
    assert heavy_hitters == {}
