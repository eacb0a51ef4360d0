"""Test that each model beats a baseline on held-out data and handles edge cases and empty input."""

import shutil
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from storemetrics.jobs import JOBS
from storemetrics.models import recommendations
from storemetrics.models.anomalies import learned_kpi_anomalies
from storemetrics.models.categories import product_category_prediction
from storemetrics.models.forecast import forecast_week, kpi_forecast, kpi_outlook
from storemetrics.models.propensity import purchase_propensity
from storemetrics.models.recommendations import product_recommendations, recommend
from storemetrics.models.segments import customer_segments
from storemetrics.session import create_local_df
from tests.shops import append_parquet_files, june
from tests.support import rows, run_sql

MODELS = [name for name, job in JOBS.items() if ".models." in job.__module__]


@pytest.mark.parametrize("name", MODELS)
def test_empty_input_returns_no_rows(spark, empty_shop, name):
    assert rows(JOBS[name](spark, empty_shop)) == []


@pytest.mark.parametrize(
    ("name", "learned"),
    [
        ("kpi_forecast", "forecast"),
        ("purchase_propensity", "probability"),
        ("product_recommendations", "score"),
    ],
)
def test_holdout_data_does_not_leak_into_training(
    spark, odd_shop, tmp_path, name, learned
):
    def get_predictions(data_dir):
        predictions_df = JOBS[name](spark, data_dir).drop("actual", "ordered")
        return rows(
            predictions_df.selectExpr("*", f"round({learned}, 9) AS figure").drop(
                learned
            )
        )

    augmented_dir = shutil.copytree(odd_shop, str(tmp_path / "busier"))
    last_day = (
        datetime(2025, 4, 7, 12)
        if name == "product_recommendations"
        else datetime(2025, 4, 14)
    )
    append_parquet_files(
        augmented_dir,
        product_views=[(100 + n, n, 10, last_day) for n in range(3, 40)],
        shop_orders=[(100 + n, n, last_day) for n in range(3, 40)],
    )
    baseline = get_predictions(odd_shop)
    assert baseline == get_predictions(augmented_dir)
    assert baseline and all(0 <= row[-1] < np.inf for row in baseline)


def test_forecast_preserves_weekly_seasonality_after_outage(spark):
    start = date(2025, 1, 6)
    weekly_pattern = [100, 100, 100, 100, 100, 300, 200]
    series = [
        (
            start + timedelta(n),
            city,
            "dau",
            0 if n == 52 else weekly_pattern[n % 7] * scale,
        )
        for n in range(56)
        for city, scale in (("large", 3), ("small", 1))
    ]
    forecast_df = forecast_week(
        create_local_df(
            spark, series, "date date, city string, metric string, value long"
        )
    )
    assert rows(forecast_df.where("city = 'small'"), "date", "forecast") == [
        (start + timedelta(56 + n), pytest.approx(value))
        for n, value in enumerate(weekly_pattern)
    ]


def test_outlook_covers_week_after_last_date(spark, small_shop):
    assert Counter(rows(kpi_outlook(spark, small_shop), "date")) == {
        (june(day),): 8 for day in range(16, 23)
    }


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


@pytest.mark.parametrize(
    ("cutoff", "leeway"), [(None, 1.33), (june(20), 2)], ids=["long past", "short past"]
)
def test_propensity_beats_past_orders_baseline_and_is_calibrated(
    spark, sample_shop, cutoff, leeway
):
    scored = purchase_propensity(spark, sample_shop, cutoff=cutoff).toPandas()
    assert area_under_roc(scored.probability, scored.ordered) > area_under_roc(
        scored.past_orders, scored.ordered
    )
    assert 1 / leeway < scored.probability.mean() / scored.ordered.mean() < leeway


def test_propensity_defaults_to_half_without_training_data(spark, small_shop):
    assert rows(purchase_propensity(spark, small_shop, cutoff=june(2))) == [
        (1, 0, True, 0.5)
    ]


def test_recommendations_beat_popularity_baseline(spark, sample_shop):
    sql = """
        SELECT customer_id, product_id, min(view_timestamp::DATE) > max(max(view_timestamp::DATE)) OVER () - 14
        FROM product_views WHERE customer_id IS NOT NULL AND product_id IN (SELECT id FROM products)
        GROUP BY customer_id, product_id
    """
    history = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, item, is_held_out in rows(run_sql(sql, sample_shop)):
        (holdout if is_held_out else history)[user].add(item)
    viewer_counts = Counter(item for seen in history.values() for item in seen)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    for user, *rec in rows(product_recommendations(spark, sample_shop)):
        recs_by_user[user].append(rec)

    hits = baseline_hits = 0
    assert recs_by_user.keys() == history.keys()
    for user, seen in history.items():
        ranks, items, scores = zip(*recs_by_user[user])
        assert (
            ranks == tuple(range(1, 11))
            and len(set(items) & viewer_counts.keys() - seen) == 10
        )
        assert list(scores) == sorted(scores, reverse=True)
        hits += not holdout[user].isdisjoint(items)
        baseline_hits += not holdout[user].isdisjoint(
            [item for item in popular_items if item not in seen][:10]
        )
    assert hits > 1.3 * baseline_hits


def test_recommendations_find_unseen_products_when_most_are_viewed(spark):
    unseen = {1: [], 2: [3, 130, 299], 3: [63, 64, *range(200, 300)]}
    history = [
        (user, item, item % 2 or None)
        for user in unseen
        for item in range(300)
        if item not in unseen[user]
    ]
    recs_df = recommend(
        create_local_df(
            spark, history, "customer_id long, product_id long, category_id long"
        ),
        10,
    )
    actual = rows(recs_df, "customer_id", "product_id")
    assert (
        Counter(user for user, item in set(actual) if item in unseen[user])
        == {2: 3, 3: 10}
        and len(actual) == 13
    )


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    prior, rng = 3.0, np.random.default_rng(0)
    monkeypatch.setattr(recommendations, "_prior_strength", lambda *dfs: prior)
    categories = {item: item % 4 or None for item in range(400)}
    seen = {
        user: set(rng.choice(400, size, replace=False).tolist())
        for user, size in enumerate([1, 3, 40, 370] * 6)
    }
    viewer_counts = Counter(item for items in seen.values() for item in items)
    category_counts = Counter(categories[item] for item in viewer_counts.elements())

    def get_top_k(seen_items):
        affinity = Counter(categories[item] for item in seen_items if categories[item])

        def score_item(item):
            affinity_score = affinity[categories[item]] * (
                viewer_counts[item] / category_counts[categories[item]]
            )
            return affinity_score + prior * (
                viewer_counts[item] / viewer_counts.total()
            )

        return sorted(
            viewer_counts.keys() - seen_items,
            key=lambda item: (-score_item(item), item),
        )[:10]

    history = [(user, item, categories[item]) for user in seen for item in seen[user]]
    recs_df = recommend(
        create_local_df(
            spark, history, "customer_id long, product_id long, category_id long"
        ),
        10,
    )
    assert rows(recs_df.drop("score")) == [
        (user, *rec) for user in seen for rec in enumerate(get_top_k(seen[user]), 1)
    ]


def test_segments_have_lower_inertia_than_quadrant_baseline(spark, sample_shop):
    customers = customer_segments(spark, sample_shop).toPandas()
    features = np.log1p(customers[["views", "orders", "active_days"]])
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(groups):
        return (
            ((features - features.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers.segment).mean().to_numpy()
    nearest_segment = ((features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert list(customers.segment.value_counts().index) == [1, 2, 3, 4]
    assert (nearest_segment == customers.segment).mean() >= 0.99
    assert compute_inertia(customers.segment) < compute_inertia(
        [features.views > 0, features.orders > 0]
    )


def test_identical_customers_share_one_segment(spark, make_shop):
    data_dir = make_shop(
        product_views=[(n, n, 1, june(9, "10:00")) for n in range(3)], shop_orders=[]
    )
    assert rows(customer_segments(spark, data_dir)) == [
        (n, 1, 0, 1, 1) for n in range(3)
    ]


def test_category_prediction_beats_brand_baseline(spark, sample_shop):
    baseline_sql = """
        SELECT count(*) FROM products p
        WHERE id % 5 = 0 AND category_id = (
            SELECT category_id FROM products t WHERE t.id % 5 <> 0 AND t.brand_id = p.brand_id
            GROUP BY category_id ORDER BY count(category_id) DESC, category_id LIMIT 1
        )
    """
    predictions_df = product_category_prediction(spark, sample_shop)
    assert predictions_df.where("predicted_category_id IS NULL").isEmpty()
    correct_count = predictions_df.where(
        "role = 'test' AND predicted_category_id = category_id"
    ).count()
    assert correct_count > 1.3 * rows(run_sql(baseline_sql, sample_shop))[0][0]


def test_category_prediction_handles_high_cardinality_labels(spark, make_shop):
    products = [
        (n, f"word{n * 7 % 1999}", n // 10, n // 10, Decimal(n % 97 + 1))
        for n in range(6000)
    ]
    predictions_df = product_category_prediction(spark, make_shop(products=products))
    assert (
        predictions_df.where(
            "role = 'test' AND predicted_category_id = category_id"
        ).count()
        == 1200
    )


@pytest.mark.parametrize(
    ("labels", "possible"),
    [
        ({5: 1}, {None}),
        ({1: 2**60, 5: 1}, {2**60}),
        ({1: 2**60, 2: -1, 5: 1}, {2**60, -1}),
    ],
)
def test_predicts_only_categories_seen_in_training(spark, make_shop, labels, possible):
    data_dir = make_shop(
        products=[
            (n, "x" * (n - 1), labels.get(n), None, Decimal(n - 1)) for n in (1, 2, 5)
        ]
    )
    predictions = rows(
        product_category_prediction(spark, data_dir), "predicted_category_id"
    )
    assert (
        len(predictions) == 3 and {category for (category,) in predictions} <= possible
    )


def test_anomalies_flag_checkout_outage_but_not_weekly_seasonality(spark, make_shop):
    rng = np.random.default_rng(0)
    start = datetime(2025, 1, 6, 12)
    outage_day = 40
    views, orders = [], []
    for day in range(70):
        users = rng.choice(
            1000, rng.poisson(300 if day % 7 > 4 else 150), replace=False
        ).tolist()
        views += [
            (u, 1, start + timedelta(day))
            for u in users
            for _ in range(rng.integers(1, 4))
        ]
        orders += [
            (u, start + timedelta(day))
            for u in users
            if rng.random() < (0.02 if day == outage_day else 0.2)
        ]
    data_dir = make_shop(
        customers=[
            (n, "Made up", f"{n}@example.com", "", "Казань") for n in range(1000)
        ],
        product_views=[(n, *view) for n, view in enumerate(views)],
        shop_orders=[(n, *order) for n, order in enumerate(orders)],
        order_items=[(n, n, 1, 1, Decimal(1)) for n in range(len(orders))],
    )
    anomalies_df = learned_kpi_anomalies(spark, data_dir).where("unusual")
    assert rows(anomalies_df, "segment", "date", "direction") == [
        (segment, date(2025, 2, 15), "drop") for segment in ("Alpha", "Audio", "Казань")
    ]


def test_anomalies_score_short_history_with_fewer_terms(spark, make_shop):
    views = [
        (1, 1, datetime(2025, 6, day))
        for day in range(1, 9)
        for _ in range(5 if day == 4 else 200 + day)
    ]
    data_dir = make_shop(
        product_views=[(n, *view) for n, view in enumerate(views)], shop_orders=[]
    )
    scored_df = learned_kpi_anomalies(spark, data_dir).where("segment = 'Москва'")
    assert rows(scored_df, "date", "unusual") == [
        (date(2025, 6, n), n == 4) for n in range(1, 9)
    ]


def test_anomaly_flag_is_null_when_day_cannot_be_scored(spark, make_shop):
    data_dir = make_shop(
        product_views=[(1, 1, 1, datetime(2025, 6, 9))], shop_orders=[]
    )
    assert set(rows(learned_kpi_anomalies(spark, data_dir), "distance", "unusual")) == {
        (None, None)
    }
