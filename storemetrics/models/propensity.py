"""Customer purchase propensity, using logistic regression on recency and frequency features."""

import math
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.operators.calendar import Days
from storemetrics.plans.activity import customer_days, events
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop

_BEHAVIOR_FEATURES = ("order_days", "active_days", "recent_days", "days_away")
_RECENT_DAYS = 28
_STANDARD_DAYS = 56


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    horizon_days: int = 14,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict the probability that each customer seen by `cutoff` orders in the next `horizon_days`.

    To avoid data leakage, the model is trained on an earlier cutoff whose labels were known by `cutoff`.
    The default cutoff is one horizon before the last day of data, so the actual outcome, `ordered`, is a
    valid holdout label. Pass the last day as the cutoff to forecast.
    """
    shop = Shop(spark, data_dir)
    date_range = shop.span() or Days(date.today(), date.today())
    cutoff = cutoff or date_range.last - timedelta(horizon_days)
    # Split a short history in half, then rescale the odds from the shorter training horizon to the full one.
    train_horizon_days = min(
        horizon_days, max((cutoff - date_range.first).days + 1, 0) // 2 or horizon_days
    )
    train_cutoff = cutoff - timedelta(train_horizon_days)

    horizons = {train_cutoff: train_horizon_days, cutoff: horizon_days}
    snapshots = materialize(_snapshots(events(shop.views, shop.orders), horizons))
    coefs, intercept = _fit(
        snapshots.filter(F.col("cutoff") == train_cutoff),
        _features(date_range.first, train_cutoff),
    )
    terms = (
        coef * feature
        for coef, feature in zip(coefs, _features(date_range.first, cutoff))
    )
    log_odds = sum(terms, intercept + math.log(horizon_days / train_horizon_days))
    return snapshots.filter(F.col("cutoff") == cutoff).select(
        "customer_id",
        "past_orders",
        "ordered",
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )


def _snapshots(activity: DataFrame, horizons: Mapping[date, int]) -> DataFrame:
    """Return point-in-time features for customers seen by each cutoff, and whether they ordered in its horizon."""
    age_days = F.datediff("cutoff", "date")
    has_orders = F.col("orders") > 0
    cutoffs = F.map_from_arrays(F.lit(list(horizons)), F.lit(list(horizons.values())))
    return (
        customer_days(activity.filter("customer_id IS NOT NULL"))
        .select("*", F.explode(cutoffs).alias("cutoff", "horizon"))
        .filter(age_days >= -F.col("horizon"))
        .groupBy("cutoff", "customer_id")
        .agg(
            F.sum(F.when(age_days >= 0, F.col("orders"))).alias("past_orders"),
            F.count_if((age_days >= 0) & has_orders).alias("order_days"),
            F.count_if(age_days >= 0).alias("active_days"),
            F.count_if(age_days.between(0, _RECENT_DAYS - 1)).alias("recent_days"),
            F.min(F.when(age_days >= 0, age_days)).alias("days_away"),
            F.bool_or((age_days < 0) & has_orders).alias("ordered"),
        )
        .filter("active_days > 0")
    )


def _features(first_day: date, cutoff: date) -> list[Column]:
    """Build log features, normalizing counts to a standard period so a longer history doesn't inflate them."""
    history_days = max((cutoff - first_day).days + 1, 1)
    scales = (
        _STANDARD_DAYS / history_days,
        _STANDARD_DAYS / history_days,
        max(_RECENT_DAYS / history_days, 1),
        1,
    )
    return [
        F.log1p(F.col(feature) * scale)
        for feature, scale in zip(_BEHAVIOR_FEATURES, scales)
    ]


def _fit(examples: DataFrame, features: list[Column]) -> tuple[list[float], float]:
    """Fit the coefficients and intercept, rounded to six decimals so summation order doesn't affect reruns."""
    # Collapse customers with identical features and label into one weighted example. A prior of one all-zero
    # example per class, with weight 0.5, keeps the odds finite when the data has a single class or is empty.
    grouped = examples.groupBy(*_BEHAVIOR_FEATURES, "ordered").count()
    weighted = grouped.select(
        F.array(*features), F.col("ordered").cast("double"), "count"
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.lit([0.0] * len(features)), "id", F.lit(0.5)
    )
    train_df = materialize(weighted.union(prior).toDF("features", "label", "weight"))
    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, family="binomial")
    model = estimator.fit(train_df.withColumn("features", array_to_vector("features")))
    return [round(float(coef), 6) for coef in model.coefficients], round(
        model.intercept, 6
    )
