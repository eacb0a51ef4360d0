"""Detect daily KPI anomalies per city, category and brand, using a baseline fitted to each segment."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.dashboards.kpis import catalogue_daily_kpis, city_daily_kpis

_METRICS = ("dau", "views", "orders", "revenue")
# Minimum days of history to fit a level, to add a trend, and to add weekday effects and cross-metric covariance.
_DAYS_FOR_LEVEL = 3
_DAYS_FOR_TREND = 10
_DAYS_FOR_WEEKDAYS = 21
# Squared distance cutoff: the chi-squared critical value for four degrees of freedom at p = 0.001.
_OUTLIER_THRESHOLD = 18.47
_SCORED_DDL = (
    "dimension string, segment string, date date, dau bigint, views bigint, orders bigint,"
    " revenue decimal(38,2), distance double, main_metric string, direction string"
)


def learned_kpi_anomalies(
    spark: SparkSession, data_dir: str, significance: float = 1e-4
) -> DataFrame:
    """Score each day for every city, category and brand, and flag anomalies as `unusual`.

    `distance` is the Mahalanobis distance between the day's KPIs and the segment's trend and weekday baseline,
    so normal views with very few orders stand out even if neither is extreme on its own. `main_metric` and
    `direction` describe the largest standardized residual. A day is flagged if its p-value, assuming Gaussian
    noise, is below `significance`. Histories shorter than three weeks are fitted with fewer terms. One or two
    days are too few to fit, so their scores and `unusual` are null.
    """
    city_kpis = city_daily_kpis(spark, data_dir).selectExpr(
        "'city' AS dimension", "city AS segment", "date", *_METRICS
    )
    series = city_kpis.unionByName(
        catalogue_daily_kpis(spark, data_dir).select(*city_kpis.columns)
    )
    # The facts are already aggregated to one row per day, so group size is bounded by the number of days.
    scored = series.groupBy("dimension", "segment").applyInPandas(
        _make_scorer(), _SCORED_DDL
    )
    # Chi-squared survival function with four degrees of freedom, one per metric.
    half_sq_distance = F.col("distance") ** 2 / 2
    return scored.withColumn(
        "unusual", F.exp(-half_sq_distance) * (1 + half_sq_distance) < significance
    )


def _make_scorer() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return the scorer as a closure, so it is pickled by value and runs on executors without this package."""

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        """Score a segment by iteratively fitting trend, weekdays and covariance without the previous fit's outliers."""
        if len(pdf) < _DAYS_FOR_LEVEL:
            return pdf.assign(distance=None, main_metric=None, direction=None)
        pdf = pdf.sort_values("date")
        metrics = pdf[list(_METRICS)].to_numpy(float).clip(0)
        # Square roots stabilize count variance. Revenue, in units of average order value, has a longer tail, so use a log.
        scaled_revenue = (
            metrics[:, 3] * metrics[:, 2].sum() / (metrics[:, 3].sum() or 1)
        )
        observed = np.column_stack(
            [np.sqrt(metrics[:, :3] + 3 / 8), np.log1p(scaled_revenue)]
        )
        day_index = np.arange(len(pdf))
        fit_weekdays = len(pdf) >= _DAYS_FOR_WEEKDAYS
        levels = np.eye(7)[day_index % 7] if fit_weekdays else np.ones((len(pdf), 1))
        design = (
            np.column_stack([levels, day_index / len(pdf)])
            if len(pdf) >= _DAYS_FOR_TREND
            else levels
        )
        covariance_mask = 1 if fit_weekdays else np.eye(len(_METRICS))

        # Early iterations trim a fixed fraction of days; later ones re-include all days within the outlier threshold.
        inliers = np.ones(len(pdf), bool)
        for min_cutoff in [0] * 5 + [_OUTLIER_THRESHOLD] * 3:
            residuals = (
                observed
                - design @ np.linalg.lstsq(design[inliers], observed[inliers])[0]
            )
            # Regularize the covariance so that a single order in a tiny segment isn't scored as an anomaly.
            covariance = covariance_mask * np.cov(
                residuals[inliers].T, ddof=design.shape[1]
            ) + 0.1 * np.eye(len(_METRICS))
            sq_distances = (residuals * np.linalg.solve(covariance, residuals.T).T).sum(
                axis=1
            )
            inliers = sq_distances <= max(np.quantile(sq_distances, 0.85), min_cutoff)

        main_metric_index = np.abs(residuals / np.sqrt(np.diag(covariance))).argmax(
            axis=1
        )
        return pdf.assign(
            distance=np.sqrt(sq_distances),
            main_metric=np.array(_METRICS)[main_metric_index],
            direction=np.where(
                residuals[day_index, main_metric_index] < 0, "drop", "spike"
            ),
        )

    return score
