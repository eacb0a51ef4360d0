"""Forecast each city's active users and orders one week ahead.

Most cities have too little data to estimate weekly seasonality, so the forecast is top-down: it fits the
trend and weekday levels on the total across cities and allocates the result by each city's recent share.
Medians make the fit robust to promotions and outages.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.functions.figures import ratio, zero_if_null
from storemetrics.operators.calendar import Days
from storemetrics.plans.kpis import city_traffic
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop

_HALF_LIFE_DAYS = 42
_TREND_WEEKS = (1, 2, 3, 4, 5, 6)


def kpi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the latest report week: forecast it from earlier days and return forecasts alongside actuals."""
    series = materialize(_city_series(Shop(spark, data_dir)))
    date_range = Days.spanning(series, "date")
    is_holdout = (
        F.col("date") > date_range.last - timedelta(7) if date_range else F.lit(True)
    )
    return (
        series.filter(is_holdout)
        .join(
            forecast_week(series.filter(~is_holdout)),
            ["date", "city", "metric"],
            "left",
        )
        .select(
            "date",
            "city",
            "metric",
            F.col("value").alias("actual"),
            zero_if_null("forecast").alias("forecast"),
        )
    )


def kpi_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's active users and orders for the seven days after the latest activity."""
    return forecast_week(materialize(_city_series(Shop(spark, data_dir))))


def forecast_week(series: DataFrame) -> DataFrame:
    """Return (date, city, metric, forecast) for the week after `series`, a gapless (date, city, metric, value) history."""
    series_with_age = series.withColumn(
        "age", F.datediff(series.agg(F.max("date")).scalar(), "date")
    )
    weighted_totals = series_with_age.groupBy("metric", "city").agg(
        F.sum(F.col("value") * _recency_weight()).alias("recent")
    )
    share = ratio(F.col("recent"), F.sum("recent").over(Window.partitionBy("metric")))
    return (
        weighted_totals.withColumn("share", zero_if_null(share))
        .join(_forecast_overall_totals(series_with_age), "metric")
        .select(
            "date",
            "city",
            "metric",
            F.round(F.col("share") * F.col("total"), 4).alias("forecast"),
        )
    )


def _city_series(shop: Shop) -> DataFrame:
    return city_traffic(shop).unpivot(
        ["date", "city"], ["dau", "orders"], "metric", "value"
    )


def _recency_weight() -> Column:
    return F.pow(0.5, F.col("age") / _HALF_LIFE_DAYS)


def _forecast_overall_totals(series_with_age: DataFrame) -> DataFrame:
    """Forecast seven daily totals per metric from a median trend and median detrended weekday levels, on a log scale."""
    by_metric = Window.partitionBy("metric")
    level = F.col("level")
    weight = F.ceil(1000 * _recency_weight())
    daily_levels = series_with_age.groupBy("metric", "date", "age").agg(
        F.log1p(F.sum("value")).alias("level")
    )
    slopes = [
        (level - F.lag(level, 7 * n).over(by_metric.orderBy("date"))) / (7 * n)
        for n in _TREND_WEEKS
    ]
    days_ahead = 7 * (F.floor(F.col("age") / 7) + 1).cast("int")
    return (
        daily_levels.withColumn("slopes", F.array(*slopes))
        .withColumn("slope", F.explode("slopes"))
        .withColumn(
            "trend", zero_if_null(F.percentile("slope", 0.5, weight).over(by_metric))
        )
        .groupBy("metric", F.date_add("date", days_ahead).alias("date"))
        .agg(
            F.percentile(level + F.col("trend") * days_ahead, 0.5, weight).alias(
                "level"
            )
        )
        .select("metric", "date", F.greatest(F.expm1(level), F.lit(0.0)).alias("total"))
    )
