"""Per-city anomaly detection against a rolling baseline, for issues that shop-wide thresholds miss."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.plans.kpis import city_traffic
from storemetrics.sources.shop import Shop


def city_kpi_anomalies(
    spark: SparkSession,
    data_dir: str,
    weeks: int = 4,
    tolerance: float = 0.5,
    min_baseline: float = 5,
) -> DataFrame:
    """Flag days on which a city's DAU or orders drop or spike relative to a same-weekday baseline.

    The baseline is the mean over the previous `weeks` weeks. A value is flagged if its relative deviation
    exceeds `tolerance`. Baselines below `min_baseline` are skipped because low-volume series are mostly noise.
    """
    series = city_traffic(Shop(spark, data_dir)).unpivot(
        ["date", "city"], ["dau", "orders"], "metric", "value"
    )
    series_window = Window.partitionBy("city", "metric").orderBy("date")
    value = F.col("value")
    baseline = F.col("baseline")
    direction = F.when(value < baseline * (1 - tolerance), "drop").when(
        value > baseline * (1 + tolerance), "spike"
    )
    return (
        series.withColumn(
            "baseline",
            sum(F.lag(value, 7 * n).over(series_window) for n in range(1, weeks + 1))
            / weeks,
        )
        .withColumn("direction", direction)
        .filter((baseline >= min_baseline) & F.col("direction").isNotNull())
    )
