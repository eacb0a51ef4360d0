"""Deterministic sampling and random assignment: a seed gives the same result regardless of row order."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemetrics.functions.randomness import KeyedRandom
from storemetrics.operators.ordering import numbered


def sample_fraction(
    df: DataFrame, key: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample each `key` value, with all its rows, independently with probability `fraction`. Does not shuffle."""
    return df.filter(KeyedRandom(seed, tuple(key)).uniform("fraction") < fraction)


def sample_exactly(
    df: DataFrame, key: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample exactly `sample_size` rows without replacement, or all rows if there are fewer.

    `key` must uniquely identify each row. The rows with the lowest random values are selected. Only those
    below a conservative threshold are sorted, and the threshold is doubled in the rare case that too few qualify.
    """
    randomized_df = df.withColumn(
        "_draw", KeyedRandom(seed, tuple(key)).uniform("exactly")
    )
    threshold = (sample_size + 6 * math.sqrt(sample_size) + 20) / max(df.count(), 1)
    while True:
        candidates_df, count = numbered(
            randomized_df.filter(F.col("_draw") < threshold), ["_draw", *key], "_place"
        )
        if count >= sample_size or threshold >= 1:
            return candidates_df.filter(F.col("_place") <= sample_size).select(
                *df.columns
            )
        threshold *= 2


def sample_per_group(
    df: DataFrame, by: Sequence[str], key: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` rows per `by` group, numbered by `pick`.

    The first n picks are also a uniform sample, for any n. Spark applies the limit before the shuffle, so
    a large group shuffles only `sample_size` rows per task.
    """
    random_value = KeyedRandom(seed, (*by, *key)).uniform("per group")
    ranked_df = df.withColumn(
        "pick", F.row_number().over(Window.partitionBy(*by).orderBy(random_value, *key))
    )
    return ranked_df.filter(F.col("pick") <= sample_size)


def normalize_weights(weights: Mapping[str, float]) -> dict[str, float]:
    """Scale the weights to sum to 1, dropping zero weights."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "Weights must not be negative, and at least one must be positive"
        )
    return {label: weight / total for label, weight in weights.items() if weight}


def assign_weighted(
    df: DataFrame, key: Sequence[str], weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Assign each row a random `group_label` according to `weights`, with the group's probability as `share`."""
    shares = normalize_weights(weights)
    random_value = KeyedRandom(seed, tuple(key)).uniform("group")
    groups = [
        F.struct(F.lit(name).alias("group_label"), F.lit(share).alias("share"))
        for name, share in shares.items()
    ]
    cases = (
        F.when(random_value < bound, group)
        for bound, group in zip(accumulate(shares.values()), groups[:-1])
    )
    return df.withColumn("_group", F.coalesce(*cases, groups[-1])).select(
        *df.columns, "_group.*"
    )
