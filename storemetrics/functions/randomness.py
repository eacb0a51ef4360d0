"""Deterministic random values derived only from a seed, a salt and a row key.

Unlike `rand`, they are stable across repartitioning, row reordering and task retries. Values with a different
seed, salt or key are independent.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyedRandom:
    """Hash-based random number generator for rows identified by the `key` columns."""

    seed: int
    key: tuple[str, ...]

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly between `low` and `high`."""
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self.seed}:{salt}"), *self.key), 12
        )
        return low + (bits + 0.5) / 2.0**52 * (high - low)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from `low` to `high`, inclusive."""
        return (low + F.floor(self.uniform(salt) * (high - low + 1))).cast("int")

    def normal(self, salt: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(self.uniform(f"{salt}:radius")))
        return radius * F.cos(self.uniform(f"{salt}:angle", 0, 2 * math.pi))

    def log_normal(self, salt: str, median: float, sigma: float) -> Column:
        """Sample from a log-normal distribution with the given `median` and log-space standard deviation `sigma`."""
        return median * F.exp(sigma * self.normal(salt))
