"""Shuffle a table uniformly into shards of exact sizes, using only DataFrame operations.

Implements Gustedt, "Efficient Sampling of Random Permutations" (2008). A communication matrix specifies how many
rows each partition sends to each receiver; it is sampled from the hypergeometric distribution induced by a uniform
permutation. Each partition is permuted and routed according to its matrix row, and each receiver permutes its
input. A receiver is one segment of a shard, which keeps parallelism high even with a few large shards.
"""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.llm.joins import settle
from storemetrics.scratch import new_scratch_path
from storemetrics.sources import folders

# Minimum number of input rows per matrix cell, which keeps the matrix small relative to the table.
_ROWS_PER_CELL = 16


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    key: Sequence[str] = (),
    rows_per_task: int = 4_000,
    most_tasks: int = 4_096,
) -> DataFrame:
    """Add or replace the `shard` and `slot` columns. Slots are contiguous from 0 within each shard.

    If the rows don't divide evenly, the first shards get one extra row. Every row is assigned, including nulls and
    duplicates, and duplicates are assigned independently. Assignment ignores column values, so there are no hot
    keys, but it is reproducible only with the same input partitioning. Pass `key` columns that identify distinct
    rows to make the result independent of input partitioning, at the cost of one extra shuffle.

    Tasks process at least `rows_per_task` rows. `most_tasks` caps the task count; its square bounds the matrix size.
    """
    if not 1 <= shards <= most_tasks:
        raise ValueError("shards must be between 1 and most_tasks")

    def get_task_count(n_rows: int) -> int:
        return max(
            1,
            min(
                math.ceil(n_rows / rows_per_task),
                math.isqrt(n_rows // _ROWS_PER_CELL),
                most_tasks,
            ),
        )

    spark = df.sparkSession
    packed = df.drop("shard", "slot").select(F.struct("*").alias("row"))
    if key:
        key_columns = [F.col("row")[name] for name in key]
        packed = packed.repartition(
            get_task_count(df.count()), *key_columns
        ).sortWithinPartitions(*key_columns)
    else:
        packed = packed.coalesce(most_tasks)
    permuted = _permute_locally(packed, seed)
    sizes = dict(sorted(permuted.groupBy("part").count().collect()))

    total_rows = sum(sizes.values())
    segments = list(
        _segments(total_rows, shards, max(1, get_task_count(total_rows) // shards))
    )
    matrix = communication_matrix(
        list(sizes.values()), [segment["size"] for segment in segments], seed
    )
    routes = (
        {"part": part, "ends": np.cumsum(counts).tolist()}
        for part, counts in zip(sizes, matrix, strict=True)
    )
    routed = permuted.join(
        _broadcast_records(spark, routes, "part int, ends array<bigint>"), "part"
    )

    window = Window.partitionBy("segment").orderBy(
        F.xxhash64(F.lit(f"{seed}:arrive"), "part", "rank"), "part", "rank"
    )
    return (
        _with_segment(routed, len(segments))
        .select("row", "segment", F.row_number().over(window).alias("place"))
        .join(
            _broadcast_records(
                spark, segments, "segment int, shard int, first_slot bigint"
            ),
            "segment",
        )
        .selectExpr("row.*", "shard", "first_slot + place - 1 AS slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `shuffle_into_shards` to a new directory, in ``shard=<n>`` partitions sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def communication_matrix(
    row_sums: Sequence[int], column_sums: Sequence[int], seed: int
) -> Iterator[np.ndarray]:
    """Yield the rows of a random matrix with the given sums, distributed as under a uniform permutation."""
    rng = np.random.default_rng(seed % 2**64)
    remaining_capacity = np.array(column_sums, np.int64)
    for row_sum in row_sums:
        row = _hypergeometric(rng, remaining_capacity, row_sum)
        remaining_capacity -= row
        yield row


def _hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items from `population` without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one adds or removes each item with equal probability until
    the sample size is reached. All items are treated symmetrically, so every subset is equally likely.
    """
    sample = np.zeros_like(population)
    while deficit := sample_size - sample.sum():
        candidates = population - sample if deficit > 0 else sample
        sample += np.sign(deficit) * rng.binomial(
            candidates, abs(deficit) / candidates.sum()
        )
    return sample


def _permute_locally(packed: DataFrame, seed: int) -> DataFrame:
    """Add the partition id `part` and a random `rank` within it, materialized so task retries see the same values."""
    keyed = packed.withColumn(
        "lot", F.xxhash64(F.lit(f"{seed}:leave"), F.monotonically_increasing_id())
    )
    # The lower 33 bits of monotonically_increasing_id are the row index within the partition.
    position_columns = {
        "part": F.spark_partition_id(),
        "rank": F.monotonically_increasing_id() % 2**33,
    }
    return settle(
        keyed.sortWithinPartitions("lot").select("row").withColumns(position_columns)
    )


def _even_sizes(total: int, n_parts: int) -> list[int]:
    return [total // n_parts + (part < total % n_parts) for part in range(n_parts)]


def _segments(
    total_rows: int, n_shards: int, per_shard: int
) -> Iterator[dict[str, int]]:
    for shard, shard_size in enumerate(_even_sizes(total_rows, n_shards)):
        first_slot = 0
        for index, size in enumerate(_even_sizes(shard_size, per_shard)):
            yield {
                "segment": shard * per_shard + index,
                "shard": shard,
                "first_slot": first_slot,
                "size": size,
            }
            first_slot += size


def _with_segment(df: DataFrame, n_segments: int) -> DataFrame:
    """Add `segment`, the number of `ends` less than or equal to `rank`, using binary search."""
    df = df.withColumn("segment", F.lit(0))
    for power in reversed(range(math.ceil(math.log2(n_segments)))):
        candidate = f"segment + {1 << power}"
        df = df.withColumn(
            "segment",
            F.expr(f"if(get(ends, {candidate} - 1) <= rank, {candidate}, segment)"),
        )
    return df


def _broadcast_records(
    spark: SparkSession, records: Iterable[Mapping], ddl: str
) -> DataFrame:
    """Broadcast a few records via shared storage, which keeps them out of the query plan and avoids Python workers."""
    path = f"{new_scratch_path(spark, 'routes')}/records.json"
    folders.publish_text(
        spark, path, "".join(f"{json.dumps(record)}\n" for record in records)
    )
    return F.broadcast(spark.read.schema(ddl).json(path))
