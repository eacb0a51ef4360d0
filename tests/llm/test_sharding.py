import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storemetrics.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import create_docs_df, with_conflicting_columns
from tests.support import rows


def test_communication_matrix_follows_hypergeometric_distribution():
    frequencies = Counter(
        int(next(communication_matrix([4, 6], [5, 3, 2], seed))[0])
        for seed in range(6000)
    )
    for k in range(5):
        probability = math.comb(5, k) * math.comb(5, 4 - k) / math.comb(10, 4)
        assert frequencies[k] == pytest.approx(
            6000 * probability, abs=4 * math.sqrt(6000 * probability)
        )


def test_communication_matrix_has_exact_marginals_for_trillions_of_rows():
    source_sizes = [10**12, 0, 3, 2 * 10**12]
    target_sizes = [10**12 + 1] * 3 + [0]
    matrix = np.array(list(communication_matrix(source_sizes, target_sizes, 1)))
    assert (
        matrix.min() >= 0
        and matrix.sum(axis=1).tolist() == source_sizes
        and matrix.sum(axis=0).tolist() == target_sizes
    )


def test_sorted_input_is_shuffled_uniformly_into_balanced_shards(spark, many_tasks):
    assignments = np.array(
        rows(
            shuffle_into_shards(
                spark.range(30_002, numPartitions=5), 3, rows_per_task=900
            )
        )
    )
    ids, shards, slots = assignments.T
    assert ids.tolist() == list(range(30_002))
    for shard, size in enumerate([10_001, 10_001, 10_000]):
        assert sorted(slots[shards == shard]) == list(range(size))
    # Chi-squared test of input decile against output decile, with 81 degrees of freedom.
    observed = np.histogram2d(ids, shards * 10_001 + slots, bins=10)[0]
    assert 45 < ((observed - observed.mean()) ** 2 / observed.mean()).sum() < 130
    shuffled_ids = ids[np.lexsort([slots, shards])]
    assert abs(np.corrcoef(shuffled_ids[:-1], shuffled_ids[1:])[0, 1]) < 0.03


def test_keyed_shuffle_depends_on_seed_not_partitioning(spark):
    def get_assignments(num_partitions, seed):
        return rows(
            shuffle_into_shards(
                spark.range(200).repartition(num_partitions),
                4,
                seed,
                ["id"],
                rows_per_task=20,
            )
        )

    assert get_assignments(1, 0) == get_assignments(7, 0) != get_assignments(7, 1)


def test_shuffle_spreads_duplicates_across_shards_and_preserves_other_columns(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(
            spark, [(n % 100, "text") for n in range(200)] + [(None, None, None, None)]
        )
    )
    sharded_df = shuffle_into_shards(docs_df, 8, key=["doc_id", "text"])
    assert rows(sharded_df.drop("shard", "slot")) == rows(docs_df.drop("shard", "slot"))
    assert (
        sharded_df.groupBy("doc_id")
        .agg(F.count_distinct("shard").alias("n"))
        .filter("n = 2")
        .count()
        > 70
    )


def test_only_leading_shards_are_written_when_shards_outnumber_rows(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(2), 5), str(tmp_path / "shards"))
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    assert rows(spark.read.parquet(str(tmp_path / "shards")), "shard", "slot") == [
        (0, 0),
        (1, 0),
    ]
