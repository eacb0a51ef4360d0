import random
from itertools import combinations

import numpy as np
import pytest

from storemetrics.llm import simhash
from storemetrics.llm.bit_slices import bit_planes, find_pairs_within_radius
from storemetrics.llm.simhash import (
    assign_buckets,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from storemetrics.operators.graph import connected_components
from storemetrics.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import create_docs_df, generate_text, with_conflicting_columns
from tests.support import rows


def generate_near_duplicate_fingerprints(count: int, bits: int = 64) -> list[int]:
    """Generate fingerprints by flipping 1-4 bits of earlier ones, producing chains, clusters and near misses."""
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(bits), 0, 2**bits - 1]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints[-30:])
            ^ sum(1 << bit for bit in rng.sample(range(bits), rng.randint(1, 4)))
        )
    return fingerprints


def test_bit_planes_transpose_fingerprint_bits():
    planes = bit_planes(np.array([1, 2**63 + 1] + [0] * 62 + [2], np.uint64))
    assert planes.shape == (64, 2)
    assert [planes[bit].tolist() for bit in (0, 1, 2, 63)] == [
        [3, 0],
        [0, 1],
        [0, 0],
        [2, 0],
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_comparison_matches_brute_force_within_each_group(radius):
    group_sizes = np.array([1, 63, 64, 2, 200, 70])
    fingerprints = generate_near_duplicate_fingerprints(int(group_sizes.sum()))
    group_ids = np.repeat(range(len(group_sizes)), group_sizes)
    actual = [
        pair
        for batch in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), group_sizes, radius
        )
        for pair in zip(*batch)
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    assert actual == [
        (i, j)
        for i, j in pairs
        if group_ids[i] == group_ids[j]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_connected_components(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", 16)
    fingerprints = set(
        generate_near_duplicate_fingerprints(300, bits=18)
        + generate_near_duplicate_fingerprints(200, bits=63)
    )
    edges_df = link_fingerprints(
        create_local_df(
            spark, [(value,) for value in fingerprints], "fingerprint bigint"
        ),
        2,
    )
    singletons = {value: value for value in fingerprints}
    assert singletons | dict(
        rows(connected_components(edges_df))
    ) == brute_force.components(singletons, 2)


@pytest.mark.parametrize("radius", [1, 3])
def test_dense_cluster_buckets_respect_size_limit_and_cover_all_close_pairs(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", 64)
    # All combinations of the nine most significant bits, including the sign bit.
    fingerprints = [value << 55 for value in range(-256, 256)]
    bucketed_df = assign_buckets(
        create_local_df(
            spark, [(value,) for value in fingerprints], "fingerprint bigint"
        ),
        radius,
    )
    buckets = [
        sorted(members)
        for _, members in bucketed_df.groupBy("bucket")
        .agg({"fingerprint": "collect_list"})
        .collect()
    ]
    assert max(map(len, buckets)) <= 64
    close_pairs = {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    }
    assert close_pairs <= {
        pair for bucket in buckets for pair in combinations(bucket, 2)
    }


@pytest.mark.parametrize("radius", [-1, simhash.MAX_RADIUS + 1])
def test_out_of_range_radius_raises(spark, radius):
    with pytest.raises(ValueError, match="radius"):
        link_fingerprints(create_local_df(spark, [], "fingerprint bigint"), radius)


def test_grouping_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 3000)
    docs = [
        (5, text),
        (5, text),
        (None, text.upper()),
        (9, f"{text} more"),
        (None, "alone"),
        (7, None),
        (8, " "),
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(create_docs_df(spark, docs))
    )
    assert rows(groups_df, "doc_id", "component_id") == [
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (7, 7),
        (8, 7),
        (9, 5),
    ]


def test_deduplication_keeps_one_row_per_group(spark, as_if_large):
    text = generate_text(1, 3000)
    docs = [
        (5, text),
        (5, text),
        (None, text),
        (4, "other"),
        (5, "same id"),
        *[(None, "no id")] * 2,
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, docs + [(n, f"{text} {n % 3}") for n in range(10, 40)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "no id"),
        (4, "other"),
        *sorted([(5, "same id"), (5, text)]),
    ]
