"""Test the distributed operators against brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storemetrics.operators import cooccurrence, graph
from storemetrics.operators.ordering import numbered, with_running_values
from storemetrics.products.browse_rank import product_browse_rank
from storemetrics.session import create_local_df
from tests.shops import edge_case_shop_tables
from tests.support import rows


def test_row_numbers_are_consecutive_across_partitions_for_unsorted_input(
    spark, many_tasks
):
    shuffled_df = spark.range(1000).selectExpr("id * 7 % 1000 AS n").repartition(5)
    numbered_df, last_number = numbered(shuffled_df, [F.desc("n")], after=2**40)
    assert (rows(numbered_df), last_number) == (
        [(n, 2**40 + 1000 - n) for n in range(1000)],
        2**40 + 1000,
    )


@pytest.mark.parametrize("hot", [None, [], ["big"], [None, "small"]], ids=str)
def test_running_values_span_partition_boundaries(spark, many_tasks, hot):
    rng = random.Random(0)
    groups = [None] * 3 + ["big"] * 6 + ["small"]
    data = [(n, rng.choice(groups), rng.choice([None] * 60 + [n])) for n in range(600)]
    expected, seen = [], defaultdict(list)
    for n, group, value in data:
        expected.append(
            (
                n,
                group,
                value,
                sum(seen[group]),
                seen[group][-1] if seen[group] else None,
            )
        )
        seen[group] += [value] * (value is not None)

    df = create_local_df(spark, data, "n int, team string, value int")
    value = F.col("value")
    assert (
        rows(
            with_running_values(
                df, ["n"], ["team"], {"total": value}, {"last": value}, hot
            )
        )
        == expected
    )


def test_connected_components_handle_long_chains_hub_and_cycle(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1060), 60)
    groups = [range(-30, 30), shuffled_nodes, [2**62, 70, 71, 2**62]]
    edges = (
        [edge for group in groups for edge in pairwise(group)]
        + [(599, n) for n in range(500, 600)]
        + [(99, 99)]
    )
    components_df = graph.connected_components(
        create_local_df(spark, edges, "one bigint, other bigint")
    )
    assert rows(components_df) == sorted(
        {(n, min(group)) for group in (*groups, range(500, 600)) for n in group}
    )


def exact_page_rank(nodes, weights):
    transition_matrix = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        float,
    )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )


def test_page_rank_above_broadcast_threshold_handles_hub_spider_trap_and_dangling_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "_BROADCAST_NODES", 10)
    monkeypatch.setattr(graph, "_EDGES_PER_LANE", 4)
    weights = (
        {(0, n): n for n in range(1, 20)}
        | {(n, 0): 1 for n in range(5, 15)}
        | {(1, 2): 1, (2, 1): 1}
    )
    edges = create_local_df(
        spark,
        [(*edge, w) for edge, w in weights.items()],
        "source long, target long, weight long",
    )
    scores = [
        score
        for _, score in rows(graph.page_rank(spark.range(25), edges), "node", "score")
    ]
    assert scores == pytest.approx(exact_page_rank(range(25), weights), rel=1e-3)


def test_page_rank_step_shuffles_bounded_rows_per_node_on_dense_graph(
    spark, monkeypatch, configure, many_tasks
):
    configure({"spark.sql.shuffle.partitions": "24"})
    monkeypatch.setattr(graph, "_BROADCAST_NODES", 10)
    monkeypatch.setattr(graph, "_EDGES_PER_LANE", 1000)
    original_step, step_inputs = graph._step, []
    monkeypatch.setattr(
        graph,
        "_step",
        lambda df, damping: step_inputs.append(df) or original_step(df, damping),
    )
    edges = spark.range(90 * 90).selectExpr(
        "id DIV 90 AS source", "id % 90 AS target", "1L AS weight"
    )

    scores = [
        score for (score,) in rows(graph.page_rank(spark.range(90), edges), "score")
    ]
    assert scores == pytest.approx([1 / 90] * 90)
    partial_sums = set(rows(step_inputs[0].select(F.spark_partition_id(), "target")))
    assert len(partial_sums) <= 3 * 90


def test_browse_rank_uses_same_day_product_transitions(spark, odd_shop):
    tables = edge_case_shop_tables()
    product_ids = sorted(row[0] for row in tables["products"])
    views = [
        (user, ts.date(), ts, n, item)
        for n, user, item, ts in tables["product_views"]
        if user is not None
    ]
    clickstream = sorted(view for view in views if view[-1] in product_ids)
    transitions = Counter(
        (a[-1], b[-1])
        for a, b in pairwise(clickstream)
        if a[:2] == b[:2] and a[-1] != b[-1]
    )

    ranks = rows(product_browse_rank(spark, odd_shop))
    degrees = [
        Counter(edge[endpoint] for edge in transitions.elements())
        for endpoint in (1, 0)
    ]
    assert [rank[:3] for rank in ranks] == [
        (n, degrees[0][n], degrees[1][n]) for n in product_ids
    ]
    assert [rank[3] for rank in ranks] == pytest.approx(
        exact_page_rank(product_ids, transitions), rel=1e-3
    )


@pytest.fixture
def baskets(monkeypatch):
    """Return baskets that exercise the bitset, tiled and unsplit code paths at four items per bucket."""
    monkeypatch.setattr(cooccurrence, "_ITEMS_PER_LANE", 4)
    rng = random.Random(0)
    small_baskets = [
        rng.sample(range(-3, 12), size)
        for size in [1, 2, 3, 4] * 8 + [5, 6, 7, 9, 11] * 3
    ]
    repeated_baskets = (
        [range(-3, 40)] * 2
        + [range(25, 38)] * 40
        + [range(10, 22)] * 70
        + [[1, 60]] * 3
    )
    return [
        *small_baskets,
        *repeated_baskets,
        range(20, 45),
        range(0, 50, 3),
        range(1, 50, 3),
    ]


def create_basket_items_df(spark, baskets):
    return create_local_df(
        spark,
        [(n, item) for n, items in enumerate(baskets) for item in items],
        "basket long, item long",
    )


def test_frequent_itemset_counts_are_exact_for_large_baskets(spark, baskets):
    counts = Counter(
        itemset
        for items in baskets
        for size in (2, 3, 4)
        for itemset in combinations(sorted(items), size)
    )
    expected = sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 5
    )
    assert (
        rows(
            cooccurrence.frequent_itemsets(create_basket_items_df(spark, baskets), 5, 4)
        )
        == expected
    )


def test_top_cooccurring_item_counts_are_exact_for_large_baskets(spark, baskets):
    cooccurrences = defaultdict(list)
    for (item, other), count in Counter(
        pair for items in baskets for pair in permutations(items, 2)
    ).items():
        cooccurrences[item] += [(-count, other)] * (count >= 2)
    expected = [
        (item, rank, other, -count)
        for item in sorted(cooccurrences)
        for rank, (count, other) in enumerate(sorted(cooccurrences[item])[:5], 1)
    ]
    actual_df = cooccurrence.top_cooccurring_items(
        create_basket_items_df(spark, baskets), 2, 5
    )
    assert rows(actual_df, "item", "place", "companion", "baskets") == expected
