"""Graph algorithms built from iterative joins and aggregations, without collecting adjacency lists."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemetrics.functions.figures import zero_if_null
from storemetrics.operators.skew import prepare_for_skew_join
from storemetrics.scratch import materialize

_BROADCAST_NODES = 200_000
# Minimum number of edges that justifies a separate task. Each task holds about two node blocks in memory.
_EDGES_PER_LANE = 100_000
_NODES_PER_BLOCK = 1_000_000
_CHECKPOINT_INTERVAL = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to another by `edges`, which has two id columns.

    Each component is labeled with its minimum node id. This alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a path of length n
    converges in about log(n) iterations.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    links = materialize(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    roots = links.selectExpr("low AS node", "low AS component").distinct()
    return links.toDF("node", "component").union(roots)


def _min_lower_neighbor(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbors to its minimum neighbor."""
    joined = edges.join(_min_lower_neighbor(edges), F.expr("low = node"), "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbors to its minimum neighbor."""
    joined = edges.join(_min_lower_neighbor(edges), F.expr("high = node"))
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge to a root."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("hangs").alias("hangs"), F.count("*").alias("links")
    )
    return nodes.filter("hangs AND links > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return (node, inflow, outflow, score): each node's weighted in-degree, out-degree and PageRank.

    With probability `damping`, the random walk follows `edges` (source, target, weight) in proportion to
    their weights. Otherwise, and always from a dangling node, it teleports to any of `nodes`. Every score
    converges to within the relative `tolerance` of its limit.

    This solves ``visits = 1 + damping * incoming visits``, whose solution is proportional to the scores and
    needs no global sum per iteration. Initializing from each node's inflow saves the first few iterations.
    """
    degrees = materialize(_degrees(nodes, edges))
    num_nodes, num_senders, total_weight = degrees.agg(
        F.count("*"), F.count_if(F.expr("outflow > 0")), F.sum("inflow")
    ).first()
    initial_visits = 1 + F.col("inflow") * (
        damping / (1 - damping) * num_senders / (total_weight or 1)
    )
    state = degrees.select("node", "outflow", initial_visits.alias("visits"))

    # Changes accumulate along walks of at most this mean length. If no node changes by more than
    # c * (1 + visits / walk_length), the relative error is at most 2c for visits and 4c for scores.
    walk_length = math.log(num_nodes or 1) / -math.log(damping) + 2 / (1 - damping)
    delta = F.abs(F.col("visits") - F.col("before")) / (
        1 + F.col("before") / walk_length
    )

    # Broadcast the node state for small graphs. For large graphs, shuffle it to the edge partitions.
    num_blocks = (
        None if num_nodes <= _BROADCAST_NODES else _choose_block_count(num_nodes, edges)
    )
    links = _with_self_loops(degrees, edges)
    links = (
        _partition_edges(links, num_blocks).persist()
        if num_blocks
        else materialize(links)
    )
    try:
        if num_blocks:
            # The planner only recognizes the existing partitioning once the cache is populated.
            links.count()
        while True:
            for _ in range(_CHECKPOINT_INTERVAL):
                flows = (
                    _join_by_partition(links, state, num_blocks)
                    if num_blocks
                    else links.join(F.broadcast(state), "node")
                )
                state = _step(flows, damping)
            state = materialize(state)
            num_unconverged, total_visits = state.agg(
                F.count_if(delta > tolerance / 4), F.sum("visits")
            ).first()
            if not num_unconverged:
                break
    finally:
        links.unpersist()
    scores = state.select(
        "node", (F.col("visits") / F.lit(total_visits)).alias("score")
    )
    return degrees.join(scores, "node")


def _degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (node, inflow, outflow)"
    )
    return (
        endpoints.union(nodes.selectExpr("*", "0L", "0L"))
        .groupBy("node")
        .agg(F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"))
    )


def _with_self_loops(degrees: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a null-weight self-loop for each node, which carries its state into the next iteration."""
    return edges.selectExpr("source AS node", "target", "weight").union(
        degrees.selectExpr("node", "node", "NULL")
    )


def _choose_block_count(num_nodes: int, edges: DataFrame) -> int:
    """Return the smallest block count at which each node block fits in a task and each core gets a partition."""
    num_partitions = min(
        edges.count() / _EDGES_PER_LANE,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    return math.ceil(max(num_nodes / _NODES_PER_BLOCK, math.sqrt(num_partitions)))


def _block_id(node_col: str, num_blocks: int) -> Column:
    return F.pmod(F.hash(node_col), F.lit(num_blocks))


def _partition_edges(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Partition edges by (source block, target block), which also splits the edges of high-degree nodes.

    Each node sends to and receives from `num_blocks` partitions, so an iteration shuffles at most twice that
    many rows per node, regardless of the number of edges.
    """
    partition_id = _block_id("node", num_blocks) * num_blocks + _block_id(
        "target", num_blocks
    )
    return edges.withColumn("lane", partition_id).repartitionById(
        num_blocks**2, F.col("lane")
    )


def _join_by_partition(
    edges: DataFrame, state: DataFrame, num_blocks: int
) -> DataFrame:
    first_partition = _block_id("node", num_blocks) * num_blocks
    replicated = state.withColumn(
        "lane", F.explode(F.sequence(first_partition, first_partition + num_blocks - 1))
    )
    return edges.join(
        replicated.repartitionById(num_blocks**2, F.col("lane")).hint("shuffle_hash"),
        ["lane", "node"],
    )


def _step(flows: DataFrame, damping: float) -> DataFrame:
    """Compute the next PageRank state from the edges joined with their source node's state."""
    return flows.groupBy(F.col("target").alias("node")).agg(
        F.expr("max(outflow) FILTER (WHERE weight IS NULL) AS outflow"),
        F.expr("max(visits) FILTER (WHERE weight IS NULL) AS before"),
        (1 + damping * zero_if_null(F.expr("sum(visits * (weight / outflow))"))).alias(
            "visits"
        ),
    )
