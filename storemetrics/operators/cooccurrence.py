"""Exact item co-occurrence counts that never expand a large basket in a single task.

Four optimizations limit the work without dropping any baskets:

* Identical baskets are deduplicated and weighted by their number of copies.
* Items and itemsets below the minimum support are pruned before they are extended.
* A large basket is hashed into buckets (`lanes`). Each pair of buckets forms a bounded tile any task can count.
* The few largest baskets are encoded as bitmasks instead of expanded. Each item has one bit per such basket,
  and an itemset's support increases by one for each bit that all its items share.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemetrics.scratch import materialize
from storemetrics.session import create_local_df

_ITEMS_PER_LANE = 64
_MAX_UNEXPANDED = 8
_MAX_BITS = 62


class _Baskets(NamedTuple):
    members: DataFrame  # basket, copies, lanes, item, bits: the frequent items of the baskets to expand
    items: DataFrame  # item, baskets, bits: the frequent items
    has_bits: bool


def frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return (items, baskets) for each sorted itemset of 2 to `max_size` items in at least `min_support` baskets.

    `basket_items` must contain distinct (basket, item) rows. Fewer than `min_support` baskets are encoded as
    bitmasks, so every frequent itemset also occurs in an expanded basket.
    """
    occurrences = _prepare_baskets(
        basket_items, min_support, min(min_support - 1, _MAX_BITS)
    ).members
    itemsets, prefix = [], []
    for size in range(2, max_size + 1):
        # Generate candidates from pairs of frequent itemsets in a basket that differ only in their last item.
        item_col = f"item_{size - 1}"
        candidates = _generate_pairs(occurrences, prefix).withColumnsRenamed(
            {"low": item_col, "high": "item"}
        )
        prefix = [*prefix, item_col]
        frequent = materialize(
            _count_support(candidates, *prefix, "item").filter(
                F.col("baskets") >= min_support
            )
        )
        itemsets.append(
            frequent.select(F.array(*prefix, "item").alias("items"), "baskets")
        )
        if size < max_size:
            occurrences = materialize(
                candidates.join(frequent, [*prefix, "item"], "left_semi")
            )
    return reduce(DataFrame.union, itemsets)


def top_cooccurring_items(
    basket_items: DataFrame, min_support: int, top_n: int
) -> DataFrame:
    """Return each item's `top_n` co-occurring items with at least `min_support` shared baskets, breaking ties by id.

    `basket_items` must contain distinct (basket, item) rows. The output columns are item, place, companion,
    baskets (the shared count), item_baskets and companion_baskets.
    """
    prepared = _prepare_baskets(basket_items, min_support, _MAX_BITS)
    is_frequent = F.col("baskets") >= min_support
    pairs = (
        _count_support(_generate_pairs(prepared.members), "low", "high")
        .filter(is_frequent)
        .selectExpr("stack(2, low, high, high, low) AS (item, companion)", "baskets")
    )
    if prepared.has_bits:
        all_pairs = pairs.unionByName(
            _top_cooccurring_by_bitmask(prepared.items, top_n).filter(is_frequent)
        )
        pairs = all_pairs.groupBy("item", "companion").agg(
            F.max("baskets").alias("baskets")
        )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("baskets"), "companion")
    )
    return (
        pairs.withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(prepared.items.selectExpr("item", "baskets AS item_baskets"), "item")
        .join(
            prepared.items.selectExpr(
                "item AS companion", "baskets AS companion_baskets"
            ),
            "companion",
        )
    )


def _prepare_baskets(
    basket_items: DataFrame, min_support: int, max_bits: int
) -> _Baskets:
    baskets = materialize(_deduplicate_baskets(basket_items))
    masks = _largest_basket_bitmasks(baskets, max_bits)
    bits = F.coalesce(
        *(F.when(F.col("basket") == basket, mask) for basket, mask in masks.items()),
        F.lit(0),
    )
    items = basket_items.groupBy("item").agg(
        F.count("*").alias("baskets"), F.bit_or(bits.cast("bigint")).alias("bits")
    )
    items = materialize(items.filter(F.col("baskets") >= min_support))
    to_expand = (
        basket_items.filter(bits == 0).join(baskets, "basket").join(items, "item")
    )
    return _Baskets(
        to_expand.select("basket", "copies", "lanes", "item", "bits"),
        items,
        bool(masks),
    )


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Deduplicate baskets by a 128-bit hash of their items, keeping only those with two or more items."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half)
        for half in ("upper", "lower")
    )
    return (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"), *hashes)
        .filter("size > 1")
        .groupBy("size", "upper", "lower")
        .agg(F.min("basket").alias("basket"), F.count("*").alias("copies"))
        .select(
            "basket",
            "copies",
            "size",
            F.ceil(F.col("size") / _ITEMS_PER_LANE).cast("int").alias("lanes"),
        )
    )


def _largest_basket_bitmasks(baskets: DataFrame, max_bits: int) -> dict[int, int]:
    """Assign bitmasks to the largest baskets, using one bit per copy and at most `max_bits` in total."""
    masks, used_bits = {}, 0
    for row in (
        baskets.filter("lanes > 1")
        .orderBy(F.desc("size"), "basket")
        .take(_MAX_UNEXPANDED)
    ):
        if used_bits + row.copies <= max_bits:
            masks[row.basket] = (2**row.copies - 1) << used_bits
            used_bits += row.copies
    return masks


def _generate_pairs(basket_items: DataFrame, prefix: Sequence[str] = ()) -> DataFrame:
    """Generate (`low`, `high`) item pairs and their shared bits for each basket and prefix, tile by tile."""
    key = ["basket", "copies", "lanes", *prefix]
    bucketed = basket_items.selectExpr(
        "*",
        "pmod(hash(item), lanes) AS lane",
        "explode(sequence(0, lanes - 1)) AS other",
    )
    # Input partitioned by basket would satisfy the groupBy but leave a basket's tiles in one task, so repartition.
    tiles = (
        bucketed.withColumns(
            {"row": F.least("lane", "other"), "column": F.greatest("lane", "other")}
        )
        .repartition(*key, "row", "column")
        .groupBy(*key, "row", "column")
        .agg(
            F.expr(
                "collect_list(struct(item, bits)) FILTER (WHERE lane <= other) AS across"
            ),
            F.expr(
                "collect_list(struct(item, bits)) FILTER (WHERE lane >= other) AS down"
            ),
        )
    )
    return (
        tiles.withColumn("a", F.explode("across"))
        .withColumn("b", F.explode("down"))
        .filter((F.col("row") != F.col("column")) | (F.col("a.item") < F.col("b.item")))
        .selectExpr(
            *key,
            "least(a.item, b.item) AS low",
            "greatest(a.item, b.item) AS high",
            "a.bits & b.bits AS bits",
        )
    )


def _count_support(occurrences: DataFrame, *items: str) -> DataFrame:
    counts = occurrences.groupBy(*items, "bits").agg(F.sum("copies").alias("expanded"))
    return counts.select(
        *items, (F.col("expanded") + F.bit_count("bits")).alias("baskets")
    )


def _top_cooccurring_by_bitmask(items: DataFrame, top_n: int) -> DataFrame:
    """Return each item's top co-occurring items, counting only bitmask-encoded baskets.

    Any other item that co-occurs only in those baskets ranks below all of these. Items with the same bitmask
    are interchangeable here, so only the lowest ids per bitmask are needed. At most
    ``2 ** _MAX_UNEXPANDED * (top_n + 1)`` rows are collected and broadcast.
    """
    limit = top_n + 1  # the top matches may include the item itself
    rank = F.row_number().over(Window.partitionBy("bits").orderBy("item"))
    candidates = (
        items.filter("bits != 0")
        .select("item", "bits", rank.alias("n"))
        .filter(F.col("n") <= limit)
        .collect()
    )
    top_matches = []
    for bits in {candidate.bits for candidate in candidates}:
        ranking = sorted(
            (-(bits & candidate.bits).bit_count(), candidate.item)
            for candidate in candidates
        )
        top_matches += [
            (bits, other_item, -neg_support)
            for neg_support, other_item in ranking[:limit]
        ]
    lookup_df = create_local_df(
        items.sparkSession, top_matches, "bits bigint, companion bigint, baskets bigint"
    )
    return (
        items.select("item", "bits")
        .join(F.broadcast(lookup_df), "bits")
        .filter("item != companion")
        .drop("bits")
    )
