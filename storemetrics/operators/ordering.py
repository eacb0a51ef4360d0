"""Distributed row numbering and running aggregates for data too large to sort in a single task.

A window function moves a whole group, or the whole table, into one task. These operators instead split the
data into range partitions of similar size ("blocks"), compute within each block, and propagate only one
summary row per block to later blocks. There are at most as many blocks as shuffle partitions, which bounds
the size of the windows and broadcasts over those summaries.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemetrics.functions.figures import zero_if_null
from storemetrics.operators.skew import isin_null_safe
from storemetrics.scratch import materialize

Label = TypeVar("Label")


class Numbered(NamedTuple):
    """A DataFrame with row numbers added, and the last number assigned."""

    rows: DataFrame
    last: int


def numbered(
    rows: DataFrame, order: Sequence[Column | str], name: str = "id", after: int = 0
) -> Numbered:
    """Add consecutive row numbers as column `name`, sorted by `order` and starting at `after` + 1.

    Returns the rows and the last number assigned. `order` must have no ties, which makes the numbering
    deterministic regardless of input order.
    """
    return number_separately({"all": rows}, order, name, {"all": after})["all"]


def number_separately(
    dfs: Mapping[Label, DataFrame],
    order: Sequence[Column | str],
    name: str,
    after: Mapping[Label, int],
) -> dict[Label, Numbered]:
    """Apply `numbered` to several DataFrames in one pass, each starting from its own offset in `after`."""
    labels = list(dfs)
    tagged_dfs = (
        df.withColumn("_list", F.lit(index)) for index, df in enumerate(dfs.values())
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    partitioned_df = combined_df.repartitionByRange(
        "_list", *order
    ).sortWithinPartitions("_list", *order)
    # Range boundaries are sampled and can change on recomputation, so materialize the blocks before using them.
    blocks_df = materialize(
        partitioned_df.withColumns(
            {"_block": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    block_stats = (
        blocks_df.groupBy("_list", "_block").agg(F.count("*"), F.max("_row")).collect()
    )
    offsets = {label: [] for label in labels}
    last_assigned = dict(after)
    for index, block_id, row_count, max_row_id in sorted(block_stats):
        label = labels[index]
        last_assigned[label] += row_count
        offsets[label] += [0] * (block_id - len(offsets[label])) + [
            last_assigned[label] - max_row_id
        ]

    def apply_offsets(label: Label) -> DataFrame:
        block_offsets = F.from_json(F.lit(json.dumps(offsets[label])), "array<bigint>")
        label_df = blocks_df.filter(F.col("_list") == labels.index(label))
        return label_df.select(
            *dfs[label].columns,
            (F.col("_row") + F.get(block_offsets, "_block")).alias(name),
        )

    return {
        label: Numbered(apply_offsets(label), last_assigned[label]) for label in labels
    }


def with_running_values(
    rows: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    hot: Sequence | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each `by` group, excluding the current row.

    `sums` defines running totals that start at 0. `latest` defines columns holding the last preceding
    non-null value, as in an as-of join, and requires an ascending order. `order` must have no ties within a group.

    If `hot` lists the hot keys of the first `by` column (see `find_hot_keys`), only their rows are
    range-partitioned into blocks, and the rest use a regular window.
    """
    aggregator = _RunningAggregator(order, sums or {}, latest or {})
    if hot is None:
        return aggregator.in_blocks(rows, by)
    unskewed_df = aggregator.in_windows(rows.filter(~isin_null_safe(by[0], hot)), by)
    return (
        unskewed_df.union(
            aggregator.in_blocks(rows.filter(isin_null_safe(by[0], hot)), by)
        )
        if hot
        else unskewed_df
    )


@dataclass(frozen=True)
class _RunningAggregator:
    order: Sequence[Column | str]
    sums: Mapping[str, Column]
    latest: Mapping[str, Column]

    def in_windows(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        window = (
            Window.partitionBy(*by)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return rows.select(
            "*",
            *(
                zero_if_null(F.sum(value).over(window)).alias(name)
                for name, value in self.sums.items()
            ),
            *(
                F.last(value, ignorenulls=True).over(window).alias(name)
                for name, value in self.latest.items()
            ),
        )

    def in_blocks(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        partitioned_df = rows.repartitionByRange(*by, *self.order)
        blocks_df = materialize(
            partitioned_df.withColumn("_block", F.spark_partition_id())
        )
        blocks_df = blocks_df.withColumn("_group", F.struct(*by) if by else F.lit(0))
        carryover_df = F.broadcast(self._carried(blocks_df))
        return (
            self.in_windows(blocks_df, ["_block", *by])
            .join(carryover_df, ["_block", "_group"], "left")
            .select(
                *rows.columns,
                *(
                    (F.col(name) + zero_if_null(f"_carried.{name}")).alias(name)
                    for name in self.sums
                ),
                *(
                    F.coalesce(name, f"_carried.{name}.value").alias(name)
                    for name in self.latest
                ),
            )
        )

    def _carried(self, blocks_df: DataFrame) -> DataFrame:
        """Compute the aggregates carried into each block. Only the previous block's last group can carry over."""
        aggregations = {name: (F.sum, value) for name, value in self.sums.items()} | {
            name: (
                F.max,
                F.when(
                    value.isNotNull(),
                    F.struct(F.struct(*self.order), value.alias("value")),
                ),
            )
            for name, value in self.latest.items()
        }
        last_groups_df = blocks_df.groupBy("_block").agg(
            F.max("_group").alias("_group")
        )
        summaries_df = (
            blocks_df.join(F.broadcast(last_groups_df), ["_block", "_group"])
            .groupBy("_block", "_group")
            .agg(
                *(
                    agg_func(value).alias(name)
                    for name, (agg_func, value) in aggregations.items()
                )
            )
        )
        group_window = Window.partitionBy("_group").orderBy("_block")
        running_aggs = (
            agg_func(name).over(group_window).alias(name)
            for name, (agg_func, _) in aggregations.items()
        )
        next_block = F.lead("_block").over(Window.orderBy("_block"))
        return summaries_df.select(
            next_block.alias("_block"),
            "_group",
            F.struct(*running_aggs).alias("_carried"),
        )
