"""Sum weights from an arbitrarily large lookup table over each document's words or n-grams.

The table stays partitioned by key and is shuffle-joined with the document keys. Two bounded-size broadcasts keep
most keys out of that shuffle without affecting the sums: the most frequent keys are looked up map-side, which also
removes hot keys from the join, and a Bloom filter drops most of the keys that are missing from the table.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemetrics.functions.figures import zero_if_null
from storemetrics.llm.batches import to_list_array, compute_text_metrics
from storemetrics.llm.joins import settle

RESIDENT_KEYS = 500_000
# Blocked Bloom filter with one 64-bit cell per few keys. Each key sets the bits given by its fields at these offsets.
_MAX_BLOOM_CELLS = 1 << 23
_KEYS_PER_CELL = 3
_BIT_FIELDS = (40, 46, 52, 58)

# Maps a chunk of documents to (word count per document, document index per occurrence, 64-bit key per occurrence).
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sum_weights(
    docs: DataFrame,
    lookup: DataFrame,
    weights: Sequence[str],
    extract_keys: KeyExtractor,
    mostly_absent: bool = False,
) -> DataFrame:
    """Replace the `text` column with `n_words` and the sum of each `weights` column over the text's keys.

    `lookup` is a materialized table with a unique `key`, its `frequency` and the weight columns. Keys count once per
    occurrence and missing keys contribute 0. Set `mostly_absent` to use a Bloom filter when most keys are missing.
    """
    is_hot = F.col("frequency") > _max_sharded_frequency(lookup)
    hot_table = lookup.filter(is_hot).select("key", *weights).toArrow()
    cold_df = lookup.filter(~is_hot)
    bloom_cells = _build_bloom_filter(cold_df) if mostly_absent else None
    broadcast = docs.sparkSession.sparkContext.broadcast(
        ([col.to_numpy() for col in hot_table.columns], bloom_cells)
    )

    def lookup_hot_keys(chunk: pa.RecordBatch) -> list:
        (hot_keys, *hot_weights), bloom = broadcast.value
        word_counts, doc_indices, keys = extract_keys(chunk)
        hot_indices = pc.index_in(keys, pa.array(hot_keys)).fill_null(-1).to_numpy()
        matched = hot_indices >= 0
        sums = [
            np.bincount(doc_indices[matched], values[hot_indices[matched]], len(chunk))
            for values in hot_weights
        ]
        unresolved = np.flatnonzero(
            ~matched if bloom is None else ~matched & _might_contain(bloom, keys)
        )
        unresolved = unresolved[np.argsort(doc_indices[unresolved], kind="stable")]
        return [
            word_counts,
            *sums,
            to_list_array(keys[unresolved], doc_indices[unresolved], len(chunk)),
        ]

    ddl = ", ".join(
        [
            "n_words bigint",
            *(f"{name} double" for name in weights),
            "asked array<bigint>",
        ]
    )
    # The generated row IDs (`ticket`) depend on partitioning, so materialize them before using them as a join key.
    hot_sums = settle(
        compute_text_metrics(docs, lookup_hot_keys, ddl).withColumn(
            "ticket", F.monotonically_increasing_id()
        )
    )
    cold_sums = (
        hot_sums.select("ticket", F.explode("asked").alias("key"))
        .join(cold_df, "key")
        .groupBy("ticket")
        .agg(F.struct(*(F.sum(name).alias(name) for name in weights)).alias("answer"))
    )
    totals = {name: F.col(name) + zero_if_null(f"answer.{name}") for name in weights}
    return (
        hot_sums.join(cold_sums, "ticket", "left")
        .withColumns(totals)
        .drop("ticket", "asked", "answer")
    )


def _max_sharded_frequency(lookup: DataFrame) -> int:
    """Return the lowest frequency threshold exceeded by at most `RESIDENT_KEYS` keys."""
    cumulative_keys = F.sum("count").over(Window.orderBy(F.desc("frequency")))
    histogram = lookup.groupBy("frequency").count().withColumn("keys", cumulative_keys)
    return (
        histogram.filter(F.col("keys") > RESIDENT_KEYS)
        .agg(F.coalesce(F.max("frequency"), F.lit(-1)))
        .first()[0]
    )


def _build_bloom_filter(lookup: DataFrame) -> np.ndarray:
    cells = np.zeros(
        min(lookup.count() // _KEYS_PER_CELL + 1, _MAX_BLOOM_CELLS), np.int64
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_FIELDS
        )
    )
    cell_masks = (
        lookup.groupBy(F.pmod("key", F.lit(len(cells)))).agg(F.bit_or(mask)).toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells


def _might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    masks = np.zeros_like(keys)
    for shift in _BIT_FIELDS:
        masks |= 1 << (keys >> shift & 63)
    return cells[keys % len(cells)] & masks == masks
