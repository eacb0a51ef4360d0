"""Remove passages that appear in an earlier document, using difference-cover anchors to find them.

A difference cover modulo a period is a set of residues whose differences produce every residue. For any offset
between two copies of a passage, both reach a cover position together within one period. It is therefore enough to
hash a short anchor at each cover position: duplicate windows always share an anchor at the same offset.

Only anchors shared by multiple documents are extended, in both directions, to their surrounding windows. Windows
are grouped by content instead of compared pairwise, so the cost of a passage is linear in its number of copies.
Each document emits an anchor or window only once; its other occurrences are matched locally afterwards.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemetrics.llm.batches import (
    Tokens,
    to_list_array,
    window_coverage_mask,
    extend_hash,
    positions_within_groups,
    map_text_chunks,
    window_hashes,
)
from storemetrics.llm.joins import settle
from storemetrics.llm.text import sanitize_text

# `variant` is a text hash that distinguishes different texts with the same id.
_DOCUMENT_KEY = ["doc_id", "variant"]
_POSITION_DDL = "doc_id bigint, variant int, position int"


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues whose pairwise differences produce every residue modulo `period`."""

    period: int = 7
    residues: tuple[int, ...] = (0, 1, 3)

    def __post_init__(self) -> None:
        in_range = all(0 <= residue < self.period for residue in self.residues)
        if (
            not in_range
            or len(
                {(a - b) % self.period for a in self.residues for b in self.residues}
            )
            < self.period
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )


def remove_repeated_passages(
    docs: DataFrame, window_size: int = 13, cover: DifferenceCover | None = None
) -> DataFrame:
    """Remove passages found in documents with lower ids; return (doc_id, n_words, n_removed, removed, text) per row.

    A word is removed if it is within `window_size` consecutive words that also appear in the original text of a
    document with a lower id. `removed` lists those spans as zero-based [start, stop) word offsets, and `text` is the
    remaining words joined by single spaces. Windows are compared by their 128-bit hashes.

    Repeats within a document and texts shorter than a window are preserved. Rows with the same id are not
    deduplicated against each other. Rows with a null id are excluded from matching.
    """
    cover = cover or DifferenceCover()
    if window_size < cover.period:
        raise ValueError("the window must be at least as long as the cover's period")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.hash("text").alias("variant"), sanitize_text()
    )
    anchors = _shared_anchors(
        texts.filter("doc_id IS NOT NULL"), window_size - cover.period + 1, cover
    )
    duplicates = _repeated_windows(
        texts.join(anchors, _DOCUMENT_KEY), window_size, cover.period
    )

    def remove_spans(chunk: pa.RecordBatch) -> list:
        words = Tokens.words(chunk["text"])
        is_removed = window_coverage_mask(
            _matching_window_starts(chunk, words, words.hashes(), window_size),
            window_size,
            len(words.codes),
        )
        remaining = to_list_array(
            words.distinct.take(words.codes[~is_removed]),
            words.owners[~is_removed],
            len(chunk),
        )
        return [
            words.sizes,
            words.count(is_removed),
            _stretches(words, is_removed),
            pc.binary_join(remaining, " "),
        ]

    ddl = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, stop: bigint>>, text string"
    return map_text_chunks(
        texts.join(duplicates, _DOCUMENT_KEY, "left"),
        remove_spans,
        ddl,
        carried=["doc_id"],
    )


def _shared_anchors(texts: DataFrame, length: int, cover: DifferenceCover) -> DataFrame:
    """Return the `positions` of each document's anchors that are also anchors in another document."""

    def extract_anchors(chunk: pa.RecordBatch) -> list[np.ndarray]:
        words = Tokens.words(chunk["text"])
        in_cover = np.isin(
            positions_within_groups(words.sizes) % cover.period, cover.residues
        )
        starts = np.flatnonzero(in_cover & words.starts_window(length))
        return _window_occurrences(
            chunk, words, starts, [window_hashes(words.hashes(), starts, length)]
        )

    by_key = Window.partitionBy("key")
    # Salts depend on which documents share a chunk, so row order must be deterministic across task retries.
    occurrences = map_text_chunks(
        texts.sortWithinPartitions(*_DOCUMENT_KEY),
        extract_anchors,
        f"key bigint, {_POSITION_DDL}",
    )
    return _collect_positions(
        occurrences, F.min("doc_id").over(by_key) < F.max("doc_id").over(by_key)
    )


def _repeated_windows(anchored_texts: DataFrame, length: int, period: int) -> DataFrame:
    """Return the `positions` of the windows around each document's anchors that also occur under a lower id."""

    def extract_windows(chunk: pa.RecordBatch) -> list[np.ndarray]:
        words = Tokens.words(chunk["text"])
        hashes = words.hashes()
        anchors = _matching_window_starts(chunk, words, hashes, length - period + 1)
        starts = np.flatnonzero(
            window_coverage_mask(anchors - period + 1, period, len(hashes))
            & words.starts_window(length)
        )
        return _window_occurrences(
            chunk,
            words,
            starts,
            [window_hashes(hashes, starts, length, seed) for seed in (1, 2)],
        )

    sorted_texts = anchored_texts.sortWithinPartitions(*_DOCUMENT_KEY)
    occurrences = map_text_chunks(
        sorted_texts, extract_windows, f"key bigint, second_key bigint, {_POSITION_DDL}"
    )
    return _collect_positions(
        occurrences,
        F.min("doc_id").over(Window.partitionBy("key", "second_key")) < F.col("doc_id"),
    )


def _window_occurrences(
    chunk: pa.RecordBatch, words: Tokens, starts: np.ndarray, keys: Sequence[np.ndarray]
) -> list:
    """Return a chunk's window keys with their first position in each document, salted to avoid hot keys.

    Only the lowest id for a key in the chunk emits it unsalted, for matching across chunks. If several ids in the
    chunk share the key, each also emits it salted with that lowest id, for matching within the chunk.
    """
    ids, variants = (
        chunk[name].to_numpy()[words.owners[starts]] for name in _DOCUMENT_KEY
    )
    order = np.argsort(keys[0])
    is_group_start = np.zeros(len(order), bool)
    for key in keys:
        is_group_start[1:] |= np.diff(key[order]) != 0
    is_group_start[:1] = True
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(is_group_start) - 1
    min_ids, max_ids = (
        ufunc.reduceat(ids[order], np.flatnonzero(is_group_start))[groups]
        for ufunc in (np.minimum, np.maximum)
    )

    # Duplicate rows are adjacent and count as one document.
    doc_idx = np.cumsum((ids != np.roll(ids, 1)) | (variants != np.roll(variants, 1)))
    _, first_idx = np.unique(doc_idx << 32 | groups, return_index=True)
    global_idx = first_idx[(ids == min_ids)[first_idx]]
    local_idx = first_idx[(min_ids < max_ids)[first_idx]]
    salt = min_ids[local_idx].view(np.uint64)
    output_keys = [
        np.concatenate([key[global_idx], extend_hash(key[local_idx], salt)]).view(
            np.int64
        )
        for key in keys
    ]
    output_idx = np.concatenate([global_idx, local_idx])
    return [
        *output_keys,
        ids[output_idx],
        variants[output_idx],
        positions_within_groups(words.sizes)[starts[output_idx]],
    ]


def _collect_positions(occurrences: DataFrame, condition: Column) -> DataFrame:
    matches = occurrences.withColumn("wanted", condition).filter("wanted")
    return settle(
        matches.groupBy(*_DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set("position")).alias("positions")
        )
    )


def _matching_window_starts(
    chunk: pa.RecordBatch, words: Tokens, hashes: np.ndarray, length: int
) -> np.ndarray:
    """Return chunk-level offsets of the `length`-word windows that match one at their document's `positions`."""
    counts = chunk["positions"].value_lengths().fill_null(0).to_numpy()
    known_starts = (
        np.repeat(np.cumsum(words.sizes) - words.sizes, counts)
        + chunk["positions"].flatten().to_numpy()
    )
    starts = np.flatnonzero((counts > 0)[words.owners] & words.starts_window(length))
    for seed in (1, 2):
        keys = window_hashes(hashes, starts, length, 2 * words.owners[starts] + seed)
        is_match = pc.is_in(keys, pa.array(keys[np.isin(starts, known_starts)]))
        starts = starts[is_match.to_numpy(zero_copy_only=False)]
    return starts


def _stretches(words: Tokens, mask: np.ndarray) -> pa.ListArray:
    """Return each text's [start, stop) spans of consecutive words selected by `mask`."""
    positions = positions_within_groups(words.sizes)
    is_continuation = mask & np.roll(mask, 1) & (positions > 0)
    is_first = mask & ~is_continuation
    is_last = mask & ~np.roll(is_continuation, -1)
    spans = pa.StructArray.from_arrays(
        [positions[is_first], positions[is_last] + 1], ["start", "stop"]
    )
    return to_list_array(spans, words.owners[is_first], len(words.sizes))
