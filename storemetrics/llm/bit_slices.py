"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 at a time.

Each block of 64 fingerprints is transposed into bit planes: one machine word per bit position, one lane per fingerprint.
Distance counters are also bit-sliced, one word per counter bit, so a few bitwise operations update all 64 lanes.
"""

from collections.abc import Iterator

import numpy as np

from storemetrics.llm.batches import even_slices, positions_within_groups

LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)
_COMPARISON_BATCH_SIZE = 1 << 15
# Candidates already match on a band of adjacent bits, so visit bits in strided order: eight steps of four pairs.
_BIT_ORDER = (np.arange(64, dtype=np.uint64) * 23 % 64).reshape(8, 4, 2)


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes, where lane j of `planes[bit, block]` is that bit of fingerprint `64 * block + j`."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = [
        np.packbits(padded & np.uint64(1 << bit) != 0, bitorder="little")
        for bit in range(64)
    ]
    return np.stack(planes).view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs i < j with Hamming distance <= `radius`, within consecutive groups of `sizes`."""
    planes = bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    last_in_group = np.repeat(np.cumsum(sizes) - 1, sizes)
    first_block = (indices + 1) // LANES
    block_counts = np.where(
        indices < last_in_group, last_in_group // LANES - first_block + 1, 0
    )
    for batch in even_slices(block_counts, _COMPARISON_BATCH_SIZE):
        queries = np.repeat(indices[batch], block_counts[batch])
        blocks = first_block[queries] + positions_within_groups(block_counts[batch])
        skip_low = np.maximum(queries + 1 - blocks * LANES, 0).astype(np.uint64)
        skip_high = np.maximum(
            (blocks + 1) * LANES - 1 - last_in_group[queries], 0
        ).astype(np.uint64)
        candidate_masks = _ALL_LANES << skip_low & _ALL_LANES >> skip_high
        matched, masks = _within_radius(
            planes, fingerprints[queries], blocks, candidate_masks, radius
        )
        match_idx, lane = np.divmod(
            np.flatnonzero(np.unpackbits(masks.view(np.uint8), bitorder="little")),
            LANES,
        )
        yield queries[matched[match_idx]], blocks[matched[match_idx]] * LANES + lane


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the masked lanes of its block. Return the matching comparison indices and lane masks."""
    # Bias the counters so they overflow exactly when the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full(len(lane_masks), _ALL_LANES * (bias >> pos & 1), np.uint64)
        for pos in range(width)
    ]
    comparisons = np.arange(len(lane_masks))
    for step in _BIT_ORDER:
        for bit_pair in step:
            diff_a, diff_b = (
                planes[bit][blocks] ^ (queries >> bit & 1) * _ALL_LANES
                for bit in bit_pair
            )
            # A carry-save adder adds both difference bits to the lowest counter bit and propagates a single carry.
            partial_sum = diff_a ^ diff_b
            counter_bits[0], carry = (
                counter_bits[0] ^ partial_sum,
                diff_a & diff_b | counter_bits[0] & partial_sum,
            )
            for pos in range(1, width):
                counter_bits[pos], carry = (
                    counter_bits[pos] ^ carry,
                    counter_bits[pos] & carry,
                )
            lane_masks = lane_masks & ~carry
        # Prune a block once all its lanes exceed the radius.
        active = np.flatnonzero(lane_masks)
        comparisons, queries, blocks, lane_masks, *counter_bits = (
            values[active]
            for values in (comparisons, queries, blocks, lane_masks, *counter_bits)
        )
    return comparisons, lane_masks


def label_components(
    fingerprints: np.ndarray, sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component of same-group pairs within `radius`."""
    roots = np.arange(len(fingerprints))
    for left, right in find_pairs_within_radius(fingerprints, sizes, radius):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots
