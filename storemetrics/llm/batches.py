"""Vectorized text processing within a Spark task, in chunks of a few megabytes to bound memory usage."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20
# Matches the seed of Spark's xxhash64, so a word hashes identically in Python and in a column expression.
HASH_SEED = 42
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

ChunkFunction = Callable[[pa.RecordBatch], Sequence]


def map_text_chunks(
    docs: DataFrame, func: ChunkFunction, ddl: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Apply `func` to each chunk of `docs`. It must return one array per column of the `ddl` schema.

    If it returns one row per document, `carried` can list passthrough columns of `docs` to prepend to the output.
    """
    result_schema = StructType.fromDDL(ddl)
    arrow_types = to_arrow_schema(result_schema).types
    names = [*carried, *result_schema.names]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(func(chunk), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*(chunk[name] for name in carried), *columns], names=names
            )

    return docs.mapInArrow(
        process_partition,
        StructType([*(docs.schema[name] for name in carried), *result_schema]),
    )


def compute_text_metrics(docs: DataFrame, func: ChunkFunction, ddl: str) -> DataFrame:
    """Replace the `text` column with the metrics that `func` computes for each row."""
    return map_text_chunks(
        docs, func, ddl, carried=[name for name in docs.columns if name != "text"]
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in even_slices(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            yield batch[row_slice]


def even_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose `sizes` sum to about `target_size`, exceeding it by at most one element."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(sizes)]))


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given the `sizes` of consecutive groups."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def to_list_array(
    values: np.ndarray | pa.Array, doc_indices: np.ndarray, n_docs: int
) -> pa.ListArray:
    """Group `values` into one list per document. The values must be sorted by `doc_indices`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(n_docs + 1)).astype(np.int32), values
    )


def histograms(
    bins: np.ndarray, doc_indices: np.ndarray, n_docs: int, n_bins: int
) -> np.ndarray:
    """Return per-document bin counts as an array of shape (n_docs, n_bins)."""
    return np.bincount(doc_indices * n_bins + bins, minlength=n_docs * n_bins).reshape(
        n_docs, n_bins
    )


@dataclass(frozen=True)
class Tokens:
    """Flattened, dictionary-encoded words or lines for a batch of documents."""

    distinct: pa.Array
    codes: np.ndarray  # Index of each token in `distinct`.
    owners: np.ndarray  # Document index of each token.
    sizes: np.ndarray  # Token count of each document.

    @classmethod
    def words(cls, texts: pa.Array) -> "Tokens":
        """Split texts into words on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        return cls._of(token_lists, pc.not_equal(token_lists.flatten(), ""))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Tokens":
        """Split texts into non-blank lines."""
        token_lists = pc.split_pattern(texts, "\n")
        return cls._of(
            token_lists,
            pc.not_equal(pc.ascii_trim_whitespace(token_lists.flatten()), ""),
        )

    @classmethod
    def _of(cls, lists: pa.ListArray, mask: pa.Array) -> "Tokens":
        encoded = lists.flatten().filter(mask).dictionary_encode()
        doc_idx = pc.list_parent_indices(lists).filter(mask).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            doc_idx,
            np.bincount(doc_idx, minlength=len(lists)),
        )

    def hashes(self) -> np.ndarray:
        """Return the unsigned XXH64 hash of each token."""
        vocab_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh64_intdigest, vocab_bytes, repeat(HASH_SEED)), np.uint64
        )[self.codes]

    def starts_window(self, length: int) -> np.ndarray:
        """Return a mask of the tokens that start a full window of `length` tokens within their document."""
        return (
            np.arange(length, len(self.codes) + length)
            <= np.cumsum(self.sizes)[self.owners]
        )

    def first_in_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return (document indices, token codes), deduplicated within each document."""
        pairs = np.sort(self.owners << 32 | self.codes)
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the tokens selected by `mask` in each document."""
        return np.bincount(self.owners[mask], minlength=len(self.sizes))


def extend_hash(prefix_hash: np.ndarray, next_hash: np.ndarray) -> np.ndarray:
    """Combine the hash of a sequence prefix and the hash of the next element into a new 64-bit hash."""
    mixed = (prefix_hash * _ODD_MULTIPLIER ^ next_hash) * _ODD_MULTIPLIER
    return mixed ^ mixed >> np.uint64(29)


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, length: int, seed: int | np.ndarray = 1
) -> np.ndarray:
    """Hash the window of `length` tokens beginning at each index in `starts`."""
    result = np.broadcast_to(seed, starts.shape).astype(np.uint64)
    for offset in range(length):
        result = extend_hash(result, hashes[starts + offset])
    return result


def window_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Mark which of `size` positions are covered by windows of `length` at `starts`, clipping at both bounds."""
    opened, closed = (
        np.bincount(np.clip(edge, 0, size), minlength=size + 1)
        for edge in (starts, starts + length)
    )
    return np.cumsum(opened - closed)[:size] > 0


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened Unicode code points of `texts` and the document index of each."""
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    return points, np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(texts).to_numpy()
    )


def classify_code_points(
    points: np.ndarray, classify: Callable[[str, str], int]
) -> np.ndarray:
    """Label each code point with `classify(character, unicode_category)`, called once per distinct code point."""
    counts = np.bincount(points)
    unique_points = np.flatnonzero(counts)
    labels = np.zeros(len(counts), np.uint8)
    labels[unique_points] = [
        classify(char, unicodedata.category(char)) for char in map(chr, unique_points)
    ]
    return labels[points]
