"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated before comparison. Two fingerprints within the radius match on at least one of
radius + 1 bit bands, so only those that share a band are compared. The bit-sliced comparison emits one edge per
fingerprint instead of all matching pairs, and connected components merges those edges into groups.

The same property holds for the bits that vary within a bucket, so oversized buckets are split recursively on bands
of those bits. This avoids quadratic work for both large corpora and large clusters of near duplicates.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.llm.batches import HASH_SEED, even_slices, compute_text_metrics
from storemetrics.llm.bit_slices import label_components
from storemetrics.llm.joins import filter_by_row_keys, settle, join_totals
from storemetrics.llm.text import row_key, sanitize_text
from storemetrics.operators.graph import connected_components

MAX_RADIUS = 14
# Any larger bucket varies in more than MAX_RADIUS bits, so it can always be split.
BUCKET_SIZE = 2**MAX_RADIUS


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, labelling each connected component by its lowest id.

    A shingle is `shingle_words` consecutive ASCII-lowercased words, or all the words of a shorter text. A fingerprint
    bit is set if it is set in the XXH64 of more than half the shingles. Fingerprints are connected if they differ
    in at most `radius` bits, which may be up to `MAX_RADIUS`. Texts without words get fingerprint 0, which is matched
    like any other. Rows with a null id are matched too; a component with only such rows has a null id.
    """
    components = _assign_components(docs, shingle_words, radius)
    return components.selectExpr(
        "row.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one unmodified copy of the row with the lowest id in each group of `near_duplicate_groups`."""
    key_counts = (
        _assign_components(docs, shingle_words, radius)
        .groupBy("row", F.expr("row = keeper").alias("stays"))
        .count()
    )
    duplicate_keys = settle(key_counts.filter("NOT stays OR count > 1"))
    unique_docs = filter_by_row_keys(docs, duplicate_keys.select("row"), keep=False)
    repeated_canonical_keys = duplicate_keys.filter("stays").select("row")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    copies = filter_by_row_keys(docs, repeated_canonical_keys, keep=True)
    deduplicated = copies.groupBy(row_key(copies)).agg(
        F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("one")
    )
    return unique_docs.union(deduplicated.select("one.*"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    digests = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(digests.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(digests) // 2).tobytes(), signed=True
    )


def link_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges between the distinct `fingerprints` that form the same components as all pairs within `radius`."""
    buckets = (
        assign_buckets(fingerprints, radius)
        .groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    chunk_size = 4 * BUCKET_SIZE

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_sizes = batch["members"].value_lengths().to_numpy()
            for chunk_slice in even_slices(bucket_sizes, chunk_size):
                hashes = batch["members"][chunk_slice].flatten().to_numpy()
                roots = hashes[
                    label_components(
                        hashes.view(np.uint64), bucket_sizes[chunk_slice], radius
                    )
                ]
                yield pa.record_batch(
                    {
                        "fingerprint": hashes[hashes != roots],
                        "linked": roots[hashes != roots],
                    }
                )

    return (
        buckets.filter("size(members) > 1")
        .select("members")
        .mapInArrow(find_edges, "fingerprint bigint, linked bigint")
    )


def assign_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return (fingerprint, bucket) such that any two of the distinct `fingerprints` within `radius` share a bucket.

    No bucket exceeds `BUCKET_SIZE`. With a radius of 2, this takes at most three splits after the initial one,
    regardless of the input.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be between 0 and {MAX_RADIUS}")
    boundaries = [64 * band // (radius + 1) for band in range(radius + 2)]
    masks = np.array(
        [2**high - 2**low for low, high in pairwise(boundaries)], np.uint64
    ).view(np.int64)
    members = _split_buckets(
        fingerprints.select(
            "fingerprint", F.lit(0).alias("bucket"), F.lit(masks).alias("bands")
        )
    )
    finalized = []
    while not (oversized := _find_oversized_buckets(members, radius)).isEmpty():
        with_bands = settle(join_totals(members, oversized, "bucket"))
        finalized.append(with_bands.filter("bands IS NULL").drop("bands"))
        members = _split_buckets(with_bands.filter("bands IS NOT NULL"))
    return reduce(DataFrame.unionByName, finalized, members)


def _split_buckets(members: DataFrame) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per mask in `bands`, keyed by its bits in that band."""
    exploded = members.select("fingerprint", "bucket", F.explode("bands").alias("band"))
    return exploded.selectExpr(
        "fingerprint", "xxhash64(bucket, band, fingerprint & band) AS bucket"
    )


def _find_oversized_buckets(members: DataFrame, radius: int) -> DataFrame:
    """Return (bucket, bands) per oversized bucket, with masks that split its varying bits into radius + 1 bands."""
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    band_bits_sql = (
        f"filter(bits, (bit, place) -> place * {radius + 1} DIV size(bits) = band)"
    )
    mask_sql = (
        f"aggregate({band_bits_sql}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    )
    return settle(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), varying_bits)
        .filter(f"size > {BUCKET_SIZE} AND bit_count(varying) > {radius}")
        .withColumn(
            "bits", F.expr("filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)")
        )
        .selectExpr(
            "bucket", f"transform(sequence(0, {radius}), band -> {mask_sql}) AS bands"
        )
    )


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return (row, fingerprint, keeper), where `keeper` is the lowest row key in the component, null ids last."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(chunk: pa.RecordBatch) -> list[list[int]]:
        return [
            [
                fingerprint(text, shingle_words)
                for text in chunk["text"].cast(pa.large_binary()).to_pylist()
            ]
        ]

    texts = docs.select(row_key(docs).alias("row"), sanitize_text())
    fingerprints = settle(
        compute_text_metrics(texts, compute_fingerprints, "fingerprint bigint")
    )
    sort_key = F.struct(F.isnull("row.doc_id").alias("unnamed"), "row")
    distinct = settle(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    components = connected_components(link_fingerprints(distinct, radius)).toDF(
        "fingerprint", "component"
    )
    duplicates = settle(
        distinct.join(components, "fingerprint", "left")
        .filter("rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    canonical_keys = duplicates.groupBy("component").agg(
        F.min("first")["row"].alias("keeper")
    )
    key_lookup = join_totals(duplicates, canonical_keys, "component").select(
        "fingerprint", "keeper"
    )
    return join_totals(fingerprints, key_lookup, "fingerprint").withColumn(
        "keeper", F.coalesce("keeper", "row")
    )
