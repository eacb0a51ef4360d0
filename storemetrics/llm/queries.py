"""Queries that run each operator with its production settings on the full tables of a corpus directory.

Where a result, or some of its columns, can be expressed in SQL, `sql` holds an equivalent DuckDB query.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.llm.decontamination import find_contamination
from storemetrics.llm.language_id import (
    document_evidence,
    identify_languages,
    page_evidence,
    train_text_model,
)
from storemetrics.llm.lattice_scoring import score_documents
from storemetrics.llm.mixing import Mix, Source, plan_mix
from storemetrics.llm.quality_classifier import classify_quality
from storemetrics.llm.quality_rules import apply_quality_rules
from storemetrics.llm.sharding import shuffle_into_shards
from storemetrics.llm.simhash import near_duplicate_groups
from storemetrics.llm.substring_dedup import remove_repeated_passages
from storemetrics.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from storemetrics.llm.token_counts import count_tokens
from storemetrics.llm.vocabulary import load_vocabulary
from storemetrics.sources.tables import read_table

SHARDS = 8
# Weights are assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (5, 2, 1)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model trained on good, non-toxic documents."""
    trusted_labels = read_table(spark, data_dir, LABELS).filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return classify_quality(read_table(spark, data_dir, DOCUMENTS), trusted_labels)


def training_mix(docs: DataFrame) -> Mix:
    """Plan a training mix with 1.5 times the word count of `docs`, capped at two epochs."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, int]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return plan_mix(docs, assign_weights, volume=1.5, max_epochs=2, shards=SHARDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix selects per document, with its source's size and target."""
    selection = training_mix(read_table(spark, data_dir, DOCUMENTS)).selection
    return selection.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def lattice_scores(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's log10 probability over all subword segmentations, with 20% held out of training."""
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(
        read_table(spark, data_dir, DOCUMENTS),
        load_vocabulary(vocabulary_path),
        is_holdout,
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum after a uniform shuffle into equal-sized shards.

    `law` records that shards are balanced by row count. `grown_shard` is always null, because changing the number
    of shards produces an unrelated shuffle.
    """
    manifest = read_table(spark, data_dir, DOCUMENTS).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return shuffle_into_shards(manifest, SHARDS, key=manifest.columns).selectExpr(
        *manifest.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard"
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's byte count and unigram token count."""
    return count_tokens(
        read_table(spark, data_dir, DOCUMENTS), load_vocabulary(vocabulary_path)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, DOCUMENTS))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's symbol and repetition counts, divergences from its language, and keep flag."""
    return apply_quality_rules(read_table(spark, data_dir, DOCUMENTS))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-word benchmark passages, and hash the matching item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK)
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and raw web page. Each row has either a `doc_id` or a `page_id`."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    pages = page_evidence(read_table(spark, data_dir, PAGES), "page_id")
    evidence = document_evidence(docs, "doc_id").unionByName(
        pages, allowMissingColumns=True
    )
    return identify_languages(evidence, train_text_model(docs))


QUERIES = (
    perplexity_quality,
    language_id,
    divergence_rules,
    lattice_scores,
    simhash_groups,
    source_mix,
    shard_assignment,
    token_counts,
    substring_dedup,
    benchmark_contamination,
)
