"""Train and apply per-language interpolated modified Kneser-Ney language models using joins.

Estimation follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1998). Tokens are lowercased words, with a boundary marker at each end of the text. Each n-gram is keyed by a 64-bit
hash seeded with its language's hash, so all models share one table. The language hash itself keys the empty context.

A model is stored as one additive weight per n-gram: its log probability gain over backing off, plus its log backoff
weight as the context of the next token. A text's log probability is then a sum over the n-grams it shares with
the table, so shards can be queried independently and no join is needed to combine a token's n-gram orders.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.llm.batches import (
    Tokens,
    extend_hash,
    positions_within_groups,
    map_text_chunks,
)
from storemetrics.llm.count_join import sum_weights
from storemetrics.llm.joins import settle, join_totals
from storemetrics.llm.text import sanitize_text
from storemetrics.operators.skew import prepare_for_skew_join

# Discounts for n-grams with counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_BOUNDARY = 1


@dataclass(frozen=True)
class KneserNey:
    """`weights` is the n-gram table for `sum_weights`; `unseen` has each language's unseen-word log10 probability."""

    order: int
    weights: DataFrame
    unseen: DataFrame


def train_kneser_ney(texts: DataFrame, order: int = 3) -> KneserNey:
    """Train an unpruned model for each `lang` in `texts`, treating null as a separate language."""
    if order < 1:
        raise ValueError("order must be at least 1")
    discounted_probs = _shares(_count_ngrams(texts, order))
    # Unigrams back off to a uniform distribution over the language's vocabulary plus one entry for all unseen words.
    base_probs = discounted_probs.filter("n = 1").groupBy(F.col("context").alias("key"))
    base_probs = settle(
        base_probs.agg(
            (1 / (F.count("*") + 1)).alias("chance"), F.max("backoff").alias("backoff")
        )
    )
    order_probs, terms = base_probs, []
    for n in range(1, order + 1):
        lower_order_probs = prepare_for_skew_join(
            order_probs.selectExpr("key AS suffix", "chance AS shorter")
        )
        order_probs = discounted_probs.filter(F.col("n") == n).join(
            lower_order_probs, "suffix"
        )
        order_probs = order_probs.withColumn(
            "chance", F.expr("own + backoff * shorter")
        )
        # Break frequency ties in favor of shorter n-grams, which are more likely to occur in new text.
        demand_expr = f"frequency * {order} - n + 1 AS demand"
        terms.append(
            order_probs.selectExpr(
                "key", demand_expr, "log10(chance / (backoff * shorter)) AS weight"
            )
        )
    backoff_terms = (
        discounted_probs.filter("n > 1")
        .groupBy("context")
        .agg(F.lit(0), F.log10(F.max("backoff")))
    )
    weights = reduce(DataFrame.union, [*terms, backoff_terms]).groupBy("key")
    return KneserNey(
        order,
        settle(
            weights.agg(
                F.sum("demand").alias("frequency"), F.sum("weight").alias("weight")
            )
        ),
        base_probs.selectExpr("key AS model", "log10(backoff * chance) AS unseen"),
    )


def compute_perplexities(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Return (doc_id, lang, n_tokens, log10_probability, perplexity) for each row, using the model for its `lang`.

    The end-of-text marker counts as a token, so an empty text has one. Both scores are null if `lang` has no model.
    """
    order = model.order

    def extract_ngram_keys(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Tokens.words(pc.utf8_lower(chunk["text"]))
        row_indices, keys = zip(
            *(ngrams[:2] for ngrams in _ngrams(words, chunk["model"].to_numpy(), order))
        )
        return words.sizes, np.concatenate(row_indices), np.concatenate(keys)

    texts = docs.select(
        "doc_id", "lang", F.xxhash64("lang").alias("model"), sanitize_text()
    )
    weight_sums = sum_weights(
        texts, model.weights, ["weight"], extract_ngram_keys, mostly_absent=True
    )
    return (
        join_totals(weight_sums, model.unseen, "model")
        .selectExpr(
            "doc_id",
            "lang",
            "n_words + 1 AS n_tokens",
            "weight + (n_words + 1) * unseen AS log10_probability",
        )
        .withColumn("perplexity", F.expr("pow(10, -log10_probability / n_tokens)"))
    )


def _ngrams(
    words: Tokens, model_hashes: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For n from 1 to `order`, yield each n-gram's row index, key, and the keys of its first and last n - 1 tokens."""
    lengths = words.sizes + 2
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    positions = positions_within_groups(lengths)
    tokens = np.full(len(row_indices), _BOUNDARY, np.uint64)
    tokens[(positions > 0) & (positions <= words.sizes[row_indices])] = words.hashes()
    suffixes = contexts = model_hashes.view(np.uint64)[row_indices]
    for n in range(1, order + 1):
        keys, is_complete = extend_hash(contexts, tokens), positions >= max(n - 1, 1)
        yield row_indices[is_complete], *(
            hashes[is_complete].view(np.int64) for hashes in (keys, contexts, suffixes)
        )
        suffixes, contexts = keys, np.roll(keys, 1)


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's raw `frequency` and continuation `count`, the number of distinct preceding tokens.

    Highest-order n-grams and those that start a text have no continuation count, so they use their frequency.
    """

    def extract_ngrams(chunk: pa.RecordBatch) -> list[np.ndarray]:
        model_hashes = chunk["model"].to_numpy()
        by_order = enumerate(
            _ngrams(Tokens.words(pc.utf8_lower(chunk["text"])), model_hashes, order), 1
        )
        columns = [
            (model_hashes[indices], np.full(len(indices), n), *keys)
            for n, (indices, *keys) in by_order
        ]
        return [np.concatenate(column) for column in zip(*columns)]

    schema = "model bigint, n int, key bigint, context bigint, suffix bigint"
    ngrams = map_text_chunks(
        texts.select(F.xxhash64("lang").alias("model"), sanitize_text()),
        extract_ngrams,
        schema,
    )
    freq = F.count("*").alias("frequency")
    counts = ngrams.groupBy("key").agg(
        *(F.max(name).alias(name) for name in ("model", "n", "context", "suffix")), freq
    )
    continuations = (
        ngrams.filter("n > 1")
        .groupBy("suffix")
        .agg(F.count_distinct("key"))
        .toDF("key", "count")
    )
    return settle(
        counts.join(continuations, "key", "left").withColumn(
            "count", F.coalesce("count", "frequency")
        )
    )


def _shares(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted conditional probability, `own`, and its context's `backoff` weight."""
    counts = counts.withColumn("level", F.xxhash64("model", "n"))
    discounted = join_totals(counts, _discounts(counts), "level")
    discounted = discounted.withColumn(
        "discount", F.expr("discounts[least(count, 3) - 1]")
    )
    context_totals = discounted.groupBy("context").agg(
        F.sum("count").alias("total"),
        (F.sum("discount") / F.sum("count")).alias("backoff"),
    )
    return settle(
        discounted.join(prepare_for_skew_join(context_totals), "context").selectExpr(
            "n",
            "key",
            "context",
            "suffix",
            "frequency",
            "(count - discount) / total AS own",
            "backoff",
        )
    )


def _discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three discounts per language and order from the number of n-grams with counts 1 to 4."""
    n_with_count = {
        count: F.count_if(F.col("count") == count) for count in (1, 2, 3, 4)
    }
    scale = F.try_divide(n_with_count[1], n_with_count[1] + 2 * n_with_count[2])
    estimates = F.array(
        *(
            k - (k + 1) * scale * F.try_divide(n_with_count[k + 1], n_with_count[k])
            for k in (1, 2, 3)
        )
    )
    is_valid = F.forall(
        "estimates", lambda discount: F.coalesce(discount > 0, F.lit(False))
    )
    discounts = F.when(is_valid, F.col("estimates")).otherwise(
        F.lit(list(FALLBACK_DISCOUNTS))
    )
    return (
        counts.groupBy("level")
        .agg(estimates.alias("estimates"))
        .select("level", discounts.alias("discounts"))
    )
