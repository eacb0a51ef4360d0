"""Score documents by their probability under a unigram subword model, summed over all segmentations.

Every word starts a new piece, so all paths through a document's lattice converge at word boundaries, and the
document's marginal is the product of its word marginals. The forward algorithm therefore runs once per distinct
word in the corpus, and a count join aggregates the results per document.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemetrics.llm.batches import Tokens, map_text_chunks
from storemetrics.llm.count_join import sum_weights
from storemetrics.llm.joins import settle
from storemetrics.llm.text import sanitize_text
from storemetrics.llm.vocabulary import SPACE, Lattice, Vocabulary

_PSEUDOCOUNT = 0.5


def score_documents(
    docs: DataFrame, vocabulary: Vocabulary, held_out: Column, adaptation: float = 0.5
) -> DataFrame:
    """Return (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, vocabulary_score) for each row.

    Tokens are the ASCII-lowercased words plus an end-of-text token; a null or empty text has only that token.
    The training set is every row where `held_out` is false or null, including duplicates. It contains
    `train_tokens` tokens, and `n_known` counts the row's tokens that occur in it. Scores are log10 probabilities:

    - `vocabulary_score` is the lattice marginal under the vocabulary's original scores. The training set is used
      only to estimate the end-of-text probability.
    - `score` is the same marginal after interpolating the piece probabilities with their training distribution,
      which gets weight `adaptation`. The set of pieces is unchanged, and a weight of 0 also keeps their scores.
    - `base_score` is the baseline: a whole-token unigram model with add-0.5 smoothing.
    """
    if not 0 <= adaptation < 1:
        raise ValueError("adaptation must be at least 0 and below 1")
    if vocabulary.crosses_words():
        raise ValueError("the vocabulary's pieces must stay within words")
    texts = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), sanitize_text()
    )
    word_counts = _word_counts(texts)
    train_docs = texts.filter("NOT held_out").count()
    train_words, n_distinct = word_counts.agg(
        F.expr("coalesce(sum(trained), 0)"), F.expr("count_if(trained > 0)")
    ).first()
    train_tokens = train_words + train_docs
    base_total = train_tokens + _PSEUDOCOUNT * (n_distinct + bool(train_docs) + 1)
    end_prob = (train_docs + _PSEUDOCOUNT) / (train_tokens + 2 * _PSEUDOCOUNT)

    marginals = _log_marginals(
        "word",
        _adapt_scores(vocabulary.scores, word_counts, adaptation),
        vocabulary.scores,
    )
    weights = {
        "known": (F.col("trained") > 0).cast("double"),
        "base": F.log10((F.col("trained") + _PSEUDOCOUNT) / base_total),
        "adapted": marginals[0] / math.log(10),
        "plain": marginals[1] / math.log(10),
    }
    weights_df = settle(
        word_counts.withColumns(weights).select(
            F.xxhash64("word").alias("key"), "frequency", *weights
        )
    )
    length_score = F.col("n_words") * math.log10(1 - end_prob) + math.log10(end_prob)
    return sum_weights(texts, weights_df, list(weights), _word_keys).select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known").cast("bigint") + int(train_docs > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + math.log10((train_docs + _PSEUDOCOUNT) / base_total)).alias(
            "base_score"
        ),
        (F.col("adapted") + length_score).alias("score"),
        (F.col("plain") + length_score).alias("vocabulary_score"),
    )


def forward(lattice: Lattice, text: str) -> list[float]:
    """Return the log probability of each prefix of `text`, summed over segmentations, starting with the empty one."""
    log_probs = [0.0] + [-math.inf] * len(text)
    for last, (length, score, _) in lattice.edges(text):
        high = log_probs[last + 1]
        low = log_probs[last + 1 - length] + score
        if low > high:
            high, low = low, high
        log_probs[last + 1] = high + math.log1p(math.exp(low - high))
    return log_probs


def _word_keys(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Tokens.words(pc.ascii_lower(chunk["text"]))
    return words.sizes, words.owners, words.hashes().view(np.int64)


def _word_counts(texts: DataFrame) -> DataFrame:
    """Return (word, frequency, trained): each word's count across all texts and within the training set."""

    def count_words(chunk: pa.RecordBatch) -> list:
        words = Tokens.words(pc.ascii_lower(chunk["text"]))
        is_training = ~chunk["held_out"].to_numpy(zero_copy_only=False)[words.owners]
        train_counts = np.bincount(
            words.codes[is_training], minlength=len(words.distinct)
        )
        return [words.distinct, np.bincount(words.codes), train_counts]

    partial_counts = map_text_chunks(
        texts, count_words, "word string, frequency bigint, trained bigint"
    )
    return settle(
        partial_counts.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("frequency", "trained"))
        )
    )


def _log_marginals(word_col: str, *score_sets: Mapping[str, float]) -> Column:
    """Compute each word's log marginal under every set of scores in a single Python worker."""

    @F.arrow_udf("array<double>")
    def compute_marginals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattices = [Lattice(scores) for scores in score_sets]
        for words in batches:
            log_probs = [
                [forward(lattice, SPACE + text)[-1] for lattice in lattices]
                for text in words.to_pylist()
            ]
            yield pa.array(log_probs, pa.list_(pa.float64()))

    return compute_marginals(word_col)


def _adapt_scores(
    scores: Mapping[str, float], word_counts: DataFrame, adaptation: float
) -> Mapping[str, float]:
    """Interpolate piece probabilities with their expected training frequencies, computed by forward-backward."""
    if not adaptation:
        return scores

    def compute_expected_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(scores)
        reversed_lattice = Lattice(
            {piece[::-1]: score for piece, score in scores.items()}
        )
        counts = defaultdict(float)
        for batch in batches:
            for word, count in zip(
                batch["word"].to_pylist(), batch["trained"].to_pylist(), strict=True
            ):
                # Propagate the word's count backward, splitting it among the pieces that end at each position.
                text = SPACE + word
                log_probs = forward(lattice, text)[::-1]
                node_counts = [count] + [0.0] * len(text)
                for last, (length, score, reversed_piece) in reversed_lattice.edges(
                    text[::-1]
                ):
                    start, end = last + 1, last + 1 - length
                    edge_count = node_counts[end] * math.exp(
                        log_probs[start] + score - log_probs[end]
                    )
                    node_counts[start] += edge_count
                    counts[reversed_piece] += edge_count
        yield pa.record_batch(
            [pa.array(list(counts), "string"), pa.array(counts.values(), "double")],
            ["mirrored", "uses"],
        )

    partial_counts = (
        word_counts.filter("trained > 0")
        .mapInArrow(compute_expected_counts, "mirrored string, uses double")
        .dropna()
    )
    # Safe to collect: there is at most one row per vocabulary piece.
    expected_counts = {
        reversed_piece[::-1]: count
        for reversed_piece, count in partial_counts.groupBy("mirrored")
        .sum("uses")
        .collect()
    }
    total = math.fsum(expected_counts.values())
    if not total:
        return scores
    return {
        piece: float(
            np.logaddexp(
                math.log1p(-adaptation) + score,
                _log(adaptation * expected_counts.get(piece, 0) / total),
            )
        )
        for piece, score in scores.items()
    }


def _log(probability: float) -> float:
    return math.log(probability) if probability else -math.inf
