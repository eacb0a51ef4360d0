"""Identify a document's language from its text, declared language and host using Bayes' rule.

    posterior  ∝  P(text | language) × P(declaration | language) × P(language | host)

The text likelihood comes from character trigrams. The other two factors are estimated from the input by summing the
text-only probabilities per declared language, domain suffix, domain and host. Priors are smoothed hierarchically
(host towards domain, domain towards suffix, suffix towards corpus), so small sites draw on data from related ones.
Group estimates are leave-one-out, so a row's own text counts only once. The text likelihood dominates for long
texts; the other evidence resolves short and ambiguous ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemetrics.llm.batches import (
    classify_code_points,
    code_points,
    compute_text_metrics,
    map_text_chunks,
)
from storemetrics.llm.joins import filter_by_row_keys, settle, join_totals
from storemetrics.llm.samples import sample_per_language
from storemetrics.llm.text import ascii_lower, row_key, sanitize_text
from storemetrics.llm.web_pages import (
    declared_language,
    extract_domain,
    extract_host,
    extract_suffix,
    visible_text,
)

# The language tag for a text that matches none of the model's languages.
UNDETERMINED = "und"
# The model takes 256 KB per language and is broadcast, so training on more languages than this raises an error.
MAX_LANGUAGES = 512
_BUCKET_BITS = 16
# The fraction of each language's trigrams treated as uniform noise, such as names, code and typos.
_NOISE_FRACTION = 0.1
# Initial weight given to the declared language, before it is updated from the data.
_DECLARATION_TRUST = 0.9
# Likelihoods below this fraction of a text's maximum are zeroed, so the stored `vote` arrays are mostly zeros.
_MIN_PROBABILITY = 1e-12
_EVIDENCE_COLUMNS = ("text", "declared", "host")


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios for each language and hashed trigram, relative to random letters."""

    languages: Sequence[str]
    log_ratios: np.ndarray


def train_text_model(
    docs: DataFrame, documents_per_language: int = 1_000, seed: int = 0
) -> TextModel:
    """Train on up to `documents_per_language` texts per `lang`. `en-GB` counts as `en`; null labels are ignored."""
    labeled = docs.select("doc_id", _primary_tag("lang").alias("lang"), "text").filter(
        F.col("lang") != UNDETERMINED
    )
    sample = sample_per_language(labeled, documents_per_language, seed)
    languages = sorted(
        lang for (lang,) in sample.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model can have {MAX_LANGUAGES} languages")

    def count_trigrams(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        row_indices, buckets = _trigrams(chunk["text"])
        lang_indices = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
        return np.unique(
            lang_indices[row_indices] << _BUCKET_BITS | buckets, return_counts=True
        )

    cells = (
        map_text_chunks(sample, count_trigrams, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
    counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    ratios = (
        counts * (1 << _BUCKET_BITS) / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )
    return TextModel(
        languages, np.log((1 - _NOISE_FRACTION) * ratios + _NOISE_FRACTION)
    )


def document_evidence(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select evidence columns from documents, using `lang` as the declared language and `source` as the host."""
    return docs.select(
        *extra_cols,
        "text",
        F.col("lang").alias("declared"),
        F.col("source").alias("host"),
    )


def page_evidence(pages: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Extract evidence columns from the `html` and `url` of raw web pages."""
    html = F.col("html")
    evidence = (visible_text(html), declared_language(html), extract_host(F.col("url")))
    return pages.select(
        *extra_cols,
        *(
            col.alias(name)
            for col, name in zip(evidence, _EVIDENCE_COLUMNS, strict=True)
        ),
    )


def identify_languages(
    evidence: DataFrame,
    model: TextModel,
    min_confidence: float = 0.65,
    smoothing: float = 10.0,
) -> DataFrame:
    """Replace each row's `text`, `declared` and `host` with `language`, `confidence`, `text_language` and `kept`.

    `language` has the highest posterior, which is reported as `confidence`; ties are broken alphabetically.
    `text_language` is the text-only prediction. Either is `UNDETERMINED` if the text resembles random letters
    more than any of the model's languages, or has no letters, in which case the confidence is null. A row is
    `kept` if its language is identified with at least `min_confidence`. `smoothing` is a pseudocount: the number
    of rows a group needs to carry as much weight as its parent level.

    A null declared language or host contributes no evidence, and duplicate rows each count. Other columns are
    passed through unless their names collide with an output column.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    labels = [*model.languages, UNDETERMINED]
    likelihoods_df = _text_likelihoods(evidence, model)
    vote_sums = F.array(*(F.sum(F.col("vote")[index]) for index in range(len(labels))))
    totals = np.array(
        [total or 0.0 for total in likelihoods_df.agg(vote_sums).first()[0]]
    )
    corpus_prior = F.lit(((totals + 1) / (totals + 1).sum()).tolist())

    def update_prior(df: DataFrame, group_col: str, prior_col: str) -> DataFrame:
        """Update `prior_col` with the leave-one-out vote totals of the row's `group_col` group."""
        group_totals = (
            likelihoods_df.filter(F.isnotnull(group_col))
            .groupBy(group_col)
            .agg(vote_sums.alias("votes"))
        )
        other_votes = F.zip_with(
            "votes",
            "vote",
            lambda total, row_vote: F.greatest(total - row_vote, F.lit(0.0)),
        )
        smoothed = F.zip_with(
            other_votes, prior_col, lambda observed, prior: observed + smoothing * prior
        )
        return _normalize_weights(
            join_totals(df, group_totals, group_col),
            prior_col,
            F.coalesce(smoothed, prior_col),
        ).drop("votes")

    priors_df = likelihoods_df.withColumn("prior", corpus_prior)
    for group_col in ("suffix", "domain", "host"):
        priors_df = update_prior(priors_df, group_col, "prior")
    declared_mask = F.transform(
        F.lit(labels),
        lambda tag: F.xxhash64(tag).eqNullSafe(F.col("declared")).cast("double"),
    )
    declared_prior = F.zip_with(
        declared_mask, corpus_prior, lambda hit, p: p + _DECLARATION_TRUST * (hit - p)
    )
    priors_df = update_prior(
        _normalize_weights(priors_df, "claim", declared_prior), "declared", "claim"
    )
    # P(declaration | language) is proportional to P(language | declaration) / P(language).
    scores = F.transform(
        corpus_prior,
        lambda p, i: F.col("vote")[i] * F.col("claim")[i] / p * F.col("prior")[i],
    )

    def predict(probs_col: str) -> Column:
        position = F.array_position(probs_col, F.array_max(probs_col)).cast("int")
        return F.when(
            F.array_max("vote") > 0, F.element_at(F.lit(labels), position)
        ).otherwise(UNDETERMINED)

    outputs = {
        "language": predict("posterior"),
        "confidence": F.array_max("posterior"),
        "text_language": predict("vote"),
    }
    is_identified = (F.col("language") != UNDETERMINED) & (
        F.col("confidence") >= min_confidence
    )
    extra_cols = evidence.drop(*_EVIDENCE_COLUMNS, *outputs, "kept").columns
    predictions = (
        _normalize_weights(priors_df, "posterior", scores)
        .withColumns(outputs)
        .withColumn("kept", is_identified)
    )
    return predictions.select(
        *(F.col("carried")[name].alias(name) for name in extra_cols), *outputs, "kept"
    )


def drop_unidentified(
    docs: DataFrame, model: TextModel, min_confidence: float = 0.65
) -> DataFrame:
    """Drop documents that `identify_languages` rejects. Rows with the same ID and text are dropped if any one fails."""
    predictions = identify_languages(
        document_evidence(docs, row_key(docs).alias("row")), model, min_confidence
    )
    rejected = (
        predictions.groupBy("row").agg(F.every("kept").alias("kept")).filter("NOT kept")
    )
    return filter_by_row_keys(docs, rejected.select("row"), keep=False)


def _primary_tag(column: str) -> Column:
    return F.nullif(
        F.regexp_extract(ascii_lower(F.col(column).cast("string")), r"[^\s_-]+", 0),
        F.lit(""),
    )


def _normalize_weights(df: DataFrame, column: str, weights: Column) -> DataFrame:
    """Set `column` to `weights` normalized to sum to 1."""
    summed = df.withColumn(column, weights).withColumn(
        "total", F.aggregate(column, F.lit(0.0), lambda acc, x: acc + x)
    )
    normalized = F.when(
        F.col("total") > 0, F.transform(column, lambda weight: weight / F.col("total"))
    )
    return summed.withColumn(column, normalized).drop("total")


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of the trigram centered on each letter. All non-letters hash the same."""
    chars, row_indices = code_points(
        pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    letters = np.append(
        chars * classify_code_points(chars, lambda _, category: category[0] in "LM"),
        np.uint32(0),
    )
    hashes = np.zeros(len(letters) - 2, np.uint32)
    for shifted in (letters[:-2], letters[1:-1], letters[2:]):
        hashes = (hashes ^ hashes >> 15 ^ shifted) * np.uint32(0x9E3779B1)
    center_is_letter = letters[1:-1] > 0
    return (
        row_indices[1:][center_is_letter],
        hashes[center_is_letter] >> 32 - _BUCKET_BITS,
    )


def _text_likelihoods(evidence: DataFrame, model: TextModel) -> DataFrame:
    """Compute each row's hashed group keys and `vote`, its normalized text likelihoods (zeros if it has no letters)."""
    log_ratios = evidence.sparkSession.sparkContext.broadcast(model.log_ratios)

    def compute_likelihoods(chunk: pa.RecordBatch) -> list:
        row_indices, buckets = _trigrams(chunk["text"])
        sums = [
            np.bincount(row_indices, lang_ratios[buckets], len(chunk))
            for lang_ratios in log_ratios.value
        ]
        # Each letter appears in three trigrams, so divide by 3 to avoid triple-counting its evidence.
        scores = np.column_stack([*sums, np.zeros(len(chunk))]) / 3
        likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
        likelihoods[likelihoods < _MIN_PROBABILITY] = 0
        has_letters = np.bincount(row_indices, minlength=len(chunk))[:, None] > 0
        return [
            list(has_letters * likelihoods / likelihoods.sum(axis=1, keepdims=True))
        ]

    host = F.col("host").cast("string")
    group_keys = {
        "declared": _primary_tag("declared"),
        "suffix": extract_suffix(host),
        "domain": extract_domain(host),
        "host": host,
    }
    texts = evidence.select(
        # Pack passthrough columns in a struct to avoid name collisions. A placeholder `text` keeps it non-empty.
        F.struct("*")
        .withField("text", F.lit(True))
        .dropFields("declared", "host")
        .alias("carried"),
        *(
            F.when(key.isNotNull(), F.xxhash64(key)).alias(name)
            for name, key in group_keys.items()
        ),
        sanitize_text(),
    )
    return settle(
        compute_text_metrics(texts, compute_likelihoods, "vote array<double>")
    )
