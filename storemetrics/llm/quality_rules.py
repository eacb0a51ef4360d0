"""Reject documents whose character or common-word distributions are outliers for their language.

Each document is reduced to two histograms, and each is compared with its language's reference distribution using
the base-2 Jensen-Shannon distance, which ranges from 0 for identical distributions to 1 for disjoint ones.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemetrics.llm.batches import (
    Tokens,
    classify_code_points,
    code_points,
    window_coverage_mask,
    histograms,
    map_text_chunks,
    window_hashes,
)
from storemetrics.llm.joins import settle, join_totals
from storemetrics.llm.text import sanitize_text

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "space",
    "symbol",
    "stop",
    "lower",
    "upper",
    "caseless",
    "digit",
    "punctuation",
    "other",
)
_LISTED_CLASSES = {"space": " \t\n\v\f\r", "symbol": SYMBOLS, "stop": ".,"}
# Other characters are classified by Unicode category, falling back to the category's first letter.
_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
}
_REPEAT_WINDOW = 5
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than `min_words` words or over `repeat_percent` are repeated.
    A histogram is checked only if its total reaches `judged_characters` or `judged_words` and its language has at
    least `judged_documents` such histograms. Distance thresholds are relaxed for sampling noise in short texts.
    """

    min_words: int = 10
    repeat_percent: int = 20
    character_distance: float = 0.15
    word_distance: float = 0.25
    judged_characters: int = 100
    judged_words: int = 30
    judged_documents: int = 5


def apply_quality_rules(
    docs: DataFrame, limits: QualityThresholds | None = None, n_common_words: int = 24
) -> DataFrame:
    """Return each row's doc_id, five counts, base_failed, kept, character_distance and word_distance.

    The counts are `n_words`; `word_chars`, the characters in those words; `n_symbols`, the characters in `SYMBOLS`;
    `n_dup_lines`, the non-blank lines that duplicate an earlier line; and `n_repeat_words`, the words in five-word
    windows that occur more than once in the text. A row is `kept` unless it fails the base rules or a distance check.

    The word histogram has a bin for each of the top `n_common_words` words in the `lang` by document frequency, and
    one for all others. A language's reference distribution is the mean over its documents that pass the base rules,
    recomputed over those within the average distance of that initial mean, so that outliers don't skew it.

    A distance is null and ignored if the minimum sample sizes in `limits` are not met. Rows with a null `lang` are
    compared with each other, by characters only. Null and empty texts fail the base rules.
    """
    limits = limits or QualityThresholds()
    texts = docs.select(
        "doc_id", "lang", F.xxhash64("lang").alias("language"), sanitize_text()
    )
    joined = join_totals(
        texts,
        _common_words(texts.filter("lang IS NOT NULL"), n_common_words),
        "language",
    )
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
            "characters array<bigint>, words array<bigint>",
        ]
    )
    metrics = map_text_chunks(
        joined,
        lambda chunk: _compute_chunk_metrics(chunk, n_common_words),
        schema,
        ["doc_id", "language"],
    )
    base_failed = F.expr(
        f"n_words < {limits.min_words} OR 100 * n_repeat_words > {limits.repeat_percent} * n_words"
    )
    profiles = scored = settle(metrics.withColumn("base_failed", base_failed))

    checks = {
        "character_distance": _HistogramCheck(
            "characters",
            len(CHARACTER_CLASSES),
            limits.judged_characters,
            limits.character_distance,
            noise=8,
        ),
        "word_distance": _HistogramCheck(
            "words",
            n_common_words + 1,
            limits.judged_words,
            limits.word_distance,
            noise=1.5,
        ),
    }
    for name, check in checks.items():
        reference = check.typical(
            profiles.filter("NOT base_failed"), limits.judged_documents
        )
        scored = (
            join_totals(scored, reference, "language")
            .withColumn(name, check.distance())
            .drop("typical")
        )
    failures = F.array(
        F.col("base_failed"),
        *(check.fails(F.col(name)) for name, check in checks.items()),
    )
    return scored.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        (~F.array_max(failures)).alias("kept"),
        *checks,
    )


def jensen_shannon(first: Column, second: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays, or null if either is null."""

    def compute_kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        first, second, lambda p, q: compute_kl_term(p, q) + compute_kl_term(q, p)
    )
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)) / 2)


@dataclass(frozen=True)
class _HistogramCheck:
    """A distance check on a histogram column, stored as an array of the total followed by `bins` counts."""

    column: str
    bins: int
    least_total: int
    limit: float
    # Noise allowance, as a multiple of the divergence expected from independent samples. Characters are correlated.
    noise: float

    def distance(self) -> Column:
        return F.when(
            self._long_enough(),
            jensen_shannon(F.array(*self._shares()), F.col("typical")),
        )

    def fails(self, distance: Column) -> Column:
        expected_divergence = F.try_divide(
            F.lit((self.bins - 1) / (8 * math.log(2))), F.col(self.column)[0]
        )
        return distance**2 > self.limit**2 + self.noise * expected_divergence

    def typical(self, profiles: DataFrame, min_documents: int) -> DataFrame:
        mean = F.array(*map(F.avg, self._shares())).alias("typical")
        df = profiles.filter(self._long_enough())
        df = join_totals(df, df.groupBy("language").agg(mean), "language").withColumn(
            "away", self.distance()
        )
        cutoff = F.when(
            F.count("*") >= min_documents, F.greatest(F.avg("away"), F.min("away"))
        ).alias("usual")
        df = join_totals(df, df.groupBy("language").agg(cutoff), "language")
        return df.filter("away <= usual").groupBy("language").agg(mean)

    def _long_enough(self) -> Column:
        return F.col(self.column)[0] >= max(self.least_total, 1)

    def _shares(self) -> list[Column]:
        return [
            F.expr(f"try_divide({self.column}[{index + 1}], {self.column}[0])")
            for index in range(self.bins)
        ]


def _common_words(texts: DataFrame, n_common_words: int) -> DataFrame:
    """Return (language, common): each language's top lowercased words, ranked by document frequency."""

    def count_doc_frequencies(chunk: pa.RecordBatch) -> list:
        words = Tokens.words(pc.utf8_lower(chunk["text"]))
        languages, lang_indices = np.unique(
            chunk["language"].to_numpy(), return_inverse=True
        )
        row_indices, codes = words.first_in_text()
        pairs, doc_counts = np.unique(
            lang_indices[row_indices] << 32 | codes, return_counts=True
        )
        return [
            languages[pairs >> 32],
            words.distinct.take(pairs & 0xFFFFFFFF),
            doc_counts,
        ]

    # Spark applies the rank limit within each task before the shuffle, so only each task's top words are shuffled.
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("documents"), "word")
    )
    return (
        map_text_chunks(
            texts,
            count_doc_frequencies,
            "language bigint, word string, documents bigint",
        )
        .groupBy("language", "word")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("place", rank)
        .filter(F.col("place") <= n_common_words)
        .groupBy("language")
        .agg(F.sort_array(F.collect_list("word")).alias("common"))
    )


def _compute_chunk_metrics(chunk: pa.RecordBatch, n_common_words: int) -> list:
    words = Tokens.words(chunk["text"])
    lines = Tokens.lines(chunk["text"])
    chars, row_indices = code_points(chunk["text"])
    char_counts = histograms(
        classify_code_points(chars, _character_class),
        row_indices,
        len(chunk),
        len(CHARACTER_CLASSES),
    )
    return [
        words.sizes,
        char_counts.sum(axis=1) - char_counts[:, CHARACTER_CLASSES.index("space")],
        char_counts[:, CHARACTER_CLASSES.index("symbol")],
        lines.sizes - np.bincount(lines.first_in_text()[0], minlength=len(chunk)),
        _count_repeated_words(words),
        _prepend_total(char_counts),
        pc.if_else(
            chunk["common"].is_valid(),
            _prepend_total(_word_histograms(chunk, words, n_common_words)),
            None,
        ),
    ]


def _character_class(character: str, category: str) -> int:
    category_class = _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
        category[0], "other"
    )
    explicit_classes = (
        name for name, members in _LISTED_CLASSES.items() if character in members
    )
    return CHARACTER_CLASSES.index(next(explicit_classes, category_class))


def _count_repeated_words(words: Tokens) -> np.ndarray:
    starts = np.flatnonzero(words.starts_window(_REPEAT_WINDOW))
    windows = window_hashes(
        words.hashes(), starts, _REPEAT_WINDOW, seed=words.owners[starts]
    )
    _, window_indices, counts = np.unique(
        windows, return_inverse=True, return_counts=True
    )
    return words.count(
        window_coverage_mask(
            starts[counts[window_indices] > 1], _REPEAT_WINDOW, len(words.codes)
        )
    )


def _word_histograms(
    chunk: pa.RecordBatch, words: Tokens, n_common_words: int
) -> np.ndarray:
    lowercased = pc.utf8_lower(words.distinct)
    bins = np.full(len(words.codes), n_common_words)
    _, first_rows, lang_indices = np.unique(
        chunk["language"].to_numpy(), return_index=True, return_inverse=True
    )
    for lang_index, common in enumerate(chunk["common"].take(first_rows)):
        if common.is_valid:
            mask = (lang_indices == lang_index)[words.owners]
            bins[mask] = (
                pc.index_in(lowercased, common.values)
                .fill_null(n_common_words)
                .to_numpy()[words.codes[mask]]
            )
    return histograms(bins, words.owners, len(chunk), n_common_words + 1)


def _prepend_total(counts: np.ndarray) -> pa.Array:
    rows = np.column_stack([counts.sum(axis=1), counts])
    return pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(
        pa.list_(pa.int64())
    )
