"""Detect benchmark contamination in training documents by winnowing, using only DataFrame operations.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every k-gram and selects the minimum hash in each sliding
window. The selection depends only on the window's words, so two texts that share a window select the same k-gram
from it. Joining on the selected fingerprints therefore finds every shared window.

Each candidate match is then extended in both directions to the bounds of the benchmark passages with that fingerprint
and verified by an exact text lookup. Hash collisions therefore cannot affect results, and boilerplate shared by many
items and documents costs a few lookups per occurrence instead of one comparison per pair.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemetrics.llm.joins import (
    filter_by_row_keys,
    fits_broadcast,
    settle,
    join_totals,
)
from storemetrics.llm.text import ascii_lower, row_key, sanitize_text

# Runs of digits, lowercase letters and non-ASCII characters, so matching ignores ASCII punctuation and whitespace.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find benchmark passages in each document and return (doc_id, n_words, n_hit, item_ids, spans).

    A passage is `window` consecutive words of a `benchmark` item (item_id, text), or the entire item if it is
    shorter. Matching ignores ASCII case and punctuation. `n_hit` counts the document's words covered by a match,
    `spans` lists them as zero-based [start, stop) word ranges, and `item_ids` lists the matched items in ascending
    order. `gram`, the number of words per fingerprint, affects only performance.

    Rows are deduplicated by ID and text. Null and empty texts have no words and never match, in either input.
    Items with a null ID still match but are omitted from `item_ids`, and duplicate items are listed once.
    """
    matches = (
        _find_passage_matches(docs, benchmark, window, gram)
        .groupBy("row")
        .agg(
            F.max("n_words").alias("n_words"),
            _union_arrays("places").alias("hit"),
            _union_arrays("item_ids").alias("item_ids"),
        )
    )
    starts = "filter(hit, (place, i) -> NOT get(hit, i - 1) <=> place - 1)"
    ends = "filter(hit, (place, i) -> NOT get(hit, i + 1) <=> place + 1)"
    spans = f"zip_with({starts}, {ends}, (start, last) -> named_struct('start', start, 'stop', last + 1))"
    return matches.selectExpr(
        "row.doc_id",
        "n_words",
        "bigint(size(hit)) AS n_hit",
        "item_ids",
        f"{spans} AS spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match. All other rows, including duplicates, are unchanged."""
    contaminated = (
        _find_passage_matches(docs, benchmark, window, gram)
        .groupBy("row")
        .agg(F.count("places").alias("hits"))
        .filter("hits > 0")
    )
    return filter_by_row_keys(docs, contaminated.select("row"), keep=False)


@dataclass(frozen=True)
class _Winnowing:
    """Selects one k-gram (k = `gram`) per window of `guarantee` words, plus every n-gram whose length is in `tiny`."""

    gram: int
    guarantee: int
    tiny: Sequence[int]

    def fingerprints(self, df: DataFrame) -> DataFrame:
        """Explode `words` into selected n-grams with `number`, `place`, `length` and `fingerprint` (null if none)."""
        k = self.gram
        grams_per_window = self.guarantee - self.gram + 1
        # Pack each k-gram's position below its hash, so the minimum gives the position and ties go to the leftmost.
        gram_hash = f"hash({', '.join(f'words[i + {offset}]' for offset in range(k))})"
        ranks = f"transform({_window_starts_sql('words', k)}, i -> shiftleft(bigint({gram_hash}), 32) + i)"
        min_rank = f"array_min(array({', '.join(f'ranks[i + {offset}]' for offset in range(grams_per_window))}))"
        selected = f"array_distinct(transform({_window_starts_sql('ranks', grams_per_window)}, i -> {min_rank} & 4294967295))"
        # Each `pick` packs the n-gram's position in the low 32 bits and (k - length) in the high bits.
        short_grams = [
            f"transform({_window_starts_sql('words', n)}, i -> {(k - n) << 32} + i)"
            for n in self.tiny
        ]
        return (
            df.withColumn("ranks", F.expr(ranks))
            .select(
                *df.columns,
                F.expr(f"concat({', '.join([selected, *short_grams])}) AS picks"),
            )
            .select(*df.columns, F.posexplode_outer("picks").alias("number", "pick"))
            .withColumns(
                {
                    "place": F.expr("int(pick & 4294967295)"),
                    "length": F.expr(f"int({k} - (pick >> 32))"),
                }
            )
            .withColumn(
                "fingerprint",
                F.expr(
                    "if(pick IS NULL, NULL, xxhash64(slice(words, place + 1, length)))"
                ),
            )
        )


def _window_starts_sql(array_col: str, length: int) -> str:
    """Build a SQL expression for the start indices of all sliding windows of `length` over `array_col`."""
    return f"if(size({array_col}) < {length}, array(), sequence(0, size({array_col}) - {length}))"


def _union_arrays(array_col: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_col))))


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(WORD), 0).alias(
        "words"
    )


def _find_passage_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return (row, n_words, item_ids, places) with each match's word positions, at least one row per document."""
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be positive")
    gram = min(gram, window)
    passages = _extract_passages(benchmark, window)
    lengths = sorted(
        length for (length,) in passages.select("needed").distinct().collect()
    )
    # Short items shrink the sliding window. Items shorter than a k-gram are fingerprinted whole.
    guarantee = min((length for length in lengths if length >= gram), default=window)
    winnowing = _Winnowing(
        gram, guarantee, [length for length in lengths if length < gram]
    )

    in_bounds = "start >= 0 AND start + needed <= size(words)"
    candidates = (
        _probe_index(docs, _build_fingerprint_index(passages, winnowing), winnowing)
        .select("row", "words", "place", F.inline_outer("reaches"))
        .withColumn("start", F.col("place") - F.col("lead"))
        .withColumn(
            "passage",
            F.expr(
                f"if({in_bounds}, array_join(slice(words, start + 1, needed), ' '), NULL)"
            ),
        )
        .selectExpr(
            "row", "bigint(size(words)) AS n_words", "start", "needed", "passage"
        )
    )
    items_by_passage = passages.groupBy(
        F.array_join("words", " ").alias("passage")
    ).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    positions = (
        "if(item_ids IS NULL, NULL, sequence(start, start + needed - 1)) AS places"
    )
    return join_totals(candidates, items_by_passage, "passage").selectExpr(
        "row", "n_words", "item_ids", positions
    )


def _extract_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Return (item_id, needed, words) for each benchmark passage, where `needed` is its length in words."""
    return (
        benchmark.select("item_id", _words())
        .filter("size(words) > 0")
        .withColumn("needed", F.least(F.size("words"), F.lit(window)))
        .withColumn("start", F.expr("explode(sequence(0, size(words) - needed))"))
        .selectExpr("item_id", "needed", "slice(words, start + 1, needed) AS words")
    )


def _build_fingerprint_index(passages: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Index passages by their first fingerprint, returning one (fingerprint, reaches) row per distinct fingerprint.

    Each `reaches` entry holds the fingerprint's offset in a passage (`lead`) and the passage length (`needed`). Both
    are bounded by the window size, so the array stays small no matter how many items share the fingerprint.
    """
    return settle(
        winnowing.fingerprints(passages)
        .filter(f"if(needed < {winnowing.gram}, length = needed, number = 0)")
        .groupBy("fingerprint")
        .agg(
            F.collect_set(F.struct(F.col("place").alias("lead"), "needed")).alias(
                "reaches"
            )
        )
    )


def _probe_index(docs: DataFrame, index: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return `row`, `words`, `place` and `reaches` for each index match, with at least one row per document."""
    keyed_docs = docs.select(row_key(docs).alias("row"), "text")
    fingerprints = winnowing.fingerprints(keyed_docs.select("row", _words()))
    if fits_broadcast(index):
        # Broadcast the index to avoid a shuffle. Always keep each document's first row to report its word count.
        return fingerprints.join(F.broadcast(index), "fingerprint", "left").filter(
            "reaches IS NOT NULL OR nvl(number, 0) = 0"
        )
    joined = join_totals(
        settle(fingerprints.select("row", "place", "fingerprint")), index, "fingerprint"
    )
    hits = (
        joined.dropna(subset="reaches")
        .groupBy("row")
        .agg(F.collect_set(F.struct("place", "reaches")).alias("hits"))
    )
    docs_with_hits = (
        keyed_docs.dropDuplicates(["row"])
        .join(hits, "row", "left")
        .select("row", _words(), "hits")
    )
    return docs_with_hits.select("row", "words", F.inline_outer("hits"))
