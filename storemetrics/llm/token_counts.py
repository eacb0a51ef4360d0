"""Count each document's unigram tokens without materializing them."""

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from storemetrics.llm.text import sanitize_text
from storemetrics.llm.vocabulary import SPACE, Lattice, Vocabulary

# Limits for the per-task cache of token counts by word.
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) per row, using the best-scoring segmentation of the full text.

    Follows SentencePiece's unigram tokenizer. Ties at a position are broken in favour of the longest final piece.
    With byte fallback, an out-of-vocabulary character counts as one token per UTF-8 byte; otherwise a run of such
    characters is one token. BOS and EOS tokens are not counted, so a null or empty text has zero tokens.
    Requires no shuffle.
    """

    @F.arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(vocabulary)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return docs.select("doc_id", sanitize_text()).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        n_tokens("text").alias("n_tokens"),
    )


class _TokenCounter(dict):
    """Cache of token counts by text span. A span is usually a word, and no piece crosses its boundaries."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._lattice = Lattice(vocabulary.scores)
        self._byte_fallback = vocabulary.byte_fallback
        self._stretches = re.compile(
            "(?s).+"
            if vocabulary.crosses_words()
            else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"
        )
        model = vocabulary.normalizer
        self._normalize = (
            SentencePieceProcessor(model_proto=model).normalize
            if model
            else _mark_spaces
        )

    def count(self, text: str) -> int:
        return sum(
            map(self.__getitem__, self._stretches.findall(self._normalize(text)))
        )

    def __missing__(self, span: str) -> int:
        n_tokens = self._viterbi(span)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(span) <= _MAX_CACHED_WORD_LENGTH:
            self[span] = n_tokens
        return n_tokens

    def _viterbi(self, span: str) -> int:
        """Return the best path's token count using only the Viterbi forward pass, with no backtracking."""
        scores = [0.0] + [-math.inf] * len(span)
        token_counts = [0] * (len(span) + 1)
        unknown_end = -1
        for last_idx, (length, score, piece) in self._lattice.edges(span):
            end = last_idx + 1
            score += scores[end - length]
            if score > scores[end]:
                increment = 1
                if piece is None:
                    increment = (
                        len(span[last_idx].encode())
                        if self._byte_fallback
                        else int(unknown_end != last_idx)
                    )
                    unknown_end = end
                scores[end], token_counts[end] = (
                    score,
                    token_counts[end - length] + increment,
                )
        return token_counts[-1]


def _mark_spaces(text: str) -> str:
    return text and SPACE + text.replace(" ", SPACE)
