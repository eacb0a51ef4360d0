"""A fixed vocabulary of scored subword pieces, and the lattice of all segmentations of a text."""

import heapq
import os
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest score for unknown characters.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

# (index of the last character, (length, score, piece)). The piece is None for an unknown character.
Edge = tuple[int, tuple[int, float, str | None]]


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces with natural log probabilities, and an optional SentencePiece model for text normalization."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    def __post_init__(self) -> None:
        if not self.scores:
            raise ValueError("a vocabulary needs at least one piece")

    def crosses_words(self) -> bool:
        """Return whether any piece spans the end of a word and the following space."""
        return any(map(re.compile(f"[^{SPACE}]{SPACE}").search, self.scores))


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model file, defaulting to `DEFAULT_MODEL` in $TOKENIZER_DIR.

    Unigram scores are used unchanged. BPE scores are only ranks, so they are converted to probabilities using
    Zipf's law, which gives a unigram vocabulary with the same pieces in the same order.
    """
    serialized = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = SentencePieceProcessor(model_proto=serialized)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_token_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if (scores == scores.round()).all():
        zipf_weights = 1 / (1 + np.searchsorted(np.sort(-scores), -scores))
        scores = np.log(zipf_weights / zipf_weights.sum())
    # Single-precision scores sum exactly in double precision, so ties don't depend on position in the text.
    piece_scores = dict(
        zip(
            map(model.id_to_piece, ids), scores.astype(np.float32).tolist(), strict=True
        )
    )
    return Vocabulary(
        piece_scores, any(map(model.is_byte, range(len(model)))), serialized
    )


class Lattice:
    """Finds all occurrences of all pieces in a single pass over a text, using an Aho-Corasick automaton."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, piece))
        self._automaton.make_automaton()
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = (1, min(scores.values()) - UNKNOWN_PENALTY, None)

    def edges(self, text: str) -> Iterator[Edge]:
        """Return the lattice edges of `text`, ordered by end position and then by descending length."""
        matches = self._automaton.iter(text)
        if self._alphabet.issuperset(text):
            return matches
        unknown_edges = (
            (index, self._unknown)
            for index, char in enumerate(text)
            if char not in self._alphabet
        )
        return heapq.merge(matches, unknown_edges, key=itemgetter(0))
