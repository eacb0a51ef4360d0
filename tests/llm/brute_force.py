"""Brute-force reference implementations of the corpus operators."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import xxhash


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxhash.xxh64(b" ".join(words[n : n + shingle_words]), seed=42).intdigest()
        for n in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def components(fingerprints: Mapping[int, int], radius: int) -> dict[int, int]:
    """Map each id to the lowest id in its connected component, linking fingerprints within Hamming distance `radius`."""
    labels = {}
    for root in sorted(fingerprints):
        frontier = [] if root in labels else [root]
        labels.setdefault(root, root)
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbors = [
                n
                for n, other in fingerprints.items()
                if n not in labels and (current ^ other).bit_count() <= radius
            ]
            labels |= dict.fromkeys(neighbors, root)
            frontier += neighbors
    return labels


def sliding_windows(
    words: Sequence[str], length: int
) -> Iterator[tuple[int, tuple[str, ...]]]:
    return (
        (start, tuple(words[start : start + length]))
        for start in range(len(words) - length + 1)
    )


def expand_spans(spans: Sequence[Mapping[str, int]]) -> list[int]:
    return [
        position for span in spans for position in range(span["start"], span["stop"])
    ]


def segmentations(text: str, pieces: Mapping[str, float]) -> Iterator[list[str]]:
    if not text:
        yield []
    for piece in pieces:
        if text.startswith(piece):
            yield from (
                [piece, *rest] for rest in segmentations(text[len(piece) :], pieces)
            )


class ReferenceKneserNey:
    """Interpolated modified Kneser-Ney language model, implemented from its recursive definition."""

    def __init__(self, texts: Sequence[str], order: int):
        ngram_counts = Counter(
            ngram
            for text in texts
            for n in range(1, order + 1)
            for _, ngram in sliding_windows(self.tokens(text), n)
        )
        del ngram_counts[("<s>",)]
        continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.order = order
        self.following = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, frequency in ngram_counts.items():
            count = (
                frequency
                if len(ngram) == order or ngram[0] == "<s>"
                else continuation_counts[ngram]
            )
            self.following[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram)][count] += 1
        self.discounts = {
            n: self._discounts(histogram) for n, histogram in counts_of_counts.items()
        }

    @staticmethod
    def tokens(text: str | None) -> list[str]:
        return ["<s>", *(text or "").lower().split(), "</s>"]

    @staticmethod
    def _discounts(histogram: Counter) -> list[float]:
        if histogram[1] and histogram[2] and histogram[3]:
            y = histogram[1] / (histogram[1] + 2 * histogram[2])
            estimates = [
                k - (k + 1) * y * histogram[k + 1] / histogram[k] for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def chance(self, context: tuple[str, ...], word: str) -> float:
        lower_order_prob = (
            self.chance(context[1:], word)
            if context
            else 1 / (len(self.following[()]) + 1)
        )
        if context not in self.following:
            return lower_order_prob
        counts = self.following[context]
        discounts = self.discounts[len(context) + 1]
        word_count = counts.get(word, 0)
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            word_count
            - discounts[min(word_count, 3)]
            + discount_mass * lower_order_prob
        ) / sum(counts.values())

    def log10_probability(self, text: str | None) -> float:
        tokens = self.tokens(text)
        contexts = (
            tuple(tokens[max(n - self.order + 1, 0) : n]) for n in range(1, len(tokens))
        )
        return sum(
            math.log10(self.chance(context, word))
            for context, word in zip(contexts, tokens[1:])
        )
