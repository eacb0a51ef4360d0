"""Test token counts against a reference unigram tokenizer and lattice scores against brute-force segmentation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from storemetrics.llm.lattice_scoring import score_documents
from storemetrics.llm.token_counts import count_tokens
from storemetrics.llm.vocabulary import Vocabulary
from tests.llm.brute_force import segmentations
from tests.llm.corpora import (
    create_docs_df,
    edge_case_texts,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import rows

# "aa" ties with "a" + "a", and "ab" + "c" with "a" + "b" + "c" and with "abc", so counts depend on tie-breaking.
TIED_SCORE_VOCABULARY = {
    "▁": -2.0,
    "▁▁": -3.0,
    "a": -1.0,
    "b": -1.0,
    "c": -2.0,
    "aa": -2.0,
    "ab": -2.0,
    "abc": -4.0,
    "▁b": -3.0,
}
TIED_SCORE_VOCABULARY |= {"bca": -4.0, "ca": -3.0, "éa": -5.0}


def reference_token_counts(vocabulary: Vocabulary, texts) -> list[int]:
    # Give <unk> and the byte tokens the minimum score so they don't affect the score of unknown characters.
    min_score = min(vocabulary.scores.values())
    special_tokens = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256) if vocabulary.byte_fallback),
    ]
    entries = [
        *((token, min_score) for token in special_tokens),
        *vocabulary.scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(entries, 0, vocabulary.byte_fallback))
    return [
        len(tokenizer.encode("▁" + text.replace(" ", "▁"))) if text else 0
        for text in texts
    ]


def test_token_counts_match_reference_tokenizer_on_full_documents(
    spark, vocabulary, sample_corpus
):
    texts = edge_case_texts() + [
        doc["text"] for doc in read_rows(sample_corpus, "documents")
    ]
    counts_df = count_tokens(create_docs_df(spark, enumerate(texts)), vocabulary)
    assert rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(reference_token_counts(vocabulary, texts))
    )


@pytest.mark.parametrize(
    "pieces", [TIED_SCORE_VOCABULARY, TIED_SCORE_VOCABULARY | {"a▁b": -1.0}]
)
@pytest.mark.parametrize("byte_fallback", [False, True])
def test_ties_and_unknown_characters_match_reference_tokenizer(
    spark, pieces, byte_fallback
):
    rng = random.Random(0)
    vocabulary = Vocabulary(pieces, byte_fallback)
    texts = [
        "".join(rng.choices("aaabbc  é😀", k=rng.randrange(14))) for _ in range(3000)
    ]
    counts_df = count_tokens(create_docs_df(spark, enumerate(texts)), vocabulary)
    assert rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(reference_token_counts(vocabulary, texts))
    )


def test_counts_tokens_for_every_row_without_shuffle(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [(1, "ab"), (1, "ab"), (None, "é"), (2, None)])
    )
    # Synthetic text containing invalid UTF-8.
    invalid_utf8_df = docs_df.filter("doc_id = 2").withColumn(
        "text", F.expr("CAST(X'61FF' AS string)")
    )
    counts_df = count_tokens(
        docs_df.union(invalid_utf8_df),
        Vocabulary(TIED_SCORE_VOCABULARY, byte_fallback=True),
    )
    assert rows(counts_df) == [(None, 2, 3), (1, 2, 2), (1, 2, 2), (2, 0, 0), (2, 4, 5)]
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_vocabulary_probabilities_are_normalized_and_preserve_rank_order(vocabulary):
    assert sum(map(math.exp, vocabulary.scores.values())) == pytest.approx(1, rel=1e-5)
    assert (
        vocabulary.scores["in"] > vocabulary.scores["er"] > vocabulary.scores["isArray"]
    )
    assert vocabulary.byte_fallback and not vocabulary.crosses_words()


def test_scores_marginalize_over_all_segmentations_of_full_text(spark, as_if_large):
    base_probs = {
        piece: math.exp(score) / 2 for piece, score in TIED_SCORE_VOCABULARY.items()
    }
    docs = [
        (0, "abc aa"),
        (1, "B\n abca"),
        (1, "B\n abca"),
        (None, "aaab"),
        (2, None),
        (3, "cab abc b"),
    ]
    scored_df = score_documents(
        with_conflicting_columns(create_docs_df(spark, docs)),
        Vocabulary({piece: math.log(prob) for piece, prob in base_probs.items()}),
        held_out=F.col("doc_id") == 3,
    )

    def enumerate_paths(text, piece_probs):
        normalized_text = "".join(f"▁{word}" for word in (text or "").lower().split())
        return [
            (path, math.prod(map(piece_probs.get, path)))
            for path in segmentations(normalized_text, piece_probs)
        ]

    def compute_score(text, piece_probs):
        eos_prob = (5 + 0.5) / (12 + 1)
        marginal = sum(prob for _, prob in enumerate_paths(text, piece_probs))
        return pytest.approx(
            math.log10(
                marginal * (1 - eos_prob) ** len((text or "").split()) * eos_prob
            )
        )

    expected_counts = Counter()
    for _, text in docs[:-1]:
        for path, prob in enumerate_paths(text, base_probs):
            for piece in path:
                expected_counts[piece] += prob / sum(
                    path_prob for _, path_prob in enumerate_paths(text, base_probs)
                )
    adapted_probs = {
        piece: (prob + expected_counts[piece] / expected_counts.total()) / 2
        for piece, prob in base_probs.items()
    }
    sorted_docs = sorted(docs, key=lambda doc: (doc[0] is not None, doc[0]))
    expected = [
        (doc_id, compute_score(text, adapted_probs), compute_score(text, base_probs))
        for doc_id, text in sorted_docs
    ]
    assert rows(scored_df, "doc_id", "score", "vocabulary_score") == expected


def test_adaptation_improves_held_out_scores(spark, vocabulary):
    docs_df = create_docs_df(spark, [(n, generate_text(n, 200)) for n in range(20)])
    scored_df = score_documents(
        docs_df, vocabulary, held_out=F.col("doc_id") < 5
    ).filter("held_out")
    assert [
        adapted > baseline
        for adapted, baseline in rows(scored_df, "score", "vocabulary_score")
    ] == [True] * 5
