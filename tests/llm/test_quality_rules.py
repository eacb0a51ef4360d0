import math

import pytest
from pyspark.sql import functions as F

from storemetrics.llm.quality_rules import apply_quality_rules, jensen_shannon
from tests.llm.corpora import create_docs_df, generate_text, with_conflicting_columns
from tests.support import rows

# Synthetic low-quality texts that all pass the base rules.
LOW_QUALITY_TEXTS = {
    100: generate_text(100, 300).upper(),
    101: generate_text(101, 300).replace(" ", "### "),
    102: " ".join(str(n * 7919) for n in range(300)),
    103: " ".join(word for word in generate_text(103, 900).split() if len(word) > 5),
    104: generate_text(104, 300, "bb"),
}
EDGE_CASE_DOCS = [
    (200, None),
    (201, "A B C D E F G H I J"),
    (202, "a b c d e\n \n \na b c d e\né<> a b c d"),
    (203, generate_text(203, 200).upper(), "rare"),
    (204, generate_text(204, 200), None),
    (None, generate_text(0, 40)),
    (0, generate_text(0, 40)),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    clean_docs = [
        (n, generate_text(n, 40 + 10 * n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 25)
    ]
    return (
        apply_quality_rules(
            with_conflicting_columns(
                create_docs_df(
                    spark, [*clean_docs, *LOW_QUALITY_TEXTS.items(), *EDGE_CASE_DOCS]
                )
            )
        )
        .toArrow()
        .to_pylist()
    )


def test_distance_rules_reject_only_low_quality_texts(verdicts):
    rejected_ids = {
        row["doc_id"] for row in verdicts if not row["kept"] and not row["base_failed"]
    }
    assert rejected_ids == set(LOW_QUALITY_TEXTS)


def test_counts_match_hand_computed_values(verdicts):
    actual = {row["doc_id"]: tuple(row.values())[1:8] for row in verdicts}
    assert actual[200] == (0, 0, 0, 0, 0, True, False)
    assert actual[201] == (10, 10, 0, 0, 0, False, True)
    assert actual[202] == (15, 17, 2, 1, 10, True, False)


def test_short_texts_and_rare_languages_are_not_scored(verdicts):
    unscored = [row for row in verdicts if row["doc_id"] in (201, 203, 204)]
    assert [tuple(row.values())[-3:] for row in unscored] == [(True, None, None)] * 3


def test_duplicate_rows_and_null_ids_get_the_same_result(verdicts):
    results = [
        tuple(row.values())[1:] for row in verdicts if row["doc_id"] in (None, 0)
    ]
    assert results == results[:1] * 3


def test_jensen_shannon_distance(spark):
    distributions = [[0.5, 0.5, 0.0], [0.0, 0.0, 1.0], [0.0, 0.5, 0.5]]
    distances = (
        jensen_shannon(F.lit(distributions[0]), F.lit(other)).alias(f"d{n}")
        for n, other in enumerate(distributions)
    )
    assert rows(spark.range(1).select(*distances)) == [
        pytest.approx((0, 1, math.sqrt(0.5)))
    ]
