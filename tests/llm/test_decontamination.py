import random

import pytest

from storemetrics.llm import decontamination
from storemetrics.llm.decontamination import drop_contaminated, find_contamination
from storemetrics.llm.tables import BENCHMARK
from storemetrics.session import create_local_df
from tests.llm.brute_force import expand_spans, sliding_windows
from tests.llm.corpora import create_docs_df, with_conflicting_columns
from tests.support import rows


@pytest.mark.parametrize("item_lengths", [[10, 11, 25, 40], [0, 4, 7, 9, 12, 30]])
@pytest.mark.parametrize("large", [False, True])
def test_contamination_agrees_with_brute_force_on_near_matches(
    spark, request, item_lengths, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(len(item_lengths))
    items = [rng.choices("ab", k=length) for length in item_lengths] + [["a"] * 15]
    docs = [rng.choices("aaabbbc", k=rng.randrange(120)) for _ in range(150)] + [
        ["a"] * 40,
        *items,
    ]
    benchmark = create_local_df(spark, enumerate(map(" ".join, items)), BENCHMARK.ddl)
    actual = find_contamination(
        create_docs_df(spark, enumerate(map(" ".join, docs))), benchmark
    )

    expected = []
    for doc_id, words in enumerate(docs):
        hit_positions, item_ids = set(), set()
        for item_id, item in enumerate(items):
            length = min(len(item), 10)
            passages = {
                passage for _, passage in sliding_windows(item, length) if passage
            }
            for start in (
                start
                for start, passage in sliding_windows(words, length)
                if passage in passages
            ):
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(item_ids),
                sorted(hit_positions),
            )
        )
    assert [(*row[:4], expand_spans(row[4])) for row in rows(actual)] == expected
    assert 20 < sum(0 < n_hit < n_words for _, n_words, n_hit, *_ in expected)


def test_handles_nulls_duplicates_and_unicode_in_docs_and_benchmark(spark):
    benchmark = create_local_df(
        spark,
        [(1, "Été: 2+2?"), (1, "Été: 2+2?"), (None, "secret"), (3, None)],
        BENCHMARK.ddl,
    )
    docs = [
        (1, "so Été_2\n2"),
        (1, "so Été_2\n2"),
        (1, "été 2 2"),
        (None, "SECRET!"),
        (2, None),
        (2, None),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, docs))
    assert rows(
        find_contamination(docs, benchmark), "doc_id", "n_words", "n_hit", "item_ids"
    ) == [
        (None, 1, 1, []),
        (1, 3, 0, []),
        (1, 4, 3, [1]),
        (2, 0, 0, []),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert rows(clean_docs, "doc_id", "text") == [(1, "été 2 2"), (2, None), (2, None)]


@pytest.mark.parametrize("large", [False, True])
def test_common_phrase_and_duplicate_rows_do_not_cause_join_explosion(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    phrase = "which of the following statements is the most likely"
    items = [(n, f"{phrase} answer{n}") for n in range(300)]
    clean = [(n, f"{phrase} guess{n}") for n in range(200)]
    contaminated = [(900, f"so {items[7][1]}")] * 100
    docs = create_docs_df(spark, clean + contaminated)
    benchmark = create_local_df(spark, items, BENCHMARK.ddl)

    matches = decontamination._find_passage_matches(docs, benchmark, window=10, gram=5)
    actual = rows(matches, "row.doc_id", "item_ids", "places")
    assert len(actual) <= 10 * len(clean + contaminated)
    assert {
        (doc_id, *item_ids, positions[0], positions[-1])
        for doc_id, item_ids, positions in actual
        if positions
    } == {(900, 7, 1, 10)}


def test_plan_tokenizes_and_shuffles_once_without_python_udfs(spark, sample_corpus):
    docs, benchmark = (
        spark.read.parquet(f"{sample_corpus}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = (
        find_contamination(docs, benchmark)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("regexp_extract_all") == 1
        and plan.count("Exchange hashpartitioning") == 1
    )
    assert "Python" not in plan and "Arrow" not in plan
