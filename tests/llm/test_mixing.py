from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storemetrics.llm import mixing
from storemetrics.llm.apportionment import capped_shares, sainte_lague
from storemetrics.llm.mixing import apply_mix, plan_mix
from tests.llm.corpora import create_docs_df, generate_text, with_conflicting_columns
from tests.support import rows

SOURCES = ["web"] * 6 + ["books", "books", None, "unweighted"]
DOCS = [(n, generate_text(n, 5 + n % 30), "aa", SOURCES[n % 10]) for n in range(300)]
WEIGHTS = {"web": 2, "books": 1, None: 4, "absent": 9}


def test_sainte_lague_matches_known_allocations():
    assert sainte_lague([53_000, 24_000, 23_000], 7, [7] * 3) == [3, 2, 2]
    assert sainte_lague([1, 1, 1], 10**15, [10**15] * 3) == [
        10**15 // 3 + 1,
        10**15 // 3,
        10**15 // 3,
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 30)), max_size=6),
    st.integers(0, 90),
)
def test_sainte_lague_allocates_seats_by_highest_quotient(parties, seats):
    quotients = sorted(
        (-Fraction(votes, 2 * seat + 1), party)
        for party, (votes, limit) in enumerate(parties)
        for seat in range(limit if votes else 0)
    )
    expected = Counter(party for _, party in quotients[:seats])
    actual = sainte_lague(
        [votes for votes, _ in parties], seats, [limit for _, limit in parties]
    )
    assert actual == [expected[party] for party in range(len(parties))]


def test_capped_shares_redistributes_excess_within_caps():
    weights = [Fraction(n) for n in (5, 2, 1, 0)]
    assert capped_shares(Fraction(160), weights, [10, 60, 1000, 1000]) == [
        10,
        60,
        90,
        0,
    ]
    assert capped_shares(Fraction(160), weights, [1, 2, 3, 1000]) == [1, 2, 3, 0]


def test_each_shard_gets_its_quota_of_full_blocks_per_source(spark, many_tasks):
    mix = plan_mix(
        create_docs_df(spark, DOCS),
        WEIGHTS,
        volume=0.8,
        max_epochs=2,
        shards=3,
        block_words=16,
    )
    word_counts = Counter()
    usage_counts = Counter()
    selection = mix.selection.toArrow().to_pylist()
    for doc in selection:
        assert doc["taken"] == sum(piece["words"] for piece in doc["pieces"])
        for piece in doc["pieces"]:
            assert piece["first_word"] + piece["words"] <= doc["size"]
            word_counts[doc["source"], piece["shard"]] += piece["words"]
            usage_counts.update(
                (doc["doc_id"], piece["epoch"], piece["first_word"] + n)
                for n in range(piece["words"])
            )

    assert set(usage_counts.values()) == {1} and {
        epoch for _, epoch, _ in usage_counts
    } == {0, 1}
    targets = {doc["source"]: doc["target"] for doc in selection}
    assert targets == pytest.approx(
        {None: 2 * 690, "web": 2200, "books": 1100, "unweighted": 0}
    )
    for source, quotas in mix.quotas.items():
        assert [word_counts[source, shard] for shard in range(3)] == [
            16 * blocks for blocks in quotas
        ]
        assert quotas == pytest.approx([targets[source] / 16 / 3] * 3, abs=1.5)
    assert {sum(shard) for shard in zip(*mix.quotas.values())} == {97, 98}


def test_selection_depends_on_seed_not_row_order_or_partitioning(spark):
    def get_selection(docs, num_partitions, seed):
        return rows(
            plan_mix(
                create_docs_df(spark, docs, num_partitions), WEIGHTS, 0.5, seed=seed
            ).selection,
            "doc_id",
            "taken",
        )

    assert (
        get_selection(DOCS, 1, 0)
        == get_selection(DOCS[::-1], 5, 0)
        != get_selection(DOCS, 1, 1)
    )


def test_apply_mix_samples_whole_docs_per_plan_and_preserves_columns(spark):
    edge_cases = [
        (None, "no id", None, None),
        (900, None, None, None),
        (901, " ", None, None),
        DOCS[8],
        DOCS[8],
    ]
    docs = with_conflicting_columns(create_docs_df(spark, DOCS + edge_cases))
    mix = plan_mix(docs, WEIGHTS, volume=0.8, max_epochs=2)
    mixed = apply_mix(docs, mix)
    assert mixed.columns == docs.columns

    sampled = rows(mixed, "doc_id", "source", "text")
    doc_counts = Counter(doc_id for doc_id, *_ in sampled)
    assert [doc_counts[doc_id] for doc_id in (None, 900, 901, 8, 9)] == [2, 0, 0, 6, 0]
    for source, target in set(rows(mix.selection, "source", "target")):
        assert sum(
            len(text.split()) for _, doc_source, text in sampled if doc_source == source
        ) == pytest.approx(target, abs=25)


def test_plan_mix_rejects_negative_weights_and_too_many_quotas(spark, monkeypatch):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(create_docs_df(spark, DOCS), {"web": -1})
    monkeypatch.setattr(mixing, "MOST_QUOTAS", 20)
    with pytest.raises(ValueError, match="group the sources"):
        plan_mix(create_docs_df(spark, DOCS), WEIGHTS)
