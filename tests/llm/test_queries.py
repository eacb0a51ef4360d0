"""Tests for every corpus query against the sample, edge-case and empty corpora."""

import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

import corpus_pipeline
from storemetrics.llm import queries
from tests.llm.brute_force import components, simhash
from tests.llm.corpora import read_rows, run_corpus_sql
from tests.support import rows


@pytest.fixture(scope="module", params=["sample_corpus", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result(spark, corpus):
    """Return a result lookup by query. Queries run concurrently because a single one leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        all_queries = (corpus_pipeline.run, *queries.QUERIES)
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, corpus).toArrow(), query
            )
            for query in all_queries
        }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def docs(corpus):
    return {doc["doc_id"]: doc for doc in read_rows(corpus, "documents")}


def encode_utf8(doc: dict) -> bytes:
    return (doc["text"] or "").encode()


@pytest.mark.parametrize("query", queries.QUERIES)
def test_query_returns_one_row_per_document(result, docs, query):
    assert sorted(result(query)["doc_id"].drop_null().to_pylist()) == sorted(docs)


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(result, corpus, query):
    expected = run_corpus_sql(query.__name__, corpus)
    assert result(query).column_names == expected.column_names
    assert rows(result(query)) == rows(expected)


def test_repetition_counts_match_reference_sql(result, corpus):
    expected = run_corpus_sql("repetition_counts", corpus)
    actual = result(queries.divergence_rules)
    assert rows(actual.select(expected.column_names)) == rows(expected)
    assert not any(row["kept"] for row in actual.to_pylist() if row["base_failed"])
    assert actual["kept"].null_count == 0


def test_base_scores_match_reference_sql(result, corpus, docs):
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in docs]
    folds = pa.table(
        {
            "doc_id": pa.array(docs, pa.int64()),
            "held_out": pa.array(held_out, pa.bool_()),
        }
    )
    expected = run_corpus_sql("word_base_scores", corpus, folds=folds)
    actual = result(queries.lattice_scores)
    assert rows(actual.select(expected.column_names)) == [
        (*row[:-1], pytest.approx(row[-1])) for row in rows(expected)
    ]
    assert all(-1e9 < score < 0 for score in actual["score"].to_pylist())


def test_simhash_groups_match_brute_force(result, docs):
    fingerprints = {doc_id: simhash(doc["text"]) for doc_id, doc in docs.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min_id)
        for doc_id, min_id in sorted(components(fingerprints, 2).items())
    ]
    assert rows(result(queries.simhash_groups)) == expected


def test_shards_are_balanced_with_contiguous_slots(result, docs):
    slots_by_shard = {shard: [] for shard in range(8)}
    for row in result(queries.shard_assignment).to_pylist():
        text_bytes = encode_utf8(docs[row["doc_id"]])
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert (row["law"], row["grown_shard"]) == ("rows", None)
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        max(map(len, slots_by_shard.values())) - min(map(len, slots_by_shard.values()))
        <= 1
    )


def test_source_mix_meets_target_sizes(result, docs):
    source_sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for doc in docs.values():
        source_sizes[doc["source"]] += len(encode_utf8(doc).split())
    for row in result(queries.source_mix).to_pylist():
        assert (row["size"], row["source_size"]) == (
            len(encode_utf8(docs[row["doc_id"]]).split()),
            source_sizes[row["source"]],
        )
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.005, abs=1)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(source_sizes.values()))
    sorted_sources = sorted(targets, key=lambda source: (source is None, source))
    target_per_weight = {
        source: targets[source] / (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted_sources)
    }
    for source, ratio in target_per_weight.items():
        assert targets[source] == 2 * source_sizes[source] or ratio == pytest.approx(
            max(target_per_weight.values())
        )


def test_pipeline_outputs_clean_unmodified_documents_at_most_twice(result, docs):
    output = result(corpus_pipeline.run)
    assert output.column_names == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert all(
        row == docs[row["doc_id"]]
        for row in output.drop_columns(["shard", "slot"]).to_pylist()
    )
    assert len(set(rows(output.select(["shard", "slot"])))) == len(output)

    doc_counts = Counter(output["doc_id"].to_pylist())
    assert set(doc_counts.values()) <= {1, 2} and len(doc_counts) >= 0.4 * len(docs)
    contamination_rows = result(queries.benchmark_contamination).to_pylist()
    assert not any(
        row["contaminated"] for row in contamination_rows if row["doc_id"] in doc_counts
    )
    component_ids = [
        row["component_id"]
        for row in result(queries.simhash_groups).to_pylist()
        if row["doc_id"] in doc_counts
    ]
    assert len(component_ids) == len(set(component_ids))


@pytest.mark.parametrize("corpus", ["sample_corpus"], indirect=True)
def test_filters_agree_with_labels(result, corpus, docs):
    quality_by_doc = {
        label["doc_id"]: label["quality"] for label in read_rows(corpus, "labels")
    }

    def compute_pass_rates(query) -> dict:
        flags_by_label = defaultdict(list)
        for row in result(query).to_pylist():
            flags_by_label[quality_by_doc.get(row["doc_id"])].append(row["kept"])
        return {
            label: sum(flags) / len(flags) for label, flags in flags_by_label.items()
        }

    rule_pass_rates = compute_pass_rates(queries.divergence_rules)
    model_pass_rates = compute_pass_rates(queries.perplexity_quality)
    assert rule_pass_rates[1] > 0.95 and rule_pass_rates[0] < 0.1
    assert model_pass_rates[1] > 0.98 and model_pass_rates[0] < 0.4
    predictions = [
        row
        for row in result(queries.language_id).to_pylist()
        if row["doc_id"] is not None
    ]
    assert sum(
        row["kept"] and row["language"] == docs[row["doc_id"]]["lang"]
        for row in predictions
    ) > 0.99 * len(docs)
