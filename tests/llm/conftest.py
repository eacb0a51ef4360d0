import os
from pathlib import Path

import pytest

from storemetrics.llm import count_join, joins
from storemetrics.llm.vocabulary import load_vocabulary
from storemetrics.operators import skew
from tests.llm.corpora import edge_case_corpus_tables, write_corpus


@pytest.fixture(scope="session")
def sample_corpus():
    """Return the path to 1,000 documents in four synthetic languages, with duplicates, junk and benchmark passages."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), **edge_case_corpus_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture
def as_if_large(monkeypatch, many_tasks):
    """Force the large-corpus code paths: no broadcast joins, skew handling for common keys, few keys in task memory."""
    monkeypatch.setattr(skew, "_HARMLESS_ROWS", 0)
    monkeypatch.setattr(skew, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(count_join, "RESIDENT_KEYS", 20)
