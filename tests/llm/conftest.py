"""Shared fixtures for corpus directories and Spark settings."""

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus
from wattloom.llm import corpus
from wattloom.session import settings


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    sources = ("web", None, "", "Web", "é")
    rows = [
        {"doc_id": doc_id, "text": text, "source": sources[doc_id % 5]}
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    labels = [
        {
            "doc_id": doc_id,
            "quality": (0, 1, None)[doc_id % 3],
            "toxic": (None, 0, 0, 1)[doc_id % 4],
        }
        for doc_id in EDGE_CASE_TEXTS
    ]
    pages = [
        {"page_id": 1},
        {"page_id": 2, "url": "http://a.example/11"},
        {"page_id": 3, "url": f"x://y/{10**30}"},
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels, pages=pages
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_corpus", "sample_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def few_broadcast_keys(spark, monkeypatch):
    """Simulate joins against lookup tables that are too large to broadcast in full."""
    monkeypatch.setattr(corpus, "_BROADCAST_KEYS", 4)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
