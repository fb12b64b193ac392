"""Test each corpus pipeline stage against a brute-force reference run on that stage's input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, stored_rows, make_dirty_docs
from tests.support import collect_rows, sample_data, collect_tuples
from wattloom.llm.byte_bpe import read_ranks
from wattloom.llm.corpus import read_table
from wattloom.llm.token_ids import resolve_vocabulary_path
from wattloom.session import staged


def run_stages(spark, docs, data_dir):
    """Return each stage's output rows, validating every stage after the first against its input."""
    results = []
    expected_dtypes = read_table(spark, data_dir, "documents").dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert not results or docs.dtypes == expected_dtypes
        docs = staged(stage(spark, docs, data_dir))
        results.append(collect_rows(docs))
    filtered, deduplicated, trimmed = (
        {row["doc_id"]: row["text"] for row in rows} for rows in results[:3]
    )
    mixed, encoded = results[3:]

    filtered.pop(None, None)
    representatives = set(
        brute_force.connected_components(
            filtered, brute_force.links(filtered, 5, 0.8)
        ).values()
    )
    assert deduplicated == {
        doc_id: filtered[doc_id] for doc_id in representatives
    } and len(results[1]) == len(deduplicated)
    for doc_id, (expected_bytes, spans) in brute_force.without_repeated_passages(
        deduplicated, 50
    ).items():
        assert (
            trimmed[doc_id].encode("ascii", "ignore")
            == expected_bytes.decode("ascii", "ignore").encode()
        )
        assert (
            0 <= len(expected_bytes) - len(trimmed[doc_id].encode()) <= 6 * len(spans)
        )

    assert all(
        trimmed[row["doc_id"]].startswith(row["text"])
        and row["n_chars"] == len(row["text"])
        for row in mixed
    )
    n_words = sum(len(brute_force.words(text)) for text in trimmed.values())
    assert sum(len(brute_force.words(row["text"])) for row in mixed) == pytest.approx(
        n_words, abs=10
    )
    assert max(Counter(row["doc_id"] for row in mixed).values()) == 3

    tokens_by_id = {
        rank: token
        for token, rank in read_ranks(
            resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
        ).items()
    }
    decoded = Counter(
        (row["doc_id"], b"".join(map(tokens_by_id.get, row["ids"])).decode())
        for row in encoded
    )
    assert decoded == Counter((row["doc_id"], row["text"]) for row in mixed)
    return results


def test_pipeline_matches_stage_by_stage_run(spark):
    data_dir = sample_data("sf0.001")
    *_, encoded = run_stages(spark, read_table(spark, data_dir, "documents"), data_dir)
    expected = sorted((row["doc_id"], row["ids"]) for row in encoded)
    assert (
        collect_tuples(corpus_pipeline.run(spark, data_dir), "doc_id", "ids")
        == expected
    )


def test_drops_toxic_documents_and_retains_clean_ones(spark, sample_dir):
    result = corpus_pipeline.drop_toxic(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    retained_ids = {row["doc_id"] for row in collect_rows(result)}
    counts = Counter(
        (row["toxic"], row["doc_id"] in retained_ids)
        for row in stored_rows(sample_dir, "labels")
    )
    assert (
        counts[1, False] > 5 * counts[1, True]
        and counts[0, True] > 50 * counts[0, False]
    )


def test_all_stages_handle_edge_cases_and_dirty_input(spark, odd_corpus):
    filtered, *_ = run_stages(
        spark, make_dirty_docs(read_table(spark, odd_corpus, "documents")), odd_corpus
    )
    assert len(filtered) == 3 * len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "name", ["jaccard_join", "suffix_array_dedup", "source_mixing"]
)
def test_stage_output_is_identical_for_clean_and_dirty_input(spark, odd_corpus, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = read_table(spark, odd_corpus, "documents")
    assert collect_tuples(
        stage(spark, make_dirty_docs(docs), odd_corpus)
    ) == collect_tuples(stage(spark, docs, odd_corpus))


def test_empty_table(spark, empty_corpus):
    assert collect_rows(corpus_pipeline.run(spark, empty_corpus)) == []
