"""Tests for maximal scoring segments and the toxicity scores derived from them."""

import math
from collections import Counter
from itertools import accumulate
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    make_dirty_docs,
    write_corpus,
)
from tests.support import collect_rows, sample_data, collect_tuples
from wattloom.llm import queries
from wattloom.llm.segments import log_p_value, maximal_segments
from wattloom.llm.toxicity import fit_toxicity, score_toxicity

# Made-up words that stand in for toxic terms.
TOXIC_WORDS = ("zorgle", "zorglish", "vrask")


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_text(n, 80)
            if n % 5
            else f"{generate_text(n, 40)} {TOXIC_WORDS[n % 3]} {generate_text(n + 900, 40)}"
        )
        for n in range(400)
    ]
    docs = documents(spark, texts)
    return fit_toxicity(
        make_dirty_docs(docs),
        make_dirty_docs(docs).selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic"),
    )


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_steps = [
        (pos, prefix_sums[pos], prefix_sums[pos + 1])
        for pos, score in enumerate(scores)
        if score > 0
    ]
    actual = [
        (segment.first, segment.last, segment.score)
        for segment in maximal_segments(positive_steps)
    ]
    assert actual == brute_force.maximal_segments(scores)


def test_multiple_segments_have_lower_p_value_than_best_segment_alone():
    assert log_p_value([]) == 0
    assert (
        log_p_value([0.0])
        == log_p_value([0.0, -3.0])
        == pytest.approx(math.log(1 - 1 / math.e))
    )
    assert (
        log_p_value([5000.0])
        < log_p_value([5.0, 5.0, 5.0])
        < log_p_value([5.0, 5.0])
        < log_p_value([5.0])
    )


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.85), ("sf0.1", 0.99)])
def test_held_out_precision_and_recall(spark, scale, least):
    rows = {
        row["doc_id"]: row
        for row in collect_rows(queries.toxicity_scores(spark, sample_data(scale)))
    }
    assert len(rows) == len(stored_rows(sample_data(scale), "documents"))
    for doc_id, row in rows.items():
        assert 0 <= row["score"] <= 1
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(doc_id),
            row["score"] >= 0.7,
        )
    labels = (
        label
        for label in stored_rows(sample_data(scale), "labels")
        if is_held_out(label["doc_id"])
    )
    # Exclude low-quality documents derived from toxic text: they keep the label even if no toxic words remain.
    labels = (label for label in labels if label["quality"] or not label["toxic"])
    confusion_matrix = Counter(
        (label["toxic"], rows[label["doc_id"]]["predicted"]) for label in labels
    )
    assert confusion_matrix[1, 1] >= least * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    ), confusion_matrix


def test_held_out_labels_and_other_columns_do_not_affect_scores(spark, tmp_path):
    data_dir = sample_data("sf0.001")
    docs = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in stored_rows(data_dir, "documents")
    ]
    labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])}
        for row in stored_rows(data_dir, "labels")
    ]
    modified_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    assert collect_tuples(
        queries.toxicity_scores(spark, modified_dir)
    ) == collect_tuples(queries.toxicity_scores(spark, data_dir))


def test_locates_every_toxic_passage_in_long_text(spark, model):
    passages = ["Zorgle ba «vrask» do zorglish", "VRASK,zorglest—vrask"]
    text = f"{generate_text(1, 20_000)} {passages[0]} {generate_text(2, 20_000)} {passages[1]}"
    (row,) = collect_rows(score_toxicity(documents(spark, [text]), model))
    assert [
        text.encode()[span["start"] : span["end"]].decode() for span in row["passages"]
    ] == passages
    assert row["predicted"] == 1


def test_scores_every_dirty_row_and_cutoff_is_inclusive(spark, model):
    docs = make_dirty_docs(documents(spark, EDGE_CASE_TEXTS))
    rows = collect_tuples(
        score_toxicity(docs, model),
        "score",
        "text",
        "predicted",
        "passages",
        "is_toxic",
    )
    assert [row[2:] for row in rows] == [(0, [], "extra")] * 3 * len(EDGE_CASE_TEXTS)
    assert [score for score, text, *_ in rows if not text] == [
        pytest.approx(model.toxic_share)
    ] * 6
    assert set(
        collect_tuples(score_toxicity(docs, model, cutoff=rows[0][0]), "predicted")
    ) == {(1,)}


def test_near_duplicate_toxic_documents_do_not_make_benign_words_toxic(spark):
    texts = [
        *(generate_text(n, 80) for n in range(1, 200)),
        *(f"{generate_text(0, 200)} vrask {n}" for n in range(100)),
    ]
    docs = documents(spark, texts)
    fitted_model = fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id >= 199) AS toxic")
    )
    assert collect_tuples(
        score_toxicity(documents(spark, [generate_text(0, 100)]), fitted_model),
        "predicted",
    ) == [(0,)]


def test_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    assert collect_tuples(
        queries.toxicity_scores(spark, odd_corpus), "doc_id"
    ) == sorted(zip(EDGE_CASE_TEXTS))
    assert collect_rows(queries.toxicity_scores(spark, empty_corpus)) == []
