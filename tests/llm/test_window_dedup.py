"""Tests for deduplicating repeated word windows with prefix doubling."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_rows,
    documents,
    generate_text,
    make_dirty_docs,
)
from tests.support import assert_same_rows, collect_rows, collect_tuples
from wattloom.llm import packing, queries
from wattloom.llm.window_dedup import find_longest_repeats, remove_repeated_windows


def assert_matches_reference(result, texts, window):
    rows = collect_rows(result)
    assert len(rows) == len(texts)
    actual = {row["doc_id"]: (row["text"], row["removed"]) for row in rows}
    assert actual == brute_force.without_repeated_windows(texts, window)
    assert all(
        row["n_words"] - row["n_removed"] == len(brute_force.words(row["text"]))
        for row in rows
    )


def random_two_word_vocab_texts(seed):
    rng = random.Random(seed)
    return {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(60)))
        for doc_id in rng.sample(range(999), 80)
    }


def test_query_matches_reference(spark, corpus_dir):
    expected = reference_rows(corpus_dir, "words_outside_repeated_windows")
    assert_same_rows(queries.repeated_window_removal(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("window", "first_length"), [(1, 5), (8, 1), (13, 2), (11, 11)]
)
def test_repetitive_random_texts_match_reference_across_window_sizes(
    spark, window, first_length
):
    texts = random_two_word_vocab_texts(window)
    assert_matches_reference(
        remove_repeated_windows(documents(spark, texts), window, first_length, 100),
        texts,
        window,
    )


def test_deduplicates_frequent_passage_with_multi_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(packing, "FAN_OUT", 4)
    texts = {
        n: f"{generate_text(n, 9)} {generate_text(0 if n % 3 else -n, 25)} {generate_text(n + 500, 4)}"
        for n in range(1, 90)
    }
    assert_matches_reference(
        remove_repeated_windows(documents(spark, texts), bucket_windows=150), texts, 20
    )


def test_deduplicates_dirty_rows_by_id_and_preserves_extra_columns(spark):
    result = remove_repeated_windows(make_dirty_docs(documents(spark, EDGE_CASE_TEXTS)))
    assert_matches_reference(result, EDGE_CASE_TEXTS, 20)
    assert set(collect_tuples(result, "spans", "count")) == {("extra", "extra")}


def test_keeps_max_text_for_duplicate_doc_id(spark):
    docs = (
        documents(spark, {1: "a b"})
        .union(documents(spark, {1: "c"}))
        .union(documents(spark, {1: None}))
    )
    assert collect_tuples(remove_repeated_windows(docs), "doc_id", "text") == [(1, "c")]


def test_prefix_doubling_continues_until_no_repeats_remain(spark):
    texts = {
        1: generate_text(1, 50),
        2: generate_text(1, 45),
        3: generate_text(1, 12),
        4: generate_text(2, 99),
        5: "x " * 6,
        6: None,
    }
    expected = brute_force.longest_repeats(texts, 5)
    assert (
        dict(collect_tuples(find_longest_repeats(documents(spark, texts))))
        == expected
        == {1: 40, 2: 40, 3: 10, 5: 5}
    )


def test_empty_table(spark, empty_corpus):
    assert collect_rows(queries.repeated_window_removal(spark, empty_corpus)) == []
