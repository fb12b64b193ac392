"""Tests for byte-level substring deduplication with a distributed suffix array."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    make_dirty_docs,
)
from tests.support import collect_rows, collect_tuples
from wattloom.llm import queries
from wattloom.llm.suffix_dedup import remove_repeated_passages
from wattloom.llm.suffix_sort import multikey_quicksort, lcp_array


def assert_matches_reference(result, texts, min_length):
    rows = collect_rows(result)
    assert len(rows) == len(texts)
    actual = {row["doc_id"]: (row["kept_bytes"], row["removed"]) for row in rows}
    assert actual == brute_force.without_repeated_passages(texts, min_length)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0" * 5, b"a\0\0\0\xff", b"aaaab"]),
            min_size=4,
            max_size=4,
        ).map(b"".join)
    )
)
def test_multikey_quicksort_and_lcp_array_match_reference(strings):
    matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 20)
    order = multikey_quicksort(matrix)
    expected = sorted(strings)
    assert [strings[row] for row in order] == expected
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]
    assert lcp_array(matrix[order])[1:-1].tolist() == expected_lcp


def test_query_matches_brute_force(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in texts.items()}
    assert collect_tuples(queries.repeated_passage_removal(spark, corpus_dir)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, spans) in brute_force.without_repeated_passages(
            texts, 50
        ).items()
    ]


@pytest.mark.parametrize(
    ("length", "anchor"), [(1, 16), (9, 1), (12, 5), (14, 14), (20, 11)]
)
def test_finds_matches_across_small_bucket_boundaries(spark, length, anchor):
    rng = random.Random(length)
    ids = rng.sample(range(999), 70)
    texts = {
        doc_id: "".join(rng.choices("a\0é", (9, 4, 1), k=rng.randrange(90)))
        for doc_id in ids
    }
    assert_matches_reference(
        remove_repeated_passages(documents(spark, texts), length, anchor, 25),
        texts,
        length,
    )


def test_deduplicates_passage_whose_copies_exceed_bucket_size(spark):
    texts = {
        n: f"{generate_text(n, 7)} {generate_text(0, 14)} {generate_text(n + 900, 7)}"
        for n in range(1, 300)
    }
    assert_matches_reference(
        remove_repeated_passages(documents(spark, texts), bucket_suffixes=40), texts, 50
    )


def test_ignores_matches_spanning_documents_and_repeats_within_a_document(spark):
    passage = "".join(map(chr, range(48, 108)))
    texts = {
        1: passage[:30],
        2: passage[30:],
        3: passage + passage,
        4: f"{passage[:30]} {passage[30:]}",
    }
    assert collect_tuples(
        remove_repeated_passages(documents(spark, texts)), "doc_id", "text"
    ) == list(texts.items())


def test_drops_partial_utf8_sequences_from_text(spark):
    result = remove_repeated_passages(
        documents(spark, ["é12345è", "xũ12345êy"]), min_length=5
    )
    assert collect_tuples(result.filter("doc_id = 1"), "kept_bytes", "text") == [
        (b"x\xc5\xaay", "xy")
    ]


def test_deduplicates_dirty_rows_by_id_and_preserves_extra_columns(spark):
    result = remove_repeated_passages(
        make_dirty_docs(documents(spark, EDGE_CASE_TEXTS)), bucket_suffixes=300
    )
    assert_matches_reference(result, EDGE_CASE_TEXTS, 50)
    assert set(collect_tuples(result, "spans", "bucket")) == {("extra", "extra")}


def test_empty_table(spark, empty_corpus):
    assert collect_rows(queries.repeated_passage_removal(spark, empty_corpus)) == []
