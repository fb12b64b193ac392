"""Tests for the size-aware Jaccard join and its connected components."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_rows,
    documents,
    replace_random_words,
    generate_text,
    make_dirty_docs,
)
from tests.support import assert_same_rows, collect_rows, collect_tuples
from wattloom.llm import queries
from wattloom.llm.components import EDGE_SCHEMA, compute_star_edges
from wattloom.llm.jaccard_join import (
    choose_boundary,
    near_duplicate_groups,
    find_similar_pairs,
)
from wattloom.session import staged


def make_text_variants():
    """Generate variants of texts of about 1 to 90 words, with similarities on both sides of each threshold."""
    rng, texts = random.Random(0), []
    for size in (1, 2, 3, 5, 8, 12, 19, 20, 21, 30, 90):
        for seed in range(14):
            text = generate_text(size, size + rng.randrange(3))
            texts.append(replace_random_words(text, seed, rng.randrange(min(size, 3))))
    return dict(zip(rng.sample(range(9999), len(texts)), texts))


def assert_matches_reference(result, texts, length, threshold):
    component_ids = brute_force.connected_components(
        texts, brute_force.links(texts, length, threshold)
    )
    shingle_counts = {
        doc_id: len(brute_force.shingle_set(text, length))
        for doc_id, text in texts.items()
    }
    assert collect_tuples(result) == [
        (doc_id, shingle_counts[doc_id], component_ids[doc_id])
        for doc_id in sorted(texts)
    ]


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = reference_rows(corpus_dir, "shingle_components")
    assert_same_rows(queries.near_duplicate_components(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("length", "threshold", "boundary"),
    [(3, 0.9, None), (1, 0.8, 0), (2, 0.7, 19), (1, 0.3, 999), (5, 1.0, 4)],
)
def test_finds_all_similar_pairs_for_any_size_boundary(
    spark, length, threshold, boundary
):
    texts = make_text_variants()
    pairs, members = find_similar_pairs(
        documents(spark, texts), length, threshold, boundary, block_weight=1500
    )
    class_pairs, class_ids = set(map(frozenset, collect_tuples(pairs))), dict(
        collect_tuples(members, "doc_id", "class_id")
    )
    class_pairs |= {frozenset([class_id]) for class_id in class_ids.values()}
    expected = brute_force.links(texts, length, threshold)
    assert {
        (a, b)
        for a, b in combinations(sorted(texts), 2)
        if {class_ids[a], class_ids[b]} in class_pairs
    } == expected
    assert Counter(dict(collect_tuples(members, "doc_id", "n_links"))) == Counter(
        doc_id for pair in expected for doc_id in pair
    )


def test_large_near_duplicate_group_is_split_into_blocks(spark):
    texts = {
        n: (
            replace_random_words(generate_text(0, 120), n, n % 5)
            if n % 3
            else generate_text(n + 1, 40)
        )
        for n in range(330)
    }
    assert_matches_reference(
        near_duplicate_groups(documents(spark, texts), block_weight=3000), texts, 5, 0.8
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i",
        "a b c d e f g h i j",
        "k l m n o p q r",
        "k l m n o p q r s",
    ]
    result = near_duplicate_groups(
        documents(spark, texts), shingle_words=1, threshold=0.9
    )
    assert collect_tuples(result) == [(0, 9, 0), (1, 10, 0), (2, 8, 2), (3, 9, 3)]


def test_size_boundary_grows_with_inverted_list_length_then_plateaus(spark):
    def get_boundary(max_list_length):
        rows = [
            (size, [0] * (size // 10 + 2), max_list_length)
            for size in range(10, 400, 10)
        ]
        return choose_boundary(
            spark.createDataFrame(
                rows, "size BIGINT, prefix ARRAY<BIGINT>, longest_list BIGINT"
            )
        )

    assert (
        0
        < get_boundary(2)
        < get_boundary(1_000)
        < get_boundary(5_000)
        == get_boundary(10**9)
        == 50
    )


def test_finds_components_of_path_and_star_graphs(spark):
    edges = [
        *pairwise(random.Random(1).sample(range(40), 40)),
        *((999, leaf) for leaf in range(100, 200)),
    ]
    star_edges = compute_star_edges(
        spark.createDataFrame([(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA),
        staged,
    )
    assert dict(collect_tuples(star_edges)) == dict.fromkeys(
        range(1, 40), 0
    ) | dict.fromkeys([*range(101, 200), 999], 100)


def test_dirty_input_yields_one_row_per_document(spark):
    assert_matches_reference(
        near_duplicate_groups(make_dirty_docs(documents(spark, EDGE_CASE_TEXTS))),
        EDGE_CASE_TEXTS,
        5,
        0.8,
    )


def test_empty_table(spark, empty_corpus):
    assert collect_rows(queries.near_duplicate_components(spark, empty_corpus)) == []
