"""Tests for mixing sources to exact word budgets."""

from collections import Counter
from itertools import cycle

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    make_dirty_docs,
)
from tests.support import collect_rows, collect_tuples
from wattloom.llm import queries
from wattloom.llm.mixing import mix_sources, plan_mix


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source STRING, weight INT")


def test_query_meets_each_source_budget_to_nearest_word(spark, corpus_dir):
    input_rows = stored_rows(corpus_dir, "documents")
    source_sizes = Counter()
    sampled_words = Counter()
    n_truncated = Counter()
    doc_sizes = {
        row["doc_id"]: len(brute_force.words(row["text"])) for row in input_rows
    }
    for row in input_rows:
        source_sizes[row["source"]] += doc_sizes[row["doc_id"]]
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    targets = brute_force.allocate_budget(
        source_sizes, weights, source_sizes.total(), 3
    )

    rows = collect_rows(queries.source_mix_plan(spark, corpus_dir))
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(
        doc_sizes.items()
    )
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            source_sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_words[row["source"]] += row["taken"]
        n_truncated[row["source"]] += bool(row["size"] and row["taken"] % row["size"])
    assert all(
        abs(sampled_words[source] - target) <= 0.5 + 1e-6 and n_truncated[source] <= 1
        for source, target in targets.items()
    )


def test_samples_documents_in_hash_order_regardless_of_partitioning(spark):
    docs = documents(spark, [generate_text(n, 10) for n in range(9000)])
    weights = make_weights_df(spark, {"web": 1})
    sort_keys = docs.filter("source = 'web'").selectExpr(
        "shiftrightunsigned(xxhash64(7, doc_id), 11) AS key", "doc_id"
    )
    expected_ids = [doc_id for _, doc_id in collect_tuples(sort_keys)[:3501]]
    for input_docs in (docs, docs.repartition(5, "text")):
        plan = plan_mix(input_docs, weights, share=35_004 / 90_000, seed=7).filter(
            "taken > 0"
        )
        assert dict(collect_tuples(plan, "doc_id", "taken")) == dict.fromkeys(
            expected_ids, 10
        ) | {expected_ids[-1]: 4}


def test_respects_max_epochs_when_budget_cannot_be_met(spark):
    plan = plan_mix(
        documents(spark, ["a b", "c", ""]),
        make_weights_df(spark, {"web": 9, None: 1}),
        share=50,
        max_epochs=2,
    )
    assert collect_tuples(plan, "doc_id", "target", "taken") == [
        (0, 4.0, 4),
        (1, 2.0, 2),
        (2, 2.0, 0),
    ]


def test_truncates_last_copy_at_word_boundary_and_preserves_whitespace(spark):
    mixed = mix_sources(
        documents(spark, {1: " a\n\nb\tc "}),
        make_weights_df(spark, {"web": 1}),
        share=5 / 3,
    )
    assert collect_tuples(mixed, "epoch", "text") == [
        (0, " a\n\nb\tc "),
        (1, " a\n\nb"),
    ]
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()


def test_mixing_dirty_input_matches_planned_word_counts(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    weights = make_weights_df(spark, {"web": 1, None: 3, "unused": 5})
    word_counts = Counter()
    for row in collect_rows(mix_sources(make_dirty_docs(docs), weights)):
        assert (
            EDGE_CASE_TEXTS[row["doc_id"]].startswith(row["text"])
            and row["size"] == row["doc"] == "extra"
        )
        word_counts[row["doc_id"]] += len(brute_force.words(row["text"]))
    assert word_counts == Counter(
        dict(collect_tuples(plan_mix(docs, weights), "doc_id", "taken"))
    )
    assert word_counts.total() == sum(
        len(brute_force.words(text)) for text in EDGE_CASE_TEXTS.values()
    )


def test_meets_budgets_when_sources_exceed_broadcast_limit(spark, few_broadcast_keys):
    source = "IF(id < 50, STRING(id % 5 + 1), NULL) AS source"
    docs = spark.range(90).selectExpr("id AS doc_id", "'a b' AS text", source)
    weights = {None: 3, "1": 1, "2": 2, "3": 3, "4": 4, "5": 5}
    word_counts = Counter()
    for source, text in (
        mix_sources(docs, make_weights_df(spark, weights))
        .select("source", "text")
        .collect()
    ):
        word_counts[source] += len(text.split())
    assert word_counts == {source: 10 * weight for source, weight in weights.items()}


def test_empty_table(spark, empty_corpus):
    assert collect_rows(queries.source_mix_plan(spark, empty_corpus)) == []
