"""Tests for the heuristic quality rules and likelihood-ratio scoring."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_rows,
    documents,
    generate_text,
    stored_rows,
    make_dirty_docs,
)
from tests.support import assert_same_rows, collect_rows, sample_data, collect_tuples
from wattloom import session
from wattloom.llm import queries
from wattloom.llm.corpus import read_table
from wattloom.llm.quality import QualityModel, fit_quality, score_quality


def test_quality_metrics_match_reference(spark, corpus_dir):
    result = queries.quality_verdicts(spark, corpus_dir)
    assert_same_rows(
        result.drop("kept", "score"), reference_rows(corpus_dir, "quality_measures")
    )
    assert set(collect_tuples(result, "base_failed", "kept")) <= {
        (True, False),
        (False, False),
        (False, True),
    }


def test_scores_are_mean_log_ratios_of_corpus_ngram_counts(spark):
    texts = {
        n: generate_text(n, 12).upper() if n % 2 else generate_text(n, 12)
        for n in range(40)
    }
    docs = documents(spark, texts)
    model = fit_quality(docs, docs.filter("doc_id % 2 = 0"), n_buckets=64, prior=2.0)
    target_ids = [
        doc_id
        for (doc_id,) in collect_tuples(
            docs.filter("doc_id % 2 = 0 AND hash(doc_id) % 5 != 0"), "doc_id"
        )
    ]

    ngrams = {
        n: [*zip(words := brute_force.words(text)), *pairwise(words)]
        for n, text in texts.items()
    }
    ngrams_df = spark.createDataFrame(
        [(list(ngram),) for doc_ngrams in ngrams.values() for ngram in doc_ngrams],
        "g ARRAY<STRING>",
    )
    hash_expr = (
        "IF(size(g) = 1, xxhash64(g[0]), xxhash64(xxhash64(g[0]), xxhash64(g[1])))"
    )
    bucket_by_ngram = {
        tuple(ngram): bucket
        for ngram, bucket in collect_tuples(
            ngrams_df.selectExpr("g", f"pmod({hash_expr}, 64) AS n")
        )
    }
    raw_counts, target_counts = (
        Counter(bucket_by_ngram[ngram] for n in ids for ngram in ngrams[n])
        for ids in (texts, target_ids)
    )
    weights = {
        n: math.log(
            (target_counts[n] + 2)
            / (raw_counts[n] * target_counts.total() / raw_counts.total() + 2)
        )
        for n in raw_counts
    }
    expected = {
        n: sum(weights[bucket_by_ngram[ngram]] for ngram in doc_ngrams)
        / len(doc_ngrams)
        for n, doc_ngrams in ngrams.items()
    }
    assert dict(
        collect_tuples(score_quality(docs, model), "doc_id", "score")
    ) == pytest.approx(expected, abs=1e-4)


def test_keeps_held_out_good_documents_and_rejects_low_quality_ones_that_pass_heuristics(
    spark,
):
    data_dir = sample_data("sf0.1")
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored_df = score_quality(
        docs, fit_quality(docs, labels.filter("quality = 1 AND doc_id % 4 > 0"))
    )
    kept_by_id = dict(
        collect_tuples(
            scored_df.filter("doc_id % 4 = 0 AND NOT base_failed"), "doc_id", "kept"
        )
    )
    confusion_matrix = Counter(
        (row["quality"], kept_by_id.get(row["doc_id"]))
        for row in stored_rows(data_dir, "labels")
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_scores_dirty_rows_without_shuffle_and_threshold_is_inclusive(spark):
    scored_df = score_quality(
        make_dirty_docs(documents(spark, EDGE_CASE_TEXTS)),
        QualityModel((5000,) * 4, threshold=0.5),
    )
    rows = collect_tuples(scored_df, "text", "n_words", "score", "kept", "words", "doc")
    assert len(rows) == 3 * len(EDGE_CASE_TEXTS)
    assert rows.count((None, 0, 0.0, False, "extra", "extra")) == 3
    assert rows.count((EDGE_CASE_TEXTS[13], 60, 0.5, True, "extra", "extra")) == 3
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_repeat_counts_are_exact_with_overlaps_and_hash_collisions(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcde"[: 1 + n % 5], k=n % 41)) for n in range(205)]
    # With this many distinct trigrams, some collide on the 32-bit hash used as the sort key.
    texts.append(" ".join(map(str, [*range(300_000), 7, 8, 9])))

    def count_repeat_words(words):
        trigrams = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(trigrams)
        return len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )

    scored_df = score_quality(
        documents(spark, texts), QualityModel((0,), threshold=0.0)
    )
    expected = {n: count_repeat_words(text.split()) for n, text in enumerate(texts)}
    assert dict(collect_tuples(scored_df, "doc_id", "n_repeat_words")) == expected


def test_weights_are_not_inlined_in_query_plan_or_copied_into_rows(spark, monkeypatch):
    docs = documents(spark, [generate_text(n, 60) for n in range(40)]).selectExpr(
        "doc_id", "upper(text) AS text"
    )
    original_through_table = session._through_table
    intermediate_dfs = []

    def spy_through_table(df, *args):
        intermediate_dfs.append(df)
        return original_through_table(df, *args)

    monkeypatch.setattr(session, "_through_table", spy_through_table)
    model = fit_quality(docs, docs)
    scored_df = score_quality(docs, model)
    for df in (*intermediate_dfs, scored_df, scored_df.filter("kept").select("doc_id")):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert len(plan) < len(model.weights)
        assert "weights#" not in plan


def test_only_heuristics_reject_when_there_are_no_trusted_documents(spark):
    docs = make_dirty_docs(documents(spark, EDGE_CASE_TEXTS))
    scored_df = score_quality(docs, fit_quality(docs, docs.filter("doc_id IS NULL")))
    assert set(collect_tuples(scored_df, "base_failed", "kept")) == {
        (True, False),
        (False, True),
    }


def test_empty_table(spark, empty_corpus):
    assert collect_rows(queries.quality_verdicts(spark, empty_corpus)) == []
