"""Tests for the helpers shared by the corpus operators."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, make_dirty_docs
from tests.support import collect_tuples
from wattloom.llm import corpus
from wattloom.session import staged


@pytest.mark.parametrize("bitmap_words", [2, 2**22])
def test_exclude_documents_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(corpus, "_BITMAP_WORDS", bitmap_words)
    docs = make_dirty_docs(documents(spark, map(str, range(300))))
    filtered_docs = corpus.exclude_documents(
        docs, docs.filter("doc_id % 3 = 0").selectExpr("INT(doc_id)")
    )
    assert collect_tuples(filtered_docs) == collect_tuples(
        docs.filter("doc_id % 3 != 0 OR doc_id IS NULL")
    )


def test_skewed_join_matches_plain_join_without_shuffling_hot_keys(
    spark, few_broadcast_keys
):
    df = spark.range(0, 900, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, 999, id % 100) AS key"
    )
    lookup_df = staged(df.groupBy("key").count().filter("key != 7"))
    joined_df = corpus.join_skewed(df, lookup_df, "key", "count")
    assert collect_tuples(joined_df) == collect_tuples(df.join(lookup_df, "key"))
    key_partitions = collect_tuples(
        joined_df.select("key", F.spark_partition_id().alias("task"))
    )
    assert (
        len({partition_id for key, partition_id in key_partitions if key == 999}) == 6
    )


def test_hashed_join_keys_have_bounded_length_and_distinguish_null_from_empty(spark):
    df = spark.createDataFrame(
        [(None,), ("",), ("null",), ("x" * 10**6,)], "value STRING"
    )
    keys = {bytes(key) for (key,) in df.select(corpus.hash_join_key("value")).collect()}
    assert len(keys) == 4 and max(map(len, keys)) == 32


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    sample = collect_tuples(corpus.bounded_sample(ids_df, 100))
    assert len(sample) == 100 and sample == collect_tuples(
        corpus.bounded_sample(ids_df.repartition(3), 100)
    )
    assert corpus.bounded_sample(ids_df, 5000).count() == 5000


def test_running_totals_span_ranges_and_reset_per_group(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS side", "id DIV 7 AS range")
    totals_df = corpus.with_running_total(df, "id", ["id"], "side").filter("side = 1")
    assert collect_tuples(totals_df, "id", "before") == list(
        zip(range(1, 100, 2), accumulate(range(1, 100, 2), initial=0))
    )
