"""Test that operators avoid writing many small files and that Python workers release freed memory."""

import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, replace_random_words, generate_text
from tests.support import collect_tuples
from wattloom import session
from wattloom.llm.corpus import with_file_compaction
from wattloom.llm.jaccard_join import near_duplicate_groups
from wattloom.llm.suffix_dedup import remove_repeated_passages
from wattloom.llm.texts import make_text_udf
from wattloom.llm.toxicity import fit_toxicity

MANY_TASKS = {
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

OPERATORS = {
    "groups": near_duplicate_groups,
    "passages": remove_repeated_passages,
    "toxicity": lambda docs: fit_toxicity(
        docs, docs.selectExpr("doc_id", "INT(doc_id % 9 = 0) AS toxic")
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_small_corpus_writes_few_files_regardless_of_task_count(
    spark, monkeypatch, name
):
    docs = documents(
        spark,
        [replace_random_words(generate_text(n % 9, 70), n, n % 2) for n in range(60)],
    ).coalesce(2)
    original_through_table = session._through_table
    file_counts = []

    def record_file_count(*args):
        staged_df = original_through_table(*args)
        file_counts.append(len(staged_df.inputFiles()))
        return staged_df

    monkeypatch.setattr(session, "_through_table", record_file_count)
    with session.settings(spark, MANY_TASKS):
        OPERATORS[name](docs)
    assert max(file_counts) <= 2


@pytest.mark.parametrize(("amount", "n_files"), [(0, 1), (45, 5), (1000, 24)])
def test_file_count_scales_with_input_size_up_to_task_count(spark, amount, n_files):
    with session.settings(spark, MANY_TASKS):
        df = (
            spark.range(2000)
            .groupBy("id")
            .count()
            .selectExpr("id % 1000 AS key")
            .distinct()
        )
        compacted_df = with_file_compaction(session.staged, amount, per_file=10)(df)
        assert len(compacted_df.inputFiles()) == n_files
        assert collect_tuples(compacted_df) == collect_tuples(df)


def test_worker_releases_freed_memory_between_batches(spark):
    retained_arrays = []

    def measure_rss_and_allocate(texts):
        rss_bytes = int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        # Retain a few arrays, as a cache would, so the allocator cannot trim the heap on its own.
        arrays = [np.ones(64 << 10, np.uint8) for _ in range(4096)]
        retained_arrays.extend(arrays[::-256])
        return pa.array([rss_bytes] * len(texts))

    docs = documents(spark, ["first batch", "second batch"]).coalesce(1)
    with session.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        (first_rss,), (second_rss,) = docs.select(
            make_text_udf(measure_rss_and_allocate, "BIGINT")("text")
        ).collect()
    assert second_rss - first_rss < 32 << 20
