"""Test that operators returning their input rows preserve columns with unusual names and types."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text
from wattloom.llm.byte_bpe import encode_texts
from wattloom.llm.corpus import exclude_documents
from wattloom.llm.host_reputation import fit_reputation, classify_urls
from wattloom.llm.mixing import assign_cyclic_weights, mix_sources
from wattloom.llm.quality import QualityModel, score_quality
from wattloom.llm.suffix_dedup import remove_repeated_passages
from wattloom.llm.syncmers import fingerprint_documents
from wattloom.llm.toxicity import ToxicityModel, score_toxicity
from wattloom.llm.window_dedup import remove_repeated_windows

EXTRA_COLUMNS = {
    "meta.title": "'dotted'",
    "back`tick and space": "1",
    "tags": "map('a', array(1))",
    "nothing": "NULL",
    **dict.fromkeys(
        "ROW Spans bound count host_key is_suspect measures n_docs source_key".split(),
        "'extra'",
    ),
}
OPERATORS = {
    "urls": lambda docs: classify_urls(
        docs, fit_reputation(docs.withColumn("bad", F.lit(False)))
    ),
    "quality": lambda docs: score_quality(docs, QualityModel((0, 1), 0.0)),
    "toxicity": lambda docs: score_toxicity(
        docs, ToxicityModel({"ba ": 2.0}, -0.1, 0.1, 0.1)
    ),
    "fingerprints": fingerprint_documents,
    "windows": remove_repeated_windows,
    "passages": remove_repeated_passages,
    "mixing": lambda docs: mix_sources(docs, assign_cyclic_weights(docs, [1])),
    "encoding": lambda docs: encode_texts(
        docs, {bytes([value]): value for value in range(256)}
    ),
    "dropping": lambda docs: exclude_documents(docs, docs.filter("doc_id = 1")),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_extra_columns(spark, operator):
    docs = documents(
        spark, [generate_text(1, 60), generate_text(1, 70), None]
    ).withColumn("doc_id", F.col("doc_id").cast("int"))
    extra_columns = (
        F.expr(expression).alias(name) for name, expression in EXTRA_COLUMNS.items()
    )
    docs = (
        docs.union(docs)
        .coalesce(2)
        .select("*", F.lit("http://a.test/").alias("url"), *extra_columns)
    )
    input_row = docs.first()
    rows = OPERATORS[operator](docs).collect()
    assert rows and all(
        row[name] == input_row[name] for row in rows for name in EXTRA_COLUMNS
    )
