"""Pipeline that turns raw documents into a tokenised training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its result is written
to shared scratch storage and read back, so losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.byte_bpe import encode_texts, read_ranks
from wattloom.llm.corpus import deduplicate_by_doc_id, read_table, exclude_documents
from wattloom.llm.jaccard_join import near_duplicate_groups
from wattloom.llm.mixing import assign_cyclic_weights, mix_sources
from wattloom.llm.queries import BYTE_VOCABULARY, SOURCE_WEIGHTS, is_held_out
from wattloom.llm.suffix_dedup import remove_repeated_passages
from wattloom.llm.token_ids import resolve_vocabulary_path
from wattloom.llm.toxicity import fit_toxicity, score_toxicity
from wattloom.session import build_session, staged

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in sf_dir.

    Null and empty texts, null ids and duplicate rows are kept. As in every stage, extra columns are dropped and
    empty input produces empty output.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return score_toxicity(docs, model).filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles).

    Texts without words belong to no component and are kept. Null ids are dropped and rows are deduplicated by doc_id.
    """
    docs = deduplicate_by_doc_id(docs.select(*DOCUMENT_COLUMNS))
    groups = near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    return exclude_documents(docs, groups.filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that also occurs in a document with a lower doc_id.

    Null text becomes empty and null ids are dropped. One row per doc_id is kept, even if all of its text is removed.
    """
    return _recompute_n_chars(
        remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS), min_length=50)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. A document appears zero to three times and keeps its doc_id.

    Null counts as a separate source. Rows with a null id or no words are dropped, and duplicate rows count once.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return _recompute_n_chars(
        mix_sources(
            docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
        )
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, keeping duplicate rows. Null or empty text yields no tokens."""
    encoded = encode_texts(docs, read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY)))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in sf_dir."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.out)
