"""Queries that run each corpus operator on a data directory, returning digests instead of long texts and token lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from wattloom.llm.corpus import read_table
from wattloom.llm.host_reputation import fit_reputation, classify_urls
from wattloom.llm.jaccard_join import near_duplicate_groups
from wattloom.llm.mixing import assign_cyclic_weights, plan_mix
from wattloom.llm.quality import fit_quality, score_quality
from wattloom.llm.suffix_dedup import remove_repeated_passages
from wattloom.llm.token_ids import ids_as_bytes, resolve_vocabulary_path
from wattloom.llm.token_shards import write_token_shards
from wattloom.llm.toxicity import fit_toxicity, score_toxicity
from wattloom.llm.window_dedup import remove_repeated_windows
from wattloom.session import create_temp_dir

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
SOURCE_WEIGHTS = (5, 2, 1)
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_ID = 1


def is_held_out() -> Column:
    """Return a predicate selecting the third of the documents held out to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked.

    Pages are joined to labels on the document id at the end of the URL path. A page is `bad` if its document
    is labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        "url", r"^[^?#]*/(\d+)(?:/|\.\w+)?(?:[?#]|$)", 1
    ).try_cast("bigint")
    labelled = pages.withColumn("doc_id", doc_id).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    reputation = fit_reputation(
        labelled.selectExpr("url", "quality = 0 OR toxic = 1 AS bad")
    )
    return classify_urls(pages, reputation, URL_RULES).drop("url")


def token_shard_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, read them back, and return each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_uri = create_temp_dir(spark).uri
    shards = write_token_shards(
        docs, output_uri, resolve_vocabulary_path(WORD_VOCABULARY), END_ID, by_word=True
    )
    return shards.documents(as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify every document, using those labelled high quality as the trusted set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(
        docs, trusted=read_table(spark, data_dir, "labels").filter("quality = 1")
    )
    return score_quality(docs, model).drop("text")


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of every 20-word window."""
    deduped = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=20
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a source mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = score_toxicity(docs, model, cutoff=0.7).withColumn(
        "held_out", is_held_out()
    )
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        "predicted",
        F.size("passages").alias("n_passages"),
    )


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every text through byte-level BPE and return digests of the token ids and the decoded text."""
    ranks = read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY))
    round_tripped = decode_ids(
        encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks
    )
    digests = F.sha2(ids_as_bytes("ids"), 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return round_tripped.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), *digests
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that also occurs in a document with a smaller id."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_length=50
    )
    n_spans = F.size("removed").cast("bigint").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
