"""Tests that results are unaffected by batch boundaries and task retries."""

import pytest

from tests.llm.corpora import documents, replace_random_words, generate_text
from tests.support import fail_first_task_attempt, collect_tuples
from wattloom.llm import packing, texts
from wattloom.llm.byte_bpe import encode_texts, read_ranks
from wattloom.llm.jaccard_join import near_duplicate_groups
from wattloom.llm.suffix_dedup import remove_repeated_passages
from wattloom.llm.syncmers import fingerprint
from wattloom.llm.token_ids import resolve_vocabulary_path
from wattloom.llm.token_shards import write_token_shards
from wattloom.llm.window_dedup import remove_repeated_windows
from wattloom.session import create_temp_dir


def stored_ids(docs):
    output_uri = create_temp_dir(docs.sparkSession).uri
    tokenizer_path = resolve_vocabulary_path("word_bpe_49k.json")
    return write_token_shards(
        docs, output_uri, tokenizer_path, 1, by_word=True, shard_tokens=900
    ).documents()


OPERATORS = {
    "groups": near_duplicate_groups,
    "windows": lambda docs: remove_repeated_windows(docs, bucket_windows=500).drop(
        "removed"
    ),
    "passages": lambda docs: remove_repeated_passages(docs, bucket_suffixes=100).drop(
        "removed"
    ),
    "fingerprints": lambda docs: docs.select("doc_id", fingerprint("text")),
    "byte_pairs": lambda docs: encode_texts(
        docs, read_ranks(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
    ),
    "shards": stored_ids,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_by_small_batches_and_task_retries(
    spark, monkeypatch, name
):
    docs = documents(
        spark,
        [
            replace_random_words(generate_text(n % 9, 70), n, n % 4) if n % 10 else None
            for n in range(60)
        ],
    ).coalesce(2)
    expected = collect_tuples(OPERATORS[name](docs))

    original_gather = packing.Buckets.gather
    monkeypatch.setattr(texts, "BATCH_BYTES", 1000)
    monkeypatch.setattr(packing, "FAN_OUT", 4)
    monkeypatch.setattr(
        packing.Buckets,
        "gather",
        lambda *args: fail_first_task_attempt(original_gather(*args)),
    )
    assert collect_tuples(OPERATORS[name](fail_first_task_attempt(docs))) == expected
