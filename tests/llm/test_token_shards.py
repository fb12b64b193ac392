"""Tests for wavelet matrices and token shards. Shards are checked against the tokenizers library."""

import random
import struct
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    make_dirty_docs,
)
from tests.support import collect_rows, collect_tuples
from wattloom.llm import queries
from wattloom.llm.token_ids import resolve_vocabulary_path
from wattloom.llm.token_shards import TokenShards, write_token_shards
from wattloom.llm.wavelet_matrix import BitPlane, WaveletMatrix

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def expected_shard_rows(texts, vocabulary, end_id):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(vocabulary)))
    rows = []
    start = 0
    for doc_id in sorted(texts):
        rows.append(
            (
                doc_id,
                start,
                [
                    *tokenizer.encode(
                        texts[doc_id] or "", add_special_tokens=False
                    ).ids,
                    end_id,
                ],
            )
        )
        start += len(rows[-1][2])
    return rows


@pytest.mark.parametrize(
    ("length", "n_symbols"),
    [(0, 1), (9, 1), (512, 2), (1025, 256), (5000, 257), (300_000, 70_000)],
)
def test_deserialized_wavelet_matrix_matches_source_sequence(length, n_symbols):
    symbols = np.random.default_rng(length).integers(n_symbols, size=length) + 3
    original = WaveletMatrix.of(symbols)
    matrix = WaveletMatrix(
        length,
        original.alphabet,
        [BitPlane.from_bytes(plane.to_bytes()) for plane in original.planes],
    )
    assert (
        matrix.symbols().tolist()
        == matrix.access(np.arange(length)).tolist()
        == symbols.tolist()
    )
    for symbol in (0, *symbols[:4], *symbols[-1:]):
        assert matrix.rank(symbol, np.arange(length + 1)).tolist() == [
            0,
            *np.cumsum(symbols == symbol),
        ]
        assert (
            matrix.occurrences(symbol).tolist()
            == np.flatnonzero(symbols == symbol).tolist()
        )


def test_query_matches_tokenizers_library(spark, corpus_dir):
    assert collect_tuples(queries.token_shard_digests(spark, corpus_dir)) == [
        (doc_id, start, len(ids), crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in expected_shard_rows(read_texts(corpus_dir), WORDS, 1)
    ]


def test_dirty_rows_are_stored_once_with_whitespace_preserving_tokenizer(
    spark, tmp_path
):
    docs = make_dirty_docs(documents(spark, EDGE_CASE_TEXTS))
    store = write_token_shards(
        docs,
        str(tmp_path),
        resolve_vocabulary_path(BYTES),
        end_id=70_000,
        shard_tokens=200,
    )
    assert collect_tuples(store.documents()) == expected_shard_rows(
        EDGE_CASE_TEXTS, BYTES, 70_000
    )


def test_reopened_multi_shard_store_returns_tokens_counts_and_occurrences(
    spark, tmp_path
):
    texts = {n: generate_text(n, n) for n in range(60)}
    write_token_shards(
        documents(spark, texts),
        str(tmp_path),
        resolve_vocabulary_path(WORDS),
        1,
        True,
        shard_tokens=400,
    )
    assert len(list(tmp_path.glob("shards/*.parquet"))) > 5
    store = TokenShards(spark, str(tmp_path))
    rows = expected_shard_rows(texts, WORDS, 1)
    tokens = [token for _, _, ids in rows for token in ids]

    assert (
        collect_tuples(store.tokens_between(350, 1300))
        == list(enumerate(tokens))[350:1300]
    )
    query_tokens = [1, tokens[700], 49_000]
    counts = Counter(
        (token, doc_id)
        for doc_id, _, ids in rows
        for token in ids
        if token in query_tokens
    )
    assert collect_tuples(store.counts(query_tokens)) == sorted(
        (*key, count) for key, count in counts.items()
    )
    for phrase in (
        tokens[700:701],
        tokens[900:902],
        tokens[-3:],
        [1, rows[9][2][0]],
        [49_000],
    ):
        assert collect_tuples(store.occurrences(phrase)) == [
            (doc_id, start + offset)
            for doc_id, start, ids in rows
            for offset in range(len(ids))
            if ids[offset : offset + len(phrase)] == phrase
        ]


def test_encoding_by_word_equals_encoding_whole_texts(spark, tmp_path):
    rng, fragments = random.Random(0), [
        *"aAsé1 .,!#'\"\n\x0b\x1c\u0301Σ",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = {n: "".join(rng.choices(fragments, k=n % 30)) for n in range(2000)} | {
        7: "a ^ b^"
    }
    store = write_token_shards(
        documents(spark, texts),
        str(tmp_path),
        resolve_vocabulary_path(WORDS),
        1,
        by_word=True,
    )
    assert collect_tuples(store.documents()) == expected_shard_rows(texts, WORDS, 1)


def test_write_fails_if_store_already_exists(spark, tmp_path):
    args = documents(spark, ["a"]), str(tmp_path), resolve_vocabulary_path(WORDS), 1
    write_token_shards(*args)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(*args)


def test_empty_table(spark, empty_corpus):
    assert collect_rows(queries.token_shard_digests(spark, empty_corpus)) == []
