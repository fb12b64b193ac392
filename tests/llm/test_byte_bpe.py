"""Test byte-level BPE against tiktoken."""

import random
import struct
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_texts, make_dirty_docs
from tests.support import collect_rows, collect_tuples
from wattloom.llm import queries
from wattloom.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from wattloom.llm.pretokenizer import Pretokenizer, code_point_classes
from wattloom.llm.token_ids import PieceCache, resolve_vocabulary_path

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer(code_point_classes())


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"'' \n\u00a0sStrevlé1½!😀", "'re", "'ll", "'s", "  "])
        ).map("".join)
    )
)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    pieces, offsets = pretokenizer.split(pa.array(texts, pa.string()))
    actual = [
        pieces[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


def test_query_matches_tiktoken(spark, corpus_dir, library):
    expected = []
    for doc_id, text in sorted(read_texts(corpus_dir).items()):
        ids = library.encode_ordinary(text or "")
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            (text or "").encode()
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert collect_tuples(queries.byte_pair_digests(spark, corpus_dir)) == expected


def test_encodes_arbitrary_code_points_and_long_pieces(spark, ranks, library):
    code_points = [
        code_point for code_point in range(0x32000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " a".join(map(chr, random.Random(0).sample(code_points, 30_000))),
        "ab" * 40_000,
        " " * 20_000 + "x",
    ]
    actual = collect_tuples(
        encode_texts(documents(spark, texts), ranks), "doc_id", "ids"
    )
    assert actual == list(enumerate(map(library.encode_ordinary, texts)))


def test_dirty_rows_round_trip_with_correct_token_offsets(spark, ranks):
    rows = collect_rows(
        decode_ids(
            encode_texts(make_dirty_docs(documents(spark, EDGE_CASE_TEXTS)), ranks),
            ranks,
        )
    )
    assert len(rows) == 3 * len(EDGE_CASE_TEXTS)
    for row in rows:
        text_bytes = (row["text"] or "").encode()
        assert (row["decoded"], row["size"]) == (text_bytes, "extra")
        assert [
            ranks[text_bytes[start:end]]
            for start, end in pairwise([*row["offsets"], len(text_bytes)])
        ] == row["ids"]


def test_replaces_invalid_utf8_bytes(spark, ranks):
    # The malformed text is synthetic test data.
    malformed_docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert collect_tuples(
        decode_ids(encode_texts(malformed_docs, ranks), ranks), "decoded"
    ) == [("a\ufffdb".encode(),)]


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [None, [], [ranks[b"a"]], [ranks[b"a"], -1], [10**6], [None]]
    decoded = decode_ids(
        spark.createDataFrame(
            list(enumerate(id_lists)), "n INT, ids ARRAY<INT>"
        ).coalesce(1),
        ranks,
    )
    assert [value for _, value in collect_tuples(decoded, "n", "decoded")] == [
        b"",
        b"",
        b"a",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(("max_bytes", "calls"), [(10**6, 3), (0, 4)])
def test_cache_reencodes_piece_only_after_eviction(max_bytes, calls):
    cache_misses = []
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces) or list(map(list, pieces)), max_bytes
    )
    for _ in range(2):
        ids = cache.ids(pa.array([b"ab", b"", b"ab", b"c"]), np.array([0, 0, 3, 4]))
        assert ids.to_pylist() == [[], [97, 98, 97, 98], [99]]
    assert len(cache_misses) == calls


def test_empty_table(spark, empty_corpus):
    assert collect_rows(queries.byte_pair_digests(spark, empty_corpus)) == []
