"""Tests for document fingerprinting with closed syncmers."""

from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from tests.support import collect_rows, collect_tuples
from wattloom.llm.syncmers import (
    compare_fingerprints,
    fingerprint,
    fingerprint_documents,
    locate_passages,
    read_anchors,
)


def reference_anchors(text, k=32, s=4):
    """Return each anchor's bytes keyed by byte offset, computed directly from the definition."""
    data = (text or "").encode()
    smer_hashes = [
        int.from_bytes(data[pos : pos + s], "little") * 0x9E3779B97F4A7C15 % 2**64 >> 32
        for pos in range(len(data))
    ]
    windows = (smer_hashes[pos : pos + k - s + 1] for pos in range(len(data) - k + 1))
    syncmer_offsets = (
        pos
        for pos, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    )
    return {
        pos: data[pos : pos + k]
        for pos in sorted({0, *syncmer_offsets, max(len(data) - k, 0)})
    }


def run_comparison(spark, pairs):
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n INT, a STRING, b STRING"
    ).coalesce(2)
    matches_df = pairs_df.select(
        "n", compare_fingerprints(fingerprint("a"), fingerprint("b")).alias("match")
    ).select("n", "match.*")
    return [row[1:] for row in collect_tuples(matches_df)]


def run_locate_passages(spark, passages, docs):
    passages_df = make_dirty_docs(documents(spark, passages)).withColumnRenamed(
        "doc_id", "passage_id"
    )
    return collect_tuples(locate_passages(passages_df, docs))


@pytest.mark.parametrize(("k", "s"), [(32, 4), (9, 8), (128, 1)])
def test_anchors_match_reference_for_every_dirty_row(spark, k, s):
    rows = collect_tuples(
        make_dirty_docs(documents(spark, EDGE_CASE_TEXTS)).select(
            "text", fingerprint("text", k, s).alias("print")
        )
    )
    assert len(rows) == 3 * len(EDGE_CASE_TEXTS) and len(set(rows)) == len(
        set(EDGE_CASE_TEXTS.values())
    )
    hash_kmer_pairs = set()
    for text, encoded_fingerprint in set(rows):
        (_, hashes, offsets), expected = read_anchors(
            pa.array([encoded_fingerprint])
        ), reference_anchors(text, k, s)
        assert offsets.tolist() == list(expected)
        hash_kmer_pairs.update(zip(hashes.tolist(), expected.values()))
    assert (
        len(hash_kmer_pairs)
        == len(dict(hash_kmer_pairs))
        == len({kmer for _, kmer in hash_kmer_pairs})
    )


def test_similarity_is_jaccard_index_of_anchor_sets(spark):
    texts = [text for text in EDGE_CASE_TEXTS.values() if len(text or "") < 1000]
    pairs = [(a, b) for a in texts for b in texts]
    anchor_sets = {text: set(reference_anchors(text).values()) for text in texts}
    expected = [
        len(anchor_sets[a] & anchor_sets[b]) / len(anchor_sets[a] | anchor_sets[b])
        for a, b in pairs
    ]
    assert [similarity for similarity, _, _ in run_comparison(spark, pairs)] == expected


def test_detects_offset_of_shifted_passage(spark):
    passage = generate_text(1, 200)
    prefix = generate_text(2, 77)
    pairs = (passage, prefix + passage), (prefix + passage, passage), (passage, prefix)
    forward, backward, unrelated = run_comparison(spark, pairs)
    assert forward[1] == -backward[1] == len(prefix.encode())
    assert forward[2] >= len(reference_anchors(passage)) - 1
    assert unrelated == (0.0, None, 0)


def test_any_single_character_substitution_changes_fingerprint(spark):
    text = generate_text(3, 40)
    variants = [f"{text[:pos]}#{text[pos + 1 :]}" for pos in range(len(text))]
    assert (
        documents(spark, [text, *variants])
        .select(fingerprint("text"))
        .distinct()
        .count()
        == len(text) + 1
    )


def test_compares_every_dirty_row_with_its_version_columns(spark):
    docs = make_dirty_docs(documents(spark, EDGE_CASE_TEXTS)).selectExpr(
        "*", "text AS same", "'else' AS other", "1 AS same_match"
    )
    matched_df = fingerprint_documents(docs, ["same", "other"])
    result = matched_df.selectExpr(
        "fingerprint = same_fingerprint", "same_match.likeness", "other_match.likeness"
    )
    assert collect_tuples(result.toDF("equal", "same", "other")) == [
        (True, 1, 0)
    ] * 3 * len(EDGE_CASE_TEXTS)
    assert fingerprint_documents(docs).columns == [*docs.columns, "fingerprint"]


def test_locate_passages_matches_brute_force_on_dirty_rows(spark):
    anchors_by_id = {
        key: reference_anchors(text)
        for key, text in EDGE_CASE_TEXTS.items()
        if len((text or "").encode()) >= 32
    }
    hits = defaultdict(list)
    for passage_id, passage_anchors in anchors_by_id.items():
        first_offsets = {kmer: pos for pos, kmer in reversed(passage_anchors.items())}
        for doc_id, doc_anchors in anchors_by_id.items():
            for pos in (
                pos for pos, kmer in doc_anchors.items() if kmer in first_offsets
            ):
                hits[passage_id, doc_id, pos - first_offsets[doc_anchors[pos]]].append(
                    pos
                )
    expected = [
        (*ids, offsets[0], offsets[-1] + 32, offsets[0] - shift, len(offsets))
        for (*ids, shift), offsets in hits.items()
        if len(offsets) > 1
    ]
    assert run_locate_passages(
        spark, EDGE_CASE_TEXTS, make_dirty_docs(documents(spark, EDGE_CASE_TEXTS))
    ) == sorted(expected)


def test_locates_every_substring_of_guaranteed_match_length(spark):
    passage = generate_text(7, 150).replace("ö", "o")
    length = 32 + 2 * (32 - 4)
    texts = {
        pos: f"{'<' * 40}{passage[pos : pos + length]}{'>' * 40}"
        for pos in range(len(passage) - length)
    }
    matches = run_locate_passages(spark, [passage], documents(spark, texts))
    assert [doc_id for _, doc_id, *_ in matches] == list(texts)
    assert all(
        passage[pos:].startswith(texts[doc_id][start:end])
        for _, doc_id, start, end, pos, _ in matches
    )


def test_null_fingerprints_and_empty_tables(spark):
    nulls_df = spark.createDataFrame([(None, None)], "a STRING, b STRING")
    assert collect_rows(nulls_df.select(compare_fingerprints("a", "b").alias("m"))) == [
        {"m": {"likeness": 0, "shift": None, "aligned": 0}}
    ]
    assert collect_rows(documents(spark, []).select(fingerprint("text"))) == []
    assert collect_rows(fingerprint_documents(documents(spark, []), ["lang"])) == []
    assert (
        run_locate_passages(spark, [], documents(spark, ["a" * 99]))
        == run_locate_passages(spark, ["a" * 99], documents(spark, []))
        == []
    )
