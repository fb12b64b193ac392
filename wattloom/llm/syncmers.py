"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (k consecutive bytes) is a closed syncmer if its minimum-hash s-mer is its first or its last. Selection
depends only on the k-mer, so a passage has the same anchors (selected k-mers) in any context, and every window of
k - s consecutive k-mers contains at least one. A fingerprint is the Base64-encoded sequence of a text's anchors:
one byte for the distance from the previous anchor and five bytes of hash per anchor.

`fingerprint_documents` compares text columns within a row. `locate_passages` joins a set of passages to a corpus
on their anchors and returns the document and position of each match.
"""

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    from_binaries,
    hash_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    sliding_min,
    to_binaries,
)
from wattloom.llm.corpus import deduplicate_by_doc_id, with_bitmap_match
from wattloom.llm.texts import TextBatch, batch_slices, map_texts, make_text_udf
from wattloom.session import staged

_HASH_BITS = 40
_ANCHOR_BYTES, _ANCHOR_CHARACTERS = 6, 8
_SCAN_BYTES = 2**16


def fingerprint_documents(
    docs: DataFrame, versions: Sequence[str] = (), k: int = 32, s: int = 4
) -> DataFrame:
    """Add a `fingerprint` column for `text` and compare it with other versions of the text, without a shuffle.

    For each text column in `versions`, adds `<name>_fingerprint` and `<name>_match` (see `compare_fingerprints`).
    Null text is treated as empty. All rows are processed, including duplicates and regardless of id.
    Existing columns with the same names are overwritten. Empty input returns an empty result.
    """
    fingerprint_cols = {
        f"{name}_fingerprint": fingerprint(name, k, s) for name in versions
    }
    match_cols = {
        f"{name}_match": compare_fingerprints("fingerprint", f"{name}_fingerprint")
        for name in versions
    }
    return docs.withColumns(
        {"fingerprint": fingerprint("text", k, s), **fingerprint_cols}
    ).withColumns(match_cols)


def locate_passages(
    passages: DataFrame, docs: DataFrame, min_anchors: int = 2, k: int = 32, s: int = 4
) -> DataFrame:
    """Find full or partial occurrences of each passage (`passage_id`, `text`) in the documents.

    Shared anchors with the same shift between the two texts form one match. Each match has `passage_id`, `doc_id`,
    `n_anchors`, the byte range `start` to `end` that the anchors span in the document, and `passage_start`.
    A common substring of k + min_anchors * (k - s) bytes has enough anchors to be detected. Only the first
    occurrence of an anchor within a passage is used, which keeps the cost linear for repetitive texts.

    Texts shorter than k bytes, including null and empty ones, never match. In both inputs, rows with a null id
    are dropped, rows are deduplicated, and other columns are ignored. Empty input returns an empty result.
    """
    _validate_lengths(k, s)
    queries = _anchor_rows(passages.selectExpr("passage_id AS doc_id", "text"), k, s)
    queries = queries.groupBy(F.col("doc_id").alias("passage_id"), "anchor").agg(
        F.min("place").alias("passage_place")
    )
    queries = staged(queries)
    hits = (
        with_bitmap_match(_anchor_rows(docs, k, s), queries, "anchor")
        .filter("is_suspect")
        .join(queries, "anchor")
    )
    matches = hits.groupBy(
        "passage_id", "doc_id", F.expr("place - passage_place AS shift")
    ).agg(
        F.min("place").alias("start"),
        (F.max("place") + k).alias("end"),
        F.min("passage_place").alias("passage_start"),
        F.count("*").alias("n_anchors"),
    )
    return matches.filter(F.col("n_anchors") >= min_anchors).drop("shift")


def fingerprint(text: Column | str, k: int = 32, s: int = 4) -> Column:
    """Compute the fingerprint of each full text. About one in (k - s + 1) / 2 k-mers is an anchor.

    The first and last k-mers are always anchors, so every byte is covered. A text shorter than k bytes forms
    a single anchor, and null text is treated as empty. Equal texts have equal fingerprints. The result depends on
    no other row or column, so null ids, duplicate rows, extra columns and empty inputs need no special handling.
    """
    _validate_lengths(k, s)

    def encode(batch: pa.Array) -> pa.Array:
        hashes, positions, offsets = _anchors(batch, k, s)
        deltas = np.diff(positions, prepend=0).astype(np.uint64)
        deltas[offsets[:-1]] = 0
        packed = (
            (hashes << 8 | deltas)
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :_ANCHOR_BYTES]
        )
        encoded = np.frombuffer(base64.b64encode(packed.tobytes()), np.uint8)
        return to_binaries(encoded, offsets * _ANCHOR_CHARACTERS).view(pa.string())

    return make_text_udf(encode, "STRING")(text)


def compare_fingerprints(left: Column | str, right: Column | str) -> Column:
    """Compare two fingerprints and return a struct of `likeness`, `shift` and `aligned`.

    `likeness` is the Jaccard similarity of the anchor sets, from 0 to 1. `shift` is the most frequent byte offset
    (right minus left) between first occurrences of shared anchors, with ties going to the smallest; `aligned` counts
    the anchors with that shift. If none are shared or a fingerprint is null, `likeness` is 0 and `shift` is null.
    """

    def compare_batch(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _match_fingerprints(lefts[rows], rights[rows])
                for rows in batch_slices(lefts)
            ]
        )

    return F.arrow_udf(compare_batch, "likeness DOUBLE, shift BIGINT, aligned BIGINT")(
        left, right
    )


def read_anchors(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode fingerprints into each anchor's row index, hash, and byte position in its text."""
    encoded, offsets = from_binaries(fingerprints)
    offsets = offsets // _ANCHOR_CHARACTERS
    data = np.frombuffer(base64.b64decode(encoded.tobytes()) + bytes(8), np.uint8)
    packed = (
        sliding_uint64_view(data)[::_ANCHOR_BYTES][: offsets[-1]]
        & LOW_BYTE_MASKS[_ANCHOR_BYTES]
    )
    hashes, deltas = np.divmod(packed.view(np.int64), 256)
    row_indices = offsets_to_parent_indices(offsets)
    positions = lengths_to_offsets(deltas)
    return row_indices, hashes, positions[1:] - positions[offsets[row_indices]]


def _validate_lengths(k: int, s: int) -> None:
    if not (1 <= s <= 8 and s < k <= 128):
        raise ValueError("s must lie between 1 and 8, and k between s + 1 and 128")


def _anchor_rows(docs: DataFrame, k: int, s: int) -> DataFrame:
    """Return one row per anchor with its `doc_id`, full 64-bit hash (`anchor`) and byte position (`place`)."""

    def extract_anchors(
        doc_ids: np.ndarray, batch: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        hashes, positions, offsets = _anchors(batch, k, s)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[offsets_to_parent_indices(offsets)],
                "anchor": hashes.view(np.int64),
                "place": positions,
            }
        )

    eligible_docs = deduplicate_by_doc_id(docs.select("doc_id", "text")).filter(
        F.octet_length("text") >= k
    )
    return map_texts(
        eligible_docs, extract_anchors, "doc_id BIGINT, anchor BIGINT, place BIGINT"
    )


def _anchors(
    batch: pa.Array, k: int, s: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hashes, their byte positions within each text, and the per-text offsets into both arrays."""
    texts = TextBatch(batch, margin=k + 8)
    positions = _anchor_positions(texts, k, s)
    offsets = np.append(np.searchsorted(positions, texts.starts), len(positions))
    row_indices = offsets_to_parent_indices(offsets)
    hashes = hash_slices(
        texts.data, positions, np.minimum(positions + k, texts.ends[row_indices])
    )
    return hashes, positions - texts.starts[row_indices], offsets


def _anchor_positions(texts: TextBatch, k: int, s: int) -> np.ndarray:
    windows = sliding_uint64_view(texts.data)
    is_anchor = np.zeros(len(texts.data), bool)
    for start in range(0, texts.ends[-1], _SCAN_BYTES):
        end = min(start + _SCAN_BYTES, texts.ends[-1])
        smer_hashes = (
            ((windows[start : end + k - s] & LOW_BYTE_MASKS[s]) * GOLDEN_GAMMA) >> 32
        ).astype(np.uint32)
        is_anchor[start:end] = np.minimum(
            smer_hashes[: s - k], smer_hashes[k - s :]
        ) == sliding_min(smer_hashes, k - s + 1)
    is_anchor[texts.ends[:, None] - np.arange(k)] = is_anchor[: texts.starts[0]] = False
    is_anchor[texts.starts] = is_anchor[np.maximum(texts.ends - k, texts.starts)] = True
    return np.flatnonzero(is_anchor)


def _first_anchor_positions(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct anchor keys (row index in the high bits, hash in the low) and their first positions."""
    row_indices, hashes, positions = read_anchors(fingerprints)
    keys = row_indices << _HASH_BITS | hashes
    order = np.argsort(keys)
    group_starts = run_offsets(keys[order])[:-1]
    return keys[order[group_starts]], np.minimum.reduceat(
        positions[order], group_starts
    )


def _match_fingerprints(lefts: pa.Array, rights: pa.Array) -> pa.StructArray:
    (left_keys, left_pos), (right_keys, right_pos) = _first_anchor_positions(
        lefts
    ), _first_anchor_positions(rights)
    common, left_idx, right_idx = np.intersect1d(
        left_keys, right_keys, assume_unique=True, return_indices=True
    )
    n_left, n_right, n_common = (
        np.bincount(keys >> _HASH_BITS, minlength=len(lefts))
        for keys in (left_keys, right_keys, common)
    )
    similarity = n_common / np.maximum(n_left + n_right - n_common, 1)

    shift_keys = (
        (common >> _HASH_BITS << 32) + 2**31 + right_pos[right_idx] - left_pos[left_idx]
    )
    candidates, counts = np.unique(shift_keys, return_counts=True)
    order = np.lexsort((-counts, candidates >> 32))
    mode_idx = order[run_offsets(candidates >> 32)[:-1]]
    rows, shifts, aligned = candidates[mode_idx] >> 32, *np.zeros(
        (2, len(lefts)), np.int64
    )
    shifts[rows], aligned[rows] = (candidates[mode_idx] & 0xFFFFFFFF) - 2**31, counts[
        mode_idx
    ]
    fields = [similarity, pa.array(shifts, mask=aligned == 0), aligned]
    return pa.StructArray.from_arrays(fields, ["likeness", "shift", "aligned"])
