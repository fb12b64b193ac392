"""Deduplicate repeated word sequences using prefix doubling.

A window can repeat only if both of its halves do, so only the first level scans every position in
the corpus. Each later level joins pairs of repeated windows from the previous level without rereading
the texts, and the search stops when no repeats remain. Windows are compared by 64-bit hashes of their words.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import combine_hashes, mix64, concat_ranges, run_offsets
from wattloom.llm.corpus import deduplicate_by_doc_id, count_text_bytes, working_tables
from wattloom.llm.packing import BLOCK_SCHEMA, Buckets, count_records
from wattloom.llm.spans import (
    SPAN_SCHEMA,
    remove_word_spans,
    merge_spans,
    group_spans_by_document,
)
from wattloom.llm.texts import TextBatch, map_texts
from wattloom.session import Stage, staged

BUCKET_WINDOWS = 1_000_000

_BYTES_PER_WORD = 5
_WINDOW_DTYPE = np.dtype(
    [
        ("name", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("bucket", "u4"),
        ("seen", "u1"),
    ]
)
_ONCE, _FIRST_OF_SEVERAL, _LATER = range(3)


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    first_length: int = 5,
    bucket_windows: int = BUCKET_WINDOWS,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position, and are matched against the original
    input. The initial length is `window` halved as often as possible while staying at least `first_length`.

    Replaces `text` with the remaining words, joined by single spaces. Adds `n_words`, `n_removed` and `removed`
    (spans of word indices), overwriting columns with those names. Null or empty texts have no words, and texts
    shorter than the window lose none. Among identical texts, the one with the smallest id keeps its words. Rows
    with a null id are dropped, and duplicate rows count once. Empty input returns an empty result.
    """
    if min(window, first_length) < 1:
        raise ValueError("a window needs at least one word")
    lengths = [window]
    while lengths[0] >= 2 * first_length:
        lengths.insert(0, (lengths[0] + 1) // 2)

    def emit_duplicate_spans(windows: np.ndarray) -> Iterator[pa.RecordBatch]:
        duplicates = windows.compress(windows["seen"] == _LATER)
        spans = merge_spans(
            duplicates["doc_id"], duplicates["start"], duplicates["start"] + window
        )
        yield pa.record_batch(list(spans), ["doc_id", "start", "end"])

    docs = deduplicate_by_doc_id(docs)
    with working_tables(docs.sparkSession) as stage:
        *_, (_, buckets, repeats_df) = _iter_doubling_levels(
            docs, lengths, bucket_windows, stage
        )
        spans = staged(
            group_spans_by_document(
                buckets.gather(repeats_df, emit_duplicate_spans, SPAN_SCHEMA)
            )
        )
    return remove_word_spans(docs, spans)


def find_longest_repeats(
    docs: DataFrame, first_length: int = 5, bucket_windows: int = BUCKET_WINDOWS
) -> DataFrame:
    """Return each document's `repeat_length`, to help choose a window size.

    The length doubles from `first_length` until no repeats remain. `repeat_length` is the largest such length at
    which one of the document's windows occurs again anywhere in the corpus. Documents without repeats are omitted.
    """

    def emit_doc_ids(windows: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"doc_id": np.unique(windows["doc_id"])})

    lengths = (first_length << level for level in count())
    with working_tables(docs.sparkSession) as stage:
        level_dfs = [
            buckets.gather(repeats_df, emit_doc_ids, "doc_id BIGINT").withColumn(
                "length", F.lit(length)
            )
            for length, buckets, repeats_df in _iter_doubling_levels(
                deduplicate_by_doc_id(docs), lengths, bucket_windows, stage
            )
        ]
        return staged(
            reduce(DataFrame.union, level_dfs)
            .groupBy("doc_id")
            .agg(F.max("length").alias("repeat_length"))
        )


def _iter_doubling_levels(
    docs: DataFrame, lengths: Iterable[int], bucket_windows: int, stage: Stage
) -> Iterator[tuple[int, Buckets, DataFrame]]:
    """Yield the repeated windows of each length, bucketed by document. Stop after the first empty level."""
    n_candidates = count_text_bytes(docs) / _BYTES_PER_WORD
    previous_level = None
    for length in lengths:
        buckets = Buckets.sized(_WINDOW_DTYPE, n_candidates, bucket_windows)
        if previous_level:
            half_length, half_buckets, halves = previous_level
            candidates_df = half_buckets.gather(
                halves,
                partial(_double_windows, buckets, length - half_length),
                BLOCK_SCHEMA,
            )
        else:
            candidates_df = map_texts(
                docs, partial(_emit_windows, buckets, length), BLOCK_SCHEMA
            )
        repeats_df = stage(
            buckets.gather(
                candidates_df, partial(_find_repeated_windows, buckets), BLOCK_SCHEMA
            )
        )
        yield (previous_level := (length, buckets, repeats_df))
        if not (n_candidates := count_records(repeats_df)):
            return


def _emit_windows(
    buckets: Buckets, length: int, doc_ids: np.ndarray, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    hashes, doc_indices, starts = TextBatch(texts).shingles(length)
    return _route_for_comparison(
        buckets,
        buckets.records(name=hashes, doc_id=doc_ids[doc_indices], start=starts),
        hashes,
    )


def _double_windows(
    buckets: Buckets, distance: int, halves: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Merge each pair of repeated windows that start `distance` words apart in a document into one window."""
    positions = (np.unique(halves["doc_id"], return_inverse=True)[1] << 32) + halves[
        "start"
    ]
    order = np.argsort(positions)
    positions = positions[order]
    right_indices = np.minimum(
        np.searchsorted(positions, positions + distance), len(positions) - 1
    )
    has_match = positions[right_indices] == positions + distance
    left = halves.take(order[has_match])
    right_hashes = halves["name"][order[right_indices[has_match]]]
    windows = buckets.records(
        name=combine_hashes(left["name"], right_hashes),
        doc_id=left["doc_id"],
        start=left["start"],
    )
    # Bucket by a second hash, so the effective hash width grows with the corpus size.
    return _route_for_comparison(
        buckets, windows, combine_hashes(right_hashes, left["name"])
    )


def _route_for_comparison(
    buckets: Buckets, windows: np.ndarray, hashes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Bucket a window's first occurrence in the batch by hash and the rest by document, to avoid hot-key skew."""
    _mark_repeats(windows)
    windows["bucket"] = (
        np.where(windows["seen"] == _LATER, mix64(windows["doc_id"]), hashes)
        % buckets.count
    )
    return buckets.pack(windows)


def _find_repeated_windows(
    buckets: Buckets, windows: np.ndarray
) -> Iterator[pa.RecordBatch]:
    _mark_repeats(windows)
    repeats = windows.compress(windows["seen"] != _ONCE)
    repeats["bucket"] = mix64(repeats["doc_id"]) % buckets.count
    return buckets.pack(repeats)


def _mark_repeats(windows: np.ndarray) -> None:
    """Update `seen` in place to flag each repeated window as a first or later occurrence."""
    order = np.argsort(windows["name"])
    offsets = run_offsets(windows["name"][order])
    duplicate_groups = np.flatnonzero(np.diff(offsets) > 1)
    sizes = offsets[duplicate_groups + 1] - offsets[duplicate_groups]
    rows = order[concat_ranges(offsets[duplicate_groups], sizes)]
    group_starts = np.cumsum(sizes) - sizes
    is_first = np.ones(len(rows), bool)
    for field in ("doc_id", "start"):
        values = np.where(
            is_first, windows[field][rows], np.iinfo(_WINDOW_DTYPE[field]).max
        )
        is_first &= values == np.repeat(
            np.minimum.reduceat(values, group_starts), sizes
        )
    windows["seen"][rows] = np.maximum(
        windows["seen"][rows], np.where(is_first, _FIRST_OF_SEVERAL, _LATER)
    )
