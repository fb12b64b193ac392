"""Exact substring deduplication across documents, using a sparse, distributed suffix array.

1. Each window of `min_length` bytes selects an *anchor* (minimizer): the position of its `anchor_length`-byte
   substring with the smallest hash. Identical windows select the same offset, and adjacent windows usually share
   an anchor, so only the suffixes at anchors need sorting. Each stores the bytes of the windows that selected it.
2. Suffixes are range-partitioned into equal-sized buckets using sampled bounds. A hash of the position breaks
   ties, which avoids skew by spreading the copies of a very frequent passage over many buckets.
3. Each bucket is sorted by multikey quicksort. The longest common prefixes (LCPs) of adjacent suffixes, forward
   and backward from the anchor, identify equal windows.
4. A window whose suffix shares a prefix with a range bound may have duplicates in other buckets. Each bucket
   reports its first document for such a window, and these are compared across buckets.

Hashes are used only to choose anchors and buckets; every match is verified on the actual bytes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    combine_hashes,
    sliding_uint64_view,
    mix64,
    run_offsets,
    sliding_min,
    to_binaries,
)
from wattloom.llm.corpus import (
    deduplicate_by_doc_id,
    with_file_compaction,
    count_text_bytes,
    working_tables,
)
from wattloom.llm.packing import BLOCK_SCHEMA, Buckets
from wattloom.llm.spans import SPAN_SCHEMA, remove_byte_spans, group_spans_by_document
from wattloom.llm.suffix_sort import (
    common_prefix_lengths,
    multikey_quicksort,
    lcp_array,
)
from wattloom.llm.texts import TextBatch, map_texts
from wattloom.session import Stage, staged

BUCKET_SUFFIXES = 200_000

# Caps the number of range bounds, which are broadcast to every task. Beyond this, buckets get larger instead.
MAX_BUCKETS = 2**21

_SAMPLES_PER_BUCKET = 64
_SCAN_BYTES = 2**16
_PACK_SUFFIXES = 2**18
_MATCH_SCHEMA = f"{SPAN_SCHEMA}, undecided BINARY"


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 50,
    anchor_length: int = 16,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs in a document with a smaller id.

    Matches are computed on the original input and never cross document boundaries; repeats within a single
    document are kept. `anchor_length` and `bucket_suffixes` affect only performance.

    Adds `n_bytes`, `n_removed`, `removed` (the merged spans) and `kept_bytes`, overwriting columns with the same
    names. `text` is replaced with the kept bytes, dropping any partial UTF-8 characters at span boundaries.
    A null text is treated as empty, and a text shorter than `min_length` is unchanged. Among identical texts,
    the one with the smallest id is kept. Rows with a null id are dropped, and repeated rows are deduplicated.
    Empty input returns an empty result.
    """
    if min(min_length, anchor_length) < 1:
        raise ValueError("passages and anchors need at least one byte")
    layout = _SuffixLayout(min_length, min(anchor_length, min_length))
    docs = deduplicate_by_doc_id(docs)
    n_bytes = count_text_bytes(docs)
    n_suffixes = n_bytes * 2 / (layout.lead + 2)
    bucket_suffixes = max(bucket_suffixes, math.ceil(n_suffixes / MAX_BUCKETS))
    buckets = Buckets.sized(
        layout.layout, n_suffixes, bucket_suffixes, layout.in_windows
    )

    with working_tables(docs.sparkSession) as stage:
        range_bounds = docs.sparkSession.sparkContext.broadcast(
            _sample_range_bounds(docs, layout, n_suffixes, buckets.count, stage)
        )

        def partition_suffixes(
            doc_ids: np.ndarray, texts: pa.Array
        ) -> Iterator[pa.RecordBatch]:
            for suffixes in layout.suffixes(doc_ids, texts):
                suffixes["bucket"] = np.searchsorted(
                    range_bounds.value, layout.sort_keys(suffixes)
                )
                yield from buckets.pack(suffixes)

        def find_matches(suffixes: np.ndarray) -> Iterator[pa.RecordBatch]:
            bucket = int(suffixes["bucket"][0])
            bounds = range_bounds.value[max(bucket - 1, 0) : bucket + 1]
            return _search_bucket(
                layout, suffixes, bounds.view(np.uint8).reshape(-1, bounds.itemsize)
            )

        matches = stage(
            buckets.gather(
                map_texts(docs, partition_suffixes, BLOCK_SCHEMA),
                find_matches,
                _MATCH_SCHEMA,
            )
        )
        within_bucket = matches.filter("undecided IS NULL")
        undecided = matches.filter("undecided IS NOT NULL")
        first_docs = with_file_compaction(stage, n_bytes)(
            undecided.groupBy("undecided").agg(F.min("doc_id").alias("first_doc_id"))
        )
        cross_bucket = (
            undecided.join(first_docs, "undecided")
            .filter("doc_id > first_doc_id")
            .select(*within_bucket.columns)
        )
        spans = with_file_compaction(staged, n_bytes)(
            group_spans_by_document(within_bucket.union(cross_bucket))
        )
    return remove_byte_spans(docs, spans)


class _SuffixLayout:
    """Record layout and extraction of suffixes for windows of `window` bytes and anchors of `anchor` bytes.

    A window starts up to `lead` bytes before its anchor. A suffix's windows start `min_lead` to `max_lead` bytes
    before its anchor position (`place`), and its `context` is zeroed outside those windows.
    """

    def __init__(self, window: int, anchor: int):
        self.window = window
        self.anchor = anchor
        self.lead = window - anchor
        lead_dtype = np.min_scalar_type(self.lead)
        fields = [
            ("bucket", "u4"),
            ("doc_id", "i8"),
            ("place", "i4"),
            ("min_lead", lead_dtype),
            ("max_lead", lead_dtype),
        ]
        self.layout = np.dtype([*fields, ("context", "u1", (self.lead + window,))])
        relative_offsets = np.arange(-self.lead, window)
        leads = np.arange(self.lead + 1)[:, None]
        self._from_start = relative_offsets >= -leads
        self._before_end = relative_offsets < window - leads

    def in_windows(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a mask of the context bytes covered by each suffix's windows."""
        return self._from_start.take(suffixes["max_lead"], 0) & self._before_end.take(
            suffixes["min_lead"], 0
        )

    def ahead(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the forward context, starting at the anchor's first byte."""
        return suffixes["context"][:, self.lead :]

    def behind(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the backward context, reading in reverse from the anchor's last byte."""
        return suffixes["context"][:, self.window - 1 :: -1]

    def sort_keys(self, suffixes: np.ndarray) -> np.ndarray:
        """Build a byte-string sort key for each suffix from its leading bytes and a hash tie-breaker."""
        tie_breakers = (
            mix64(combine_hashes(mix64(suffixes["doc_id"]), suffixes["place"]))
            .view(np.uint8)
            .reshape(-1, 8)
        )
        return (
            np.hstack([self.ahead(suffixes), tie_breakers])
            .view(f"S{self.window + 8}")
            .ravel()
        )

    def suffixes(
        self, doc_ids: np.ndarray, batch: pa.Array, sample_divisor: int = 1
    ) -> Iterator[np.ndarray]:
        """Yield a batch's suffix records in bounded chunks, sampling about one in `sample_divisor`."""
        texts = TextBatch(batch, margin=self.window + 8)
        anchors, first, last = np.hstack(list(self._anchors(texts)))
        doc_indices = np.searchsorted(texts.starts, anchors, "right") - 1
        first = np.maximum(first, texts.starts[doc_indices])
        last = np.minimum(last, texts.ends[doc_indices] - self.window)
        positions = anchors - texts.starts[doc_indices]
        selected = np.flatnonzero(
            (first <= last)
            & (
                combine_hashes(mix64(doc_ids)[doc_indices], positions) % sample_divisor
                == 0
            )
        )
        contexts = sliding_window_view(texts.data, self.lead + self.window)
        for start in range(0, len(selected), _PACK_SUFFIXES):
            rows = selected[start : start + _PACK_SUFFIXES]
            suffixes = np.zeros(len(rows), self.layout)
            suffixes["doc_id"], suffixes["place"] = (
                doc_ids[doc_indices[rows]],
                positions[rows],
            )
            suffixes["min_lead"], suffixes["max_lead"] = (
                anchors[rows] - last[rows],
                anchors[rows] - first[rows],
            )
            suffixes["context"] = contexts[anchors[rows] - self.lead] * self.in_windows(
                suffixes
            ).view(np.uint8)
            yield suffixes

    def _anchors(self, texts: TextBatch) -> Iterator[np.ndarray]:
        """Yield each anchor with the starts of the first and last windows that selected it, in cache-sized chunks."""
        uint64_view = sliding_uint64_view(texts.data)
        for start in range(texts.starts[0], texts.ends[-1] + 1, _SCAN_BYTES):
            size = min(_SCAN_BYTES, texts.ends[-1] + 1 - start) + self.lead
            hashes = np.full(size, GOLDEN_GAMMA)
            for offset in range(0, self.anchor, 8):
                hashes ^= (
                    uint64_view[start + offset : start + offset + size]
                    & LOW_BYTE_MASKS[min(8, self.anchor - offset)]
                )
                hashes *= GOLDEN_GAMMA
            # Pack the position into the low 32 bits, so the minimum also gives its position and the leftmost wins ties.
            packed = hashes & ~LOW_BYTE_MASKS[4] | np.arange(size, dtype=np.uint64)
            minimizers = sliding_min(packed, self.lead + 1)
            runs = run_offsets(minimizers)
            yield start + np.stack(
                [
                    (minimizers[runs[:-1]] & LOW_BYTE_MASKS[4]).astype(np.int64),
                    runs[:-1],
                    runs[1:] - 1,
                ]
            )


def _sample_range_bounds(
    docs: DataFrame,
    layout: _SuffixLayout,
    n_suffixes: float,
    n_buckets: int,
    stage: Stage,
) -> np.ndarray:
    """Return up to `n_buckets - 1` range bounds, evenly spaced in a corpus-wide sample of suffix sort keys."""
    sample_divisor = max(1, int(n_suffixes / n_buckets / _SAMPLES_PER_BUCKET))

    def sample_keys(doc_ids: np.ndarray, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        for suffixes in layout.suffixes(doc_ids, texts, sample_divisor):
            yield pa.record_batch(
                {
                    "key": to_binaries(
                        layout.sort_keys(suffixes), np.arange(len(suffixes) + 1)
                    )
                }
            )

    sample = stage(map_texts(docs, sample_keys, "key BINARY"))
    stride = sample.count() // n_buckets + 1
    sorted_sample = sample.repartitionByRange(
        n_buckets // 1024 + 1, "key"
    ).sortWithinPartitions("key")
    boundary_rows = sorted_sample.filter(
        F.monotonically_increasing_id() % stride == stride - 1
    ).collect()
    keys = np.array([bytes(row.key) for row in boundary_rows], f"S{layout.window + 8}")
    return keys[
        np.linspace(0, len(keys) - 1, min(len(keys), n_buckets - 1)).round().astype(int)
    ]


def _search_bucket(
    layout: _SuffixLayout, suffixes: np.ndarray, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that need a cross-bucket check, and the spans duplicating an earlier document in this bucket."""

    def max_lcp_with_bounds(strings: np.ndarray) -> np.ndarray:
        return np.max(
            [
                np.zeros(len(strings), int),
                *(common_prefix_lengths(strings, key[:-8]) for key in bounds),
            ],
            axis=0,
        )

    def max_adjacent_lcp(strings: np.ndarray) -> np.ndarray:
        lcp = lcp_array(strings)
        return np.maximum(lcp[:-1], lcp[1:])

    # Keep a suffix only if it may match across a bucket boundary, or its best forward and backward matches span a window.
    suffixes = suffixes.take(multikey_quicksort(layout.ahead(suffixes)))
    max_forward = max_adjacent_lcp(layout.ahead(suffixes))
    boundary_lcp = max_lcp_with_bounds(layout.ahead(suffixes))
    at_boundary = boundary_lcp + suffixes["max_lead"] >= layout.window
    rows = np.flatnonzero(
        at_boundary | (max_forward + suffixes["max_lead"] >= layout.window)
    )
    rows = rows[multikey_quicksort(layout.behind(suffixes.take(rows)))]
    max_backward = max_adjacent_lcp(layout.behind(suffixes.take(rows)))
    backward_order = rows[
        at_boundary[rows]
        | (max_forward[rows] + max_backward - layout.anchor >= layout.window)
    ]

    backward_rank = np.argsort(backward_order)
    backward_lcp = lcp_array(layout.behind(suffixes.take(backward_order)))[:-1]
    suffixes, boundary_lcp = (
        suffixes.take(backward_order[backward_rank]),
        boundary_lcp[backward_order[backward_rank]],
    )
    forward_lcp = lcp_array(layout.ahead(suffixes))[:-1]
    doc_ids, positions, min_leads, max_leads = (
        suffixes[name].copy() for name in layout.layout.names[1:5]
    )
    is_duplicate = np.zeros((layout.lead + 1, len(suffixes)), bool)
    undecided = []
    for lead in range(layout.lead + 1):
        # Two windows with this lead are equal if their suffixes are in the same LCP interval in both sort orders.
        rows = np.flatnonzero((min_leads <= lead) & (lead <= max_leads))
        forward_groups = np.cumsum(forward_lcp < layout.window - lead)[rows]
        backward_groups = np.cumsum(backward_lcp < layout.anchor + lead)[
            backward_rank[rows]
        ]
        is_later_doc = _is_after_first_document(
            forward_groups << 32 | backward_groups, doc_ids[rows]
        )
        is_duplicate[lead, rows[is_later_doc]] = True
        rows = rows[~is_later_doc & (boundary_lcp[rows] >= layout.window - lead)]
        windows = suffixes["context"][rows, layout.lead - lead :][
            :, : layout.window
        ].ravel()
        windows = to_binaries(windows, layout.window * np.arange(len(rows) + 1))
        undecided.append(
            _build_match_batch(
                doc_ids[rows],
                positions[rows] - lead,
                positions[rows] - lead + layout.window,
                windows,
            )
        )
    yield pa.concat_batches(undecided)

    # All windows of a suffix overlap at its anchor, so its duplicate windows merge into a single span.
    rows = np.flatnonzero(is_duplicate.any(axis=0))
    starts = positions[rows] - layout.lead + is_duplicate[::-1, rows].argmax(axis=0)
    ends = positions[rows] - is_duplicate[:, rows].argmax(axis=0) + layout.window
    yield _build_match_batch(
        doc_ids[rows], starts, ends, pa.nulls(len(rows), pa.binary())
    )


def _is_after_first_document(groups: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    unique_groups, groups = np.unique(groups, return_inverse=True)
    min_doc_ids = np.full(len(unique_groups), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, groups, doc_ids)
    return doc_ids > min_doc_ids[groups]


def _build_match_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, undecided: pa.Array
) -> pa.RecordBatch:
    spans = {
        "doc_id": doc_ids,
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
    }
    return pa.record_batch({**spans, "undecided": undecided})
