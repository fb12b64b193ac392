"""Span removal for document texts. A span is a half-open range [start, end) of bytes or words."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import from_lists, offsets_to_parent_indices, to_lists
from wattloom.llm.corpus import text_or_empty

SPAN_SCHEMA = "doc_id BIGINT, start INT, end INT"
SPAN_ARRAY_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"

_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each group. Return `(group_ids, starts, ends)`."""
    unique_ids, group_indices = np.unique(group_ids, return_inverse=True)
    starts, ends = np.sort((group_indices << _POSITION_BITS) + starts), np.sort(
        (group_indices << _POSITION_BITS) + ends
    )
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts, ends = starts[is_gap[:-1]], ends[is_gap[1:]]
    return unique_ids[starts >> _POSITION_BITS], *(
        (keys & _POSITION_MASK).astype(np.int32) for keys in (starts, ends)
    )


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate `SPAN_SCHEMA` rows into one row per document, as `remove_byte_spans` and `remove_word_spans` expect."""
    packed = F.shiftleft(F.col("start").cast("bigint"), _POSITION_BITS) + F.col("end")
    return spans.groupBy("doc_id").agg(F.collect_list(packed).alias("spans"))


def remove_byte_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte spans, and add `n_bytes`, `n_removed`, the merged `removed` spans and `kept_bytes`.

    `text` is replaced with the remaining text, dropping any partial UTF-8 characters at span boundaries.
    """

    def remove_spans(texts: pa.Array, packed: pa.Array) -> pa.Array:
        merged, texts = _MergedSpans(packed), texts.cast(pa.binary()).to_pylist()
        kept_chunks = [
            [text[byte_slice] for byte_slice in slices]
            for text, slices in zip(texts, merged.kept(), strict=True)
        ]
        return merged.result(
            text=pa.array(
                [
                    "".join(chunk.decode(errors="ignore") for chunk in chunks)
                    for chunks in kept_chunks
                ]
            ),
            n_bytes=pa.array(map(len, texts)),
            kept_bytes=pa.array(map(b"".join, kept_chunks)),
        )

    return _apply_span_removal(
        docs,
        spans,
        remove_spans,
        {"text": "STRING", "n_bytes": "BIGINT", "kept_bytes": "BINARY"},
    )


def remove_word_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove word spans, and add `n_words`, `n_removed` and the merged `removed` spans.

    `text` is replaced with the remaining words, joined by single spaces.
    """

    def remove_spans(texts: pa.Array, packed: pa.Array) -> pa.Array:
        merged = _MergedSpans(packed)
        kept_texts = []
        n_words = []
        for text, slices in zip(
            texts.cast(pa.binary()).to_pylist(), merged.kept(), strict=True
        ):
            words = text.split()
            n_words.append(len(words))
            kept_texts.append(
                b" ".join(
                    filter(
                        None, (b" ".join(words[word_slice]) for word_slice in slices)
                    )
                )
            )
        return merged.result(
            text=pa.array(kept_texts).view(pa.string()), n_words=pa.array(n_words)
        )

    return _apply_span_removal(
        docs, spans, remove_spans, {"text": "STRING", "n_words": "BIGINT"}
    )


def _apply_span_removal(
    docs: DataFrame, spans: DataFrame, remove_fn, fields: dict[str, str]
) -> DataFrame:
    fields = {**fields, "n_removed": "BIGINT", "removed": SPAN_ARRAY_TYPE}
    result = F.arrow_udf(remove_fn, ", ".join(map(" ".join, fields.items())))(
        text_or_empty(), spans["spans"]
    )
    result_cols = {name: result[name] for name in fields}
    return (
        docs.join(spans, "doc_id", "left").withColumns(result_cols).drop(spans["spans"])
    )


class _MergedSpans:
    """The merged spans of a batch of texts."""

    def __init__(self, packed: pa.ListArray):
        values, offsets = from_lists(packed)
        values = values.to_numpy()
        self._owners, self._starts, self._ends = merge_spans(
            offsets_to_parent_indices(offsets),
            values >> _POSITION_BITS,
            values & _POSITION_MASK,
        )
        self._offsets = np.searchsorted(self._owners, np.arange(len(packed) + 1))

    def kept(self) -> Iterator[Iterator[slice]]:
        """For each text, yield the slices not covered by its spans."""
        starts = self._starts.tolist()
        ends = self._ends.tolist()
        for lo, hi in pairwise(self._offsets):
            yield map(slice, [0, *ends[lo:hi]], [*starts[lo:hi], None])

    def result(self, **fields: pa.Array) -> pa.StructArray:
        """Build a struct array of the given fields, followed by `n_removed` and `removed`."""
        n_removed = np.bincount(
            self._owners, self._ends - self._starts, len(self._offsets) - 1
        ).astype(np.int64)
        removed = to_lists(
            pa.StructArray.from_arrays([self._starts, self._ends], ["start", "end"]),
            self._offsets,
        )
        return pa.StructArray.from_arrays(
            [*fields.values(), n_removed, removed], [*fields, "n_removed", "removed"]
        )
