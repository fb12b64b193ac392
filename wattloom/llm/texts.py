"""Utilities for processing text in Python tasks as size-bounded batches of bytes and words."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    GOLDEN_GAMMA,
    from_binaries,
    hash_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from wattloom.llm.corpus import text_or_empty

BATCH_BYTES = 4 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """Start and end byte positions of the words in a batch, with per-text offsets into both arrays."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Shingles(NamedTuple):
    """Word n-grams, each with its hash, its text's row index, and the index of its first word in that text."""

    hashes: np.ndarray
    owners: np.ndarray
    places: np.ndarray


class TextBatch:
    """A batch of texts in one UTF-8 byte array, with a space after each text and `margin` spaces at both ends."""

    def __init__(self, texts: pa.Array, margin: int = 8):
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, offsets = from_binaries(delimited)
        self.data = np.pad(data, margin, constant_values=ord(" "))
        self.starts = offsets[:-1] + margin
        self.ends = offsets[1:] + margin - 1

    def lower_ascii(self) -> None:
        """Lowercase ASCII letters in place."""
        self.data |= (self.data - ord("A") < 26).view(np.uint8) * np.uint8(32)

    def blanks(self) -> np.ndarray:
        """Return a boolean mask of the ASCII whitespace bytes."""
        return (self.data == ord(" ")) | (
            self.data - ord("\t") <= ord("\r") - ord("\t")
        )

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Return word boundaries from `word_mask`, or split on ASCII whitespace if no mask is given."""
        word_mask = ~self.blanks() if word_mask is None else word_mask
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Words(
            starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))
        )

    def shingles(self, length: int, keep_short: bool = False) -> Shingles:
        """Return all shingles of `length` words. With `keep_short`, a shorter non-blank text forms one shingle."""
        words = self.words()
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - length + 1, np.minimum(n_words, int(keep_short)))
        # Zero-pad after each text so a short shingle does not extend into the next text.
        word_hashes = np.insert(
            hash_slices(self.data, words.starts, words.ends),
            words.offsets[1:].repeat(length),
            0,
        )
        rolling_hashes = word_hashes.copy()
        for step in range(1, length):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes[:-step] += word_hashes[step:]
        rows = np.repeat(np.arange(len(counts)), counts)
        positions = concat_ranges(0, counts)
        return Shingles(
            mix64(rolling_hashes[words.offsets[rows] + length * rows + positions]),
            rows,
            positions,
        )


def batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split rows into slices of at most `BATCH_BYTES` of text, not counting the last text of each slice."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(start, end) for start, end in pairwise(run_offsets(starts // BATCH_BYTES))
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about `BATCH_BYTES`, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, BATCH_BYTES)


def release_freed_memory() -> None:
    """Return freed array memory to the OS. Workers are reused across tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates through the C library, and only glibc provides malloc_trim.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def map_texts(
    docs: DataFrame,
    func: Callable[[np.ndarray, pa.Array], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the ids and texts of each batch and return the resulting rows.

    Partitions are sorted by id, so a retried task sees the same batches.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch["text"]):
                yield from func(batch["doc_id"][rows].to_numpy(), batch["text"][rows])
        release_freed_memory()

    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.sortWithinPartitions("doc_id").mapInArrow(process_partition, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to batches of texts and returns one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(texts[rows]) for rows in batch_slices(texts)])
        release_freed_memory()
        return results

    limit_arrow_batches(SparkSession.active())
    return F.arrow_udf(process_batch, return_type)
