"""Per-document shingle sets, with shingles sorted by ascending document frequency."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    to_binaries,
    to_lists,
)
from wattloom.llm.packing import BLOCK_SCHEMA, Buckets
from wattloom.llm.texts import TextBatch, map_texts

SHINGLE_SET_SCHEMA = """doc_id BIGINT, size BIGINT, needed BIGINT, n_shared BIGINT, shared BINARY, prefix ARRAY<BIGINT>,
    longest_list BIGINT, typicality BIGINT"""

_BYTES_PER_WORD = 5
_BUCKET_SHINGLES = 1_000_000

# `home` is the bucket where all records from one batch of documents are regrouped after counting.
_RECORD_DTYPE = np.dtype(
    [
        ("shingle", "u8"),
        ("doc_id", "i8"),
        ("count", "u4"),
        ("bucket", "u4"),
        ("home", "u4"),
        ("kind", "u1"),
    ]
)
_FIRST_IN_BATCH, _AGAIN_IN_BATCH, _SET_SIZE = range(3)


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction, n_bytes: int
) -> DataFrame:
    """Return one `SHINGLE_SET_SCHEMA` row per document. Shingles are 64-bit hashes of ASCII-lowercased word n-grams.

    A set of `size` shingles overlaps any similar set in at least `needed` shingles. `shared` holds the shingles
    that also occur in another document; it is empty if there are fewer than `needed`, as in most documents. The
    two rarest shingles shared by two similar sets are in the `prefix` of both, and `longest_list` is the maximum
    document frequency in the prefix. `typicality` increases with the mean log frequency of the set's rarest
    shingles. `n_bytes`, the total text size, affects only performance.
    """
    n_shingles = n_bytes / _BYTES_PER_WORD
    count_buckets = Buckets.sized(_RECORD_DTYPE, n_shingles, _BUCKET_SHINGLES)
    # Batches are hashed to home buckets. Using many more buckets than batches keeps collisions rare.
    home_buckets = Buckets.sized(_RECORD_DTYPE, 16 * n_shingles, _BUCKET_SHINGLES)
    shingle_blocks = map_texts(
        docs,
        partial(_emit_shingles, count_buckets, home_buckets, shingle_words),
        BLOCK_SCHEMA,
    )
    counted_blocks = count_buckets.gather(
        shingle_blocks, partial(_count_document_frequencies, home_buckets), BLOCK_SCHEMA
    )
    return home_buckets.gather(
        counted_blocks, partial(_assemble_sets, threshold), SHINGLE_SET_SCHEMA
    )


def _emit_shingles(
    counting: Buckets,
    homes: Buckets,
    shingle_words: int,
    doc_ids: np.ndarray,
    batch: pa.Array,
) -> Iterator[pa.RecordBatch]:
    """Emit a batch's shingle and set-size records, with document counts pre-aggregated per shingle.

    Only a shingle's first record carries the count and is bucketed by shingle. The rest are bucketed by
    document and pass through the counting stage.
    """
    texts = TextBatch(batch)
    texts.lower_ascii()
    hashes, doc_indices, _ = texts.shingles(shingle_words, keep_short=True)
    shingles, shingle_indices = np.unique(hashes, return_inverse=True)
    pair_keys = np.sort(shingle_indices * len(doc_ids) + doc_indices)
    shingle_indices, doc_indices = np.divmod(
        pair_keys[run_offsets(pair_keys)[:-1]], len(doc_ids)
    )
    offsets = run_offsets(shingle_indices)
    doc_buckets = mix64(doc_ids) % counting.count

    postings = counting.records(
        shingle=shingles[shingle_indices],
        doc_id=doc_ids[doc_indices],
        bucket=doc_buckets[doc_indices],
    )
    postings["kind"] = _AGAIN_IN_BATCH
    first_posting_fields = {
        "kind": _FIRST_IN_BATCH,
        "count": np.diff(offsets),
        "bucket": shingles % counting.count,
    }
    for field, values in first_posting_fields.items():
        postings[field][offsets[:-1]] = values
    sizes = np.bincount(doc_indices, minlength=len(doc_ids))
    sizes = counting.records(
        doc_id=doc_ids, count=sizes, bucket=doc_buckets, kind=_SET_SIZE
    )
    doc_order = np.argsort(
        doc_indices.astype(np.min_scalar_type(len(doc_ids))), kind="stable"
    )
    records = np.concatenate([postings.take(doc_order), sizes])
    records["home"] = mix64(doc_ids[:1]) % homes.count
    return counting.pack(records)


def _count_document_frequencies(
    homes: Buckets, records: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the per-batch counts, drop shingles unique to one document, and route the rest to their home buckets."""
    is_first = records["kind"] == _FIRST_IN_BATCH
    shingle_indices = np.unique(records["shingle"][is_first], return_inverse=True)[1]
    records["count"][is_first] = np.minimum(
        np.bincount(shingle_indices, records["count"][is_first]), 2**32 - 1
    )[shingle_indices]
    records = records.compress(~is_first | (records["count"] > 1))
    records["bucket"] = records["home"]
    return homes.pack(records)


def _assemble_sets(
    threshold: Fraction, records: np.ndarray
) -> Iterator[pa.RecordBatch]:
    size_records = np.sort(
        records.compress(records["kind"] == _SET_SIZE), order="doc_id"
    )
    doc_ids = size_records["doc_id"].copy()
    sizes = size_records["count"].astype(np.int64)
    postings = records.compress(records["kind"] != _SET_SIZE)
    shingles, shingle_indices = np.unique(postings["shingle"], return_inverse=True)
    frequencies = np.zeros(len(shingles), np.int64)
    np.maximum.at(frequencies, shingle_indices, postings["count"].astype(np.int64))
    frequency_order = np.argsort(frequencies, kind="stable")

    doc_indices = np.searchsorted(doc_ids, postings["doc_id"])
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = np.bincount(doc_indices, minlength=len(doc_ids))
    n_shared[n_shared < min_overlap] = 0
    sorted_keys = np.sort(
        (doc_indices << 32 | np.argsort(frequency_order)[shingle_indices])[
            n_shared[doc_indices] > 0
        ]
    )
    shared = frequency_order[sorted_keys & 0xFFFFFFFF]
    offsets = lengths_to_offsets(n_shared)

    prefix_offsets = lengths_to_offsets(
        np.clip(n_shared - min_overlap + 2, 0, n_shared)
    )
    prefixes = shared[concat_ranges(offsets[:-1], np.diff(prefix_offsets))]
    max_frequencies = np.zeros(len(doc_ids), np.int64)
    np.maximum.at(
        max_frequencies,
        offsets_to_parent_indices(prefix_offsets),
        frequencies[prefixes],
    )
    log_frequency_sums = np.bincount(
        offsets_to_parent_indices(prefix_offsets),
        np.log(frequencies[prefixes]),
        len(doc_ids),
    )
    yield pa.record_batch(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "needed": min_overlap,
            "n_shared": n_shared,
            "shared": to_binaries(shingles[shared], offsets),
            "prefix": to_lists(shingles[prefixes].view(np.int64), prefix_offsets),
            "longest_list": max_frequencies,
            "typicality": (
                1000 * log_frequency_sums / (sizes - min_overlap + 2)
            ).astype(np.int64),
        }
    )
