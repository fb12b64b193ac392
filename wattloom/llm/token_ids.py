"""Shared tokenization utilities: vocabulary paths, caching of encoded pieces, and token id serialization."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.arrays import from_lists, to_binaries, to_lists

Built = TypeVar("Built")

CACHE_BYTES = 64 << 20
_ENCODE_BATCH_SIZE = 500
_IDS_TYPE = pa.list_(pa.int32())


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Built], payload: Any
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily computes `factory(payload)` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"material": payload})

    def get_or_create() -> Built:
        # A worker keeps its copy of a broadcast value across tasks.
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["material"])
        return broadcast.value["built"]

    return get_or_create


def ids_as_bytes(ids: Column | str) -> Column:
    """Serialize an array of token ids as little-endian unsigned 32-bit integers."""

    def pack(id_lists: pa.Array) -> pa.Array:
        values, offsets = from_lists(id_lists)
        return to_binaries(values.to_numpy().astype("<u4"), offsets)

    return F.arrow_udf(pack, "BINARY")(ids)


def encode_in_parts(
    encode: Callable[[list[bytes]], list[list[int]] | pa.ListArray], pieces: pa.Array
) -> pa.ListArray:
    """Encode pieces to token ids in batches, materializing only a few hundred as Python objects at a time."""
    batches = (
        pieces[start : start + _ENCODE_BATCH_SIZE]
        for start in range(0, len(pieces), _ENCODE_BATCH_SIZE)
    )
    return pa.chunked_array(
        [pa.array(encode(batch.to_pylist()), _IDS_TYPE) for batch in batches], _IDS_TYPE
    ).combine_chunks()


class PieceCache:
    """Caches the token ids of text pieces so each distinct piece is encoded only once unless it is evicted."""

    def __init__(
        self,
        encode: Callable[[list[bytes]], list[list[int]] | pa.ListArray],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], _IDS_TYPE)

    def ids(self, pieces: pa.BinaryArray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, given a flat array of pieces and per-text offsets into it."""
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            # Frequent pieces tend to be cached early, so evict the newest entries.
            n_retained = len(self._pieces) * 3 // 4
            self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]
        dict_array = pieces.dictionary_encode()
        cache_to_dict = pc.index_in(self._pieces, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[cache_to_dict.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_to_dict.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._add(dict_array.dictionary.take(misses))
        values, piece_offsets = from_lists(
            self._ids.take(cache_indices).take(dict_array.indices)
        )
        return to_lists(values, piece_offsets[offsets])

    def _add(self, pieces: pa.BinaryArray) -> None:
        self._ids = pa.concat_arrays([self._ids, self._encoded(pieces)])
        self._pieces = pa.concat_arrays([self._pieces, pieces])

    def _encoded(self, pieces: pa.BinaryArray) -> pa.ListArray:
        return encode_in_parts(self._encode, pieces)


class ArrowPieceCache(PieceCache):
    """A `PieceCache` that passes all cache misses of a batch to `encode` as one Arrow array."""

    def _encoded(self, pieces: pa.BinaryArray) -> pa.ListArray:
        return self._encode(pieces)
