"""Byte-level byte-pair encoding (BPE) and decoding with a given merge rank table. Neither requires a shuffle."""

import base64
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    from_binaries,
    from_lists,
    lengths_to_offsets,
    to_binaries,
    to_lists,
)
from wattloom.llm.corpus import text_or_empty
from wattloom.llm.pretokenizer import Pretokenizer, code_point_classes
from wattloom.llm.texts import limit_arrow_batches, make_text_udf
from wattloom.llm.token_ids import PieceCache, cache_per_worker

Ranks = Mapping[bytes, int]


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a rank file with one Base64 token and its id per line. All 256 single-byte tokens must be present."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} cannot encode every text: it lacks a single byte")
    return ranks


def encode_texts(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenise each text, adding its token `ids` and the UTF-8 byte `offsets` at which the tokens start.

    No special tokens are used. Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD.
    Every row is encoded regardless of its `doc_id`. Output columns overwrite input columns of the same name.
    Empty input produces an empty result.
    """

    def build_encoder(
        lookup_tables: tuple[Ranks, np.ndarray],
    ) -> tuple[Pretokenizer, PieceCache, np.ndarray]:
        merge_ranks, char_classes = lookup_tables
        cache = PieceCache(
            lambda pieces: [merge_pairs(piece, merge_ranks) for piece in pieces]
        )
        return (
            Pretokenizer(char_classes),
            cache,
            pc.binary_length(_build_vocabulary(merge_ranks)).fill_null(0).to_numpy(),
        )

    get_encoder = cache_per_worker(
        docs.sparkSession, build_encoder, (dict(ranks), code_point_classes())
    )

    def encode(texts: pa.Array) -> pa.Array:
        pretokenizer, cache, token_lengths = get_encoder()
        ids = cache.ids(*pretokenizer.split(texts))
        flat_ids, list_offsets = from_lists(ids)
        batch_byte_offsets = lengths_to_offsets(
            token_lengths[flat_ids.to_numpy()]
        ).astype(np.int32)
        token_starts = batch_byte_offsets[:-1] - np.repeat(
            batch_byte_offsets[list_offsets[:-1]], np.diff(list_offsets)
        )
        return pa.StructArray.from_arrays(
            [ids, to_lists(token_starts, list_offsets)], ["ids", "offsets"]
        )

    encoded = make_text_udf(encode, "ids ARRAY<INT>, offsets ARRAY<INT>")(
        F.make_valid_utf8(text_or_empty())
    )
    return docs.withColumns({"ids": encoded["ids"], "offsets": encoded["offsets"]})


def decode_ids(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `ids` into a binary `decoded` column, since token sequences may not align with character boundaries.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    get_vocabulary = cache_per_worker(
        encoded.sparkSession, _build_vocabulary, dict(ranks)
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        ids, list_offsets = from_lists(id_lists)
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(get_vocabulary()))
        )
        tokens = get_vocabulary().take(pc.if_else(in_range, ids, None))
        data, byte_offsets = from_binaries(tokens)
        n_unknown = np.diff(
            np.searchsorted(
                pc.indices_nonzero(tokens.is_null()).to_numpy(), list_offsets
            )
        )
        return pc.if_else(
            n_unknown == 0, to_binaries(data, byte_offsets[list_offsets]), None
        )

    limit_arrow_batches(encoded.sparkSession)
    return encoded.withColumn("decoded", F.arrow_udf(decode, "BINARY")("ids"))


def merge_pairs(piece: bytes, ranks: Ranks) -> list[int]:
    """Encode a piece as token ids by repeatedly merging the adjacent pair with the lowest rank, leftmost on ties.

    Candidate pairs are kept in a min-heap, so even very long pieces take O(n log n) time.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    token_ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = token_ends[start]
        if not middle or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : token_ends[end]])) is not None
        ):
            heappush(heap, (rank, start, token_ends[end]))
    return [
        ranks[piece[start:end]] for start, end in enumerate(token_ends[:size]) if end
    ]


def _build_vocabulary(ranks: Ranks) -> pa.BinaryArray:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())
