"""A tokenized corpus stored as one wavelet matrix per shard, readable and searchable without the source text.

    <location>/shards/   one compressed file per shard: bit planes, alphabet and document boundaries
    <location>/ranges/   the global start position of each `doc_id` range partition

Each shard is a single-row Parquet file, so Spark commits the files atomically on any file system
and can read a shard's metadata without loading its bit planes.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattloom.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    run_offsets,
    to_binaries,
    to_lists,
)
from wattloom.llm.corpus import deduplicate_by_doc_id, text_or_empty, with_running_total
from wattloom.llm.plain_words import with_plain_word_fast_path
from wattloom.llm.texts import TextBatch, batch_slices, limit_arrow_batches
from wattloom.llm.token_ids import ArrowPieceCache, encode_in_parts, cache_per_worker
from wattloom.llm.wavelet_matrix import BitPlane, WaveletMatrix

SHARD_TOKENS = 2**23

_SHARD_SCHEMA = """offset BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, doc_offsets ARRAY<BIGINT>, alphabet ARRAY<INT>,
    planes ARRAY<BINARY>"""
_READ_TOKENS = 2**20
_SEPARATOR = b" ^ "
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&)*,.:;?'))


def write_token_shards(
    docs: DataFrame,
    location: str,
    tokenizer_file: Path | str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize each text, append `end_id`, and write the token ids to a new directory in `doc_id` order.

    `tokenizer_file` is a Hugging Face `tokenizers` file; no special tokens are added. Set `by_word` if the
    tokenizer drops whitespace and splits words from punctuation, so each distinct word is encoded only once.
    Shards contain whole documents and at most about `shard_tokens` tokens, unless a single document is longer.

    Null or empty text produces only `end_id`. Rows with a null id are dropped, rows are deduplicated, and
    other columns are ignored. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark,
        partial(_build_encoder, by_word),
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield (shard id, offset, doc ids, lengths, tokens) for each chunk of documents starting in the same shard."""
        base_offset = 0
        for batch in batches:
            for rows in batch_slices(batch["text"]):
                values, offsets = from_lists(get_encoder()(batch["text"][rows]))
                tokens = np.insert(values.to_numpy(), offsets[1:], end_id)
                tokens = tokens.astype(np.min_scalar_type(tokens.max()))
                offsets = offsets + np.arange(len(offsets))
                doc_ids = batch["doc_id"][rows].to_numpy().copy()
                shard_ids = (base_offset + offsets[:-1]) // shard_tokens
                for first, last in pairwise(run_offsets(shard_ids)):
                    start = offsets[first]
                    end = offsets[last]
                    lengths = np.diff(offsets[first : last + 1])
                    yield shard_ids[first], base_offset + start, doc_ids[
                        first:last
                    ], lengths, tokens[start:end]
                base_offset += len(tokens)

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(tokenize_batches(batches), itemgetter(0)):
            _, offsets, *columns = zip(*chunks, strict=True)
            yield _build_shard_row(offsets[0], *map(np.concatenate, columns))

    limit_arrow_batches(spark)
    texts = (
        deduplicate_by_doc_id(docs)
        .select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
    )
    texts = texts.sortWithinPartitions("doc_id").withColumn(
        "text", F.make_valid_utf8(text_or_empty())
    )
    shards = texts.mapInArrow(build_shards, _SHARD_SCHEMA).withColumn(
        "range", F.spark_partition_id()
    )
    options = {
        "maxRecordsPerFile": "1",
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
    }
    shards.write.options(**options).parquet(f"{location}/shards")

    range_sizes = (
        _read_shards(spark, location)
        .groupBy("range")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    range_starts = with_running_total(range_sizes, "n_tokens", ["range"]).select(
        "range", F.col("before").alias("start")
    )
    range_starts.repartition(1).write.parquet(f"{location}/ranges")
    return TokenShards(spark, location)


class TokenShards:
    """Reader for the output of `write_token_shards`. Positions are token offsets from the start of the corpus."""

    def __init__(self, spark: SparkSession, location: str):
        limit_arrow_batches(spark)
        # There is only one range per write task, so the table is small enough to broadcast.
        range_starts = F.broadcast(
            spark.read.schema("range INT, start BIGINT").parquet(f"{location}/ranges")
        )
        shards = _read_shards(spark, location).join(range_starts, "range")
        self._shards = shards.withColumn("start", F.col("start") + F.col("offset"))

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return each document's `doc_id`, `start` position and token `ids`.

        `ids` is an array or, with `as_bytes`, packed little-endian 32-bit integers as a trainer would memory-map them.
        """
        to_arrow, ids_type = (
            (to_binaries, "BINARY") if as_bytes else (to_lists, "ARRAY<INT>")
        )

        def read_documents(shard: _Shard) -> Iterator[dict]:
            tokens = shard.matrix.symbols()
            offsets = shard.doc_offsets
            for first, last in pairwise(run_offsets(offsets[:-1] // _READ_TOKENS)):
                ids = to_arrow(
                    tokens[offsets[first] : offsets[last]],
                    offsets[first : last + 1] - offsets[first],
                )
                yield {
                    "doc_id": shard.doc_ids[first:last],
                    "start": shard.start + offsets[first:last],
                    "ids": ids,
                }

        return _map_shards(
            self._shards, read_documents, f"doc_id BIGINT, start BIGINT, ids {ids_type}"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the `token` at each `position` from `start` (inclusive) to `end` (exclusive)."""

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            positions = np.arange(
                max(start, shard.start), min(end, shard.start + shard.matrix.length)
            )
            yield {
                "position": positions,
                "token": shard.matrix.access(positions - shard.start),
            }

        overlapping_shards = self._shards.filter(
            (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        )
        return _map_shards(
            overlapping_shards, read_tokens, "position BIGINT, token INT"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the `count` of each given `token` per `doc_id`, omitting zero counts."""

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            for token in set(tokens):
                counts = np.diff(shard.matrix.rank(token, shard.doc_offsets))
                doc_ids = shard.doc_ids[counts > 0]
                counts = counts[counts > 0]
                yield {
                    "token": np.full(len(counts), token, np.int32),
                    "doc_id": doc_ids,
                    "count": counts,
                }

        return _map_shards(
            self._shards, count_tokens, "token INT, doc_id BIGINT, count BIGINT"
        )

    def occurrences(self, phrase: Sequence[int]) -> DataFrame:
        """Return the `doc_id` and `position` of each occurrence of a non-empty token sequence within a document."""
        if not phrase:
            raise ValueError("a phrase needs at least one id")

        def find_phrase(shard: _Shard) -> Iterator[dict]:
            matrix = shard.matrix
            rarest_idx = np.argmin(
                [matrix.rank(token, np.array([matrix.length]))[0] for token in phrase]
            )
            positions = matrix.occurrences(phrase[rarest_idx]) - rarest_idx
            positions = positions[
                positions + len(phrase)
                <= shard.doc_offsets[shard.owners(positions) + 1]
            ]
            for offset, token in enumerate(phrase):
                positions = positions[matrix.access(positions + offset) == token]
            yield {
                "doc_id": shard.doc_ids[shard.owners(positions)],
                "position": shard.start + positions,
            }

        return _map_shards(self._shards, find_phrase, "doc_id BIGINT, position BIGINT")


class _Shard:
    """A shard deserialized into task memory."""

    def __init__(self, row: pa.StructScalar):
        self.start = row["start"].as_py()
        self.doc_ids = row["doc_ids"].values.to_numpy()
        self.doc_offsets = row["doc_offsets"].values.to_numpy()
        planes = [BitPlane.from_bytes(plane) for plane in row["planes"].as_py()]
        self.matrix = WaveletMatrix(
            row["n_tokens"].as_py(), row["alphabet"].values.to_numpy(), planes
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_offsets, positions, "right") - 1


def _build_encoder(
    by_word: bool, definition: str
) -> Callable[[pa.Array], pa.ListArray]:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[bytes]) -> list[list[int]]:
        encodings = tokenizer.encode_batch_fast(
            [piece.decode() for piece in pieces], add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def encode_concatenated(words: list[bytes]) -> pa.ListArray | list[list[int]]:
        """Encode the words as one text and split the ids on a separator, to amortize the per-call overhead."""
        ids = np.array(
            encode([_SEPARATOR.join([*map(bytes.strip, words), b""])])[0], np.int32
        )
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(words):
            return encode(words)
        return to_lists(np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))))

    if not by_word:
        return lambda texts: pa.array(
            encode(texts.cast(pa.binary()).to_pylist()), pa.list_(pa.int32())
        )
    (separator_ids,) = encode([_SEPARATOR])
    cache = ArrowPieceCache(
        with_plain_word_fast_path(
            tokenizer, definition, partial(encode_in_parts, encode_concatenated)
        )
    )
    return lambda texts: cache.ids(*_split_words_and_punctuation(TextBatch(texts)))


def _split_words_and_punctuation(texts: TextBatch) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split before each whitespace run and between a letter and punctuation, to reduce piece cardinality."""
    data, is_whitespace = texts.data, texts.blanks()
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_whitespace[1:] & ~is_whitespace[:-1]
    candidates = np.flatnonzero(data - ord("!") <= ord("?") - ord("!"))
    is_boundary[candidates] = _IS_PUNCTUATION[data[candidates]] & (
        (data[candidates - 1] | 32) - ord("a") < 26
    )
    # Include the leading space in each text's first piece, consistent with most other pieces.
    text_boundaries = np.append(texts.starts - 1, texts.ends[-1])
    is_boundary[text_boundaries] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return to_binaries(data, piece_offsets), np.searchsorted(
        piece_offsets, text_boundaries
    )


def _build_shard_row(
    offset: int, doc_ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(tokens)
    arrays = {
        "doc_ids": doc_ids,
        "doc_offsets": lengths_to_offsets(lengths),
        "alphabet": matrix.alphabet,
        "planes": pa.array([plane.to_bytes() for plane in matrix.planes], pa.binary()),
    }
    list_columns = {
        name: to_lists(values, np.array([0, len(values)]))
        for name, values in arrays.items()
    }
    return pa.record_batch(
        {"offset": [offset], "n_tokens": [len(tokens)], **list_columns}
    )


def _read_shards(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, range INT").parquet(
        f"{location}/shards"
    )


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], Iterable[dict]], schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from map(pa.record_batch, func(_Shard(row)))

    return shards.mapInArrow(process_partition, schema)
