"""Shuffle billions of small records as compressed blocks.

One Spark row per word or suffix takes several times the size of the text. Instead, each task packs all its records
for a bucket into one binary row, Spark shuffles those rows, and the receiving task unpacks one bucket at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import lengths_to_offsets, run_offsets
from wattloom.llm.texts import release_freed_memory

BLOCK_SCHEMA = "address BIGINT, n_records BIGINT, block BINARY"

# Maximum number of addresses a task routes records to, which keeps blocks large enough to compress.
FAN_OUT = 8192
_MAX_BUCKETS_PER_TASK = 64

BucketProcessor = Callable[[np.ndarray], Iterable[pa.RecordBatch]]
TextMask = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Buckets:
    """Partition numeric NumPy records into `count` buckets by their `bucket` field.

    The last field may hold text instead, in which case `text_mask` derives its valid bytes from the numeric fields.
    """

    layout: np.dtype
    count: int
    fan_out: int
    text_mask: TextMask | None

    @classmethod
    def sized(
        cls,
        layout: np.dtype,
        n_records: float,
        bucket_size: int,
        text_mask: TextMask | None = None,
    ) -> "Buckets":
        """Create enough buckets to hold about `bucket_size` records each."""
        return cls(
            layout, max(1, math.ceil(n_records / bucket_size)), FAN_OUT, text_mask
        )

    def records(self, **fields: np.ndarray) -> np.ndarray:
        """Build a structured array from per-field arrays. Omitted fields are zero-filled."""
        records = np.zeros(len(next(iter(fields.values()))), self.layout)
        for name, values in fields.items():
            records[name] = values
        return records

    def pack(self, records: np.ndarray, hop: int = 1) -> Iterator[pa.RecordBatch]:
        """Compress records into `BLOCK_SCHEMA` rows, one per address."""
        if not len(records):
            return
        addresses = records["bucket"] % min(self.fan_out**hop, self.count)
        order = np.argsort(
            addresses.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        offsets = run_offsets(addresses[order])
        compressor = zstandard.ZstdCompressor()
        blocks = [
            self._block(records.take(order[start:end]), compressor)
            for start, end in pairwise(offsets)
        ]
        columns = [
            addresses[order[offsets[:-1]]].astype(np.int64),
            np.diff(offsets),
            pa.array(blocks, pa.binary()),
        ]
        yield pa.record_batch(columns, ["address", "n_records", "block"])

    def gather(
        self, blocks: DataFrame, process_bucket: BucketProcessor, schema: str
    ) -> DataFrame:
        """Shuffle the blocks and apply `process_bucket` to each bucket's records. Record order is not guaranteed.

        With more than `fan_out` buckets, records are routed in several shuffle hops that each refine the address.
        """
        hop = 1
        while (n_addresses := self.fan_out**hop) < self.count:
            # Salt with the source partition id because, unlike a block's bytes, it is stable across task retries.
            salt = F.spark_partition_id().cast("bigint") % math.ceil(
                self.count / n_addresses
            )
            hop += 1
            salted = blocks.withColumn("address", F.col("address") + salt * n_addresses)
            blocks = self._by_address(salted, partial(self.pack, hop=hop), BLOCK_SCHEMA)
        return self._by_address(blocks, process_bucket, schema)

    @property
    def _numeric_bytes(self) -> int:
        return sum(
            self.layout[name].itemsize
            for name in self.layout.names
            if not self.layout[name].shape
        )

    def _by_address(
        self, blocks: DataFrame, process_bucket: BucketProcessor, schema: str
    ) -> DataFrame:
        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for _, bucket_rows in groupby(rows, itemgetter("address")):
                yield from process_bucket(self._unpack(list(bucket_rows)))
            release_freed_memory()

        # Buckets are equally sized, so assign them round-robin; hashing would give some tasks several times the load.
        shuffle_partitions = int(
            blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = min(
            self.count, max(shuffle_partitions, self.count // _MAX_BUCKETS_PER_TASK)
        )
        partitioned = blocks.repartitionById(
            n_partitions, (F.col("address") % n_partitions).cast("int")
        )
        return partitioned.sortWithinPartitions("address").mapInArrow(
            process_partition, schema
        )

    def _block(
        self, records: np.ndarray, compressor: zstandard.ZstdCompressor
    ) -> bytes:
        # Store numeric fields as byte planes so that their mostly identical high bytes form long runs.
        byte_planes = _as_byte_matrix(records)[:, : self._numeric_bytes].T.tobytes()
        text = (
            records[self.layout.names[-1]][self.text_mask(records)].tobytes()
            if self.text_mask
            else b""
        )
        stream = compressor.compressobj(len(byte_planes) + len(text))
        compressed_planes = stream.compress(byte_planes) + stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
        return compressed_planes + stream.compress(text) + stream.flush()

    def _unpack(self, blocks: list[dict]) -> np.ndarray:
        offsets = lengths_to_offsets(np.array([block["n_records"] for block in blocks]))
        records = np.zeros(offsets[-1], self.layout)
        width = self._numeric_bytes
        decompressor = zstandard.ZstdDecompressor()
        for block, chunk in zip(blocks, np.split(records, offsets[1:-1]), strict=True):
            raw = np.frombuffer(decompressor.decompress(block["block"]), np.uint8)
            _as_byte_matrix(chunk)[:, :width] = (
                raw[: len(chunk) * width].reshape(width, -1).T
            )
            if self.text_mask:
                chunk[self.layout.names[-1]][self.text_mask(chunk)] = raw[
                    len(chunk) * width :
                ]
        return records


def count_records(blocks: DataFrame) -> int:
    """Count the records in a `BLOCK_SCHEMA` DataFrame without reading the block payloads."""
    return blocks.agg(F.sum("n_records")).first()[0] or 0


def _as_byte_matrix(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(len(records), -1)
