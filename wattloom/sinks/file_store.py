"""Plain files with custom names, which Spark's writers do not support. Tasks write them through Arrow."""

import hashlib
import posixpath
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.sources.files import mark_repartitioned, repartition_for_parsing

LOCATION_COL = "location"

# File systems limit names to 255 bytes. Longer names are truncated and suffixed with their SHA-256 hash.
_MAX_NAME_BYTES = 250
_TRUNCATED_NAME_CHARS = 45
_ESCAPES = {"%": "%25", "/": "%2F", "\0": "%00"}
_COPY_CHUNK_BYTES = 2**20


def escape_path_component(text: Column | str) -> Column:
    """Escape text as one path component, preventing path traversal and collisions. Ordinary names are unchanged."""
    escaped = reduce(
        lambda acc, escape: F.replace(acc, *map(F.lit, escape)), _ESCAPES.items(), text
    )
    truncated = F.concat(
        F.substring(escaped, 1, _TRUNCATED_NAME_CHARS), F.sha2(escaped, 256)
    )
    return (
        F.when(escaped.isin("", ".", ".."), F.concat(F.lit("%"), escaped))
        .when(F.octet_length(escaped) > _MAX_NAME_BYTES, truncated)
        .otherwise(escaped)
    )


@dataclass(frozen=True)
class FileStore:
    """Files under one root. The `location` column holds each relative path, built with `escape_path_component`."""

    root: str

    def write(self, files: DataFrame) -> DataFrame:
        """Write each non-null `content` and return the rows with that column replaced by `size_bytes` and `sha256`.

        Files are written lazily, when the result is computed. Each write is atomic, so task retries are safe.
        """
        files_with_metadata = files.withColumns(
            {
                "size_bytes": F.octet_length("content").cast("bigint"),
                "sha256": F.sha2("content", 256),
            }
        )
        return files_with_metadata.mapInArrow(
            self._write_batches, files_with_metadata.drop("content").schema
        )

    def read(self, files: DataFrame) -> DataFrame:
        """Read each row's file into a new `content` column."""
        return mark_repartitioned(
            repartition_for_parsing(files).mapInArrow(
                self._read_batches, f"{files.schema.toDDL()}, content BINARY"
            )
        )

    def extract(self, members: DataFrame, archives: DataFrame) -> DataFrame:
        """Like `write`, but for ZIP members identified by archive `file_id` and entry index `row_no`.

        Archives are shuffled in compressed form, and each member is streamed to its output file.
        """
        members_by_archive = members.groupBy("file_id").agg(
            F.collect_list(F.struct("*")).alias("members")
        )
        joined_df = repartition_for_parsing(
            archives.select("file_id", "content").join(members_by_archive, "file_id")
        )
        return joined_df.mapInArrow(
            self._extract_batches,
            f"{members.schema.toDDL()}, size_bytes BIGINT, sha256 STRING",
        )

    def _extract_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = self._connect()

        def extract_member(archive: zipfile.ZipFile, member: dict) -> tuple[int, str]:
            entry = archive.infolist()[member["row_no"]]
            digest = hashlib.sha256()
            with archive.open(entry) as source, _open_atomic_write(
                filesystem, _resolve_under_root(root, member[LOCATION_COL])
            ) as target:
                while chunk := source.read(_COPY_CHUNK_BYTES):
                    digest.update(chunk)
                    target.write(chunk)
                return target.tell(), digest.hexdigest()

        for batch in batches:
            for content, members in zip(
                batch["content"], batch["members"], strict=True
            ):
                with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                    sizes, digests = zip(
                        *(
                            extract_member(archive, member)
                            for member in members.as_py()
                        ),
                        strict=True,
                    )
                member_batch = pa.RecordBatch.from_struct_array(members.values)
                yield member_batch.append_column(
                    "size_bytes", pa.array(sizes)
                ).append_column("sha256", pa.array(digests))

    def _write_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = self._connect()
        for batch in batches:
            for location, content in zip(
                batch.column(LOCATION_COL).to_pylist(),
                batch.column("content"),
                strict=True,
            ):
                if content.is_valid:
                    with _open_atomic_write(
                        filesystem, _resolve_under_root(root, location)
                    ) as target:
                        target.write(content.as_buffer())
            yield batch.drop_columns("content")

    def _read_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = self._connect()
        for batch in batches:
            for index, location in enumerate(batch.column(LOCATION_COL).to_pylist()):
                with filesystem.open_input_file(
                    _resolve_under_root(root, location)
                ) as stream:
                    yield batch.slice(index, 1).append_column(
                        "content", pa.array([stream.read()], pa.binary())
                    )

    def _connect(self) -> tuple[fs.FileSystem, str]:
        if self.root.startswith("file:"):
            return fs.LocalFileSystem(), self.root.removeprefix("file:")
        return fs.FileSystem.from_uri(self.root.replace("s3a://", "s3://", 1))


def _resolve_under_root(root: str, location: str) -> str:
    if any(part in ("", ".", "..") for part in location.split("/")):
        raise ValueError(f"{location!r} is not a plain path below the root")
    return f"{root}/{location}"


@contextmanager
def _open_atomic_write(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    system.create_dir(parent_dir)
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.move(temp_path, path)
