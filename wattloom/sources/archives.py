"""Read zip archives as records. Spark has no zip codec, so tasks extract them with the standard library."""

import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.operators.records import MALFORMED_FILE, NO_RECORDS, PROBLEM_COL
from wattloom.sources.files import repartition_for_parsing

_MEMBER_SCHEMA = (
    f"row_no BIGINT, {PROBLEM_COL} STRING, member_name STRING, content BINARY"
)
_MEMBER_TYPES = {
    "row_no": pa.int64(),
    PROBLEM_COL: pa.string(),
    "member_name": pa.string(),
    "content": pa.binary(),
}
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)
_READ_CHUNK_BYTES = 2**20

_Member = tuple[int, str | None, str | None, bytes | None]


def list_members(archives_df: DataFrame) -> DataFrame:
    """Return one record per non-directory member, with its `member_name` and its index in the archive as `row_no`.

    Member content is streamed for validation and discarded. A corrupt archive is flagged as malformed as a whole.
    """
    return _read_archives(archives_df, _iter_validated_members).drop("content")


def extract_first_members(archives_df: DataFrame) -> DataFrame:
    """Like `list_members`, but return only the first member of each archive, with its extracted `content`."""
    return _read_archives(archives_df, _read_first_member)


def _iter_validated_members(archive: zipfile.ZipFile) -> Iterator[_Member]:
    for index, entry in enumerate(archive.infolist()):
        if not entry.is_dir():
            with archive.open(entry) as member:
                while member.read(_READ_CHUNK_BYTES):
                    pass
            yield index, None, entry.filename, None


def _read_first_member(archive: zipfile.ZipFile) -> Iterator[_Member]:
    return (
        (0, None, entry.filename, archive.read(entry))
        for entry in archive.infolist()[:1]
        if not entry.is_dir()
    )


def _read_archives(
    archives_df: DataFrame,
    member_reader: Callable[[zipfile.ZipFile], Iterator[_Member]],
) -> DataFrame:
    metadata_df = archives_df.drop("content")
    output_cols = [*metadata_df.columns, *_MEMBER_TYPES]

    def read_members(content: bytes | None) -> list[_Member]:
        try:
            with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
                return list(member_reader(archive)) or [(0, NO_RECORDS, None, None)]
        except _CORRUPT_ARCHIVE_ERRORS:
            return [(0, MALFORMED_FILE, None, None)]

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata_batch = batch.drop_columns("content")
            for index, content in enumerate(batch.column("content")):
                members = read_members(content.as_py())
                member_arrays = map(
                    pa.array, zip(*members, strict=True), _MEMBER_TYPES.values()
                )
                yield pa.record_batch(
                    [
                        *metadata_batch.take([index] * len(members)).columns,
                        *member_arrays,
                    ],
                    names=output_cols,
                )

    return repartition_for_parsing(archives_df).mapInArrow(
        read_batches, f"{metadata_df.schema.toDDL()}, {_MEMBER_SCHEMA}"
    )
