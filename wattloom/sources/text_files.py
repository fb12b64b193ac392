"""Read delimited and fixed-width text files as records.

Spark's CSV source cannot skip title or footer lines, number lines, or read content stored in a
column, so files are split into lines and fields with array functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.parsing import ColumnParser, to_text
from wattloom.functions.text import decode
from wattloom.operators.records import (
    MALFORMED_FILE,
    NO_RECORDS,
    files_to_records,
    flag_invalid,
    filter_keeping_invalid,
    explode_records,
    with_columns_evaluated_once,
)
from wattloom.sources.files import repartition_evenly, repartition_for_parsing

WRONG_FIELD_COUNT = "wrong number of fields"
LINES_PER_CHUNK = 2_000

_QUOTED_BODY_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'(?:"{_QUOTED_BODY_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD_PATTERN = (
    rf"\G(?!\z)({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)


@dataclass(frozen=True)
class Field:
    """The definition of one field in a line. Unnamed fields are skipped.

    `width` is the number of characters in a fixed-width line, or the number of consecutive fields in a
    delimited line. Multiple delimited fields are read into a single array column.
    """

    name: str | None
    read: ColumnParser = to_text
    width: int = 1


SKIPPED_FIELD = Field(None)


@dataclass(frozen=True)
class DelimitedLayout:
    """The layout of a delimited file with unquoted fields and optional title and footer lines."""

    fields: Sequence[Field]
    encoding: str
    title_lines: int = 0
    footer_lines: int = 0
    separator: str = ";"
    long_files: bool = False


def lines_of(text: Column) -> Column:
    """Split text on LF or CRLF. A trailing newline does not add an empty line."""
    return F.split(_normalize_line_endings(text), "\n")


def trim_array(items: Column, head: int, tail: int = 0) -> Column:
    """Drop the first `head` and last `tail` elements of an array."""
    return F.slice(items, head + 1, F.greatest(F.size(items) - (head + tail), F.lit(0)))


def parse_csv_rows(text: Column) -> Column:
    """Parse CSV text into an array of field arrays, skipping blank lines.

    Quoted fields may contain commas, doubled quotes and line breaks. Text without quotes uses a plain split.
    """

    def unquote(field: Column) -> Column:
        body = F.regexp_replace(field, rf'^"({_QUOTED_BODY_PATTERN})"?', "$1")
        return F.when(
            field.startswith('"'), F.replace(body, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    def split_fields(line: Column) -> Column:
        fields = F.regexp_extract_all(
            F.concat(F.lit(","), line), F.lit(rf"\G,({_CSV_FIELD_PATTERN})")
        )
        return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
            F.split(line, ",")
        )

    lines = F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_CSV_RECORD_PATTERN))
    ).otherwise(lines_of(text))
    return F.transform(F.array_remove(lines, ""), split_fields)


def format_csv_rows(rows: Column) -> Column:
    """Serialize rows as CSV, the inverse of `parse_csv_rows`. Quoting is minimal, and nulls become empty fields."""

    def quote(field: Column) -> Column:
        quoted_field = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike('[",\r\n]'), quoted_field).otherwise(field)

    lines = F.transform(
        rows,
        lambda row: F.concat(
            F.array_join(F.transform(row, quote), ",", ""), F.lit("\n")
        ),
    )
    return F.array_join(lines, "")


def find_header_indices(header: Column, names: Sequence[str]) -> Column:
    """Return the zero-based index of each name's first occurrence in the header, or -1 if it is missing."""
    return F.transform(
        F.lit(list(names)),
        lambda name: (F.array_position(header, name) - 1).cast("int"),
    )


def get_fields_at(fields: Column, indices: Column) -> Column:
    """Return the fields at the given indices, with null for any index that is out of range."""
    return F.transform(indices, lambda index: F.get(fields, index))


def read_text(files_df: DataFrame, encoding: str) -> DataFrame:
    """Return one record per file with its decoded `text`. Empty files are flagged as malformed."""
    return _decode_content(repartition_for_parsing(files_df), encoding)


def read_lines(
    files_df: DataFrame,
    encoding: str,
    title_lines: int = 0,
    footer_lines: int = 0,
    long_files: bool = False,
) -> DataFrame:
    """Return one record per `line` with a zero-based `row_no`, skipping title and footer lines.

    With `long_files`, chunks of lines are repartitioned instead of whole files, so large files are parsed in parallel.
    """
    if not long_files:
        body = trim_array(lines_of(F.col("text")), title_lines, footer_lines)
        return explode_records(read_text(files_df, encoding), body, "line").drop("text")

    terminated_text = F.concat(_normalize_line_endings(F.col("text")), F.lit("\n"))
    chunks = F.regexp_extract_all(
        terminated_text, F.lit(rf"(?:[^\n]*+\n){{1,{LINES_PER_CHUNK}}}+"), 0
    )
    chunked_files_df = with_columns_evaluated_once(
        _decode_content(files_df, encoding), {"_runs": chunks}
    ).drop("text")
    line_count = (F.size("_runs") - 1) * LINES_PER_CHUNK + F.regexp_count(
        F.element_at("_runs", -1), F.lit("\n")
    )
    with_size_df = with_columns_evaluated_once(
        chunked_files_df, {"_size": line_count - title_lines - footer_lines}
    )
    chunks_df = repartition_evenly(
        explode_records(
            flag_invalid(with_size_df, {NO_RECORDS: F.col("_size") < 1}),
            "_runs",
            "_run",
        ).drop("_runs"),
        "_run",
    )
    lines_df = explode_records(
        chunks_df, trim_array(F.split("_run", "\n"), 0, 1), "line"
    ).withColumn(
        "row_no",
        F.expr(
            f"shiftright(row_no, 32) * {LINES_PER_CHUNK} + row_no % {2**32} - nvl2(line, {title_lines}, 0)"
        ),
    )
    return filter_keeping_invalid(
        lines_df, F.expr("row_no >= 0 AND row_no < _size")
    ).drop("_run", "_size")


def cast_fields(lines_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast the `fields` array column to typed columns and flag lines with unparseable values."""
    typed_cols, cast_checks = {}, {}
    for field, offset in _get_named_field_offsets(fields):
        if field.width == 1:
            value_expr = f"get(fields, {offset})"
            typed_cols[field.name] = field.read(F.expr(value_expr))
            cast_failed = f"{value_expr} != '' AND {field.name} IS NULL"
        else:
            slice_expr = f"slice(fields, {offset + 1}, {field.width})"
            typed_cols[field.name] = F.transform(F.expr(slice_expr), field.read)
            cast_failed = f"size(array_remove({slice_expr}, '')) > size(array_compact({field.name}))"
        if field.read is not to_text:
            cast_checks[f"unreadable {field.name}"] = F.expr(cast_failed)
    return flag_invalid(
        with_columns_evaluated_once(lines_df, typed_cols), cast_checks
    ).drop("fields")


def read_delimited(files_df: DataFrame, layout: DelimitedLayout) -> DataFrame:
    """Return one typed record per line. Empty fields become null; lines with the wrong field count are flagged."""
    lines_df = read_lines(
        files_df,
        layout.encoding,
        layout.title_lines,
        layout.footer_lines,
        layout.long_files,
    )
    split_df = with_columns_evaluated_once(
        lines_df, {"fields": F.split("line", layout.separator)}
    ).drop("line")
    expected_count = sum(field.width for field in layout.fields)
    return cast_fields(
        flag_invalid(split_df, {WRONG_FIELD_COUNT: F.size("fields") != expected_count}),
        layout.fields,
    )


def read_fixed_width(
    files_df: DataFrame, fields: Sequence[Field], encoding: str
) -> DataFrame:
    """Return one typed record per line. Fields are trimmed; blank, missing or unparseable values become null."""
    typed_cols = {
        field.name: field.read(
            F.expr(f"nullif(trim(substring(line, {offset + 1}, {field.width})), '')")
        )
        for field, offset in _get_named_field_offsets(fields)
    }
    return (
        read_lines(files_df, encoding, long_files=True)
        .withColumns(typed_cols)
        .drop("line")
    )


def _normalize_line_endings(text: Column) -> Column:
    """Convert CRLF to LF and remove the final newline."""
    return F.regexp_replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), r"\n\z", "")


def _decode_content(files_df: DataFrame, encoding: str) -> DataFrame:
    decoded_df = with_columns_evaluated_once(
        files_to_records(files_df), {"text": decode(F.col("content"), encoding)}
    )
    return flag_invalid(
        decoded_df.drop("content"),
        {MALFORMED_FILE: F.expr("text IS NULL OR text = ''")},
    )


def _get_named_field_offsets(fields: Sequence[Field]) -> list[tuple[Field, int]]:
    offsets = accumulate((field.width for field in fields), initial=0)
    return [
        (field, offset)
        for field, offset in zip(fields, offsets, strict=False)
        if field.name
    ]
