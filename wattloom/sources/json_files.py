"""Read JSON files as records.

Schemas declare every leaf as a string and `read_fields` casts it afterwards, so an unparseable field
becomes null instead of invalidating the whole file. Spark returns an object or array in such a leaf as raw
JSON, so strings that could be mistaken for one are prefixed with a marker, which `leaf_to_text` removes.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from wattloom.functions.parsing import (
    ColumnParser,
    to_day,
    to_flag,
    to_instant,
    to_int,
    to_long,
    to_number,
)
from wattloom.functions.text import quoted
from wattloom.operators.records import (
    MALFORMED_FILE,
    PROVENANCE_COLUMNS,
    files_to_records,
    flag_invalid,
    evaluate_once,
    explode_records,
    with_columns_evaluated_once,
)
from wattloom.sources.files import repartition_for_parsing

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Valid JSON never starts with this marker. An unescaped quote followed by `{` or `[` can only open a string.
_STRING_MARKER = "{{"
_BRACKETED_STRING_PATTERN = r'"(?=[{\[]|\\u00[57][bB])(?<!\\")'
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+")'


def leaf_to_text(leaf: Column) -> Column:
    """Return a string leaf without its marker, or the raw JSON of any other value."""
    return F.when(
        leaf.startswith(_STRING_MARKER), F.substr(leaf, F.lit(len(_STRING_MARKER) + 1))
    ).otherwise(leaf)


def scalar_text(leaf: Column) -> Column:
    """Like `leaf_to_text`, but return null for objects and arrays."""
    return F.when(
        leaf.startswith(_STRING_MARKER)
        | ~(leaf.startswith("{") | leaf.startswith("[")),
        leaf_to_text(leaf),
    )


def _strip_zero_fraction(text: Column) -> Column:
    return F.regexp_replace(text, r"\.0+$", "")


_READERS: dict[str, ColumnParser] = {
    "string": scalar_text,
    "double": to_number,
    "int": lambda text: to_int(_strip_zero_fraction(text)),
    "bigint": lambda text: to_long(_strip_zero_fraction(text)),
    "boolean": to_flag,
    "date": to_day,
    "timestamp": to_instant,
}


def build_object_schema(
    leaf_names: Iterable[str] = (), nested: Mapping[str, str] | None = None
) -> str:
    """Build the DDL schema of a JSON object from its scalar field names and nested field schemas."""
    field_types = {**dict.fromkeys(leaf_names, "STRING"), **(nested or {})}
    return f"STRUCT<{', '.join(f'{quoted(name)}: {schema}' for name, schema in field_types.items())}>"


def build_array_schema(element_schema: str) -> str:
    """Build the DDL schema of a JSON array."""
    return f"ARRAY<{element_schema}>"


def parse_json(
    files_df: DataFrame, schema: str, root_key: str | None = None
) -> DataFrame:
    """Return one record per file, with the whole document or its top-level `root_key` parsed as `payload`.

    Files with invalid JSON or no payload matching the schema are flagged as malformed.
    """
    document_schema = (
        build_object_schema(nested={root_key: schema}) if root_key else schema
    )
    text = F.regexp_replace(
        F.col("content").cast("string"), _BRACKETED_STRING_PATTERN, f'"{_STRING_MARKER}'
    )
    parsed_df = with_columns_evaluated_once(
        files_to_records(repartition_for_parsing(files_df)),
        {"_envelope": _parse_in_envelope(text, document_schema)},
    )
    # Single-pass parsing drops a whole array if one element mismatches the schema, so fall back to parsing by level.
    fallback = evaluate_once(
        _parse_in_envelope(text, "STRING"),
        lambda envelope: _parse_by_level(_unwrap_envelope(envelope), document_schema),
    )
    document = F.coalesce(_unwrap_envelope(F.col("_envelope")), fallback)
    return _with_payload(parsed_df, document[root_key] if root_key else document).drop(
        "_envelope"
    )


def read_schemaless_objects(files_df: DataFrame, root_key: str) -> DataFrame:
    """Return one record per element of a top-level array, with a `members` map that is null for non-objects.

    Each map value has `text` and `is_string` fields; `text` is raw JSON for non-strings. Duplicate keys keep
    their last value. Elements are parsed individually, so there is no separate limit on file size.
    """
    text = F.regexp_replace(
        F.col("content").cast("string"),
        f'"{_STRING_TAIL_PATTERN}',
        f'"{_STRING_MARKER}$1',
    )
    envelope = _parse_in_envelope(
        text,
        build_object_schema(
            nested={_STRING_MARKER + root_key: build_array_schema("STRING")}
        ),
    )
    parsed_df = with_columns_evaluated_once(
        files_to_records(repartition_for_parsing(files_df)), {"_envelope": envelope}
    )
    elements_df = explode_records(
        _with_payload(
            parsed_df, _unwrap_envelope(F.col("_envelope"))[_STRING_MARKER + root_key]
        ),
        "payload",
        "_element",
    )
    entries = F.map_entries(F.from_json("_element", "MAP<STRING, STRING>"))
    objects_df = with_columns_evaluated_once(
        elements_df.drop("_envelope", "payload"), {"_entries": F.reverse(entries)}
    )

    def strip_markers(entry: Column) -> Column:
        is_string = entry["value"].startswith(_STRING_MARKER)
        raw_json = F.regexp_replace(
            entry["value"], rf'"\Q{_STRING_MARKER}\E{_STRING_TAIL_PATTERN}', '"$1'
        )
        value_text = F.when(is_string, leaf_to_text(entry["value"])).otherwise(raw_json)
        return F.struct(
            leaf_to_text(entry["key"]),
            F.struct(value_text.alias("text"), is_string.alias("is_string")),
        )

    deduplicated_entries = F.expr(
        "filter(_entries, (entry, place) -> array_position(_names, entry.key) = place + 1)"
    )
    members = F.map_from_entries(F.transform(deduplicated_entries, strip_markers))
    with_names_df = with_columns_evaluated_once(
        objects_df, {"_names": F.col("_entries.key")}
    )
    return with_columns_evaluated_once(with_names_df, {"members": members}).drop(
        "_element", "_entries", "_names"
    )


def read_json_records(
    files_df: DataFrame, field_types: Mapping[str, str], root_key: str | None = None
) -> DataFrame:
    """Return one record per element of an array of flat objects, with one typed column per declared field."""
    records_df = explode_records(
        parse_json(
            files_df, build_array_schema(build_object_schema(field_types)), root_key
        ),
        "payload",
        "record",
    )
    return (
        records_df.select(*PROVENANCE_COLUMNS, "record")
        .withColumns(read_fields("record", field_types))
        .drop("record")
    )


def read_fields(struct_col: str, field_types: Mapping[str, str]) -> dict[str, Column]:
    """Cast the string fields of `struct_col` to the given types. Missing or unparseable values become null."""
    return {
        name: _READERS[dtype](F.col(f"{struct_col}.{quoted(name)}"))
        for name, dtype in field_types.items()
    }


def _parse_in_envelope(text: Column, schema: str) -> Column:
    """Parse a document inside a wrapper object so that trailing content, which Spark otherwise ignores, is an error."""
    wrapped_json = F.concat(F.lit('{"body":'), text, F.lit(',"closed":true}'))
    return F.from_json(
        wrapped_json,
        f"body {schema}, closed BOOLEAN, misfit STRING",
        _STRICT_JSON_OPTIONS,
    )


def _unwrap_envelope(envelope: Column) -> Column:
    return F.when(envelope["closed"] & envelope["misfit"].isNull(), envelope["body"])


def _parse_by_level(text: Column, schema: str | DataType) -> Column:
    """Recursively parse well-formed JSON so that only values that do not match the schema become null."""
    data_type = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    if isinstance(data_type, ArrayType):
        return F.transform(
            F.from_json(text, build_array_schema("STRING")),
            lambda item: _parse_by_level(item, data_type.elementType),
        )
    if not isinstance(data_type, StructType):
        return text

    def parse_struct(raw_struct: Column) -> Column:
        return F.struct(
            *(
                _parse_by_level(raw_struct[field.name], field.dataType).alias(
                    field.name
                )
                for field in data_type
            )
        )

    is_object = text.startswith("{") & ~text.startswith(_STRING_MARKER)
    return F.when(
        is_object,
        evaluate_once(
            F.from_json(text, build_object_schema(data_type.names)), parse_struct
        ),
    )


def _with_payload(files_df: DataFrame, payload: Column) -> DataFrame:
    return flag_invalid(
        with_columns_evaluated_once(files_df, {"payload": payload}).drop("content"),
        {MALFORMED_FILE: F.isnull("payload")},
    )
