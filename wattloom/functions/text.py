"""Helpers for text cleaning, code mapping and column naming."""

from collections.abc import Iterable, Mapping
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only byte range where windows-1252 and Latin-1 differ.
_WINDOWS_RANGE = bytes(range(0x80, 0xA0))


def decode(content: Column, encoding: str) -> Column:
    """Read bytes as 'utf-8', 'latin-1' or 'windows-1252'; bytes that the encoding lacks give U+FFFD."""
    if encoding == "utf-8":
        return F.ltrim(
            F.make_valid_utf8(content.cast("string")), F.lit("\N{BYTE ORDER MARK}")
        )
    latin1_text = F.decode(content, "ISO-8859-1")
    if encoding == "latin-1":
        return latin1_text
    if encoding == "windows-1252":
        return F.translate(
            latin1_text,
            _WINDOWS_RANGE.decode("latin-1"),
            _WINDOWS_RANGE.decode(encoding, "replace"),
        )
    raise ValueError(f"unsupported encoding {encoding!r}")


def strip_markup(text: Column) -> Column:
    """Remove markup tags in a single pass, preserving entities and unmatched angle brackets."""
    return F.regexp_replace(text, "<[^<>]*>", "")


def snake_case(text: Column | str) -> Column:
    """Lowercase the text and replace each space with an underscore."""
    return F.replace(F.lower(text), F.lit(" "), F.lit("_"))


def map_codes(code: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up codes in a small static mapping, returning null for unmapped codes."""
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), code
    )


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_column_names(
    raw_names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Build unique column names from data values, appending '_2', '_3' and so on to resolve collisions.

    Names are compared case-insensitively to match Spark's column resolution.
    """
    used_names = {name.casefold() for name in taken}
    unique_names = []
    for base_name in (name or "unnamed" for name in raw_names):
        name, suffixes = base_name, count(2)
        while name.casefold() in used_names:
            name = f"{base_name}_{next(suffixes)}"
        used_names.add(name.casefold())
        unique_names.append(name)
    return unique_names
