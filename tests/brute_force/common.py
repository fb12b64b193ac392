"""Strict parsers that raise ValueError on invalid input, plus deduplication and grouping helpers."""

import re
from datetime import date, datetime, timezone


def number(text):
    if not isinstance(text, str) or not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text
    ):
        raise ValueError(text)
    return float(text)


def integer(text, bits=32):
    if (
        not isinstance(text, str)
        or not re.fullmatch(r"\s*[+-]?\d+\s*", text)
        or abs(int(text)) >= 2 ** (bits - 1)
    ):
        raise ValueError(text)
    return int(text)


def long(text):
    return integer(text, 64)


def instant(text):
    if not isinstance(text, str) or ":" not in text:
        raise ValueError(text)
    ts = datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    return ts.astimezone(timezone.utc) if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def day(text):
    return date.fromisoformat(text or "")


def parse_or_none(parser, value):
    try:
        return parser(value)
    except ValueError:
        return None


def split_lines(text):
    lines = re.split(r"\r?\n", text)
    return lines[:-1] if lines[-1] == "" else lines


def files_newest_first(files, *datasets):
    return sorted(
        (file for file in files if file["dataset"] in datasets),
        key=lambda file: -file["file_id"],
    )


def first_per_key(rows, *key_columns, null_keys=False):
    first_rows = {}
    for row in rows:
        key = tuple(row[name] for name in key_columns)
        if null_keys or None not in key:
            first_rows.setdefault(key, row)
    return list(first_rows.values())


def latest_downloads(files, dataset, *key_columns):
    return first_per_key(
        files_newest_first(files, dataset), *key_columns, null_keys=True
    )


def code_lookup(tables, list_name):
    entries = sorted(
        (entry for entry in tables["code_lists"] if entry["list_name"] == list_name),
        key=lambda e: e["entry_id"],
    )
    return {entry["code"]: entry["meaning"] for entry in first_per_key(entries, "code")}


def group_by_key(rows, key_func):
    groups = {}
    for row in rows:
        groups.setdefault(key_func(row), []).append(row)
    return groups


def total(values):
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None
