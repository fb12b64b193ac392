from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import at, collect_rows
from wattloom.days import DayRange
from wattloom.functions import parsing, text, times
from wattloom.sources.text_files import parse_csv_rows, format_csv_rows, lines_of


def apply_column_function(spark, function, values, dtype="STRING"):
    df = spark.range(1).select(
        F.explode(F.array(*(F.lit(value).cast(dtype) for value in values))).alias(
            "given"
        )
    )
    return [
        row["result"]
        for row in collect_rows(df.select(function(F.col("given")).alias("result")))
    ]


@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (
            parsing.to_number,
            {
                "-1.5e2": -150.0,
                " .5 ": 0.5,
                "7.": 7.0,
                "1d": None,
                "NaN": None,
                "0x10": None,
                "": None,
            },
        ),
        (
            parsing.to_spanish_number,
            {"1.234,56": 1234.56, "-5,00": -5.0, "1,2,3": None, "s/d": None},
        ),
        (parsing.to_int, {"12": 12, "1.5": None, "3000000000": None}),
        (parsing.to_flag, {"true": True, "false": False, "1": None}),
        (
            parsing.to_day,
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-02": None},
        ),
        (
            parsing.to_written_time,
            {"2024-10-27T02:00:00.000+02:00": datetime(2024, 10, 27, 2), "soon": None},
        ),
        (
            parsing.to_instant,
            {
                "2024-10-27T01:00Z": at("01:00"),
                "2024-10-27T02:00:00.250+02:00": at("00:00:00.250"),
                "2024-10-27 03:00:00": at("03:00"),
                "2024-10-27T25:00Z": None,
                "2024": None,
            },
        ),
        (text.strip_markup, {"<p>0 < x <i>MW</i> > 1</p>": "0 < x MW > 1"}),
        (lines_of, {"a\r\nb\n": ["a", "b"], "a\n\n": ["a", ""], "a\rb": ["a\rb"]}),
    ],
)
def test_text_parsing_is_strict(spark, reader, cases):
    assert apply_column_function(spark, reader, [*cases, None]) == [
        *cases.values(),
        None,
    ]


def test_paris_time_to_utc_uses_standard_offset_in_dst_overlap_and_gap(spark):
    cases = {
        "2024-10-27 02:30": "2024-10-27T01:30",
        "2024-10-27 01:30": "2024-10-26T23:30",
        "2024-03-31 02:30": "2024-03-31T01:30",
        "2024-07-01 12:00": "2024-07-01T10:00",
        "2024-03-10 02:30": "2024-03-10T01:30",
    }
    utc_timestamps = apply_column_function(
        spark,
        lambda local_time: times.local_time_to_utc(local_time, times.PARIS),
        cases,
        "TIMESTAMP_NTZ",
    )
    assert utc_timestamps == [at(timestamp) for timestamp in cases.values()]


@pytest.mark.parametrize(
    ("period", "start"),
    [
        ("ten_minutes", "1969-12-31T23:50"),
        ("hour", "1969-12-31T23:00"),
        ("day", "1969-12-31"),
        ("year", "1969-01-01"),
    ],
)
def test_period_start_truncates_pre_epoch_timestamps_in_utc(spark, period, start):
    timestamps = ["1969-12-31 23:59:59.5Z"]
    assert apply_column_function(
        spark,
        lambda timestamp: times.period_start(timestamp, period),
        timestamps,
        "TIMESTAMP",
    ) == [at(start)]


def test_ticks_count_from_year_one(spark):
    assert apply_column_function(
        spark, times.ticks_since_year_one, ["1970-01-01"], "DATE"
    ) == [621355968000000000]


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1", "windows-1252"])
def test_decode_matches_python_for_every_byte(spark, encoding):
    content = bytes(range(256)) + "é€".encode()
    assert apply_column_function(
        spark, lambda raw: text.decode(raw, encoding), [content], "BINARY"
    ) == [content.decode(encoding, "replace")]


def test_csv_round_trip_preserves_special_characters_and_long_fields(spark):
    rows = [["a", "", ' "b", c'], ["line\r\nbreak", '""' * 50_000, "\r"]]
    result_df = spark.range(1).select(
        parse_csv_rows(format_csv_rows(F.lit(rows))).alias("rows")
    )
    assert collect_rows(result_df) == [{"rows": rows}]


def test_duplicate_column_names_get_suffixes():
    assert text.make_unique_column_names(
        ["ng", "NG", "ng_2", "", "id"], taken=["ID"]
    ) == [
        "ng",
        "NG_2",
        "ng_2_2",
        "unnamed",
        "id_2",
    ]


def test_day_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its last day"):
        DayRange(date(2024, 1, 2), date(2024, 1, 1))
