"""Streaming results must match batch results regardless of micro-batch boundaries, input order and restarts."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.support import (
    arrow_input,
    assert_same_rows,
    at,
    reference_rows,
    input_rows,
    collect_tuples,
    write_data_dir,
)
from wattloom.functions.times import utc_month
from wattloom.sinks.tables import Table
from wattloom.sources.inputs import stream_input
from wattloom.streaming import outages, windows


class StreamInputDir:
    """Streaming source directory for one input table, to which tests add Parquet files."""

    def __init__(self, spark, base_dir: Path, table: str):
        self.table = table
        self.folder = base_dir / f"{table}.parquet"
        self.folder.mkdir()
        self.stream = stream_input(spark, str(base_dir), table, files_per_piece=1)

    def deliver(self, rows):
        file_number = len(list(self.folder.iterdir())) + 1
        pq.write_table(
            arrow_input(self.table, rows), self.folder / f"{file_number}.parquet"
        )
        os.utime(self.folder / f"{file_number}.parquet", (file_number, file_number))


def split_input_rows(data_dir, table):
    rows = list(input_rows(data_dir)[table])
    random.Random(0).shuffle(rows)
    return rows[::2], rows[1::2]


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (outages.track_outages, "outage_messages", "outage_states"),
    ],
)
def test_out_of_order_micro_batches_match_batch_result_after_restart(
    spark, odd_dir, tmp_path, warehouse, job, table, expected
):
    source = StreamInputDir(spark, tmp_path, table)
    for batch_rows in split_input_rows(odd_dir, table):
        source.deliver(batch_rows)
        result_df = job(source.stream, warehouse)
    assert_same_rows(result_df, reference_rows(odd_dir, expected))


def test_counts_versions_across_blocks_and_log_compactions(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(outages, "PIECES_BEFORE_FOLDING", 1)
    source = StreamInputDir(spark, tmp_path, "outage_messages")
    for versions in (
        [(63, "05:00"), (2**40, "01:00:00.900")],
        [(63, "05:00"), (64, "05:00")],
        [(-1, "02:00")],
    ):
        source.deliver(
            {"outage_kind": "forced", "mrid": "1", "version": n, "enddatetime": at(end)}
            for n, end in versions
        )
        states_df = outages.track_outages(source.stream, warehouse, state_partitions=3)
    assert collect_tuples(
        states_df, "version", "version_count", "end_shift_seconds"
    ) == [(2**40, 4, -3599)]
    assert warehouse.table(outages.SUMMARY_LOG).partitions() == ["-1"]
    assert (
        len(
            list(
                (tmp_path / "warehouse/streams/outage_summaries/state/0").glob("[0-9]*")
            )
        )
        == 3
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    ("restarts", "day"), [(False, "2024-10-27"), (True, "1969-01-01")]
)
def test_hourly_window_accepts_revisions_until_finalized(
    spark, tmp_path, warehouse, restarts, day
):
    def run_stream():
        return windows.settle_exchange_means(
            source.stream, warehouse, "2 hours", state_partitions=2
        )

    source = StreamInputDir(spark, tmp_path, "border_exchanges")
    border = {"exchange_type": "flow", "in_domain": "be", "out_domain": "fr"}
    for batch_id, points in enumerate(
        [[("00:00", 1), ("00:15", 3)], [("00:00", 5), ("03:00", 7)], [("00:30", 999)]]
    ):
        border["batch_id"] = batch_id
        source.deliver(
            border | {"for_date": at(f"{day}T{time}"), "value": mw}
            for time, mw in points
        )
        if restarts:
            run_stream()
    assert collect_tuples(run_stream()) == [("flow", "be", "fr", at(day), 2, 4.0)]


def make_flow(time, value, **overrides):
    border = {"exchange_type": "flow", "in_domain": "be", "out_domain": "fr"}
    return border | {"for_date": at(time), "value": value} | overrides


@pytest.mark.parametrize(("files_per_piece", "pieces"), [(1, 6), (4, 2), (None, 1)])
def test_watermark_is_tracked_per_delivery_regardless_of_micro_batch_size(
    spark, tmp_path, tmp_path_factory, warehouse, files_per_piece, pieces
):
    source, rng, rows = (
        StreamInputDir(spark, tmp_path, "border_exchanges"),
        random.Random(0),
        [],
    )
    for month, hours in [(1, 30), (2, 12), (3, 40), (4, 40), (5, 55), (None, 70)]:
        delivery_rows = [
            make_flow(
                "00:00",
                rng.choice([None, *range(9)]),
                for_date=at("00:00") + timedelta(minutes=15 * rng.randrange(4 * hours)),
                in_domain=rng.choice(["be", "nl", None]),
                loaded_at=month and at(f"2025-0{month}-01"),
                batch_id=rng.randrange(3),
                row_no=len(rows) + offset,
            )
            for offset in range(400)
        ]
        source.deliver(delivery_rows + delivery_rows[:50])
        rows += delivery_rows
    stream_df = stream_input(spark, str(tmp_path), source.table, files_per_piece)
    result_df = windows.settle_exchange_means(
        stream_df, warehouse, delivery=utc_month("loaded_at")
    )
    nulls_last_rows = [
        row | {"loaded_at": row["loaded_at"] or at("2025-06-01")} for row in rows
    ]
    reference_dir = write_data_dir(
        tmp_path_factory.mktemp("whole"), {source.table: nulls_last_rows}
    )
    assert_same_rows(result_df, reference_rows(reference_dir, "settled_exchange_means"))
    assert (
        warehouse.table(windows.PENDING_POINTS).partitions()
        == [str(batch_id) for batch_id in range(pieces)][-2:]
    )


@pytest.mark.parametrize(
    "last_written", ["settled_exchange_means", "open_exchange_points"]
)
def test_mid_batch_failure_does_not_lose_or_rewrite_means(
    spark, tmp_path, warehouse, monkeypatch, last_written
):
    replace_partitions = Table.replace_partitions

    def write_then_fail(table, *args, **kwargs):
        replace_partitions(table, *args, **kwargs)
        if table.spec.name == last_written:
            raise OSError("stopped")

    def run_stream():
        return windows.settle_exchange_means(source.stream, warehouse, "2 hours")

    source = StreamInputDir(spark, tmp_path, "border_exchanges")
    assert run_stream().isEmpty()
    source.deliver([make_flow("00:00", 1), make_flow("03:00", 2)])
    run_stream()
    source.deliver(
        [make_flow("00:15", 999), make_flow("03:15", 4), make_flow("06:00", 5)]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace_partitions", write_then_fail)
        run_stream()
    committed_files = warehouse.table(windows.FINALIZED_MEANS).read().inputFiles()
    source.deliver([make_flow("23:00", 999, in_domain=None)])
    source.deliver([make_flow("03:30", 999), make_flow("09:00", 6)])
    result_df = run_stream()
    expected = [(at("00:00"), 1, 1.0), (at("03:00"), 2, 3.0), (at("06:00"), 1, 5.0)]
    assert collect_tuples(result_df, "hour_start", "points", "avg_value") == expected
    assert set(committed_files) < set(result_df.inputFiles())


def test_large_micro_batch_uses_more_tasks_and_retains_only_pending_points(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 60)
    source = StreamInputDir(spark, tmp_path, "border_exchanges")
    source.deliver(
        make_flow(f"{hour:02}:00", hour, in_domain=str(zone))
        for hour in range(24)
        for zone in range(10)
    )
    result_df = windows.settle_exchange_means(
        source.stream, warehouse, "1 hour 30 minutes", state_partitions=2
    )
    assert (result_df.count(), len(result_df.inputFiles())) == (210, 4)
    assert warehouse.table(windows.PENDING_POINTS).read().count() == 30


@pytest.mark.parametrize("delay", ["soon", "-1 hour"])
def test_rejects_invalid_watermark_delay(spark, tmp_path, warehouse, delay):
    with pytest.raises(ValueError, match="is no delay"):
        windows.settle_exchange_means(
            StreamInputDir(spark, tmp_path, "border_exchanges").stream, warehouse, delay
        )
