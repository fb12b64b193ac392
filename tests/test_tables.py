"""Tests for table guarantees: order-independent upserts, partition replacement, load reports and atomic writes."""

from dataclasses import replace
from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.support import collect_tuples
from wattloom.days import DayRange
from wattloom.folders import Folder
from wattloom.session import CHECKPOINT_SETTING, create_temp_dir, staging
from wattloom.sinks.snapshots import Snapshot
from wattloom.sinks.specs import ByPeriod, TableSpec, columns
from wattloom.sinks.tables import count_rejected_records
from wattloom.sinks.warehouse import Warehouse

SPEC = TableSpec(
    "readings",
    columns("day date, meter string, value int"),
    ("day", "meter"),
    ByPeriod("day"),
)


def make_batch(spark, *rows):
    """Build a DataFrame from (day of January 2024, meter, value, file_id) tuples."""
    values = ", ".join(
        str((*row, row_no)).replace("None", "NULL") for row_no, row in enumerate(rows)
    )
    return spark.sql(
        f"""SELECT make_date(2024, 1, day) AS day, STRING(meter), INT(value), file_id, row_no
            FROM VALUES {values} AS given(day, meter, value, file_id, row_no)"""
    )


def collect_readings(df):
    return [(day.day, meter, value) for day, meter, value in collect_tuples(df)]


@pytest.fixture
def table(warehouse):
    return warehouse.table(SPEC)


@pytest.mark.parametrize("order", list(permutations(range(2))))
def test_upsert_is_order_independent_and_idempotent(spark, table, order):
    batches = [
        [(1, "a", 10, 1), (1, "b", 11, 1), (2, "a", 12, 1)],
        [(1, "a", None, 2), (1, "a", 21, 2), (3, "a", 22, 2)],
    ]
    for index in (*order, order[0]):
        table.upsert(make_batch(spark, *batches[index]))
    assert collect_readings(table.read()) == [
        (1, "a", None),
        (1, "b", 11),
        (2, "a", 12),
        (3, "a", 22),
    ]


@pytest.mark.parametrize("order", list(permutations(range(2))))
def test_upsert_batches_is_order_independent_without_caching(
    spark, table, monkeypatch, order
):
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    batches = [
        [(1, "a", 10, 1), (1, "b", 11, 1), (2, "a", 12, 1), (2, "a", 13, 1)],
        [
            (1, "a", None, 2),
            (1, "a", 21, 2),
            (3, "a", 22, 2),
            (4, None, 23, 2),
            (4, None, 23, 2),
        ],
    ]
    loads = {
        index: table.upsert_batches(make_batch(spark, *batches[index]))
        for index in (*order, order[0])
    }
    assert collect_readings(table.read()) == [
        (1, "a", None),
        (1, "b", 11),
        (2, "a", 12),
        (3, "a", 22),
    ]
    assert table.read(provenance=True).columns == [*SPEC.columns, "file_id", "row_no"]
    assert loads[1].partitions == ["2024-01-01", "2024-01-03"]
    assert collect_tuples(table.rejects(), "row_no", "problem") == [
        (3, "null key"),
        (4, "null key"),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.upsert(make_batch(spark, (1, "a", 1, 1), (2, "a", 2, 1)))
    before_df = table.read()
    unaffected_files = table.read(["2024-01-02"]).inputFiles()
    assert table.upsert(make_batch(spark, (1, "a", 3, 2))).partitions == ["2024-01-01"]
    assert table.read_days(DayRange(date(2024, 1, 2))).inputFiles() == unaffected_files
    assert collect_readings(before_df) == [(1, "a", 1), (2, "a", 2)]
    assert [folder.rpartition("=")[2] for folder in table.obsolete_folders()] == [
        "2024-01-01"
    ]


def test_insert_absent_does_not_update_existing_rows(spark, table):
    table.insert_absent(make_batch(spark, (1, "a", 1, 1)))
    table.insert_absent(make_batch(spark, (1, "a", 2, 2), (1, "b", 3, 2)))
    assert collect_readings(table.read()) == [(1, "a", 1), (1, "b", 3)]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, table):
    table.overwrite(make_batch(spark, (1, "a", 1, 1), (2, "a", 2, 1), (3, "a", 3, 1)))
    table.replace_partitions(make_batch(spark, (1, "b", 4, 2)), emptied=["2024-01-02"])
    assert collect_readings(table.read()) == [(1, "b", 4), (3, "a", 3)]


@pytest.mark.parametrize("grain", ["day", "month"])
def test_rewrite_days_preserves_other_days_in_same_partition(spark, tmp_path, grain):
    table = Warehouse(spark, str(tmp_path), grain).table(SPEC)
    table.overwrite(
        make_batch(
            spark, (1, "a", 1, 1), (2, "a", 2, 1), (2, "b", 3, 1), (3, "a", 4, 1)
        )
    )
    days = DayRange(date(2024, 1, 2), date(2024, 1, 3))
    table.rewrite_days(
        days,
        make_batch(spark, (2, "a", 5, 2)),
        kept=lambda df: df.filter("meter != 'a'"),
    )
    assert collect_readings(table.read()) == [(1, "a", 1), (2, "a", 5), (2, "b", 3)]
    assert collect_readings(table.read_days(days)) == [(2, "a", 5), (2, "b", 3)]


def test_overwrite_with_empty_dataframe_truncates_table(spark, table):
    table.overwrite(make_batch(spark, (1, "a", 1, 1)))
    table.overwrite(make_batch(spark, (1, "a", 1, 1)).filter("false"))
    assert table.read().dtypes == list(SPEC.columns.items())
    assert table.read().isEmpty()


def test_null_key_rejects_are_not_duplicated_on_reload(spark, table):
    batch_df = make_batch(
        spark, (1, None, 1, 1), (1, None, 1, 1), (None, "a", 2, 1), (1, "a", 3, 1)
    )
    table.upsert(batch_df)
    assert collect_tuples(count_rejected_records([table.upsert(batch_df)])) == [
        ("readings", "null key", 3)
    ]
    assert collect_tuples(table.rejects(), "row_no") == [(0,), (1,), (2,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(make_batch(spark, (1, "a", 1, 1)))
    failing_df = table.read(provenance=True).withColumn(
        "value", F.raise_error("disk full").cast("int")
    )
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(failing_df)
    assert collect_readings(table.read()) == [(1, "a", 1)]


def test_load_interrupted_before_commit_can_be_retried(spark, table, monkeypatch):
    def interrupt_commit(*_):
        raise KeyboardInterrupt

    table.upsert(make_batch(spark, (1, "a", 1, 1)))
    updates_df = make_batch(spark, (1, "a", 2, 2), (2, "a", 3, 2))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "publish_text", interrupt_commit)
        table.upsert(updates_df)
    assert collect_readings(table.read()) == [(1, "a", 1)]
    assert collect_readings(table.upsert(updates_df).table.read()) == [
        (1, "a", 2),
        (2, "a", 3),
    ]


def test_stale_write_fails_without_overwriting_concurrent_commit(spark, table):
    def merge_with_concurrent_write(_, incoming_df):
        table.upsert(make_batch(spark, (2, "a", 2, 2)))
        return incoming_df

    table.upsert(make_batch(spark, (1, "a", 1, 1)))
    with pytest.raises(FileExistsError):
        table.merge(make_batch(spark, (1, "a", 3, 3)), merge_with_concurrent_write)
    assert collect_readings(table.read()) == [(1, "a", 1), (2, "a", 2)]


def test_upsert_rejects_schema_or_partitioning_mismatch(spark, warehouse, table):
    batch_df = make_batch(spark, (1, "a", 1, 1))
    with pytest.raises(ValueError, match="value int"):
        table.upsert(batch_df.withColumn("value", F.lit("1")))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(batch_df)
    with pytest.raises(ValueError, match="is partitioned by"):
        warehouse.table(replace(SPEC, partitioning=ByPeriod("day", "year"))).upsert(
            batch_df
        )


def test_finds_latest_snapshot_without_directory_listing(spark, tmp_path, monkeypatch):
    folder = Folder(spark, str(tmp_path))
    monkeypatch.delattr(Folder, "find")
    for version in range(10):
        assert Snapshot.latest(folder).number == version
        Snapshot(version + 1).publish(folder)


def test_temp_dirs_use_shared_checkpoint_dir_and_staging_cleans_up_only_its_own(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    first_dir = create_temp_dir(session)
    second_dir = create_temp_dir(session)
    assert first_dir.uri != second_dir.uri
    assert first_dir.uri.startswith(Folder(spark, str(tmp_path)).uri)
    with staging(session) as stage:
        assert stage(session.range(3)).count() == len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 2


def test_create_temp_dir_leaves_session_checkpoint_dir_unset(spark):
    create_temp_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is None or spark.conf.get(
        CHECKPOINT_SETTING, None
    )
