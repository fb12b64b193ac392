"""Tests that retrying tasks that fail after producing output neither loses nor duplicates data."""

from tests.support import at, fail_first_task_attempt, collect_tuples
from wattloom.sinks.specs import TableSpec


def test_task_retry_writes_each_row_exactly_once(spark, warehouse):
    load_result = warehouse.table(TableSpec("numbers")).overwrite(
        fail_first_task_attempt(spark.range(100, numPartitions=2))
    )
    assert collect_tuples(load_result.table.read()) == [
        (row_id,) for row_id in range(100)
    ]


def test_task_retry_writes_complete_files_and_lists_each_once(
    spark, warehouse, tmp_path
):
    files_df = spark.range(4, numPartitions=2).selectExpr(
        "STRING(id) AS location", "BINARY('file ' || id) AS content"
    )
    written_df = fail_first_task_attempt(warehouse.files("tree").write(files_df))
    assert collect_tuples(written_df, "location") == [(name,) for name in "0123"]
    contents_by_name = {
        path.name: path.read_text()
        for path in (tmp_path / "warehouse/files/tree").iterdir()
    }
    assert contents_by_name == {name: f"file {name}" for name in "0123"}
