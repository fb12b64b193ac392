"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import DAY, assert_same_rows, reference_rows, collect_tuples
from wattloom.cli import QUERIES
from wattloom.days import DayRange
from wattloom.feeds import eco2mix, rte
from wattloom.operators import sizing
from wattloom.operators.records import filter_valid
from wattloom.sources.files import read_download_folder, select_files
from wattloom.sources.inputs import read_input


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's untruncated physical plan as text, with AQE disabled."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    for name, value in settings.items():
        spark.conf.set(name, value)
    yield explain
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(spark, sample_dir, monkeypatch):
    """Lower sizing thresholds so the sample generation data needs more tasks than cores, and return the task count."""
    row_count = read_input(spark, sample_dir, "fuel_generation").count()
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    monkeypatch.setattr(
        sizing,
        "ROWS_PER_TASK",
        row_count // (spark.sparkContext.defaultParallelism + 9),
    )
    return -(-row_count // sizing.ROWS_PER_TASK)


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    ("name", "reduction"),
    [
        ("demand_by_zone", "partial_max_by"),
        ("prices_by_zone", "WindowGroupLimit .* Partial"),
    ],
)
def test_partial_deduplication_runs_before_shuffle(
    spark, odd_dir, plan_of, name, reduction
):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert re.search(rf"- Exchange .*\n.*{reduction}", plan)
    assert count_shuffles(plan) == 1


def test_large_table_revisions_scale_partitions_with_row_count(
    spark, sample_dir, plan_of, many_tasks
):
    revisions_df = QUERIES["generation_revisions"](spark, sample_dir)
    _, before_shuffle = plan_of(revisions_df).split("- Exchange ")
    assert f", {many_tasks}), REPARTITION_BY_NUM" in before_shuffle
    assert "Aggregate" not in before_shuffle
    assert_same_rows(revisions_df, reference_rows(sample_dir, "generation_revisions"))


def test_large_table_deduplication_and_averaging_scale_partitions_with_row_count(
    spark, sample_dir, plan_of, many_tasks
):
    prices_df = QUERIES["fuel_capture_prices"](spark, sample_dir)
    plan = plan_of(prices_df)
    assert plan.count(f", {many_tasks}), REPARTITION_BY_NUM") == 2
    assert not re.search(r"- Exchange .*\n.*partial_max_by", plan)
    assert_same_rows(prices_df, reference_rows(sample_dir, "fuel_capture_prices"))


def test_netting_uses_one_scan_and_one_shuffle_after_deduplication(
    spark, odd_dir, plan_of
):
    plan = plan_of(QUERIES["historic_transmission"](spark, odd_dir))
    assert (plan.count("border_exchanges.parquet"), count_shuffles(plan)) == (1, 2)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["elia_solar_clean"](spark, odd_dir))
    assert "EqualTo(dataset,solar_generation_hist)" in plan
    assert "EqualTo(region,Belgium)" in plan
    assert "forecast" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "unit_output_during_outages",
        "plant_capacity_factors",
        "price_coupled_regions",
        "border_hourly_report",
    ],
)
def test_all_joins_are_equi_joins(spark, odd_dir, plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(QUERIES[name](spark, odd_dir)))


def test_outages_and_readings_are_not_broadcast_even_when_small(
    spark, odd_dir, plan_of
):
    assert "Broadcast" not in plan_of(
        QUERIES["unit_output_during_outages"](spark, odd_dir)
    )


def test_reused_unit_readings_are_scanned_once(spark, odd_dir, plan_of):
    assert (
        plan_of(QUERIES["unit_output_during_outages"](spark, odd_dir)).count(
            "unit_generation.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("table", "read", "parser"),
    [
        (
            "market_json_files",
            rte.read_unit_generation,
            "from_json(StructField(body,StructType(",
        ),
        ("market_flat_files", eco2mix.read_balances, "makeValid("),
    ],
)
def test_files_are_parsed_once_in_jvm_without_shuffling_parsed_rows(
    spark, odd_dir, plan_of, table, read, parser
):
    plan = plan_of(filter_valid(read(read_input(spark, odd_dir, table))))
    assert plan.count(parser) == 1
    assert "Python" not in plan
    assert "Exchange" not in plan[: plan.index(parser)]


def test_raw_files_are_pruned_by_dataset_and_day_before_reading(
    spark, tmp_path, request
):
    contents = {
        "a/20241027/é +%.xml": "ok",
        "a/20241028/x": "too long",
        "b/20241027/x": "too long",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(content)
    max_length_key = "spark.sql.sources.binaryFile.maxLength"
    request.addfinalizer(lambda: spark.conf.unset(max_length_key))
    spark.conf.set(max_length_key, "2")
    files_df = select_files(
        read_download_folder(spark, str(tmp_path)), "a", DayRange(last=DAY)
    )
    assert collect_tuples(files_df, "file_name", "content") == [("é +%.xml", b"ok")]
