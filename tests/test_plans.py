"""Tests for model builds, merges, parameterised SQL and the database sink."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import DAY, at, make_input_df, collect_tuples
from wattloom.days import DayRange
from wattloom.plans.backfills import (
    backfill_demand,
    rebuild_net_generation,
    store_first_publications,
)
from wattloom.plans.bound_sql import run_sql
from wattloom.plans.model_build import Model, build_models, read_model_inputs


def make_generation_df(spark, *points):
    common_fields = {
        "for_date": at("00:00"),
        "psr_type": "B04",
        "flow_type": "generation",
    }
    rows = [
        {
            "bidding_zone": zone,
            "generation_mw": mw,
            "batch_id": batch_id,
            **common_fields,
        }
        for zone, mw, batch_id in points
    ]
    return make_input_df(spark, "fuel_generation", rows)


def make_demand_df(spark, *points):
    rows = [
        {"out_bidding_zone_mrid": zone, "for_date": at(time), "load_mw": mw}
        for zone, time, mw in points
    ]
    return make_input_df(spark, "zone_demand", rows)


def test_selecting_a_model_builds_its_upstream_dependencies(spark, odd_dir, warehouse):
    selection = ["elia_generation_multisource"]
    inputs = read_model_inputs(spark, odd_dir, selection)
    ((name, row_count),) = collect_tuples(
        build_models(inputs, warehouse, selection).report(), "model", "row_count"
    )
    assert sorted(inputs) == ["belgian_readings", "code_lists"]
    assert warehouse.table_names() == ["da_gen_byfuel_wide", "rt_gen_byfuel_wide"]
    assert spark.table(name).count() == row_count
    assert any("rt_gen_byfuel_wide" in path for path in spark.table(name).inputFiles())


def test_model_failure_skips_only_downstream_models(spark, warehouse):
    models = {
        "broken": Model(
            lambda df: df.filter(F.raise_error("no good").isNull()), ["input"]
        ),
        "downstream": Model(lambda df, _: df, ["sound", "broken"]),
        "sound": Model(lambda df: df.filter("false"), ["input"]),
    }
    build = build_models(
        {"input": make_demand_df(spark, ("be", "00:00", 1))}, warehouse, models=models
    )
    assert (list(build.failed), build.skipped) == (["broken"], ["downstream"])
    assert collect_tuples(build.report()) == [("sound", 0, None, None)]
    with pytest.raises(RuntimeError, match="broken"):
        build.raise_on_failure()


def test_net_generation_rebuild_is_limited_to_date_range(
    spark, areas, code_lists, warehouse
):
    def make_source_df(mw, *times):
        common_fields = {
            "bidding_zone": "be",
            "psr_type": "B04",
            "flow_type": "generation",
            "generation_mw": mw,
        }
        return make_input_df(
            spark,
            "fuel_generation",
            [{**common_fields, "for_date": at(time)} for time in times],
        )

    rebuild_net_generation(
        make_source_df(1, "00:00", "23:45", "2024-10-28"), areas, code_lists, warehouse
    )
    load = rebuild_net_generation(
        make_source_df(2, "23:45", "2024-10-28"),
        areas,
        code_lists,
        warehouse,
        DayRange(DAY, DAY),
    )
    assert collect_tuples(load.table.read(), "for_date", "generation_mw") == [
        (at("23:45"), 2.0),
        (at("2024-10-28"), 1.0),
    ]


def test_bound_parameters_prevent_sql_injection(spark, areas):
    areas.createOrReplaceTempView("known_areas")
    query = "SELECT code FROM IDENTIFIER(:table) WHERE array_contains(:names, name) OR name = :name"
    # Simulated SQL injection attempt.
    payload = "x' OR '1'='1"
    parameters = {"table": "known_areas", "names": ["BE", payload], "name": payload}
    assert collect_tuples(run_sql(spark, query, parameters)) == [("be",)]


@pytest.mark.parametrize(
    "table",
    [
        "(SELECT 1)",
        "known_areas WHERE true",
        "no_such_table",
        "parquet.`{data}/areas.parquet`",
        5,
    ],
)
def test_table_parameter_must_name_an_existing_table(spark, odd_dir, table):
    with pytest.raises(ValueError, match="names no table"):
        run_sql(
            spark,
            "SELECT * FROM identifier( :t )",
            {"t": table.format(data=odd_dir) if isinstance(table, str) else table},
        )


@pytest.mark.parametrize("spelling", ["/* t */ :t", ":t || ''", "concat(:t)"])
def test_identifier_expressions_cannot_read_file_paths(spark, odd_dir, spelling):
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_sql(
            spark,
            f"SELECT * FROM IDENTIFIER({spelling})",
            {"t": f"parquet.`{odd_dir}/areas.parquet`"},
        )
    assert spark.conf.get("spark.sql.runSQLOnFiles") == "true"


def test_backfill_preserves_files_for_other_zones_and_days(spark, areas, warehouse):
    points = [("be", "00:00", 1), ("fr", "00:00", 1), ("be", "2024-10-28", 1)]
    before_df = store_first_publications(
        make_demand_df(spark, *points), warehouse
    ).table.read()
    revised_df = make_demand_df(spark, *((zone, time, 2) for zone, time, _ in points))
    after_df = backfill_demand(
        revised_df, areas, warehouse, DayRange(DAY, DAY), ["BE"]
    ).table.read()
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 2
    assert collect_tuples(after_df, "out_bidding_zone_mrid", "load_mw") == [
        ("be", 1),
        ("be", 2),
        ("fr", 1),
    ]
