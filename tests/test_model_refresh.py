"""Tests for persisted models: incremental refresh of affected partitions and reads from a new session."""

from datetime import date

import pytest

from tests.odd_inputs import xml_files as xml
from tests.support import at, make_input_df, collect_tuples
from wattloom.days import DayRange
from wattloom.plans.end_to_end import files_to_models
from wattloom.plans.model_build import get_top_level_models
from wattloom.plans.model_refresh import (
    BATCH_INPUTS,
    read_persisted_models,
    register_persisted_models,
    refresh_from_batches,
)
from wattloom.sinks.tables import Table
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.inputs import read_inputs

STORED_MODELS = ("net_generation_by_fuel", "rt_gen_byfuel_wide")


def make_batches(spark, batch_id, *points):
    """Build input batches from (day of October, fuel code, resolution) tuples, using the batch ID as the power."""
    common_fields = {
        "batch_id": batch_id,
        "generation_mw": batch_id,
        "generatedpower": batch_id,
        "dataset": "rt_gen_byfuel",
    }
    common_fields |= {
        "bidding_zone": "be",
        "psr_type": "B04",
        "flow_type": "generation",
    }
    rows = [
        common_fields
        | {
            "fuelcode": fuel_code,
            "resolutioncode": resolution,
            "for_date": midnight,
            "datetime": midnight,
        }
        for day, fuel_code, resolution in points
        for midnight in [at(f"2024-10-{day}")]
    ]
    return {
        name: make_input_df(spark, name, rows)
        for name in ("fuel_generation", "belgian_readings")
    }


def rewritten_days(warehouse, name, previous_files):
    return {
        path.split("=")[-1][:10]
        for path in set(warehouse.read(name).inputFiles()) - set(previous_files)
    }


def test_refresh_rewrites_only_affected_partitions_unless_pivot_schema_changes(
    spark, areas, code_lists, warehouse, monkeypatch
):
    def refresh(*batch_args):
        files = [warehouse.read(name).inputFiles() for name in STORED_MODELS]
        refresh_from_batches(make_batches(spark, *batch_args), warehouse)
        return [
            sorted(day[-2:] for day in rewritten_days(warehouse, *pair))
            for pair in zip(STORED_MODELS, files)
        ]

    def fail_write(*_, **__):
        raise OSError("stopped")

    inputs = {name: make_input_df(spark, name, []) for name in BATCH_INPUTS} | {
        "areas": areas,
        "code_lists": code_lists,
    }
    refresh_from_batches(
        inputs | make_batches(spark, 1, (26, "NG", "PT15M"), (27, "NG", "PT15M")),
        warehouse,
    )
    assert refresh(2, (27, "NG", "PT15M")) == [["27"], ["27"]]

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite", fail_write)
        refresh(3, (28, "ng", "PT15M"))
    assert refresh(3, (28, "ng", "PT15M")) == [["28"], ["26", "27", "28"]]
    assert collect_tuples(warehouse.read(STORED_MODELS[1]), "ng", "ng_2") == [
        (0, 3),
        (1, 0),
        (2, 0),
    ]

    assert refresh(4, (28, "ng", "PT60M")) == [["28"], ["26", "27"]]
    assert collect_tuples(warehouse.read(STORED_MODELS[1]).drop("for_date")) == [
        ("B04", 1, 1),
        ("B04", 2, 2),
    ]
    assert collect_tuples(warehouse.read(STORED_MODELS[0]), "generation_mw") == [
        (1,),
        (2,),
        (4,),
    ]


def test_persisted_models_read_latest_records_from_merged_inputs_without_shuffle(
    spark, areas, code_lists, warehouse, capsys
):
    key_fields = {"for_date": at("00:00"), "out_bidding_zone_mrid": "be"}
    versions_df = make_input_df(
        spark,
        "zone_demand",
        [key_fields | {"batch_id": n, "load_mw": n} for n in (1, 3, 2)],
    )
    inputs = {name: make_input_df(spark, name, []) for name in BATCH_INPUTS} | {
        "areas": areas,
        "code_lists": code_lists,
    }
    refresh_from_batches(inputs | {"zone_demand": versions_df}, warehouse)
    demand_df = read_persisted_models(warehouse)["demand_by_zone"]
    demand_df.explain()
    assert "- Exchange" not in capsys.readouterr().out
    assert collect_tuples(demand_df, "load_mw") == [(3,)]


def test_single_day_run_preserves_other_days_and_models_are_readable_in_new_session(
    spark, odd_dir, warehouse
):
    xml_files_df, *other_inputs = read_inputs(
        spark, odd_dir, "market_xml_files", "market_json_files", "areas", "code_lists"
    )
    initial_counts = dict(
        collect_tuples(
            files_to_models(xml_files_df, *other_inputs, warehouse).report(),
            "model",
            "row_count",
        )
    )
    files = warehouse.read(STORED_MODELS[0]).inputFiles()
    day = date(2025, 3, 1)

    document = xml.document(
        xml.generation_series(xml.period((1, 5), start="2025-03-01T00:00Z"))
    )
    new_files_df = make_input_df(
        spark,
        "market_xml_files",
        [xml.file_row("A75", document, for_day=day, file_id=999)],
    )
    report_df = files_to_models(
        xml_files_df.union(new_files_df), *other_inputs, warehouse, DayRange(day, day)
    ).report()
    added_counts = dict(
        collect_tuples(report_df.filter("row_count > 0"), "model", "row_count")
    )
    assert added_counts == {"net_generation_by_fuel": 1, "be_generation_multisource": 1}
    assert rewritten_days(warehouse, STORED_MODELS[0], files) == {"2025-03-01"}

    new_session = spark.newSession()
    register_persisted_models(Warehouse(new_session, warehouse.folder.uri))
    assert len(initial_counts) == 18
    assert {
        name: new_session.table(name).count() - added_counts.get(name, 0)
        for name in get_top_level_models()
    } == initial_counts
