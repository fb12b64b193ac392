"""Compare each query with its SQL or brute-force reference implementation on edge-case and sample data."""

import math
from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from datetime import timezone

import pytest

from tests.brute_force import analyses, flat_feeds, json_feeds, xml_feeds
from tests.brute_force.common import group_by_key
from tests.support import (
    assert_same_rows,
    at,
    reference_rows,
    reference_table,
    input_rows,
    collect_rows,
    write_data_dir,
)
from wattloom.cli import QUERIES
from wattloom.plans.model_build import get_top_level_models

BRUTE_FORCE = {
    name: function
    for module in (xml_feeds, json_feeds, flat_feeds, analyses)
    for name, function in vars(module).items()
    if name in QUERIES
}
SEPARATELY_TESTED_QUERIES = {
    "demand_forecast",
    "files_to_models_job",
    "french_load_problems",
    "generation_quantiles",
    "models_incremental_refresh",
    "omie_intraday_bids",
    "renewable_flow_tracing",
}


@pytest.fixture(scope="module")
def started(request, spark, odd_dir, sample_dir):
    """Run the selected queries in a thread pool ahead of their tests and yield futures by (data directory, name).

    Each query uses its own session because some create temporary views.
    """
    data_dirs = {"odd_dir": odd_dir, "sample_dir": sample_dir}
    cases = [
        item.callspec.params
        for item in request.session.items
        if "started" in item.fixturenames
    ]
    runs = [(data_dirs[case["data_dir"]], case["name"]) for case in cases]
    pool = ThreadPoolExecutor(4)
    yield {
        (data_dir, name): pool.submit(QUERIES[name], spark.newSession(), data_dir)
        for data_dir, name in runs
    }
    pool.shutdown(cancel_futures=True)


def test_flow_tracing_matches_fixed_point_iteration(spark, data_dir):
    balances, flows = (
        reference_rows(data_dir, name)
        for name in ("zone_hourly_balance", "interchange_multisource")
    )
    assert_same_rows(
        QUERIES["renewable_flow_tracing"](spark, data_dir),
        analyses.green_shares(balances, flows),
    )


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    def get_group_key(row):
        return row["bidding_zone"], row["psr_type"]

    generation_by_key = group_by_key(
        (
            row
            for row in reference_rows(data_dir, "net_generation_by_fuel")
            if row["generation_mw"] is not None
        ),
        get_group_key,
    )
    quantiles_by_key = group_by_key(
        collect_rows(QUERIES["generation_quantiles"](spark, data_dir)), get_group_key
    )
    assert quantiles_by_key.keys() == generation_by_key.keys()
    for key, quantiles in quantiles_by_key.items():
        values = sorted(row["generation_mw"] for row in generation_by_key[key])
        assert sorted(quantile["percentile"] for quantile in quantiles) == [
            5,
            25,
            50,
            75,
            95,
        ]
        for quantile in quantiles:
            ranks = range(
                bisect_left(values, quantile["generation_mw"]) + 1,
                bisect_right(values, quantile["generation_mw"]) + 1,
            )
            rank_error = min(
                (
                    abs(rank - len(values) * quantile["percentile"] / 100)
                    for rank in ranks
                ),
                default=math.inf,
            )
            assert quantile["points"] == len(values)
            assert rank_error <= len(values) / 100 + 1


def test_models_from_raw_files_match_models_from_parsed_rows(
    spark, sample_dir, tmp_path
):
    tables = input_rows(sample_dir)
    batches = {
        "fuel_generation": xml_feeds.entsoe_generation_load(tables),
        "zone_demand": xml_feeds.entsoe_demand_load(tables),
        "day_ahead_prices": xml_feeds.entsoe_prices_load(tables),
        "border_exchanges": xml_feeds.entsoe_exchanges_load(tables),
        "belgian_readings": json_feeds.belgian_readings(tables),
    }
    parsed_dir = write_data_dir(tmp_path, tables | batches)
    assert_same_rows(
        QUERIES["files_to_models_job"](spark, sample_dir),
        reference_rows(parsed_dir, "model_summaries"),
    )


def test_incremental_refresh_matches_full_rebuild(spark, sample_dir, tmp_path):
    def is_in_initial_load(row):
        return "loaded_at" not in row or row["loaded_at"] < at("2024-10-28T06:00")

    initial_dir = write_data_dir(
        tmp_path,
        {
            name: filter(is_in_initial_load, rows)
            for name, rows in input_rows(sample_dir).items()
        },
    )
    expected = [
        {"stage": stage, "model": model, "utc_day": day, "measure": measure.name}
        | {"row_count": len(rows), "value_count": len(values)}
        | {"positive_sum": sum(max(value, 0.0) for value in values)}
        | {"negative_sum": sum(min(value, 0.0) for value in values)}
        for stage, data_dir in (("before", initial_dir), ("after", sample_dir))
        for model in get_top_level_models()
        for table in [reference_table(data_dir, model)]
        for day, rows in group_by_key(
            table.to_pylist(),
            lambda row: row["for_date"].astimezone(timezone.utc).date(),
        ).items()
        for measure in table.schema
        if measure.type == "double"
        for values in [
            [row[measure.name] for row in rows if row[measure.name] is not None]
        ]
    ]
    assert_same_rows(QUERIES["models_incremental_refresh"](spark, sample_dir), expected)


def test_intraday_bids_have_non_null_values_in_every_column(spark, sample_dir):
    rows = collect_rows(QUERIES["omie_intraday_bids"](spark, sample_dir))
    assert all(
        sum(row[name] is not None for row in rows) > len(rows) / 4 for name in rows[0]
    )
    assert sum(row["code"] == row["unit_code"] for row in rows) > 0.8 * len(rows)
