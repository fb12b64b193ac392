"""Tests for the network operators and the forecast, using inputs with known results."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_input_df, collect_rows, sample_data, collect_tuples
from wattloom.analytics import assets, forecast
from wattloom.analytics.queries import demand_forecast
from wattloom.models import zones
from wattloom.operators.networks import find_connected_components, trace_supply_shares


def compute_shares(spark, *supplies):
    supplies_df = spark.createDataFrame(
        list(supplies), "node STRING, sender STRING, amount DOUBLE, marked DOUBLE"
    )
    return dict(
        collect_tuples(
            trace_supply_shares(supplies_df.withColumn("for_date", F.lit(at("00:00")))),
            "node",
            "share",
        )
    )


def test_connected_components_split_long_chain_only_at_colour_changes(spark):
    chain_df = spark.range(90).selectExpr(
        "TIMESTAMP '2024-10-27' AS for_date",
        "format_string('%02d', id) AS node",
        "array(format_string('%02d', id + 1)) AS neighbours",
        "id = 60 AS colour",
    )
    assert collect_tuples(
        find_connected_components(chain_df)
        .select("group_name", "group_size")
        .distinct()
    ) == [
        ("00", 60),
        ("60", 1),
        ("61", 29),
    ]


def test_shares_are_traced_through_cycle(spark):
    shares = compute_shares(
        spark,
        ("A", None, 10.0, 10.0),
        ("B", None, 10.0, 0.0),
        ("B", "A", 10.0, None),
        ("A", "B", 10.0, None),
    )
    assert shares == pytest.approx({"A": 2 / 3, "B": 1 / 3})


def test_shares_are_numerically_stable_when_cycle_flow_far_exceeds_generation(spark):
    shares = compute_shares(
        spark,
        ("A", None, 4e-13, 1e-13),
        ("B", None, 0.0, 0.0),
        ("B", "A", 1e5, None),
        ("A", "B", 1e5, None),
    )
    assert shares == pytest.approx({"A": 0.25, "B": 0.25})


def test_cycle_without_generation_dilutes_downstream_shares(spark):
    cycle = [
        ("A", None, 0.0, 0.0),
        ("B", None, 0.0, 0.0),
        ("A", "B", 5.0, None),
        ("B", "A", 5.0, None),
    ]
    assert compute_shares(
        spark, *cycle, ("C", None, 1.0, 1.0), ("C", "A", 3.0, None)
    ) == {"A": 0.0, "B": 0.0, "C": 0.25}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_outperforms_zone_mean_on_holdout_set(spark, scale):
    rows = collect_rows(demand_forecast(spark, sample_data(scale)))
    model_error, baseline_error = (
        sum(abs(row[name] - row["actual_mw"]) for row in rows)
        for name in ("predicted_mw", "baseline_mw")
    )
    assert model_error <= 0.8 * baseline_error


def test_holdout_data_does_not_leak_into_forecast(spark, areas, warehouse):
    def run_backtest(holdout_factor):
        rows = [
            {
                "out_bidding_zone_mrid": zone,
                "for_date": at("2024-01-01") + timedelta(hours=hour),
                "load_mw": load,
            }
            for zone, num_hours in (("be", 104), ("nl", 104), ("fr", 47))
            for hour in range(num_hours)
            for load in [
                (1000 + 200 * math.sin(hour * math.pi / 12))
                * (holdout_factor if hour >= 84 else 1)
            ]
        ]
        rows.append(
            {
                "out_bidding_zone_mrid": "fr",
                "for_date": at("2024-02-01"),
                "load_mw": None,
            }
        )
        return forecast.backtest(
            zones.demand(make_input_df(spark, "zone_demand", rows), areas),
            areas,
            warehouse,
        )

    forecast_columns = ("bidding_zone", "for_date", "baseline_mw", "predicted_mw")
    result_df = run_backtest(1)
    assert collect_tuples(result_df.groupBy("bidding_zone").count()) == [
        ("BE", 20),
        ("NL", 20),
    ]
    assert all(
        abs(row["predicted_mw"] - row["actual_mw"]) < 70
        for row in collect_rows(result_df)
    )
    assert collect_tuples(result_df, *forecast_columns) == collect_tuples(
        run_backtest(100), *forecast_columns
    )


def test_forecast_drops_factor_that_increases_validation_error(spark, areas):
    # Only the first Monday and Tuesday differ from the other days.
    outlier_load_by_day = {0: 1500, 1: 500}
    loads = {
        at("2024-01-01")
        + timedelta(hours=hour): outlier_load_by_day.get(hour // 24, 1000)
        for hour in range(35 * 24)
    }
    rows = [
        {"out_bidding_zone_mrid": "be", "for_date": time, "load_mw": mw}
        for time, mw in loads.items()
    ]
    demand_df = zones.demand(make_input_df(spark, "zone_demand", rows), areas)
    predictions = collect_tuples(
        forecast.predict(demand_df, forecast.fit(demand_df, areas), areas),
        "predicted_mw",
    )
    assert [mw for (mw,) in predictions] == pytest.approx([1000] * len(loads))


def test_mean_includes_extreme_load_values(spark, areas):
    loads = {"00:00": 100, "01:00": 2e18}
    rows = [
        {"out_bidding_zone_mrid": "be", "for_date": at(time), "load_mw": mw}
        for time, mw in loads.items()
    ]
    model_df = forecast.fit(
        zones.demand(make_input_df(spark, "zone_demand", rows), areas), areas
    )
    assert collect_tuples(model_df, "mean_mw") == [(1e18,)]


def test_open_ended_outages_expand_only_to_days_with_readings(spark):
    open_ended_outage = {
        "uniteic": "U",
        "startdatetime": at("0001-01-02"),
        "enddatetime": at("9999-12-31"),
    }
    outages_df = make_input_df(
        spark,
        "outage_messages",
        [open_ended_outage | {"mrid": str(n)} for n in range(5000)],
    )
    reading = {
        "for_date": at("00:00"),
        "registered_resource": "P",
        "psr_mrid": "U",
        "value": 3,
    }
    readings_df = make_input_df(spark, "unit_generation", [reading])
    assert (
        collect_tuples(
            assets.output_during_outages(outages_df, readings_df), "readings", "max_mw"
        )
        == [(1, 3.0)] * 5000
    )
