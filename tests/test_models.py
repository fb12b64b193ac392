"""Model tests with small, hand-computed cases that catch plausible but incorrect implementations."""

from tests.support import at, make_input_df, collect_tuples
from wattloom.models import belgian_balance, belgian_feeds, transmission, zones
from wattloom.operators.flows import net_imports
from wattloom.operators.reshape import get_column_labels

BORDER = ("bidding_zone_from", "bidding_zone_to", "value")


def make_exchanges_df(spark, *flows):
    rows = [
        {
            "exchange_type": "crossborder_flows",
            "out_domain": from_zone,
            "in_domain": to_zone,
            "for_date": at(time),
            "value": value,
        }
        for from_zone, to_zone, time, value in flows
    ]
    return make_input_df(spark, "border_exchanges", rows)


def make_reading(dataset, time, **fields):
    return {
        "dataset": dataset,
        "datetime": at(time),
        "resolutioncode": "PT15M",
        **fields,
    }


def make_generation_df(spark, *values):
    rows = [
        {
            "for_date": at("00:00"),
            "bidding_zone": "be",
            "psr_type": fuel,
            "flow_type": flow_type,
            "generation_mw": mw,
        }
        for fuel, flow_type, mw in values
    ]
    return make_input_df(spark, "fuel_generation", rows)


def test_averages_each_flow_direction_before_netting(spark, areas):
    exchanges_df = make_exchanges_df(
        spark,
        ("be", "fr", "00:00", 100),
        ("be", "fr", "00:15", 200),
        ("fr", "be", "00:00", 20),
    )
    flows_df = transmission.netted_flows(exchanges_df, areas)
    assert collect_tuples(flows_df, *BORDER) == [
        ("BE", "FR", 130.0),
        ("FR", "BE", -130.0),
    ]
    assert collect_tuples(net_imports(flows_df), "bidding_zone_from", "value") == [
        ("BE", -130.0),
        ("FR", 130.0),
    ]


def test_sums_control_areas_by_zone_before_hourly_averaging(spark):
    flows = [
        ("Germany", "00:00", 40),
        ("Germany", "00:15", 60),
        ("Luxembourg", "00:00", 10),
        ("Luxembourg", "00:15", 10),
    ]
    readings = [
        make_reading("itc_phys_flow", time, controlarea=area, physicalflowatborder=mw)
        for area, time, mw in flows
    ]
    result_df = transmission.belgian_border_flows(
        make_input_df(spark, "belgian_readings", readings)
    )
    assert collect_tuples(result_df, *BORDER) == [
        ("BE", "DE_LU", 60.0),
        ("DE_LU", "BE", -60.0),
    ]


def test_flows_to_unmapped_zones_do_not_match_across_sources(spark, areas):
    entsoe_df = transmission.netted_flows(
        make_exchanges_df(spark, ("be", "nowhere", "00:00", 1)), areas
    )
    readings_df = make_input_df(
        spark,
        "belgian_readings",
        [
            make_reading(
                "itc_phys_flow", "00:00", controlarea="Mu", physicalflowatborder=2
            )
        ],
    )
    merged_df = transmission.reconciled_flows(
        entsoe_df, transmission.belgian_border_flows(readings_df)
    )
    assert collect_tuples(
        merged_df.filter("bidding_zone_from = 'BE'"), "value", "data_source"
    ) == [
        (1.0, "entsoe"),
        (2.0, "elia"),
    ]


def test_net_generation_subtracts_non_generation_flow_types(spark, areas, code_lists):
    generation_df = make_generation_df(
        spark,
        ("B04", "generation", 50),
        ("B04", "consumption", 20),
        ("B04", "unknown", 5),
    )
    assert collect_tuples(
        zones.net_generation(generation_df, areas, code_lists), "fuel", "generation_mw"
    ) == [("Gas", 25.0)]


def test_newer_reading_with_different_resolution_supersedes_older_reading(spark):
    readings = [
        make_reading("grid_load", "00:00", eliagridload=1),
        make_reading("grid_load", "00:00", batch_id=2, resolutioncode="PT60M"),
    ]
    assert belgian_feeds.loads(
        make_input_df(spark, "belgian_readings", readings)
    ).isEmpty()


def test_national_load_fills_null_demand_and_adds_missing_rows_only_when_enabled(
    spark, areas
):
    demand_rows = [
        {"out_bidding_zone_mrid": "be", "for_date": at(time), "load_mw": mw}
        for time, mw in (("01:00", 10), ("02:00", None))
    ]
    load_rows = [
        make_reading("total_load", "02:00", totalload=8),
        make_reading("total_load", "03:00", totalload=7),
    ]
    entsoe_df = zones.demand(make_input_df(spark, "zone_demand", demand_rows), areas)
    elia_df = belgian_feeds.loads(make_input_df(spark, "belgian_readings", load_rows))
    rows = [
        (at("01:00"), 10.0, "entsoe"),
        (at("02:00"), 8.0, "elia_total_load"),
        (at("03:00"), 7.0, "elia_total_load"),
    ]
    for add_missing, expected in ((False, rows[:2]), (True, rows)):
        result_df = belgian_balance.reconciled_demand(entsoe_df, elia_df, add_missing)
        assert (
            collect_tuples(result_df, "for_date", "demand", "data_source") == expected
        )


def test_applies_source_priority_per_fuel(spark, areas, code_lists):
    generation_df = make_generation_df(
        spark,
        *((fuel, "generation", None) for fuel in ("B01", "B04", "B16", "B18")),
        ("B02", "generation", 5)
    )
    elia_df = spark.sql(
        """SELECT TIMESTAMP '2024-10-27 00:15:00Z' AS for_date, DOUBLE(NULL) AS elia_rt_solar, *
           FROM VALUES ('B18', 9D, NULL, 4D), ('B04', NULL, 3D, NULL), ('B01', 1D, 1D, 1D)
           AS given(psr_type, elia_rt_generation, elia_da_generation, elia_rt_wind)"""
    )
    result_df = belgian_balance.reconciled_generation(
        zones.net_generation(generation_df, areas, code_lists), elia_df
    )
    assert collect_tuples(
        result_df, "psr_type", "generation_mw", "generation_source"
    ) == [
        ("B01", None, "entsoe"),
        ("B02", None, None),
        ("B04", 3.0, "elia_da"),
        ("B16", None, "elia_rt_solar"),
        ("B18", 4.0, "elia_rt_wind"),
    ]


def test_fuel_pivot_fills_zeros_orders_by_frequency_and_resolves_name_collisions(
    spark, code_lists
):
    points = [
        ("00:00", "NG", 7),
        ("00:00", "ng", 5),
        ("00:15", "ng", 3),
        ("00:30", "Un Mapped", 1),
    ]
    readings = [
        make_reading("rt_gen_byfuel", time, fuelcode=code, generatedpower=mw)
        for time, code, mw in points
    ]
    fuels_df = belgian_feeds.fuel_generation(
        make_input_df(spark, "belgian_readings", readings), code_lists
    )
    wide_df = belgian_feeds.fuel_pivot(fuels_df, belgian_feeds.REAL_TIME)
    assert list(get_column_labels(wide_df).items()) == [
        ("ng", "ng"),
        ("ng_2", "NG"),
        ("un_mapped", "Un Mapped"),
    ]
    assert collect_tuples(wide_df) == [
        (at("00:00"), "B04", 5.0, 7.0, 0.0, 12.0),
        (at("00:15"), "B04", 3.0, 0.0, 0.0, 3.0),
    ]


def test_wind_load_factor_is_null_when_capacity_is_zero(spark):
    farm_fields = {
        "offshoreonshore": "Offshore",
        "region": "Sea",
        "gridconnectiontype": "Tso",
        "measured": 5,
        "monitoredcapacity": 0,
    }
    totals_df = belgian_feeds.wind_totals(
        make_input_df(
            spark,
            "belgian_readings",
            [make_reading("wind_generation_hist", "00:00", **farm_fields)],
        )
    )
    assert collect_tuples(totals_df) == [
        (at("00:00"), 5.0, 0.0, None, None, None, None)
    ]
