"""Tests for load jobs beyond parsing: filtering, reporting, error handling and incremental loads."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.odd_inputs import flat_files as flat
from tests.odd_inputs import json_files as responses
from tests.support import (
    DAY,
    arrow_input,
    at,
    make_input_df,
    collect_rows,
    collect_tuples,
)
from wattloom.feeds import NoValidInput, jao, ned, rte, spain
from wattloom.feeds.omie import bids, results
from wattloom.plans.queries import french_load_problems
from wattloom.session import settings
from wattloom.sources.inputs import read_input
from wattloom.sources.text_files import LINES_PER_CHUNK


def test_load_reports_rejects_and_fails_when_all_indicators_are_empty(
    spark, code_lists, warehouse
):
    files_df = make_input_df(
        spark,
        "market_json_files",
        [responses.landed("esios_indicator", responses.esios_indicator(2))],
    )
    with pytest.raises(NoValidInput):
        spain.load_indicators(
            files_df, code_lists, warehouse, groups=["DEMAND_HISTORY"]
        )
    assert collect_tuples(
        warehouse.table(spain.INDICATORS).rejects(), "indicator_id", "problem"
    ) == [(2, "no records")]


def test_malformed_catalogue_does_not_overwrite_existing_table(spark, warehouse):
    catalogue = {"indicators": [{"id": 1}]}
    spain.refresh_catalogue(
        make_input_df(
            spark, "market_json_files", [responses.landed("esios_catalogue", catalogue)]
        ),
        warehouse,
    )
    load_result = spain.refresh_catalogue(
        make_input_df(
            spark,
            "market_json_files",
            responses.malformed_files("esios_catalogue", catalogue),
        ),
        warehouse,
    )
    assert collect_tuples(load_result.table.read(), "indicator_id") == [(1,)]


def test_net_imports_equal_imports_minus_exports(spark):
    response = responses.rte_flows_file(
        "DE", [(responses.SUMMER, 500)], [(responses.SUMMER, 200)]
    )
    flows_df = rte.read_physical_flows(
        make_input_df(spark, "market_json_files", [response])
    )
    assert collect_tuples(
        flows_df, "for_date", "imports", "exports", "net_imports"
    ) == [(at("00:00"), 500.0, 200.0, 300.0)]


def test_french_loads_report_all_rejects(spark, odd_dir):
    assert collect_tuples(french_load_problems(spark, odd_dir)) == [
        ("eco2mix_balances", "invalid file: a header is missing", 1),
        ("eco2mix_balances", "invalid file: unreadable number, date or time", 3),
        ("eco2mix_balances", "null key", 2),
        ("rte_consumption", "malformed file", 10),
        ("rte_consumption", "no records", 1),
        ("rte_consumption", "repeated key", 1),
        ("rte_generation_15min", "null key", 8),
        ("rte_generation_15min", "repeated key", 4),
        ("rte_generation_by_type", "null key", 3),
        ("rte_generation_by_type", "repeated key", 1),
        ("rte_generation_by_unit", "no records", 2),
        ("rte_generation_by_unit", "null key", 4),
        ("rte_generation_by_unit", "outside the requested day", 1),
        (
            "rte_physical_flows",
            "invalid file: a direction has two values for one instant",
            2,
        ),
        ("rte_physical_flows", "no records", 1),
        ("rte_physical_flows", "null key", 2),
    ]


def test_dutch_generation_load_filters_by_type_code(
    spark, odd_dir, code_lists, warehouse
):
    load_result = ned.load_generation(
        read_input(spark, odd_dir, "market_json_files"),
        code_lists,
        warehouse,
        type_codes=[77],
    )
    assert collect_tuples(load_result.table.read(), "row_id", "type") == [(3, "77")]


def test_resource_merge_evolves_schema_and_upserts_whole_rows(spark, warehouse):
    def merge(file_id, *items):
        files = [
            responses.landed("jao", {"data": items}, region=region, file_id=file_id + n)
            for n, region in enumerate(("lta", "d2cf"))
        ]
        jao.merge_resources(
            make_input_df(spark, "market_json_files", files),
            warehouse,
            resources=["lta"],
        )

    merge(
        10,
        {"id": 1, "ram": 5, "hub": "BE"},
        {"id": 2, "ram": 6},
        {"id": 2**30 + 2**24, "ram": 7},
    )
    merge(20, {"id": 1, "ram": "n/a", "at": "2024-10-27T01:00:00Z"})
    assert warehouse.table_names() == ["jao_lta"]
    stored_df = warehouse.read("jao_lta")
    assert stored_df.dtypes == [
        ("id", "bigint"),
        ("hub", "string"),
        ("ram", "double"),
        ("at", "timestamp"),
        ("ram_2", "string"),
    ]
    assert [row[1:] for row in collect_tuples(stored_df)] == [
        (None, None, at("01:00"), "n/a"),
        (None, 6.0, None, None),
        (None, 7.0, None, None),
    ]


def test_curve_load_overwrites_only_selected_month_partitions_even_without_valid_rows(
    spark, warehouse
):
    def run_load(lines, months):
        files = [
            flat.file_row(
                "omie_curva_pbc_uof", flat.curves_file_bytes(*lines), for_day=day
            )
            for day in (DAY, flat.NOVEMBER)
        ]
        return results.load_curves(
            make_input_df(spark, "market_flat_files", files), warehouse, months
        )

    run_load(["1;;;;;1;;;"], None)
    assert collect_tuples(
        run_load(["1;;;;;2;;;"], ["202410"]).table.read(), "partition_month", "volume"
    ) == [
        ("202410", 2.0),
        ("202411", 1.0),
    ]
    empty_load_result = run_load(["1;;;;;s/d;;;"], ["202411"])
    assert collect_tuples(
        empty_load_result.table.read(), "partition_month", "volume"
    ) == [("202410", 2.0)]
    assert collect_tuples(empty_load_result.rejects(), "file_id", "problem") == [
        (2, "unreadable volume")
    ]


def test_price_file_replaces_only_its_previous_version(spark, warehouse):
    for day, price in ((27, 1), (28, 2), (27, 3)):
        content = flat.omie_file_bytes(
            "TITLE;", f"2024;10;{day};1;{price};{price};", "*"
        )
        files_df = make_input_df(
            spark,
            "market_flat_files",
            [flat.file_row("omie_marginalpdbc", content, for_day=date(2024, 10, day))],
        )
        load_result = results.load_marginal_prices(files_df, warehouse)
    assert collect_tuples(load_result.table.read(), "for_date", "es") == [
        (at("2024-10-26T22:00"), 3.0),
        (at("23:00"), 2.0),
    ]


def test_large_file_is_parsed_in_parallel_and_preserves_line_numbers(spark):
    line_numbers = range(1, 10 * LINES_PER_CHUNK + 2)
    content = flat.omie_file_bytes(
        *(flat.block_line(line_no, 1, 1, 0, 0) for line_no in line_numbers)
    )
    blocks_df = bids.bid_details(
        make_input_df(spark, "market_flat_files", [flat.file_row("omie_det", content)])
    )
    assert collect_tuples(blocks_df, "line_no", "offer_code") == [
        (line_no, line_no) for line_no in line_numbers
    ]
    num_partitions = blocks_df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions >= min(2, spark.sparkContext.defaultParallelism)


def test_intraday_blocks_are_timestamped_and_joined_to_headers(spark):
    header = f"  {100:7}{2:3}{'U1':7}{1:3}{'AÑIL':30}VON{'':4}{12.5:6} {'':35}{'':34}"
    header += f"{3.25:17}{'':17}S{'':7}{4:2}20241026080713N"
    blocks = [
        f"{offer:7}{2:3}{'U1':7}{1:3}20241027{25:2}{1:2}{'':17}{-1.5:17} {10:7}"
        for offer in (100, 101)
    ]
    files = [
        flat.file_row("omie_icab", flat.omie_file_bytes(header, header)),
        flat.file_row("omie_idet", flat.omie_file_bytes(*blocks, "", "junk")),
    ]
    result_df = bids.intraday_bids(make_input_df(spark, "market_flat_files", files))
    assert (
        collect_tuples(result_df, "for_date", "offer_price", "offer_volume")
        == [(at("22:00"), -1.5, 10.0)] * 2
    )
    assert collect_tuples(
        result_df,
        "offer_code",
        "description",
        "max_ramp_up",
        "fixed_term",
        "is_withdrawn",
    ) == [
        (100, "AÑIL", 12.5, 3.25, "N"),
        (101, None, None, None, None),
    ]


def test_intraday_fields_are_parsed_at_published_fixed_width_positions(spark):
    def build_fixed_width_line(*fields):
        return "".join(
            text.ljust(end - start)
            for (start, text), (end, _) in zip(fields, [*fields[1:], (0, "")])
        )

    header = build_fixed_width_line(
        *[
            (1, "##"),
            (3, "1234567"),
            (10, "102"),
            (13, "UNIT-ÑA"),
            (20, "103"),
            (23, "D" * 30),
            (53, "V"),
            (54, "O"),
        ],
        *[
            (55, "I"),
            (56, "NEED"),
            (60, "1004.5"),
            (66, "#"),
            (67, "10005.5"),
            (74, "10006.5"),
            (81, "10007.5"),
        ],
        *[
            (88, "10008.5"),
            (95, "-1009.5"),
            (102, "#" * 34),
            (136, "1000000000010.125"),
            (153, "1000000000011.125"),
        ],
        *[
            (170, "S"),
            (171, "10012.5"),
            (178, "13"),
            (180, "20241026080713"),
            (194, "N#"),
        ],
    )
    block = build_fixed_width_line(
        *[
            (1, "1234567"),
            (8, "102"),
            (11, "UNIT-ÑB"),
            (18, "104"),
            (21, "2024"),
            (25, "10"),
            (27, "27"),
            (29, "25"),
        ],
        *[
            (31, "14"),
            (33, "#" * 17),
            (50, "-100000000015.125"),
            (67, "#"),
            (68, "10016.5#"),
        ],
    )
    files = [
        flat.file_row("omie_icab", flat.omie_file_bytes(header), "ICAB_2024102703.1"),
        flat.file_row("omie_idet", flat.omie_file_bytes(block), "IDET_2024102703.1"),
        flat.file_row("omie_idet", flat.omie_file_bytes(block), "IDET_2024102704.1"),
        flat.file_row("omie_icab", flat.omie_file_bytes(header), "ICAB_2024102705.1"),
    ]
    result_df = bids.intraday_bids(make_input_df(spark, "intraday_bid_files", files))
    assert collect_tuples(result_df, "session", "header_file_id", "file_id") == [
        (3, 1, 2),
        (4, None, 3),
        (5, 4, None),
    ]
    assert collect_rows(
        result_df.filter("session = 3").drop("session", "header_file_id", "file_id")
    ) == [
        dict(
            for_day=DAY,
            offer_code=1234567,
            version=102,
            line_no=1,
            header_line_no=1,
            for_date=at("22:00"),
        )
        | dict(
            unit_code="UNIT-ÑB",
            offer_number=104,
            offer_year=2024,
            offer_month=10,
            offer_day=27,
            offer_hour=25,
        )
        | dict(block_number=14, offer_price=-100000000015.125, offer_volume=10016.5)
        | dict(
            code="UNIT-ÑA",
            header_offer_number=103,
            description="D" * 30,
            cv="V",
            offer_type="O",
            international="I",
        )
        | dict(
            type_of_need="NEED",
            max_ramp_up=1004.5,
            max_ramp_down=10005.5,
            startup_ramp=10006.5,
        )
        | dict(
            shutdown_ramp=10007.5,
            min_stable_level=10008.5,
            max_energy=-1009.5,
            fixed_term=1000000000010.125,
        )
        | dict(
            variable_term=1000000000011.125,
            is_withdrawable="S",
            max_potential_energy=10012.5,
        )
        | dict(
            min_consecutive_hours=13,
            last_modified=datetime(2024, 10, 26, 8, 7, 13),
            is_withdrawn="N",
        )
    ]


def test_large_file_is_split_regardless_of_input_part_file_count(spark, tmp_path):
    large_file = flat.file_row(
        "omie_det",
        flat.omie_file_bytes(*[flat.block_line(1, 1, 1, 0, 0)] * 20 * LINES_PER_CHUNK),
    )
    (tmp_path / "market_flat_files.parquet").mkdir()
    for part_index, file in enumerate(
        [
            large_file,
            *[flat.file_row("other", b"")] * spark.sparkContext.defaultParallelism,
        ]
    ):
        arrow_table = arrow_input("market_flat_files", [file | {"file_id": part_index}])
        pq.write_table(
            arrow_table, tmp_path / f"market_flat_files.parquet/{part_index}.parquet"
        )
    blocks_df = bids.bid_details(read_input(spark, str(tmp_path), "market_flat_files"))
    assert blocks_df.select(F.spark_partition_id()).distinct().count() >= min(
        3, spark.sparkContext.defaultParallelism
    )


def test_resource_file_over_128_mib_is_fully_parsed(spark):
    metadata_df = make_input_df(
        spark,
        "market_json_files",
        [{"dataset": "jao", "region": "lta", "file_id": 140}],
    ).repartition(1)
    item_ids = F.sequence(F.lit(1), "file_id")
    payload = F.repeat(F.lit("x"), 10**6)
    items = F.transform(
        item_ids,
        lambda item_id: F.format_string('{"id": %d, "a": "%s"}', item_id, payload),
    )
    large_file_df = metadata_df.withColumn(
        "content", F.concat(F.lit('{"data": ['), F.array_join(items, ","), F.lit("]}"))
    )
    assert collect_tuples(jao.read_items(large_file_df), "id") == [
        (item_id,) for item_id in range(1, 141)
    ]


def test_resource_merge_rewrites_only_affected_partition_and_applies_pivot_limit_per_table(
    spark, warehouse
):
    def merge(file_id, *item_ids):
        items = {
            "data": [{"id": item_id, "a": file_id, "b": 1} for item_id in item_ids]
        }
        files = [
            responses.landed("jao", items, region=region, file_id=file_id + n)
            for n, region in enumerate("xy")
        ]
        with settings(spark, {"spark.sql.pivotMaxValues": 2}):
            return jao.merge_resources(
                make_input_df(spark, "market_json_files", files), warehouse
            )["x"].table.read()

    before_df = merge(10, 1, 50_000, 100_000)
    after_df = merge(20, 100_000, 100_001)
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 2
    assert collect_tuples(after_df, "id", "a") == [
        (1, 10),
        (50_000, 10),
        (100_000, 20),
        (100_001, 20),
    ]


def test_string_fields_reject_json_objects_but_accept_json_like_strings(
    spark, warehouse
):
    codes = {"x": 1}, '{"y":2}'
    units = [
        responses.values((responses.SUMMER, 1), unit={"eic_code": code, "name": [1]})
        for code in codes
    ]
    files_df = make_input_df(
        spark,
        "market_json_files",
        [responses.landed("rte_units", {"actual_generations_per_unit": units})],
    )
    stored_df = rte.load_unit_generation(files_df, warehouse).table.read()
    assert collect_tuples(stored_df, "unit_code", "unit_name") == [('{"y":2}', None)]


@pytest.mark.parametrize("newest", [[9], []])
def test_stale_download_is_ignored_even_if_latest_is_empty(spark, warehouse, newest):
    for file_id, values in ((9, newest), (1, [1])):
        content = flat.omie_file_bytes(
            "TITLE;", *(f"2024;10;27;1;{price};{price};" for price in values), "*"
        )
        file = flat.file_row("omie_marginalpdbc", content, file_id=file_id)
        prices_result = results.load_marginal_prices(
            make_input_df(spark, "market_flat_files", [file]), warehouse
        )
        file = responses.landed(
            "esios_catalogue",
            {"indicators": [{"id": n} for n in values]},
            file_id=file_id,
        )
        catalogue_result = spain.refresh_catalogue(
            make_input_df(spark, "market_json_files", [file]), warehouse
        )
    assert collect_tuples(prices_result.table.read(), "es") == list(zip(newest))
    assert collect_tuples(catalogue_result.table.read(), "indicator_id") == list(
        zip(newest)
    )
