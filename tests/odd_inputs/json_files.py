"""Synthetic JSON responses with wrong types, unexpected structures, duplicate keys, truncation and trailing data."""

import json
from datetime import date

SUMMER = "2024-10-27T02:00:00+02:00"
WINTER = "2024-10-27T02:00:00+01:00"
LAST_HOUR = "2024-10-27T23:00:00+01:00"
TOO_LATE = "2024-10-27T23:30:00+01:00"
BEFORE_CUT_OVER = date(2024, 5, 21)
CUT_OVER = date(2024, 5, 22)


def landed(dataset, document, **overrides):
    return {"dataset": dataset, "content": json.dumps(document), **overrides}


def malformed_files(dataset, document, **overrides):
    """Build malformed downloads, each for a separate day so that none supersedes a valid file."""
    text = json.dumps(document)
    contents = (
        text[:-1],
        text + " x",
        text + "}",
        text.replace('"', "'"),
        "<html>",
        "",
        None,
        "null",
        "7",
        '{"error": 1}',
    )
    return [
        {
            "dataset": dataset,
            "content": content,
            "for_day": date(2024, 10, day),
            **overrides,
        }
        for day, content in enumerate(contents, 10)
    ]


def values(*readings, **metadata):
    entries = [
        {
            "start_date": start,
            "end_date": LAST_HOUR,
            "updated_date": "soon",
            "value": value,
        }
        for start, value in readings
    ]
    return {**metadata, "values": entries}


def rte_flows_file(counterparty, imports, exports):
    series = [values(*imports, receiver_country_name="France"), values(*exports)]
    return landed("rte_flows", {"physical_flows": series}, region=counterparty)


def esios_indicator(indicator_id, *readings):
    entries = [
        {
            "datetime": time,
            "datetime_utc": time,
            "geo_id": geo_id,
            "geo_name": "Península",
            "value": value,
        }
        for time, geo_id, value in readings
    ]
    metadata = {
        "short_name": "Wind",
        "composited": False,
        "disaggregated": "maybe",
        "values_updated_at": SUMMER,
    }
    return {"indicator": {"id": indicator_id, **metadata, "values": entries}}


def elia_reading(time, fuel, power):
    return {
        "datetime": time,
        "resolutioncode": "PT15M",
        "fuelcode": fuel,
        "generatedpower": power,
        "dayaheadgenerationschedule": power,
    }


def ned_record(row_id, type_code, point="/v1/points/0", **overrides):
    links = {
        name: f"/v1/{name}/1"
        for name in ("granularity", "granularitytimezone", "activity", "classification")
    }
    return {
        "id": row_id,
        "point": point,
        "type": f"/v1/types/{type_code}",
        "validfrom": SUMMER,
        "volume": 5,
        **links,
        **overrides,
    }


def ren_hydro_file(*series, **overrides):
    return landed(
        "ren_hydro",
        {"series": [{"name": name, "data": data} for name, data in series]},
        **overrides,
    )


def ree_balance_file(*entries, **overrides):
    return {
        "dataset": "ree_balance",
        "content": f"null({json.dumps({'valoresHorariosGeneracion': entries})});",
        **overrides,
    }


UNITS = [
    values(
        (SUMMER, 1),
        (WINTER, 2.0),
        (WINTER, 3),
        (LAST_HOUR, 4.5),
        (TOO_LATE, 5),
        (None, 6),
        unit={"eic_code": "U1", "name": " Ü "},
    ),
    values((SUMMER, 7), unit=None),
    {"unit": {"eic_code": "U2"}, "values": "none"},
    17,
]
MIX = [
    values(
        (SUMMER, None),
        (SUMMER, 2),
        (WINTER, "n/a"),
        (None, 1),
        (None, 1),
        production_type="TOTAL",
        production_subtype="TOTAL",
    ),
    values((SUMMER, 3), (SUMMER, 3), production_type="WIND"),
    values(
        ("2024-10-27T00:00Z", 4), production_type="TOTAL", production_subtype="TOTAL"
    ),
]
BY_TYPE = [
    values((SUMMER, 1), (SUMMER, 1), (TOO_LATE, True), production_type=name)
    for name in ("TOTAL", "total", None)
]
OUTAGES = [
    {
        "mrid": "O1",
        "version": 1,
        "outagereason": 'Leak "A"\né',
        "startdatetime": SUMMER,
        "technicalpmax": "big",
    },
    {"mrid": "O1", "version": 1, "outagereason": "second"},
    {"mrid": "O1", "version": 2.0},
    {"mrid": "O1", "version": 2.5},
    None,
]
ITEMS = [
    {
        "id": 1,
        "at": "2024-10-27T01:00:00",
        "ram": 5,
        "RAM": 6.5,
        "owner": {"kv": [1, None]},
        "a.b`c": "12",
        "": True,
        "gone": None,
    },
    {"id": 1, "ram": 999},
    {
        "id": 2**40,
        "at": "2024-10-27T01:00",
        "ram": "n/a",
        "problem": "2024-13-01T00:00:00Z",
        "file_id": [],
        "ID": 1e300,
    },
    {"id": 3},
    {"id": "4", "ram": 999},
    {"id": 5.5, "ram": 999},
    [6],
]

# Objects and arrays, and strings that look like them.
JSON_LIKE_VALUES = [
    {"x": 1},
    ["y", {"{z": '"['}],
    '{"x":1}',
    "[",
    "{{",
    'a"{b\\',
    "true",
    12,
]
JSON_LIKE_UNITS = [
    values((SUMMER, 1), unit={"eic_code": label}) for label in JSON_LIKE_VALUES
]
QUOTED_READING = json.dumps(elia_reading(SUMMER, "Q", 999))
DUPLICATE_KEYS_JSON = """{"data": [{"id": 1, "a": 1},
    {"id": 9, "id": 2, "a": 1, "a": 2, "b": {"c": 1, "c": 2}, "d": 1, "d": null}]}"""

JSON_FILES = [
    landed("rte_units", {"actual_generations_per_unit": UNITS}),
    landed("rte_mix_15min", {"generation_mix_15min_time_scale": MIX[::-1]}),
    landed("rte_mix_15min", {"generation_mix_15min_time_scale": MIX}),
    landed("rte_by_type", {"actual_generations_per_production_type": BY_TYPE}),
    landed(
        "rte_consumption",
        {
            "short_term": [
                values((SUMMER, 1), (SUMMER, 2), (TOO_LATE, 3)),
                values((WINTER, 999)),
            ]
        },
    ),
    landed("rte_consumption", {"short_term": []}),
    landed(
        "rte_consumption",
        {"short_term": [values((LAST_HOUR, 4))]},
        for_day=date(2024, 11, 1),
    ),
    *malformed_files("rte_consumption", {"short_term": [values((SUMMER, 999))]}),
    rte_flows_file(
        "DE",
        [(SUMMER, 500), (WINTER, 1), (None, 1), (None, 2)],
        [(SUMMER, 200), (WINTER, 2)],
    ),
    rte_flows_file("DE", [(WINTER, 9)], []),
    rte_flows_file("DE", [(SUMMER, 999)], [(LAST_HOUR, 1), (LAST_HOUR, 1)]),
    rte_flows_file("GB", [(SUMMER, 999)], []),
    rte_flows_file(None, [(SUMMER, 999)], []),
    landed(
        "rte_consolidated", {"consolidated_power_consumption": [values((SUMMER, 999))]}
    ),
    landed("rte_consolidated", {"consolidated_power_consumption": UNITS}),
    landed(
        "rte_reserves",
        {"water_reserves": values((SUMMER, 999))},
        for_day=date(2024, 10, 10),
    ),
    landed(
        "rte_reserves",
        {"water_reserves": values((SUMMER, 1), (SUMMER, 1), (None, None))},
    ),
    *malformed_files("rte_reserves", {"water_reserves": values((SUMMER, 999))}),
    landed(
        "esios_indicator",
        esios_indicator(
            1, (SUMMER, 8, 1), (WINTER, 8, 2), (WINTER, 8, 3), (LAST_HOUR, None, 4)
        ),
    ),
    landed(
        "esios_indicator",
        esios_indicator(1, (SUMMER, 8, None), ("2025-01-01T00:07:00.000+01:00", 8, 5)),
    ),
    landed("esios_indicator", esios_indicator(2, (SUMMER, 8, 999))),
    landed("esios_indicator", esios_indicator(1)),
    landed("esios_catalogue", {"indicators": [{"id": 999}]}),
    landed(
        "esios_catalogue",
        {
            "indicators": [
                {"id": 1, "description": "<p>0 < x <<i>MW</i>&nbsp;> 1"},
                {"id": 1},
                {"id": "x"},
            ]
        },
    ),
    *malformed_files("esios_catalogue", {"indicators": [{"id": 999}]}),
    ree_balance_file({"ts": "2024-10-27 01:00", "dem": 999}),
    ree_balance_file(
        *(
            {"ts": f"2024-10-27 {hour}:00", "dem": 1, "eol": "-"}
            for hour in ("01", "01", "2A", "2B", "24")
        ),
        {"dem": 2},
    ),
    ree_balance_file({"ts": "2024-10-26 23:55", "inter": -3}, region="peninsula"),
    landed(
        "elia_rt_gen_byfuel",
        [
            elia_reading(SUMMER, "NG", 1),
            elia_reading("2024-10-27T00:00:00Z", "NG", 2),
            elia_reading(WINTER, None, 3),
        ],
    ),
    landed("elia_rt_gen_byfuel", [elia_reading(WINTER, "NG", 4), 5], for_day=CUT_OVER),
    landed(
        "elia_rt_gen_byfuel", [elia_reading(SUMMER, "NG", 999)], for_day=BEFORE_CUT_OVER
    ),
    landed(
        "elia_rt_gen_byfuel_old", [elia_reading(SUMMER, "NG", 999)], for_day=CUT_OVER
    ),
    landed(
        "elia_rt_gen_byfuel_old",
        [elia_reading(SUMMER, "NU", "?")],
        for_day=BEFORE_CUT_OVER,
    ),
    landed("elia_rt_gen_byfuel", elia_reading(SUMMER, "NG", 999)),
    *malformed_files("elia_rt_gen_byfuel", [elia_reading(SUMMER, "NG", 999)]),
    landed("elia_da_gen_byfuel", [elia_reading(SUMMER, "", 1)]),
    landed(
        "elia_grid_load",
        [
            {"datetime": SUMMER, "resolutioncode": "PT15M", "eliagridload": 7},
            {"datetime": "2024"},
        ],
    ),
    landed(
        "elia_itc_da_comex",
        [{"datetime": SUMMER, "country": "a|b", "direction": "Import"}],
    ),
    landed("elia_total_load", []),
    landed("elia_forced_outages", {"results": OUTAGES}),
    landed("elia_planned_outages", {"results": OUTAGES[1:]}),
    landed(
        "elia_generation_units",
        {
            "results": [
                {"date": "2024-01-02", "technicalunitname": name}
                for name in ("A", "a", "A ", "A")
            ]
        },
    ),
    landed(
        "elia_generation_units",
        {"results": [{"date": "2024-02-30", "technicalunitname": "A"}]},
    ),
    ren_hydro_file(
        (None, [-1, None, 0]),
        ("Reservoirs", [999]),
        ("Reservoirs", "[2, null, 3]"),
        ("Tidal", [0.5, None, 1]),
    ),
    ren_hydro_file((None, [-7] * 97), for_day=date(2024, 10, 26)),
    ren_hydro_file(("Reservoirs", [999]), ("Small Hydro", [1, 2])),
    ren_hydro_file(("Reservoirs", [999, "x"])),
    ren_hydro_file(("Reservoirs", [999]), ("Small Hydro", None)),
    ren_hydro_file(),
    landed(
        "ned",
        {
            "hydra:member": [
                ned_record(1, 1),
                ned_record(2, 2),
                ned_record(3, "077", granularitytimezone=None),
                ned_record(4, 23),
            ]
        },
    ),
    landed(
        "ned",
        {
            "hydra:member": [
                ned_record(5, "x"),
                ned_record(6, 1, point="/v1/points/9", volume="lots"),
                ned_record(7, 1, point=None),
            ]
        },
    ),
    landed(
        "jao",
        {"data": [{"id": 1, "old": 999}, {"id": 3, "old": 999}, {"id": -8, "old": 1}]},
        region="net_position",
    ),
    landed("jao", {"data": ITEMS}, region="net_position"),
    landed("jao", {"data": ITEMS[1:2]}, region="../odd name*"),
    landed("jao", {"data": ITEMS}),
    *malformed_files("jao", {"data": [{"id": 1, "ram": 999}]}, region="lta"),
    {"dataset": "jao", "region": "repeats", "content": DUPLICATE_KEYS_JSON},
    landed(
        "jao",
        {
            "data": [
                {"id": n, "label": label} for n, label in enumerate(JSON_LIKE_VALUES)
            ]
        },
        region="labels",
    ),
    landed("jao", {"data": ['{"id": 9, "quoted": 999}']}, region="labels"),
    landed(
        "elia_da_gen_byfuel",
        [elia_reading(WINTER, label, 1) for label in JSON_LIKE_VALUES],
    ),
    landed(
        "elia_da_gen_byfuel",
        [
            *(elia_reading(LAST_HOUR, label, 1) for label in JSON_LIKE_VALUES),
            QUOTED_READING,
        ],
    ),
    landed("rte_units", {"actual_generations_per_unit": JSON_LIKE_UNITS}),
    {
        "dataset": "elia_grid_load",
        "content": f'[7, {{"datetime": "{WINTER}", "eliagridload": 9, "eliagridload": 8}}]',
    },
    {
        "dataset": "elia_grid_load",
        "content": f'[{{"datetime": "{LAST_HOUR}", "resolutioncode": "\\u005B15]"}}]',
    },
]
