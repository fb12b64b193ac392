"""Synthetic batch tables.

Rows are sampled from small sets of values, including nulls, so that every key has revisions,
duplicates within a batch and exact copies, and every combination of missing values is covered.
"""

import random

from tests.support import at
from wattloom.sources.inputs import FORECASTS

TIMES = [
    at(time)
    for time in (
        "00:00",
        "00:15",
        "00:30:07",
        "01:00",
        "02:00",
        "2024-10-31T23:00",
        "2024-11-01T00:00",
    )
]
ZONES = ["be", "be", "fr", "nl", "de", "nowhere", "elsewhere", None]
POWERS = [None, 0.0, -20.0, 12.5, 50.0, 130.0, 777.75]

AREAS = [
    {"code": code, "name": name, "meaning": f"Area {name}", "tz": timezone}
    for code, name, timezone in [
        ("be", "BE", "Europe/Brussels"),
        ("fr", "FR", "Europe/Paris"),
        ("nl", "NL", "junk"),
        ("de", "DE_LU", "UTC"),
    ]
]
CODE_LISTS = [
    {"list_name": list_name, "code": code, "meaning": meaning}
    for list_name, entries in {
        "psr_type": [
            ("B04", "Gas"),
            ("B04", "Second"),
            ("B16", None),
            ("B18", "Wind"),
            ("B01", "Bio"),
            ("B02", "Coal"),
            (None, "None"),
        ],
        "doc_status": [("A01", None), ("A01", "Second")],
        "elia_fuel": [
            ("NG", "B04"),
            ("NG", "B14"),
            ("ng", "B04"),
            ("For Date", "B18"),
            ("a.b`c", "B16"),
            ("Retired", None),
        ],
        "esios_group": [
            ("1", "REALTIME_HISTORY"),
            ("1", "REALTIME_HISTORY"),
            ("2", "DEMAND_HISTORY"),
        ],
        "ned_point": [("0", "Land"), ("0", "Second"), ("9", None)],
        "ned_type": [("1", "Wind"), ("2", "Wind")],
    }.items()
    for code, meaning in entries
]


def random_batch_rows(count, **choices):
    """Generate random rows in six batches, loaded around 2024-10-28 06:00 and out of batch ID order."""
    rng = random.Random(count)
    rows = []
    for row_no in range(count):
        batch = rng.randrange(6)
        load_metadata = {
            "batch_id": 10**18 + batch,
            "row_no": row_no,
            "loaded_at": at(f"2024-10-28T0{5 + batch % 3}:00"),
        }
        rows.append(
            load_metadata
            | {column: rng.choice(values) for column, values in choices.items()}
        )
    return rows + rows[::7]


BELGIAN_MEASURES = [
    "eliagridload",
    "totalload",
    "generatedpower",
    "dayaheadgenerationschedule",
    "physicalflowatborder",
]
BELGIAN_DATASETS = [
    "rt_gen_byfuel",
    "da_gen_byfuel",
    "itc_phys_flow",
    "wind_generation_hist",
    "solar_generation_hist",
]

BATCH_TABLES = {
    "fuel_generation": random_batch_rows(
        900,
        for_date=TIMES,
        generation_mw=POWERS,
        bidding_zone=ZONES,
        unit=["MAW", None],
        psr_type=["B01", "B02", "B04", "B16", "B18", "B99", None],
        flow_type=["generation", "generation", "consumption", "odd"],
    ),
    "zone_demand": random_batch_rows(
        150,
        for_date=[*TIMES, at("2024-05-21T23:45"), at("2024-05-22T00:00")],
        load_mw=POWERS,
        out_bidding_zone_mrid=[*ZONES, "be ", "BE"],
        mrid=["1", "", None, "é'\""],
    ),
    "day_ahead_prices": random_batch_rows(
        200,
        for_date=TIMES,
        price=[None, -3.0, 50.0, 50.0, 50.0, 81.5],
        currency=["EUR"] * 6 + ["GBP", None],
        bidding_zone=ZONES,
        resolution=["60min", "60min", "15min"],
    ),
    "border_exchanges": random_batch_rows(
        700,
        exchange_type=[
            "crossborder_flows",
            "crossborder_flows",
            "da_scheduled_exchange",
            "da_total_scheduled_exchange",
            "dayahead_ntc",
        ],
        for_date=TIMES,
        value=POWERS,
        in_domain=ZONES,
        out_domain=ZONES,
    ),
    "unit_generation": random_batch_rows(
        120,
        for_date=TIMES,
        value=POWERS,
        registered_resource=["P1", "P2", "P9", None],
        psr_mrid=["U1", "U2", None],
        psr_name=["A", None],
    ),
    "belgian_readings": random_batch_rows(
        600,
        dataset=["grid_load", "total_load", *BELGIAN_DATASETS * 4],
        datetime=[*TIMES, None],
        resolutioncode=["PT15M"] * 6 + ["PT60M", None],
        fuelcode=["NG", "ng", "For Date", "a.b`c", "Retired", "", None],
        controlarea=["France", "Germany", "Luxembourg", "Atlantis", "Mu", None],
        offshoreonshore=["Offshore", "Onshore", "offshore", None],
        region=["Belgium", "Belgium", "Flanders", None],
        gridconnectiontype=["Tso", "Tso", "Dso", None],
        decrementalbidid=["D1", None],
        **dict.fromkeys(
            [
                *BELGIAN_MEASURES,
                "measured",
                *FORECASTS,
                "monitoredcapacity",
                "loadfactor",
            ],
            POWERS,
        ),
    ),
    "outage_messages": random_batch_rows(
        400,
        outage_kind=["forced", "planned"],
        mrid=[*map(str, range(60)), None],
        version=[1, 2, 3, None],
        startdatetime=[*TIMES, None],
        enddatetime=[*TIMES, at("02:00:00.500"), None],
        uniteic=["U1", "U1", "U2", "U3", None],
        technicalpmax=[None, 130.0, 900.0],
        availablepowerduringoutage=POWERS,
        outagestatus=["Active"] * 4 + ["Cancelled", None],
    ),
}
