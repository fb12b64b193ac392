"""Reference implementation of the market XML feeds, parsed with ElementTree."""

import re
from datetime import timedelta
from xml.etree import ElementTree

from tests.brute_force.common import (
    day,
    first_per_key,
    instant,
    integer,
    code_lookup,
    number,
)

UNIT = "quantity_Measure_Unit.name"
EXCHANGES = {
    "A88": "crossborder_flows",
    "A09A01": "da_scheduled_exchange",
    "A09A05": "da_total_scheduled_exchange",
    "A61": "dayahead_ntc",
}
REQUIRED = {
    "A75": {"unit": UNIT, "psr_type": "MktPSRType/psrType"},
    "A65": {
        "mrid": "mRID",
        "business_type": "businessType",
        "object_aggregation": "objectAggregation",
        "out_bidding_zone_mrid": "outBiddingZone_Domain.mRID",
        "quantity_measure_unit": UNIT,
        "curve_type": "curveType",
    },
    "A44": {
        "currency": "currency_Unit.name",
        "unit": "price_Measure_Unit.name",
        "bidding_zone": "in_Domain.mRID",
    },
    "A73": {
        "unit": UNIT,
        "domain": "inBiddingZone_Domain.mRID",
        "psr_type": "MktPSRType/psrType",
        "business_type": "businessType",
        "registered_resource": "registeredResource.mRID",
        "psr_name": "MktPSRType/PowerSystemResources/name",
        "psr_mrid": "MktPSRType/PowerSystemResources/mRID",
    },
    **{kind: {} for kind in EXCHANGES},
}
VALUE_COLUMNS = {"A75": "generation_mw", "A65": "load_mw", "A44": "price"}


def inspect(file):
    """Parse a file and return its status and rows."""
    kind = file["file_name"].split("_")[0]
    if not file["file_name"].endswith(".xml") or kind not in (*REQUIRED, "A95"):
        return "unknown_type", []
    try:
        root = ElementTree.fromstring(file["content"] or "")
    except ElementTree.ParseError:
        return "malformed", []
    for node in root.iter():
        node.tag = node.tag.rpartition("}")[2]
    try:
        rows = list(_parse_plants(root) if kind == "A95" else _parse_points(root, kind))
    except ValueError:
        return "invalid", []
    return ("ok" if rows else "empty"), rows


def entsoe_file_audit(tables):
    parse_results = ((file, *inspect(file)) for file in tables["market_xml_files"])
    return [
        {
            "file_id": file["file_id"],
            "file_name": file["file_name"],
            "doc_kind": file["file_name"].split("_")[0],
            "status": status,
            "row_count": len(rows),
        }
        for file, status, rows in parse_results
    ]


def entsoe_generation_load(tables):
    return first_per_key(
        _read_rows(tables, "A75"), "for_date", "bidding_zone", "psr_type", "flow_type"
    )


def entsoe_generation_fact_job(tables):
    zones = {area["code"]: area["name"] for area in tables["areas"]}
    fuels = code_lookup(tables, "psr_type")
    return [
        {
            **{name: row[name] for name in ("psr_type", "flow_type", "for_date")},
            "bidding_zone_code": row["bidding_zone"],
            "bidding_zone": zones[row["bidding_zone"]],
            "fuel": fuels[row["psr_type"]],
            "generation_mw": row["generation_mw"]
            * (1 if row["flow_type"] == "generation" else -1),
        }
        for row in entsoe_generation_load(tables)
        if row["bidding_zone"] in zones and row["psr_type"] in fuels
    ]


def entsoe_demand_load(tables):
    return first_per_key(_read_rows(tables, "A65"), "for_date", "out_bidding_zone_mrid")


def entsoe_prices_load(tables):
    return first_per_key(
        _read_rows(tables, "A44"), "for_date", "bidding_zone", "resolution"
    )


def entsoe_unit_generation_load(tables):
    return first_per_key(
        _read_rows(tables, "A73"), "for_date", "registered_resource", "psr_mrid"
    )


def entsoe_exchanges_load(tables):
    rows = (
        {**row, "exchange_type": name}
        for kind, name in EXCHANGES.items()
        for row in _read_rows(tables, kind)
    )
    return first_per_key(rows, "exchange_type", "for_date", "in_domain", "out_domain")


def entsoe_production_units_load(tables):
    snapshot_entries = (
        {
            "snapshot": (file["for_day"], file["landed_at"]),
            "mrid": plant["resource_mrid"],
            "plant": plant,
        }
        for file in reversed(_files(tables, "A95"))
        for plant in inspect(file)[1]
    )
    plants = (
        entry["plant"] for entry in first_per_key(snapshot_entries, "snapshot", "mrid")
    )
    return first_per_key(plants, "resource_mrid", "implementation_date")


def _files(tables, kind):
    files = (
        file
        for file in tables["market_xml_files"]
        if file["file_name"].startswith(f"{kind}_")
    )
    return sorted(files, key=lambda file: -file["file_id"])


def _read_rows(tables, kind):
    return [row for file in _files(tables, kind) for row in inspect(file)[1]]


def _find_text(node, *paths):
    """Return the element text for the first matching path, or None if no path matches."""
    return next(
        (node.find(path).text for path in paths if node.find(path) is not None), None
    )


def _parse_labels(root, series, kind):
    labels = {name: _find_text(series, path) for name, path in REQUIRED[kind].items()}
    if kind in EXCHANGES:
        labels |= {
            "unit": _find_text(series, UNIT),
            "doc_type": _find_text(root, "type"),
        }
        for direction in ("in", "out"):
            labels[f"{direction}_domain"] = _find_text(
                series,
                f"{direction}_Domain.mRID",
                f"{direction}BiddingZone_Domain.mRID",
            )
    if kind == "A75":
        labels |= {
            "doc_type": _find_text(root, "type"),
            "bidding_zone": "Unknown",
            "flow_type": "unknown",
        }
        for direction, flow_type in (("out", "consumption"), ("in", "generation")):
            for zone in series.findall(f"{direction}BiddingZone_Domain.mRID"):
                labels |= {"bidding_zone": zone.text, "flow_type": flow_type}
    return labels


def _parse_points(root, kind):
    skip_incomplete = kind == "A73"
    if kind in ("A75", *EXCHANGES) and root.find("type") is None:
        raise ValueError("type")
    for series in root.findall("TimeSeries"):
        if any(series.find(path) is None for path in REQUIRED[kind].values()):
            if skip_incomplete:
                continue
            raise ValueError("series")
        for period in series.findall("Period"):
            start = period.findtext("timeInterval/start")
            resolution = period.findtext("resolution")
            if skip_incomplete and None in (start, resolution):
                continue
            minutes = "".join(re.findall(r"^PT(\d+)M$", resolution or ""))
            start_time = instant(start)
            step = timedelta(minutes=integer(minutes))
            labels = _parse_labels(root, series, kind) | (
                {"resolution": f"{minutes}min"} if kind == "A44" else {}
            )
            for point in period.findall("Point"):
                position = _find_text(point, "position")
                value = _find_text(
                    point, "price.amount" if kind == "A44" else "quantity"
                )
                if not skip_incomplete or (position and value):
                    timestamp = start_time + step * (integer(position) - 1)
                    yield {
                        **labels,
                        "for_date": timestamp,
                        VALUE_COLUMNS.get(kind, "value"): number(value),
                    }


def _require_text(text):
    if not text:
        raise ValueError("missing")
    return text


def _find_attribute(node, path, name):
    return next((element.get(name) or None for element in node.findall(path)), None)


def _parse_plants(root):
    voltage_path = "MktPSRType/production_PowerSystemResources.highVoltageLimit"
    power_path = "MktPSRType/nominalIP_PowerSystemResources.nominalP"
    text_paths = {
        "mrid": "mRID",
        "business_type": "businessType",
        "resource_name": "registeredResource.name",
        "resource_mrid": "registeredResource.mRID",
        "location": "registeredResource.location.name",
        "bidding_zone": "biddingZone_Domain.mRID",
        "provider_participant": "Provider_MarketParticipant/mRID",
        "control_area_domain": "ControlArea_Domain/mRID",
        "psr_type": "MktPSRType/psrType",
    }
    for series in root.findall("TimeSeries"):
        try:
            units = [
                _parse_unit(unit)
                for unit in series.findall(
                    "MktPSRType/GeneratingUnit_PowerSystemResources"
                )
            ]
            yield {
                **{
                    name: _require_text(_find_text(series, path))
                    for name, path in text_paths.items()
                },
                "implementation_date": day(
                    _find_text(series, "implementation_DateAndOrTime.date")
                ),
                "voltage_limit": number(_find_text(series, voltage_path)),
                "voltage_unit": _require_text(
                    _find_attribute(series, voltage_path, "unit")
                ),
                "nominal_power": number(_find_text(series, power_path)),
                "power_unit": _require_text(
                    _find_attribute(series, power_path, "unit")
                ),
                "unit_count": len(units) or None,
                "total_unit_power": (
                    sum(unit["nominal_power"] for unit in units) if units else None
                ),
                "unit_names": [unit["name"] for unit in units] or None,
                "unit_details": units or None,
            }
        except ValueError:
            continue


def _parse_unit(node):
    return {
        "name": _require_text(_find_text(node, "name")),
        "mrid": _find_text(node, "mRID"),
        "mrid_coding_scheme": _find_attribute(node, "mRID", "codingScheme"),
        "nominal_power": number(_find_text(node, "nominalP")),
        "power_unit": _find_attribute(node, "nominalP", "unit"),
        "psr_type": _require_text(_find_text(node, "generatingUnit_PSRType.psrType")),
    }
