"""Reference implementations for the JSON feeds, using the json module."""

import json
import re
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from tests.brute_force.common import (
    day,
    first_per_key,
    instant,
    integer,
    latest_downloads,
    long,
    code_lookup,
    files_newest_first,
    number,
    parse_or_none,
)
from tests.brute_force.published import (
    BELGIAN_DAY_AHEAD,
    BELGIAN_REALTIME,
    OUTAGE_FIELDS,
)

READERS = {
    "string": str,
    "double": number,
    "int": lambda text: integer(text.removesuffix(".0")),
    "bigint": lambda text: long(text.removesuffix(".0")),
    "boolean": {"true": True, "false": False}.get,
    "date": day,
    "timestamp": instant,
}
RTE_VALUE = {
    "start_date": "timestamp",
    "end_date": "timestamp",
    "updated_date": "timestamp",
    "value": "double",
}


def rte_unit_generation_load(tables):
    rows = (
        {
            **value,
            "production_type": unit["production_type"],
            "unit_name": unit["name"],
            "unit_code": unit["eic_code"],
        }
        for file in _files(tables, "rte_units")
        for series in _read_payload(file, "actual_generations_per_unit") or ()
        for unit in [
            _cast_record(
                _get_member(series, "unit"),
                dict.fromkeys(("production_type", "name", "eic_code"), "string"),
            )
        ]
        for value in _parse_rte_values(series, "bigint")
        if _in_paris_day(value, file)
    )
    return first_per_key(rows, "unit_code", "start_date")


def rte_generation_15min_load(tables):
    return _rte_load(tables, "rte_mix_15min")


def rte_generation_by_type_load(tables):
    return _rte_load(tables, "rte_by_type")


def rte_consumption_load(tables):
    return [
        {**row, "data_type": "observed"} for row in _rte_load(tables, "rte_consumption")
    ]


def rte_duplicate_report(tables):
    report = []
    for file in files_newest_first(
        tables["market_json_files"], "rte_mix_15min", "rte_by_type", "rte_consumption"
    ):
        groups = {}
        for key, row in _rte_keyed_rows(file):
            groups.setdefault(key, []).append(row)
        report += [
            {
                "dataset": file["dataset"],
                "file_id": file["file_id"],
                "occurrence": occurrence,
            }
            | {
                name: row.get(name)
                for name in (
                    "production_type",
                    "production_subtype",
                    "start_date",
                    "value",
                )
            }
            for rows in groups.values()
            for occurrence, row in enumerate(rows, 1)
            if len(rows) > 1
        ]
    return report


def rte_physical_flows_load(tables):
    rows = []
    for file in _files(tables, "rte_flows"):
        keyed_values = [
            (
                (
                    value["start_date"],
                    _get_member(series, "receiver_country_name") == "France",
                ),
                value["value"],
            )
            for series in _read_payload(file, "physical_flows") or ()
            for value in _parse_rte_values(series)
            if value["start_date"]
        ]
        flows = dict(keyed_values)
        if file["region"] == "GB" or len(flows) < len(keyed_values):
            continue
        for start in {start for start, _ in flows}:
            imports = flows.get((start, True))
            exports = flows.get((start, False))
            net_imports = None if None in (imports, exports) else imports - exports
            rows.append(
                {
                    "counterparty": file["region"],
                    "for_date": start,
                    "imports": imports,
                    "exports": exports,
                    "net_imports": net_imports,
                }
            )
    return first_per_key(rows, "counterparty", "for_date")


def rte_consolidated_consumption(tables):
    return [
        value
        for file in latest_downloads(
            tables["market_json_files"], "rte_consolidated", "for_day"
        )
        for series in (_read_payload(file, "consolidated_power_consumption") or [])[:1]
        for value in _parse_rte_values(series)
        if _in_paris_day(value, file)
    ]


def rte_water_reserves(tables):
    files = latest_downloads(tables["market_json_files"], "rte_reserves", "for_day")
    return [
        {**value, "for_day": file["for_day"]}
        for file in files
        for value in _parse_rte_values(_read_payload(file, "water_reserves", dict))
    ]


def esios_indicators_load(tables):
    realtime_ids = {
        e["code"]
        for e in tables["code_lists"]
        if (e["list_name"], e["meaning"]) == ("esios_group", "REALTIME_HISTORY")
    }
    metadata_schema = {
        "short_name": "string",
        "composited": "boolean",
        "step_type": "string",
        "disaggregated": "boolean",
    }
    rows = []
    for file in _files(tables, "esios_indicator"):
        indicator = _read_payload(file, "indicator", dict)
        metadata = _cast_record(
            indicator,
            {"id": "int", "values_updated_at": "timestamp", **metadata_schema},
        )
        metadata["indicator_id"] = metadata.pop("id")
        for value in (
            reversed(_get_list(indicator, "values"))
            if str(metadata["indicator_id"]) in realtime_ids
            else ()
        ):
            row = _cast_record(
                value,
                {
                    "geo_id": "bigint",
                    "geo_name": "string",
                    "value": "double",
                    "datetime_utc": "timestamp",
                },
            )
            local_time = parse_or_none(
                datetime.fromisoformat,
                str(_get_member(value, "datetime"))[:23].split("+")[0].rstrip("Z"),
            )
            rows.append(
                {
                    "for_date": row.pop("datetime_utc"),
                    "for_date_cet": local_time,
                    **row,
                    **metadata,
                }
            )
    return first_per_key(rows, "indicator_id", "geo_id", "for_date")


def esios_catalogue_refresh(tables):
    catalogues = (
        _read_payload(file, "indicators") for file in _files(tables, "esios_catalogue")
    )
    latest_catalogue = next(
        (catalogue for catalogue in catalogues if catalogue is not None), []
    )
    entries = (
        _cast_record(
            entry,
            {
                "id": "int",
                "short_name": "string",
                "name": "string",
                "description": "string",
            },
        )
        for entry in latest_catalogue
    )
    return [
        {
            "indicator_id": entry["id"],
            "short_name": entry["short_name"],
            "long_name": entry["name"],
            "description": entry["description"]
            and re.sub("<[^<>]*>", "", entry["description"]),
        }
        for entry in entries
    ]


def ree_day_balances(tables):
    rows = []
    for file in latest_downloads(
        tables["market_json_files"], "ree_balance", "for_day", "region"
    ):
        unwrapped_file = {
            "content": (file["content"] or "").replace("null(", "").replace(");", "")
        }
        for entry in _read_payload(unwrapped_file, "valoresHorariosGeneracion") or ():
            local_time = parse_or_none(
                lambda text: datetime.strptime(text, "%Y-%m-%d %H:%M"),
                str(_get_member(entry, "ts")),
            )
            measures = _cast_record(
                entry,
                dict.fromkeys(("dem", "eol", "nuc", "hid", "sol", "inter"), "double"),
            )
            if local_time:
                rows.append(
                    {
                        "ts": local_time,
                        **measures,
                        "requested_system": file["region"],
                        "requested_date": file["for_day"],
                    }
                )
    return rows


def elia_realtime_history_job(tables):
    return [row for feed in BELGIAN_REALTIME for row in _elia_measures(tables, feed)]


def elia_day_ahead_history_job(tables):
    return [row for feed in BELGIAN_DAY_AHEAD for row in _elia_measures(tables, feed)]


def belgian_readings(tables):
    feeds = BELGIAN_REALTIME | BELGIAN_DAY_AHEAD
    return [
        {"dataset": feed, **record}
        for feed in feeds
        for record in _elia_records(tables, feed)
    ]


def elia_outages_load(tables):
    rows = (
        {"outage_kind": kind, **row}
        for kind in ("forced", "planned")
        for row in _read_records(
            _files(tables, f"elia_{kind}_outages"), "results", OUTAGE_FIELDS
        )
    )
    return first_per_key(rows, "outage_kind", "mrid", "version")


def elia_generation_units_load(tables):
    str_fields = dict.fromkeys(
        ("technicalunitname", "unittype", "fueltypepublication"), "string"
    )
    rows = _read_records(
        _files(tables, "elia_generation_units"),
        "results",
        {"date": "date", "technicalpmax": "double", **str_fields},
    )
    return first_per_key(
        ({"for_day": row.pop("date"), **row} for row in rows),
        "for_day",
        "technicalunitname",
    )


def ren_hydro_load(tables):
    rows = []
    for file in _files(tables, "ren_hydro"):
        parsed_series = [
            (_get_member(series, "name"), _parse_numbers(_get_member(series, "data")))
            for series in _read_payload(file, "series") or ()
        ]
        series_by_name = {
            "Pumping" if name is None else name: data for name, data in parsed_series
        }
        if (
            any(data is None for _, data in parsed_series)
            or len(set(map(len, series_by_name.values()))) > 1
        ):
            continue
        for index, values in enumerate(zip(*series_by_name.values(), strict=True)):
            readings = dict(zip(series_by_name, values, strict=True))
            pumping = readings.pop("Pumping", None)
            rows.append(
                {
                    "for_date": datetime.combine(file["for_day"], time())
                    + timedelta(minutes=15 * index),
                    "pumped_storage": pumping and abs(pumping),
                    "small_hydro": readings.get("Small Hydro"),
                    "run_of_river": readings.get("Run-of-River"),
                    "reservoir": readings.get("Reservoirs"),
                    "total_hydro": sum(value or 0.0 for value in readings.values()),
                }
            )
    return first_per_key(rows, "for_date")


def ned_generation_load(tables):
    dimensions = ("point", "type", "granularity", "activity", "classification")
    lookups = {
        name: code_lookup(tables, f"ned_{name}") for name in (*dimensions, "timezone")
    }
    schema = {
        "id": "bigint",
        **dict.fromkeys((*dimensions, "granularitytimezone"), "string"),
        **dict.fromkeys(
            ("capacity", "volume", "percentage", "emission", "emissionfactor"), "double"
        ),
        **dict.fromkeys(("validfrom", "validto", "lastupdate"), "timestamp"),
    }
    rows = []
    for row in _read_records(_files(tables, "ned"), "hydra:member", schema):
        row["row_id"], row["timezone"] = row.pop("id"), row.pop("granularitytimezone")
        codes = {
            name: parse_or_none(long, (row[name] or "").rpartition("/")[2])
            for name in lookups
        }
        if codes["type"] not in (23, 31, 53, 54, 55, 56):
            decoded = {
                name: (
                    None if code is None else lookups[name].get(str(code)) or str(code)
                )
                for name, code in codes.items()
            }
            rows.append(row | decoded)
    return first_per_key(rows, *dimensions, "validfrom")


def jao_resources_merge(tables):
    records = (
        {"resource": file["region"], "id": item["id"], "item": item}
        for file in _files(tables, "jao")
        for item in _read_payload(file, "data") or ()
        if type(_get_member(item, "id")) is int
    )
    null_row = dict.fromkeys(
        ("number_value", "flag_value", "time_value", "text_value", "json_value")
    )
    return [
        {
            "resource": record["resource"],
            "id": record["id"],
            "field": field,
            **null_row,
            **_classify_jao_value(value),
        }
        for record in first_per_key(records, "resource", "id")
        for field, value in record["item"].items()
        if field != "id" and value is not None
    ]


def _classify_jao_value(value):
    if isinstance(value, bool):
        return {"flag_value": value}
    if isinstance(value, int | float):
        return {"number_value": float(value)}
    if not isinstance(value, str):
        return {"json_value": json.dumps(value)}
    ts = re.match(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d", value) and parse_or_none(
        instant, value
    )
    return {"time_value": ts} if ts else {"text_value": value}


def _files(tables, dataset):
    return files_newest_first(tables["market_json_files"], dataset)


def _parse_json(text):
    return json.loads(text or "", parse_constant=number)


def _read_payload(file, payload_key, expected_type=list):
    document = parse_or_none(_parse_json, file["content"])
    payload = _get_member(document, payload_key) if payload_key else document
    return payload if isinstance(payload, expected_type) else None


def _get_member(parent, name):
    return parent.get(name) if isinstance(parent, dict) else None


def _get_list(parent, name):
    return (
        _get_member(parent, name) if isinstance(_get_member(parent, name), list) else []
    )


def _cast_record(record, schema):
    values = {name: _get_member(record, name) for name in schema}
    strings = {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in values.items()
        if not isinstance(value, dict | list | None)
    }
    return {
        name: parse_or_none(READERS[dtype], strings[name]) if name in strings else None
        for name, dtype in schema.items()
    }


def _read_records(files, payload_key, schema):
    return [
        _cast_record(record, schema)
        for file in files
        for record in _read_payload(file, payload_key) or ()
    ]


def _parse_rte_values(series, value_type="double"):
    return [
        _cast_record(value, RTE_VALUE | {"value": value_type})
        for value in _get_list(series, "values")
    ]


def _in_paris_day(value, file):
    first_hour, last_hour = (
        datetime.combine(file["for_day"], time(hour), ZoneInfo("Europe/Paris"))
        for hour in (0, 23)
    )
    return (
        value["start_date"] is not None
        and first_hour <= value["start_date"] <= last_hour
    )


def _rte_keyed_rows(file):
    payload_key, key_columns = {
        "rte_mix_15min": (
            "generation_mix_15min_time_scale",
            ("production_type", "production_subtype"),
        ),
        "rte_by_type": ("actual_generations_per_production_type", ("production_type",)),
        "rte_consumption": ("short_term", ()),
    }[file["dataset"]]
    for index, series in enumerate(_read_payload(file, payload_key) or ()):
        dimensions = _cast_record(series, dict.fromkeys(key_columns, "string"))
        if dimensions == {"production_type": "TOTAL"} or (index and not key_columns):
            continue
        for value in _parse_rte_values(series):
            if None not in (key := (*dimensions.values(), value["start_date"])):
                yield key, dimensions | value


def _rte_load(tables, dataset):
    keyed_rows = [
        pair for file in _files(tables, dataset) for pair in _rte_keyed_rows(file)
    ]
    return list(dict(reversed(keyed_rows)).values())


def _elia_records(tables, feed):
    def get_expected_dataset(file):
        return f"elia_{feed}" + "_old" * (
            feed.endswith("byfuel") and file["for_day"] < date(2024, 5, 22)
        )

    files = files_newest_first(
        tables["market_json_files"], f"elia_{feed}", f"elia_{feed}_old"
    )
    key_columns, measures = _elia_fields(feed)
    schema = dict.fromkeys(["resolutioncode", *key_columns], "string") | dict.fromkeys(
        measures, "double"
    )
    matching_files = [
        file for file in files if file["dataset"] == get_expected_dataset(file)
    ]
    records = _read_records(matching_files, None, {"datetime": "timestamp", **schema})
    return first_per_key(records, "datetime", *key_columns)


def _elia_fields(feed):
    return map(str.split, (BELGIAN_REALTIME | BELGIAN_DAY_AHEAD)[feed])


def _elia_measures(tables, feed):
    key_columns, measures = _elia_fields(feed)
    return [
        {
            "table_name": feed,
            "datetime": record["datetime"],
            "series": "|".join(record[name] for name in key_columns),
            "measure": measure,
            "resolutioncode": record["resolutioncode"],
            "value": record[measure],
        }
        for record in _elia_records(tables, feed)
        for measure in measures
    ]


def _parse_numbers(data):
    data = parse_or_none(_parse_json, data) if isinstance(data, str) else data
    if isinstance(data, list) and all(
        value is None or type(value) in (int, float) for value in data
    ):
        return [None if value is None else float(value) for value in data]
    return None
