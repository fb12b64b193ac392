"""Reference implementations for the flat-file and archive feeds, using the csv and zipfile modules."""

import csv
import hashlib
import io
import zipfile
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from tests.brute_force.common import (
    day,
    first_per_key,
    integer,
    latest_downloads,
    split_lines,
    long,
    files_newest_first,
    number,
    parse_or_none,
)
from tests.brute_force.published import MIX_MEASURES, POWER_BALANCE_MEASURES

MARKET_HOUR = {
    "year": integer,
    "month": integer,
    "day": integer,
    "hour_ending": integer,
}


def mapping_sheets_refresh(tables):
    cells = []
    for file in latest_downloads(
        tables["market_flat_files"], "mapping_sheet", "file_name"
    ):
        header, *records = _read_csv(file) or [[]]
        columns = [name.lower().replace(" ", "_") for name in header]
        cells += [
            {
                "table_name": file["file_name"][:-4],
                "row_no": row_no,
                "column_name": name,
                "cell": _field_at(record, columns.index(name)),
            }
            for row_no, record in enumerate(records, 1)
            for name in set(columns)
            if file["file_name"] in ("unit_mapping.csv", "elia_fuel_codes.csv")
        ]
    return cells


def eco2mix_zip_landing(tables):
    return [
        {"for_day": file["for_day"], "region": file["region"], "line_no": line_no}
        | {
            name: _field_at(fields, index)
            for index, name in enumerate(
                ("perimeter", "nature", "local_date", "local_time")
            )
        }
        | {"measures": [_field_at(fields, index) for index in range(4, len(header))]}
        for file, (header, *records) in _extract_eco2mix_sheets(tables)
        for line_no, fields in enumerate(records, 1)
    ]


def eco2mix_balances_load(tables):
    return _deduplicated_balances(
        _read_csv(file)
        for file in _files(tables, "eco2mix")
        if file["file_name"] == "FR.csv"
    )


def eco2mix_archive_job(tables):
    return _deduplicated_balances(
        sheet
        for file, sheet in _extract_eco2mix_sheets(tables)
        if file["region"] == "FR"
    )


def omie_archive_landing(tables):
    return [
        {
            name: member[name]
            for name in ("endpoint", "folder_month", "member_name", "file_id")
        }
        | {
            "size_bytes": len(member["content"]),
            "sha256": hashlib.sha256(member["content"]).hexdigest(),
        }
        for member in _landed_members(tables)
    ]


def omie_monthly_job(tables):
    members = (
        member
        for member in _landed_members(tables)
        if member["endpoint"] == "curva_pbc_uof"
        and member["member_name"].endswith(".1")
    )
    return [row for member in members for row in _parse_curves(member)]


def omie_archive_bids_schedules_job(tables):
    schedule_spec = (
        omie_unit_schedules,
        "for_day hour_ending unit_code assigned_energy bilateral_counterparty_id offer_type",
    )
    specs = {
        "cab": (omie_bid_headers, "version code cv max_power"),
        "pdbc": schedule_spec,
        "pdbf": schedule_spec,
    }
    specs["det"] = omie_bid_details, "version period block_number price volume"
    aliases = {"code": "unit_code", "period": "hour_ending"}
    null_row = dict.fromkeys(
        aliases.get(name, name)
        for _, columns in specs.values()
        for name in columns.split()
    )
    rows = []
    for member in (
        member for member in _landed_members(tables) if member["endpoint"] in specs
    ):
        (parser, columns), numbered_lines = specs[member["endpoint"]], list(
            enumerate(_read_lines(member, "latin-1"), 1)
        )
        for line_no, line in (
            numbered_lines[1:-1] if parser is omie_unit_schedules else numbered_lines
        ):
            single_record_file = member | {
                "dataset": f"omie_{member['endpoint']}",
                "content": f"\n{line}\n*".encode("latin-1"),
            }
            lineage = {
                name: member[name]
                for name in ("endpoint", "folder_month", "member_name")
            } | {"line_no": line_no}
            for row in parser({"market_flat_files": [single_record_file]}):
                fields = {
                    aliases.get(name, name): row[name]
                    for name in ["offer_code", *columns.split()]
                }
                rows.append(null_row | lineage | fields)
    return rows


def omie_curves_load(tables):
    return [
        row
        for file in _omie_files(tables, "omie_curva_pbc_uof")
        if file["file_name"].endswith(".1")
        for row in _parse_curves(file)
    ]


def omie_unit_schedules(tables):
    schema = MARKET_HOUR | {
        "unit_code": str,
        "assigned_energy": number,
        "bilateral_counterparty_id": str,
    }
    schema |= {"offer_type": integer, "offer_code": long, "_": str}
    return [
        row
        | {"schedule": schedule}
        | ({"bilateral_counterparty_id": None} if schedule == "pdbc" else {})
        for schedule in ("pdbc", "pdbf")
        for file in _omie_files(tables, f"omie_{schedule}")
        for row in _with_market_day(
            _parse_delimited(_read_lines(file, "latin-1")[1:-1], schema)
        )
    ]


def omie_marginal_prices(tables):
    def get_period_start(row):
        midnight = datetime.combine(
            row["for_day"], time(), ZoneInfo("Europe/Madrid")
        ).astimezone(timezone.utc)
        return (
            None
            if row["hour_ending"] is None
            else midnight + timedelta(hours=row["hour_ending"] - 1)
        )

    schema = MARKET_HOUR | {"pt": number, "es": number, "_": str}
    return [
        row | {"for_date": get_period_start(row)}
        for file in _omie_files(tables, "omie_marginalpdbc")
        for row in _with_market_day(
            _parse_delimited(_read_lines(file, "latin-1")[1:-1], schema)
        )
    ]


def omie_market_totals(tables):
    dimensions = dict.fromkeys(("code", "field", "country"), str)
    return [
        {name: row[name] for name in dimensions}
        | {
            "for_day": file["for_day"],
            "hour_ending": hour,
            "value": row[str(hour)],
        }
        for file in _omie_files(tables, "omie_pdbc_stota")
        for row in _parse_delimited(
            _read_lines(file, "latin-1")[3:-1],
            dimensions
            | {str(hour): _parse_spanish_number for hour in range(1, 26)}
            | {"_": str},
        )
        for hour in range(1, 26)
        if row[str(hour)] is not None
    ]


def omie_bid_headers(tables):
    str_fields = {
        "code": (10, 17),
        "description": (17, 47),
        "cv": (47, 48),
        "offer_deadline": (49, 50),
    }
    float_fields = {
        "max_ramp_up": (84, 91),
        "max_ramp_down": (91, 98),
        "fixed_term": (98, 115),
        "variable_term": (115, 132),
    }
    float_fields |= {
        "max_power": (132, 139),
        "startup_ramp": (139, 146),
        "shutdown_ramp": (146, 153),
    }
    int_fields = {
        "interconnection_code": (153, 155),
        "offer_year": (155, 159),
        "offer_month": (159, 161),
    }
    int_fields |= {
        "offer_day": (161, 163),
        "offer_hour": (163, 165),
        "offer_minute": (165, 167),
        "offer_second": (167, 169),
    }
    return _parse_fixed_width(
        tables, "omie_cab", {str: str_fields, number: float_fields, integer: int_fields}
    )


def omie_bid_details(tables):
    str_fields = {
        "divisible_block_indicator": (55, 56),
        "removable_block_indicator": (56, 57),
    }
    float_fields = {"price": (31, 48), "volume": (48, 55)}
    int_fields = {"period": (10, 12), "block_number": (12, 14)}
    return _parse_fixed_width(
        tables, "omie_det", {str: str_fields, number: float_fields, integer: int_fields}
    )


def ren_water_balance_load(tables):
    hydro_schema = dict.fromkeys(
        ("reservoir", "run_of_river", "small_hydro", "total_hydro"), number
    )
    rows = (
        {
            "field": row["field"],
            "for_day": file["for_day"],
            "hydro_type": hydro_type,
            "value": row[hydro_type],
        }
        for file in _files(tables, "ren_water_balance")
        for row in _parse_delimited(
            _read_lines(file, "utf-8-sig")[1:], {"field": str, **hydro_schema}
        )
        for hydro_type in hydro_schema
        if row["field"] != "[%]"
    )
    return first_per_key(rows, "field", "for_day", "hydro_type")


def ren_capacity_load(tables):
    rows = (
        {"for_day": file["for_day"], **row}
        for file in _files(tables, "ren_capacities")
        for row in _parse_delimited(
            _read_lines(file, "utf-8-sig")[1:],
            {"field": str, "capacity": number, "_peak": str, "_day": str},
        )
    )
    return first_per_key(rows, "for_day", "field")


def ren_power_balance_load(tables):
    parsers = dict.fromkeys(POWER_BALANCE_MEASURES, number)
    parsers["date_and_time"] = lambda text: datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    rows = []
    for file in _files(tables, "ren_power_balance"):
        header, *body = _read_lines(file, "utf-8-sig")[2:] or [""]
        columns = header.replace(" - ", " ").replace(" ", "_").lower().split(";")
        columns = [
            name if name in parsers and columns.index(name) == index else f"_{index}"
            for index, name in enumerate(columns)
        ]
        if parsers.keys() <= set(columns):
            rows += _parse_delimited(
                body, {name: parsers.get(name, str) for name in columns}
            )
    return first_per_key(rows, "date_and_time")


def _files(tables, dataset):
    return files_newest_first(tables["market_flat_files"], dataset)


def _omie_files(tables, dataset):
    return latest_downloads(
        tables["market_flat_files"], dataset, "for_day", "file_name"
    )


def _read_lines(file, encoding):
    return split_lines((file["content"] or b"").decode(encoding, "replace"))


def _read_csv(file):
    return [
        row
        for row in csv.reader(
            io.StringIO(
                (file["content"] or b"").decode("utf-8-sig", "replace"), newline=""
            )
        )
        if row
    ]


def _field_at(fields, place):
    return (fields[place] or None) if place < len(fields) else None


def _parse_spanish_number(text):
    return number(text.replace(".", "").replace(",", "."))


def _read_zip_members(file):
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["content"] or b""))
        return [(entry, archive.read(entry)) for entry in archive.infolist()]
    except zipfile.BadZipFile:
        return []


def _landed_members(tables):
    members = (
        file
        | {
            "endpoint": file["region"],
            "folder_month": f"{file['for_day']:%Y-%m}",
            "member_name": entry.filename,
            "content": content,
        }
        for file in _files(tables, "omie_zip")
        for entry, content in reversed(_read_zip_members(file))
        if not entry.is_dir()
    )
    return first_per_key(members, "endpoint", "folder_month", "member_name")


def _parse_delimited(lines, schema):
    """Parse semicolon-delimited lines, skipping any with invalid values or the wrong field count.

    Fields whose names start with '_' are omitted.
    """

    def parse_line(line):
        pairs = zip(schema.items(), line.split(";"), strict=True)
        return {
            name: parser(text) if text else None
            for (name, parser), text in pairs
            if not name.startswith("_")
        }

    return [row for line in lines if (row := parse_or_none(parse_line, line))]


def _with_market_day(rows):
    for row in rows:
        date_parts = [row.pop(name) or 0 for name in ("year", "month", "day")]
        if market_day := parse_or_none(lambda parts: date(*parts), date_parts):
            yield row | {"for_day": market_day}


def _parse_curves(file):
    schema = {
        "hour_ending": integer,
        "for_day": lambda text: datetime.strptime(text, "%d/%m/%Y").date(),
    }
    schema |= {
        "country": str,
        "unit_code": str,
        "offer_type": str,
        "volume": _parse_spanish_number,
        "price": _parse_spanish_number,
        "bid_offer": str,
        "_": str,
    }
    rows = _parse_delimited(_read_lines(file, "latin-1")[3:], schema)
    return [
        row | {"partition_month": f"{file['for_day']:%Y%m}"}
        for row in rows
        if row["volume"] is not None
    ]


def _parse_fixed_width(tables, dataset, offsets_by_parser):
    offsets_by_parser[integer] |= {"offer_code": (0, 7), "version": (7, 10)}
    rows = (
        {"file_id": file["file_id"], "line_no": line_no, "for_day": file["for_day"]}
        | {
            name: (
                parse_or_none(parser, line[start:end].strip(" "))
                if line[start:end].strip(" ")
                else None
            )
            for parser, fields in offsets_by_parser.items()
            for name, (start, end) in fields.items()
        }
        for file in _omie_files(tables, dataset)
        for line_no, line in enumerate(_read_lines(file, "latin-1"), 1)
    )
    return [row for row in rows if row["offer_code"] is not None]


def _extract_eco2mix_sheets(tables):
    archives = [
        file | {"region": file["region"] or "FR"}
        for file in tables["market_flat_files"]
    ]
    for file in latest_downloads(archives, "eco2mix_zip", "for_day", "region"):
        for _, content in _read_zip_members(file)[:1]:
            header, *body = [
                line.split("\t")
                for line in split_lines(content.decode("cp1252", "replace"))
            ] or [[]]
            yield file, [
                header,
                *(fields for fields in body[:-1] if _field_at(fields, 2)),
            ]


def _deduplicated_balances(sheets):
    rows = []
    for sheet in sheets:
        balances = parse_or_none(_parse_balances, sheet) or ()
        rows += sorted(
            balances,
            key=lambda row: (row["consumption"] is None, row["consumption"] or 0),
        )
    return first_per_key(rows, "perimeter", "nature", "for_date")


def _parse_balances(sheet):
    header, *records = sheet or [[]]
    parsers = {
        "Périmètre": str,
        "Nature": str,
        "Date": day,
        "Heures": lambda text: datetime.strptime(text, "%H:%M").time(),
    }
    parsers |= dict.fromkeys(MIX_MEASURES, number)
    column_indexes = {name: header.index(name) for name in parsers}
    rows = []
    for record in records:
        raw_values = {
            name: _field_at(record, index) for name, index in column_indexes.items()
        }
        values = {
            name: None if text in (None, "ND", "-") else parsers[name](text)
            for name, text in raw_values.items()
        }
        ts = None
        if values["Date"] and values["Heures"] is not None:
            local_time = datetime.combine(
                values["Date"], values["Heures"], ZoneInfo("Europe/Paris")
            )
            ts = max(
                local_time.replace(fold=fold).astimezone(timezone.utc)
                for fold in (0, 1)
            )
        dimensions = {
            "perimeter": values["Périmètre"],
            "nature": values["Nature"],
            "for_date": ts,
        }
        rows.append(
            dimensions | {column: values[name] for name, column in MIX_MEASURES.items()}
        )
    return rows
