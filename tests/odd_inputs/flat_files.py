"""Synthetic text files and archives with unusual encodings, truncated lines, malformed numbers and corrupt zips."""

import io
import warnings
import zipfile
from datetime import date

from tests.brute_force.published import MIX_MEASURES as MEASURES
from wattloom.feeds.eco2mix import LABEL_HEADERS

NOVEMBER = date(2024, 11, 2)
POWER_HEADER = (
    "Hydro;Date and Time;Note;Wind;Solar;Biomass;Wave;Natural Gas - Combined Cycle;Natural Gas - Cogeneration;"
    "Coal;Other Thermal;Imports;Exports;Pumping;Consumption"
)


def text(*lines, encoding="utf-8", end="\n"):
    return "".join(line + end for line in lines).encode(encoding)


def omie_file_bytes(*lines):
    return text(*lines, encoding="latin-1", end="\r\n")


def make_zip(*members):
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w") as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def file_row(dataset, content, file_name="file.1", **extra_columns):
    return {
        "dataset": dataset,
        "content": content,
        "file_name": file_name,
        **extra_columns,
    }


def eco2mix_file(*lines, header=("Extra", *LABEL_HEADERS, *MEASURES)):
    return file_row(
        "eco2mix", text(",".join(header), *(f"x,{line}" for line in lines)), "FR.csv"
    )


def curves_file_bytes(*lines):
    return omie_file_bytes(
        "Mercado;;",
        "",
        "Hora;Fecha;País;Unidad;Tipo;Energía;Precio;Estado;",
        *lines,
        ";;;;;;;;",
    )


def header_line(offer, version, unit, side):
    prefix = f"{offer:>7}{version:>3}{unit:<7}{'C.T. AÑIL':<30}{side}NO"
    return f"{prefix}{'':34}{300.5:7}{'x':>7}{'':34}{255:7}{'':14} 120241026080713"


def block_line(offer, version, hour, price, volume):
    return f"{offer:>7}{version:>3}{hour:>2} 1{'':17}{price:>17}{volume:>7}SN"


STEPS = [
    *(
        f"1;27/10/2024;MI;U1;{side};1.234,5;{price};O;"
        for side in "VC"
        for price in ("-5,00", "0", "9,99", "10", "10", "3.000")
    ),
    "1;27/10/2024;MI;Ñ 1;V;7;1;C;",
    ";;;;V;7;;O;",
    "1;27/10/2024;MI;U1;V;s/d;1;O;",
    "1;31/09/2024;MI;U1;V;7;1;O;",
    "1;27/10/2024;MI;U1;V;7;1;O",
    "",
]
SCHEDULE = omie_file_bytes(
    "PDBC;",
    *["2024;10;27;1;U1;-1.5;0;8;100;"] * 2,
    "2024;10;27;2;U1;;;;;",
    "2024;02;30;1;U1;1;0;8;100;",
    "2024;10;27;1;U1;1,5;0;8;100;",
    "2024;10;27;1;U1;999;0;8;100;",
)
ECO2MIX_TSV = "\n".join(
    [
        "\t".join([*LABEL_HEADERS, *MEASURES]),
        'France\tRelevé, "réel" €\t2024-10-27\t02:30\t5\tND\t',
        "\t\t\t",
        "France\t\t2024-10-27",
        "Footer",
    ]
)
CORRUPT_ZIP = make_zip(("b.1", b"good"), ("c.1", b"will be changed")).replace(
    b"will be", b"was not"
)

FLAT_FILES = [
    file_row("mapping_sheet", text("Old", "999"), "unit_mapping.csv"),
    file_row(
        "mapping_sheet",
        text(
            "Unit  Code,,Row No,unit  code,a.b",
            '" a ","x,""y""\r\nz",1',
            "",
            '""',
            'in"side,,,,"é",extra',
        )
        + b"\xff",
        "unit_mapping.csv",
    ),
    file_row("mapping_sheet", text("Code", "999"), "elia_fuel_codes.csv"),
    file_row("mapping_sheet", None, "elia_fuel_codes.csv"),
    file_row("mapping_sheet", text("Code", "999"), "other.csv"),
    file_row(
        "eco2mix_zip", make_zip(("old", ECO2MIX_TSV.encode("cp1252"))), region="FR"
    ),
    file_row(
        "eco2mix_zip",
        make_zip(
            ("z.xls", ECO2MIX_TSV.encode("cp1252").replace(b"Rel", b"R\x81l")),
            ("a.txt", b"notes"),
        ),
    ),
    file_row(
        "eco2mix_zip",
        make_zip(("z.xls", text("A\tB", "a\tb\tc\td\te", "footer", end="\r\n"))),
        region="../R01",
    ),
    file_row(
        "eco2mix_zip", make_zip(("z.xls", ECO2MIX_TSV.encode("cp1252"))), region="R02"
    ),
    file_row("eco2mix_zip", b"<html>", region="R02"),
    file_row("eco2mix_zip", make_zip(), region="R03"),
    file_row("eco2mix_zip", make_zip(("empty", b"")), region="R04"),
    eco2mix_file("France,A,2024-10-27,01:30,1", "France,A,2024-07-01,12:00,1"),
    eco2mix_file(
        *(
            f"France,A,2024-10-27,02:30,{value},{index}"
            for index, value in enumerate(("ND", 300, 200, 200))
        )
    ),
    eco2mix_file(
        "France,A,2024-03-31,02:30,-",
        'France,"A, B",2024-07-01,12:00,,-1.5',
        "France,A,2024-07-01,12:00",
        "ND,A,2024-07-01,12:00",
        "France,A,,12:00",
    ),
    eco2mix_file("France,A,2024-10-27,01:30,999", "France,A,2024-10-27,01:45,1,n/d"),
    eco2mix_file("France,A,2024-10-27,01:30,999", "France,A,2024-10"),
    eco2mix_file("France,A,2024-10-27,01:30,999", "France,A,,24:00"),
    eco2mix_file(
        "France,A,2024-10-27,01:30,999",
        header=("Extra", *LABEL_HEADERS, "Consommation"),
    ),
    file_row(
        "omie_zip",
        make_zip(
            ("a.1", curves_file_bytes("9;;;;;999;;;")),
            ("b.1", curves_file_bytes(*STEPS[:2])),
        ),
        region="curva_pbc_uof",
    ),
    file_row(
        "omie_zip",
        make_zip(
            ("a.1", b"first"),
            ("a.1", curves_file_bytes(*STEPS)),
            ("a.2", curves_file_bytes(*STEPS)),
            ("dir/", b""),
        ),
        region="curva_pbc_uof",
    ),
    file_row("omie_zip", CORRUPT_ZIP, region="curva_pbc_uof"),
    file_row(
        "omie_zip",
        make_zip(("../../escape.1", b"\xff"), ("..", b""), ("x" * 300, b"long")),
        region="cab",
        for_day=NOVEMBER,
    ),
    file_row("omie_zip", make_zip(("a.1", b"nowhere"))),
    file_row("omie_curva_pbc_uof", curves_file_bytes("9;;;;;999;;;")),
    file_row("omie_curva_pbc_uof", curves_file_bytes(*STEPS)),
    file_row("omie_curva_pbc_uof", curves_file_bytes(*STEPS[:3]), for_day=NOVEMBER),
    file_row("omie_curva_pbc_uof", curves_file_bytes(*STEPS), "file.2"),
    file_row("omie_curva_pbc_uof", omie_file_bytes("short"), "other.1"),
    file_row(
        "omie_cab",
        omie_file_bytes(
            header_line(100, 1, "U9", "V"),
            "",
            header_line(100, 2, "U1", "V"),
            header_line(101, 1, "U1", "V")[:48],
        ),
    ),
    file_row(
        "omie_cab",
        omie_file_bytes(
            header_line(102, 1, "U2", "V"),
            header_line(102, 2, "U2", "C"),
            header_line("x", 1, "U3", "V"),
        ),
        "other.1",
    ),
    file_row(
        "omie_det",
        omie_file_bytes(
            *(
                block_line(offer, version, 1, -1.5, 10)
                for offer in (100, 101, 102)
                for version in (1, 2, 2)
            )
        ),
    ),
    file_row(
        "omie_det",
        omie_file_bytes(
            block_line(100, 2, 2, 5, 0), block_line(100, 2, 3, "?", 1), "    100"
        ),
        "other.1",
    ),
    file_row("omie_pdbc", SCHEDULE),
    file_row("omie_pdbf", SCHEDULE),
    file_row(
        "omie_marginalpdbc",
        omie_file_bytes(
            "TITLE;",
            *(f"2024;10;27;{hour};-1;2.5;" for hour in (1, 3, 4, 25, "")),
            "2024;03;31;3;;;",
            "0;1;1;1;1;1;",
            "*",
        ),
    ),
    file_row(
        "omie_pdbc_stota",
        omie_file_bytes(
            "T",
            "",
            "H",
            "11;Eólica;ES;1.037,3;;0" + ";" * 22 + "5;",
            "12;X;PT;x" + ";" * 25,
            "13;X;PT;1",
            ";" * 28,
        ),
    ),
    file_row("ren_water_balance", text("H", "Índice;999;9;9;9", "Spill;1;2;3;4")),
    file_row(
        "ren_water_balance",
        text(
            "H",
            "Índice;1;;3;4",
            "Índice;9;9;9;9",
            "[%];1;2;3;4",
            ";1;2;3;4",
            "Spill;x;2;3;4",
            "Spill;1",
        ),
    ),
    file_row(
        "ren_capacities",
        text("H", "Wind;1.5;x;y", "Wind;2;;", "Solar;;;", "Coal;x;;", ";1;;", "Gas;1")
        + b"Mar\xc3;1;;",
    ),
    file_row("ren_capacities", b""),
    file_row(
        "ren_power_balance",
        text(
            "T",
            "U",
            POWER_HEADER,
            *(f"{mw};2024-10-27 01:00:00;ok" + ";1" * 11 + ";" for mw in ("x", 1, 2)),
        ),
    ),
    file_row(
        "ren_power_balance",
        text(
            "T",
            "U",
            POWER_HEADER,
            "9;2024-10-27 01:00;" + ";1" * 12,
            "9;;" + ";1" * 12,
            "9;2024-10-27 01:00:00",
        ),
    ),
    file_row(
        "ren_power_balance",
        text(
            "T",
            "U",
            POWER_HEADER.replace("Wave", "Tide"),
            "999;2024-10-27 01:00:00;" + ";1" * 12,
        ),
    ),
    file_row("ren_power_balance", text("T")),
    file_row(
        "omie_zip",
        make_zip(
            ("h", omie_file_bytes("", header_line(7, 1, "U1", "V"))), ("empty", b"")
        ),
        region="cab",
    ),
    file_row(
        "omie_zip",
        make_zip(
            ("b.2", omie_file_bytes(*[block_line(7, 1, 25, -1.5, 10)] * 2, "junk"))
        ),
        region="det",
    ),
    file_row(
        "omie_zip",
        make_zip(
            (
                "s",
                omie_file_bytes(
                    "T;", "2024;2;30;1;U;1;;1;7;", "2024;10;27;1;U;1;C;1;7;", "*"
                ),
            )
        ),
        region="pdbf",
    ),
]
