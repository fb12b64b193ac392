"""French generation mix feed: extract daily archives to CSV files and load the national files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.days import ALL_DAYS, DayRange
from wattloom.functions.parsing import to_day, to_number, to_text, to_wall_time
from wattloom.functions.text import decode
from wattloom.functions.times import PARIS, local_time_to_utc
from wattloom.operators.records import (
    PROBLEM_COL,
    PROVENANCE_COLUMNS,
    flag_invalid,
    format_invalid_reason,
    explode_records,
    filter_valid,
    with_columns_evaluated_once,
)
from wattloom.sinks.file_store import LOCATION_COL, escape_path_component
from wattloom.sinks.specs import ByPeriod, TableSpec, columns
from wattloom.sinks.tables import Load
from wattloom.sinks.warehouse import Warehouse
from wattloom.sources.archives import extract_first_members
from wattloom.sources.files import (
    Regions,
    filter_by_regions,
    get_latest_files,
    select_files,
)
from wattloom.sources.text_files import (
    parse_csv_rows,
    format_csv_rows,
    get_fields_at,
    find_header_indices,
    lines_of,
    read_text,
    trim_array,
)

DATASET = "eco2mix"
WHOLE_COUNTRY = "FR"
# Placeholders the feed uses for missing values.
NULL_TOKENS = ("", "ND", "-")

LABEL_HEADERS = ("Périmètre", "Nature", "Date", "Heures")
# Maps each measure header in a national file, spelled exactly as in the feed, to its column name.
MEASURES = {
    "Consommation": "consumption",
    "Prévision J-1": "forecast_j_minus_1",
    "Prévision J": "forecast_j",
    "Fioul": "fuel_oil",
    "Charbon": "coal",
    "Gaz": "gas",
    "Nucléaire": "nuclear",
    "Eolien": "wind",
    "Solaire": "solar",
    "Hydraulique": "hydro",
    "Pompage": "pumped_storage",
    "Bioénergies": "bioenergy",
    "Ech. physiques": "border_flows",
    "Taux de Co2": "co2_rate",
    "Ech. comm. Angleterre": "uk_flows",
    "Ech. comm. Espagne": "spain_flows",
    "Ech. comm. Italie": "italy_flows",
    "Ech. comm. Suisse": "switzerland_flows",
    "Ech. comm. Allemagne-Belgique": "germany_belgium_flows",
    "Fioul - TAC": "fuel_oil_tac",
    "Fioul - Cogén.": "fuel_oil_cogen",
    "Fioul - Autres": "fuel_oil_other",
    "Gaz - TAC": "gas_tac",
    "Gaz - Cogén.": "gas_cogen",
    "Gaz - CCG": "gas_ccgt",
    "Gaz - Autres": "gas_other",
    "Hydraulique - Fil de l?eau + éclusée": "hydro_run_of_river",
    "Hydraulique - Lacs": "hydro_reservoir",
    "Hydraulique - STEP turbinage": "hydro_wwtp_turbines",
    "Bioénergies - Déchets": "bioenergy_waste",
    "Bioénergies - Biomasse": "bioenergy_biomass",
    "Bioénergies - Biogaz": "bioenergy_biogas",
    "Stockage batterie": "battery_storage",
    "Déstockage batterie": "battery_clearance",
    "Eolien terrestre": "onshore_wind",
    "Eolien offshore": "offshore_wind",
    "Consommation corrigée": "corrected_consumption",
}

# Around a DST transition, two rows can share a UTC timestamp; keep the lowest non-null consumption.
BALANCES = TableSpec(
    "eco2mix_balances",
    columns("perimeter string, nature string, for_date timestamp")
    | dict.fromkeys(MEASURES.values(), "double"),
    ("for_date", "perimeter", "nature"),
    ByPeriod("for_date", "year"),
    precedence="file_id DESC, consumption NULLS LAST, row_no",
)
CSV_INDEX = TableSpec(
    "eco2mix_csv_files",
    key=("for_day", "region"),
    partitioning=ByPeriod("for_day", "year"),
)


def land_archives(
    flat_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Extract the latest archive for each day and region to `<yyyyMMdd>/<region>.csv` as UTF-8.

    Each archive contains tab-separated windows-1252 text with a footer line and undated filler
    lines. An unreadable archive is reported and invalidates the index entry of any earlier version.
    """
    archives_df = select_files(flat_files, "eco2mix_zip", days).fillna(
        {"region": WHOLE_COUNTRY}
    )
    index_table = warehouse.table(CSV_INDEX)
    latest_df = index_table.newer_than_stored(
        get_latest_files(archives_df, CSV_INDEX.key), days
    )
    members_df = extract_first_members(
        latest_df.select("file_id", "for_day", "region", "content")
    )
    rows = F.transform(
        lines_of(decode(F.col("content"), "windows-1252")),
        lambda line: F.split(line, "\t"),
    )
    csv_df = with_columns_evaluated_once(members_df, {"rows": rows}).select(
        *PROVENANCE_COLUMNS,
        "for_day",
        "region",
        F.concat(
            F.date_format("for_day", "yyyyMMdd/"),
            escape_path_component("region"),
            F.lit(".csv"),
        ).alias(LOCATION_COL),
        format_csv_rows(_normalize_rows(F.col("rows"))).cast("binary").alias("content"),
    )
    written_df = warehouse.files(DATASET).write(csv_df)
    written_df = written_df.withColumn(
        LOCATION_COL, F.when(F.isnull(PROBLEM_COL), F.col(LOCATION_COL))
    )
    exploded_problem = F.explode(F.array_distinct(F.array(F.lit(None), PROBLEM_COL)))
    return index_table.upsert_winners(
        written_df.withColumn(PROBLEM_COL, exploded_problem)
    )


def read_landed_csv_files(
    warehouse: Warehouse, days: DayRange = ALL_DAYS, regions: Regions = None
) -> DataFrame:
    """Read the CSV files written by `land_archives`, with the columns required by `load_balances`."""
    index_df = filter_by_regions(
        warehouse.table(CSV_INDEX).read_days(days, provenance=True), regions
    )
    file_metadata_df = index_df.filter(F.isnotnull(LOCATION_COL)).selectExpr(
        "file_id",
        f"'{DATASET}' AS dataset",
        "for_day",
        "region",
        "region || '.csv' AS file_name",
        LOCATION_COL,
    )
    return warehouse.files(DATASET).read(file_metadata_df).drop(LOCATION_COL)


def csv_lines(csv_files: DataFrame) -> DataFrame:
    """Return the data rows of national or regional files as strings: four labels and a measures array."""
    lines_df = filter_valid(
        explode_records(_read_rows(csv_files), trim_array(F.col("rows"), 1), "line")
    )
    fields_df = lines_df.select(
        "for_day", "region", "row_no", F.transform("line", to_text).alias("fields")
    )
    label_columns = ("perimeter", "nature", "local_date", "local_time")
    return fields_df.select(
        "for_day",
        "region",
        F.expr("CAST(row_no + 1 AS INT) AS line_no"),
        *(F.get("fields", idx).alias(name) for idx, name in enumerate(label_columns)),
        trim_array(F.col("fields"), len(label_columns)).alias("measures"),
    )


def read_balances(flat_files: DataFrame) -> DataFrame:
    """Parse the national files into one typed record per row, converting Paris local time to UTC.

    Columns are matched by header name. Files with a missing header or unparseable text are skipped entirely.
    """
    national_df = select_files(flat_files, DATASET).filter(
        F.col("file_name") == f"{WHOLE_COUNTRY}.csv"
    )
    indexed_df = with_columns_evaluated_once(
        _read_rows(national_df),
        {"places": find_header_indices(F.get("rows", 0), [*LABEL_HEADERS, *MEASURES])},
    )
    data_rows = trim_array(F.col("rows"), 1)
    cleaned_rows = F.transform(
        data_rows,
        lambda row: F.transform(
            get_fields_at(row, F.col("places")), _replace_null_tokens
        ),
    )
    validated_df = flag_invalid(
        with_columns_evaluated_once(
            indexed_df, {"lines": F.transform(cleaned_rows, _parse_line)}
        ),
        {
            format_invalid_reason("a header is missing"): F.array_contains(
                "places", -1
            ),
            format_invalid_reason("unreadable number, date or time"): F.array_contains(
                "lines.unreadable", True
            ),
        },
    )
    return explode_records(
        validated_df.select(*PROVENANCE_COLUMNS, "lines"), "lines", "line"
    ).select(
        *PROVENANCE_COLUMNS,
        "line.perimeter",
        "line.nature",
        local_time_to_utc(F.col("line.wall_time"), PARIS).alias("for_date"),
        *(
            F.expr(f"line.measures[{idx}] AS {name}")
            for idx, name in enumerate(MEASURES.values())
        ),
    )


def load_balances(
    flat_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Upsert the French national balance of consumption, generation and exchanges."""
    return warehouse.table(BALANCES).upsert(read_balances(days.select(flat_files)))


def load_archives(
    flat_files: DataFrame, warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> Load:
    """Extract the French generation mix archives, then load the national files."""
    land_archives(flat_files, warehouse, days)
    return load_balances(
        read_landed_csv_files(warehouse, days, [WHOLE_COUNTRY]), warehouse
    )


def _read_rows(csv_files: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        read_text(csv_files, "utf-8"), {"rows": parse_csv_rows(F.col("text"))}
    ).drop("text")


def _normalize_rows(rows: Column) -> Column:
    """Return the header and the rows that have a date, truncated or padded to the header width."""
    field_indices = F.sequence(
        F.lit(0), F.greatest(F.size(F.get(rows, 0)), F.lit(len(LABEL_HEADERS))) - 1
    )
    dated_rows = F.filter(
        trim_array(rows, 1, 1),
        lambda row: F.get(row, LABEL_HEADERS.index("Date")) != "",
    )
    return F.transform(
        F.concat(F.slice(rows, 1, 1), dated_rows),
        lambda row: get_fields_at(row, field_indices),
    )


def _replace_null_tokens(text: Column) -> Column:
    return F.when(~text.isin(*NULL_TOKENS), text)


def _parse_line(texts: Column) -> Column:
    perimeter, nature, local_date, local_time = (
        texts[idx] for idx in range(len(LABEL_HEADERS))
    )
    raw_measures = trim_array(texts, len(LABEL_HEADERS))
    is_malformed = (
        (local_date.isNotNull() & to_day(local_date).isNull())
        | ~local_time.rlike(r"^([01]\d|2[0-3]):[0-5]\d\z")
        | F.exists(
            raw_measures, lambda text: text.isNotNull() & to_number(text).isNull()
        )
    )
    return F.struct(
        perimeter.alias("perimeter"),
        nature.alias("nature"),
        to_wall_time(
            F.concat(local_date, F.lit(" "), local_time), "yyyy-MM-dd HH:mm"
        ).alias("wall_time"),
        F.transform(raw_measures, to_number).alias("measures"),
        is_malformed.alias("unreadable"),
    )
