"""Plant registry documents: each series describes one plant and its generating units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.feeds.entsoe.documents import element, named_as, read_documents, repeated
from wattloom.functions.parsing import ColumnParser, to_day, to_number, to_text
from wattloom.operators.dedupe import OLDEST_FILE, keep_first
from wattloom.operators.records import (
    PROVENANCE_COLUMNS,
    flag_invalid,
    deduplicate_records,
    explode_records,
    filter_valid,
    with_columns_evaluated_once,
)
from wattloom.sinks.specs import TableSpec, columns

PLANTS = "A95"
INCOMPLETE_PLANT = "incomplete plant"

_VOLTAGE = "MktPSRType/production_PowerSystemResources.highVoltageLimit"
_POWER = "MktPSRType/nominalIP_PowerSystemResources.nominalP"

_PLANT_FIELDS = {
    "mrid": ("mRID", to_text),
    "business_type": ("businessType", to_text),
    "implementation_date": ("implementation_DateAndOrTime.date", to_day),
    "resource_name": ("registeredResource.name", to_text),
    "resource_mrid": ("registeredResource.mRID", to_text),
    "location": ("registeredResource.location.name", to_text),
    "bidding_zone": ("biddingZone_Domain.mRID", to_text),
    "provider_participant": ("Provider_MarketParticipant/mRID", to_text),
    "control_area_domain": ("ControlArea_Domain/mRID", to_text),
    "psr_type": ("MktPSRType/psrType", to_text),
    "voltage_limit": (f"{_VOLTAGE}/_VALUE", to_number),
    "voltage_unit": (f"{_VOLTAGE}/_unit", to_text),
    "nominal_power": (f"{_POWER}/_VALUE", to_number),
    "power_unit": (f"{_POWER}/_unit", to_text),
}
_UNIT_FIELDS = {
    "name": ("name", to_text),
    "mrid": ("mRID/_VALUE", to_text),
    "mrid_coding_scheme": ("mRID/_codingScheme", to_text),
    "nominal_power": ("nominalP/_VALUE", to_number),
    "power_unit": ("nominalP/_unit", to_text),
    "psr_type": ("generatingUnit_PSRType.psrType", to_text),
}

# SQL predicate: all plant-level fields of the `plant` struct are non-null, and every unit has a name, power and type.
PLANT_IS_COMPLETE = " AND ".join(
    [
        *(f"plant.{name} IS NOT NULL" for name in _PLANT_FIELDS),
        "exists(plant.unit_details, u -> u.name IS NULL OR u.nominal_power IS NULL OR u.psr_type IS NULL) IS NOT TRUE",
    ]
)

REGISTRY = TableSpec(
    "entsoe_production_units",
    columns(
        """mrid string, business_type string, implementation_date date, resource_name string, resource_mrid string,
        location string, bidding_zone string, provider_participant string, control_area_domain string, psr_type string,
        voltage_limit double, voltage_unit string, nominal_power double, power_unit string, unit_count int,
        total_unit_power double, unit_names array<string>"""
    )
    | {
        "unit_details": "array<struct<name:string,mrid:string,mrid_coding_scheme:string,"
        "nominal_power:double,power_unit:string,psr_type:string>>"
    },
    key=("resource_mrid", "implementation_date"),
    precedence=OLDEST_FILE,
)


def parse_plants(document: Column) -> Column:
    """Parse a document into an array of typed plant structs, including incomplete plants."""

    def parse_plant(series: Column) -> Column:
        units = element(series, "MktPSRType/GeneratingUnit_PowerSystemResources")
        unit_details = F.transform(
            units, lambda unit: F.struct(*_parse_fields(unit, _UNIT_FIELDS))
        )
        return F.struct(
            *_parse_fields(series, _PLANT_FIELDS), unit_details.alias("unit_details")
        )

    return F.transform(repeated(document, "TimeSeries"), parse_plant)


def read_plants(files: DataFrame) -> DataFrame:
    """Return one record per plant and snapshot (the files sharing a `for_day` and `landed_at`).

    Neighbouring zones list the same plant, so each snapshot is deduplicated to the plant's first complete record.
    """
    documents = with_columns_evaluated_once(
        read_documents(files.filter(named_as([PLANTS]))),
        {"plants": parse_plants(F.col("document"))},
    )
    exploded_df = explode_records(
        documents.select(*PROVENANCE_COLUMNS, "for_day", "landed_at", "plants"),
        "plants",
        "plant",
    )
    completeness_df = with_columns_evaluated_once(
        exploded_df, {"is_complete": F.expr(PLANT_IS_COMPLETE)}
    )
    plants = flag_invalid(
        completeness_df, {INCOMPLETE_PLANT: ~F.col("is_complete")}
    ).selectExpr(
        *PROVENANCE_COLUMNS,
        "for_day",
        "landed_at",
        "plant.*",
        "array_size(plant.unit_details) AS unit_count",
        "aggregate(plant.unit_details, 0D, (total, unit) -> total + unit.nominal_power) AS total_unit_power",
        "plant.unit_details.name AS unit_names",
    )
    return deduplicate_records(
        plants, ["resource_mrid", "for_day", "landed_at"], OLDEST_FILE
    ).drop("for_day", "landed_at")


def plant_registry(files: DataFrame) -> DataFrame:
    """Build the registry as if the files were loaded into an empty table, without writing it."""
    return keep_first(
        filter_valid(read_plants(files)), REGISTRY.key, REGISTRY.precedence
    ).select(*REGISTRY.columns)


def _parse_fields(
    parent: Column, fields: dict[str, tuple[str, ColumnParser]]
) -> list[Column]:
    return [
        parser(element(parent, path)).alias(name)
        for name, (path, parser) in fields.items()
    ]
