"""Feed schemas as published by their providers, declared independently of the library's own schemas."""

# Maps each source header of the French generation mix to its output column.
MIX_MEASURES = dict(map(str.strip, pair.split("=")) for pair in """
    Consommation = consumption; Prévision J-1 = forecast_j_minus_1; Prévision J = forecast_j; Fioul = fuel_oil;
    Charbon = coal; Gaz = gas; Nucléaire = nuclear; Eolien = wind; Solaire = solar; Hydraulique = hydro;
    Pompage = pumped_storage; Bioénergies = bioenergy; Ech. physiques = border_flows; Taux de Co2 = co2_rate;
    Ech. comm. Angleterre = uk_flows; Ech. comm. Espagne = spain_flows; Ech. comm. Italie = italy_flows;
    Ech. comm. Suisse = switzerland_flows; Ech. comm. Allemagne-Belgique = germany_belgium_flows;
    Fioul - TAC = fuel_oil_tac; Fioul - Cogén. = fuel_oil_cogen; Fioul - Autres = fuel_oil_other;
    Gaz - TAC = gas_tac; Gaz - Cogén. = gas_cogen; Gaz - CCG = gas_ccgt; Gaz - Autres = gas_other;
    Hydraulique - Fil de l?eau + éclusée = hydro_run_of_river; Hydraulique - Lacs = hydro_reservoir;
    Hydraulique - STEP turbinage = hydro_wwtp_turbines; Bioénergies - Déchets = bioenergy_waste;
    Bioénergies - Biomasse = bioenergy_biomass; Bioénergies - Biogaz = bioenergy_biogas;
    Stockage batterie = battery_storage; Déstockage batterie = battery_clearance;
    Eolien terrestre = onshore_wind; Eolien offshore = offshore_wind; Consommation corrigée = corrected_consumption
    """.split(";"))

POWER_BALANCE_MEASURES = """hydro wind solar biomass wave natural_gas_combined_cycle natural_gas_cogeneration coal
    other_thermal imports exports pumping consumption""".split()

_MOST_RECENT = "mostrecentforecast mostrecentconfidence10 mostrecentconfidence90"
_DAY_AHEAD = "dayaheadforecast dayaheadconfidence10 dayaheadconfidence90"
_RENEWABLE = f"""measured {_MOST_RECENT} dayahead11hforecast dayahead11hconfidence10 dayahead11hconfidence90
    {_DAY_AHEAD} weekaheadforecast weekaheadconfidence10 weekaheadconfidence90 monitoredcapacity loadfactor"""

# Maps each Belgian feed to its key columns (excluding the timestamp) and its measure columns.
BELGIAN_REALTIME = {
    "total_load": ("", f"totalload {_MOST_RECENT} {_DAY_AHEAD} weekaheadforecast"),
    "grid_load": ("", "eliagridload"),
    "rt_gen_byfuel": ("fuelcode", "generatedpower totalgeneratedpower"),
    "wind_generation_hist": ("offshoreonshore region gridconnectiontype", _RENEWABLE),
    "solar_generation_hist": ("region", _RENEWABLE),
    "itc_phys_flow": ("controlarea", "physicalflowatborder"),
    "itc_total_comex": ("country", "import_value export_value"),
}
BELGIAN_DAY_AHEAD = {
    "da_gen_byfuel": ("fuelcode", "dayaheadgenerationschedule"),
    "itc_da_comex": ("country direction", "commercialschedule"),
}

OUTAGE_FIELDS = {
    **dict.fromkeys(
        "mrid productionunitname uniteic outagereason outagestatus".split(), "string"
    ),
    **dict.fromkeys(
        "startdatetime enddatetime startoutagetstime endoutagetstime lastupdated".split(),
        "timestamp",
    ),
    **dict.fromkeys(("technicalpmax", "availablepowerduringoutage"), "double"),
    "version": "bigint",
}
