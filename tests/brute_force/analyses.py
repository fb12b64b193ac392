"""Reference implementations of the jobs and analyses downstream of the parsed feeds."""

from datetime import date, timedelta

from tests.brute_force import flat_feeds, json_feeds, xml_feeds
from tests.brute_force.common import first_per_key, group_by_key, total


def rte_recent_days_job(tables):
    recent_tables = {
        name: [
            file
            for file in tables[name]
            if date(2024, 10, 21) <= file["for_day"] <= date(2024, 10, 31)
        ]
        for name in ("market_json_files", "market_flat_files")
    }
    measures = {
        flat_feeds.eco2mix_balances_load: "consumption",
        json_feeds.rte_unit_generation_load: "value",
        json_feeds.rte_generation_15min_load: "value",
        json_feeds.rte_generation_by_type_load: "value",
        json_feeds.rte_consumption_load: "value",
        json_feeds.rte_physical_flows_load: "net_imports",
    }
    return [
        {
            "load_name": load.__name__,
            "utc_day": day,
            "row_count": len(rows),
            "value_sum": total(row[measure] for row in rows),
        }
        for load, measure in measures.items()
        for day, rows in group_by_key(
            load(recent_tables),
            lambda row: (row.get("for_date") or row["start_date"]).date(),
        ).items()
    ]


def esios_resample(tables):
    def make_truncator(interval_minutes):
        return lambda ts: ts.replace(second=0, microsecond=0) - timedelta(
            minutes=(ts.hour * 60 + ts.minute) % interval_minutes
        )

    truncators = {
        "five_minutes": make_truncator(5),
        "ten_minutes": make_truncator(10),
        "fifteen_minutes": make_truncator(15),
        "hour": make_truncator(60),
    }
    truncators["day"] = make_truncator(1440)
    truncators["month"] = lambda ts: truncators["day"](ts).replace(day=1)
    truncators["year"] = lambda ts: truncators["month"](ts).replace(month=1)
    keyed_values = [
        (
            (period, row["indicator_id"], row["geo_id"], truncate(row["for_date"])),
            row["value"],
        )
        for row in json_feeds.esios_indicators_load(tables)
        for period, truncate in truncators.items()
    ]
    return [
        dict(
            zip(
                ("time_trunc", "indicator_id", "geo_id", "period_start"),
                key,
                strict=True,
            )
        )
        | {
            "value_count": len(values),
            "value_sum": total(values),
            "value_avg": sum(values) / len(values) if values else None,
        }
        for key, pairs in group_by_key(keyed_values, lambda pair: pair[0]).items()
        for values in [[value for _, value in pairs if value is not None]]
    ]


def omie_merit_order(tables):
    key_columns = ("for_day", "hour_ending", "country", "offer_type")
    offers = [
        row
        for row in flat_feeds.omie_curves_load(tables)
        if row["bid_offer"] == "O"
        and row["offer_type"] in ("V", "C")
        and None not in (row[name] for name in (*key_columns, "price"))
    ]
    steps = []
    for key, rows in group_by_key(
        offers, lambda row: tuple(row[name] for name in key_columns)
    ).items():
        sign = 1 if key[-1] == "V" else -1
        steps += [
            dict(zip(key_columns, key, strict=True))
            | {
                "price": price,
                "bids": len(bids),
                "volume": sum(bid["volume"] for bid in bids),
            }
            | {
                "cumulative_volume": sum(
                    row["volume"] for row in rows if sign * row["price"] <= sign * price
                )
            }
            for price, bids in group_by_key(rows, lambda row: row["price"]).items()
        ]
    return steps


def omie_market_clearing(tables):
    published = group_by_key(
        flat_feeds.omie_marginal_prices(tables),
        lambda row: (row["for_day"], row["hour_ending"]),
    )
    markets = group_by_key(
        omie_merit_order(tables),
        lambda row: (row["for_day"], row["hour_ending"], row["country"]),
    )
    rows = []
    for (day, hour, country), steps in markets.items():
        price, volume = min(_clearing_candidates(steps), default=(None, 0))
        prices = [
            row["pt" if country == "PT" else "es"]
            for row in published.get((day, hour), ())
        ]
        prices = [value for value in prices if value is not None]
        rows.append(
            {"for_day": day, "hour_ending": hour, "country": country}
            | {
                "clearing_price": price if volume > 0 else None,
                "cleared_volume": max(volume, 0.0),
            }
            | {"published_price": sum(prices) / len(prices) if prices else None}
        )
    return rows


def _clearing_candidates(steps):
    def sum_volume(side, predicate):
        return round(
            sum(
                step["volume"]
                for step in steps
                if step["offer_type"] == side and predicate(step["price"])
            ),
            3,
        )

    for price in {step["price"] for step in steps}:
        if (supply := sum_volume("V", price.__ge__)) >= sum_volume("C", price.__lt__):
            yield price, min(supply, sum_volume("C", price.__le__))


def generation_daily_load(tables):
    return xml_feeds.entsoe_generation_load(tables)


def raw_zone_to_tables_job(tables):
    partitions = group_by_key(
        tables["market_xml_files"],
        lambda file: (file["dataset"], file["for_day"], file["region"]),
    )
    latest_files = [
        file
        for files in partitions.values()
        for file in files
        if file["landed_at"] == max(f["landed_at"] for f in files)
    ]
    latest_files.sort(key=lambda file: -file["file_id"])
    columns_by_load = {
        xml_feeds.entsoe_generation_load: "generation_mw bidding_zone psr_type flow_type",
        xml_feeds.entsoe_demand_load: "load_mw out_bidding_zone_mrid - -",
        xml_feeds.entsoe_prices_load: "price bidding_zone resolution -",
        xml_feeds.entsoe_unit_generation_load: "value registered_resource psr_mrid -",
        xml_feeds.entsoe_exchanges_load: "value exchange_type in_domain out_domain",
    }
    rows = (
        {
            "load_name": load.__name__,
            "for_date": row["for_date"],
            "file_id": file["file_id"],
        }
        | dict(
            zip(
                ("value", "key_1", "key_2", "key_3"),
                map(row.get, columns.split()),
                strict=True,
            )
        )
        for file in first_per_key(
            latest_files, "dataset", "for_day", "region", "file_name", null_keys=True
        )
        for load, columns in columns_by_load.items()
        for row in load({"market_xml_files": [file]})
    )
    return first_per_key(
        rows, "load_name", "for_date", "key_1", "key_2", "key_3", null_keys=True
    )


def omie_unit_offers_vs_schedule(tables):
    headers = [
        header
        for header in flat_feeds.omie_bid_headers(tables)
        if header["version"] is not None
    ]
    headers.sort(
        key=lambda header: (-header["version"], -header["file_id"], header["line_no"])
    )
    seller_by_offer = {
        (header["for_day"], header["offer_code"], header["version"]): header["code"]
        for header in first_per_key(headers, "for_day", "offer_code")
        if header["cv"] == "V"
    }
    blocks = [
        block
        | {
            "unit_code": seller_by_offer.get(
                (block["for_day"], block["offer_code"], block["version"])
            )
        }
        for block in flat_feeds.omie_bid_details(tables)
    ]
    blocks = [
        block
        for block in blocks
        if None
        not in (block[name] for name in ("unit_code", "period", "price", "volume"))
    ]
    schedules = group_by_key(
        (
            row
            for row in flat_feeds.omie_unit_schedules(tables)
            if row["schedule"] == "pdbc"
        ),
        lambda row: (row["for_day"], row["unit_code"], row["hour_ending"]),
    )
    return [
        dict(zip(("for_day", "unit_code", "hour_ending"), key, strict=True))
        | {"blocks": len(rows), "offered_volume": volume}
        | {
            "avg_price": (
                sum(row["price"] * row["volume"] for row in rows) / volume
                if volume
                else None
            )
        }
        | {
            "assigned_energy": total(
                row["assigned_energy"] for row in schedules.get(key, ())
            )
        }
        for key, rows in group_by_key(
            blocks, lambda row: (row["for_day"], row["unit_code"], row["period"])
        ).items()
        for volume in [sum(row["volume"] for row in rows)]
    ]


def plant_capacity_factors(tables):
    entries = sorted(
        xml_feeds.entsoe_production_units_load(tables),
        key=lambda entry: entry["implementation_date"],
    )
    registry = group_by_key(entries, lambda entry: entry["resource_mrid"])
    rows_newest_first = sorted(
        tables["unit_generation"], key=lambda row: (-row["batch_id"], row["row_no"])
    )
    readings = [
        row
        for row in first_per_key(
            rows_newest_first, "for_date", "registered_resource", "psr_mrid"
        )
        if row["value"] is not None
    ]
    plant_readings = []
    for (plant, ts), rows in group_by_key(
        readings, lambda row: (row["registered_resource"], row["for_date"])
    ).items():
        rating_history = [
            0,
            *(
                entry["nominal_power"]
                for entry in registry.get(plant, ())
                if entry["implementation_date"] <= ts.date()
            ),
        ]
        plant_readings.append(
            {
                "key": (plant, ts.date().replace(day=1)),
                "mw": sum(row["value"] for row in rows),
                "rating": rating_history[-1],
            }
        )
    return [
        {
            "registered_resource": plant,
            "for_month": month,
            "instants": len(rows),
            "rated_instants": len(rated),
        }
        | {"avg_mw": sum(row["mw"] for row in rows) / len(rows)}
        | {
            "capacity_factor": (
                sum(row["mw"] for row in rated) / sum(row["rating"] for row in rated)
                if rated
                else None
            )
        }
        for (plant, month), rows in group_by_key(
            plant_readings, lambda row: row["key"]
        ).items()
        for rated in [[row for row in rows if row["rating"] > 0]]
    ]


def green_shares(balances, flows):
    """Compute each zone's green share by iterative flow tracing, starting from zero and running to convergence."""
    imports = group_by_key(
        (
            flow
            for flow in flows
            if flow["bidding_zone_from"] not in (None, flow["bidding_zone_to"])
            and (flow["value"] or 0) > 0.001
        ),
        lambda flow: (flow["for_date"], flow["bidding_zone_to"]),
    )
    result = []
    for hour, rows in group_by_key(balances, lambda row: row["for_date"]).items():
        generation = {
            row["bidding_zone"]: max(row["generation_mw"] or 0.0, 0.0) for row in rows
        }
        green_mw = {
            row["bidding_zone"]: min(
                max(row["wind_solar_mw"], 0), generation[row["bidding_zone"]]
            )
            for row in rows
        }
        inflows = {
            zone: [
                (flow["bidding_zone_from"], flow["value"])
                for flow in imports.get((hour, zone), ())
            ]
            for zone in generation
        }
        supply = {
            zone: generation[zone] + sum(mw for _, mw in inflows[zone])
            for zone in generation
        }
        shares, delta = dict.fromkeys(generation, 0.0), 1.0
        while delta > 1e-13:
            previous_sum = sum(shares.values())
            for zone in filter(supply.get, generation):
                shares[zone] = (
                    green_mw[zone]
                    + sum(mw * shares[exporter] for exporter, mw in inflows[zone])
                ) / supply[zone]
            delta = sum(shares.values()) - previous_sum
        result += [
            {
                "bidding_zone": zone,
                "for_date": hour,
                "supply_mw": supply[zone],
                "green_share": shares[zone],
            }
            for zone in generation
        ]
    return result
