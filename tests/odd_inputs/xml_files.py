"""Synthetic market documents with missing fields, overlaps, namespace prefixes, truncation and trailing data."""

from datetime import date

from tests.support import at

UNIT = "<quantity_Measure_Unit.name>MAW</quantity_Measure_Unit.name>"


def tag(name, text, attributes=""):
    return "" if text is None else f"<{name}{attributes}>{text}</{name}>"


def period(*points, start="2024-10-27T00:00Z", resolution="PT60M", number="quantity"):
    body = "".join(
        tag("Point", tag("position", position) + tag(number, value))
        for position, value in points
    )
    return tag(
        "Period",
        tag("timeInterval", tag("start", start)) + tag("resolution", resolution) + body,
    )


def document(*series, doc_type="A75", root="GL_MarketDocument"):
    body = tag("type", doc_type) + "".join(
        tag("TimeSeries", series_xml) for series_xml in series
    )
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        + tag(root, body, ' xmlns="urn:made-up"')
        + "\n"
    )


def generation_series(*periods, side="in", zone="be", fuel="B04"):
    domain = tag(f"{side}BiddingZone_Domain.mRID", zone, ' codingScheme="A01"')
    return domain + UNIT + tag("MktPSRType", tag("psrType", fuel)) + "".join(periods)


def demand_series(*periods, zone="be", curve="A01"):
    header = (
        tag("mRID", " 1 ")
        + tag("businessType", "A04")
        + tag("objectAggregation", "A01")
        + tag("curveType", curve)
    )
    return header + tag("outBiddingZone_Domain.mRID", zone) + UNIT + "".join(periods)


def price_series(*periods, currency="EUR"):
    header = (
        tag("in_Domain.mRID", "be")
        + tag("currency_Unit.name", currency)
        + tag("price_Measure_Unit.name", "MWH")
    )
    return header + "".join(periods)


def unit_series(*periods, unit="U1", name="Mill &amp; Weir"):
    header = (
        tag("businessType", "A01")
        + tag("inBiddingZone_Domain.mRID", "be")
        + tag("registeredResource.mRID", "P1")
    )
    resource = tag("PowerSystemResources", tag("mRID", unit) + tag("name", name))
    return (
        header
        + UNIT
        + tag("MktPSRType", tag("psrType", "B04") + resource)
        + "".join(periods)
    )


def plant(
    mrid, implementation_date, nominal_power, *units, voltage="380", name="Plant"
):
    fields = {
        "mRID": "1",
        "businessType": "B11",
        "implementation_DateAndOrTime.date": implementation_date,
    }
    fields |= {
        "registeredResource.name": name,
        "registeredResource.mRID": mrid,
        "biddingZone_Domain.mRID": "be",
    }
    fields |= {
        "registeredResource.location.name": "Li&#232;ge",
        "ControlArea_Domain": tag("mRID", "be"),
    }
    fields |= {"Provider_MarketParticipant": tag("mRID", "owner")}
    ratings = tag(
        "production_PowerSystemResources.highVoltageLimit", voltage, ' unit="KVT"'
    )
    ratings += tag(
        "nominalIP_PowerSystemResources.nominalP", nominal_power, ' unit="MAW"'
    )
    return "".join(map(tag, fields, fields.values())) + tag(
        "MktPSRType", tag("psrType", "B04") + ratings + "".join(units)
    )


def generating_unit(name, nominal_power, mrid="U1"):
    identifiers = tag("name", name) + tag("mRID", mrid, ' codingScheme="A01"')
    rating = tag("nominalP", nominal_power, ' unit="MAW"') + tag(
        "generatingUnit_PSRType.psrType", "B04"
    )
    return tag("GeneratingUnit_PowerSystemResources", identifiers + rating)


def file_row(dataset_name, content, **overrides):
    return {
        "dataset": dataset_name,
        "file_name": f"{dataset_name}_test.xml",
        "content": content,
        **overrides,
    }


VALID_DOCUMENT = document(generation_series(period((1, 999))))
BORDER = tag("in_Domain.mRID", "fr") + tag("out_Domain.mRID", "be")
PREFIXED_DOCUMENT = document(generation_series(period((7, " 7e1 ")))).partition("\n")[2]

XML_FILES = [
    file_row(
        "A75", document(generation_series(period((1, 10), (2, 20), (5, 50), (25, 1))))
    ),
    file_row(
        "A75",
        document(
            generation_series(
                period((2, 21), (2, 22)),
                period((1, 23), start="2024-10-27T03:00+02:00"),
            )
        ),
    ),
    file_row(
        "A75",
        document(
            generation_series(period((1, 5)), side="out"),
            generation_series(period((1, 6)), zone=None),
        ),
    ),
    file_row(
        "A75",
        document(
            generation_series(period((1, 7)), zone=""),
            generation_series(period((1, 8)), zone="nowhere"),
        ),
    ),
    file_row(
        "A75",
        document(
            generation_series(period((1, 9)), fuel="B99"),
            generation_series(period((2, 0), resolution="PT15M")),
        ),
    ),
    file_row(
        "A75",
        PREFIXED_DOCUMENT.replace("<", "<n:")
        .replace("<n:/", "</n:")
        .replace("xmlns", "xmlns:n")
        + "<!-- end -->",
    ),
    file_row("A75", document(generation_series(period((1, 999), (2, "n/e"))))),
    file_row("A75", document(generation_series(period((1, 999), (2, ""))))),
    file_row("A75", document(generation_series(period((1, 999), ("1.5", 1))))),
    file_row(
        "A75", document(generation_series(period((1, 999)), period(resolution="P1Y")))
    ),
    file_row(
        "A75", document(generation_series(period((1, 999)), period((1, 1), start=None)))
    ),
    file_row(
        "A75",
        document(generation_series(period((1, 999))), generation_series(fuel=None)),
    ),
    file_row("A75", document(generation_series(period((1, 999))), doc_type=None)),
    *(
        file_row("A75", content)
        for content in (
            VALID_DOCUMENT[:-9],
            VALID_DOCUMENT + "junk",
            VALID_DOCUMENT + VALID_DOCUMENT,
            "<a/><b/>",
            "",
            " ",
            None,
        )
    ),
    file_row("A75", "<html><body>Service paused</body></html>"),
    file_row("A75", document()),
    file_row("A75", VALID_DOCUMENT, file_name="A75_test.XML"),
    file_row("A75", VALID_DOCUMENT, file_name="A75.xml"),
    file_row("A80", VALID_DOCUMENT),
    file_row(
        "A65",
        document(
            demand_series(period((1, 100), (3, 300))),
            demand_series(period((1, 1)), zone="fr", curve=""),
            doc_type=None,
        ),
    ),
    file_row(
        "A65", document(demand_series(period((1, 999))), demand_series(curve=None))
    ),
    file_row(
        "A44",
        document(
            price_series(
                *(
                    period((1, -5.5), resolution=r, number="price.amount")
                    for r in ("PT60M", "PT15M")
                )
            )
        ),
    ),
    file_row("A44", document(price_series(period((1, 999))))),
    file_row(
        "A44",
        document(price_series(period((1, 999), number="price.amount"), currency=None)),
    ),
    file_row(
        "A73",
        document(
            unit_series(
                period((1, 1), (2, ""), (None, 3), (4, None)),
                period((1, "n/e"), start=None),
            )
        ),
    ),
    file_row(
        "A73",
        document(
            unit_series(period((1, "n/e")), name=None),
            unit_series(period((1, 2)), unit="U2", name=""),
        ),
    ),
    file_row("A73", document(unit_series(period((1, 999), (2, "n/e"))))),
    file_row("A73", document(unit_series(period((1, 999)), unit=None))),
    file_row(
        "A88",
        document(
            BORDER + UNIT + period((1, 150)),
            tag("in_Domain.mRID", "fr") + period((1, 1)),
            root="Other",
        ),
    ),
    file_row(
        "A09A01",
        document(
            BORDER.replace("_Domain", "BiddingZone_Domain") + period((1, 140)),
            root="Balancing",
        ),
    ),
    file_row("A09A05", document(BORDER + period((1, 999)), doc_type=None)),
    file_row(
        "A61",
        document(BORDER + tag("inBiddingZone_Domain.mRID", "nl") + period((1, 0))),
    ),
    file_row(
        "A95",
        document(
            plant("P1", "2001-01-01", "n/a"),
            plant(
                "P1",
                "2020-01-01",
                200,
                generating_unit("A &lt;1&gt;", 120),
                generating_unit("B", 80.5, mrid=None),
            ),
            plant("P2", "2020-01-01", 0),
            plant("P3", "2020-01-01", 50, generating_unit("C", None)),
            plant("P4", "2020-02-30", 50),
            plant("P5", "2020-01-01", 50, voltage=None),
        ),
    ),
    file_row("A95", document(plant("P1", "2022-01-01", 999))),
    file_row("A95", document(plant("P1", "2020-01-01", 999)), landed_at=at("23:30")),
    file_row(
        "A95",
        document(plant("P1", "2024-10-28", 400, name="<![CDATA[R&D]]>")),
        for_day=date(2024, 11, 20),
    ),
    file_row("A95", document(plant("P6", "2020-01-01", None))),
]
