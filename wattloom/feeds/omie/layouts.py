"""Published OMIE file layouts: ordered field definitions, with widths for the fixed-width formats."""

from functools import partial

from wattloom.functions.parsing import (
    to_compact_wall_time,
    to_day,
    to_int,
    to_long,
    to_number,
    to_spanish_number,
    to_text,
)
from wattloom.sources.text_files import SKIPPED_FIELD, DelimitedLayout, Field

ENCODING = "latin-1"
# A market day has 25 hours when daylight saving time ends.
MAX_HOURS_PER_DAY = 25

_MARKET_HOUR = [
    Field("year", to_int),
    Field("month", to_int),
    Field("day", to_int),
    Field("hour_ending", to_int),
]

CURVES = DelimitedLayout(
    [
        Field("hour_ending", to_int),
        Field("for_day", partial(to_day, pattern="dd/MM/yyyy")),
        Field("country"),
        Field("unit_code"),
        Field("offer_type"),
        Field("volume", to_spanish_number),
        Field("price", to_spanish_number),
        Field("bid_offer"),
        SKIPPED_FIELD,
    ],
    ENCODING,
    title_lines=3,
    long_files=True,
)

SCHEDULES = DelimitedLayout(
    [
        *_MARKET_HOUR,
        Field("unit_code"),
        Field("assigned_energy", to_number),
        Field("bilateral_counterparty_id"),
        Field("offer_type", to_int),
        Field("offer_code", to_long),
        SKIPPED_FIELD,
    ],
    ENCODING,
    title_lines=1,
    footer_lines=1,
    long_files=True,
)

MARGINAL_PRICES = DelimitedLayout(
    [*_MARKET_HOUR, Field("pt", to_number), Field("es", to_number), SKIPPED_FIELD],
    ENCODING,
    title_lines=1,
    footer_lines=1,
)

TOTALS = DelimitedLayout(
    [
        Field("code"),
        Field("field"),
        Field("country"),
        Field("hours", to_spanish_number, MAX_HOURS_PER_DAY),
        SKIPPED_FIELD,
    ],
    ENCODING,
    title_lines=3,
    footer_lines=1,
)

BID_HEADERS = [
    Field("offer_code", to_long, 7),
    Field("version", to_int, 3),
    Field("code", to_text, 7),
    Field("description", to_text, 30),
    Field("cv", to_text, 1),
    Field(None, width=1),
    Field("offer_deadline", to_text, 1),
    Field(None, width=34),
    Field("max_ramp_up", to_number, 7),
    Field("max_ramp_down", to_number, 7),
    Field("fixed_term", to_number, 17),
    Field("variable_term", to_number, 17),
    Field("max_power", to_number, 7),
    Field("startup_ramp", to_number, 7),
    Field("shutdown_ramp", to_number, 7),
    Field("interconnection_code", to_int, 2),
    Field("offer_year", to_int, 4),
    Field("offer_month", to_int, 2),
    Field("offer_day", to_int, 2),
    Field("offer_hour", to_int, 2),
    Field("offer_minute", to_int, 2),
    Field("offer_second", to_int, 2),
]

BID_DETAILS = [
    Field("offer_code", to_long, 7),
    Field("version", to_int, 3),
    Field("period", to_int, 2),
    Field("block_number", to_int, 2),
    Field(None, width=17),
    Field("price", to_number, 17),
    Field("volume", to_number, 7),
    Field("divisible_block_indicator", to_text, 1),
    Field("removable_block_indicator", to_text, 1),
]

# The intraday widths follow OMIE's documentation, which is known not to match every file.
INTRADAY_HEADERS = [
    Field(None, width=2),
    Field("offer_code", to_long, 7),
    Field("version", to_int, 3),
    Field("code", to_text, 7),
    Field("offer_number", to_int, 3),
    Field("description", to_text, 30),
    Field("cv", to_text, 1),
    Field("offer_type", to_text, 1),
    Field("international", to_text, 1),
    Field("type_of_need", to_text, 4),
    Field("max_ramp_up", to_number, 6),
    Field(None, width=1),
    Field("max_ramp_down", to_number, 7),
    Field("startup_ramp", to_number, 7),
    Field("shutdown_ramp", to_number, 7),
    Field("min_stable_level", to_number, 7),
    Field("max_energy", to_number, 7),
    Field(None, width=34),
    Field("fixed_term", to_number, 17),
    Field("variable_term", to_number, 17),
    Field("is_withdrawable", to_text, 1),
    Field("max_potential_energy", to_number, 7),
    Field("min_consecutive_hours", to_int, 2),
    Field("last_modified", to_compact_wall_time, 14),
    Field("is_withdrawn", to_text, 1),
]

INTRADAY_DETAILS = [
    Field("offer_code", to_long, 7),
    Field("version", to_int, 3),
    Field("unit_code", to_text, 7),
    Field("offer_number", to_int, 3),
    Field("offer_year", to_int, 4),
    Field("offer_month", to_int, 2),
    Field("offer_day", to_int, 2),
    Field("offer_hour", to_int, 2),
    Field("block_number", to_int, 2),
    Field(None, width=17),
    Field("offer_price", to_number, 17),
    Field(None, width=1),
    Field("offer_volume", to_number, 7),
]
