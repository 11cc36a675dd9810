"""Business rules for the hotel comparison: scope filters, key normalization and metrics."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.dates import DateRange
from tieout.operators.cleanup import (
    Cleanup,
    DropRows,
    Rewrite,
    TextFunction,
    or_blank,
    replace_text,
)
from tieout.operators.compare import ComparisonSpec
from tieout.sources.report_model import Filter, Report

FEED = "feed"
WAREHOUSE = "warehouse"

WINDOW_DAYS = 30
CHECK_HOUR = 6
MAX_FETCH_DAYS = 31

# Default run parameters for jobs.
DEFAULT_SITE = 136
DEFAULT_GROUP = 28
DEFAULT_RUN_TIME = datetime(2024, 3, 1, CHECK_HOUR)
DEFAULT_DATES = DateRange.before(DEFAULT_RUN_TIME.date(), WINDOW_DAYS)
DEFAULT_HISTORY = DateRange.of("2024-01-01", "2024-03-03")

# Map feed column names to their warehouse equivalents.
FEED_DIMENSIONS = {
    "report_date": "date",
    "hotel_id": "hotelCode",
    "hotel_chain": "brand",
    "placement": "channelName",
    "sub_placement": "subChannelName",
}
FEED_METRICS = {
    "transactions": "bookings",
    "custom_integer_3": "roomNights",
    "profit": "revenue",
    "custom_decimal_4": "consumedRevenue",
}
FACT_METRICS = {
    "transactions": "bookings",
    "room_nights": "roomNights",
    "revenue": "revenue",
    "consumed_revenue": "consumedRevenue",
}

# Filter values that define the scope of each side.
PUBLISHER = "other_publishers"
PROGRAMME = "Advance"
FEED_COUNTRIES = ("US", "CA")
WAREHOUSE_COUNTRIES = ("USA", "CAN")
UNPAID_CHANNEL = "SEO"

LABEL_COLUMNS = ("channelName", "subChannelName")
TEXT_KEYS = ("hotelCode", *LABEL_COLUMNS)
METRICS = ("bookings", "roomNights", "revenue")
ALL_METRICS = (*METRICS, "consumedRevenue")

COMPARISON = ComparisonSpec(
    keys=("hotelCode", "date", *LABEL_COLUMNS),
    metrics=METRICS,
    attributes=("brand",),
    suffixes=("_enterprise", "_pm"),
)
ALL_SITES = COMPARISON.per("site_id")
BY_KEY = replace(ALL_SITES, attributes=())
KEY = BY_KEY.keys
HOTEL_KEY = ("site_id", "hotelCode")
CHANNEL_KEY = ("site_id", "channelName")
SERIES_KEY = (*HOTEL_KEY, *LABEL_COLUMNS)

SCOPE_FILTERS = (
    Filter("hotel_country", "in", ",".join(FEED_COUNTRIES)),
    Filter("channel", "=", PROGRAMME),
)
FEED_REPORT = Report(
    fields=tuple(FEED_METRICS),
    dimensions=tuple(FEED_DIMENSIONS),
    filters=(*SCOPE_FILTERS, Filter("placement", "!=", UNPAID_CHANNEL)),
    publisher=PUBLISHER,
)


def strip_dashes(code: Column) -> Column:
    """Remove dashes from a hotel code so both sides use the same format."""
    return F.replace(code, F.lit("-"), F.lit(""))


def build_key_cleanup(
    brand_alias: TextFunction = replace_text("BRAND + PROP", "BRAND+PROP")
) -> Cleanup:
    """Build the ordered rules that normalize join keys on both sides."""
    return Cleanup(
        (
            Rewrite("upper_case", LABEL_COLUMNS, F.upper),
            Rewrite("strip_dashes", ("hotelCode",), strip_dashes),
            DropRows("drop_seo", ("channelName",), UNPAID_CHANNEL),
            Rewrite("aliases", ("subChannelName",), brand_alias),
            Rewrite(
                "aliases", ("subChannelName",), replace_text("COREBRAND", "CORE BRAND")
            ),
            Rewrite("blank_nulls", (*TEXT_KEYS, "brand"), or_blank),
        )
    )


CLEANUP = build_key_cleanup()
# The daily comparison preserves SEO rows and null keys on the warehouse side.
FEED_ONLY_RULES = ("drop_seo", "blank_nulls")
WAREHOUSE_CLEANUP = CLEANUP.without(*FEED_ONLY_RULES)
