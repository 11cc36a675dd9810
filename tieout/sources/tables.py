"""Read input tables with explicit schemas, so that empty tables still have their columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tieout import storage
from tieout.functions.dates import DateRange

SCHEMAS = {
    "feed_rows": """
        site_id bigint, publisher string, report_date string, hotel_id string, hotel_chain string,
        hotel_country string, channel string, placement string, sub_placement string,
        search_type string, transactions string, custom_integer_3 string, profit string,
        custom_decimal_4 string, rank_avg string, true_rank_avg string, pos_avg string,
        received_at timestamp_ntz""",
    "property_facts": """
        fact_date date, hotel_key bigint, enterprise_channel_id bigint,
        enterprise_sub_channel_id bigint, site_company_group_id bigint, funding_source string,
        transactions bigint, room_nights bigint, revenue decimal(28,6),
        consumed_revenue decimal(28,6), loaded_at timestamp_ntz""",
    "hotels": """
        hotel_key bigint, hotel_code string, hotel_name string, country_code string,
        hotel_attributes string""",
    "channels": "enterprise_channel_id bigint, site_company_group_id bigint, channel_name string",
    "sub_channels": """
        enterprise_sub_channel_id bigint, enterprise_channel_id bigint, sub_channel_name string""",
    "sites": "site_id bigint, site_company_group_id bigint",
    "run_triggers": "trigger_id bigint, site_id bigint, triggered_at timestamp_ntz",
    "report_requests": """
        request_id bigint, site_id bigint, publisher string, fields array<string>,
        dimensions array<string>,
        filters array<struct<field:string, operation:string, value:string, or_group:string>>,
        start_date string, end_date string""",
    "report_responses": """
        response_id bigint, request_id bigint, window_start date, window_end date,
        fetched_at timestamp_ntz, http_status int, body string""",
    "mismatch_reviews": """
        review_id bigint, site_id bigint, hotel_code string, report_date date, channel_name string,
        sub_channel_name string, cause string, reviewed_at timestamp_ntz""",
    "orders": "o_orderkey bigint, o_totalprice double",
    "lineitem": "l_orderkey bigint, l_extendedprice double, l_discount double, l_tax double",
}


@dataclass(frozen=True)
class Tables:
    """Input tables stored under ``folder``, each as a file or directory named ``<table>.parquet``.

    ``names`` overrides a table's name, or its full path if the override contains a ``/``.
    """

    spark: SparkSession
    folder: str
    names: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    def path(self, table: str) -> str:
        name = self.names.get(table, table)
        return name if "/" in name else f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def daily_totals(self, dates: DateRange, as_of: DataFrame | None = None) -> Self:
        """Return ``self``; a file-based warehouse leaves filtering and aggregation to Spark."""
        return self

    def stream(self, table: str, **options: str | int) -> DataFrame:
        """Read the table as a stream, passing ``options`` to Spark's file source."""
        path = self.path(table)
        if storage.is_file(self.spark, path):
            # The file source requires a directory or glob, so match a single file with a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return (
            self.spark.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(path)
        )
