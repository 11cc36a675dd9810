"""Star schema joins and aggregations for the warehouse side of the comparison."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import DateRange, format_date_columns
from tieout.functions.json_text import json_scalar
from tieout.functions.numbers import AMOUNT_TYPE, sum_columns
from tieout.operators.cleanup import Cleanup, TextFunction, or_blank
from tieout.operators.grouping import repartition_for_aggregation
from tieout.operators.salting import salted_join
from tieout.plans import rules
from tieout.sources.settings import require_integers
from tieout.sources.tables import Tables
from tieout.sources.warehouse import Warehouse

GROUP = "site_company_group_id"
DAILY_GRAIN = ("date", "channelName", "subChannelName", "hotelCode", "brand")

DAILY_EXTRACT_TEMPLATE = """
    WITH scoped_facts AS (
        SELECT * FROM {facts}
        WHERE fact_date BETWEEN :start_date AND :end_date
          AND site_company_group_id IN (SELECT site_company_group_id FROM {groups})
    )
    SELECT site_company_group_id,
           CAST(fact_date AS STRING) AS date,
           channel_name AS channelName,
           sub_channel_name AS subChannelName,
           hotelCode,
           brand,
           SUM(CAST(transactions AS DECIMAL(28, 6))) AS bookings,
           SUM(CAST(room_nights AS DECIMAL(28, 6))) AS roomNights,
           SUM(revenue) AS revenue,
           SUM(consumed_revenue) AS consumedRevenue
    FROM scoped_facts
    JOIN (SELECT enterprise_channel_id, channel_name FROM {channels}) USING (enterprise_channel_id)
    JOIN {sub_channels} USING (enterprise_sub_channel_id)
    JOIN {hotels} USING (hotel_key)
    GROUP BY ALL
"""


@dataclass(frozen=True)
class StarSchema:
    """The fact table (batch or streaming) and its three dimension tables."""

    facts: DataFrame
    hotels: DataFrame
    channels: DataFrame
    sub_channels: DataFrame

    @classmethod
    def read(cls, warehouse: Warehouse) -> StarSchema:
        return cls(
            *map(
                warehouse.read, ("property_facts", "hotels", "channels", "sub_channels")
            )
        )


def hotel_attribute(name: str) -> Column:
    """Extract a scalar from the hotel attributes' ``enterprise`` object, or ``''`` if missing."""
    return or_blank(json_scalar(F.col("hotel_attributes"), "enterprise", name))


def filter_hotels_in_scope(
    hotels: DataFrame,
    attributes: Sequence[str] = ("brand",),
    fold: TextFunction | None = None,
) -> DataFrame:
    """Filter hotels to in-scope countries, normalizing the country code with ``fold`` if given.

    Attributes are extracted here so that JSON is parsed per hotel rather than per fact row.
    """
    country = fold(F.col("country_code")) if fold else F.col("country_code")
    return hotels.filter(country.isin(*rules.WAREHOUSE_COUNTRIES)).select(
        "hotel_key",
        F.col("hotel_code").alias("hotelCode"),
        F.col("hotel_name").alias("hotelName"),
        *[hotel_attribute(name).alias(name) for name in attributes],
    )


def fact_lines(
    star: StarSchema, hotels: DataFrame | None = None, hot_hotels: Sequence[int] = ()
) -> DataFrame:
    """Inner join facts with a non-null date to their dimensions, with raw names and typed metrics.

    No join hints are used. Spark broadcasts a dimension while it is under the session's size
    threshold. Once the hotel dimension exceeds it, adaptive execution splits the catch-all hotel's
    skewed partition. Streaming queries must instead list the keys to salt in ``hot_hotels``.
    ``hotels`` defaults to ``filter_hotels_in_scope(star.hotels)``.
    """
    hotels = filter_hotels_in_scope(star.hotels) if hotels is None else hotels
    facts = star.facts.filter(F.col("fact_date").isNotNull()).select(
        GROUP,
        "hotel_key",
        "enterprise_channel_id",
        "enterprise_sub_channel_id",
        F.col("fact_date").alias("date"),
        F.col("funding_source").alias("fundingSource"),
        F.col("loaded_at").alias("arrived_at"),
        *[
            F.col(column).cast(AMOUNT_TYPE).alias(name)
            for column, name in rules.FACT_METRICS.items()
        ],
    )
    channels = star.channels.select(
        "enterprise_channel_id",
        F.col(GROUP).alias("channel_group_id"),
        F.col("channel_name").alias("channelName"),
    )
    sub_channels = star.sub_channels.select(
        "enterprise_sub_channel_id",
        F.col("enterprise_channel_id").alias("parent_channel_id"),
        F.col("sub_channel_name").alias("subChannelName"),
    )
    return (
        salted_join(facts, hotels, "hotel_key", hot_hotels)
        .join(channels, "enterprise_channel_id")
        .join(sub_channels, "enterprise_sub_channel_id")
    )


def fact_totals(
    lines: DataFrame, grain: Sequence[str], num_lines: int | None = None
) -> DataFrame:
    """Sum the four metrics by ``grain``. As in SQL, an all-null group sums to null.

    For a fine grain, pass an upper bound on the line count as ``num_lines`` to limit the number of
    groups per task.
    """
    if num_lines is not None:
        lines = repartition_for_aggregation(lines, grain, num_lines)
    return lines.groupBy(*grain).agg(*sum_columns(*rules.ALL_METRICS))


def prepare_warehouse_side(
    lines: DataFrame,
    cleanup: Cleanup = rules.WAREHOUSE_CLEANUP,
    grain: Sequence[str] = DAILY_GRAIN,
) -> DataFrame:
    """Aggregate by the raw keys, then clean them. A cleaned key can therefore have multiple rows."""
    return cleanup.apply(fact_totals(lines, grain))


def read_group_fact_lines(
    warehouse: Warehouse, group_id: int, dates: DateRange
) -> DataFrame:
    """Read one company group's fact lines for a date range, possibly pre-aggregated by day."""
    in_scope = (F.col(GROUP) == group_id) & dates.holds(F.col("date"))
    return fact_lines(StarSchema.read(warehouse.daily_totals(dates))).filter(in_scope)


def warehouse_prepared(
    spark: SparkSession,
    data_dir: str,
    *,
    group_id: int = rules.DEFAULT_GROUP,
    dates: DateRange = rules.DEFAULT_DATES,
) -> DataFrame:
    """Return one company group's facts, aggregated by day and then cleaned for comparison."""
    lines = read_group_fact_lines(Tables(spark, data_dir), group_id, dates)
    return format_date_columns(prepare_warehouse_side(lines))


def warehouse_sql_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date | str = rules.DEFAULT_DATES.start,
    end_date: date | str = rules.DEFAULT_DATES.end,
    group_id: int | None = None,
    warehouse: Warehouse | None = None,
    template: str = DAILY_EXTRACT_TEMPLATE,
) -> DataFrame:
    """Compute daily totals by raw key from a SQL template, for one group or all configured groups.

    Parameters are validated and bound, never interpolated into the SQL. The star schema is read
    from ``warehouse`` if given, otherwise from ``data_dir``.
    """
    dates = DateRange.of(start_date, end_date)
    tables = Tables(spark, data_dir)
    if group_id is None:
        groups = tables.read("sites")
    else:
        require_integers(group_id=group_id)
        groups = spark.sql(f"SELECT :group_id AS {GROUP}", args={"group_id": group_id})
    star = StarSchema.read((warehouse or tables).daily_totals(dates))
    return spark.sql(
        template,
        args={"start_date": dates.start, "end_date": dates.end},
        groups=groups,
        facts=star.facts,
        hotels=filter_hotels_in_scope(star.hotels),
        channels=star.channels,
        sub_channels=star.sub_channels,
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unaggregated fact rows with their raw dimension names."""
    lines = fact_lines(StarSchema.read(Tables(spark, data_dir)))
    return format_date_columns(lines.select(GROUP, *DAILY_GRAIN, *rules.ALL_METRICS))


def warehouse_daily_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals by raw key for all groups and dates."""
    star = StarSchema.read(Tables(spark, data_dir))
    return format_date_columns(
        fact_totals(fact_lines(star), [GROUP, *DAILY_GRAIN], star.facts.count())
    )


def weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute warehouse totals by hotel and label, split into weekends and weekdays."""
    is_weekend = F.dayofweek("date").isin(1, 7)
    lines = fact_lines(StarSchema.read(Tables(spark, data_dir)))
    lines = lines.withColumn(
        "weekend", F.when(is_weekend, "Weekend").otherwise("Weekday")
    )
    return fact_totals(
        lines, [GROUP, "hotelCode", "brand", *rules.LABEL_COLUMNS, "weekend"]
    )


def extra_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals at the finest grain, adding funding source, hotel name and market."""
    attributes = ["strMarket", "market", "brand"]
    grain = [
        GROUP,
        "date",
        "fundingSource",
        *rules.LABEL_COLUMNS,
        "hotelCode",
        "hotelName",
        *attributes,
    ]
    star = StarSchema.read(Tables(spark, data_dir))
    lines = fact_lines(star, filter_hotels_in_scope(star.hotels, attributes))
    return format_date_columns(fact_totals(lines, grain, star.facts.count()))


def scoped_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals for facts with a consistent group, channel and sub-channel hierarchy."""
    star = StarSchema.read(Tables(spark, data_dir))
    lines = fact_lines(star).filter(
        (F.col("channel_group_id") == F.col(GROUP))
        & (F.col("parent_channel_id") == F.col("enterprise_channel_id"))
    )
    return format_date_columns(
        fact_totals(lines, [GROUP, *DAILY_GRAIN], star.facts.count())
    )


def warehouse_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals, emulating a collation that ignores case and trailing spaces.

    Each text column takes the minimum raw value in its group.
    """

    def normalize(text: Column) -> Column:
        return F.upper(F.rtrim(text))

    text_columns = [*rules.LABEL_COLUMNS, "hotelCode", "brand"]
    normalized_columns = {
        f"folded_{name}": normalize(F.col(name)) for name in text_columns
    }
    grain = [GROUP, "date", *normalized_columns]
    star = StarSchema.read(Tables(spark, data_dir))
    lines = fact_lines(
        star, filter_hotels_in_scope(star.hotels, fold=normalize)
    ).withColumns(normalized_columns)
    totals = (
        repartition_for_aggregation(lines, grain, star.facts.count())
        .groupBy(grain)
        .agg(
            *[F.min(name).alias(name) for name in text_columns],
            *sum_columns(*rules.ALL_METRICS),
        )
    )
    return format_date_columns(totals.select(GROUP, *DAILY_GRAIN, *rules.ALL_METRICS))
