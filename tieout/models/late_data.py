"""Predict how late-arriving data will change the results of a day's first check.

A day is first checked the next morning and is considered settled seven days later. To avoid data
leakage, training days must have settled by the first check of the earliest prediction date.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.dates import DateRange, at_hour
from tieout.functions.numbers import zero_if_null, total
from tieout.models.pooled_rates import with_pooled_rate
from tieout.plans import rules
from tieout.plans.lines import cleaned_lines_of, is_feed, signed_metric
from tieout.plans.rules import BY_KEY, CHANNEL_KEY, KEY, METRICS
from tieout.plans.warehouse import GROUP, StarSchema, fact_lines
from tieout.sources.tables import Tables

SETTLING_DAYS = 7
TRAIN_END_DATE = date(2024, 2, 12)
PREDICTION_START_DATE = date(2024, 2, 19)


def self_heal_model(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: date = TRAIN_END_DATE,
    predict_from: date = PREDICTION_START_DATE,
) -> DataFrame:
    """Estimate the probability that each first-check mismatch is resolved once its day settles.

    The estimate is the resolution rate of historical mismatches with the same pattern, refined
    by channel, site and hotel as far as the sample size allows.
    """
    read_lines = partial(cleaned_lines_of, Tables(spark, data_dir))
    train_df, scoring_df = map(
        _get_initial_mismatches, _split(read_lines, learn_before, predict_from)
    )
    pattern_cols = ["in_feed", "in_warehouse", "line_surplus", "booking_surplus"]
    levels = [pattern_cols, ["channelName"], ["site_id"], ["hotelCode"]]
    rates_df = with_pooled_rate(scoring_df, train_df, levels, prior_exposure=8)
    return rates_df.select(
        *KEY, "first_revenue_diff", F.col("rate").alias("heal_probability")
    )


def late_revenue_nowcast(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: date = TRAIN_END_DATE,
    predict_from: date = PREDICTION_START_DATE,
) -> DataFrame:
    """Predict each channel's settled warehouse revenue from the morning's partial load.

    Late revenue is assumed to be proportional to the site's early line count for that day, which
    is a much more stable measure of daily volume than the channel's own revenue.
    """
    read_lines = partial(_read_cleaned_facts, Tables(spark, data_dir))
    train_df, scoring_df = map(
        _aggregate_early_and_late_revenue,
        _split(read_lines, learn_before, predict_from),
    )
    rates_df = with_pooled_rate(
        scoring_df, train_df, [["channelName"], ["site_id"]], prior_exposure=20
    )
    prediction = F.col("early_revenue") + zero_if_null("rate") * F.col("exposure")
    return rates_df.select(
        *CHANNEL_KEY, "date", "early_revenue", prediction.alias("predicted_revenue")
    )


def _read_cleaned_facts(tables: Tables, dates: DateRange) -> DataFrame:
    facts = fact_lines(StarSchema.read(tables)).filter(dates.holds(F.col("date")))
    return rules.CLEANUP.apply(facts.join(tables.read("sites"), GROUP))


def _split(
    lines: Callable[[DateRange], DataFrame], learn_before: date, predict_from: date
) -> list[DataFrame]:
    """Return the training and prediction lines that arrived by the settling cutoff.

    ``is_early`` marks the lines that arrived by the first check.
    """
    if (predict_from - learn_before).days < SETTLING_DAYS - 1:
        raise ValueError(
            "the training days must have settled before the first prediction"
        )

    def has_arrived(days_later: int) -> Column:
        return F.col("arrived_at") <= at_hour(
            F.date_add("date", days_later), rules.CHECK_HOUR
        )

    periods = [
        DateRange(date.min, learn_before - timedelta(1)),
        DateRange(predict_from, date.max),
    ]
    return [
        lines(dates)
        .filter(has_arrived(1 + SETTLING_DAYS))
        .withColumn("is_early", has_arrived(1))
        for dates in periods
    ]


def _get_initial_mismatches(lines: DataFrame) -> DataFrame:
    """Return first-check mismatches with their pattern columns and whether they later resolved."""
    is_early = F.col("is_early")
    initial_diff_cols = [f"first_{name}" for name in BY_KEY.differences]
    return (
        lines.groupBy(*KEY)
        .agg(
            *[
                total(F.when(is_early, signed_metric(m))).alias(n)
                for m, n in zip(METRICS, initial_diff_cols)
            ],
            F.bool_or(is_early & is_feed()).alias("in_feed"),
            F.bool_or(is_early & ~is_feed()).alias("in_warehouse"),
            F.sign(F.sum(F.when(is_early, 2 * is_feed().cast("int") - 1))).alias(
                "line_surplus"
            ),
            BY_KEY.agrees(F.sum(signed_metric(metric)) for metric in METRICS)
            .cast("int")
            .alias("outcome"),
        )
        .filter(~BY_KEY.agrees(initial_diff_cols))
        .withColumns(
            {"booking_surplus": F.sign("first_bookings_diff"), "exposure": F.lit(1)}
        )
    )


def _aggregate_early_and_late_revenue(lines: DataFrame) -> DataFrame:
    """Sum early and late (``outcome``) warehouse revenue per channel and day."""
    is_early = F.col("is_early")
    return (
        lines.groupBy(*CHANNEL_KEY, "date")
        .agg(
            F.count_if(is_early).alias("early_lines"),
            total(F.when(is_early, F.col("revenue"))).alias("early_revenue"),
            total(F.when(~is_early, F.col("revenue"))).alias("outcome"),
        )
        .filter("early_lines > 0")
        .withColumn(
            "exposure", F.sum("early_lines").over(Window.partitionBy("site_id", "date"))
        )
    )
