"""Predict the cause of new mismatches with a decision tree trained on analyst reviews."""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.logic import any_of
from tieout.operators.compare import is_mismatch
from tieout.plans.lines import (
    read_cleaned_lines,
    compare_by_key,
    is_feed_only,
    is_warehouse_only,
)
from tieout.plans.rules import (
    BY_KEY,
    HOTEL_KEY,
    KEY,
    LABEL_COLUMNS,
    METRICS,
    SERIES_KEY,
)
from tieout.sources.tables import Tables
from tieout.storage import checkpoint_to_table


def mismatch_cause_model(
    spark: SparkSession, data_dir: str, *, predict_from: date = date(2024, 2, 19)
) -> DataFrame:
    """Predict mismatch causes from ``predict_from`` onward, training on reviews of earlier dates.

    Each key is encoded as binary features. The decision tree is fitted to distinct feature and
    cause combinations weighted by count, so its cost does not grow with the number of reviews.
    """
    lines = read_cleaned_lines(spark, data_dir)
    in_prediction_period = F.col("date") >= predict_from
    labels = _latest_labels(Tables(spark, data_dir).read("mismatch_reviews")).filter(
        ~in_prediction_period
    )
    comparison_df = compare_by_key(
        lines,
        F.bool_or(F.col("revenue") < 0).alias("has_reversal"),
        F.bool_or(any_of(map(F.isnull, METRICS))).alias("has_unreadable_amount"),
    )
    candidates = comparison_df.join(labels, list(KEY), "left").filter(
        is_mismatch() | F.isnotnull("cause")
    )
    features_df = checkpoint_to_table(_describe(checkpoint_to_table(candidates)))
    scoring_df = features_df.filter(in_prediction_period)

    train_df = (
        features_df.filter("cause IS NOT NULL").groupBy("symptoms", "cause").count()
    )
    train_df = checkpoint_to_table(
        train_df.withColumn("features", array_to_vector(F.col("symptoms")))
    )
    if train_df.isEmpty():
        cause = F.lit(None).cast("string")
        confidence = F.lit(None).cast("double")
    else:
        label_indexer = StringIndexer(inputCol="cause", outputCol="label").fit(train_df)
        classifier = DecisionTreeClassifier(
            weightCol="count",
            impurity="entropy",
            maxDepth=8,
            minWeightFractionPerNode=0.005,
        )
        model = classifier.fit(label_indexer.transform(train_df))
        scoring_df = model.transform(
            scoring_df.withColumn("features", array_to_vector(F.col("symptoms")))
        )
        cause = F.get(F.lit(label_indexer.labels), F.col("prediction").cast("int"))
        confidence = F.array_max(vector_to_array(F.col("probability")))
    return scoring_df.select(
        *KEY, cause.alias("predicted_cause"), confidence.alias("confidence")
    )


def _latest_labels(reviews: DataFrame) -> DataFrame:
    return (
        reviews.filter("cause IS NOT NULL")
        .groupBy(
            "site_id", "hotel_code", "report_date", "channel_name", "sub_channel_name"
        )
        .agg(F.max_by("cause", F.struct("reviewed_at", "review_id")))
        .toDF(*KEY, "cause")
    )


def _describe(df: DataFrame) -> DataFrame:
    """Return each key with its ``cause`` label and ``symptoms``, an array of binary features."""
    feed = F.col("revenue_enterprise")
    facts = F.col("revenue_pm")
    revenue_diff = F.col("revenue_diff")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date")

    def matches_shifted_date(offset: int) -> Column:
        def shift(column: Column | str) -> Column:
            return F.lead(column, offset).over(series_window)

        same_amount = (feed != 0) & (feed == shift(facts)) | (facts != 0) & (
            facts == shift(feed)
        )
        return (F.datediff(shift("date"), "date") == offset) & (
            same_amount | (revenue_diff == -shift(revenue_diff))
        )

    df = df.withColumn("gap_size", F.round(F.abs(revenue_diff), 1))
    df = _with_offsetting_flag(df, [*HOTEL_KEY, "date"], "under_other_label")
    df = _with_offsetting_flag(
        df, ["site_id", "date", *LABEL_COLUMNS], "under_other_hotel"
    )
    features = [
        is_mismatch(),
        is_feed_only(),
        is_warehouse_only(),
        F.col("feed_lines") > F.col("fact_lines"),
        F.col("feed_lines") < F.col("fact_lines"),
        *[BY_KEY.agrees([difference]) for difference in BY_KEY.differences],
        revenue_diff > 0,
        F.abs(revenue_diff) < 1,
        (feed == 2 * facts) | (facts == 2 * feed),
        (feed == 0) | (facts == 0),
        F.col("has_reversal"),
        F.col("has_unreadable_amount"),
        matches_shifted_date(-1) | matches_shifted_date(1),
        F.col("under_other_label") | F.col("under_other_hotel"),
    ]
    feature_array = F.array(
        [feature.eqNullSafe(True).cast("double") for feature in features]
    )
    return df.select(*KEY, "cause", feature_array.alias("symptoms"))


def _with_offsetting_flag(
    df: DataFrame, group_cols: list[str], flag_col: str
) -> DataFrame:
    """Flag keys whose rounded revenue difference is offset by another key in the same group."""
    join_keys = [*group_cols, "gap_size"]
    has_both_signs = (F.min("revenue_diff") < 0) & (F.max("revenue_diff") > 0)
    return df.join(
        df.groupBy(join_keys).agg(has_both_signs.alias(flag_col)).filter(flag_col),
        join_keys,
        "left",
    )
