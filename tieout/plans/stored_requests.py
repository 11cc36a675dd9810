"""Validate, translate and evaluate a table of report requests in a single batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import is_day
from tieout.functions.logic import all_of, is_false_or_null, first_matching_label
from tieout.functions.numbers import parse_number
from tieout.sources.report_model import (
    ADDITIVE_FIELDS,
    AVERAGED_FIELDS,
    CONJUNCTION,
    DIMENSIONS,
    FIELDS,
    OPERATIONS,
    TO_PUBLISHER,
    feed_cell,
    translate,
)
from tieout.sources.tables import Tables
from tieout.storage import checkpoint_to_table

_TARGET_KEY = ["site_id", "publisher"]


def verdict() -> Column:
    """Return a request's first validation error, or ``ok`` if it is valid."""

    def has_unknown(array_column: str, known_names: tuple[str, ...]) -> Column:
        return F.exists(
            array_column, lambda name: is_false_or_null(name.isin(*known_names))
        )

    def is_supported(rule: Column) -> Column:
        return (
            rule["field"].isin(*DIMENSIONS)
            & rule["operation"].isin(*OPERATIONS)
            & rule["value"].isNotNull()
            & (rule["or_group"] == CONJUNCTION)
        )

    start = F.col("start_date")
    end = F.col("end_date")
    checks = [
        ("no_target", F.col("site_id").isNull() | F.col("publisher").isNull()),
        ("bad_dates", is_false_or_null(is_day(start) & is_day(end) & (start <= end))),
        (
            "bad_fields",
            is_false_or_null(F.size("fields") > 0) | has_unknown("fields", FIELDS),
        ),
        ("bad_dimensions", has_unknown("dimensions", DIMENSIONS)),
        (
            "bad_filter",
            F.exists("filters", lambda rule: is_false_or_null(is_supported(rule))),
        ),
    ]
    return first_matching_label(checks, "ok")


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request before it runs, rejecting any the report model does not support."""
    requests = Tables(spark, data_dir).read("report_requests")
    return requests.select("request_id", verdict().alias("verdict"))


def field_alias_outbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each request's fields, dimensions and filters to its publisher's field names."""

    def rename(name: Column) -> Column:
        return translate(name, F.col("publisher"), TO_PUBLISHER)

    def rename_filter(rule: Column) -> Column:
        return rule.withField("field", rename(rule["field"]))

    requests = Tables(spark, data_dir).read("report_requests")
    return requests.select(
        "request_id",
        "publisher",
        F.transform("fields", rename).alias("fields"),
        F.transform("dimensions", rename).alias("dimensions"),
        F.transform("filters", rename_filter).alias("filters"),
    )


def report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each valid stored request against the feed, using its own fields and filters."""
    tables = Tables(spark, data_dir)
    return evaluate_requests(tables.read("report_requests"), tables.read("feed_rows"))


def evaluate_requests(requests: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Return one row per valid request and dimension combination; unrequested columns are null.

    Identical requests are evaluated once. The feed is pre-aggregated to the finest grain a
    request can use, which reduces skew from high-volume hotels. Requests that filter on specific
    hotels are joined only to those hotels' totals.
    """
    query_json = F.to_json(F.struct(requests.drop("request_id").columns))
    valid_requests = requests.filter(verdict() == "ok").withColumn(
        "question", F.unhex(F.sha1(query_json))
    )
    queries = _compile_filters(valid_requests.drop("request_id").distinct())
    results = _evaluate_queries(queries, _aggregate_at_finest_grain(feed_rows))
    return (
        valid_requests.select("question", "request_id")
        .join(results, "question")
        .drop("question")
    )


def _evaluate_queries(queries: DataFrame, totals: DataFrame) -> DataFrame:
    hotel_ids = F.col("hotel_id_allowed")
    hotel_queries = queries.withColumn("hotel", F.explode(hotel_ids)).drop(
        "hotel_id_allowed"
    )
    # The shuffle lets Spark measure the exploded rows before it decides whether to broadcast them.
    hotel_queries = hotel_queries.hint("rebalance")
    # Checkpoint the few site-wide queries so Spark knows they are small enough to broadcast.
    site_queries = checkpoint_to_table(
        queries.filter(hotel_ids.isNull()).drop("hotel_id_allowed")
    )
    # Use null-safe equality: `=` would push a null check into one branch and compute totals twice.
    hotel_matches = (
        totals.join(hotel_queries, _TARGET_KEY)
        .filter("hotel_id <=> hotel")
        .drop("hotel")
    )
    candidates = hotel_matches.unionByName(totals.join(site_queries, _TARGET_KEY))

    conditions = [F.col("report_date").between(F.col("start_date"), F.col("end_date"))]
    for name in DIMENSIONS:
        value = F.col(name)
        allowed = F.col(f"{name}_allowed")
        denied = F.col(f"{name}_denied")
        conditions.append(
            is_false_or_null(F.size(denied) > 0) | ~F.array_contains(denied, value)
        )
        if name != "hotel_id":
            conditions.append(allowed.isNull() | F.array_contains(allowed, value))

    def value_if_requested(name: str) -> Column:
        return F.when(F.col(f"{name}_wanted"), F.col(name))

    means = [
        F.try_divide(
            F.sum(value_if_requested(name)).cast("double"), F.sum(f"{name}_count")
        ).alias(name)
        for name in AVERAGED_FIELDS
    ]
    return (
        candidates.filter(all_of(conditions))
        .groupBy(
            "question", *[value_if_requested(name).alias(name) for name in DIMENSIONS]
        )
        .agg(
            F.sum("num_lines").alias("num_lines"),
            *[F.sum(value_if_requested(name)).alias(name) for name in ADDITIVE_FIELDS],
            *means,
        )
    )


def _aggregate_at_finest_grain(feed_rows: DataFrame) -> DataFrame:
    parsed_rows = feed_rows.filter(is_day(F.col("report_date"))).select(
        *_TARGET_KEY,
        *[feed_cell(name).alias(name) for name in DIMENSIONS],
        *[parse_number(feed_cell(name)).alias(name) for name in FIELDS],
    )
    return parsed_rows.groupBy(*_TARGET_KEY, *DIMENSIONS).agg(
        F.count("*").alias("num_lines"),
        *[F.sum(name).alias(name) for name in FIELDS],
        *[F.count(name).alias(f"{name}_count") for name in AVERAGED_FIELDS],
    )


def _compile_filters(requests: DataFrame) -> DataFrame:
    """Compile each request's filters into an allowlist and a denylist per dimension.

    The allowlist is null when no ``in`` or ``=`` filter restricts the dimension.
    """

    def get_filters(name: str, *operations: str) -> Column:
        return F.filter(
            "filters",
            lambda rule: (rule["field"] == name) & rule["operation"].isin(*operations),
        )

    def intersect_allowed(allowed: Column, rule: Column) -> Column:
        values = F.when(rule["operation"] == "in", F.split(rule["value"], ","))
        values = values.otherwise(F.array(rule["value"]))
        return F.array_intersect(F.coalesce(allowed, values), values)

    unrestricted = F.lit(None).cast("array<string>")
    columns = {f"{name}_wanted": F.array_contains("fields", name) for name in FIELDS}
    for name in DIMENSIONS:
        columns[f"{name}_wanted"] = F.array_contains("dimensions", name)
        columns[f"{name}_allowed"] = F.aggregate(
            get_filters(name, "in", "="), unrestricted, intersect_allowed
        )
        columns[f"{name}_denied"] = get_filters(name, "!=")["value"]
    return requests.withColumns(columns).drop("fields", "dimensions", "filters")
