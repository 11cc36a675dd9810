"""Split a date range into fetch windows near a target row count, and detect gaps and overlaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.dates import DateRange
from tieout.functions.numbers import zero_if_null
from tieout.plans import rules
from tieout.sources.tables import Tables

TARGET_ROWS = (100_000, 1_000)
DAYS_AFTER_EMPTY_WINDOW = 4

_PLAN_KEY = ["site_id", "publisher", "target_rows"]


def volume_date_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: DateRange = rules.DEFAULT_HISTORY,
    targets: Sequence[int] = TARGET_ROWS,
) -> DataFrame:
    """Plan windows up front, splitting when the running row count reaches a target multiple."""
    daily_counts = _daily_counts(
        Tables(spark, data_dir).read("feed_rows"), dates, targets
    ).select(*_PLAN_KEY, F.posexplode("counts").alias("day", "rows"))
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(_PLAN_KEY).orderBy("day")
    ) - F.col("rows")
    days_into_bucket = F.col("day") - F.min("day").over(
        Window.partitionBy(*_PLAN_KEY, "bucket")
    )
    windows = (
        daily_counts.withColumn(
            "bucket", _integer_divide(preceding_rows, F.col("target_rows"))
        )
        .withColumn(
            "part", _integer_divide(days_into_bucket, F.lit(rules.MAX_FETCH_DAYS))
        )
        .groupBy(*_PLAN_KEY, "bucket", "part")
        .agg(
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            F.sum("rows").alias("rows"),
        )
    )
    return _to_numbered_date_windows(windows, dates)


def adaptive_date_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: DateRange = rules.DEFAULT_HISTORY,
    targets: Sequence[int] = TARGET_ROWS,
) -> DataFrame:
    """Plan windows without lookahead, sizing each from the previous window's row count."""
    max_offset = F.size("counts") - 1

    def build_window(start: Column, num_days: Column) -> Column:
        num_rows = F.aggregate(
            F.slice("counts", start + 1, num_days),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        end = F.least(start + num_days - 1, max_offset)
        return F.struct(start.alias("first"), end.alias("last"), num_rows.alias("rows"))

    def accumulate_windows(acc: Column, day: Column) -> Column:
        previous = F.element_at(acc, -1)
        previous_days = (previous["last"] - previous["first"] + 1).cast("long")
        days_to_target = _integer_divide(
            previous_days * F.col("target_rows"), previous["rows"]
        )
        num_days = F.when(previous["rows"] == 0, DAYS_AFTER_EMPTY_WINDOW).otherwise(
            F.least(days_to_target + 1, F.lit(rules.MAX_FETCH_DAYS))
        )
        extended_windows = F.array_append(acc, build_window(day, num_days.cast("int")))
        return F.when(day > previous["last"], extended_windows).otherwise(acc)

    initial_windows = F.array(build_window(F.lit(0), F.lit(1)))
    windows = F.aggregate(
        F.sequence(F.lit(0), max_offset), initial_windows, accumulate_windows
    )
    daily_counts = _daily_counts(
        Tables(spark, data_dir).read("feed_rows"), dates, targets
    )
    return _to_numbered_date_windows(
        daily_counts.select(*_PLAN_KEY, F.inline(windows)), dates
    )


def find_gaps_and_overlaps(
    requests: DataFrame, fetched_windows: DataFrame
) -> DataFrame:
    """Find each request's date ranges covered by no window (``gap``) or by several (``overlap``).

    Coverage only changes at window boundaries, so a sweep line avoids generating a row per day.
    """
    request_window = Window.partitionBy("request_id").orderBy("day")
    coverage = F.sum("step").over(request_window)
    transitions = (
        _compute_coverage_deltas(requests, fetched_windows)
        .withColumn("cover", F.when(F.col("day") < F.col("beyond"), coverage))
        .withColumn(
            "kind",
            F.when(F.col("cover") == 0, "gap").when(F.col("cover") > 1, "overlap"),
        )
        .withColumn(
            "continues", F.col("kind").eqNullSafe(F.lag("kind").over(request_window))
        )
        .filter(~F.col("continues"))
        .withColumn("next_change", F.lead("day").over(request_window))
    )
    return transitions.filter(F.col("kind").isNotNull()).select(
        "request_id",
        F.col("day").alias("first_day"),
        F.date_sub("next_change", 1).alias("last_day"),
        "kind",
        F.datediff("next_change", "day").alias("num_days"),
    )


def _compute_coverage_deltas(
    requests: DataFrame, fetched_windows: DataFrame
) -> DataFrame:
    """Sum coverage changes per boundary ``day``, from each request's start to its exclusive end."""
    request_ranges = requests.select(
        "request_id",
        F.col("start_date").try_cast("date").alias("first"),
        F.date_add(F.col("end_date").try_cast("date"), 1).alias("beyond"),
    )
    clipped_start = F.greatest("window_start", "first")
    clipped_end = F.least(F.date_add("window_end", 1), "beyond")
    overlaps_request = F.col("window_start").isNotNull() & (clipped_start < clipped_end)
    deltas = [
        (F.col("first"), 0),
        (F.when(overlaps_request, clipped_start), 1),
        (F.when(overlaps_request, clipped_end), -1),
        (F.col("beyond"), 0),
    ]
    events = F.array(
        [
            F.struct(day.alias("day"), F.lit(delta).alias("step"))
            for day, delta in deltas
        ]
    )
    return (
        request_ranges.join(fetched_windows, "request_id", "left")
        .select("request_id", "beyond", F.inline(events))
        .filter(F.col("day").isNotNull())
        .groupBy("request_id", "beyond", "day")
        .agg(F.sum("step").alias("step"))
    )


def _daily_counts(
    feed_rows: DataFrame, dates: DateRange, targets: Sequence[int]
) -> DataFrame:
    """Return one row per plan with ``counts``, an array of feed row counts per day in ``dates``."""
    date_str = F.col("report_date")
    counts_by_date = feed_rows.groupBy("site_id", "publisher", date_str).count()
    entries = F.collect_list(
        F.when(dates.holds_text(date_str), F.struct(date_str, "count"))
    )
    days = F.lit([day.start.isoformat() for day in dates.split(1)])
    return (
        counts_by_date.groupBy("site_id", "publisher")
        .agg(F.map_from_entries(entries).alias("by_day"))
        .withColumn(
            "counts", F.transform(days, lambda day: zero_if_null(F.col("by_day")[day]))
        )
        .withColumn("target_rows", F.explode(F.lit(list(targets))))
    )


def _to_numbered_date_windows(windows: DataFrame, dates: DateRange) -> DataFrame:
    """Convert window bounds from day offsets to dates and number the windows within each plan."""
    return windows.select(
        *_PLAN_KEY,
        F.row_number()
        .over(Window.partitionBy(_PLAN_KEY).orderBy("first"))
        .alias("window_no"),
        F.date_add(F.lit(dates.start), "first").alias("window_start"),
        F.date_add(F.lit(dates.start), "last").alias("window_end"),
        F.col("rows").alias("num_rows"),
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
