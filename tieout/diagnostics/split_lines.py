"""Reconcile unmatched lines that were split, merged or booked under a different key."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.logic import any_of
from tieout.functions.numbers import sum_columns
from tieout.operators.band_join import band_join
from tieout.operators.grouping import repartition_for_aggregation
from tieout.operators.matching import greedy_matching
from tieout.plans import rules
from tieout.plans.lines import read_cleaned_lines
from tieout.plans.rules import BY_KEY, HOTEL_KEY, KEY, LABEL_COLUMNS, METRICS
from tieout.plans.variants import find_unmatched_lines
from tieout.storage import checkpoint_to_table

_DIFF_COLUMNS = BY_KEY.differences
_LINE_COLUMNS = [*KEY, "in_feed", *METRICS]
# Columns used to match offsetting units (keys or bundles); "first" and "last" are epoch days.
_MATCH_ATTRIBUTES = [*_DIFF_COLUMNS, "first", "last", "size", "in_feed", "in_warehouse"]
_BUNDLE_KEY = [*HOTEL_KEY, "in_feed", "scope", "first", "last"]


def split_line_matching(
    spark: SparkSession, data_dir: str, *, max_days: int = 3
) -> DataFrame:
    """Group each hotel's unmatched lines so that a group's feed and fact totals agree.

    A line is unmatched if the other side has no identical line under the same key; all-zero lines
    are ignored. A group balances in all three metrics within the comparison's tolerance and spans
    at most ``max_days``. With many lines, some arbitrary subset always balances by chance, so a
    group must follow a pattern that a booking process produces. The patterns, in priority order:

    - ``same_key``: all unmatched lines of a key, which the sides split differently.
    - ``two_keys``: all unmatched lines of two keys whose differences offset each other.
    - ``moved_line``: a line that the other side has on another day or under another label.
    - ``bundles``: one bundle from each side. A bundle is a single line, or all of a side's
      unmatched lines on a day or in a date range, either under one label or across all labels.

    The search is exhaustive however many lines a hotel has: it ends when no unmatched bundle
    offsets another. Each unmatched line is returned once, with ``num_lines`` counting identical
    lines, its ``method`` (``open`` if it has no group) and a ``match_id`` that identifies its
    group within the hotel.
    """
    matched_dfs = []

    def split_off_matches(annotated: DataFrame) -> DataFrame:
        annotated = checkpoint_to_table(
            annotated.select(*_LINE_COLUMNS, "num_lines", "match_id", "method")
        )
        matched_dfs.append(annotated.filter("match_id IS NOT NULL"))
        return (
            annotated.filter("match_id IS NULL")
            .groupBy(_LINE_COLUMNS)
            .agg(*sum_columns("num_lines"))
        )

    lines = checkpoint_to_table(
        _get_nonzero_unmatched_lines(read_cleaned_lines(spark, data_dir))
    )
    lines = split_off_matches(_match_whole_keys(lines, max_days))
    unmatched_dfs = []
    # Removing matched lines creates new bundles, so hotels that had a match are searched again.
    for iteration in count():
        lines = split_off_matches(
            _match_bundles(_split_into_lots(lines, iteration), max_days)
        )
        unmatched_dfs.append(lines.join(matched_dfs[-1], list(HOTEL_KEY), "anti"))
        if (
            lines := checkpoint_to_table(
                lines.join(matched_dfs[-1], list(HOTEL_KEY), "semi")
            )
        ).isEmpty():
            break
    unmatched = reduce(DataFrame.unionByName, unmatched_dfs).withColumn(
        "method", F.lit("open")
    )
    return (
        reduce(DataFrame.unionByName, matched_dfs)
        .unionByName(unmatched, allowMissingColumns=True)
        .withColumn(
            "side", F.when(F.col("in_feed"), rules.FEED).otherwise(rules.WAREHOUSE)
        )
        .groupBy(*KEY, "side", *METRICS, "match_id", "method")
        .agg(*sum_columns("num_lines"))
    )


def _get_nonzero_unmatched_lines(lines: DataFrame) -> DataFrame:
    count_diff = F.col("feed_copies") - F.col("fact_copies")
    return (
        find_unmatched_lines(lines)
        .filter(any_of(F.col(metric) != 0 for metric in METRICS))
        .select(
            *KEY,
            (count_diff > 0).alias("in_feed"),
            *METRICS,
            F.abs(count_diff).alias("num_lines"),
        )
    )


def _net_differences() -> dict[str, Column]:
    """Return each metric's feed-minus-warehouse contribution from ``num_lines`` identical lines."""
    signed_count = F.when(F.col("in_feed"), F.col("num_lines")).otherwise(
        -F.col("num_lines")
    )
    return {
        diff_column: signed_count * F.col(metric)
        for diff_column, metric in zip(_DIFF_COLUMNS, METRICS)
    }


def _match_whole_keys(lines: DataFrame, max_days: int) -> DataFrame:
    epoch_day = F.unix_date("date")
    key_totals = checkpoint_to_table(
        lines.withColumns(_net_differences())
        .groupBy(*KEY)
        .agg(
            *sum_columns(*_DIFF_COLUMNS),
            F.bool_or("in_feed").alias("in_feed"),
            F.bool_or(~F.col("in_feed")).alias("in_warehouse"),
        )
        .withColumns(
            {
                "id": F.xxhash64(*KEY),
                "first": epoch_day,
                "last": epoch_day,
                "size": F.lit(1),
            }
        )
    )
    same_key_matches = key_totals.filter(
        BY_KEY.agrees() & F.col("in_feed") & F.col("in_warehouse")
    ).select(*KEY, F.col("id").alias("match_id"), F.lit("same_key").alias("method"))
    two_key_matches = _match_offsetting_units(key_totals, max_days).select(
        *KEY, "match_id", F.lit("two_keys")
    )
    return lines.join(same_key_matches.union(two_key_matches), list(KEY), "left")


def _split_into_lots(lines: DataFrame, iteration: int) -> DataFrame:
    """Split each line's duplicates into lots of 1, 2, 4 and so on, to allow partial matches."""
    max_lot_size = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("lot"))
    lot_indices = F.sequence(F.lit(0), F.length(F.bin("num_lines")) - 1)
    return checkpoint_to_table(
        lines.withColumn("lot", F.explode(lot_indices))
        .withColumn(
            "num_lines", F.least(max_lot_size, F.col("num_lines") - max_lot_size + 1)
        )
        .withColumns(
            {
                "lot": F.xxhash64(*_LINE_COLUMNS, "lot", F.lit(iteration)),
                **_net_differences(),
            }
        )
    )


def _explode_scopes() -> Column:
    """Explode a lot into one row per ``scope``: its label hash, and 0 for all labels."""
    return F.explode(F.array(F.xxhash64(*LABEL_COLUMNS), F.lit(0)))


def _build_bundles(lots: DataFrame, max_days: int) -> DataFrame:
    """Build a bundle for each lot, and for each distinct set of lots by ``scope`` and date range.

    Only totals per label and day are shuffled, and date range totals are computed from those. A
    hotel has at most labels times days such totals, regardless of its line count.
    """
    side_key = [*HOTEL_KEY, "in_feed"]
    epoch_day = F.unix_date("date")
    attributes = {
        "first": epoch_day,
        "last": epoch_day,
        "size": F.lit(1).cast("bigint"),
        "id": F.col("lot"),
    }
    single_lot_bundles = lots.withColumns({**attributes, "scope": F.col("lot")})
    totals = {name: F.sum(name) for name in (*_DIFF_COLUMNS, "size")} | {
        "id": F.bit_xor("id")
    }
    agg_exprs = [expr.alias(name) for name, expr in totals.items()]
    label_totals = single_lot_bundles.groupBy(*side_key, *LABEL_COLUMNS, "first").agg(
        *agg_exprs
    )
    daily_totals = (
        repartition_for_aggregation(
            label_totals, side_key, lots.count() * 2 * (max_days + 1)
        )
        .withColumn("scope", _explode_scopes())
        .groupBy(*side_key, "scope", "first")
        .agg(*agg_exprs)
    )
    scope_window = Window.partitionBy(*side_key, "scope").orderBy("first")
    range_totals = [
        F.struct(
            F.lead("first", offset).over(scope_window).alias("last"),
            *[
                totals[name].over(scope_window.rowsBetween(0, offset)).alias(name)
                for name in totals
            ],
        )
        for offset in range(max_days + 1)
    ]
    multi_lot_bundles = (
        daily_totals.select(
            *side_key, "scope", "first", F.array(range_totals).alias("runs")
        )
        .select(*side_key, "scope", "first", F.inline("runs"))
        .filter((F.col("last") - F.col("first") <= max_days) & (F.col("size") > 1))
        # Deduplicate, as both scopes may contain exactly the same lots.
        .groupBy(*side_key, "first", "last", *totals)
        .agg(F.min("scope").alias("scope"))
    )
    return checkpoint_to_table(multi_lot_bundles).unionByName(
        single_lot_bundles.select(multi_lot_bundles.columns)
    )


def _expand_bundles_to_lots(lots: DataFrame, pairs: DataFrame) -> DataFrame:
    """Expand each paired bundle to one row per ``lot``. A single-lot bundle's id is its lot id."""
    days = F.explode(F.sequence("first", "last"))
    bundle_days = pairs.filter("size > 1").withColumn("day", days)
    multi_lot_rows = lots.select(
        *HOTEL_KEY,
        "in_feed",
        "lot",
        F.unix_date("date").alias("day"),
        _explode_scopes().alias("scope"),
    ).join(bundle_days, [*HOTEL_KEY, "in_feed", "scope", "day"])
    single_lot_rows = pairs.filter("size = 1").select(
        *HOTEL_KEY, F.col("id").alias("lot"), "lots", "match_id"
    )
    return single_lot_rows.union(multi_lot_rows.select(single_lot_rows.columns))


def _match_bundles(lots: DataFrame, max_days: int) -> DataFrame:
    """Match bundles, accepting a pair only if it is the smallest candidate for all of its lots."""
    bundles = _build_bundles(lots, max_days).withColumn(
        "in_warehouse", ~F.col("in_feed")
    )
    pairs = _match_offsetting_units(bundles, max_days).select(
        *_BUNDLE_KEY, "size", "id", "lots", "match_id"
    )
    candidates = _expand_bundles_to_lots(lots, checkpoint_to_table(pairs))
    best_per_lot = candidates.groupBy(*HOTEL_KEY, "lot").agg(
        F.min(F.struct("lots", "match_id")).alias("best")
    )
    best_per_lot = checkpoint_to_table(best_per_lot.select(*HOTEL_KEY, "lot", "best.*"))
    complete_matches = (
        best_per_lot.groupBy(*HOTEL_KEY, "lots", "match_id")
        .count()
        .filter("count = lots")
    )
    method = F.when(F.col("lots") == 2, "moved_line").otherwise("bundles")
    accepted = best_per_lot.join(
        complete_matches, [*HOTEL_KEY, "match_id"], "semi"
    ).withColumn("method", method)
    return lots.join(accepted, [*HOTEL_KEY, "lot"], "left")


def _match_offsetting_units(units: DataFrame, max_days: int) -> DataFrame:
    """Pair units with offsetting differences, preferring fewer ``lots``, then a shorter span."""

    def find_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
        left = left.select(
            *HOTEL_KEY,
            "left",
            "first",
            *_DIFF_COLUMNS,
            F.struct(*_MATCH_ATTRIBUTES).alias("one"),
        )
        negated_diffs = [(-F.col(name)).alias(name) for name in _DIFF_COLUMNS]
        right = right.select(
            *HOTEL_KEY,
            "right",
            "first",
            *negated_diffs,
            F.struct(*_MATCH_ATTRIBUTES).alias("other"),
        )
        tolerances = {"first": max_days} | dict.fromkeys(
            _DIFF_COLUMNS, BY_KEY.tolerance
        )
        band_widths = dict.fromkeys(_DIFF_COLUMNS, 25 * BY_KEY.tolerance)
        span_days = F.greatest("one.last", "other.last") - F.least(
            "one.first", "other.first"
        )
        return (
            band_join(left, right, HOTEL_KEY, tolerances, band_widths)
            .filter(
                BY_KEY.agrees(
                    F.col(f"one.{name}") + F.col(f"other.{name}")
                    for name in _DIFF_COLUMNS
                )
            )
            .filter(
                "(one.in_feed OR other.in_feed) AND (one.in_warehouse OR other.in_warehouse)"
            )
            .filter(span_days <= max_days)
            .withColumn(
                "cost", F.array(F.col("one.size") + F.col("other.size"), span_days)
            )
        )

    diff_direction = F.greatest(*_DIFF_COLUMNS) + F.least(*_DIFF_COLUMNS)
    is_left = (
        F.coalesce(F.nullifzero(diff_direction), *map(F.nullifzero, _DIFF_COLUMNS)) > 0
    )
    items = units.filter(~BY_KEY.agrees()).withColumn("is_left", is_left)
    return greedy_matching(
        items, HOTEL_KEY, _MATCH_ATTRIBUTES, ["id"], find_candidates
    ).select(
        F.least("left.id", "right.id").alias("match_id"),
        (F.col("left.size") + F.col("right.size")).alias("lots"),
        F.inline(F.array("left", "right")),
    )
