"""Read feed and warehouse lines for all configured sites and compare them by key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import DateRange
from tieout.functions.numbers import zero_if_null
from tieout.operators.compare import FLAG, ComparisonSpec, compare_lines, is_mismatch
from tieout.plans import rules
from tieout.plans.feed import feed_lines
from tieout.plans.warehouse import GROUP, StarSchema, fact_lines
from tieout.sinks.versioned import sum_with_stored
from tieout.sources.report_model import Report
from tieout.sources.tables import Tables
from tieout.sources.warehouse import Warehouse
from tieout.storage import checkpoint_to_table

LINE_COLUMNS = (*rules.KEY, "brand", *rules.ALL_METRICS, "arrived_at")


@dataclass(frozen=True)
class Sides:
    """Feed and warehouse lines with their ``site_id``, before key normalization."""

    feed: DataFrame
    warehouse: DataFrame

    @classmethod
    def read(
        cls,
        tables: Tables,
        dates: DateRange | None = None,
        report: Report = rules.FEED_REPORT,
        warehouse: Warehouse | None = None,
    ) -> Sides:
        """Read the in-scope lines, pushing the optional date range down to both scans.

        Facts and dimensions are read from ``warehouse`` if provided.
        """
        feed = feed_lines(tables.read("feed_rows"), replace(report, dates=dates))
        facts = fact_lines(StarSchema.read(warehouse or tables))
        if dates is not None:
            facts = facts.filter(dates.holds(F.col("date")))
        return cls.for_sites(feed, facts, tables.read("sites"))

    @classmethod
    def for_sites(cls, feed: DataFrame, facts: DataFrame, sites: DataFrame) -> Sides:
        """Filter to the given sites. Each site in a group gets all of that group's facts."""
        return cls(feed.join(sites, "site_id", "left_semi"), facts.join(sites, GROUP))

    def transform(self, function: Callable[[DataFrame], DataFrame]) -> Sides:
        """Apply the same function to both sides."""
        return Sides(function(self.feed), function(self.warehouse))

    def stacked(self) -> DataFrame:
        """Union both sides, adding a ``side`` column that identifies the source."""
        feed = self.feed.select(F.lit(rules.FEED).alias("side"), *LINE_COLUMNS)
        facts = self.warehouse.select(
            F.lit(rules.WAREHOUSE).alias("side"), *LINE_COLUMNS
        )
        return feed.unionByName(facts)


def read_cleaned_lines(
    spark: SparkSession, data_dir: str, *, dates: DateRange | None = None
) -> DataFrame:
    """Return the union of both sides for all configured sites, with keys normalized identically."""
    return cleaned_lines_of(Tables(spark, data_dir), dates)


def cleaned_lines_of(tables: Tables, dates: DateRange | None = None) -> DataFrame:
    """Like ``read_cleaned_lines``, but read from the given ``tables``."""
    return rules.CLEANUP.apply(Sides.read(tables, dates).stacked())


def estimate_max_lines(
    tables: Tables, dates: DateRange | None = None, warehouse: Warehouse | None = None
) -> int:
    """Return an upper bound on the ``Sides.read`` row count, scanning only dates and groups."""
    feed = tables.read("feed_rows")
    facts = (warehouse or tables).read("property_facts")
    if dates is not None:
        feed = feed.filter(dates.holds_text(F.col("report_date")))
        facts = facts.filter(dates.holds(F.col("fact_date")))
    return feed.count() + facts.join(tables.read("sites"), GROUP).count()


def is_feed() -> Column:
    """Return whether a unioned line comes from the feed."""
    return F.col("side") == rules.FEED


def signed_metric(metric: str) -> Column:
    """Return a unioned line's contribution to its key's difference (feed minus warehouse)."""
    return F.when(is_feed(), zero_if_null(metric)).otherwise(-zero_if_null(metric))


def line_counts() -> list[Column]:
    """Return the ``feed_lines`` and ``fact_lines`` count aggregates."""
    return [
        F.count_if(is_feed()).alias("feed_lines"),
        F.count_if(~is_feed()).alias("fact_lines"),
    ]


def key_counts() -> list[Column]:
    """Return the ``num_keys`` and ``num_mismatches`` aggregates over compared keys."""
    return [
        F.count("*").alias("num_keys"),
        F.count_if(is_mismatch()).alias("num_mismatches"),
    ]


def is_feed_only() -> Column:
    """Return whether an aggregated row has no fact lines."""
    return F.col("fact_lines") == 0


def is_warehouse_only() -> Column:
    """Return whether an aggregated row has no feed lines."""
    return F.col("feed_lines") == 0


def missing_side() -> Column:
    """Return the side whose line count is zero, or null if both sides have lines."""
    return F.when(is_feed_only(), rules.WAREHOUSE).when(is_warehouse_only(), rules.FEED)


def compare_by_key(
    lines: DataFrame, *extra: Column, spec: ComparisonSpec = rules.BY_KEY
) -> DataFrame:
    """Return line counts, per-side sums, differences, mismatch flag and ``extra`` for each key."""
    compared = compare_lines(lines, is_feed(), spec, *line_counts(), *extra)
    leading = [*spec.keys, "feed_lines", "fact_lines"]
    return compared.select(
        *leading, *[name for name in compared.columns if name not in leading]
    )


def comparison_updates() -> dict[str, Column]:
    """Return the update expressions that merge new ``compare_by_key`` results into stored rows."""
    metric_columns = [*rules.BY_KEY.side_metrics, *rules.BY_KEY.differences]
    updates = sum_with_stored("feed_lines", "fact_lines", *metric_columns)
    return updates | {
        FLAG: rules.BY_KEY.flag(map(updates.get, rules.BY_KEY.differences))
    }


def reconcile_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all sites and dates, normalizing both sides identically and aggregating by key.

    This avoids the daily comparison's fan-out over brands and spelling variants, so it is the
    basis for diagnostics.
    """
    return compare_by_key(read_cleaned_lines(spark, data_dir))


def find_one_sided_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys present on only one side, checkpointed so a self-join computes them once."""
    keys = reconcile_by_key(spark, data_dir).filter(
        is_feed_only() | is_warehouse_only()
    )
    return checkpoint_to_table(keys.drop(*rules.BY_KEY.side_metrics))
