"""Process a log of comparison triggers, each using the data available at its trigger time.

Run windows overlap, so a separate comparison per trigger would read every line up to 30 times.
Instead, each line is assigned to the first run that includes it, and the comparison is computed
once per validity period.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.dates import DateRange, format_timestamp, format_path_timestamp
from tieout.functions.logic import is_false_or_null, first_matching_label
from tieout.functions.numbers import (
    TOTAL_TYPE,
    zero_if_null,
    format_amount,
    sum_columns,
    total,
)
from tieout.operators.cleanup import Cleanup
from tieout.operators.compare import FLAG
from tieout.operators.grouping import repartition_for_aggregation
from tieout.operators.temporal import compare_over_time, valid_at
from tieout.plans import rules
from tieout.plans.comparison import compare_sides
from tieout.plans.daily_run import run_counts, run_status
from tieout.plans.feed import FEED_GRAIN, feed_side
from tieout.plans.lines import Sides, estimate_max_lines
from tieout.plans.warehouse import DAILY_GRAIN, GROUP, fact_totals
from tieout.sinks.parquet import (
    append_once,
    filter_new_rows,
    read_table,
    replace_partitions,
)
from tieout.sinks.snapshots import SNAPSHOT_KEY, SnapshotStore
from tieout.sources.tables import Tables
from tieout.storage import checkpoint_to_table, resolve_output_folder

SITE_DAY_KEY = ["site_id", "date"]
RUN_KEY = ["site_id", "triggered_at"]

_METRIC_COLUMNS = [*rules.COMPARISON.side_metrics, *rules.COMPARISON.differences]
_COLUMN_TYPES = {FLAG: "int"} | dict.fromkeys(_METRIC_COLUMNS, TOTAL_TYPE)
SNAPSHOT_SCHEMA = ", ".join(
    f"{n} {_COLUMN_TYPES.get(n, 'string')}" for n in rules.COMPARISON.columns
)
_SUMMARY_SCHEMA = """
    trigger_id bigint, site_id bigint, executetime string, start_date_compare string,
    end_date_compare string, num_records bigint, num_mismatches bigint, is_full_match boolean,
    status string, error_reason string"""


def window_days(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per ``date`` for the 30 days before ``triggered_at``."""
    run_date = F.col("triggered_at").cast("date")
    dates = F.sequence(F.date_sub(run_date, rules.WINDOW_DAYS), F.date_sub(run_date, 1))
    return runs.withColumn("date", F.explode(dates))


def get_covered_dates(runs: DataFrame) -> DateRange | None:
    """Return the date range that the runs need to read, or None if there are no runs."""
    return DateRange.spanning(window_days(runs))


def with_valid_from(lines: DataFrame, run_days: DataFrame) -> DataFrame:
    """Add ``valid_from``, the trigger time of the site's first run that includes each line.

    A run includes lines that are dated on one of its ``run_days`` and arrived by its trigger time.
    Lines that no run includes are dropped.
    """
    run_window = Window.partitionBy(*SITE_DAY_KEY).orderBy("triggered_at")
    run_intervals = run_days.select(
        *SITE_DAY_KEY,
        F.lag("triggered_at").over(run_window).alias("previous_run"),
        F.col("triggered_at").alias("valid_from"),
    )
    arrived_at = F.col("arrived_at")
    is_first_run = (arrived_at <= F.col("valid_from")) & is_false_or_null(
        arrived_at <= F.col("previous_run")
    )
    return (
        lines.join(run_intervals, SITE_DAY_KEY)
        .filter(is_first_run)
        .drop("previous_run")
    )


def build_comparison_periods(
    sides: Sides, runs: DataFrame, num_lines: int | None = None
) -> DataFrame:
    """Return each comparison row across all ``runs`` once, with ``valid_from`` and ``valid_to``.

    Each side is shuffled once by its cleaned key, and that partitioning is reused for the sums,
    validity periods and join. Pass ``num_lines``, an upper bound on the combined line count of
    both sides, to avoid a count.
    """
    if num_lines is None:
        num_lines = sides.stacked().count()

    def prepare_lines(lines: DataFrame, cleanup: Cleanup) -> DataFrame:
        cleanup_exprs, _ = cleanup.expressions(rules.KEY)
        partition_keys = [cleanup_exprs.get(name, name) for name in rules.KEY]
        return repartition_for_aggregation(
            with_valid_from(lines, window_days(runs)), partition_keys, num_lines
        )

    feed = feed_side(
        prepare_lines(sides.feed, rules.CLEANUP),
        grain=["site_id", *FEED_GRAIN, "valid_from"],
    )
    facts = prepare_lines(sides.warehouse, rules.WAREHOUSE_CLEANUP)
    # Warehouse rows that differ only in their raw spelling remain separate after cleanup.
    facts = rules.WAREHOUSE_CLEANUP.apply(
        facts.withColumn("spelling", F.struct(*rules.TEXT_KEYS))
    )
    facts = fact_totals(facts, ["site_id", *DAILY_GRAIN, "spelling", "valid_from"])
    unused_metrics = set(rules.ALL_METRICS) - set(rules.METRICS)
    return compare_over_time(
        feed.drop(*unused_metrics), facts.drop(*unused_metrics), rules.ALL_SITES
    )


def build_trigger_summaries(
    triggers: DataFrame, sites: DataFrame, results: DataFrame
) -> DataFrame:
    """Join each trigger to its site and run ``results``, and add the summary columns.

    A run without results gets zero counts. A null or unknown site gets an ``Error`` status and an
    ``error_reason``.
    """
    run_date = F.col("triggered_at").cast("date")
    can_run = F.col(GROUP).isNotNull()
    error_reasons = [("no_site", F.isnull("site_id")), ("unknown_site", ~can_run)]
    summary_columns = {
        "executetime": format_timestamp(F.col("triggered_at")),
        "start_date_compare": F.date_sub(run_date, rules.WINDOW_DAYS).cast("string"),
        "end_date_compare": F.date_sub(run_date, 1).cast("string"),
        "num_records": F.when(can_run, zero_if_null("num_records")),
        "num_mismatches": F.when(can_run, zero_if_null("num_mismatches")),
        "error_reason": first_matching_label(error_reasons, None),
    }
    return (
        triggers.join(sites, "site_id", "left")
        .join(results, RUN_KEY, "left")
        .withColumns(summary_columns)
        .withColumns(
            {"is_full_match": F.col("num_mismatches") == 0, "status": run_status()}
        )
    )


def write_snapshots(
    store: SnapshotStore, sides: Sides, runs: DataFrame, num_lines: int
) -> None:
    """Write each run's comparison as a snapshot keyed by its site and ``dt``."""
    periods = build_comparison_periods(sides, runs, num_lines)
    # A row appears in up to 30 snapshots, so format its metrics once, before the join.
    formatted = periods.withColumns(
        {n: format_amount(F.col(n)) for n in _METRIC_COLUMNS}
    )
    # Fewer sites per task means fewer, larger files. Checkpointing by site does this without a shuffle.
    by_site = checkpoint_to_table(formatted, partition_by=["site_id"])
    rows = by_site.join(window_days(runs), SITE_DAY_KEY).filter(
        valid_at(F.col("triggered_at"))
    )
    store.write_many(rows.select(*SNAPSHOT_KEY, *rules.COMPARISON.columns), runs)


def read_configured_triggers(tables: Tables) -> DataFrame:
    """Read the trigger log, deduplicated and filtered to configured sites."""
    return (
        tables.read("run_triggers")
        .join(tables.read("sites"), "site_id", "semi")
        .distinct()
    )


def triggered_runs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append a summary of each unprocessed trigger to the run table, and return that table.

    The stored table also includes ``error_reason`` for triggers that could not run.
    """
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir, 'triggers')}/triggered_runs"
    stored = read_table(spark, path, _SUMMARY_SCHEMA)
    pending = filter_new_rows(
        tables.read("run_triggers").distinct(), path, ["trigger_id"]
    )
    if dates := get_covered_dates(pending):
        runs = pending.select(RUN_KEY).distinct()
        counts = (
            build_comparison_periods(
                Sides.read(tables, dates), runs, estimate_max_lines(tables, dates)
            )
            .groupBy(*SITE_DAY_KEY, "valid_from", "valid_to")
            .agg(*run_counts())
            .join(window_days(runs), SITE_DAY_KEY)
            .filter(valid_at(F.col("triggered_at")))
            .groupBy(RUN_KEY)
            .agg(*sum_columns("num_records", "num_mismatches"))
        )
        summaries = build_trigger_summaries(pending, tables.read("sites"), counts)
        stored = append_once(summaries.select(stored.columns), path, ["trigger_id"])
    return stored.drop("error_reason")


def snapshot_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing CSV snapshots, then aggregate the full history by run and day."""
    tables = Tables(spark, data_dir)
    store = SnapshotStore(
        spark, f"{resolve_output_folder(spark, output_dir, 'triggers')}/snapshots"
    )
    runs = store.unfinished(
        read_configured_triggers(tables)
        .groupBy("site_id", format_path_timestamp(F.col("triggered_at")).alias("dt"))
        .agg(F.max("triggered_at").alias("triggered_at"))
    )
    if dates := get_covered_dates(runs := checkpoint_to_table(runs)):
        write_snapshots(
            store, Sides.read(tables, dates), runs, estimate_max_lines(tables, dates)
        )
    by_day = store.read(SNAPSHOT_SCHEMA).groupBy(*SNAPSHOT_KEY, "date")
    return by_day.agg(*run_counts(), total("revenue_diff").alias("revenue_diff"))


def comparison_window_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh a comparison table in which each run overwrites only its 30 days.

    Each site/date partition reflects the latest trigger that covers it. Applied triggers are
    recorded, so only partitions whose latest trigger is new are recomputed and written.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "triggers")
    path = f"{folder}/standing_comparison"
    applied_path = f"{folder}/standing_triggers"
    new_triggers = checkpoint_to_table(
        filter_new_rows(read_configured_triggers(tables), applied_path, ["trigger_id"])
    )
    stale_partitions = checkpoint_to_table(
        window_days(
            new_triggers.unionByName(
                read_table(spark, applied_path, new_triggers.schema)
            )
        )
        .groupBy(SITE_DAY_KEY)
        .agg(F.max(F.struct("triggered_at", "trigger_id")).alias("last"))
        .select(*SITE_DAY_KEY, "last.*")
        .join(new_triggers, "trigger_id", "semi")
    )
    if dates := DateRange.spanning(stale_partitions):
        as_of_sides = Sides.read(tables, dates).transform(
            lambda lines: lines.join(stale_partitions, SITE_DAY_KEY).filter(
                "arrived_at <= triggered_at"
            )
        )
        replace_partitions(
            compare_sides(as_of_sides, ["site_id", "trigger_id"]),
            path,
            SITE_DAY_KEY,
            stale_partitions,
        )
    if not new_triggers.isEmpty():
        append_once(new_triggers, applied_path, ["trigger_id"])
    return read_table(
        spark, path, f"site_id bigint, trigger_id bigint, {SNAPSHOT_SCHEMA}"
    )
