"""Track changes in each key's comparison results across runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.functions.dates import DateRange, to_naive_utc, moment
from tieout.functions.logic import all_of, is_false_or_null, first_matching_label
from tieout.functions.numbers import TOTAL_TYPE, total
from tieout.operators.compare import FLAG, is_mismatch
from tieout.operators.temporal import running_totals, valid_at
from tieout.plans import rules
from tieout.plans.lines import (
    read_cleaned_lines,
    cleaned_lines_of,
    compare_by_key,
    signed_metric,
)
from tieout.plans.rules import BY_KEY, KEY
from tieout.plans.triggers import (
    RUN_KEY,
    SITE_DAY_KEY,
    with_valid_from,
    read_configured_triggers,
    window_days,
)
from tieout.sinks.parquet import append_once, filter_new_rows, read_table
from tieout.sinks.versioned import VersionedTable
from tieout.sources.deliveries import DeliveryLog
from tieout.sources.tables import Tables
from tieout.storage import checkpoint_to_table, resolve_output_folder

_METRIC_COLUMNS = [*BY_KEY.side_metrics, *BY_KEY.differences]
_VERSIONS_SCHEMA = f"""
    site_id bigint, hotelCode string, date date, channelName string, subChannelName string,
    version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz,
    {", ".join(f"{name} {TOTAL_TYPE}" for name in _METRIC_COLUMNS)}, {FLAG} int"""


def snapshot_delta(
    spark: SparkSession,
    data_dir: str,
    *,
    old_run: datetime = datetime(2024, 2, 26, rules.CHECK_HOUR),
    new_run: datetime = datetime(2024, 3, 4, rules.CHECK_HOUR),
) -> DataFrame:
    """Classify mismatches on dates both runs cover as opened, resolved, changed or standing."""
    if old_run > new_run:
        raise ValueError("the old run must not be later than the new one")
    old_dates, new_dates = (
        DateRange.before(to_naive_utc(run).date(), rules.WINDOW_DAYS)
        for run in (old_run, new_run)
    )
    arrived_at = F.col("arrived_at")
    lines = read_cleaned_lines(spark, data_dir, dates=new_dates).filter(
        (arrived_at <= moment(new_run)) & old_dates.holds(F.col("date"))
    )
    in_old_run = arrived_at <= moment(old_run)
    old_diff_cols = [f"old_{name}" for name in BY_KEY.differences]
    comparison = compare_by_key(
        lines,
        F.bool_or(in_old_run).alias("in_old_run"),
        *[
            total(F.when(in_old_run, signed_metric(metric))).alias(name)
            for metric, name in zip(rules.METRICS, old_diff_cols)
        ],
    )
    was_mismatch = ~BY_KEY.agrees(old_diff_cols)
    is_unchanged = F.array(*old_diff_cols) == F.array(*BY_KEY.differences)
    outcome_rules = [
        ("opened", ~was_mismatch),
        ("resolved", ~is_mismatch()),
        ("standing", is_unchanged),
    ]
    return comparison.filter(was_mismatch | is_mismatch()).select(
        *KEY,
        first_matching_label(outcome_rules, "changed").alias("outcome"),
        F.when(F.col("in_old_run"), F.col("old_revenue_diff")).alias(
            "old_revenue_diff"
        ),
        F.col("revenue_diff").alias("new_revenue_diff"),
    )


def mismatch_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each mismatch was flagged and whether it is open, resolved or aged out."""
    tables = Tables(spark, data_dir)
    runs = _get_site_runs(tables)
    next_run = F.lead("triggered_at").over(
        Window.partitionBy("site_id").orderBy("triggered_at")
    )
    lifetimes = (
        _build_key_periods(tables, window_days(runs))
        .filter(is_mismatch())
        .join(window_days(runs.withColumn("next_run", next_run)), SITE_DAY_KEY)
        .filter(valid_at(F.col("triggered_at")))
        .groupBy(*KEY)
        .agg(
            F.min("triggered_at").alias("first_flagged_at"),
            F.max("triggered_at").alias("last_flagged_at"),
            F.count("*").alias("runs_flagged"),
            F.max_by("next_run", "triggered_at").alias("closed_at"),
        )
    )
    age_at_close = F.datediff(F.col("closed_at").cast("date"), "date")
    outcome_rules = [
        ("open", F.isnull("closed_at")),
        ("resolved", age_at_close <= rules.WINDOW_DAYS),
    ]
    outcome = first_matching_label(outcome_rules, "aged_out").alias("outcome")
    return lifetimes.select(*lifetimes.drop("closed_at").columns, outcome, "closed_at")


def comparison_versions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of all runs, versioning a key only when its metrics change.

    A new run closes the versions whose metrics changed and inserts new ones. Processed runs and
    source files are tracked. Each site and date is rebuilt from its earliest new run or line, so
    either may arrive out of order; earlier versions are preserved.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "versions")
    path = f"{folder}/comparison_history"
    schema = StructType.fromDDL(_VERSIONS_SCHEMA)
    history_table = VersionedTable(
        spark, path, schema, [*KEY, "version_no"], partition_by=["date"]
    )
    delivery_log = DeliveryLog(tables, f"{folder}/history_files")
    processed_runs_path = f"{folder}/history_runs"
    new_files = delivery_log.new_files()
    new_runs = checkpoint_to_table(
        filter_new_rows(_get_site_runs(tables), processed_runs_path, RUN_KEY)
    )

    affected_days = window_days(new_runs).select(
        *SITE_DAY_KEY, F.col("triggered_at").alias("since")
    )
    if history_table.last_version() >= 0:
        affected_days = affected_days.union(
            cleaned_lines_of(delivery_log.open(new_files)).select(
                *SITE_DAY_KEY, "arrived_at"
            )
        )
    run_days = checkpoint_to_table(
        window_days(
            new_runs.unionByName(
                read_table(spark, processed_runs_path, new_runs.schema)
            )
        )
        .join(
            affected_days.groupBy(SITE_DAY_KEY).agg(F.min("since").alias("since")),
            SITE_DAY_KEY,
        )
        .filter("triggered_at >= since")
    )
    if not run_days.isEmpty():
        _rebuild_days(history_table, tables, run_days)
    if not new_runs.isEmpty():
        append_once(new_runs, processed_runs_path, RUN_KEY)
    if not new_files.isEmpty():
        delivery_log.record(new_files)
    return history_table.read()


def _rebuild_days(
    history_table: VersionedTable, tables: Tables, run_days: DataFrame
) -> None:
    """Recompute versions for each site and date from ``since`` onward, keeping earlier ones."""
    cutoffs = run_days.select(*SITE_DAY_KEY, "since").distinct()
    affected_days = cutoffs.select(SITE_DAY_KEY)
    periods = _build_key_periods(tables, run_days)
    prior_versions = (
        history_table.rows_matching(affected_days)
        .join(cutoffs, SITE_DAY_KEY)
        .filter("valid_from < since")
    )
    versions = _assign_version_numbers(
        periods.union(prior_versions.select(periods.columns))
    )
    history_table.revise(affected_days, versions, history_table.last_version() + 1)


def _build_key_periods(tables: Tables, run_days: DataFrame) -> DataFrame:
    """Compute running totals per key, starting a period at each run with new lines for that key."""
    lines = cleaned_lines_of(tables, DateRange.spanning(run_days))
    deltas = compare_by_key(
        with_valid_from(lines, run_days), spec=BY_KEY.per("valid_from")
    )
    periods = running_totals(deltas, KEY, _METRIC_COLUMNS)
    return periods.select(
        *KEY, "valid_from", "valid_to", *_METRIC_COLUMNS, BY_KEY.flag()
    )


def _assign_version_numbers(periods: DataFrame) -> DataFrame:
    """Merge consecutive periods with identical metrics and number the resulting versions."""
    key_window = Window.partitionBy(*KEY).orderBy("valid_from")
    is_unchanged = all_of(
        F.col(name) == F.lag(name).over(key_window) for name in BY_KEY.side_metrics
    )
    changes = periods.withColumn("is_change", is_false_or_null(is_unchanged)).filter(
        "is_change"
    )
    return changes.withColumns(
        {
            "version_no": F.row_number().over(key_window),
            "valid_to": F.lead("valid_from").over(key_window),
        }
    )


def _get_site_runs(tables: Tables) -> DataFrame:
    return read_configured_triggers(tables).select(RUN_KEY).distinct()
