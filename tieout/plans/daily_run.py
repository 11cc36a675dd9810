"""Daily job: compare one site, write the snapshot, publish the alert and return the summary."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import DateRange, to_naive_utc
from tieout.operators.compare import is_mismatch
from tieout.plans import rules
from tieout.plans.comparison import compare_sides, site_sides
from tieout.plans.lines import Sides
from tieout.sinks.outbox import AlertRouting, publish_alerts
from tieout.sinks.parquet import append_once, read_table
from tieout.sinks.snapshots import TIMESTAMP_FORMAT, SnapshotStore
from tieout.sources.report_source import ApiSettings, ReportSource, open_report_source
from tieout.sources.settings import require_non_blank, require_integers
from tieout.sources.tables import Tables
from tieout.sources.warehouse import Warehouse
from tieout.storage import resolve_output_folder

logger = logging.getLogger(__name__)

_RUN_KEY = ("site_id", "executetime")
_SUMMARY_SCHEMA = """
    executetime string, site_id bigint, site_company_group_id bigint, start_date_compare string,
    end_date_compare string, num_records bigint, num_mismatches bigint, is_full_match boolean,
    s3_path string, status string"""


@dataclass(frozen=True)
class Run:
    """A single run of the daily job, identified by site and UTC run time.

    Compares ``dates`` if given, otherwise the 30 days ending the day before ``run_time``.
    """

    site_id: int
    group_id: int
    run_time: datetime
    metrics: Sequence[str] = rules.METRICS
    dates: DateRange | None = None

    def __post_init__(self) -> None:
        require_non_blank(
            "run", site_id=self.site_id, group_id=self.group_id, run_time=self.run_time
        )
        require_integers(site_id=self.site_id, group_id=self.group_id)
        if not self.metrics or not set(self.metrics) <= set(rules.ALL_METRICS):
            raise ValueError(
                f"metrics must be among {rules.ALL_METRICS}, got {self.metrics}"
            )

    @property
    def window(self) -> DateRange:
        return self.dates or DateRange.before(
            to_naive_utc(self.run_time).date(), rules.WINDOW_DAYS
        )

    @property
    def executetime(self) -> str:
        return to_naive_utc(self.run_time).strftime("%Y-%m-%d %H:%M:%S")

    @property
    def scope(self) -> str:
        """Human-readable description of the group, date range and metrics being compared."""
        date_range = f"{self.window.start} to {self.window.end}"
        return f"group {self.group_id}, {date_range}, {' and '.join(self.metrics)}"


def run_counts() -> list[Column]:
    """Return the ``num_records`` and ``num_mismatches`` aggregate expressions for a comparison."""
    return [
        F.count("*").alias("num_records"),
        F.count_if(is_mismatch()).alias("num_mismatches"),
    ]


def run_status() -> Column:
    """Map ``num_mismatches`` to ``Failure`` if positive, ``Success`` if 0, or ``Error`` if null."""
    num_mismatches = F.col("num_mismatches")
    return (
        F.when(num_mismatches > 0, "Failure")
        .when(num_mismatches == 0, "Success")
        .otherwise("Error")
    )


def run_verdict(
    spark: SparkSession, data_dir: str, *, dates: DateRange = rules.DEFAULT_DATES
) -> DataFrame:
    """Dry-run all configured sites, returning their counts and statuses without writing output."""
    tables = Tables(spark, data_dir)
    sides = Sides.read(tables, dates)
    counts = compare_sides(sides, by=["site_id"]).groupBy("site_id").agg(*run_counts())
    return (
        tables.read("sites")
        .join(counts, "site_id", "left")
        .fillna(0, ["num_records", "num_mismatches"])
        .withColumns(
            {"is_full_match": F.col("num_mismatches") == 0, "status": run_status()}
        )
    )


def reconcile_run(
    spark: SparkSession,
    data_dir: str,
    *,
    site_id: int = rules.DEFAULT_SITE,
    group_id: int = rules.DEFAULT_GROUP,
    run_time: datetime = rules.DEFAULT_RUN_TIME,
    metrics: Sequence[str] = rules.METRICS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job end to end on the tables in ``data_dir``; see ``run_daily_job``."""
    run = Run(site_id, group_id, run_time, metrics)
    require_non_blank("run", data_dir=data_dir)
    source = open_report_source(spark, ApiSettings.for_folder(data_dir))
    return run_daily_job(spark, run, source, Tables(spark, data_dir), output_dir)


def run_daily_job(
    spark: SparkSession,
    run: Run,
    source: ReportSource,
    warehouse: Warehouse,
    output_dir: str | None = None,
    routing: AlertRouting = AlertRouting(),
) -> DataFrame:
    """Compare the two sources, store the results, publish the alert and return a one-row summary.

    Writes the comparison to ``snapshots``, the summary to ``runs`` and then the alert to
    ``outbox``, all under ``output_dir``. Reruns are idempotent and only perform unfinished steps;
    a rerun with a different group, dates or metrics raises ``ValueError``. Mismatches are reported
    in the result and do not raise an error.
    """
    require_non_blank("run", source=source, warehouse=warehouse)
    folder = resolve_output_folder(spark, output_dir, "daily-run")
    runs_path = f"{folder}/runs"
    is_current_run = (F.col("site_id") == run.site_id) & (
        F.col("executetime") == run.executetime
    )
    summary = read_table(spark, runs_path, f"{_SUMMARY_SCHEMA}, scope string").filter(
        is_current_run
    )
    if (existing_run := summary.first()) is None:
        store = SnapshotStore(spark, f"{folder}/snapshots")
        new_summary = _write_snapshot(run, source, warehouse, store).withColumn(
            "scope", F.lit(run.scope)
        )
        summary = append_once(new_summary, runs_path, _RUN_KEY).filter(is_current_run)
    elif existing_run.scope not in (run.scope, None):
        raise ValueError(
            f"this run was made for {existing_run.scope}, not for {run.scope}"
        )
    publish_alerts(summary, _RUN_KEY, f"{folder}/outbox", routing)
    return summary.drop("scope")


def _write_snapshot(
    run: Run, source: ReportSource, warehouse: Warehouse, store: SnapshotStore
) -> DataFrame:
    """Write the comparison, collecting row counts during the write, and return the summary."""
    sides = site_sides(source, warehouse, run.site_id, run.group_id, run.window)
    comparison = compare_sides(
        sides, spec=replace(rules.COMPARISON, metrics=tuple(run.metrics))
    )
    observation = Observation()
    timestamp = to_naive_utc(run.run_time).strftime(TIMESTAMP_FORMAT)
    path = store.write_one(
        comparison.observe(observation, *run_counts()), run.site_id, timestamp
    )
    logger.info("Site %s at %s: %s", run.site_id, run.executetime, observation.get)

    return store.spark.range(0, 1, numPartitions=1).select(
        F.lit(run.executetime).alias("executetime"),
        F.lit(run.site_id).cast("bigint").alias("site_id"),
        F.lit(run.group_id).cast("bigint").alias("site_company_group_id"),
        F.lit(run.window.start.isoformat()).alias("start_date_compare"),
        F.lit(run.window.end.isoformat()).alias("end_date_compare"),
        F.lit(observation.get["num_records"]).cast("bigint").alias("num_records"),
        F.lit(observation.get["num_mismatches"]).cast("bigint").alias("num_mismatches"),
        (F.col("num_mismatches") == 0).alias("is_full_match"),
        F.lit(path).alias("s3_path"),
        run_status().alias("status"),
    )
