"""An outbox table of alerts for completed runs, delivered by a separate relay."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.sinks.parquet import append_once


@dataclass(frozen=True)
class AlertRouting:
    """The topics for successful and failed runs, and the alert subject prefix."""

    success_topic: str = "success"
    failure_topic: str = "failure"
    subject_prefix: str = "Comparison: "


def summary_json() -> Column:
    """Serialize a run's summary columns as pretty-printed JSON."""
    parameters = F.struct(
        "site_id", "site_company_group_id", "start_date_compare", "end_date_compare"
    )
    results = F.struct("num_records", "num_mismatches", "is_full_match", "s3_path")
    summary = F.struct(
        "executetime",
        parameters.alias("run_parameters"),
        results.alias("results"),
        "status",
    )
    return F.to_json(summary, {"pretty": "true", "ignoreNullFields": "false"})


def publish_alerts(
    summaries: DataFrame,
    run_keys: Sequence[str],
    outbox_path: str,
    routing: AlertRouting = AlertRouting(),
) -> DataFrame:
    """Append an alert for each run that has none on any topic, and return the full outbox."""
    is_failure = F.col("status") == "Failure"
    alerts = summaries.select(
        *run_keys,
        F.when(is_failure, routing.failure_topic)
        .otherwise(routing.success_topic)
        .alias("topic"),
        F.concat(F.lit(routing.subject_prefix), "status").alias("subject"),
        summary_json().alias("message"),
    )
    return append_once(alerts, outbox_path, run_keys, partition_by=["topic"])
