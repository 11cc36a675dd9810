"""Deliver the alerts that job runs have written to an outbox."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tieout.streaming.runner import process_available_input


def relay_alerts(
    spark: SparkSession, outbox: str, send: Callable[[str, str, str], None]
) -> None:
    """Call ``send(topic, subject, message)`` on the executors for each undelivered alert.

    Delivery is at-least-once: if a call fails, its whole micro-batch is resent on the next run.
    """

    def send_batch(alerts: DataFrame, _batch_id: int) -> None:
        alerts.foreach(lambda alert: send(alert.topic, alert.subject, alert.message))

    outbox = outbox.rstrip("/")
    alerts = spark.readStream.schema(
        "subject string, message string, topic string"
    ).parquet(outbox)
    process_available_input(alerts, send_batch, f"{outbox}_relay")
