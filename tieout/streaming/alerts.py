"""Per-key alerts based on each line's arrival time rather than its processing time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.functions.dates import interval_literal, to_naive_utc, moment, next_at_hour
from tieout.functions.numbers import total
from tieout.operators.compare import FLAG, is_mismatch
from tieout.plans import rules
from tieout.plans.lines import is_feed, signed_metric
from tieout.plans.rules import BY_KEY, KEY
from tieout.sinks.versioned import VersionedTable, sum_with_stored, least_with_stored
from tieout.sources.tables import Tables
from tieout.storage import checkpoint_to_table, resolve_output_folder
from tieout.streaming.runner import BatchSize, upsert_stream_totals
from tieout.streaming.totals import read_cleaned_line_stream

_CHECK_KEY = [*KEY, "checked_at"]
_WATERMARK_SCHEMA = "version bigint, closed timestamp_ntz"


def stream_overdue_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_period: timedelta = timedelta(hours=48),
    as_of: datetime | None = None,
    batch_size: BatchSize = BatchSize(),
    output_dir: str | None = None,
) -> DataFrame:
    """Return keys reported by one side but not by the other within ``grace_period``.

    The stored table holds overdue and pending keys; a key is deleted once its counterpart is found
    to have arrived on time. A pending key is returned if its deadline is before ``as_of``. If
    ``as_of`` is None, the input is treated as complete and all pending keys are returned.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/overdue_keys"
    lines = read_cleaned_line_stream(Tables(spark, data_dir), batch_size).drop(
        *rules.METRICS
    )
    updates = least_with_stored("feed_at", "facts_at")
    arrivals = upsert_stream_totals(lines, _get_first_arrivals, KEY, updates, folder)

    path = f"{folder}/overdue"
    schema = _order_sides_by_arrival(arrivals.read()).schema
    table = VersionedTable(spark, path, schema, KEY, partition_by=["date"])
    changed = _order_sides_by_arrival(arrivals.rows_changed_after(table.last_version()))
    deadline = F.col("first_seen_at") + interval_literal(grace_period)
    table.upsert(
        changed, arrivals.last_version(), removed=F.col("counterpart_at") <= deadline
    )
    return (
        table.read() if as_of is None else table.read().filter(deadline < moment(as_of))
    )


def stream_mismatch_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    batch_size: BatchSize = BatchSize(),
    output_dir: str | None = None,
) -> DataFrame:
    """Alert only when a key's mismatch status changes at the daily check.

    A transition is published to the outbox once the watermark reaches its check. The watermark is
    advanced by ``as_of`` or, if that is None, by a line that arrived after the check. Transitions
    are written once, but a line that arrived before the check and is processed late can update or
    retract one. With ``as_of``, return the outbox. Otherwise, treat the input as complete and also
    return the transitions of the last, still open check.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/transitions"
    lines = read_cleaned_line_stream(Tables(spark, data_dir), batch_size)
    deltas = upsert_stream_totals(
        lines,
        _compute_check_deltas,
        _CHECK_KEY,
        sum_with_stored(*BY_KEY.differences),
        folder,
    )
    schema = _detect_flag_transitions(deltas.read()).schema
    outbox = VersionedTable(
        spark, f"{folder}/outbox", schema, _CHECK_KEY, partition_by=["date"]
    )
    watermark = _publish_closed_checks(deltas, outbox, f"{folder}/published", as_of)
    if as_of is not None:
        return outbox.read()
    is_open = F.col("checked_at") > moment(watermark)
    pending_keys = checkpoint_to_table(deltas.read().filter(is_open).select(*KEY))
    return outbox.read().union(
        _detect_flag_transitions(deltas.rows_matching(pending_keys)).filter(is_open)
    )


def _get_first_arrivals(lines: DataFrame) -> DataFrame:
    side_filters = {"feed_at": is_feed(), "facts_at": ~is_feed()}
    agg_exprs = (
        F.min(F.when(condition, F.col("arrived_at"))).alias(name)
        for name, condition in side_filters.items()
    )
    return lines.groupBy(*KEY).agg(*agg_exprs)


def _order_sides_by_arrival(arrivals: DataFrame) -> DataFrame:
    feed_at = F.col("feed_at")
    facts_at = F.col("facts_at")
    feed_is_first = facts_at.isNull() | (feed_at <= facts_at)
    return arrivals.select(
        *KEY,
        F.when(feed_is_first, rules.FEED)
        .otherwise(rules.WAREHOUSE)
        .alias("first_side"),
        F.least(feed_at, facts_at).alias("first_seen_at"),
        F.when(feed_is_first, facts_at).otherwise(feed_at).alias("counterpart_at"),
    )


def _compute_check_deltas(lines: DataFrame) -> DataFrame:
    """Compute the change in each key's metric differences at each daily check."""
    checked_at = next_at_hour(F.col("arrived_at"), rules.CHECK_HOUR).alias("checked_at")
    agg_exprs = [
        total(signed_metric(metric)).alias(name)
        for metric, name in zip(rules.METRICS, BY_KEY.differences)
    ]
    return lines.groupBy(*KEY, checked_at).agg(*agg_exprs)


def _publish_closed_checks(
    deltas: VersionedTable,
    outbox: VersionedTable,
    watermark_path: str,
    as_of: datetime | None,
) -> datetime:
    """Recompute transitions for keys with changed or newly closed checks; return the watermark."""
    watermark_table = VersionedTable(
        deltas.spark, watermark_path, StructType.fromDDL(_WATERMARK_SCHEMA)
    )
    prev_version, prev_watermark = watermark_table.read().first() or (-1, datetime.min)
    changed = deltas.rows_changed_after(prev_version)
    if as_of is None:
        (latest_check,) = changed.agg(F.max("checked_at")).first()
        as_of = latest_check - timedelta(days=1) if latest_check else prev_watermark
    watermark = max(prev_watermark, to_naive_utc(as_of))
    if (deltas.last_version(), watermark) != (prev_version, prev_watermark):
        is_closed = F.col("checked_at") <= moment(watermark)
        newly_closed = deltas.read().filter(
            is_closed & (F.col("checked_at") > moment(prev_watermark))
        )
        affected_keys = checkpoint_to_table(
            changed.union(newly_closed).filter(is_closed).select(*KEY).distinct()
        )
        transitions = _detect_flag_transitions(
            deltas.rows_matching(affected_keys)
        ).filter(is_closed)
        outbox.revise(affected_keys, transitions, outbox.last_version() + 1)
        watermark_columns = {
            "version": F.lit(deltas.last_version()).cast("bigint"),
            "closed": moment(watermark),
        }
        watermark_table.replace(
            deltas.spark.range(0, 1, numPartitions=1).withColumns(watermark_columns)
        )
    return watermark


def _detect_flag_transitions(deltas: DataFrame) -> DataFrame:
    key_window = Window.partitionBy(*KEY).orderBy("checked_at")
    return (
        deltas.withColumns(
            {name: F.sum(name).over(key_window) for name in BY_KEY.differences}
        )
        .withColumn(FLAG, BY_KEY.flag())
        .withColumn("flag_before", F.lag(FLAG, default=0).over(key_window))
        .filter(F.col(FLAG) != F.col("flag_before"))
        .select(
            *_CHECK_KEY,
            F.when(is_mismatch(), "opened").otherwise("closed").alias("transition"),
            "revenue_diff",
        )
    )
