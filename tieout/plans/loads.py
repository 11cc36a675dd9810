"""Incrementally update a stored comparison by upserting newly delivered lines."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import DateRange, moment
from tieout.plans.lines import cleaned_lines_of, compare_by_key, comparison_updates
from tieout.plans.rules import BY_KEY, KEY
from tieout.sinks.parquet import save_or_validate_settings
from tieout.sinks.versioned import (
    VersionedTable,
    greatest_with_stored,
    least_with_stored,
)
from tieout.sources.deliveries import Delivery, DeliveryLog
from tieout.sources.tables import Tables
from tieout.storage import checkpoint_to_table, resolve_output_folder

LOAD_BOUNDS = (datetime(2024, 2, 1), datetime(2024, 2, 15), datetime(2024, 3, 1))


def comparison_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    load_bounds: Sequence[datetime] = LOAD_BOUNDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert each load of new lines into the stored comparison table and return that table.

    Each call ingests all unprocessed source files, so late-arriving lines are included regardless
    of their timestamp. ``load_bounds`` splits the lines into loads by arrival time. Each load is
    applied atomically and exactly once to the affected date partitions, and a restart resumes at
    the first incomplete load. If a file or an entire table was rewritten, its dates are
    recomputed instead.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "loads")
    save_or_validate_settings(
        spark, f"{folder}/load_settings", load_bounds=list(map(str, load_bounds))
    )
    schema = _compare_loads(_read_lines_with_load_number(tables, load_bounds)).schema
    table = VersionedTable(
        spark, f"{folder}/loaded_comparison", schema, KEY, partition_by=["date"]
    )
    log = DeliveryLog(tables, f"{folder}/loaded_files")

    def apply_pending_delivery() -> None:
        """Apply the latest delivery unless it is already fully committed.

        Each delivery reserves one version number per load and always writes its final version.
        """
        final_version = (log.last_number() + 1) * (len(load_bounds) + 1)
        if log.last_number() >= 0 and table.last_version() < final_version:
            delivery = log.open(log.last_files())
            if delivery.rewrites:
                _restate_days(table, tables, delivery, load_bounds, final_version)
            else:
                _apply_loads(table, delivery, load_bounds, final_version)

    apply_pending_delivery()
    if not (new_files := log.new_files()).isEmpty():
        log.record(new_files)
        apply_pending_delivery()
    return table.read()


def apply_load(table: VersionedTable, totals: DataFrame, version: int) -> None:
    """Upsert a load's totals by key, unless this version has already been applied."""
    load_updates = least_with_stored("first_load") | greatest_with_stored("last_load")
    table.merge(totals, version, comparison_updates() | load_updates)


def _apply_loads(
    table: VersionedTable,
    delivery: Delivery,
    bounds: Sequence[datetime],
    final_version: int,
) -> None:
    totals = checkpoint_to_table(
        _compare_loads(_read_lines_with_load_number(delivery, bounds), "load")
    )
    last_load = len(bounds) + 1
    non_empty_loads = {load for (load,) in totals.select("load").distinct().collect()}
    for load in sorted(non_empty_loads | {last_load}):
        load_totals = totals.filter(F.col("load") == load).drop("load")
        apply_load(table, load_totals, final_version - last_load + load)


def _restate_days(
    table: VersionedTable,
    tables: Tables,
    delivery: Delivery,
    bounds: Sequence[datetime],
    version: int,
) -> None:
    dates = checkpoint_to_table(cleaned_lines_of(delivery).select("date").distinct())
    lines = _read_lines_with_load_number(
        tables, bounds, DateRange.spanning(dates)
    ).join(dates, "date", "semi")
    table.revise(dates, _compare_loads(lines), version)


def _read_lines_with_load_number(
    tables: Tables, bounds: Sequence[datetime], dates: DateRange | None = None
) -> DataFrame:
    bounds_reached = (
        (F.col("arrived_at") >= moment(bound)).cast("int") for bound in bounds
    )
    return cleaned_lines_of(tables, dates).withColumn(
        "load", sum(bounds_reached, F.lit(1))
    )


def _compare_loads(lines: DataFrame, *extra_keys: str) -> DataFrame:
    load_aggregates = F.min("load").alias("first_load"), F.max("load").alias(
        "last_load"
    )
    return compare_by_key(lines, *load_aggregates, spec=BY_KEY.per(*extra_keys))
