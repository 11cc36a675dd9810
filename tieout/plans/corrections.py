"""Generate adjustment facts from mismatches to reconcile the warehouse with the feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.functions.logic import any_of, is_false_or_null, first_matching_label
from tieout.functions.numbers import zero_if_null
from tieout.operators.compare import is_mismatch
from tieout.plans import rules
from tieout.plans.lines import cleaned_lines_of, compare_by_key
from tieout.plans.rules import BY_KEY, KEY, METRICS
from tieout.plans.warehouse import (
    GROUP,
    StarSchema,
    filter_hotels_in_scope,
    fact_lines,
    fact_totals,
)
from tieout.sinks.versioned import VersionedTable
from tieout.sources.tables import SCHEMAS, Tables
from tieout.storage import checkpoint_to_table, resolve_output_folder

FUNDING_SOURCE = "adjustment"

_ID_COLUMNS = ["hotel_key", "enterprise_channel_id", "enterprise_sub_channel_id"]
_AMOUNT_COLUMNS = [
    column for column, metric in rules.FACT_METRICS.items() if metric in METRICS
]


def correction_journal(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Book an adjustment fact for each mismatch, or quarantine the mismatch with a reason.

    Booked rows are written to ``adjusting_facts`` in the fact table schema, and the rest to
    ``unbooked_mismatches`` with their ``status``. Both tables reflect the current source data, so
    reruns are idempotent. The job fails if a booked key would still mismatch.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "corrections")
    schema = StructType.fromDDL(SCHEMAS["property_facts"])
    journal = checkpoint_to_table(_build_journal(tables, schema))
    booked_df, unbooked_df = (
        journal.filter(f"status {op} 'booked'") for op in ("=", "!=")
    )

    facts = booked_df.withColumns(
        {
            "fact_date": F.col("date"),
            "funding_source": F.lit(FUNDING_SOURCE),
            "consumed_revenue": F.lit(None),
        }
    ).select([F.col(field.name).cast(field.dataType) for field in schema])
    adjustments_table = VersionedTable(spark, f"{folder}/adjusting_facts", schema)
    adjustments_table.replace_if_changed(facts)
    quarantine_table = VersionedTable(
        spark, f"{folder}/unbooked_mismatches", unbooked_df.schema
    )
    quarantine_table.replace_if_changed(unbooked_df)
    validate_adjustments(tables, booked_df, adjustments_table.read())
    return journal.drop("loaded_at")


def validate_adjustments(
    tables: Tables, booked_df: DataFrame, adjustments: DataFrame
) -> None:
    """Raise unless the adjustments, read as regular facts, resolve every booked mismatch."""
    lines = fact_lines(replace(StarSchema.read(tables), facts=adjustments))
    actual_totals = fact_totals(
        rules.CLEANUP.apply(lines.join(tables.read("sites"), GROUP)), KEY
    )
    joined_df = booked_df.select(*KEY, F.struct(*_AMOUNT_COLUMNS).alias("wanted")).join(
        actual_totals, list(KEY), "full"
    )
    residuals = [
        zero_if_null(f"wanted.{column}") - zero_if_null(metric)
        for column, metric in zip(_AMOUNT_COLUMNS, METRICS)
    ]
    if num_mismatches := joined_df.filter(~BY_KEY.agrees(residuals)).count():
        raise ValueError(
            f"{num_mismatches} keys would still mismatch after their adjustment"
        )


def _build_journal(tables: Tables, fact_schema: StructType) -> DataFrame:
    """Build a journal entry per mismatch, with its latest line's arrival time as ``loaded_at``."""
    star = StarSchema.read(tables)
    sites = tables.read("sites")
    mismatches = (
        compare_by_key(cleaned_lines_of(tables), F.max("arrived_at").alias("loaded_at"))
        .filter(is_mismatch())
        .withColumnsRenamed(dict(zip(BY_KEY.differences, _AMOUNT_COLUMNS)))
        .join(sites, "site_id")
        .join(sites.groupBy(GROUP).agg(F.count("*").alias("num_sites")), GROUP)
    )
    channels = star.channels.withColumnRenamed("channel_name", "channelName")
    sub_channels = star.sub_channels.withColumnRenamed(
        "sub_channel_name", "subChannelName"
    )
    lookups = [
        (filter_hotels_in_scope(star.hotels, attributes=()), ["hotelCode"]),
        (channels, ["channelName", GROUP]),
        (sub_channels, ["subChannelName", "enterprise_channel_id"]),
    ]
    for id_col, (dimension_df, join_keys) in zip(_ID_COLUMNS, lookups):
        cleaned_df = rules.CLEANUP.apply(dimension_df).filter(F.col(join_keys[0]) != "")
        min_ids = cleaned_df.groupBy(join_keys).agg(F.min(id_col).alias(id_col))
        # Materialize the IDs so the join reads a plain table and AQE can split skewed hotel keys.
        mismatches = mismatches.join(checkpoint_to_table(min_ids), join_keys, "left")

    cast_failures = (
        is_false_or_null(F.col(c).try_cast(fact_schema[c].dataType) == F.col(c))
        for c in _AMOUNT_COLUMNS
    )
    rejection_rules = [
        ("shared_group", F.col("num_sites") > 1),
        *zip(("no_hotel", "no_channel", "no_sub_channel"), map(F.isnull, _ID_COLUMNS)),
        ("bad_amount", any_of(cast_failures)),
    ]
    status = first_matching_label(rejection_rules, "booked").alias("status")
    return mismatches.select(
        *KEY, GROUP, *_ID_COLUMNS, *_AMOUNT_COLUMNS, status, "loaded_at"
    )
