"""Reads and idempotent writes for plain Parquet tables."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout import storage
from tieout.sinks.partitions import arranged_by, overwrite_partitions


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the table, or return an empty DataFrame if it does not exist yet."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not storage.exists(spark, path):
        return storage.empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def filter_new_rows(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in the table yet. Keys must be non-null."""
    if not storage.exists(rows.sparkSession, path):
        return rows
    existing_keys = read_table(rows.sparkSession, path, rows.select(*keys).schema)
    return rows.join(existing_keys, list(keys), "left_anti")


def append_once(
    rows: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the rows with new keys and return the full table.

    Keys uniquely identify rows, so a partially completed append is finished by the next call.
    """
    filter_new_rows(rows, path, keys).write.mode("append").partitionBy(
        *partition_by
    ).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def save_or_validate_settings(
    spark: SparkSession, path: str, **settings: object
) -> None:
    """Save the settings that affect a job's results, or raise if it resumes with different values.

    Settings are stored in plain text, so they must not contain secrets.
    """
    serialized = {name: repr(value) for name, value in settings.items()}
    if folders := storage.list_completed_attempts(spark, path):
        stored = json.loads(spark.read.parquet(f"{path}/{folders[0]}").first().settings)
        if changed := [
            name for name, text in serialized.items() if stored.get(name) != text
        ]:
            raise ValueError(
                f"this output was begun with another {' and '.join(changed)}"
            )
    else:
        settings_df = spark.range(0, 1, numPartitions=1).select(
            F.lit(json.dumps(serialized)).alias("settings")
        )
        storage.write_attempt(settings_df.write, path, "settings")


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], scope: DataFrame
) -> DataFrame:
    """Overwrite the partitions listed in ``scope`` and return the full table."""
    with arranged_by(rows, partition_by) as rebalanced:
        overwrite_partitions(rebalanced, path, partition_by, scope)
    return read_table(rows.sparkSession, path, rows.schema)
