"""Write tables with Hive-style partition directories."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from tieout import storage
from tieout.session import session_settings

# Opening files dominates the cost of small partitions, so avoid coalescing them all into one task.
_SMALL_TASK_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# Spark's directory name for a null partition value.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


@contextmanager
def arranged_by(rows: DataFrame, partition_by: Sequence[str]) -> Iterator[DataFrame]:
    """Yield ``rows`` rebalanced so a small partition gets one file and a large one many tasks."""
    with session_settings(
        rows.sparkSession, _SMALL_TASK_SETTINGS if partition_by else {}
    ):
        yield rows.hint("rebalance", *partition_by) if partition_by else rows


def collect_partition_names(
    partitions: DataFrame, partition_by: Sequence[str]
) -> set[str]:
    """Collect partition directory names, such as ``site_id=7/date=2024-01-31``.

    Intended for ID, date or formatted timestamp columns. Only names are collected to the driver,
    and there are fewer of them than Spark lists when it opens the table.
    """
    return {
        name
        for (name,) in partitions.select(_partition_path(partition_by))
        .distinct()
        .collect()
    }


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    scope: DataFrame,
    file_format: str = "parquet",
    options: Mapping[str, object] | None = None,
    create_empty: bool = False,
) -> None:
    """Overwrite the partitions listed in ``scope`` with ``rows``, leaving the others unchanged.

    Spark's dynamic partition overwrite stages new files, then replaces only the partitions that
    received rows. An in-scope partition that received none would keep stale data, so it is
    overwritten as empty. With ``create_empty``, missing in-scope partitions are also created empty.
    """

    def build_writer(df: DataFrame) -> DataFrameWriter:
        return df.write.format(file_format).mode("overwrite").options(**(options or {}))

    target_partitions = collect_partition_names(scope, partition_by)
    if not create_empty:
        pattern = "/".join(f"{column}=*" for column in partition_by)
        target_partitions &= set(storage.glob_paths(rows.sparkSession, path, pattern))

    observation = Observation()
    partition_names = F.collect_set(_partition_path(partition_by)).alias("names")
    partition_writer = build_writer(
        rows.observe(observation, partition_names) if target_partitions else rows
    )
    partition_writer.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).save(path)
    if target_partitions:
        empty_df = storage.empty_table(
            rows.sparkSession, rows.drop(*partition_by).schema
        )
        for partition in target_partitions.difference(observation.get.get("names", ())):
            build_writer(empty_df).save(f"{path}/{partition}")


def _partition_path(partition_by: Sequence[str]) -> Column:
    values = [
        F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION_NAME))
        for name in partition_by
    ]
    return F.format_string("/".join(f"{name}=%s" for name in partition_by), *values)
