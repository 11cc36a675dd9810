"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tieout.sources.tables import Tables


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<table>.parquet``, a file or directory in ``data_dir``."""
    return spark.read.parquet(Tables(spark, data_dir).path(table))
