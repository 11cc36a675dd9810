"""Key salting for skewed joins between a stream and a dimension table.

Batch jobs handle skew with adaptive query execution (AQE), which streaming plans cannot rely on.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SAMPLED_FILES = 64


def find_hot_keys(df: DataFrame, key: str, min_frequency: float = 0.01) -> list:
    """Estimate the keys that account for at least ``min_frequency`` of a Parquet table's rows.

    Returns at most ``1 / min_frequency`` values and may include false positives. Sampling files
    is safe because the choice of hot keys only affects a join's performance, never its result.
    """
    files = sorted(df.inputFiles())
    if not files:
        return []
    sampled_files = files[:: max(1, len(files) // _SAMPLED_FILES)]
    keys_df = df.sparkSession.read.schema(df.select(key).schema).parquet(*sampled_files)
    return keys_df.dropna().freqItems([key], min_frequency).first()[0]


def salted_join(
    df: DataFrame, dimension_df: DataFrame, key: str, hot_keys: Sequence
) -> DataFrame:
    """Inner join on ``key``, salting ``hot_keys`` and replicating their dimension rows per salt."""
    if not hot_keys:
        return df.join(dimension_df, key)
    num_salts = F.when(
        F.col(key).isin(*hot_keys), df.sparkSession.sparkContext.defaultParallelism
    )
    num_salts = num_salts.otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated_df = dimension_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")
