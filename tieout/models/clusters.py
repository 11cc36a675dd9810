"""Cluster hotels with similar mismatch patterns to help identify a common fix per cluster."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.compare import is_mismatch
from tieout.plans.lines import is_feed_only, is_warehouse_only, reconcile_by_key
from tieout.plans.rules import HOTEL_KEY
from tieout.storage import checkpoint_to_table


def hotel_mismatch_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    num_clusters: int = 4,
    min_keys: int = 10,
    seed: int = 0
) -> DataFrame:
    """Cluster hotels by their shares of feed-only, warehouse-only and two-sided mismatches."""
    share_conditions = {
        "feed_only_share": is_feed_only(),
        "warehouse_only_share": is_warehouse_only(),
        "two_sided_share": ~is_feed_only() & ~is_warehouse_only(),
    }
    shares = [
        F.avg((is_mismatch() & cond).cast("int")).alias(name)
        for name, cond in share_conditions.items()
    ]
    features_df = checkpoint_to_table(
        reconcile_by_key(spark, data_dir)
        .groupBy(*HOTEL_KEY)
        .agg(F.count("*").alias("num_keys"), *shares)
        .filter(F.col("num_keys") >= min_keys)
        .withColumn("features", array_to_vector(F.array(*share_conditions)))
    )
    # K-means requires at least two distinct points.
    if len(features_df.select(*share_conditions).distinct().take(2)) < 2:
        clustered_df = features_df.withColumn("cluster_id", F.lit(0))
    else:
        kmeans = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id")
        clustered_df = kmeans.fit(features_df).transform(features_df)
    return clustered_df.select(*HOTEL_KEY, *share_conditions, "cluster_id")
