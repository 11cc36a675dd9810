"""Spark session setup for the CLI, and scoped configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "tieout",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The catch-all hotel is a skewed join key: split its partition even if that adds a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_BYTES_PER_PARTITION = 128 * 2**20
# Above this limit, tracking shuffle blocks costs more than spilling.
MAX_PARTITIONS = 200_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count high enough to avoid spilling, unless already configured.

    Adaptive execution coalesces small partitions, so overestimating is cheap.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        num_partitions = max(
            input_bytes // _BYTES_PER_PARTITION, spark.sparkContext.defaultParallelism
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions", min(num_partitions, MAX_PARTITIONS)
        )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
