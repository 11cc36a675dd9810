"""Utilities for Hadoop file system paths and the shared folder for intermediate data."""

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tieout-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, so the job can resume, or a new path in the shared folder."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/{job_name}-{_unique_name()}"


def checkpoint_to_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder so it survives executor loss.

    Unlike an RDD checkpoint, a table provides accurate size statistics and supports column pruning.
    The table is partitioned by ``partition_by``; those columns may move to the end of the schema.
    """
    spark = df.sparkSession
    path = f"{get_shared_folder(spark)}/checkpoint-{_unique_name()}"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and can eliminate from joins."""
    return spark.createDataFrame([], schema.toNullable()).limit(0)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    paths = [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def write_attempt(writer: DataFrameWriter, folder: str, name: str) -> None:
    """Write Parquet to a new ``<name>-<unique>`` folder, with a ``_SUCCESS`` marker when done."""
    marker_writer = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    marker_writer.parquet(f"{folder}/{name}-{_unique_name()}")


def list_completed_attempts(
    spark: SparkSession, folder: str, name: str = "*"
) -> list[str]:
    """Return the sorted names of the folders successfully written by ``write_attempt``."""
    return [
        path.partition("/")[0]
        for path in glob_paths(spark, folder, f"{name}-*/_SUCCESS")
    ]


def _unique_name() -> str:
    """Generate a unique name so that an attempt never has to clean up another's output."""
    return uuid.uuid4().hex


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
