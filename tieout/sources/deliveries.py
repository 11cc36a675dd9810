"""Discover the feed and fact files that a job has not yet ingested.

Arrival timestamps cannot serve as a watermark because a row may be delivered long after its
timestamp. As with Spark's file streaming source, producers must not move a subset of their existing
rows into files with new names.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.sinks.versioned import VersionedTable
from tieout.sources.tables import SCHEMAS, Tables
from tieout.storage import checkpoint_to_table, empty_table

INCREMENTAL_TABLES = ("feed_rows", "property_facts")

_FILE_KEY = ["table", "name"]
_LOG_SCHEMA = (
    "table string, name string, size bigint, modified bigint, is_rewritten boolean"
)


@dataclass(frozen=True)
class Delivery(Tables):
    """The input tables, with incremental tables restricted to a batch of files.

    ``rewrites`` is true if the files may contain previously delivered rows.
    """

    files: Mapping[str, Sequence[str]]
    rewrites: bool

    def read(self, table: str) -> DataFrame:
        if table not in INCREMENTAL_TABLES:
            return super().read(table)
        paths = [self.path(table) + name for name in self.files.get(table, ())]
        if not paths:
            return empty_table(self.spark, StructType.fromDDL(SCHEMAS[table]))
        if paths == [self.path(table)]:
            return super().read(table)
        reader = self.spark.read.schema(SCHEMAS[table]).option(
            "basePath", self.path(table)
        )
        return reader.parquet(*paths)


class DeliveryLog:
    """Tracks a job's ingested files by name, size and modification time, in numbered deliveries."""

    def __init__(self, tables: Tables, path: str):
        self._tables = tables
        self._log = VersionedTable(
            tables.spark, path, StructType.fromDDL(_LOG_SCHEMA), _FILE_KEY
        )

    def last_number(self) -> int:
        """Return the latest recorded delivery number, or -1 if there is none."""
        return self._log.last_version()

    def last_files(self) -> DataFrame:
        """Return the files in the latest recorded delivery."""
        return self._log.rows_changed_after(self.last_number() - 1)

    def new_files(self) -> DataFrame:
        """List files that are new or modified since they were recorded, without opening them.

        ``is_rewritten`` is true if the file name is already in the log, or if all of the table's
        recorded files have been removed or modified.
        """
        feed_files_df, fact_files_df = map(self._listing, INCREMENTAL_TABLES)
        recorded_df = self._log.read().select(
            *_FILE_KEY, F.struct("size", "modified").alias("known")
        )
        is_unchanged = F.col("known").eqNullSafe(F.struct("size", "modified"))
        joined_df = feed_files_df.union(fact_files_df).join(
            recorded_df, _FILE_KEY, "full"
        )
        is_replaced = (F.count("known") > 0) & ~F.bool_or(is_unchanged)
        is_rewritten = F.isnotnull("known") | F.col("is_replaced")
        return checkpoint_to_table(
            joined_df.filter(F.isnotnull("size") & ~is_unchanged)
            .join(
                joined_df.groupBy("table").agg(is_replaced.alias("is_replaced")),
                "table",
            )
            .select(*feed_files_df.columns, is_rewritten.alias("is_rewritten"))
        )

    def record(self, files_df: DataFrame) -> None:
        """Record the files as the next delivery."""
        self._log.upsert(files_df, self.last_number() + 1)

    def open(self, files_df: DataFrame) -> Delivery:
        """Return a ``Delivery`` that reads the given files.

        File names are collected to the driver, as they are in Spark's own file listing.
        """
        file_rows = files_df.select(*_FILE_KEY, "is_rewritten").collect()
        files_by_table = {
            table: [row.name for row in file_rows if row.table == table]
            for table in INCREMENTAL_TABLES
        }
        tables = self._tables
        has_rewrites = any(row.is_rewritten for row in file_rows)
        return Delivery(
            tables.spark,
            tables.folder,
            files_by_table,
            has_rewrites,
            names=tables.names,
        )

    def _listing(self, table: str) -> DataFrame:
        path = self._tables.path(table)
        files_df = self._tables.spark.read.format("binaryFile").load(path)
        relative_path_pattern = rf"/\Q{path.rpartition('/')[2]}\E((?:/.*)?)\z"
        return files_df.select(
            F.lit(table).alias("table"),
            F.regexp_extract("path", relative_path_pattern, 1).alias("name"),
            F.col("length").alias("size"),
            F.unix_micros("modificationTime").alias("modified"),
        )
