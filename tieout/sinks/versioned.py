"""A keyed Parquet table with atomic, idempotent upserts.

Each version is a directory of changed rows, committed once Spark writes its ``_SUCCESS`` marker.
Partial writes are never read, and writing an existing version is a no-op. Files are never deleted
or overwritten, so reads are safe during a write. Versions older than the latest ``full`` snapshot,
or than a partition's latest ``merged`` (compacted) version, can be expired. Concurrent writers are
not supported.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout import storage
from tieout.functions.logic import all_of
from tieout.sinks.partitions import arranged_by, collect_partition_names


def sum_with_stored(*columns: str) -> dict[str, Column]:
    """Build ``VersionedTable.merge`` updates that add to stored values; null if both are null."""
    pairs = {name: (F.col(name), F.col(f"stored.{name}")) for name in columns}
    return {name: F.coalesce(new + old, new, old) for name, (new, old) in pairs.items()}


def least_with_stored(*columns: str) -> dict[str, Column]:
    """Build merge updates that keep the minimum of the incoming and stored values."""
    return {name: F.least(name, f"stored.{name}") for name in columns}


def greatest_with_stored(*columns: str) -> dict[str, Column]:
    """Build merge updates that keep the maximum of the incoming and stored values."""
    return {name: F.greatest(name, f"stored.{name}") for name in columns}


class _PartitionVersion(NamedTuple):
    """The directory holding one partition's data for one table version."""

    number: int
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """A table at ``path`` with one current row per key. ``keys`` use null-safe equality.

    ``partition_by`` lists ID or date columns that are immutable for a given key, so an upsert reads
    and writes only the affected partitions. A partition is compacted into a single directory once
    it spans ``max_versions`` directories.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    max_versions: int = 32
    partition_by: Sequence[str] = ()

    def last_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        version_dirs = storage.list_completed_attempts(self.spark, self.path)
        return int(version_dirs[-1].partition("-")[0]) if version_dirs else -1

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current(self._live_parts().values())

    def rows_changed_after(self, version: int) -> DataFrame:
        """Return the current rows that were written after ``version``."""
        partitions = self._live_parts().values()
        newer = [[v for v in versions if v.number > version] for versions in partitions]
        return self._newest(
            self._load(newer).filter(F.col("_version") > version)
        ).select(self._names)

    def rows_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match a row of ``lookup_df``.

        ``lookup_df`` should be materialized. It must contain the partition columns and may contain
        any of the key columns.
        """
        partitions = self._live_parts()
        if self.partition_by and partitions:
            requested = collect_partition_names(
                self._with_folders(lookup_df), self._folder_columns
            )
            partitions = {
                name: partitions[name] for name in sorted(requested & partitions.keys())
            }
        return self._current(partitions.values(), lookup_df)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Write ``rows`` as a full snapshot at ``version``, which defaults to the next version."""
        last_version = self.last_version()
        version = last_version + 1 if version is None else version
        if version > last_version:
            self._write(self._stamp(rows, version), version, "full")

    def replace_if_changed(self, rows: DataFrame) -> None:
        """Write ``rows`` as a full snapshot unless they equal the table's current contents."""
        if self.last_version() >= 0:
            rows = storage.checkpoint_to_table(rows.select(self._names))
            stored_df = self.read()
            if (
                rows.count() == stored_df.count()
                and rows.exceptAll(stored_df).isEmpty()
            ):
                return
        self.replace(rows)

    def upsert(
        self, rows: DataFrame, version: int, removed: Column | None = None
    ) -> None:
        """Insert or update ``rows``, deleting the keys of rows where ``removed`` is true."""
        last_version = self.last_version()
        changes_df = self._stamp(rows, version, removed)
        if last_version < 0:
            self.replace(changes_df.filter(~F.col("_removed")), version)
        elif version > last_version:
            self._write(changes_df, version, "changes")
            to_compact = [
                versions
                for versions in self._live_parts().values()
                if len(versions) >= self.max_versions
            ]
            if to_compact:
                self._write(self._newest(self._load(to_compact)), version, "merged")

    def merge(
        self, rows: DataFrame, version: int, updates: Mapping[str, Column]
    ) -> None:
        """Upsert ``rows`` after applying the column expressions in ``updates``.

        Expressions can reference the existing row as the struct ``stored``, null for a new key.
        """
        last_version = self.last_version()
        if version <= last_version:
            return
        if last_version < 0:
            joined_df = rows.withColumn("stored", F.lit(None).cast(self.schema))
        else:
            rows = storage.checkpoint_to_table(rows)
            matched_df = self.rows_matching(rows.select(self._identity))
            stored_df = matched_df.select(
                *self.keys, F.struct(*self._names).alias("stored")
            )
            joined_df = _null_safe_join(rows, stored_df, self.keys, "left").select(
                "own.*", "stored"
            )
        self.upsert(joined_df.withColumns(dict(updates)), version)

    def revise(self, lookup_df: DataFrame, rows: DataFrame, version: int) -> None:
        """Replace the rows matching ``lookup_df`` with ``rows``, writing only the differences."""
        if self.last_version() < 0:
            self.replace(rows, version)
            return
        rows = storage.checkpoint_to_table(rows.select(self._names))
        stored_df = self.rows_matching(lookup_df)
        deleted_keys_df = stored_df.select(self._identity).subtract(
            rows.select(self._identity)
        )
        tombstones_df = deleted_keys_df.withColumn("_gone", F.lit(True))
        changes_df = rows.subtract(stored_df).unionByName(
            tombstones_df, allowMissingColumns=True
        )
        self.upsert(changes_df, version, F.col("_gone"))

    @property
    def _names(self) -> list[str]:
        return self.schema.names

    @property
    def _identity(self) -> list[str]:
        return list(dict.fromkeys([*self.partition_by, *self.keys]))

    @property
    def _folder_columns(self) -> list[str]:
        return [f"by_{name}" for name in self.partition_by]

    def _with_folders(self, rows: DataFrame) -> DataFrame:
        """Add copies of the partition columns to use in directory names.

        The originals stay in the data files, so one scan can read any set of directories.
        """
        return rows.withColumns(
            dict(zip(self._folder_columns, map(F.col, self.partition_by)))
        )

    def _live_parts(self) -> dict[str, list[_PartitionVersion]]:
        """Return the active versions of each partition, oldest first."""
        partitions_by_dir = defaultdict(list)
        pattern = "/".join(["*", *(f"{name}=*" for name in self._folder_columns)])
        for relative_path in storage.glob_paths(self.spark, self.path, pattern):
            version_dir, _, partition = relative_path.partition("/")
            partitions_by_dir[version_dir].append(partition)
        active: dict[str, list[_PartitionVersion]] = {}
        for version_dir in storage.list_completed_attempts(self.spark, self.path):
            version, kind, _ = version_dir.split("-")
            if kind == "full":
                active = {}
            for name in partitions_by_dir[version_dir]:
                previous = [] if kind == "merged" else active.get(name, [])
                active[name] = [
                    *previous,
                    _PartitionVersion(
                        int(version), f"{self.path}/{version_dir}/{name}"
                    ),
                ]
        return active

    def _load(self, partitions: Iterable[list[_PartitionVersion]]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_version", "long")
            .add("_removed", "boolean")
        )
        paths = [v.folder for versions in partitions for v in versions]
        if not paths:
            return storage.empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _current(
        self,
        partitions: Iterable[list[_PartitionVersion]],
        lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, shuffling only multi-version partitions to deduplicate them."""
        single_version_df, multi_version_df = (
            self._load(
                versions
                for versions in partitions
                if (len(versions) > 1) == is_multi_version
            )
            for is_multi_version in (False, True)
        )
        if lookup_df is not None:
            single_version_df, multi_version_df = (
                _null_safe_join(df, lookup_df, lookup_df.columns, "semi")
                for df in (single_version_df, multi_version_df)
            )
        return (
            single_version_df.filter(~F.col("_removed"))
            .union(self._newest(multi_version_df))
            .select(self._names)
        )

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        ranked_df = stored_df.withColumn("_age", F.row_number().over(latest_first))
        return ranked_df.filter((F.col("_age") == 1) & ~F.col("_removed")).drop("_age")

    def _stamp(
        self, rows: DataFrame, version: int, removed: Column | None = None
    ) -> DataFrame:
        removed = F.lit(False) if removed is None else removed.eqNullSafe(True)
        version_col = F.lit(version).cast("long")
        return rows.select(
            *self._names, version_col.alias("_version"), removed.alias("_removed")
        )

    def _write(self, versioned_df: DataFrame, version: int, kind: str) -> None:
        with arranged_by(
            self._with_folders(versioned_df), self._folder_columns
        ) as output_df:
            writer = output_df.write.partitionBy(*self._folder_columns)
            storage.write_attempt(writer, self.path, f"{version:012d}-{kind}")


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    condition = all_of(
        F.col(f"own.{key}").eqNullSafe(F.col(f"other.{key}")) for key in keys
    )
    return left_df.alias("own").join(right_df.alias("other"), condition, how)
