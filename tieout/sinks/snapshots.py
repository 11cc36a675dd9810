"""CSV comparison snapshots, partitioned by site and run: ``site_id=<site>/dt=<timestamp>``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout import storage
from tieout.session import session_settings
from tieout.sinks.parquet import append_once, filter_new_rows, read_table
from tieout.sinks.partitions import overwrite_partitions, collect_partition_names

TIMESTAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"
SNAPSHOT_KEY = ("site_id", "dt")

# Escape quotes by doubling them, and preserve whitespace and line breaks within fields.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable on read, so keep them small.
_ROWS_PER_FILE = 1_000_000
# CSV writers use little memory, so each task keeps one open per snapshot to avoid sorting its rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "200"}


@dataclass(frozen=True)
class SnapshotStore:
    """Stores snapshots under ``folder`` and tracks their locations in a manifest.

    A snapshot is added to the manifest after its files are committed, and only snapshots in the
    manifest are read. Null and ``''`` are both written as an empty field. Without a header, all
    fields are quoted so that a leading U+FEFF is not mistaken for a byte order mark.
    """

    spark: SparkSession
    folder: str
    header: bool = True

    def location(self, site_id: Column, timestamp: Column) -> Column:
        """Return the snapshot directory for a site and run timestamp."""
        return F.format_string(
            "%s/site_id=%d/dt=%s", F.lit(self.folder), site_id, timestamp
        )

    def manifest(self) -> DataFrame:
        """Return one row per committed snapshot, with ``site_id``, ``dt`` and ``path``."""
        return read_table(
            self.spark, self._manifest, "site_id bigint, dt string, path string"
        )

    def unfinished(self, snapshots: DataFrame) -> DataFrame:
        """Return the rows whose (``site_id``, ``dt``) key is not in the manifest."""
        return filter_new_rows(snapshots, self._manifest, SNAPSHOT_KEY)

    def write_one(self, rows: DataFrame, site_id: int, timestamp: str) -> str:
        """Write or overwrite one snapshot, even if empty, and return its directory."""
        path = f"{self.folder}/site_id={site_id}/dt={timestamp}"
        rows.write.mode("overwrite").options(**self._write_options).csv(path)
        key_columns = {"site_id": F.lit(site_id).cast("bigint"), "dt": F.lit(timestamp)}
        self._record(self.spark.range(0, 1, numPartitions=1).withColumns(key_columns))
        return path

    def write_many(self, rows: DataFrame, snapshots: DataFrame) -> None:
        """Write or overwrite multiple snapshots in one job, partitioned by ``site_id`` and ``dt``.

        ``snapshots`` lists every snapshot to write, including empty ones, which get only a header.
        """
        write_kwargs = {
            "file_format": "csv",
            "options": self._write_options,
            "create_empty": True,
        }
        with session_settings(self.spark, _CONCURRENT_WRITER_SETTINGS):
            overwrite_partitions(
                rows, self.folder, SNAPSHOT_KEY, snapshots, **write_kwargs
            )
        self._record(snapshots)

    def read(
        self, schema: StructType | str, snapshots: DataFrame | None = None
    ) -> DataFrame:
        """Read all committed snapshots, or only those listed in ``snapshots``.

        The result contains ``site_id``, ``dt`` and the columns in ``schema``.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        manifest = self.manifest()
        if snapshots is not None:
            manifest = manifest.join(snapshots, list(SNAPSHOT_KEY), "semi")
        committed = collect_partition_names(manifest, SNAPSHOT_KEY)
        existing = storage.glob_paths(self.spark, self.folder, "site_id=*/dt=*")
        folders = [f"{self.folder}/{name}" for name in existing if name in committed]
        read_schema = (
            StructType(list(schema)).add("site_id", "long").add("dt", "string")
        )
        reader = self.spark.read.schema(read_schema).options(
            **_CSV_OPTIONS,
            basePath=self.folder,
            header=self.header,
            multiLine=True,
            mode="FAILFAST",
        )
        rows = (
            reader.csv(folders)
            if folders
            else storage.empty_table(self.spark, read_schema)
        )
        return rows.select(*SNAPSHOT_KEY, *schema.names).fillna("", schema.names)

    @property
    def _manifest(self) -> str:
        return f"{self.folder}_manifest"

    @property
    def _write_options(self) -> dict[str, object]:
        file_options = {
            "header": self.header,
            "emptyValue": "",
            "maxRecordsPerFile": _ROWS_PER_FILE,
        }
        return {**_CSV_OPTIONS, **file_options, "quoteAll": not self.header}

    def _record(self, snapshots: DataFrame) -> None:
        path = self.location(F.col("site_id"), F.col("dt")).alias("path")
        append_once(snapshots.select(*SNAPSHOT_KEY, path), self._manifest, SNAPSHOT_KEY)
