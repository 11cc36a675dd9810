"""A landing table for fetched rows that tracks ingested windows, including empty ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout import storage


@dataclass(frozen=True)
class LandingStore:
    """Stores fetched rows and a completion marker per window in a single atomic write.

    A window is a row of non-null key values, and each fetched row includes its window's key.
    """

    spark: SparkSession
    path: str

    def missing(self, windows: DataFrame) -> DataFrame | None:
        """Return the windows not yet ingested, or None if the table exists and has them all."""
        if not self._folders():
            return windows
        markers = self._stored().filter("_is_marker")
        missing = storage.checkpoint_to_table(
            windows.join(markers, windows.columns, "anti")
        )
        return None if missing.isEmpty() else missing

    def land(self, windows: DataFrame, rows: DataFrame) -> None:
        """Write the rows and completion markers for previously missing windows."""
        markers = windows.withColumn("_is_marker", F.lit(True))
        rows = rows.withColumn("_is_marker", F.lit(False))
        rows_with_markers = rows.unionByName(markers, allowMissingColumns=True)
        storage.write_attempt(rows_with_markers.write, self.path, "windows")

    def read(self, windows: DataFrame) -> DataFrame:
        """Read the rows for the given ingested windows."""
        rows = self._stored().filter("NOT _is_marker").drop("_is_marker")
        return rows.join(windows, windows.columns, "semi")

    def _folders(self) -> list[str]:
        return [
            f"{self.path}/{name}"
            for name in storage.list_completed_attempts(self.spark, self.path)
        ]

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(*self._folders())
