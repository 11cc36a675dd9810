"""Run a streaming query over all available files and persist its results to tables.

These jobs never drop late data, so a state store could never evict a key. The streams are
stateless instead: each micro-batch is aggregated independently and merged into the affected date
partitions, using the batch ID as the table version. This makes writes idempotent: a batch replayed
after a restart is skipped if its version is already committed, so no row is counted twice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tieout.sinks.versioned import VersionedTable
from tieout.sources.tables import Tables


@dataclass(frozen=True)
class BatchSize:
    """Per-source micro-batch size limit: ``max_files`` if set, otherwise ``max_bytes``."""

    max_files: int | None = None
    max_bytes: int = 64 * 2**30

    def stream(self, tables: Tables, table: str) -> DataFrame:
        if self.max_files is None:
            return tables.stream(table, maxBytesPerTrigger=self.max_bytes)
        return tables.stream(table, maxFilesPerTrigger=self.max_files)


def process_available_input(
    stream: DataFrame, write_batch: Callable[[DataFrame, int], None], folder: str
) -> None:
    """Process all new input since the checkpoint in ``folder``, then stop the query."""
    writer = stream.writeStream.trigger(availableNow=True).foreachBatch(write_batch)
    query = writer.start(checkpointLocation=f"{folder}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_totals(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    updates: Mapping[str, Column],
    folder: str,
) -> VersionedTable:
    """Upsert each micro-batch's aggregates into the table in ``folder``, partitioned by ``date``.

    ``aggregate`` returns one row per key; the ``updates`` expressions merge it with the stored row.
    """
    spark = stream.sparkSession
    schema = aggregate(stream).schema
    table = VersionedTable(
        spark, f"{folder}/table", schema, keys, partition_by=["date"]
    )
    process_available_input(
        stream,
        lambda batch_df, batch_id: table.merge(aggregate(batch_df), batch_id, updates),
        folder,
    )
    return table
