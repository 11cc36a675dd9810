"""Id-based deduplication and filtering helpers for operators that compare rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.storage import checkpoint_to_table

# About 100 MB as a broadcast hash table.
MAX_BROADCAST_IDS = 4_000_000


def deduplicate_by_id(rows: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Drop rows with a null id and keep the row with the minimum ``order_by`` value for each id.

    Checks the id column first to avoid shuffling wide rows when there are no duplicates.
    """
    valid_rows = rows.filter(F.col(key).isNotNull())
    if valid_rows.groupBy(F.col(key).alias("id")).count().filter("count > 1").isEmpty():
        return valid_rows
    min_row = F.min_by(F.struct("*"), F.struct(order_by))
    return (
        valid_rows.groupBy(F.col(key).alias("id"))
        .agg(min_row.alias("row"))
        .select("row.*")
    )


def group_exact_duplicates(digests: DataFrame, key: str) -> DataFrame:
    """Replace ``digest`` with its group's minimum id (``node``) and row count (``copies``).

    The result is checkpointed. Heavily duplicated digests are pre-aggregated before the shuffle.
    """
    digests = checkpoint_to_table(digests)
    groups = digests.groupBy("digest").agg(
        F.min(key).alias("node"), F.count("*").alias("copies")
    )
    return checkpoint_to_table(
        digests.join(checkpoint_to_table(groups), "digest").drop("digest")
    )


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str = "semi") -> DataFrame:
    """Apply a ``semi`` or ``anti`` join to a checkpointed id table, broadcasting it if small."""
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    (key,) = ids.columns
    lookup = (F.broadcast(ids) if can_broadcast else ids).alias("listed")
    return rows.alias("rows").join(
        lookup, F.col(f"rows.{key}") == F.col(f"listed.{key}"), how
    )
