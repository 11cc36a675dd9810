"""Connected components of a graph given as an edge list.

Uses the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It converges in few iterations even for long chains,
and never collects a node's neighbours or a whole component in one task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.storage import checkpoint_to_table


def connected_components(input_edges: DataFrame, native: bool = False) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``input_edges`` must have two non-null columns. Roots have no output row of their own. With
    ``native``, no Python runs on the executors, at the cost of a few more iterations.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = _compact_edges(edges.filter("node != root"), native)
    while not _is_star_forest(edges):
        edges = _compact_edges(_small_star(_large_star(edges)), native)
    return edges


def _compact_edges(edges: DataFrame, native: bool) -> DataFrame:
    """Deduplicate edges, compress paths per batch unless ``native``, and truncate the lineage."""
    edges = edges.distinct()
    return checkpoint_to_table(
        edges if native else edges.mapInArrow(_contract_batches, edges.schema)
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents: dict = {}
        for node, neighbour in zip(*(column.to_pylist() for column in batch.columns)):
            min_root, max_root = sorted(
                (_find_root(parents, node), _find_root(parents, neighbour))
            )
            if min_root != max_root:
                parents[max_root] = min_root
        roots = [_find_root(parents, node) for node in parents]
        yield pa.record_batch([list(parents), roots], schema=batch.schema)


def _find_root(parents: dict, node):
    while node in parents:
        grandparent = parents.get(parents[node], parents[node])
        parents[node] = grandparent
        node = grandparent
    return node


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = edges.join(min_neighbours, "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges.join(_get_min_neighbours(edges), "node")
    return joined_df.select(source_node.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    has_other_edges = (F.max("points_down") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(has_other_edges.alias("has_others"))
        .filter("has_others")
        .isEmpty()
    )
