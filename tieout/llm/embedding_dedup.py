"""Find near-duplicate embeddings with multi-pass, sorted-neighbourhood LSH.

Each pass sorts the vectors of a label by the concatenated sign bits of random projections, which
tends to place similar vectors together (Charikar, "Similarity Estimation Techniques from Rounding
Algorithms", 2002). Every vector is compared with its neighbours in a bounded sliding window, and
the verified pairs from all passes are merged into connected components.

Only the first pass shuffles all vectors. Later passes shuffle a 32-byte sketch and fetch a vector
only if its window contains a similar sketch from another component. Vectors with no near neighbour,
and groups connected by the first pass, are not reshuffled however many passes a large table needs.

The number of passes assumes that a pair is compared whenever it shares a *prefix* of leading sign
bits. When vectors cluster in one direction, the *bucket* of rows with the same prefix can exceed
the window. All pairs in such a bucket that remain unconnected are then compared in bounded chunks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.expressions import let
from tieout.llm.forest import UnionFind
from tieout.llm.ids import filter_by_ids, group_exact_duplicates, deduplicate_by_id
from tieout.operators.components import connected_components
from tieout.operators.ranking import rank_with_totals
from tieout.storage import checkpoint_to_table

_BLOCK_KEY = ["space", "pass", "block"]
_BUCKET_KEY = ["space", "pass", "prefix"]
_KEY_BITS = 48
_SKETCH_BITS = 256
# Fraction of the false-negative budget allocated to the sketch filter; the passes get the rest.
_SKETCH_MISS_FRACTION = 0.1
_WINDOWS_PER_BLOCK = 16
_VECTORS_PER_CHUNK = 1024

type _Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    window: int = 256,
    recall: float = 0.999,
    count_links: bool = True,
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each ``vec_id``.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least ``threshold``, with no false positives. Each label gets enough passes to find a pair
    exactly at the threshold with probability ``recall``, regardless of the vector distribution.
    Skew affects only runtime, which is quadratic in the bucket size. A component is identified by
    its minimum id, which is the row kept.

    A window cannot cover all pairs of a large component, so a separate step counts links exactly
    within each component. This is linear for tight clusters and quadratic for long, sparse chains;
    ``count_links=False`` skips the step and omits ``n_links``.

    A row is never linked if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Rows with a null id are dropped, and duplicate ids count once.
    Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and window above 0"
        )
    rows = embeddings.select(F.col("vec_id").cast("bigint"), label, vector)
    rows = rows.toDF("vec_id", "label", "vector")
    rows = deduplicate_by_id(rows, "vec_id", F.struct("label", "vector"))
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    digest = F.struct(*(F.xxhash64(F.lit(seed), "label", "vector") for seed in (1, 2)))
    valid_rows = rows.filter(is_valid)
    node_map = group_exact_duplicates(
        valid_rows.select("vec_id", digest.alias("digest")), "vec_id"
    )
    distinct = filter_by_ids(
        valid_rows, node_map.filter("vec_id != node").select("vec_id"), "anti"
    )
    distinct = checkpoint_to_table(distinct.withColumnRenamed("vec_id", "node"))

    roots = _find_components(distinct, threshold, window, 1 - recall)
    clustered = node_map.join(roots, "node", "left").withColumn(
        "component_id", F.coalesce("root", "node")
    )
    invalid_rows = rows.filter(~is_valid.eqNullSafe(True)).withColumn(
        "component_id", F.col("vec_id")
    )
    columns = ["vec_id", "component_id"]
    if count_links:
        copies = node_map.filter("vec_id = node").select("node", "copies")
        members = roots.union(roots.select("root", "root").distinct()).join(
            copies, "node"
        )
        members = _with_vectors(members, distinct)
        clustered = clustered.join(_count_links(members, threshold), "node", "left")
        clustered = clustered.withColumn(
            "n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0))
        )
        invalid_rows = invalid_rows.withColumn("n_links", F.lit(0))
        columns.insert(1, "n_links")
    result = clustered.select(columns).union(invalid_rows.select(columns))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _find_components(
    vectors: DataFrame, threshold: float, window: int, miss_rate: float
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, missing pairs at the threshold at ``miss_rate``."""

    def verify_candidates(rows: DataFrame) -> DataFrame:
        return rows.groupBy(_BLOCK_KEY).applyInArrow(
            lambda block: _link_block(block, threshold, window), "node long, root long"
        )

    keys = _compute_lsh_keys(
        vectors, threshold, window, miss_rate * (1 - _SKETCH_MISS_FRACTION)
    )
    blocks = _assign_blocks(keys.drop("prefix"), window)
    vectors = vectors.select("node", "vector")
    roots = connected_components(
        verify_candidates(blocks.filter("pass = 0").join(vectors, "node"))
    )

    sketches = checkpoint_to_table(
        vectors.mapInArrow(_compute_sketches, "node long, sketch binary")
    )
    max_distance = _max_hamming_distance(threshold, miss_rate * _SKETCH_MISS_FRACTION)
    candidates = (
        blocks.filter("pass > 0")
        .join(sketches.join(roots, "node", "left"), "node")
        .groupBy(_BLOCK_KEY)
        .applyInArrow(
            lambda block: _screen_block(block, max_distance, window), blocks.schema
        )
    )
    roots = connected_components(
        roots.union(verify_candidates(_with_vectors(candidates, vectors)))
    )

    oversized = _find_oversized_buckets(keys, roots, window)
    if oversized.isEmpty():
        return roots
    chunk_pairs = _replicate_to_chunk_pairs(
        oversized.join(sketches, "node"), *_BUCKET_KEY, "node", "root", "sketch"
    )
    candidates = chunk_pairs.groupBy(*_BUCKET_KEY, "low", "high").applyInArrow(
        lambda rows: _screen_chunk_pair(rows, max_distance, window),
        chunk_pairs.drop("root", "sketch").schema,
    )
    links = (
        _with_vectors(candidates, vectors)
        .groupBy(*_BUCKET_KEY, "low", "high")
        .applyInArrow(
            lambda rows: _link_chunk_pair(rows, threshold, window),
            "node long, root long",
        )
    )
    return connected_components(roots.union(links))


def _with_vectors(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join each ``node`` to its ``vector``, filtering first to avoid shuffling unused vectors."""
    rows = checkpoint_to_table(rows)
    required_vectors = filter_by_ids(
        vectors.select("node", "vector"), rows.select("node").distinct()
    )
    return rows.join(required_vectors, "node")


def _compute_lsh_keys(
    vectors: DataFrame, threshold: float, window: int, miss_rate: float
) -> DataFrame:
    """Compute and checkpoint the ``key`` and ``prefix`` for each ``node`` and ``pass``.

    A *space* groups vectors with the same label and dimension, and is identified by its minimum id.
    Its prefixes have enough bits to split uniformly distributed vectors into window-sized buckets.
    """
    with_dimensions = vectors.withColumn("dimensions", F.size("vector"))
    prefix_bits = F.greatest(F.ceil(F.log2(F.count("*") / window)), F.lit(0))
    spaces = with_dimensions.groupBy("label", "dimensions").agg(
        F.min("node").alias("space"),
        prefix_bits.alias("signs"),
        _required_passes(prefix_bits, threshold, miss_rate).alias("passes"),
    )
    return checkpoint_to_table(
        with_dimensions.join(checkpoint_to_table(spaces), ["label", "dimensions"])
        .select("space", "node", "signs", "passes", "vector")
        .mapInArrow(
            _compute_sort_keys,
            "space bigint, node bigint, pass int, key bigint, prefix bigint",
        )
    )


def _assign_blocks(keys: DataFrame, window: int) -> DataFrame:
    """Sort each pass by key and split it into blocks that overlap by one window."""
    order = [F.col("key"), F.col("node")]
    ranked = rank_with_totals(
        keys.withColumn("one", F.lit(1)), ["space", "pass"], order, "one"
    )
    block_size = window * _WINDOWS_PER_BLOCK
    blocks = F.sequence(
        *(F.floor((F.col("rank") + offset) / block_size) for offset in (0, window))
    )
    return ranked.select(
        "space", "pass", "node", "rank", F.explode(blocks).alias("block")
    )


def _find_oversized_buckets(
    keys: DataFrame, roots: DataFrame, window: int
) -> DataFrame:
    """Return the members of buckets that exceed the window and span multiple components.

    A bucket's largest component is its core, which avoids comparisons within a large cluster of
    near-duplicates.
    """
    members = keys.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = members.groupBy(*_BUCKET_KEY, "root").count()
    bucket_size = F.sum("count")
    core_size = F.max("count")
    chunk_size = window * _WINDOWS_PER_BLOCK // 2
    buckets = components.groupBy(_BUCKET_KEY).agg(
        bucket_size.alias("size"),
        F.max_by("root", F.struct("count", "root")).alias("core"),
        F.ceil((bucket_size - core_size) / chunk_size).alias("outer"),
        F.ceil(core_size / chunk_size).alias("inner"),
    )
    buckets = checkpoint_to_table(
        buckets.filter((F.col("size") > window + 1) & (F.col("outer") > 0))
    )
    return members.join(buckets, _BUCKET_KEY).withColumn(
        "in_core", F.col("root") == F.col("core")
    )


def _required_passes(prefix_bits: Column, threshold: float, miss_rate: float) -> Column:
    """Return the passes needed for ``miss_rate``, given that each finds all same-prefix pairs."""
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    pass_miss_rate = 1 - F.pow(bit_match_prob, prefix_bits)
    return F.when(
        prefix_bits > 0, F.ceil(math.log(miss_rate) / F.log(pass_miss_rate))
    ).otherwise(1)


def _compute_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, unit_vectors in _group_by_dimension(batches):
        passes = rows["passes"].to_numpy()
        prefix_bits = rows["signs"].to_numpy()
        for pass_index in range(passes.max()):
            planes = np.random.default_rng(pass_index).normal(
                size=(unit_vectors.shape[1], _KEY_BITS)
            )
            keys = (unit_vectors[passes > pass_index] @ planes > 0) @ (
                1 << np.arange(_KEY_BITS)
            )
            prefixes = pa.array(keys >> (_KEY_BITS - prefix_bits[passes > pass_index]))
            batch = rows.select(["space", "node"]).filter(passes > pass_index)
            batch = batch.append_column(
                "pass", pa.array(np.full(len(keys), pass_index, np.int32))
            )
            yield batch.append_column("key", pa.array(keys)).append_column(
                "prefix", prefixes
            )


def _compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute SimHash sketches from random projections independent of the sort keys."""
    for rows, unit_vectors in _group_by_dimension(batches):
        planes = np.random.default_rng([0, 1]).normal(
            size=(unit_vectors.shape[1], _SKETCH_BITS)
        )
        sketches = np.packbits(unit_vectors @ planes > 0, axis=1)
        yield pa.record_batch(
            {"node": rows["node"], "sketch": list(map(bytes, sketches))}
        )


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by vector dimension, yielding the rows and their L2-normalized matrix."""
    for batch in batches:
        lengths = batch["vector"].value_lengths()
        for dimensions in lengths.unique():
            rows = batch.filter(pc.equal(lengths, dimensions))
            yield rows, _normalize_vectors(rows["vector"])


def _max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the Hamming cutoff that rejects at most ``miss_rate`` of pairs at the threshold."""
    mismatch_prob = math.acos(threshold) / math.pi
    pmf = [
        math.comb(_SKETCH_BITS, k)
        * mismatch_prob**k
        * (1 - mismatch_prob) ** (_SKETCH_BITS - k)
        for k in range(_SKETCH_BITS + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - miss_rate))


def _screen_block(block: pa.Table, max_distance: int, window: int) -> pa.Table:
    """Keep rows whose window has a sketch from another component within ``max_distance`` bits."""
    block = block.sort_by("rank")
    return _select_candidates(
        block,
        _find_similar_pairs_in_window(
            _unpack_sketch_signs(block), _SKETCH_BITS - 2 * max_distance, window
        ),
    )


def _screen_chunk_pair(rows: pa.Table, max_distance: int, batch_size: int) -> pa.Table:
    """Keep rows paired with a sketch from another component within ``max_distance`` bits."""
    return _select_candidates(
        rows,
        _find_similar_pairs_in_chunks(
            rows,
            _unpack_sketch_signs(rows),
            _SKETCH_BITS - 2 * max_distance,
            batch_size,
        ),
    )


def _unpack_sketch_signs(rows: pa.Table) -> np.ndarray:
    packed = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8)
    return np.unpackbits(packed).reshape(len(rows), -1).astype(np.float32) * 2 - 1


def _select_candidates(rows: pa.Table, pairs: _Pairs) -> pa.Table:
    roots = pc.coalesce(rows["root"], rows["node"]).to_numpy()
    is_candidate = np.zeros(len(rows), bool)
    for left, right in pairs:
        roots_differ = roots[left] != roots[right]
        is_candidate[left[roots_differ]] = is_candidate[right[roots_differ]] = True
    return rows.drop_columns(["sketch", "root"]).filter(is_candidate)


def _link_block(block: pa.Table, threshold: float, window: int) -> pa.Table:
    block = block.sort_by("rank")
    return _build_spanning_forest(
        block,
        _find_similar_pairs_in_window(
            _normalize_vectors(block["vector"]), threshold, window
        ),
    )


def _link_chunk_pair(rows: pa.Table, threshold: float, batch_size: int) -> pa.Table:
    return _build_spanning_forest(
        rows,
        _find_similar_pairs_in_chunks(
            rows, _normalize_vectors(rows["vector"]), threshold, batch_size
        ),
    )


def _build_spanning_forest(rows: pa.Table, pairs: _Pairs) -> pa.Table:
    nodes = rows["node"].to_numpy()
    forest = UnionFind(len(rows))
    for left, right in pairs:
        forest.link(left, right)
    roots = nodes[forest.roots]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _find_similar_pairs_in_chunks(
    rows: pa.Table, matrix: np.ndarray, threshold: float, batch_size: int
) -> _Pairs:
    """Yield index pairs across two chunks, or within one, with dot product >= ``threshold``."""
    low, high = (
        np.flatnonzero(pc.equal(rows["chunk"], rows[side])) for side in ("low", "high")
    )
    high_vectors = matrix[high].T
    for start in range(0, len(low), batch_size):
        batch = low[start : start + batch_size]
        left, right = np.divmod(
            np.flatnonzero(matrix[batch] @ high_vectors >= threshold), len(high)
        )
        yield batch[left], high[right]


def _find_similar_pairs_in_window(
    rows: np.ndarray, threshold: float, window: int
) -> _Pairs:
    """Yield batches of index pairs at most ``window`` apart with dot product >= ``threshold``."""
    for start in range(0, len(rows), window):
        products = rows[start : start + window] @ rows[start : start + 2 * window].T
        left, right = np.divmod(
            np.flatnonzero(products >= threshold), products.shape[1]
        )
        in_window = (left < right) & (right <= left + window)
        yield start + left[in_window], start + right[in_window]


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize same-dimension vectors into rows, scaling first to avoid over- or underflow."""
    matrix = (
        pc.list_flatten(vectors).cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    )
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count each ``node``'s ``links`` to the rest of its component, weighted by ``copies``.

    Members within half the threshold angle of the component's centroid form its core. All core
    members are linked to each other, so only pairs with a non-core member need comparing.
    """
    members = checkpoint_to_table(
        _with_core_flag(members, math.cos(math.acos(threshold) / 2) + 1e-9)
    )
    in_core = F.col("in_core")
    sizes = members.groupBy("root").agg(
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if(~in_core) / _VECTORS_PER_CHUNK).alias("outer"),
        F.ceil(F.count_if(in_core) / _VECTORS_PER_CHUNK).alias("inner"),
    )
    members = members.join(checkpoint_to_table(sizes), "root")
    core_links = members.filter(in_core).select(
        "node", F.col("core_copies") - F.col("copies")
    )
    chunk_links = (
        _replicate_to_chunk_pairs(members, "root", "node", "copies", "vector")
        .groupBy("root", "low", "high")
        .applyInArrow(
            lambda rows: _count_chunk_pair_links(rows, threshold),
            "node long, links long",
        )
    )
    links = (
        chunk_links.union(core_links).groupBy("node").agg(F.sum("links").alias("links"))
    )
    return checkpoint_to_table(links)


def _replicate_to_chunk_pairs(members: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition a group into chunks and replicate each row to its (``low``, ``high``) pairs.

    Rows flagged ``in_core`` go to the ``inner`` chunks, which are never paired with each other.
    The rest go to the ``outer`` chunks.
    """
    # Outer chunks are numbered first. Each is paired with itself and every later chunk.
    in_core = F.col("in_core")
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    node_hash = F.xxhash64("node")
    chunk = F.when(in_core, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    paired_chunks = F.sequence(
        F.lit(0), F.when(in_core, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return (
        members.filter(n_outer > 0)
        .select(*columns, chunk.alias("chunk"), F.explode(paired_chunks).alias("other"))
        .withColumns(
            {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
        )
        .drop("other")
    )


def _with_core_flag(members: DataFrame, min_cosine: float) -> DataFrame:
    unit_vector = _l2_normalize(F.col("vector").cast("array<double>"))
    centroids = checkpoint_to_table(
        members.select("root", F.posexplode(unit_vector).alias("axis", "part"))
        .groupBy("root", "axis")
        .agg(F.sum("part").alias("part"))
        .groupBy("root")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "part")))["part"].alias(
                "centre"
            )
        )
        .withColumn("centre", _l2_normalize(F.col("centre")))
    )
    in_core = F.coalesce(_dot(unit_vector, F.col("centre")) >= min_cosine, F.lit(False))
    return members.join(centroids, "root").withColumn("in_core", in_core).drop("centre")


def _dot(first: Column, second: Column) -> Column:
    products = F.zip_with(first, second, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vector: Column) -> Column:
    def divide_elements(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: F.transform(values, lambda x: F.try_divide(x, d)))

    scaled = divide_elements(
        vector, F.greatest(F.array_max(vector), -F.array_min(vector))
    )
    return let(
        scaled, lambda values: divide_elements(values, F.sqrt(_dot(values, values)))
    )


def _count_chunk_pair_links(rows: pa.Table, threshold: float) -> pa.Table:
    """Count the links between two chunks, or within one."""
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    unit_vectors = _normalize_vectors(rows["vector"])
    low, high = (
        pc.equal(rows["chunk"], rows[side]).to_numpy() for side in ("low", "high")
    )
    is_linked = (unit_vectors[low] @ unit_vectors[high].T >= threshold) & (
        nodes[low, None] != nodes[high]
    )
    links = np.zeros(len(nodes), np.int64)
    links[low], links[high] = is_linked @ copies[high], copies[low] @ is_linked
    return pa.table({"node": nodes, "links": links})
