"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts.
2. Prune texts that have too many exclusive shingles to match any other text.
3. Sort each remaining set's shingles by corpus frequency, and assign the sets to bounded shards.
4. In each oversized bucket of similar sets, group those close to its most representative set into
   a core, within which no pair needs comparing.
5. Route each set to the shards that contain one of its rarest shingles outside its own core (prefix
   filtering). Each task probes a skipping index and emits only link counts and a spanning forest.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.logic import is_false_or_null
from tieout.llm.batches import sizes_to_offsets, sanitize_text
from tieout.llm.forest import UnionFind
from tieout.llm.ids import filter_by_ids, group_exact_duplicates, deduplicate_by_id
from tieout.llm.shingles import count_exclusive_shingles, with_shingles
from tieout.llm.skipping_index import SkippingIndex, TokenSet
from tieout.operators.components import connected_components
from tieout.operators.ranking import rank_with_totals
from tieout.storage import checkpoint_to_table


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    count_links: bool = True,
    shard_shingles: int = 2**18,
    text: str = "text",
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A document's set contains
    its distinct ``width``-word shingles, or its whole word sequence if shorter. Two documents are
    linked if their Jaccard similarity is at least ``threshold``, and a component is identified by
    its minimum id. ``count_links=False`` omits ``n_links`` and compares far fewer pairs in large
    groups.

    Null texts and texts with no words are never linked, even to identical ones. Rows with a null id
    are dropped, and duplicate ids keep their minimum text. Other columns are ignored, and empty
    input returns no rows. ``shard_shingles`` controls the task size and never affects the result.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must lie above 0 and not above 1, and width must be positive"
        )
    min_jaccard = Fraction(threshold).limit_denominator()
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text(text).alias("text")
    )
    texts = deduplicate_by_id(texts, "doc_id", "text")
    digests = texts.select(
        "doc_id", F.unhex(F.sha2("text", 256)), F.octet_length("text")
    )
    node_map = group_exact_duplicates(
        digests.toDF("doc_id", "digest", "n_bytes"), "doc_id"
    )
    distinct = filter_by_ids(
        texts, node_map.filter("doc_id != node").select("doc_id"), "anti"
    )

    # Checking twice the fraction of shingles that a linked text may leave unmatched prunes every
    # text whose shingles are half exclusive.
    n_bytes = node_map.filter("doc_id = node").agg(F.sum("n_bytes")).first()[0] or 0
    counts = checkpoint_to_table(
        count_exclusive_shingles(
            distinct, width, min(2 * (1 - min_jaccard), 1), n_bytes
        )
    )
    size = F.col("n_shingles")
    is_candidate = (size > 0) & (
        size - F.col("n_own") >= _ceil_fraction(size, min_jaccard)
    )
    sets = with_shingles(
        filter_by_ids(texts, counts.filter(is_candidate).select("doc_id")), width
    )
    sets = _sort_tokens_by_frequency(checkpoint_to_table(sets), node_map, min_jaccard)

    # Sets linked to the same centre are connected; within half that distance, every pair is linked.
    sets = _with_cores(
        sets, (1 + min_jaccard) / 2 if count_links else min_jaccard, shard_shingles
    )
    matches = _join_sets(sets, min_jaccard, shard_shingles).union(
        _count_links_within_cores(sets)
    )

    roots = connected_components(matches.select("node", "root"))
    links = checkpoint_to_table(
        matches.groupBy("node").agg(F.sum("links").alias("links"))
    )
    nodes = counts.withColumnRenamed("doc_id", "node").join(roots, "node", "left")
    nodes = checkpoint_to_table(nodes.join(links, "node", "left").fillna(0, "links"))
    component = F.when(size > 0, F.coalesce("root", "node")).otherwise(F.col("doc_id"))
    n_links = F.when(size > 0, F.col("copies") - 1 + F.col("links")).otherwise(0)
    joined = node_map.join(nodes, "node").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        n_links.alias("n_links"),
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, width: int = 5, text: str = "text"
) -> DataFrame:
    """Keep only the row with the minimum id in each ``jaccard_join`` component.

    Rows with a null id belong to no component and are always kept.
    """
    joined = jaccard_join(documents, threshold, width, count_links=False, text=text)
    duplicate_ids = checkpoint_to_table(
        joined.filter("doc_id != component_id").select("doc_id")
    )
    deduplicated = filter_by_ids(
        deduplicate_by_id(documents, "doc_id", sanitize_text(text)),
        duplicate_ids,
        "anti",
    )
    return deduplicated.union(documents.filter("doc_id IS NULL"))


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(size * fraction)`` using integer arithmetic."""
    dividend = size.cast("bigint") * fraction.numerator + fraction.denominator - 1
    return F.call_function("div", dividend, F.lit(fraction.denominator))


def _sort_tokens_by_frequency(
    sets: DataFrame, node_map: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return each ``node``'s ``size``, ``copies`` and shared ``tokens``, sorted rarest first.

    Nodes with too few shared tokens to reach ``min_jaccard`` are dropped. ``oddness`` is a rarity
    score: the sum of the inverse frequencies of all the node's shingles.
    """
    postings = sets.select(
        "doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("token")
    )
    # Checkpoint the frequencies so the join reads a plain table and Spark can split skewed keys.
    frequencies = checkpoint_to_table(
        postings.groupBy("token").count().filter("count > 1")
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    rarity_score = F.col("size") + F.sum(1 / F.col("count") - 1)
    sorted_sets = (
        postings.join(frequencies, "token")
        .groupBy("doc_id", "size")
        .agg(sorted_tokens.alias("tokens"), rarity_score.alias("oddness"))
        .filter(F.size("tokens") >= _ceil_fraction(F.col("size"), min_jaccard))
        .withColumn("least_token", F.array_min("tokens"))
    )
    return checkpoint_to_table(
        sorted_sets.join(node_map, "doc_id").drop("doc_id", "n_bytes")
    )


def _with_cores(
    sets: DataFrame, core_threshold: Fraction, shard_shingles: int
) -> DataFrame:
    """Add ``core``: the id of an oversized bucket's centre, for sets meeting ``core_threshold``.

    Sets are bucketed by minimum token, which similar sets usually share. A bucket is oversized if
    it exceeds one shard, and its centre is the set with the lowest rarity score (``oddness``).
    """
    buckets = sets.groupBy("least_token").agg(
        F.sum("size").alias("total"),
        F.min_by("node", F.struct("oddness", "node")).alias("node"),
    )
    buckets = checkpoint_to_table(buckets.filter(F.col("total") > shard_shingles))
    if buckets.isEmpty():
        return sets.withColumn("core", F.lit(None).cast("bigint"))
    centre = F.struct("node", "size", "tokens").alias("centre")
    centres = checkpoint_to_table(
        sets.join(buckets, "node", "semi").select("least_token", centre)
    )
    overlap = F.size(F.array_intersect("tokens", "centre.tokens"))
    min_overlap = _ceil_fraction(
        F.col("size") + F.col("centre.size"), core_threshold / (1 + core_threshold)
    )
    in_core = (overlap >= min_overlap) | (F.col("node") == F.col("centre.node"))
    core = F.when(in_core, F.col("centre.node")).alias("core")
    return checkpoint_to_table(
        sets.join(centres, "least_token", "left").select(*sets.columns, core)
    )


def _count_links_within_cores(sets: DataFrame) -> DataFrame:
    members = sets.filter("core IS NOT NULL").select("node", "core", "copies")
    totals = members.groupBy("core").agg(F.sum("copies").alias("total"))
    return members.join(totals, "core").select(
        "node", "core", F.col("total") - F.col("copies")
    )


def _prefix_tokens(overlap_fraction: Fraction) -> Column:
    """Return the rarest tokens, at least one of which any set with this overlap must contain."""
    length = F.size("tokens") - _ceil_fraction(F.col("size"), overlap_fraction) + 1
    return F.slice("tokens", 1, F.greatest(length, F.lit(0)))


def _join_sets(
    sets: DataFrame, min_jaccard: Fraction, shard_shingles: int
) -> DataFrame:
    """Return each ``node``'s task-local ``root`` and ``links`` count, weighted by ``copies``."""
    # The larger set of each pair is the probe, so the indexed set needs a higher overlap fraction.
    index_prefix = _prefix_tokens(2 * min_jaccard / (1 + min_jaccard))
    indexed = sets.filter(F.size(index_prefix) > 0)
    shard_assignments = _assign_shards(indexed, shard_shingles)
    inverted_index = checkpoint_to_table(
        indexed.select("node", "size", "core", index_prefix.alias("prefix"))
        .join(shard_assignments, "node")
        .select("shard", "size", "core", F.explode("prefix").alias("token"))
        .groupBy("token", F.struct("core").alias("holder"), "shard")
        .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    )
    size = F.col("size")
    probes = checkpoint_to_table(
        sets.withColumn("n", F.size("tokens"))
        .select(
            "node",
            "size",
            "n",
            "core",
            F.explode(_prefix_tokens(min_jaccard)).alias("token"),
        )
        .join(
            checkpoint_to_table(inverted_index.select("token", "holder").distinct()),
            "token",
        )
        .filter(is_false_or_null(F.col("core") == F.col("holder.core")))
        .join(inverted_index, ["token", "holder"])
        .filter(
            (F.col("smallest") <= size)
            & (F.col("largest") >= _ceil_fraction(size, min_jaccard))
        )
        .select("node", "n", "shard")
        .distinct()
    )
    tasks = _split_into_tasks(shard_assignments, probes, 2 * shard_shingles).join(
        sets, "node"
    )
    return checkpoint_to_table(
        tasks.withColumn("core", F.coalesce("core", "node"))
        .groupBy("shard", "part")
        .applyInArrow(
            lambda rows: _probe_index(rows, min_jaccard),
            "node long, root long, links long",
        )
    )


def _assign_shards(sets: DataFrame, shard_shingles: int) -> DataFrame:
    """Assign each ``node`` to a ``shard``, using a sort order that co-locates similar sets."""
    order = list(map(F.col, ("least_token", "core", "node")))
    keyed = sets.select(F.lit(0).alias("all"), *order, F.size("tokens").alias("n"))
    ranked = rank_with_totals(keyed, ["all"], order, "n")
    shard = F.floor((F.col("running_total") - F.col("n")) / shard_shingles)
    return checkpoint_to_table(ranked.select("node", shard.alias("shard")))


def _split_into_tasks(
    homes: DataFrame, visits: DataFrame, task_shingles: int
) -> DataFrame:
    """Salt each shard's probes (``visits``) into partitions sized by ``task_shingles``.

    The shard's indexed sets (``homes``) are replicated to every partition.
    """
    partition_counts = visits.groupBy("shard").agg(
        F.ceil(F.sum("n") / task_shingles).alias("parts")
    )
    partition_counts = checkpoint_to_table(partition_counts)
    salt = F.pmod(F.xxhash64("node"), F.col("parts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    probes = visits.join(partition_counts, "shard").select(
        "node", "shard", salt, F.lit(True)
    )
    indexed = homes.join(partition_counts, "shard").select(
        "node", "shard", all_salts, F.lit(False)
    )
    assignments = probes.union(indexed).toDF("node", "shard", "part", "is_visit")
    return assignments.groupBy("node", "shard", "part").agg(
        F.max("is_visit").alias("is_probe"), (~F.min("is_visit")).alias("is_indexed")
    )


def _probe_index(rows: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Link each probe to similar indexed sets in other cores that sort before it by size and id."""
    rows = rows.sort_by([("size", "ascending"), ("node", "ascending")])
    nodes, sizes, copies, cores = (
        rows[c].to_numpy() for c in ("node", "size", "copies", "core")
    )
    n_shared = pc.list_value_length(rows["tokens"]).to_numpy()
    encoded = pc.list_flatten(rows["tokens"]).combine_chunks().dictionary_encode()
    tokens = np.split(encoded.indices.to_numpy(), sizes_to_offsets(n_shared)[1:-1])
    sets = list(map(TokenSet, tokens, sizes.tolist()))

    indexed = np.flatnonzero(rows["is_indexed"].to_numpy())
    index = SkippingIndex([sets[row] for row in indexed], len(encoded.dictionary))
    # Among similar sets, the one with the fewest exclusive shingles makes the best first probe.
    order = np.lexsort((sizes - n_shared, rows["least_token"].to_numpy()))
    probes = order[rows["is_probe"].to_numpy()[order]]
    links = np.zeros(len(nodes), np.int64)
    forest = UnionFind(len(nodes))
    for probe, matches in zip(
        probes, index.join([sets[row] for row in probes], min_jaccard)
    ):
        similar = indexed[matches]
        neighbours = similar[(similar < probe) & (cores[similar] != cores[probe])]
        links[probe] += copies[neighbours].sum()
        links[neighbours] += copies[probe]
        forest.link(neighbours, np.full_like(neighbours, probe))
    return pa.table(
        {"node": nodes, "root": nodes[forest.roots], "links": links}
    ).filter(links > 0)
