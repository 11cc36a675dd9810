"""Fingerprint documents with spot signatures and detect near-duplicates.

Based on Theobald et al., "SpotSigs: Robust and Efficient Near Duplicate Detection in
Large Web Collections" (2008). Stopwords are frequent in prose and rare in menus and banners, so
the content words that follow them represent a page's main text rather than its boilerplate.

This module uses only column expressions, joins and aggregations.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.expressions import let
from tieout.llm.ids import filter_by_ids, group_exact_duplicates, deduplicate_by_id
from tieout.operators.components import connected_components
from tieout.storage import checkpoint_to_table

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
COMMON_WORDS = (
    *"a an the is are was were be been has have had do does did can will".split(),
    *"and or that this it of to in for with".split(),
    *"der die das den dem des ein eine ist sind war hat und zu von mit".split(),
    *"le la les un une du est sont et que de dans pour".split(),
    *"el los las una del es son y en con por".split(),
)
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    distance: int = 1,
    chain_length: int = 2,
    min_unanchored_run: int = 20,
) -> Column:
    """Return the sorted, distinct 64-bit hashes of the full text's spot signatures.

    Words are lowercased runs of letters and digits. A signature is an anchor plus up to
    ``chain_length`` following content words, taken with a stride of ``distance``. Every word acts
    as an anchor in a run of at least ``min_unanchored_run`` non-anchor words, or in a shorter text
    with no anchors. This keeps lists and other languages distinguishable, and means that inserting
    an anchor changes only nearby signatures. A text that is null or has no words has no signatures.
    """

    def extract_signatures(words: Column) -> Column:
        positions = F.transform(
            words, lambda word, pos: F.when(word.isin(*anchors), pos)
        )
        parts = F.struct(
            F.array_compact(positions).alias("spots"),
            F.filter(words, lambda word: ~word.isin(*anchors)).alias("content"),
        )
        return let(
            parts, lambda fields: hash_chains(words, fields["spots"], fields["content"])
        )

    def hash_chains(
        words: Column, anchor_positions: Column, content_words: Column
    ) -> Column:
        def hash_signature(anchor: Column, chain_start: Column) -> Column:
            steps = range(distance - 1, distance * chain_length, distance)
            return F.xxhash64(
                anchor, *(F.get(content_words, chain_start + step) for step in steps)
            )

        def hash_unanchored_run(end: Column, n: Column) -> Column:
            start = F.coalesce(F.get(anchor_positions, n - 1) + 1, F.lit(0))
            is_long = (end > start) & (
                end - start >= F.least(F.lit(min_unanchored_run), F.size(words))
            )
            positions = F.when(is_long, F.sequence(start, end - 1))
            return F.transform(
                positions, lambda pos: hash_signature(F.get(words, pos), pos - n + 1)
            )

        # Anchor n is preceded by n anchors, so the next content word has index pos - n.
        anchored = F.transform(
            anchor_positions, lambda pos, n: hash_signature(F.get(words, pos), pos - n)
        )
        unanchored = F.transform(
            F.array_append(anchor_positions, F.size(words)), hash_unanchored_run
        )
        return F.concat(anchored, F.flatten(F.array_compact(unanchored)))

    text_words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    return F.sort_array(F.array_distinct(let(text_words, extract_signatures)))


def format_fingerprint(signatures: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal hashes."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    Their length ratio is an upper bound on the similarity. If it is below ``threshold``, the result
    is 0 and the signatures are not compared.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    jaccard = let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return (
        F.when(max_size == 0, 1.0)
        .when(min_size / max_size < threshold, 0.0)
        .otherwise(jaccard)
    )


def length_partition(signatures: Column, threshold: float) -> Column:
    """Assign a length partition such that matching fingerprints are at most one partition apart."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and not above 1")
    # The epsilon stops rounding from separating two lengths whose ratio equals the threshold.
    width = 1e-9 - math.log(threshold)
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / width)


def is_match(left: Column, right: Column, threshold: float) -> Column:
    """Check that two fingerprints are at most one length partition apart and meet ``threshold``."""
    gap = F.abs(length_partition(left, threshold) - length_partition(right, threshold))
    return (gap <= 1) & (jaccard_similarity(left, right, threshold) >= threshold)


def compare_texts(
    df: DataFrame, text_col: str, other_cols: Sequence[str], threshold: float = 0.8
) -> DataFrame:
    """Fingerprint several text columns, such as page versions, and compare them with ``text_col``.

    Adds ``<name>_signatures`` for each text column. For each of ``other_cols``, also adds
    ``near_<name>`` (the similarity to ``text_col``) and ``matches_<name>``. Existing columns with
    those names are replaced. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output.
    """
    df = df.withColumns(
        {
            f"{name}_signatures": spot_signatures(F.col(name))
            for name in (text_col, *other_cols)
        }
    )
    pairs = {
        name: (F.col(f"{text_col}_signatures"), F.col(f"{name}_signatures"))
        for name in other_cols
    }
    return df.withColumns(
        {f"near_{name}": jaccard_similarity(*pair) for name, pair in pairs.items()}
        | {
            f"matches_{name}": is_match(*pair, threshold)
            for name, pair in pairs.items()
        }
    )


def match_fingerprints(
    fingerprints: DataFrame, threshold: float = 0.8, signatures_col: str = "signatures"
) -> DataFrame:
    """Assign each ``doc_id`` a ``component_id``, the minimum id in its connected component of matches.

    There are no false negatives. Two fingerprints are compared only if they are at most one length
    partition apart and share a rare signature after which both have enough signatures left to
    match, so pages that only share a template are never paired. Each posting list is first compared
    with its minimum indexed node. Only nodes still in different components are then compared
    pairwise, so a large cluster of near-duplicates takes linear work.

    Null or empty fingerprints match nothing. Rows with a null id are dropped, and duplicate ids
    keep only their smallest fingerprint. Other columns are ignored.
    """
    sets = fingerprints.select(
        "doc_id", F.coalesce(signatures_col, F.array()).alias("signatures")
    )
    sets = deduplicate_by_id(checkpoint_to_table(sets), "doc_id", "signatures")
    digests = sets.select(
        "doc_id",
        F.sha2(format_fingerprint(F.col("signatures")), 256),
        F.size("signatures"),
    )
    doc_nodes = group_exact_duplicates(
        digests.toDF("doc_id", "digest", "size"), "doc_id"
    )
    representative_ids = doc_nodes.filter("doc_id = node AND size > 0").select("doc_id")
    distinct_sets = filter_by_ids(sets, representative_ids).withColumnRenamed(
        "doc_id", "node"
    )
    postings = checkpoint_to_table(_build_inverted_index(distinct_sets, threshold))
    # Materialize the aggregate as a plain join input so that Spark can split skewed posting lists.
    list_heads = checkpoint_to_table(
        postings.filter("indexed").groupBy("list").agg(F.min("node").alias("other"))
    )
    edges = _verify_candidate_pairs(
        postings.join(list_heads, "list"), distinct_sets, threshold
    )
    roots = connected_components(edges, native=True)
    cross_edges = _verify_candidate_pairs(
        _find_cross_component_candidates(postings, roots, threshold),
        distinct_sets,
        threshold,
    )
    roots = connected_components(roots.union(cross_edges), native=True)
    component = F.when(F.col("size") > 0, F.coalesce("root", "node")).otherwise(
        F.col("doc_id")
    )
    return doc_nodes.join(roots, "node", "left").select(
        "doc_id", component.alias("component_id")
    )


def _build_inverted_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each ``node`` by its rarest signatures, in its own length partition and the next.

    ``rest`` is the number of signatures remaining, including the current one. A posting is
    ``indexed`` if enough remain to match a fingerprint of the same ``size``, which must hold for
    the shorter side of any match.
    """
    postings = sets.select(
        "node",
        length_partition(F.col("signatures"), threshold).alias("partition"),
        F.explode("signatures").alias("signature"),
    )
    with_counts = postings.join(
        checkpoint_to_table(postings.groupBy("signature").count()), "signature"
    )
    sorted_sets = with_counts.groupBy("node", "partition").agg(
        F.sort_array(F.collect_list(F.struct("count", "signature"))).alias("rarest")
    )
    # Prefix filter: a match lacks at most max_missing signatures, so it has one of the first max_missing + 1.
    max_missing = F.ceil(F.size("rarest") * float(1 - Fraction(str(threshold))))
    prefix = F.posexplode(F.slice("rarest", 1, max_missing + 1)).alias("place", "entry")
    prefixes = sorted_sets.select(
        "node", "partition", F.size("rarest").alias("size"), prefix
    )
    list_keys = [
        F.xxhash64("entry.signature", F.col("partition") + step) for step in (0, 1)
    ]
    remaining = F.col("size") - F.col("place")
    return prefixes.filter("entry.count > 1").select(
        "node",
        "size",
        remaining.alias("rest"),
        _has_sufficient_overlap(remaining, 2 * F.col("size"), threshold).alias(
            "indexed"
        ),
        F.explode(F.array(*list_keys)).alias("list"),
    )


def _has_sufficient_overlap(
    overlap: Column, total_size: Column, threshold: float
) -> Column:
    """Check whether ``overlap`` meets the Jaccard threshold, allowing for rounding error."""
    return overlap >= total_size * (threshold / (1 + threshold)) - 1e-6


def _find_cross_component_candidates(
    postings: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Pair each ``node`` with shorter ``other`` candidates in its posting lists, across components.

    A whole component is pruned if the node cannot reach the required overlap with even its
    shortest member.
    """
    with_roots = postings.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    indexed = with_roots.filter("indexed").select(
        "list", "root", "node", "size", "rest"
    )
    indexed = indexed.toDF("list", "apart", "other", "other_size", "other_rest")
    min_sizes = indexed.groupBy("list", "apart").agg(
        F.min("other_size").alias("shortest")
    )
    size, remaining = F.col("size"), F.col("rest")
    return (
        with_roots.join(checkpoint_to_table(min_sizes), "list")
        .filter("root != apart AND shortest <= size")
        .filter(_has_sufficient_overlap(remaining, size + F.col("shortest"), threshold))
        .join(indexed, ["list", "apart"])
        .filter("other_size < size OR (other_size = size AND other < node)")
        .filter(
            _has_sufficient_overlap(
                F.least(remaining, "other_rest"), size + F.col("other_size"), threshold
            )
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    candidates = pairs.select("node", "other").filter("node != other").distinct()
    with_signatures = candidates.join(sets, "node").join(
        sets.toDF("other", "others"), "other"
    )
    return with_signatures.filter(
        is_match(F.col("signatures"), F.col("others"), threshold)
    ).select("node", "other")
