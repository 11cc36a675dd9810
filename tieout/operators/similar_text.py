"""An exact edit distance join that uses signature blocking to avoid comparing all pairs.

Candidate pairs come from a join on signatures that any two similar strings are guaranteed to
share, and are then verified by Levenshtein distance. Short strings use their deletion variants as
signatures. Long strings have too many variants, so they are split into ``max_edits + 1`` segments,
at least one of which must be unaffected by the edits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    max_edits: int,
    max_short_length: int = 40,
) -> DataFrame:
    """Find all pairs with equal ``by`` columns whose ``text`` is at most ``max_edits`` edits apart.

    Returns distinct pairs with the ``by`` columns, ``left_text``, ``right_text`` and ``distance``.
    ``max_short_length`` only selects the signature scheme; it does not change the result.
    """
    text, length = F.col("text"), F.length("text")

    def explode_signatures(
        df: DataFrame, text_alias: str, *signature_arrays: Column
    ) -> DataFrame:
        signatures = F.array_distinct(
            F.flatten(F.array_compact(F.array(*signature_arrays)))
        )
        return df.select(
            *by, text.alias(text_alias), F.explode_outer(signatures).alias("signature")
        )

    probe_df = explode_signatures(
        left,
        "left_text",
        F.when(
            length <= max_short_length + max_edits,
            _hash_deletion_variants(text, max_edits),
        ),
        F.when(
            length > max_short_length - max_edits,
            _hash_segments(text, max_edits, slack=max_edits),
        ),
    )
    index_df = explode_signatures(
        right,
        "right_text",
        F.when(length <= max_short_length, _hash_deletion_variants(text, max_edits)),
        F.when(length > max_short_length, _hash_segments(text, max_edits, slack=0)),
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could cause a broadcast.
    candidates = (
        probe_df.join(index_df.hint("merge"), [*by, "signature"])
        .drop("signature")
        .distinct()
    )
    scored_pairs = candidates.withColumn(
        "distance", F.levenshtein("left_text", "right_text")
    )
    return scored_pairs.filter(F.col("distance") <= max_edits)


def _hash_deletion_variants(text: Column, max_deletions: int) -> Column:
    """Hash every variant of ``text`` with up to ``max_deletions`` characters deleted."""

    def delete_one_char(variant: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(variant))
        return F.transform(
            positions, lambda i: F.concat(F.left(variant, i), F.substr(variant, i + 2))
        )

    variants = F.array(text)
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, delete_one_char)))
    return F.transform(variants, lambda variant: F.xxhash64(variant))


def _hash_segments(text: Column, max_edits: int, slack: int) -> Column:
    """Split ``text`` into ``max_edits + 1`` segments and hash each one.

    A nonzero ``slack`` also covers the segment boundaries of strings up to that many characters
    longer or shorter, at every offset to which that many edits could have shifted a segment.
    """
    num_segments = max_edits + 1
    offsets = F.lit(list(range(-slack, slack + 1)))

    def hash_segment(length: Column, index: Column, shift: Column) -> Column:
        start, end = (
            (length * bound / num_segments).cast("int") for bound in (index, index + 1)
        )
        return F.xxhash64(length, index, F.substr(text, start + shift + 1, end - start))

    def hash_for_length(length_delta: Column) -> Column:
        def hash_at_offsets(index: Column) -> Column:
            return F.transform(
                offsets,
                lambda shift: hash_segment(F.length(text) + length_delta, index, shift),
            )

        return F.flatten(F.transform(F.lit(list(range(num_segments))), hash_at_offsets))

    return F.flatten(F.transform(offsets, hash_for_length))
