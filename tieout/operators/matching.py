"""Greedy one-to-one bipartite matching.

Items that agree on every column affecting cost form an equivalence class. Candidate links are
generated between classes, and their members are paired by rank, so ties never cause a cross join.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.storage import checkpoint_to_table

_SIDES = ("left", "right")


def greedy_matching(
    items: DataFrame,
    group_cols: Sequence[str],
    match_cols: Sequence[str],
    order: Sequence[str],
    build_links: Callable[[DataFrame, DataFrame], DataFrame],
    max_group_size: int = 20_000,
) -> DataFrame:
    """Match items by accepting candidate pairs in order and skipping already matched items.

    ``items`` must have ``is_left`` and the named columns, all non-null, and ``order`` must uniquely
    identify an item within its side and group. ``build_links`` receives each side's classes, with
    ``group_cols``, ``match_cols`` and an id named ``left`` or ``right``. It returns the candidate
    class pairs within each group as ``left``, ``right`` and ``cost``. Candidates are sorted by
    cost, then by the ``order`` of the left item, then of the right item. The result holds the
    matched items in the struct columns ``left`` and ``right``.

    A group with at most ``max_group_size`` links and items is matched in a single task. Larger
    groups are first reduced in distributed rounds. Both paths give the same result.
    """
    indexed_items = checkpoint_to_table(
        items.withColumn("_item", F.monotonically_increasing_id())
    )
    class_keys = [*group_cols, "is_left", *match_cols]
    classes = checkpoint_to_table(
        indexed_items.groupBy(class_keys).agg(F.min("_item").alias("class"))
    )
    left, right = (
        classes.filter(F.col("is_left") == (side == "left")).withColumnRenamed(
            "class", side
        )
        for side in _SIDES
    )
    links = checkpoint_to_table(
        build_links(left.drop("is_left"), right.drop("is_left")).select(*_SIDES, "cost")
    )
    members = indexed_items.join(classes, class_keys).select(
        F.struct(*group_cols).alias("group"),
        "class",
        "_item",
        F.struct(*order).alias("place"),
    )

    match_dfs = []
    while True:
        links = checkpoint_to_table(_with_head_positions(links, members))
        linked_classes = links.select(F.explode(F.array(*_SIDES)).alias("class"))
        members = checkpoint_to_table(members.join(linked_classes, "class", "semi"))
        group_sizes = (
            links.select("group")
            .union(members.select("group"))
            .groupBy("group")
            .count()
        )
        large_groups = group_sizes.filter(F.col("count") > max_group_size)
        if large_groups.isEmpty():
            match_dfs.append(_match_in_tasks(links, members))
            break
        small_group_dfs = (
            df.join(large_groups, "group", "anti") for df in (links, members)
        )
        match_dfs.append(_match_in_tasks(*small_group_dfs))
        links = links.join(large_groups, "group", "semi")
        match_dfs.append(
            mutual_matches := checkpoint_to_table(_certain_pairs(links, members))
        )
        matched_ids = mutual_matches.select(F.explode(F.array(*_SIDES)).alias("_item"))
        members = members.join(matched_ids, "_item", "anti")

    pairs = reduce(DataFrame.union, match_dfs).toDF("_left", "_right")
    for side in _SIDES:
        item_lookup = indexed_items.select("_item", F.struct(*items.columns)).toDF(
            f"_{side}", side
        )
        pairs = pairs.join(item_lookup, f"_{side}")
    return pairs.select(*_SIDES)


def _with_head_positions(links: DataFrame, members: DataFrame) -> DataFrame:
    """Keep links where both classes have unmatched members, adding each one's minimum sort key."""
    heads = members.groupBy("group", "class").agg(F.min("place"))
    return (
        links.select(*_SIDES, "cost")
        .join(heads.toDF("group", "left", "left_head"), "left")
        .join(heads.drop("group").toDF("right", "right_head"), "right")
    )


def _certain_pairs(links: DataFrame, members: DataFrame) -> DataFrame:
    """Pair members of mutual best-match classes until another equal-cost candidate sorts first."""

    def get_best_links(side: str, other_side: str) -> DataFrame:
        window = Window.partitionBy(side).orderBy("cost", f"{other_side}_head")
        is_tied = F.lead("cost").over(window) == F.col("cost")
        next_tied_head = F.when(
            is_tied, F.lead(f"{other_side}_head").over(window)
        ).alias(f"{other_side}_rival")
        ranked_links = links.select(
            *_SIDES, next_tied_head, F.row_number().over(window).alias("choice")
        )
        return ranked_links.filter("choice = 1").drop("choice")

    mutual_links = get_best_links("left", "right").join(
        get_best_links("right", "left"), list(_SIDES)
    )

    def rank_members(side: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("class").orderBy("place"))
        endpoints = mutual_links.select("left", side, f"{side}_rival").toDF(
            "link", "class", "rival"
        )
        eligible_members = members.join(endpoints, "class").filter(
            "rival IS NULL OR place < rival"
        )
        return eligible_members.select(
            "link", rank.alias("rank"), F.col("_item").alias(side)
        )

    return (
        rank_members("left")
        .join(rank_members("right"), ["link", "rank"])
        .select(*_SIDES)
    )


def _match_in_tasks(links: DataFrame, members: DataFrame) -> DataFrame:
    """Match each group in one task, streaming its members in sort order, then its links by cost."""
    combined_df = members.select(
        "group", "place", F.array("class", "_item").alias("ends")
    ).unionByName(
        links.select("group", "cost", F.array(*_SIDES).alias("ends")),
        allowMissingColumns=True,
    )
    cost_rank = F.dense_rank().over(Window.partitionBy("group").orderBy("cost"))
    sorted_df = combined_df.withColumn("level", cost_rank).sortWithinPartitions(
        "group", "cost", "place"
    )
    flattened_df = sorted_df.select("level", F.col("ends")[0], F.col("ends")[1])
    return flattened_df.toDF("level", "one", "other").mapInArrow(
        _match_groups, "left long, right long"
    )


def _match_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def generate_pairs() -> Iterator[tuple[int, int]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for cost_rank, tied_rows in groupby(rows, itemgetter(0)):
            if cost_rank == 1:
                queues = defaultdict(deque)
                for position, (_, class_id, item_id) in enumerate(tied_rows):
                    queues[class_id].append((position, item_id))
            else:
                yield from _match_tied_links(
                    [(queues[left], queues[right]) for _, left, right in tied_rows]
                )

    for pair_batch in batched(generate_pairs(), 10_000):
        yield pa.record_batch(list(zip(*pair_batch)), names=_SIDES)


def _match_tied_links(links: list[tuple[deque, deque]]) -> Iterator[tuple[int, int]]:
    """Match equal-cost links, breaking ties by the sort order of their first unmatched members."""
    heap = [
        (left[0], right[0], index)
        for index, (left, right) in enumerate(links)
        if left and right
    ]
    heapify(heap)
    while heap:
        *heads, index = heappop(heap)
        left, right = links[index]
        if left and right and heads == [left[0], right[0]]:
            yield left.popleft()[1], right.popleft()[1]
        if left and right:
            heappush(heap, (left[0], right[0], index))
