"""Gradient-boosted decision trees for binary classification, using only DataFrame operations.

Features are binned by quantile and identical rows are aggregated into counts. Trees are grown
level-wise: one aggregation sums the gradients and Hessians per node, feature and bin. Only that
histogram, whose size is bounded by the settings, is collected to the driver. A fitted model is
evaluated as a column expression.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tieout.storage import checkpoint_to_table


@dataclass(frozen=True)
class BoostingSettings:
    """Ensemble size and regularization hyperparameters for Newton boosting with logistic loss."""

    trees: int = 10
    depth: int = 3
    bins: int = 16
    learning_rate: float = 0.5
    penalty: float = 1.0
    min_gain: float = 1.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Values <= the threshold go to node 2n, others to 2n + 1."""

    splits: dict[int, tuple[int, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def route(
        self, features: Sequence[Column], leaf_fn: Callable, node: int = 1
    ) -> Column:
        """Build an expression that routes each row to a leaf and returns ``leaf_fn(node)``."""
        if node not in self.splits:
            return F.lit(leaf_fn(node))
        feature, threshold = self.splits[node]
        left, right = (
            self.route(features, leaf_fn, 2 * node + side) for side in (0, 1)
        )
        return F.when(features[feature] <= threshold, left).otherwise(right)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose leaf values are added to the prior log-odds."""

    prior: float
    trees: tuple[Tree, ...] = ()

    def probability(self, features: Sequence[Column]) -> Column:
        leaf_values = (tree.route(features, tree.values.get) for tree in self.trees)
        return 1 / (1 + F.exp(-sum(leaf_values, F.lit(self.prior))))


def fit_trees(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit a classifier for a boolean ``label`` on non-null numeric features, skipping null labels.

    Ties between splits are broken by feature order, then by the lowest threshold. With no training
    rows, the model predicts 0.5.
    """
    feature_names = [f"x{index}" for index in range(len(features))]
    numeric_features = [feature.cast("double") for feature in features]
    train_df = checkpoint_to_table(
        df.filter(label.isNotNull())
        .select(label, *numeric_features)
        .toDF("label", *feature_names)
    )
    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if("label")).first()
    model = BoostedTrees(math.log((num_positives + 1) / (num_rows - num_positives + 1)))
    if num_positives in (0, num_rows):
        return model
    binned_features = [
        _bin_upper_bound(name, edges)
        for name, edges in _compute_bin_edges(
            train_df, feature_names, num_rows, settings.bins
        )
    ]
    bin_counts_df = checkpoint_to_table(
        train_df.groupBy(*binned_features).agg(
            F.count("*").alias("n"), F.count_if("label").alias("positives")
        )
    )
    for _ in range(settings.trees):
        tree = _grow_tree(bin_counts_df, feature_names, model, settings)
        model = BoostedTrees(model.prior, (*model.trees, tree))
    return model


def _compute_bin_edges(
    df: DataFrame, feature_names: list[str], num_rows: int, num_bins: int
):
    """Compute each feature's bin edges as midpoints between the values around each quantile.

    Values are counted exactly on a logarithmic grid with 16 buckets per power of two, which has
    at most tens of thousands of buckets.
    """
    value = F.col("value")
    bucket_width = F.pow(2.0, F.floor(F.log2(F.abs(value))) - 4)
    bucket_counts_df = (
        df.unpivot([], feature_names, "name", "value")
        .groupBy(
            "name", F.coalesce(F.ceil(value / bucket_width) * bucket_width, F.lit(0.0))
        )
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("n"),
        )
    )
    edges = {name: [] for name in feature_names}
    for name, buckets in groupby(
        sorted(bucket_counts_df.collect()), lambda bucket: bucket.name
    ):
        running_count = 0
        for bucket, next_bucket in pairwise(buckets):
            running_count += bucket.n
            if (
                running_count * num_bins // num_rows
                > (running_count - bucket.n) * num_bins // num_rows
            ):
                edges[name].append((bucket.high + next_bucket.low) / 2)
    return edges.items()


def _bin_upper_bound(name: str, edges: list[float]) -> Column:
    """Map a feature to its bin's upper edge, so split thresholds also apply to raw values."""
    candidate_edges = (F.when(F.col(name) <= edge, edge) for edge in edges)
    return F.coalesce(*candidate_edges, F.lit(math.inf)).alias(name)


def _grow_tree(
    bin_counts_df: DataFrame,
    feature_names: list[str],
    model: BoostedTrees,
    settings: BoostingSettings,
) -> Tree:
    features = list(map(F.col, feature_names))
    probability = F.col("chance")
    # Decimal sums are order-independent, which keeps split selection deterministic.
    gradients_df = bin_counts_df.withColumn(
        "chance", model.probability(features)
    ).select(
        *features,
        (F.col("positives") - F.col("n") * probability)
        .cast("decimal(28,9)")
        .alias("gradient"),
        (F.col("n") * probability * (1 - probability))
        .cast("decimal(28,9)")
        .alias("curvature"),
    )
    tree, frontier = Tree(), [1]
    while frontier and frontier[0] < 2**settings.depth:
        histogram_df = (
            gradients_df.withColumn("node", tree.route(features, int))
            .select("*", F.posexplode(F.array(*features)).alias("feature", "bound"))
            .groupBy("node", "feature", "bound")
            .agg(
                *(
                    F.sum(name).cast("double").alias(name)
                    for name in ("gradient", "curvature")
                )
            )
        )
        bins = sorted(histogram_df.collect())
        for node in frontier:
            _split(tree, node, [row for row in bins if row.node == node], settings)
        frontier = [
            2 * node + side
            for node in frontier
            if node in tree.splits
            for side in (0, 1)
        ]
    return tree


def _split(tree: Tree, node: int, bins: list[Row], settings: BoostingSettings) -> None:
    """Set a node's value and its best split, if that exceeds ``min_gain``. ``bins`` must be sorted."""

    def newton_step(gradient: float, hessian: float) -> float:
        return gradient / (hessian + settings.penalty)

    def sum_gradient_stats(rows: list[Row]) -> tuple[float, float]:
        return math.fsum(row.gradient for row in rows), math.fsum(
            row.curvature for row in rows
        )

    bins_by_feature = defaultdict(list)
    for row in bins:
        bins_by_feature[row.feature].append(row)
    node_stats = sum_gradient_stats(bins_by_feature[0])
    tree.values[node] = settings.learning_rate * newton_step(*node_stats)
    best_gain = node_stats[0] * newton_step(*node_stats) + settings.min_gain
    for feature, feature_bins in bins_by_feature.items():
        for split_index in range(1, len(feature_bins)):
            child_stats = sum_gradient_stats(
                feature_bins[:split_index]
            ), sum_gradient_stats(feature_bins[split_index:])
            if (
                gain := round(
                    sum(stats[0] * newton_step(*stats) for stats in child_stats), 6
                )
            ) > best_gain:
                best_gain, tree.splits[node] = gain, (
                    feature,
                    feature_bins[split_index - 1].bound,
                )
                for child, stats in enumerate(child_stats, 2 * node):
                    tree.values[child] = settings.learning_rate * newton_step(*stats)
