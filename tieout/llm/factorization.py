"""A factorization machine for binary classification (Rendle, "Factorization Machines", 2010).

Training uses iterative parameter mixing: in each round, every shard of examples is trained on an
executor from the same starting weights, and the resulting weights are averaged.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sum_segments,
)

SPARSE_ROW = "struct<indices: array<int>, values: array<float>>"


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: non-zero feature indices and values, plus row offsets."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> "SparseRows":
        indices, values = rows.flatten()
        sizes = indices.value_lengths().to_numpy()
        return cls(
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
            sizes_to_offsets(sizes),
        )

    def to_arrow(self) -> pa.StructArray:
        columns = self.indices.astype(np.int32), self.values.astype(np.float32)
        lists = [pa.ListArray.from_arrays(self.offsets, column) for column in columns]
        return pa.StructArray.from_arrays(lists, names=["indices", "values"])

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        starts = self.offsets[row_indices]
        ends = self.offsets[row_indices + 1]
        positions = concat_ranges(starts, ends)
        return SparseRows(
            self.indices[positions],
            self.values[positions],
            sizes_to_offsets(ends - starts),
        )


@dataclass(frozen=True)
class TrainingSettings:
    """The factorization rank and hyperparameters for mini-batch AdaGrad on the logistic loss."""

    rank: int = 4
    rounds: int = 3
    steps_per_round: int = 400
    batch_size: int = 16
    learning_rate: float = 0.1
    penalty: float = 1e-3
    examples_per_shard: int = 2_500


def predict_probabilities(weights: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Predict P(label = 1). Row 0 of ``weights`` is the linear term; the rest are latent factors."""
    return _forward(weights[:, rows.indices], rows)[0]


def fit_factorization_machine(
    examples: DataFrame, n_features: int, settings: TrainingSettings
) -> np.ndarray:
    """Fit weights on a checkpointed table of ``key`` (a hash), ``label`` (0 or 1) and ``features``.

    The result is deterministic for a given set of rows. Empty input returns all-zero weights.
    """
    shape = 1 + settings.rank, n_features
    n_shards = math.ceil(examples.count() / settings.examples_per_shard)
    if n_shards == 0:
        return np.zeros(shape)
    weights = np.random.default_rng(0).normal(scale=0.01, size=shape)
    sharded = examples.withColumn("shard", F.pmod("key", n_shards)).repartition(
        n_shards, "shard"
    )
    for round_index in range(settings.rounds):
        train_shard = _make_shard_trainer(
            examples.sparkSession.sparkContext.broadcast(weights), settings, round_index
        )
        results = sharded.groupBy("shard").applyInArrow(
            train_shard, "shard bigint, weights binary"
        )
        shard_weights = [
            np.frombuffer(row.weights) for row in sorted(results.collect())
        ]
        weights = np.mean(shard_weights, axis=0).reshape(shape)
    return weights


def _forward(
    entry_weights: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted probabilities and each row's sum per factor.

    The pairwise interaction term equals (square of the sum - sum of the squares) / 2, so it takes
    time linear in the number of non-zero features.
    """
    terms = (entry_weights * rows.values).T
    sums = sum_segments(terms, rows.offsets)
    sum_of_squares = sum_segments((terms[:, 1:] ** 2).sum(axis=1), rows.offsets)
    logits = sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2
    return (1 + np.tanh(logits / 2)) / 2, sums.T


def _make_shard_trainer(
    broadcast_weights, settings: TrainingSettings, round_index: int
):
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("key", "ascending"), ("label", "ascending")])
        rows = SparseRows.from_arrow(shard["features"].combine_chunks())
        labels = shard["label"].to_numpy()
        weights = broadcast_weights.value.copy()
        # Starting above 0 keeps a rare feature's first small gradient from becoming a full step.
        grad_sq_sum = np.full_like(weights, 1e-3)
        order = np.random.default_rng(round_index).permutation(len(labels))
        for batch in np.resize(order, (settings.steps_per_round, settings.batch_size)):
            feature_ids, gradient = _compute_gradient(
                weights, rows.take(batch), labels[batch]
            )
            gradient += settings.penalty * weights[:, feature_ids]
            grad_sq_sum[:, feature_ids] += gradient**2
            weights[:, feature_ids] -= (
                settings.learning_rate * gradient / np.sqrt(grad_sq_sum[:, feature_ids])
            )
        return pa.table({"shard": shard["shard"][:1], "weights": [weights.tobytes()]})

    return train_shard


def _compute_gradient(
    weights: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature indices and the gradient of the mean loss for their weights."""
    entry_weights = weights[:, rows.indices]
    row_indices = offsets_to_parent_indices(rows.offsets)
    probabilities, sums = _forward(entry_weights, rows)
    entry_grads = sums[:, row_indices] - entry_weights * rows.values
    entry_grads[0] = 1
    entry_grads *= rows.values * ((probabilities - labels) / len(labels))[row_indices]
    feature_ids, inverse = np.unique(rows.indices, return_inverse=True)
    return feature_ids, np.stack(
        [np.bincount(inverse, grad, len(feature_ids)) for grad in entry_grads]
    )
