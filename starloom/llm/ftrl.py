"""Sparse logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Each weight has its own learning rate, which decays with its accumulated squared gradients. The
elastic-net penalty keeps a weight at exactly zero until its accumulated gradient exceeds ``l1``,
so models are small enough to broadcast.

FTRL is sequential, so examples are partitioned into size-bounded shards, each task trains on one
shard, and the weights are averaged (Mann et al., 2009). Shard assignment and example order are
determined by the text hashes, so a retried task produces the same weights.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import run_start_mask
from starloom.llm.execution import ColumnBatch, map_batches, slice_batches


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` has distinct ``features[offsets[i]:offsets[i + 1]]`` and their values."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, row_count: int, keys: np.ndarray, feature_bits: int
    ) -> "SparseRows":
        """Count features per row from keys packed as ``(row_index << feature_bits) | feature``."""
        keys.sort()
        run_starts = np.flatnonzero(run_start_mask(keys))
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts]
        offsets = np.searchsorted(
            keys >> feature_bits, np.arange(row_count + 1, dtype=keys.dtype)
        )
        features = keys.astype(np.uint32) & ((1 << feature_bits) - 1)
        return cls(offsets, features, counts.astype(np.float32))

    def sum_by_row(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one term per entry in ``features``."""
        totals = np.zeros((len(self.offsets) - 1, *terms.shape[1:]))
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        totals[nonempty_rows] = np.add.reduceat(terms, self.offsets[nonempty_rows])
        return totals

    def numbered_by(self, vocabulary: np.ndarray) -> "SparseRows":
        """Map features to indices in a sorted vocabulary, dropping out-of-vocabulary features."""
        vocab_indices = np.searchsorted(vocabulary, self.features)
        in_vocab = np.flatnonzero(vocab_indices < len(vocabulary))
        in_vocab = in_vocab[
            vocabulary[vocab_indices[in_vocab]] == self.features[in_vocab]
        ]
        offsets = np.searchsorted(in_vocab, self.offsets)
        return SparseRows(
            offsets, vocab_indices[in_vocab].astype(np.int32), self.values[in_vocab]
        )


LabelledParts = list[tuple[SparseRows, list[int]]]


class LinearModel(NamedTuple):
    """A linear model with sorted ``features`` and a features-by-outputs ``weights`` matrix."""

    features: np.ndarray
    weights: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        rows = rows.numbered_by(self.features)
        return rows.sum_by_row(
            self.weights.take(rows.features, axis=0) * rows.values[:, None]
        )


def logits_to_probabilities(logits: np.ndarray) -> np.ndarray:
    """Apply the sigmoid for a single output, or softmax for multiple outputs."""
    if logits.shape[-1] == 1:
        return 0.5 + 0.5 * np.tanh(logits / 2)
    return softmax(logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def in_hash_sample(key: str, fraction: Column | float, salt: str) -> Column:
    """Return a predicate that deterministically samples about ``fraction`` of the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), key), 11) / (1 << 53) < fraction


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL settings. A weight's learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``.

    A feature is trained only in shards where at least ``min_examples`` examples contain it.
    ``shard_bytes`` bounds the text per task. The model keeps the top ``max_weights`` by magnitude.

    With ``ratio_smoothing`` (binary classification only), each feature is scaled during training by
    its log-count ratio (Wang and Manning, 2012). Rare class-specific features can then overcome the
    penalty, while features common to both classes cannot. The scales are folded into the weights.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int
    min_examples: int = 1
    ratio_smoothing: float | None = None
    shard_bytes: int = 16 << 20
    max_weights: int = 1 << 18

    def fit(
        self,
        examples: DataFrame,
        featurise: Callable[[pa.Array], SparseRows],
        outputs: int,
    ) -> LinearModel:
        """Train on a materialized DataFrame with ``text`` and ``label`` columns.

        Labels are 0 or 1 for a single output, and zero-based class indices for multiple outputs.
        """
        text_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shard_count = text_bytes // self.shard_bytes + 1
        sharded = examples.select("text", "label", F.xxhash64("text").alias("turn"))
        sharded = sharded.repartitionById(
            shard_count, F.pmod("turn", F.lit(shard_count)).cast("int")
        )

        def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            parts = [
                (featurise(part["text"]), part["label"].to_pylist())
                for part in slice_batches(batches)
            ]
            if parts:
                model = self.fit_shard(parts, outputs)
                row_indices, column_indices = np.nonzero(model.weights)
                weights = model.weights[row_indices, column_indices] / shard_count
                yield {
                    "feature": model.features[row_indices],
                    "output": column_indices,
                    "weight": weights,
                }

        shard_weights = map_batches(
            sharded.sortWithinPartitions("turn", "label"),
            train_partition,
            "feature bigint, output int, weight double",
        )
        mean_weights = shard_weights.groupBy("feature", "output").agg(
            F.sum(F.col("weight").cast("decimal(18,9)")).cast("float").alias("weight")
        )
        ranked_weights = mean_weights.orderBy(
            F.abs("weight").desc(), "feature", "output"
        )
        top_weights = ranked_weights.limit(self.max_weights).toArrow()
        features, row_indices = np.unique(
            top_weights["feature"].to_numpy(), return_inverse=True
        )
        weights = np.zeros((len(features), outputs), np.float32)
        weights[row_indices, top_weights["output"].to_numpy()] = top_weights[
            "weight"
        ].to_numpy()
        return LinearModel(features.astype(np.uint32), weights)

    def fit_shard(self, parts: LabelledParts, outputs: int) -> LinearModel:
        """Train on one shard for ``epochs`` passes, updating after each example."""
        vocabulary = self._frequent_features([rows.features for rows, _ in parts])
        parts = [(rows.numbered_by(vocabulary), labels) for rows, labels in parts]
        scales = self._scales(parts, len(vocabulary))
        for rows, _ in parts:
            np.multiply(rows.values, scales[rows.features], out=rows.values)
        targets = np.eye(outputs) if outputs > 1 else np.array([[0.0], [1.0]])
        linear_acc, squared_acc = np.zeros((2, len(vocabulary), outputs), np.float32)
        for rows, labels in parts * self.epochs:
            for (start, stop), label in zip(pairwise(rows.offsets), labels):
                features = rows.features[start:stop]
                values = rows.values[start:stop]
                old_linear_acc = linear_acc.take(features, axis=0)
                old_squared_acc = squared_acc.take(features, axis=0)
                weights = self._weights(old_linear_acc, old_squared_acc)
                error = logits_to_probabilities(values @ weights) - targets[label]
                gradient = np.outer(values, error.astype(np.float32))
                new_squared_acc = old_squared_acc + gradient**2
                sigma = (
                    np.sqrt(new_squared_acc) - np.sqrt(old_squared_acc)
                ) / self.alpha
                linear_acc[features] = old_linear_acc + gradient - sigma * weights
                squared_acc[features] = new_squared_acc
        return LinearModel(
            vocabulary, self._weights(linear_acc, squared_acc) * scales[:, None]
        )

    def _scales(self, parts: LabelledParts, feature_count: int) -> np.ndarray:
        """Compute log-count ratio scales. Features in every example are intercepts, with scale 1."""
        if self.ratio_smoothing is None:
            return np.ones(feature_count, np.float32)
        counts = np.zeros((2, feature_count))
        for rows, labels in parts:
            np.add.at(
                counts, (np.repeat(labels, np.diff(rows.offsets)), rows.features), 1
            )
        class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        log_negative, log_positive = np.log(
            counts / class_shares + self.ratio_smoothing
        )
        is_intercept = counts.sum(axis=0) == sum(len(labels) for _, labels in parts)
        return np.where(is_intercept, 1, np.abs(log_positive - log_negative)).astype(
            np.float32
        )

    def _frequent_features(self, features: list[np.ndarray]) -> np.ndarray:
        sorted_features = np.concatenate(features)
        sorted_features.sort()
        shifted = sorted_features[self.min_examples - 1 :]
        frequent = shifted[shifted == sorted_features[: len(shifted)]]
        return frequent[run_start_mask(frequent)]

    def _weights(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        """Return the closed-form weights minimising cumulative linearised loss plus penalties."""
        soft_thresholded = np.clip(linear_acc, -self.l1, self.l1) - linear_acc
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_acc)) / self.alpha + self.l2
        )
