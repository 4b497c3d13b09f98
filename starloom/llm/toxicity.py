"""Toxicity scoring with FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

Features indicate the presence of unigrams, bigrams and skip-grams that skip up to two words. They
are hashed to 32 bits, so no vocabulary is needed and a long non-toxic text is unlikely to collide
with a toxic feature. L1 regularisation keeps the weights sparse enough to broadcast, so scoring
is a single pass over the full texts with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import HASH_BASE
from starloom.llm.execution import ColumnBatch, map_slices, store
from starloom.llm.ftrl import (
    FtrlConfig,
    LinearModel,
    SparseRows,
    in_hash_sample,
    logits_to_probabilities,
)
from starloom.llm.units import split_terms
from starloom.operators.lookup import fits_broadcast
from starloom.storage.scratch import scratch_scope

DEFAULT_OPTIMISER = FtrlConfig(
    alpha=3.0, beta=1.0, l1=2.0, l2=0.01, epochs=4, min_examples=2, ratio_smoothing=2
)
# Distances between the two words of a pair: 1 produces bigrams, larger values skip-grams.
_PAIR_DISTANCES = (1, 2, 3)
# Pairs use the upper half of the hash space. Each word occurs in six pairs, so pairs are scaled
# down; otherwise they would dilute a predictive word's weight and each stay below the L1 threshold.
_FIRST_PAIR_FEATURE = 1 << 31
_PAIR_VALUE = 0.3


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    training: FtrlConfig = DEFAULT_OPTIMISER,
) -> LinearModel:
    """Train a model on documents joined by ``doc_id`` to a ``toxic`` label of 0 or 1.

    If more than ``max_examples`` documents are labelled, about that many are sampled by id hash.
    Labels with nulls or no matching document are ignored, a document is toxic if any of its labels
    is, and texts are deduplicated. With no training examples, the model scores every text 0.5.
    """
    valid_labels = labels.select(
        "doc_id", (labels["toxic"].cast("int") > 0).alias("toxic")
    ).dropna()
    sampled = valid_labels.where(
        in_hash_sample("doc_id", max_examples / max(valid_labels.count(), 1), "sample")
    )
    with scratch_scope():
        doc_labels = store(
            sampled.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
        )
        if fits_broadcast(doc_labels, doc_labels.count()):
            doc_labels = F.broadcast(doc_labels)
        examples = docs.select("doc_id", docs["text"].cast("string")).join(
            doc_labels, "doc_id"
        )
        distinct_examples = store(examples.select("text", "label").distinct())
        return training.fit(distinct_examples, _extract_features, outputs=1)


def score_toxicity(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

    Null or empty texts are scored using only the intercept.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> ColumnBatch:
        probabilities = logits_to_probabilities(
            broadcast_model.value.logits(_extract_features(batch["text"]))
        )
        return {"doc_id": batch["doc_id"], "score": probabilities.ravel()}

    texts = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return map_slices(texts, score_batch, "doc_id bigint, score double")


def _extract_features(texts: pa.Array) -> SparseRows:
    """Build hashed word and word-pair features. Feature 0 is the intercept, set for every text."""
    terms = split_terms(texts)
    intercept_keys = np.arange(len(texts), dtype=np.uint64) << 32
    word_hashes = terms.symbols
    row_prefixes = np.repeat(intercept_keys, terms.sizes)
    keys = [intercept_keys, row_prefixes | word_hashes >> 33]
    for distance in _PAIR_DISTANCES:
        pair_hashes = (
            (word_hashes[:-distance] + distance) * HASH_BASE + word_hashes[distance:]
        ) >> 33
        is_same_text = row_prefixes[:-distance] == row_prefixes[distance:]
        keys.append(
            (row_prefixes[distance:] | _FIRST_PAIR_FEATURE | pair_hashes)[is_same_text]
        )
    feature_counts = SparseRows.counting(
        len(texts), np.concatenate(keys), feature_bits=32
    )
    values = np.where(feature_counts.features < _FIRST_PAIR_FEATURE, 1, _PAIR_VALUE)
    return feature_counts._replace(values=values.astype(np.float32))
