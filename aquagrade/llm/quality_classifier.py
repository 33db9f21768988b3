"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). The labelled sample is converted to sparse vectors in
parallel, materialized in a fixed random order and split into shards. The fixed-size optimizer state
is passed from each shard's task to the next, so the model is identical to sequential FTRL for any
number of shards. Scoring a document takes one sparse dot product.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from aquagrade.llm.frames import store, deterministic_uniform
from aquagrade.llm.texts import (
    Batches,
    extend_hashes,
    hash_strings,
    map_texts,
    run_starts,
    split_words,
    struct_array,
    to_binary,
)
from aquagrade.session import get_shuffle_partitions
from aquagrade.sources.scratch import scratch_scope

FEATURE_BITS = 20
MAX_SAMPLE_SIZE = 2_000_000
SHARD_ENTRIES = 2**23

_BIAS_INDEX = 2**FEATURE_BITS
_BIAS_VALUE = 0.1
_REPEATED_WORD_FEATURE = 0
# The per-feature learning rate is _ALPHA / (_BETA + sqrt(sum of squared gradients)).
_ALPHA, _BETA = 20.0, 1.0
_L1, _L2 = 0.1, 0.001


class _OptimizerState(NamedTuple):
    """Per-feature FTRL accumulators.

    Attributes:
        pull: The sum of adjusted gradients (z in the paper).
        history: The square root of the sum of squared gradients (sqrt(n) in the paper).
    """

    pull: np.ndarray
    history: np.ndarray

    def weights(self) -> np.ndarray:
        return (self.pull.clip(-_L1, _L1) - self.pull) / (
            (_BETA + self.history) / _ALPHA + _L2
        )

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> float:
        """Update the state in place with one example, and return its log loss before the update."""
        active = _OptimizerState(self.pull[features], self.history[features])
        weights = active.weights()
        margin = weights @ values
        gradient = (_sigmoid(margin) - label) * values
        self.history[features] = new_norm = np.sqrt(active.history**2 + gradient**2)
        self.pull[features] = (
            active.pull + gradient - (new_norm - active.history) / _ALPHA * weights
        )
        return np.logaddexp(0, -margin if label else margin)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 40_000,
    tolerance: float = 1e-3,
    shard_entries: int = SHARD_ENTRIES,
) -> np.ndarray:
    """Fit feature weights that predict the binary `quality` column of `labels` from the text.

    Training uses the full texts of a bounded sample of about `sample_size` labels, selected by a
    hash of their ids. Labels that are null, are not 0 or 1, or have no matching document are
    ignored; if none remain, all weights are 0. Duplicate rows each count as an example. Training
    stops after the first epoch that reduces the sample's mean log loss by less than `tolerance`.
    `shard_entries` bounds the work repeated when a task is retried, and does not affect the weights.
    """
    if not 0 < sample_size <= MAX_SAMPLE_SIZE:
        raise ValueError(f"sample_size must be between 1 and {MAX_SAMPLE_SIZE}")
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    sampled_labels = valid_labels.filter(
        deterministic_uniform("doc_id") * valid_labels.count() < sample_size
    )
    sample = broadcast(
        sampled_labels.orderBy("doc_id", "quality").limit(2 * sample_size)
    )

    state = np.zeros((2, _BIAS_INDEX + 1))
    prev_loss = math.inf
    with scratch_scope():
        examples = _materialize_examples(
            docs.select("doc_id", "text").join(sample, "doc_id")
        )
        n_examples, n_entries = examples.selectExpr(
            "count(*)", "nvl(sum(n_entries), 0)"
        ).first()
        shard_bounds = pairwise(
            np.linspace(0, 1, math.ceil(n_entries / shard_entries) + 1)
        )
        shards = [
            examples.filter(f"turn >= {start}D AND turn < {end}D")
            for start, end in shard_bounds
        ]
        while shards:
            loss = 0.0
            for shard in shards:
                state, loss = _train_on_shard(shard, state, loss)
            if not prev_loss - loss >= tolerance * n_examples:
                break
            prev_loss = loss
    return _OptimizerState(*state).weights().astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a `score` column with the probability of label 1, based only on the row's text.

    A null or empty text is scored from the bias term alone.
    """

    def score(texts: pa.Array) -> pa.Array:
        text_indices, features, values = _vectorize_texts(texts)
        return pa.array(
            _sigmoid(np.bincount(text_indices, weights[features] * values, len(texts)))
        )

    return docs.withColumn("score", map_texts(docs.sparkSession, score, "double"))


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _vectorize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix as (text index, feature, value) arrays, sorted by text.

    Features are hashed unigrams and bigrams. A run of punctuation counts as a word, and all bigrams
    of a repeated word share one feature. Counts are square-rooted and L2-normalized, and a constant
    bias term is added.
    """
    words = split_words(pc.replace_substring_regex(texts, "[[:punct:]]+", r" \0 "))
    unigrams = hash_strings(words.distinct)[words.codes]
    bigram_starts = np.flatnonzero(words.owners[1:] == words.owners[:-1])
    left = unigrams[bigram_starts]
    right = unigrams[bigram_starts + 1]
    bigrams = np.where(
        left == right, _REPEATED_WORD_FEATURE, extend_hashes(left, right)
    )

    def pack_keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return text_indices << 32 | (hashes >> (64 - FEATURE_BITS)).view(np.int64)

    bias_keys = np.arange(len(texts)) << 32 | _BIAS_INDEX
    keys = [
        pack_keys(words.owners, unigrams),
        pack_keys(words.owners[bigram_starts], bigrams),
        bias_keys,
    ]
    keys = np.sort(np.concatenate(keys))
    starts = run_starts(keys)
    text_indices, features = np.divmod(keys[starts], 2**32)

    values = np.where(
        features == _BIAS_INDEX, 0, np.sqrt(np.diff(starts, append=len(keys)))
    )
    values /= np.sqrt(np.maximum(np.bincount(text_indices, values**2), 1))[text_indices]
    values[features == _BIAS_INDEX] = _BIAS_VALUE
    return text_indices, features, values


def _materialize_examples(labelled: DataFrame) -> DataFrame:
    """Vectorize the labelled documents and materialize them as training examples.

    Each row has a random sort key `turn` between 0 and 1, the `quality` label, and a sparse vector
    of `n_entries` packed `features` and `values`.
    """

    def vectorize(texts: pa.Array) -> pa.StructArray:
        text_indices, features, values = _vectorize_texts(texts)
        n_entries = np.bincount(text_indices)
        return struct_array(
            n_entries=n_entries,
            features=to_binary(features.astype(np.int32), n_entries),
            values=to_binary(values.astype(np.float32), n_entries),
        )

    schema = "n_entries long, features binary, values binary"
    vector = map_texts(labelled.sparkSession, vectorize, schema).alias("vector")
    # Range-partition by `turn` so that each shard's task can skip the files of other shards.
    n_partitions = get_shuffle_partitions(labelled.sparkSession)
    keyed = labelled.withColumn("turn", deterministic_uniform("doc_id", "text"))
    partitioned = keyed.repartitionById(
        n_partitions, expr(f"int(turn * {n_partitions})")
    )
    return store(
        partitioned.select("turn", "quality", vector).select(
            "turn", "quality", "vector.*"
        )
    )


def _train_on_shard(
    shard: DataFrame, state: np.ndarray, loss: float
) -> tuple[np.ndarray, float]:
    """Train on one shard in a single task, and return the updated state and cumulative loss."""
    broadcast_state = shard.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Batches) -> Batches:
        new_state = broadcast_state.value.copy()
        total_loss = loss
        optimizer = _OptimizerState(*new_state)
        for row in (row for batch in batches for row in batch.to_pylist()):
            features = np.frombuffer(row["features"], np.int32).astype(int)
            values = np.frombuffer(row["values"], np.float32).astype(float)
            total_loss += optimizer.learn(features, values, row["quality"])
        yield pa.record_batch({"state": [new_state.tobytes()], "loss": [total_loss]})

    sorted_shard = shard.coalesce(1).sortWithinPartitions("turn", "quality")
    (result,) = (
        sorted_shard.mapInArrow(train_partition, "state binary, loss double")
        .toArrow()
        .to_pylist()
    )
    broadcast_state.destroy()
    return np.frombuffer(result["state"]).reshape(state.shape), result["loss"]
