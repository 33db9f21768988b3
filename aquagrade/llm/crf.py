"""A linear-chain conditional random field over hashed word features."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from aquagrade.llm.texts import run_offsets, concat_ranges


class Sequences(NamedTuple):
    """A batch of dictionary-encoded word sequences, with features stored once per distinct word.

    Attributes:
        lengths: The number of words in each sequence.
        codes: For each word occurrence, its index among the `n_distinct` distinct words.
        holders: For each entry of `features`, the index of the distinct word it belongs to.
    """

    lengths: np.ndarray
    codes: np.ndarray
    n_distinct: int
    holders: np.ndarray
    features: np.ndarray


class Posterior(NamedTuple):
    """Per-word label marginals, expected transition counts, and the log partition function."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


class ChainModel(NamedTuple):
    """CRF parameters: `weights` by (label, feature) and `transitions` by (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def view_of(cls, params: np.ndarray) -> "ChainModel":
        """Return a view of a matrix with one row per label: feature weights, then transitions."""
        return cls(*np.hsplit(params, [-len(params)]))

    def scores(self, batch: Sequences) -> np.ndarray:
        """Return the emission score (sum of feature weights) per word occurrence and label."""
        label_scores = [
            np.bincount(batch.holders, weights[batch.features], batch.n_distinct)
            for weights in self.weights
        ]
        return (
            np.column_stack(label_scores).astype(np.float32).take(batch.codes, axis=0)
        )


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Run exact inference on a batch of sequences, given one row of `scores` per word.

    Words are packed in time-major order, longest sequence first, so each step of the recursions is
    a single matrix product over all active sequences.
    """
    position = concat_ranges(0, lengths)
    step_offsets = run_offsets(np.bincount(position))
    packed_idx = step_offsets[position] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    steps = [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]

    max_score = scores.max(axis=1, keepdims=True)
    emissions = np.empty_like(scores)
    emissions[packed_idx] = np.exp(scores - max_score)
    exp_trans = np.exp(transitions).astype(scores.dtype)
    ones = np.ones((len(exp_trans), 1), scores.dtype)

    alpha = emissions.copy()
    scale = np.empty_like(max_score)
    for prev_step, step in pairwise([None, *steps]):
        current = alpha[step]
        if prev_step:
            current *= alpha[prev_step][: len(current)] @ exp_trans
        current /= np.matmul(current, ones, out=scale[step])

    beta = np.ones_like(scores)
    emissions /= scale
    for step, prev_step in pairwise(reversed(steps)):
        current = emissions[step]
        current *= beta[step]
        np.matmul(current, exp_trans.T, out=beta[prev_step][: len(current)])

    dst_idx = np.flatnonzero(position)
    pairs = alpha.take(packed_idx[dst_idx - 1], axis=0).T @ emissions.take(
        packed_idx[dst_idx], axis=0
    )
    log_partition = np.log(scale).sum(dtype=float) + max_score.sum(dtype=float)
    return Posterior(
        (alpha * beta).take(packed_idx, axis=0), exp_trans * pairs, log_partition
    )


def accumulate_gradients(
    model: ChainModel,
    batch: Sequences,
    labels: np.ndarray,
    gradient: ChainModel,
    curvature: ChainModel,
) -> float:
    """Return the negative log-likelihood of `labels` and accumulate its derivatives in place.

    First derivatives are added to `gradient`, and second-derivative estimates to `curvature`.
    """
    scores = model.scores(batch)
    word_idx = np.arange(len(labels))
    marginals, expected, log_partition = forward_backward(
        scores, batch.lengths, model.transitions
    )
    dst_idx = np.flatnonzero(concat_ranges(0, batch.lengths))
    observed = np.zeros(model.transitions.shape)
    np.add.at(observed, (labels[dst_idx - 1], labels[dst_idx]), 1)
    gradient.transitions[:] += expected - observed
    # A word's many feature weights are updated together, so transitions can take much larger steps.
    curvature.transitions[:] += (np.abs(expected - observed) + np.sqrt(observed)) / 10

    def sum_by_feature(per_word: np.ndarray) -> np.ndarray:
        per_distinct = np.bincount(batch.codes, per_word, batch.n_distinct)
        return np.bincount(
            batch.features, per_distinct[batch.holders], model.weights.shape[1]
        )

    for label, probability in enumerate(marginals.T):
        errors = probability - (labels == label)
        gradient.weights[label] += sum_by_feature(errors)
        curvature.weights[label] += sum_by_feature(np.abs(errors))
    gold_score = (
        scores[word_idx, labels].sum(dtype=float) + (observed * model.transitions).sum()
    )
    return log_partition - gold_score
