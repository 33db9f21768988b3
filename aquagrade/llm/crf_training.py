"""Distributed training of a conditional random field on batches stored in a table.

Each task runs forward-backward over its batches, and Spark sums the resulting gradients by label.
No text is collected to the driver. It runs L-BFGS (Liu and Nocedal, 1989) on a model whose size
depends only on the number of labels and hashed features.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aquagrade.llm.crf import ChainModel, Sequences, accumulate_gradients
from aquagrade.llm.texts import Batches, from_binary, limit_arrow_batch_size

_ARRAYS = ("lengths", "codes", "holders", "features", "labels")
BATCH_SCHEMA = ", ".join(["n_words long", *(f"{name} binary" for name in _ARRAYS)])

L2_PENALTY = 1.0
# Each task pre-aggregates its batches, so this caps the number of partial gradients per label.
_MAX_TASKS = 64
_LBFGS_HISTORY_SIZE = 5
_INITIAL_STEP_SIZE = 0.1


class Objective(NamedTuple):
    """A loss, its gradient, and a positive estimate of its Hessian diagonal."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def pack_batch(batch: Sequences, labels: np.ndarray) -> pa.RecordBatch:
    """Serialise sequences and their word labels into a single row matching BATCH_SCHEMA."""
    arrays = batch._asdict() | {"labels": labels}
    packed = {name: [arrays[name].astype(np.int32).tobytes()] for name in _ARRAYS}
    return pa.record_batch({"n_words": [len(labels)]} | packed)


def train_crf(
    train_df: DataFrame, n_labels: int, n_features: int, tolerance: float
) -> ChainModel:
    """Fit an L2-regularised CRF until a step gains less than `tolerance` nats per word."""
    weights = np.zeros((n_labels, n_features + n_labels), np.float32)
    if n_words := train_df.selectExpr("sum(n_words)").first()[0]:
        weights = minimise(
            lambda w: compute_objective(train_df, w), weights, tolerance * n_words
        )
    return ChainModel.view_of(weights)


def compute_objective(train_df: DataFrame, weights: np.ndarray) -> Objective:
    """Compute the L2-regularised negative log-likelihood of all batches, with its derivatives."""
    limit_arrow_batch_size(train_df.sparkSession)
    weights_bc = train_df.sparkSession.sparkContext.broadcast(weights)

    def compute_gradients(batches: Batches) -> Batches:
        derivs = np.zeros((2, *weights_bc.value.shape), np.float32)
        loss = 0.0
        model, gradient, curvature = map(
            ChainModel.view_of, (weights_bc.value, *derivs)
        )
        for row in (row for batch in batches for row in batch.to_pylist()):
            arrays = {
                name: np.frombuffer(row[name], np.int32).astype(int) for name in _ARRAYS
            }
            labels = arrays.pop("labels")
            sequences = Sequences(n_distinct=arrays["codes"].max() + 1, **arrays)
            loss += accumulate_gradients(model, sequences, labels, gradient, curvature)
        for label, values in enumerate(derivs.swapaxes(0, 1)):
            yield pa.record_batch(
                {"label": [label], "loss": [loss], "slopes": [values.tobytes()]}
            )

    def sum_gradients(group: pa.Table) -> pa.Table:
        derivs = (
            np.frombuffer(blob.as_py(), np.float32).astype(float)
            for blob in group["slopes"]
        )
        total = sum(derivs).astype(np.float32).tobytes()
        loss = sum(group["loss"].to_pylist())
        return pa.table(
            {"label": group["label"][:1], "loss": [loss], "slopes": [total]}
        )

    schema = "label long, loss double, slopes binary"
    grads_df = train_df.coalesce(_MAX_TASKS).mapInArrow(compute_gradients, schema)
    sums = (
        grads_df.groupBy("label")
        .applyInArrow(sum_gradients, schema)
        .toArrow()
        .sort_by("label")
    )
    weights_bc.destroy()
    derivs, _ = from_binary(sums["slopes"].combine_chunks(), np.float32)
    gradient, curvature = derivs.reshape(len(weights), 2, -1).swapaxes(0, 1)
    loss = sums["loss"][0].as_py() + L2_PENALTY * float(np.vdot(weights, weights)) / 2
    return Objective(loss, gradient + L2_PENALTY * weights, curvature + L2_PENALTY)


def minimise(
    objective: Callable[[np.ndarray], Objective], point: np.ndarray, tolerance: float
) -> np.ndarray:
    """Minimise a convex objective using L-BFGS with a backtracking line search.

    Stops when both the predicted and the actual decrease in loss are below `tolerance`.
    """
    current = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = _quasi_newton_step(current, history)
        predicted_decrease = -np.vdot(step, current.gradient) / 2
        while not (candidate := objective(point + step)).loss < current.loss:
            step /= 4
            if not -np.vdot(step, current.gradient) > tolerance:
                return point
        if np.vdot(step, grad_diff := candidate.gradient - current.gradient) > 0:
            history.append((step, grad_diff))
        if max(predicted_decrease, current.loss - candidate.loss) < tolerance:
            return point + step
        point, current = point + step, candidate


def _quasi_newton_step(current: Objective, history: deque) -> np.ndarray:
    """Compute the L-BFGS step by two-loop recursion over past (step, gradient difference) pairs."""
    direction, alphas = -current.gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    scale = _INITIAL_STEP_SIZE
    if history:
        step, grad_diff = history[-1]
        scale = np.vdot(step, grad_diff) / np.vdot(
            grad_diff, grad_diff / current.curvature
        )
    direction *= scale / current.curvature
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (
            alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction
