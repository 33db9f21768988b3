"""A feed-forward network that predicts a symbol from its left and right context.

The output layer is a hierarchical softmax. Symbols are numbered by descending frequency and split
into groups of GROUP_SIZE. The groups are the leaves of a tree in which each node has FAN_OUT groups
and FAN_OUT child nodes, so a symbol's id determines its path and frequent symbols have short paths.
A probability is a product of small softmaxes: one at each node on the path, and one within the
group. Its cost is logarithmic in the vocabulary size.

The weights are stored as rows of ROW_WIDTH values. A group's row holds an embedding for each of its
symbols, used for both input and output. A node's row holds a gate on the hidden layer. Both end in
fixed priors, the log frequencies of their choices. A fixed number of additional rows hold the
layers shared by all symbols. A text requires only the rows that its own symbols use.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aquagrade.llm.texts import run_offsets, run_starts, mix_hashes

CONTEXT_RADIUS = 2
GROUP_SIZE = 8
FAN_OUT = 8

_VECTOR, _HIDDEN, _CHOICES = 8, 16, 2 * FAN_OUT
ROW_WIDTH = GROUP_SIZE * (_VECTOR + 1)
# Multiplying by these matrices repeats values across a group's embeddings, which is much faster
# than broadcasting.
_MEMBER_INDICATOR = np.eye(GROUP_SIZE, dtype=np.float32).repeat(_VECTOR, axis=1)
_COORDINATE_INDICATOR = np.tile(np.eye(_VECTOR, dtype=np.float32), GROUP_SIZE)
_CONTEXT_POSITIONS = np.delete(np.arange(2 * CONTEXT_RADIUS + 1), CONTEXT_RADIUS)

# Enough tree levels for 78 billion symbols.
_N_LEVELS = 11
_SHARED_SHAPES = (
    (2 * CONTEXT_RADIUS * _VECTOR, _HIDDEN),
    (_HIDDEN, _VECTOR),
    (_N_LEVELS, _HIDDEN, _CHOICES),
)
_SHARED_ENDS = np.cumsum([math.prod(shape) for shape in _SHARED_SHAPES])
# Row ids: groups count up from 0, shared layers are just below 0, and nodes are below those.
_ROOT_ROW = -1 - math.ceil(_SHARED_ENDS[-1] / ROW_WIDTH)

STEPS_PER_EPOCH = 1500
_SHARED_RATE, _MOMENTUM, _MEMORY = 0.02, 0.9, 0.99
# A row's learning rate is _ROW_RATE / sqrt(usage count + _ROW_DAMPING).
_ROW_RATE, _ROW_DAMPING = 1.6, 30
_SCORING_BATCH_SIZE = 3000
_NUM_FREQUENT_GROUPS = 12
_SAFE_LOGIT, _LEAST_LOGIT = 30, -60


def get_group_paths(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the node row ids and branch choices on each group's path, indexed by level and group.

    The choice is -1 at levels beyond the end of a path.
    """
    nodes, choices = np.divmod(groups, FAN_OUT)
    leaf_to_root = [(nodes, choices)]
    while (nodes > 0).any():
        nodes, choices = (nodes - 1) // FAN_OUT, np.where(
            nodes > 0, FAN_OUT + (nodes - 1) % FAN_OUT, -1
        )
        leaf_to_root.append((nodes, choices))
    nodes, choices = map(np.array, zip(*leaf_to_root, strict=True))
    root_first_idx = (
        (choices >= 0).sum(axis=0) - 1 - np.arange(len(leaf_to_root))[:, None]
    )
    nodes, choices = (
        np.take_along_axis(steps, root_first_idx, 0) for steps in (nodes, choices)
    )
    return _ROOT_ROW - nodes, choices


def get_required_row_ids(symbols: np.ndarray) -> np.ndarray:
    """Return the sorted ids of all weight rows needed for texts made of these symbols."""
    groups = np.unique(symbols // GROUP_SIZE)
    nodes, choices = get_group_paths(groups)
    return np.concatenate(
        [np.unique(nodes[choices >= 0]), np.arange(_ROOT_ROW + 1, 0), groups]
    )


def count_branch_choices(
    symbols: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the required row ids and the count of each choice, stored at its prior's position."""
    row_ids, (groups, members) = get_required_row_ids(symbols), np.divmod(
        symbols, GROUP_SIZE
    )
    choice_counts = np.zeros((len(row_ids), ROW_WIDTH))
    np.add.at(
        choice_counts, (np.searchsorted(row_ids, groups), members - GROUP_SIZE), counts
    )
    for nodes, choices in zip(*get_group_paths(groups), strict=True):
        on_path = choices >= 0
        indices = np.searchsorted(row_ids, nodes[on_path]), choices[on_path] - _CHOICES
        np.add.at(choice_counts, indices, counts[on_path])
    return row_ids, choice_counts


def untrained_rows(row_ids: np.ndarray, made: np.ndarray) -> np.ndarray:
    """Return initial weights that predict from symbol frequency alone.

    `made` holds the total counts from `count_branch_choices`, or any multiple of them.
    """
    weight_ids = (row_ids[:, None] * ROW_WIDTH + np.arange(ROW_WIDTH)).view(np.uint64)
    noise = mix_hashes(weight_ids) / 2.0**63 - 1
    frequencies = made / np.maximum(made.sum(axis=1, keepdims=True), 1e-30)
    priors = np.log(
        frequencies, out=np.full(made.shape, -np.inf), where=frequencies > 0
    )
    is_group = row_ids >= 0
    is_node = row_ids <= _ROOT_ROW
    rows = 0.3 * noise
    rows[is_group] = np.hstack(
        [0.1 * noise[is_group, :-GROUP_SIZE], priors[is_group, -GROUP_SIZE:]]
    )
    rows[is_node, :-_CHOICES], rows[is_node, -_CHOICES:] = (
        0.3,
        priors[is_node, -_CHOICES:],
    )
    return rows.astype(np.float32)


class SparseGradient(NamedTuple):
    """A sparse gradient for a weight `table`: `values` at the indices `entries`, which may repeat.

    `owners` holds the index of the network row that each entry belongs to.
    """

    table: np.ndarray
    entries: np.ndarray
    values: np.ndarray
    owners: np.ndarray

    def descend(self, learning_rates: np.ndarray) -> None:
        """Apply a gradient descent step to the table in place, with one learning rate per entry."""
        # Viewing the weights as complex numbers lets the scatter-add update two at a time.
        pairs = self.values.view(np.complex64).T
        updates = np.multiply(pairs, (-learning_rates).astype(np.complex64), order="C")
        indices = self.entries * len(pairs) + np.arange(len(pairs))[:, None]
        np.add.at(
            self.table.reshape(-1).view(np.complex64), indices.ravel(), updates.ravel()
        )


class _Examples(NamedTuple):
    """A batch of windows sorted by target address. `context` holds the neighbours' addresses."""

    places: np.ndarray
    groups: np.ndarray
    members: np.ndarray
    context: np.ndarray


class WindowNetwork:
    """The subnetwork stored in `rows`, with sorted `row_ids` from `get_required_row_ids`.

    A symbol's address is its index in the embedding table. A final group of constant embeddings
    serves as padding at text boundaries. Activations have one row per example.
    """

    def __init__(self, row_ids: np.ndarray, rows: np.ndarray) -> None:
        self.row_ids, self._rows = row_ids, rows
        self._kinds = np.searchsorted(row_ids, [_ROOT_ROW + 1, 0])
        node_rows, shared_rows, group_rows = np.split(rows, self._kinds)
        self.shared = shared_rows.flatten()
        self._mixer, self._to_query, self._to_choice = _unpack_layers(self.shared)
        self.gates = node_rows[:, :_HIDDEN].copy()
        self._node_priors = node_rows[:, -_CHOICES:].copy()
        self._by_group = np.pad(
            group_rows[:, :-GROUP_SIZE], ((0, 1), (0, 0)), constant_values=0.5
        )
        self.vectors = self._by_group.reshape(-1, _VECTOR)
        self._group_priors = group_rows[:, -GROUP_SIZE:].copy()
        self._group_ids = row_ids[self._kinds[1] :]
        self._end_of_text = GROUP_SIZE * len(self._group_ids)
        nodes, self._choices = get_group_paths(self._group_ids)
        self._nodes = np.searchsorted(row_ids, nodes)
        self._first_at_level = (self._choices < 0).sum(axis=1)

    def rows(self) -> np.ndarray:
        """Return a copy of the current weight rows."""
        rows = self._rows.copy()
        node_rows, shared_rows, group_rows = np.split(rows, self._kinds)
        node_rows[:, :_HIDDEN], shared_rows[:] = self.gates, self.shared.reshape(
            shared_rows.shape
        )
        group_rows[:, :-GROUP_SIZE] = self._by_group[:-1]
        return rows

    def addresses(self, symbols: np.ndarray) -> np.ndarray:
        groups = pc.index_in(
            symbols // GROUP_SIZE, pa.array(self._group_ids)
        ).to_numpy()
        return (groups * GROUP_SIZE + symbols % GROUP_SIZE).astype(np.int32)

    def lay_out(self, addresses: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a sliding window view of the texts, with CONTEXT_RADIUS padding around each."""
        padded = np.insert(
            addresses, run_offsets(lengths).repeat(CONTEXT_RADIUS), self._end_of_text
        )
        return np.lib.stride_tricks.sliding_window_view(padded, 2 * CONTEXT_RADIUS + 1)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the log probability of each window's centre symbol, skipping padding."""
        log_probs = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), _SCORING_BATCH_SIZE):
            batch = self._examples(windows[start : start + _SCORING_BATCH_SIZE])
            _, hidden = self._forward(batch.context)
            _, exp_logits = self._within_groups(batch.groups, hidden @ self._to_query)
            total = _log_probability(exp_logits, batch.members)
            for level, rows, nodes, choices in self._decisions(batch.groups):
                total[rows] += _log_probability(
                    self._at_nodes(level, nodes, hidden[rows])[-1], choices
                )
            log_probs[start + batch.places] = total
        return log_probs[windows[:, CONTEXT_RADIUS] != self._end_of_text]

    def train(self, windows: np.ndarray, n_epochs: int) -> np.ndarray:
        """Train for `n_epochs` of STEPS_PER_EPOCH shuffled batches and return row usage counts.

        A batch takes every STEPS_PER_EPOCH-th window, so it mixes all texts. The shared layers are
        optimized with Adam. The other rows get sparse updates, with a learning rate that decreases
        with their usage count. All learning rates decay linearly to 0 over the run.
        """
        usage_counts = self._uses(windows[:, CONTEXT_RADIUS])
        learning_rates = np.append(
            _ROW_RATE / np.sqrt(usage_counts + _ROW_DAMPING), 0
        ).astype(np.float32)
        exp_avg = np.zeros_like(self.shared)
        exp_avg_sq = np.zeros_like(self.shared)
        batch_offsets = np.tile(
            np.random.default_rng(0).permutation(STEPS_PER_EPOCH), n_epochs
        )
        for step, offset in enumerate(batch_offsets):
            grad_shared, sparse_grads = self.gradient(windows[offset::STEPS_PER_EPOCH])
            lr_decay = 1 - step / len(batch_offsets)
            exp_avg += (1 - _MOMENTUM) * (grad_shared - exp_avg)
            exp_avg_sq += (1 - _MEMORY) * (grad_shared**2 - exp_avg_sq)
            bias_correction = math.sqrt(1 - _MEMORY ** (step + 1)) / (
                1 - _MOMENTUM ** (step + 1)
            )
            self.shared -= (
                _SHARED_RATE
                * lr_decay
                * bias_correction
                * exp_avg
                / (np.sqrt(exp_avg_sq) + 1e-6)
            )
            for grad in sparse_grads:
                grad.descend(lr_decay * learning_rates.take(grad.owners))
        return usage_counts

    def gradient(self, windows: np.ndarray) -> tuple[np.ndarray, list[SparseGradient]]:
        """Compute the gradient of the negative log-likelihood, summed over the windows.

        Return a dense gradient for `shared` and sparse gradients for the embeddings and gates used.
        """
        _, groups, members, context = self._examples(windows)
        inputs, hidden = self._forward(context)
        grad_shared = np.zeros_like(self.shared)
        grad_mixer, grad_to_query, grad_to_choice = _unpack_layers(grad_shared)

        query = hidden @ self._to_query
        vectors, exp_logits = self._within_groups(groups, query)
        grad_query, grads = self._back_from_groups(
            groups, query, vectors, _logit_gradient(exp_logits, members)
        )
        grad_to_query[:], grad_hidden = (
            hidden.T @ grad_query,
            grad_query @ self._to_query.T,
        )

        for level, rows, nodes, choices in self._decisions(groups):
            gates, gated, exp_logits = self._at_nodes(level, nodes, hidden[rows])
            grad_logits = _logit_gradient(exp_logits, choices)
            grad_to_choice[level], grad_gated = (
                gated.T @ grad_logits,
                grad_logits @ self._to_choice[level].T,
            )
            if level == 0:
                grad_hidden += grad_gated
                continue
            grad_hidden[rows] += np.multiply(grad_gated, gates, out=gates)
            grad_gated *= hidden[rows]
            starts = run_starts(nodes)
            grad_gates = np.add.reduceat(grad_gated, starts)
            grads.append(
                SparseGradient(self.gates, nodes[starts], grad_gates, nodes[starts])
            )

        grad_hidden *= 1 - hidden * hidden
        grad_mixer[:] = inputs.T @ grad_hidden
        grad_inputs = (grad_hidden @ self._mixer.T).reshape(-1, _VECTOR)
        owners = self._kinds[1] + context.ravel() // GROUP_SIZE
        return grad_shared, [
            *grads,
            SparseGradient(self.vectors, context.ravel(), grad_inputs, owners),
        ]

    def _uses(self, addresses: np.ndarray) -> np.ndarray:
        usage_counts = np.zeros(len(self.row_ids), np.int64)
        node_counts, shared_counts, group_counts = np.split(usage_counts, self._kinds)
        group_counts[:] = np.bincount(
            addresses // GROUP_SIZE, minlength=len(self._by_group)
        )[:-1]
        shared_counts[:] = group_counts.sum()
        for nodes, start in zip(self._nodes, self._first_at_level, strict=True):
            np.add.at(node_counts, nodes[start:], group_counts[start:])
        return usage_counts

    def _examples(self, windows: np.ndarray) -> _Examples:
        windows = np.ascontiguousarray(windows)
        keys = np.sort(
            windows[:, CONTEXT_RADIUS].astype(np.int64) << 32 | np.arange(len(windows))
        )
        keys = keys[: np.searchsorted(keys, self._end_of_text << 32)]
        indices, addresses = keys & 0xFFFFFFFF, keys >> 32
        context = (
            windows.take(indices, axis=0)
            .take(_CONTEXT_POSITIONS, axis=1)
            .astype(np.intp)
        )
        return _Examples(
            indices, addresses // GROUP_SIZE, addresses & GROUP_SIZE - 1, context
        )

    def _forward(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the hidden activations."""
        inputs = self.vectors.take(context, axis=0).reshape(-1, len(self._mixer))
        hidden = inputs @ self._mixer
        return inputs, np.tanh(hidden, out=hidden)

    def _within_groups(self, groups: np.ndarray, query: np.ndarray) -> tuple:
        """Return the embeddings gathered for infrequent groups, and all members' exp logits."""
        (frequent, rest), logits = _split_frequent_groups(groups), np.empty(
            (len(groups), GROUP_SIZE), np.float32
        )
        for group, rows in frequent.items():
            np.matmul(
                query[rows],
                self._by_group[group].reshape(GROUP_SIZE, -1).T,
                out=logits[rows],
            )
        vectors = self._by_group.take(groups[rest], axis=0)
        products = query[rest] @ _COORDINATE_INDICATOR
        products *= vectors
        np.matmul(products, _MEMBER_INDICATOR.T, out=logits[rest])
        return vectors, _unnormalized_softmax(
            logits, self._group_priors.take(groups, axis=0)
        )

    def _back_from_groups(
        self,
        groups: np.ndarray,
        query: np.ndarray,
        vectors: np.ndarray,
        grad_logits: np.ndarray,
    ) -> tuple[np.ndarray, list[SparseGradient]]:
        """Backpropagate from the within-group logits to the query and the embeddings."""
        (frequent, rest), grad_query = _split_frequent_groups(groups), np.empty_like(
            query
        )
        used_groups = np.concatenate([np.fromiter(frequent, int), groups[rest]])
        grad_groups = np.empty((len(used_groups), GROUP_SIZE * _VECTOR), np.float32)
        for grad_group, (group, rows) in zip(
            grad_groups, frequent.items(), strict=False
        ):
            np.matmul(
                grad_logits[rows],
                self._by_group[group].reshape(GROUP_SIZE, -1),
                out=grad_query[rows],
            )
            np.matmul(
                grad_logits[rows].T, query[rows], out=grad_group.reshape(GROUP_SIZE, -1)
            )
        repeated = np.matmul(
            grad_logits[rest], _MEMBER_INDICATOR, out=grad_groups[len(frequent) :]
        )
        vectors *= repeated
        np.matmul(vectors, _COORDINATE_INDICATOR.T, out=grad_query[rest])
        repeated *= np.matmul(query[rest], _COORDINATE_INDICATOR, out=vectors)
        return grad_query, [
            SparseGradient(
                self.vectors, used_groups, grad_groups, self._kinds[1] + used_groups
            )
        ]

    def _at_nodes(self, level: int, nodes: np.ndarray, hidden: np.ndarray) -> tuple:
        """Return each example's node gate, gated activations and exp logits of the choices."""
        # The root is the only node that uses its level's layer, so it needs no gate.
        gates = self.gates.take(nodes, axis=0) if level else None
        gated = hidden * gates if level else hidden
        priors = self._node_priors.take(nodes, axis=0)
        return (
            gates,
            gated,
            _unnormalized_softmax(gated @ self._to_choice[level], priors),
        )

    def _decisions(
        self, groups: np.ndarray
    ) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """Yield each level, the slice of sorted examples reaching it, their nodes and choices."""
        for level, start in enumerate(
            np.searchsorted(groups, self._first_at_level).tolist()
        ):
            if len(level_groups := groups[start:]):
                nodes = self._nodes[level].take(level_groups)
                choices = self._choices[level].take(level_groups)
                yield level, slice(start, None), nodes, choices


def _unpack_layers(shared: np.ndarray) -> list[np.ndarray]:
    parts = (shared[start:end] for start, end in pairwise([0, *_SHARED_ENDS]))
    return [
        part.reshape(shape) for part, shape in zip(parts, _SHARED_SHAPES, strict=True)
    ]


def _split_frequent_groups(groups: np.ndarray) -> tuple[dict[int, slice], slice]:
    """Return a slice of examples for each of the most frequent groups, and a slice for the rest.

    The examples of a frequent group share a single matrix multiplication.
    """
    bounds = np.searchsorted(groups, np.arange(_NUM_FREQUENT_GROUPS + 1)).tolist()
    frequent = {
        group: slice(*span)
        for group, span in enumerate(pairwise(bounds))
        if span[0] < span[1]
    }
    return frequent, slice(bounds[-1], None)


def _unnormalized_softmax(logits: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Compute exp(logits + priors) in place, shifting rows only to avoid overflow or underflow."""
    is_extreme = max(logits.max(initial=0), -logits.min(initial=0)) > _SAFE_LOGIT
    logits += priors
    if is_extreme:
        logits -= logits.max(axis=1, keepdims=True)
        np.maximum(logits, _LEAST_LOGIT, out=logits)
    return np.exp(logits, out=logits)


def _flat_indices(exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.arange(0, exp_logits.size, exp_logits.shape[1]) + targets


def _log_probability(exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.log(exp_logits.take(_flat_indices(exp_logits, targets))) - np.log(
        exp_logits @ np.ones(exp_logits.shape[1], "f4")
    )


def _logit_gradient(exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the cross-entropy gradient with respect to the logits, overwriting `exp_logits`."""
    exp_logits /= exp_logits @ np.ones((exp_logits.shape[1],) * 2, np.float32)
    exp_logits.reshape(-1)[_flat_indices(exp_logits, targets)] -= 1
    return exp_logits
