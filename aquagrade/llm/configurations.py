"""Bin packing on a histogram of item lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fit into one bin. The LP minimises the fractional
number of bins needed to cover the histogram (Gilmore and Gomory, 1961). It is solved with
multiplicative weights (Garg and Könemann, 1998): each length has a price, a knapsack solver finds
the highest-value configurations, and a price decays each time its length is covered. The solution
is rounded to whole bins, and the remaining items are packed with best-fit decreasing.

A histogram has one entry for each length from 0 to the bin capacity. Running time and output size
depend on the capacity, not on the number of items.
"""

import bisect
from collections import Counter, defaultdict
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from aquagrade.llm.texts import run_starts

# How many times the histogram is covered, and the fraction by which each cover lowers a price.
_N_COVERS = 6
_PRICE_DROP = 0.004
# A configuration is accepted if its value is within this relative tolerance of the optimum.
_SLACK = 0.004
_SAMPLES_PER_LENGTH = 2
_SCALINGS_PER_ROUND = 6
_TRIES_PER_PIECE = 8
# Demand that is still uncovered after this many rounds falls back to best-fit packing.
_MAX_ROUNDS = 200

# (length, count) pairs in descending order of length.
Configuration = tuple[tuple[int, int], ...]


class Knapsack(NamedTuple):
    """DP table by capacity: the optimal `value`, and the first item's `length` and count."""

    value: np.ndarray
    length: np.ndarray
    times: np.ndarray


def pack_histogram(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of bins per configuration, with every item packed exactly once."""
    capacity = len(demand) - 1
    bins, residual = round_solution(solve_relaxation(demand), demand)
    return pack_best_fit(bins, residual, capacity)


def total_length(configuration: Configuration) -> int:
    return sum(length * count for length, count in configuration)


def solve_knapsack(prices: np.ndarray) -> Knapsack:
    """Solve the unbounded knapsack problem by dynamic programming, given a price per length."""
    size = len(prices)
    table = Knapsack(np.zeros(size), np.zeros(size, int), np.zeros(size, int))
    for length in np.flatnonzero(prices).tolist():
        if table.value[length] >= prices[length]:
            continue
        for count in (2**power for power in range(((size - 1) // length).bit_length())):
            weight = count * length
            candidates = table.value[:-weight] + count * prices[length]
            improved = np.flatnonzero(candidates > table.value[weight:])
            table.value[weight + improved] = candidates[improved]
            table.length[weight + improved], table.times[weight + improved] = (
                length,
                count,
            )
    return table


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional bin counts per configuration, never exceeding the demand for a length."""
    rng = np.random.default_rng(0)
    lengths = np.arange(len(demand))
    coverage = np.where(demand > 0, 0.0, _N_COVERS)
    solution: dict[Configuration, float] = defaultdict(float)
    for _ in range(_MAX_ROUNDS):
        residual = demand * np.minimum(_N_COVERS - coverage, 1)
        residual[coverage > (1 - _SLACK) * _N_COVERS] = 0
        if not residual.any():
            break
        prices = np.where(residual > 0, lengths * (1 - _PRICE_DROP) ** coverage, 0)
        ids, items, counts = _sample_configurations(prices, residual, rng)
        starts = run_starts(ids)
        amounts = _allocate_amounts(residual, ids, items, counts)
        coverage += np.bincount(items, amounts[ids] * counts, len(demand)) / np.maximum(
            demand, 1
        )
        entries = list(zip(items.tolist(), counts.tolist(), strict=True))
        spans = pairwise([*starts.tolist(), len(entries)])
        for (start, end), amount in zip(
            spans, (amounts / _N_COVERS).tolist(), strict=True
        ):
            solution[tuple(entries[start:end])] += amount
    return solution


def _sample_configurations(
    prices: np.ndarray, demand: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample near-optimal configurations, as parallel arrays of configuration id, length and count.

    Each length that can be part of a near-optimal configuration seeds a few samples. Each step
    draws items weighted by their remaining token demand and adds the first that keeps the target
    value reachable, falling back to the knapsack table's optimal choice. A drawn item that is too
    long is replaced by the longest one that fits.
    """
    size, table = len(prices), solve_knapsack(prices)
    longest_fitting = np.maximum.accumulate(np.where(prices > 0, np.arange(size), 0))
    target_value = (1 - _SLACK) * table.value[-1]
    is_candidate = (prices > 0) & (prices + table.value[::-1] >= target_value)
    cum_tokens = np.cumsum(is_candidate * demand * np.arange(size))
    length = np.flatnonzero(is_candidate).repeat(_SAMPLES_PER_LENGTH)
    config_ids = np.arange(len(length))
    counts = np.ones_like(length)
    space = size - 1
    value_gap = target_value
    entries = []
    while True:
        entries.append((config_ids * size + size - 1 - length, counts))
        space = space - counts * length
        value_gap = value_gap - counts * prices[length]
        has_space = longest_fitting[space] > 0
        if not has_space.any():
            break
        config_ids = config_ids[has_space]
        space = space[has_space]
        value_gap = value_gap[has_space]
        draws = rng.random((_TRIES_PER_PIECE, len(config_ids))) * cum_tokens[-1]
        sampled = longest_fitting[
            np.minimum(np.searchsorted(cum_tokens, draws, "right"), space)
        ]
        repeats = np.maximum(space // (16 * sampled), 1)
        sampled = np.vstack([sampled, table.length[space]])
        repeats = np.vstack([repeats, table.times[space]])
        feasible = (
            repeats * prices[sampled] + table.value[space - repeats * sampled]
            >= value_gap
        )
        feasible[-1] = True
        first_feasible = feasible.argmax(axis=0), np.arange(len(config_ids))
        length = sampled[first_feasible]
        counts = repeats[first_feasible]

    keys, counts = map(np.concatenate, zip(*entries, strict=True))
    keys, inverse = np.unique(keys, return_inverse=True)
    return (
        keys // size,
        size - 1 - keys % size,
        np.bincount(inverse, counts).astype(int),
    )


def _allocate_amounts(
    demand: np.ndarray, config_ids: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return an amount per configuration that covers most of `demand` without exceeding it."""
    starts = run_starts(config_ids)
    amounts, n_entries = np.ones(len(starts)), np.diff(starts, append=len(config_ids))

    def compute_scale_factors() -> np.ndarray:
        return (
            demand[lengths]
            / np.bincount(lengths, amounts[config_ids] * counts)[lengths]
        )

    for _ in range(_SCALINGS_PER_ROUND):
        amounts *= np.exp(
            np.add.reduceat(np.log(compute_scale_factors()), starts) / n_entries
        )
    for _ in range(_SCALINGS_PER_ROUND):
        amounts *= np.minimum.reduceat(compute_scale_factors(), starts)
    return amounts


def round_solution(
    solution: dict[Configuration, float], demand: np.ndarray
) -> tuple[Counter[Configuration], list[int]]:
    """Round a fractional solution to whole bins, and return them with the residual histogram.

    Each fractional part carries over to the next configuration, which has similar lengths.
    """
    bins: Counter[Configuration] = Counter()
    residual, carry = demand.tolist(), 1e-6
    for configuration in sorted(solution, reverse=True):
        carry += solution[configuration]
        if carry < 1:
            continue
        n_bins = min(
            int(carry), *(residual[length] // count for length, count in configuration)
        )
        carry = min(carry - n_bins, 1)
        if n_bins:
            bins[configuration] = n_bins
            for length, count in configuration:
                residual[length] -= n_bins * count
    return bins, residual


def pack_best_fit(
    bins: Counter[Configuration], residual: list[int], capacity: int
) -> Counter[Configuration]:
    """Pack the residual items with best-fit decreasing, opening new bins as needed.

    Identical bins are processed as a group, so running time does not grow with the counts.
    """
    by_space = sorted(
        (capacity - total_length(cfg), cfg, n_bins) for cfg, n_bins in bins.items()
    )
    for length in range(capacity, 0, -1):
        n_items = residual[length]
        while n_items:
            index = bisect.bisect_left(by_space, (length,))
            is_new = index == len(by_space)
            space, contents, n_bins = (
                (capacity, (), n_items) if is_new else by_space.pop(index)
            )
            items_per_bin = min(space // length, n_items)
            n_used = min(n_bins, n_items // items_per_bin)
            n_items -= n_used * items_per_bin
            if n_used < n_bins and not is_new:
                bisect.insort(by_space, (space, contents, n_bins - n_used))
            updated = Counter(dict(contents)) + Counter({length: items_per_bin})
            updated = tuple(sorted(updated.items(), reverse=True))
            bisect.insort(by_space, (space - items_per_bin * length, updated, n_used))

    packed_bins: Counter[Configuration] = Counter()
    for _, contents, n_bins in by_space:
        packed_bins[contents] += n_bins
    return packed_bins
