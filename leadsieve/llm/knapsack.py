"""Bounded knapsack solver that selects documents by length to fill a token budget."""

import numpy as np


def select_for_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int, reserve: int
) -> np.ndarray:
    """Return how many documents to select per length, given positive, ascending `lengths` and the available `counts`.

    All but `reserve` tokens of the budget are allocated proportionally, which preserves the length distribution. A
    bounded knapsack fills the remainder, so its DP table is at most twice the sum of the reserve and the longest
    document, regardless of the budget. The budget is met exactly if the remaining documents allow it. Otherwise the
    closest reachable total is used, with ties going to the lower total.
    """
    quotas = _allocate_proportional_quotas(
        lengths.tolist(), counts.tolist(), budget, reserve
    )
    return quotas + _solve_subset_sum(
        lengths, counts - quotas, budget - int(quotas @ lengths), seed
    )


def _allocate_proportional_quotas(
    lengths: list[int], counts: list[int], budget: int, reserve: int
) -> np.ndarray:
    """Allocate a proportional quota to each length, carrying rounding remainders over to shorter lengths.

    A document longer than the reserve is selected here if shorter documents cannot fill the budget without it.
    """
    total_tokens = shorter_tokens = sum(
        length * count for length, count in zip(lengths, counts)
    )
    quotas = np.zeros(len(lengths), np.int64)
    allocated = 0
    for index, length in reversed(list(enumerate(lengths))):
        shorter_tokens -= length * counts[index]
        proportional = (
            (total_tokens - shorter_tokens) * max(budget - reserve, 0) // total_tokens
            - allocated
        ) // length
        required = (
            -((shorter_tokens - (budget - allocated)) // length)
            if length > reserve
            else 0
        )
        quotas[index] = quota = min(
            max(proportional, required, 0),
            counts[index],
            (budget - allocated) // length,
        )
        allocated += quota * length
    return quotas


def _solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve bounded subset sum by binary splitting: bundles of 1, 2, 4, ... equal-length documents cover any count."""
    table_size = budget + min(budget, int(lengths.max(initial=0))) + 1
    reachable = np.zeros(table_size, bool)
    backpointers = np.zeros(table_size, np.int32)
    bundles = []
    reachable[0] = True
    for index in np.random.default_rng(seed).permutation(len(lengths)):
        available = min(counts[index], (table_size - 1) // lengths[index])
        bundle_size = 1
        while available and not reachable[budget]:
            bundle_size = min(bundle_size, available)
            bundle_tokens = bundle_size * lengths[index]
            new_sums = (
                np.flatnonzero(reachable[:-bundle_tokens] & ~reachable[bundle_tokens:])
                + bundle_tokens
            )
            reachable[new_sums], backpointers[new_sums] = True, len(bundles)
            bundles.append((index, bundle_size))
            available = available - bundle_size
            bundle_size = bundle_size * 2

    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros(len(lengths), np.int64)
    while remaining:
        index, bundle_size = bundles[backpointers[remaining]]
        selected_counts[index] += bundle_size
        remaining -= bundle_size * lengths[index]
    return selected_counts
