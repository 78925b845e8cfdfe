"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

The similarity follows Moulton and Jiang 2018 (arXiv:1809.04052), and the signature is ProbMinHash1a from Ertl 2020
(arXiv:1911.00675). For texts with no repeated shingles, probability Jaccard is the Jaccard index of the shingle sets.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from leadsieve.llm.batches import lengths_to_offsets, concat_ranges
from leadsieve.llm.words import GOLDEN_GAMMA, Words, mix64

_MAX_ARRIVALS_PER_STEP = 64


@dataclass(frozen=True)
class WeightedShingles:
    """Distinct shingles for a batch of texts, sorted within each text, with weights that sum to 1 per text.

    A shingle that occurs n times has a weight proportional to `1 + ln n`, so a heavily repeated line does not dominate
    the text. A text shorter than the shingle size yields one shingle of all its words; a text with no words yields none.
    """

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "WeightedShingles":
        """Compute the weighted shingles of each full text, with `shingle_size` words per shingle."""
        words = Words.of(texts)
        shingle_counts = np.maximum(
            words.counts - shingle_size + 1, np.minimum(words.counts, 1)
        )
        shingles = words.shingles(shingle_size)[
            concat_ranges(words.offsets[:-1], shingle_counts)
        ]
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in itertools.pairwise(offsets.tolist()):
            shingles[start:end].sort()

        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        offsets = np.searchsorted(run_offsets, offsets)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        weights = 1 + np.log(np.diff(run_offsets))
        return cls(
            shingles[run_offsets[:-1]],
            weights / np.bincount(text_indices, weights)[text_indices],
            offsets,
            text_indices,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.offsets[text], self.offsets[text + 1])
        return self.shingles[text_slice], self.weights[text_slice]


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the sum, over shared shingles i, of `1 / sum over all j of max(x[j] / x[i], y[j] / y[i])`.

    After sorting by `x / y`, the maximum is the y term for j < i and the x term for j >= i, so cumulative sums suffice.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x = left[1][left_indices]
    y = right[1][right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = 1 - np.cumsum(x) + x
    y_prefix_sum = 1 - y.sum() + np.cumsum(y) - y
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def compute_signatures(shingle_sets: WeightedShingles, size: int) -> np.ndarray:
    """Compute a signature of `size` shingles per text. Two texts match in a slot with probability equal to their similarity.

    Each shingle seeds a Poisson process with its weight as the rate. Arrivals are assigned to random slots, and each
    slot keeps the shingle that arrives first. A shingle is pruned once its arrival time reaches the largest slot minimum
    of its text, so most shingles of a long text need only one or two arrivals rather than `size`.
    """
    min_times = np.full(len(shingle_sets) * size, np.inf)
    signatures = np.zeros(len(shingle_sets) * size, np.uint64)
    shingles = shingle_sets.shingles
    weights = shingle_sets.weights
    text_indices = shingle_sets.owners
    elapsed, num_drawn = np.zeros(len(shingles)), 0
    while len(shingles):
        num_arrivals = min(max(num_drawn // 2, 1), _MAX_ARRIVALS_PER_STEP)
        random_bits = mix64(
            shingles
            + GOLDEN_GAMMA
            * np.arange(num_drawn + 1, num_drawn + num_arrivals + 1, dtype=np.uint64)[
                :, None
            ]
        )
        interarrival_times = -np.log(
            ((random_bits >> 24).view(np.int64) + 0.5) / (1 << 40)
        )
        unscaled_times = elapsed + np.cumsum(interarrival_times, axis=0)
        arrival_times = unscaled_times / weights
        slots = text_indices * size + (
            (random_bits & 0xFFFFFF).view(np.int64) * size >> 24
        )
        np.minimum.at(min_times, slots.ravel(), arrival_times.ravel())
        min_indices = np.flatnonzero(arrival_times == min_times[slots])
        signatures[slots.ravel()[min_indices]] = shingles[min_indices % len(shingles)]

        active = np.flatnonzero(
            arrival_times[-1] < min_times.reshape(-1, size).max(axis=1)[text_indices]
        )
        shingles = shingles[active]
        weights = weights[active]
        text_indices = text_indices[active]
        elapsed = unscaled_times[-1][active]
        num_drawn += num_arrivals
    return signatures.reshape(-1, size)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one signed 64-bit LSH key per text and band. Each band is hashed with a different seed."""
    keys = GOLDEN_GAMMA * np.arange(1, num_bands + 1, dtype=np.uint64)
    for slot_values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys + slot_values)
    return keys.view(np.int64)
