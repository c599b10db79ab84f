"""Weighted shingle sets, their probability Jaccard similarity, and ProbMinHash signatures.

See Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions" (2018), and Ertl, "ProbMinHash" (2020).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marquee.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    mix_hash64,
    lengths_to_row_indices,
    row_sums,
    unique_with_counts,
)
from marquee.llm.words import TextBatch

# The text index and shingle hash are packed into one integer, so a single sort groups by both.
_KEY_BITS = 50
_DENSE_CELLS = 2**20


@dataclass(frozen=True)
class WeightedShingleSets:
    """Sorted distinct shingle hashes and their weights for each of at most 2**14 texts."""

    keys: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> WeightedShingleSets:
        """Build lowercased word shingles, weighted by 1 + ln(count) so repeats do not dominate."""
        words = TextBatch.of(pc.utf8_lower(texts)).split_at_spaces()
        hashes, shingles_per_text = words.shingles(shingle_words)
        row_indices = lengths_to_row_indices(shingles_per_text).astype(np.uint64)
        packed_keys, counts = unique_with_counts(
            row_indices << _KEY_BITS | hashes >> (64 - _KEY_BITS)
        )
        offsets = np.searchsorted(
            packed_keys >> _KEY_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
        )
        return cls(packed_keys & (2**_KEY_BITS - 1), 1 + np.log(counts), offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each text's shingles and weights, for equality checks."""
        entries = np.column_stack([self.keys, self.weights.view(np.uint64)])
        return [
            xxhash.xxh3_128_digest(entries[start:end].tobytes())
            for start, end in pairwise(self.bounds)
        ]

    def signatures(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash signature of `size` shingle hashes for each text.

        Two signatures match in a given slot with probability equal to the texts' similarity.

        Each shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned
        to a random slot, which keeps the earliest. A process stops once it exceeds the maximum time
        across its text's slots, which for long texts usually takes one arrival.
        """
        min_times = np.full(len(self) * size, np.inf)
        signatures = np.zeros(len(self) * size, np.uint64)
        row_indices = lengths_to_row_indices(np.diff(self.bounds))
        keys = self.keys
        rates = self.weights
        elapsed, num_arrivals = np.zeros(len(keys)), 0
        while len(keys):
            steps = np.arange(
                num_arrivals, num_arrivals + max(num_arrivals // 2, 1), dtype=np.uint64
            )
            random_bits = mix_hash64(keys + steps[:, None] * GOLDEN_RATIO_64)
            intervals = (
                -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40) / rates
            )
            times = elapsed + (
                np.cumsum(intervals, axis=0) if len(steps) > 1 else intervals
            )
            slots = row_indices * size + (
                (random_bits & 0xFFFFFF).view(np.int64) * size >> 24
            )
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            min_indices = np.flatnonzero(min_times[slots] == times)
            signatures[slots.ravel()[min_indices]] = keys[min_indices % len(keys)]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, size).max(axis=1)[row_indices]
            )
            row_indices = row_indices[active]
            keys = keys[active]
            rates = rates[active]
            elapsed = times[-1][active]
            num_arrivals += len(steps)
        return signatures.reshape(-1, size)

    def similarity(self, left_row: int, right_row: int) -> float:
        """Return the exact probability Jaccard similarity: sum_i 1 / sum_j max(x_j/x_i, y_j/y_i).

        With shingles sorted by x/y, the maximum is the y term for j < i and the x term for j >= i.
        """
        left = slice(*self.bounds[left_row : left_row + 2])
        right = slice(*self.bounds[right_row : right_row + 2])
        _, left_indices, right_indices = np.intersect1d(
            self.keys[left], self.keys[right], True, True
        )
        x = self.weights[left][left_indices]
        y = self.weights[right][right_indices]
        sort_order = np.argsort(x / y)
        x, y = x[sort_order], y[sort_order]
        x_mass = self.weights[left].sum() - (np.cumsum(x) - x)
        y_mass = self.weights[right].sum() - y.sum() + (np.cumsum(y) - y)
        return float(np.sum(1 / (x_mass / x + y_mass / y)))

    def shares(self) -> np.ndarray:
        """Return the shingle weights, normalized to sum to one within each text."""
        return self.weights / np.repeat(
            row_sums(self.weights, self.bounds), np.diff(self.bounds)
        )

    def similarity_ceilings(self) -> np.ndarray:
        """Return the similarity upper bound 1 / (1/s + 1/t - 1) for every pair of texts.

        Here s and t are the fractions of each text's weight in the shingles they have in common.
        """
        row_indices = lengths_to_row_indices(np.diff(self.bounds))
        normalized_weights = self.shares()
        _, codes = factorize(self.keys)
        is_shared = np.bincount(codes) > 1
        col_indices = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[codes]
        overlap = np.zeros((len(self), len(self)), np.float32)
        chunk_width = max(min(_DENSE_CELLS // len(self), is_shared.sum()), 1)
        for start in range(0, is_shared.sum(), chunk_width):
            selected = np.flatnonzero(
                (col_indices >= start) & (col_indices < start + chunk_width)
            )
            dense = np.zeros((len(self), chunk_width), np.float32)
            dense[row_indices[selected], col_indices[selected] - start] = (
                normalized_weights[selected]
            )
            overlap += dense @ np.sign(dense).T
        inverse = 1 / np.maximum(overlap, 1e-9)
        return 1 / (inverse + inverse.T - 1)
