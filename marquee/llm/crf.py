"""A linear-chain conditional random field, vectorized over batches of sequences.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Tokens are packed in
time-major order: the first token of every sequence (longest first), then the second, and so on.
Each forward-backward step is then a single matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marquee.llm import lbfgs
from marquee.llm.arrays import lengths_to_offsets, factorize, concat_ranges


@dataclass(frozen=True)
class Features:
    """Sparse (word index, feature id) pairs for distinct words, and each token's word index."""

    words: np.ndarray
    ids: np.ndarray
    tokens: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute emission scores per label and distinct word. `weights` has one row per label."""
        return np.array(
            [np.bincount(self.words, row.take(self.ids)) for row in weights]
        )


class SequenceLayout:
    """Packed time-major layout for sequences of the given lengths."""

    def __init__(self, lengths: np.ndarray):
        ranks = np.argsort(np.argsort(-lengths))
        self._widths = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self._steps = lengths_to_offsets(self._widths)
        self._places = self._steps[concat_ranges(0, lengths)] + np.repeat(
            ranks, lengths
        )

    def marginals(
        self, emissions: np.ndarray, tokens: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        """Compute each token's marginal label probabilities from emission and transition scores."""
        _, forward, backward, _ = self._forward_backward(
            emissions, tokens, np.exp(transitions)
        )
        return (forward * backward).take(self._places, axis=0)

    def expectations(
        self, emissions: np.ndarray, tokens: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, marginals and expected transition counts."""
        exp_transitions = np.exp(transitions)
        potentials, forward, backward, scales = self._forward_backward(
            emissions, tokens, exp_transitions
        )
        log_partition = np.log(scales).sum() + emissions.max(axis=0)[tokens].sum()
        previous = forward.take(
            concat_ranges(self._steps[:-2], self._widths[1:]), axis=0
        )
        expected_counts = exp_transitions * (
            previous.T @ (potentials * backward)[self._steps[1] :]
        )
        return (
            log_partition,
            (forward * backward).take(self._places, axis=0),
            expected_counts,
        )

    def _forward_backward(
        self, emissions: np.ndarray, tokens: np.ndarray, exp_transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Run forward-backward, normalizing each token's forward values to avoid underflow."""
        packed_tokens = np.empty_like(tokens)
        packed_tokens[self._places] = tokens
        word_potentials = np.ascontiguousarray(
            np.exp(emissions - emissions.max(axis=0)).T
        )
        potentials = word_potentials.take(packed_tokens, axis=0)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        scales = np.empty((len(tokens), 1))
        ones = np.ones((len(exp_transitions), 1))
        steps = list(zip(self._steps.tolist(), self._steps[1:].tolist()))
        previous = None
        for start, end in steps:
            current = forward[start:end]
            if previous is not None:
                current *= previous[: end - start].dot(exp_transitions)
            current /= current.dot(ones, out=scales[start:end])
            previous = current
        potentials /= scales
        exp_transitions_t = np.ascontiguousarray(exp_transitions.T)
        for (prev_start, _), (start, end) in zip(steps[-2::-1], steps[::-1]):
            weighted = potentials[start:end] * backward[start:end]
            weighted.dot(
                exp_transitions_t, out=backward[prev_start : prev_start + end - start]
            )
        return potentials, forward, backward, scales


def fit(
    features: Features,
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float = 1.0,
    iterations: int = 30,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights of `shape` and transition scores by L2-regularized maximum likelihood."""
    num_labels = shape[0]
    layout = SequenceLayout(lengths)
    unique_indices, codes = factorize(features.ids)
    compact = Features(features.words, codes, features.tokens)
    one_hot = np.eye(num_labels)[labels]
    next_indices = concat_ranges(lengths_to_offsets(lengths)[:-1] + 1, lengths - 1)
    observed_counts = one_hot[next_indices - 1].T @ one_hot[next_indices]
    # Scale steps by parameter frequency so rare and common parameters converge at similar rates.
    feature_counts = np.bincount(codes, np.bincount(features.tokens)[features.words])
    scale = (
        np.concatenate([observed_counts.ravel(), np.tile(feature_counts, num_labels)])
        + 100
    ) ** -0.5

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        transitions, weights = np.split(params * scale, [num_labels * num_labels])
        return weights.reshape(num_labels, -1), transitions.reshape(
            num_labels, num_labels
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(params)
        emissions = compact.scores(weights)
        log_partition, marginals, expected_counts = layout.expectations(
            emissions, compact.tokens, transitions
        )
        loss = (
            log_partition
            - emissions[labels, compact.tokens].sum()
            - (observed_counts * transitions).sum()
        )
        word_grads = [
            np.bincount(compact.tokens, errors) for errors in (marginals - one_hot).T
        ]
        feature_grads = [
            np.bincount(codes, errors.take(compact.words)) for errors in word_grads
        ]
        gradient = np.concatenate(
            [(expected_counts - observed_counts).ravel(), *feature_grads]
        )
        coefs = params * scale
        return (
            loss + l2_penalty / 2 * coefs @ coefs,
            (gradient + l2_penalty * coefs) * scale,
        )

    fitted_weights, transitions = unpack(
        lbfgs.minimize(objective, np.zeros(len(scale)), iterations)
    )
    weights = np.zeros(shape)
    weights[:, features.ids[unique_indices]] = fitted_weights
    return weights, transitions
