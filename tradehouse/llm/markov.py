"""Hidden Markov model forward-backward algorithm, vectorized over batches of sequences.

Based on Rabiner, "A Tutorial on Hidden Markov Models" (1989). To avoid underflow, forward
probabilities are normalized at each step; the likelihood is the product of the scaling factors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tradehouse.llm.batches import concat_ranges


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM: ``initial[state]``, ``transition[state, next state]``, ``emission[state, symbol]``.

    Expected counts are stored in a single matrix with one row per state. Its columns hold the
    emission counts, then the transition counts, and finally the initial state count.
    """

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Estimate the model from expected counts, with smoothing to avoid zero probabilities.

        Emissions use Witten-Bell smoothing towards the distribution pooled over all states.
        """
        emission_counts, transition_counts, initial_counts = np.split(
            counts, [-len(counts) - 1, -1], axis=1
        )
        pooled_probs = _normalize(emission_counts.sum(axis=0) + 1)
        distinct_symbols = np.minimum(emission_counts, 1).sum(axis=1, keepdims=True) + 1
        return cls(
            _normalize(initial_counts[:, 0] + 0.1),
            _normalize(transition_counts + 0.1),
            _normalize(emission_counts + distinct_symbols * pooled_probs),
        )

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each non-empty sequence delimited by ``bounds``."""
        order = np.argsort(-np.diff(bounds), kind="stable")
        log_likelihoods = np.zeros(len(order))
        for _, _, scale in self._forward(_iter_time_steps(symbols, bounds, order)):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute Baum-Welch expected counts for non-empty sequences using forward-backward."""
        states, kinds = self.emission.shape
        steps = list(
            _iter_time_steps(
                symbols, bounds, np.argsort(-np.diff(bounds), kind="stable")
            )
        )
        forward = list(self._forward(steps))
        beta = np.ones((states, len(bounds) - 1))
        transition_sums = np.zeros((states, states))
        posteriors = []
        while forward:
            alpha, emission_probs, scale = forward.pop()
            n_active = len(scale)
            posteriors.append(alpha * beta[:, :n_active])
            if forward:
                evidence = emission_probs * beta[:, :n_active] / scale
                transition_sums += forward[-1][0][:, :n_active] @ evidence.T
                beta[:, :n_active] = self.transition @ evidence
        observations = np.concatenate(steps[::-1])
        emission_counts = [
            np.bincount(observations, weights, kinds)
            for weights in np.hstack(posteriors)
        ]
        return np.column_stack(
            [
                emission_counts,
                transition_sums * self.transition,
                posteriors[-1].sum(axis=1),
            ]
        )

    def _forward(self, steps: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's scaled forward probabilities, emission probabilities and scale."""
        prior = self.initial[:, None]
        transition_t = self.transition.T.copy()
        for symbols in steps:
            emission_probs = self.emission.take(symbols, axis=1)
            alpha = prior[:, : len(symbols)] * emission_probs
            scale = alpha.sum(axis=0)
            alpha *= 1 / scale
            yield alpha, emission_probs, scale
            prior = transition_t @ alpha


def seed_counts(
    states: int, kinds: int, symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Initialize counts by assigning each sequence to one state, based on its most frequent symbol.

    This separates languages and types of noise from the start. Symbol 0 is ignored when choosing
    the state. ``kinds`` is the vocabulary size.
    """
    lengths = np.diff(bounds)
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    pairs, pair_counts = np.unique(sequence_ids * kinds + symbols, return_counts=True)
    best_scores = np.zeros(len(lengths), np.int64)
    np.maximum.at(
        best_scores,
        pairs // kinds,
        pair_counts * (pairs % kinds > 0) * kinds - pairs % kinds,
    )
    state = -best_scores % kinds % states
    emission_counts = np.bincount(
        state[sequence_ids] * kinds + symbols, minlength=states * kinds
    )
    occupancy = np.bincount(state, lengths, states)
    transition_counts = np.diag(occupancy) + 0.1 * occupancy[:, None] / states
    initial_counts = np.bincount(state, minlength=states)
    return np.column_stack(
        [emission_counts.reshape(states, kinds), transition_counts, initial_counts]
    )


def split_sequences(bounds: np.ndarray, max_length: int) -> np.ndarray:
    """Return offsets that split the sequences into chunks of at most ``max_length`` symbols."""
    n_chunks = -(-np.diff(bounds) // max_length)
    starts = np.repeat(bounds[:-1], n_chunks) + max_length * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return np.append(starts, bounds[-1])


def _iter_time_steps(
    symbols: np.ndarray, bounds: np.ndarray, order: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the active sequences' symbols at each time step. ``order`` must be longest first."""
    starts = bounds[order]
    lengths = np.diff(bounds)[order]
    for step, n_active in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]))):
        yield symbols[starts[:n_active] + step].astype(np.intp)


def _normalize(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
