"""Batched forward-backward and Baum-Welch for discrete hidden Markov models (Rabiner, 1989)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ratingflow.llm.batches import positions_within_groups

# Pseudocount used to smooth each symbol's posterior over the states.
STATE_PRIOR = 1.0
TRANSITION_PRIOR = 0.1
# Uniform weight mixed into the initial and transition probabilities to keep them away from zero.
TRANSITION_SMOOTHING = 1e-3
ROWS_PER_CHUNK = 8


@dataclass(frozen=True)
class PackedSequences:
    """Symbol sequences in time-major order, longest first, so each time step is one array slice.

    Step ``t`` is ``symbols[bounds[t]:bounds[t + 1]]``. ``owners`` holds each symbol's sequence id.
    """

    symbols: np.ndarray
    owners: np.ndarray
    bounds: list[int]

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: np.ndarray) -> PackedSequences:
        """Pack concatenated, non-empty sequences."""
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        steps = positions_within_groups(lengths)
        bounds = np.r_[0, np.cumsum(np.bincount(steps))]
        order = np.empty(len(symbols), np.int64)
        order[bounds[steps] + np.repeat(length_ranks, lengths)] = np.arange(
            len(symbols)
        )
        sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
        return cls(symbols[order].astype(np.intp), sequence_ids[order], bounds.tolist())

    @classmethod
    def in_stretches(
        cls, symbols: np.ndarray, lengths: np.ndarray, longest: int, at_a_time: int
    ) -> Iterator[PackedSequences]:
        """Split sequences into segments of at most ``longest`` symbols.

        The segments are yielded in packed batches of about ``at_a_time`` symbols.
        """
        starts = np.flatnonzero(positions_within_groups(lengths) % longest == 0)
        stops = np.r_[starts[1:], len(symbols)]
        batch_ids = starts * -(-len(symbols) // at_a_time) // len(symbols)
        for batch_id in np.unique(batch_ids):
            batch_starts = starts[batch_ids == batch_id]
            batch_stops = stops[batch_ids == batch_id]
            yield cls.of(
                symbols[batch_starts[0] : batch_stops[-1]], batch_stops - batch_starts
            )

    def steps(self) -> Iterator[slice]:
        return map(slice, self.bounds, self.bounds[1:])


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities: initial[state], transition[state, next state] and emission[symbol, state]."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def at_random(
        cls,
        frequencies: np.ndarray,
        states: int,
        seed: int,
        self_loop_weight: float = 0.0,
    ) -> HiddenMarkovModel:
        """Initialise emissions from noisy frequencies, and mix self-loops into random transitions."""
        rng = np.random.default_rng(seed)
        noise = rng.exponential(size=(len(frequencies), states))
        random_transition = rng.dirichlet(np.ones(states), size=states)
        transition = (
            self_loop_weight * np.eye(states)
            + (1 - self_loop_weight) * random_transition
        )
        emission = _normalise(frequencies[:, None] * noise, axis=0)
        return cls(np.full(states, 1 / states), transition, emission)

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray
    ) -> HiddenMarkovModel:
        """Run the M-step: estimate a model from the summed ``expected_counts``.

        Each symbol's smoothed frequency is distributed over the states by its posterior, which
        shrinks towards the overall state distribution for rare symbols. No probability is 0.
        """
        states = counts.shape[1]
        transitions, emission_counts = np.split(counts, [states + 1])
        transitions = _normalise(transitions + TRANSITION_PRIOR, axis=1)
        transitions = (
            1 - TRANSITION_SMOOTHING
        ) * transitions + TRANSITION_SMOOTHING / states
        state_probs = _normalise(emission_counts.sum(axis=0) + TRANSITION_PRIOR, axis=0)
        posterior = _normalise(emission_counts + STATE_PRIOR * state_probs, axis=1)
        return cls(
            transitions[0],
            transitions[1:],
            _normalise(posterior * frequencies[:, None], axis=0),
        )

    def log10_likelihoods(self, sequences: PackedSequences) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, the sum of its log scaling factors."""
        scales = np.empty(len(sequences.symbols))
        for step, _, _, scale in self._forward(sequences, np.float64):
            scales[step] = scale
        return np.bincount(sequences.owners, np.log10(scales))

    def expected_counts(self, sequences: PackedSequences) -> np.ndarray:
        """Run the E-step: return a count matrix that can be summed across corpus partitions.

        It has one column per state. The rows hold the initial counts, then the transition counts
        for each previous state, then the emission counts for each symbol.
        """
        states = len(self.initial)
        posteriors = np.empty((len(sequences.symbols), states), np.float32)
        transition_t = np.ascontiguousarray(self.transition.T, np.float32)
        backward = np.ones((sequences.bounds[1], states), np.float32)
        transition_weights = np.zeros((states, states))
        weighted_backward = backward[:0]
        for step, forward, obs_probs, _ in reversed(
            list(self._forward(sequences, np.float32))
        ):
            transition_weights += (
                forward[: len(weighted_backward)].T @ weighted_backward
            )
            np.matmul(
                weighted_backward, transition_t, out=backward[: len(weighted_backward)]
            )
            np.multiply(forward, backward[: len(forward)], out=posteriors[step])
            weighted_backward = np.multiply(
                obs_probs, backward[: len(forward)], out=obs_probs
            )
        initial_counts = posteriors[: sequences.bounds[1]].sum(axis=0)
        emission_counts = _sum_by_symbol(
            posteriors, sequences.symbols, len(self.emission)
        )
        return np.vstack(
            [initial_counts, transition_weights * self.transition, emission_counts]
        )

    def _forward(self, sequences: PackedSequences, dtype) -> Iterator[tuple]:
        """Yield (slice, forward probabilities, emission probabilities, scaling factors) per step.

        Both probability arrays are divided by the factor that makes the forward ones sum to 1.
        """
        emission = self.emission.astype(dtype)
        transition = self.transition.astype(dtype)
        predicted = np.tile(self.initial.astype(dtype), (sequences.bounds[1], 1))
        # Multiplying by a matrix of ones puts the row sum in every column, for faster division.
        ones = np.ones_like(transition)
        for step in sequences.steps():
            obs_probs = emission.take(sequences.symbols[step], axis=0)
            forward = obs_probs * predicted[: len(obs_probs)]
            scales = forward @ ones
            forward /= scales
            obs_probs /= scales
            yield step, forward, obs_probs, scales[:, 0]
            predicted = forward @ transition


def _sum_by_symbol(
    rows: np.ndarray, symbols: np.ndarray, num_symbols: int
) -> np.ndarray:
    """Sum the rows for each symbol. Most rows are pre-aggregated in vectorised chunks."""
    order = np.argsort(symbols.astype(np.min_scalar_type(num_symbols)), kind="stable")
    counts = np.bincount(symbols, minlength=num_symbols)
    group_starts = np.cumsum(counts) - counts
    sums = np.zeros((num_symbols, rows.shape[1]), rows.dtype)
    chunks, remainders = np.divmod(counts, ROWS_PER_CHUNK)
    starts = (
        np.repeat(group_starts + remainders, chunks)
        + positions_within_groups(chunks) * ROWS_PER_CHUNK
    )
    chunk_sums = sum(
        rows.take(order[starts + offset], axis=0) for offset in range(ROWS_PER_CHUNK)
    )
    sums[chunks > 0] = np.add.reduceat(
        chunk_sums, (np.cumsum(chunks) - chunks)[chunks > 0]
    )
    for offset in range(ROWS_PER_CHUNK):
        active = np.flatnonzero(remainders > offset)
        sums[active] += rows.take(order[group_starts[active] + offset], axis=0)
    return sums


def _normalise(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
