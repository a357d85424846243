"""Inference in a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets


class Marginals(NamedTuple):
    """Per-position label probabilities and expected transition counts for each pair of labels."""

    labels: np.ndarray
    transitions: np.ndarray


def potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate scores, subtracting each row's maximum to avoid overflow. This does not affect the marginals."""
    return np.exp(scores - scores.max(axis=-1, keepdims=True))


def forward_backward(
    emissions: np.ndarray,
    lengths: np.ndarray,
    start: np.ndarray,
    transitions: np.ndarray,
) -> Marginals:
    """Compute exact marginals for a batch of chains, vectorised across chains at each position.

    `emissions` holds the concatenated (position, label) potentials of the chains, and `lengths` their lengths.
    `start` scores a chain's first label, and `transitions[a, b]` scores the transition from label a to label b.
    """
    transition_potentials = np.exp(transitions - transitions.max())
    ones = np.ones_like(transition_potentials)
    longest_first = np.argsort(-lengths, kind="stable")
    chain_starts = lengths_to_offsets(lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )

    steps, prior = [], potentials(start)[None, :]
    for step, n_active in enumerate(active_counts):
        positions = chain_starts[:n_active] + step
        step_emissions = emissions.take(positions, axis=0)
        forward = prior[:n_active] * step_emissions
        scale = forward @ ones
        forward /= scale
        steps.append((positions, forward, step_emissions / scale))
        prior = forward @ transition_potentials

    label_marginals = np.empty_like(emissions)
    pair_weights = np.zeros_like(transition_potentials)
    message = emissions[:0]
    for positions, forward, scaled_emissions in reversed(steps):
        n_continuing = len(message)
        backward = np.ones_like(forward)
        backward[:n_continuing] = message @ transition_potentials.T
        pair_weights += forward[:n_continuing].T @ message
        label_marginals[positions] = forward * backward
        message = backward * scaled_emissions
    return Marginals(label_marginals, pair_weights * transition_potentials)
