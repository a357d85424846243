"""A generalised suffix automaton (Blumer et al., 1985) that recognises every substring of several token sequences.

Tokens are non-negative integers. The automaton is stored as four flat arrays, so it is compact and fast to load.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_left
from collections.abc import Iterable
from itertools import chain, count

import numpy as np

ROOT = 0
UNKNOWN_TOKEN = -1
_NO_STATE = -1
_STATE_SHIFT = 32


def pack_pairs(states: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Pack (state, 32-bit value) pairs into int64 keys that preserve their sort order."""
    return (states.astype(np.int64) << _STATE_SHIFT) + values


def unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(pairs, 1 << _STATE_SHIFT)


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions. There are at most two states per token.

    The longest substring of a state has `lengths[state]` tokens. Its suffixes belong to the same state if they are
    longer than `lengths[links[state]]`. Shorter ones are reached through the suffix link `links[state]`.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.links, self.lengths, (states, tokens, targets) = _AutomatonBuilder(
            sequences
        ).arrays()
        transition_keys = pack_pairs(states, tokens)
        order = np.argsort(transition_keys)
        # Append a maximal sentinel key so that binary search always returns a valid index.
        self._moves = np.append(transition_keys[order], np.iinfo(np.int64).max)
        self._targets = np.append(targets[order], np.int32(_NO_STATE))

    def stream(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest indexed substring ending at each token.

        Tokens are split into blocks, which are all scanned from the root in one vectorized pass. Only matches that
        cross a block boundary are then rescanned sequentially, so no token is read more than twice.
        """
        block_size = math.isqrt(len(tokens) // 8) + 1
        states, match_lengths = np.zeros((2, len(tokens)), np.int32)
        current_states = states[::block_size].copy()
        current_lengths = match_lengths[::block_size].copy()
        for step in range(block_size):
            batch = tokens[step::block_size]
            current_states, current_lengths = self._advance(
                current_states[: len(batch)], current_lengths[: len(batch)], batch
            )
            states[step::block_size], match_lengths[step::block_size] = (
                current_states,
                current_lengths,
            )
        self._join_blocks(*map(memoryview, (tokens, states, match_lengths)), block_size)
        return states, match_lengths

    def walk(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the state of each substring `tokens[start:start + length]`, which must be in the automaton."""
        states = np.zeros(len(starts), np.int32)
        for step in range(lengths.max(initial=0)):
            is_active = lengths > step
            states[is_active] = self._move(
                states[is_active], tokens[starts[is_active] + step]
            )
        return states

    def _move(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        keys = pack_pairs(states, tokens)
        # Search in ascending key order for better CPU cache locality.
        order = np.argsort(keys)
        indices = np.empty(len(keys), np.intp)
        indices[order] = np.searchsorted(self._moves, keys[order])
        return np.where(self._moves[indices] == keys, self._targets[indices], _NO_STATE)

    def _advance(
        self, states: np.ndarray, match_lengths: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each match by one token, first following suffix links in place until a transition exists."""
        targets = self._move(states, tokens)
        pending = np.flatnonzero(tokens != UNKNOWN_TOKEN)
        while len(
            pending := pending[
                (targets[pending] == _NO_STATE) & (states[pending] != ROOT)
            ]
        ):
            states[pending] = suffix_states = self.links[states[pending]]
            match_lengths[pending], targets[pending] = self.lengths[
                suffix_states
            ], self._move(suffix_states, tokens[pending])
        return np.maximum(targets, ROOT), np.where(
            targets == _NO_STATE, 0, match_lengths + 1
        )

    def _join_blocks(
        self,
        tokens: memoryview,
        states: memoryview,
        match_lengths: memoryview,
        block_size: int,
    ) -> None:
        """Rescan each block from the previous block's final state while the match still crosses the boundary."""
        transition_keys, targets, links, lengths = map(
            memoryview, (self._moves, self._targets, self.links, self.lengths)
        )

        def get_next_state(state: int, token: int) -> int:
            key = (state << _STATE_SHIFT) + token
            index = bisect_left(transition_keys, key)
            return targets[index] if transition_keys[index] == key else _NO_STATE

        for start in range(block_size, len(tokens), block_size):
            state, length = states[start - 1], match_lengths[start - 1]
            for pos in range(start, min(start + block_size, len(tokens))):
                while (
                    length > pos - start
                    and (target := get_next_state(state, tokens[pos])) == _NO_STATE
                ):
                    state, length = links[state], lengths[links[state]]
                if length <= pos - start:
                    break
                states[pos], match_lengths[pos] = state, length = target, length + 1


class _AutomatonBuilder:
    """Builds the automaton incrementally. Most states have one transition, so only extra ones are stored in a dict."""

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self._links, self._lengths, self._tokens, self._targets = (
            array("i") for _ in range(4)
        )
        self._further: dict[int, dict[int, int]] = {}
        self._add(0, _NO_STATE)
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the suffix links, the lengths, and the transitions as three rows: states, tokens and targets."""
        overflow = (
            (state, *transition)
            for state, outgoing in self._further.items()
            for transition in outgoing.items()
        )
        transitions = np.fromiter(
            chain(zip(count(), self._tokens, self._targets), overflow),
            np.dtype((np.int32, 3)),
        )
        return np.array(self._links), np.array(self._lengths), transitions.T

    def _extend(self, last_state: int, token: int) -> int:
        if self._target(last_state, token) != _NO_STATE:
            return self._exact_successor(last_state, token)
        new_state = self._add(self._lengths[last_state] + 1, ROOT)
        state = last_state
        while state != _NO_STATE and self._target(state, token) == _NO_STATE:
            self._connect(state, token, new_state)
            state = self._links[state]
        if state != _NO_STATE:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self._target(state, token)
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add(
            length, self._links[target], self._tokens[target], self._targets[target]
        )
        if target in self._further:
            self._further[clone] = dict(self._further[target])
        self._links[target] = clone
        while state != _NO_STATE and self._target(state, token) == target:
            self._connect(state, token, clone)
            state = self._links[state]
        return clone

    def _target(self, state: int, token: int) -> int:
        if self._tokens[state] == token:
            return self._targets[state]
        return (
            self._further[state].get(token, _NO_STATE)
            if state in self._further
            else _NO_STATE
        )

    def _connect(self, state: int, token: int, target: int) -> None:
        if self._tokens[state] in (token, UNKNOWN_TOKEN):
            self._tokens[state], self._targets[state] = token, target
        else:
            self._further.setdefault(state, {})[token] = target

    def _add(
        self,
        length: int,
        link: int,
        token: int = UNKNOWN_TOKEN,
        target: int = _NO_STATE,
    ) -> int:
        self._lengths.append(length)
        self._links.append(link)
        self._tokens.append(token)
        self._targets.append(target)
        return len(self._links) - 1
