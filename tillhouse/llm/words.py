"""Tokenization and feature hashing for batches of texts, vectorized with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import RaggedArray, lengths_to_offsets

_SEPARATOR = 0xFFFFFFFF
# The odd number nearest to 2**64 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order. Text i spans the word indices `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    entries: np.ndarray
    vocabulary: pa.LargeBinaryArray

    @classmethod
    def of(
        cls, texts: Sequence[str], normalise: Callable[[str], str | None]
    ) -> TokenizedTexts:
        """Split texts into words. `normalise` maps a character to its normalised form, or to None for a separator.

        `starts` and `lengths` are in code points, relative to the word's own text. `entries` index into `vocabulary`,
        which stores the distinct words in UTF-32 so that each is processed only once per batch.
        """
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        translation_table = np.zeros(int(code_points.max(initial=0)) + 1, np.uint32)
        translation_table[code_points] = _SEPARATOR
        for code_point in np.flatnonzero(translation_table).tolist():
            if replacement := normalise(chr(code_point)):
                translation_table[code_point] = ord(replacement)
        code_points = translation_table[code_points]
        is_word_char = code_points != _SEPARATOR
        is_word_char[text_starts[1:] - 1] = False

        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        offsets = np.searchsorted(starts, text_starts)
        encoded = binary_array(
            code_points[is_word_char], 4 * lengths_to_offsets(lengths)
        ).dictionary_encode()
        relative_starts = starts - np.repeat(text_starts[:-1], np.diff(offsets))
        return cls(
            offsets,
            relative_starts,
            lengths,
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )


def binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def hash_pairs(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a platform-independent 64-bit hash of each pair of unsigned integers."""
    mixed = (left * _HASH_MULTIPLIER + right + np.uint64(1)) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def hash_to_bucket(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - num_bits)).astype(np.int32)


class PackedVocabulary:
    """A vocabulary packed into one flat array, with a boundary marker before and after each word."""

    def __init__(self, vocabulary: pa.LargeBinaryArray) -> None:
        _, offsets, data = vocabulary.buffers()
        char_offsets = np.frombuffer(offsets, np.int64, len(vocabulary) + 1) // 4
        padded_lengths = np.diff(char_offsets) + 2
        self._offsets = lengths_to_offsets(padded_lengths)
        self._before = (
            np.arange(self._offsets[-1]) - np.repeat(self._offsets[:-1], padded_lengths)
        ).astype(np.int32)
        self._ahead = (
            np.repeat(padded_lengths.astype(np.int32), padded_lengths) - self._before
        )
        self._points = np.full(self._offsets[-1], _SEPARATOR, np.uint64)
        self._points[(self._before > 0) & (self._ahead > 1)] = np.frombuffer(
            data, np.uint32, char_offsets[-1]
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return hash_pairs(
            RaggedArray(
                hash_pairs(hash_pairs(self._points, 0), self._before.astype(np.uint64)),
                self._offsets,
            ).sums(),
            0,
        )

    def features(
        self,
        word_hashes: np.ndarray,
        ngram_range: range,
        num_bits: int,
        affix_letters: int = 0,
    ) -> RaggedArray:
        """Return each word's feature buckets, for its entry in `word_hashes`, its character n-grams and its affixes.

        Lengths in `ngram_range` include boundary markers. Prefixes and suffixes have up to `affix_letters` characters.
        """
        buckets = [
            np.repeat(hash_to_bucket(word_hashes, num_bits), np.diff(self._offsets))
        ]
        masks = [self._before == 0]
        ngram_hashes = np.zeros_like(self._points)
        for length in range(1, max(ngram_range[-1], affix_letters + 1) + 1):
            ngram_hashes = hash_pairs(ngram_hashes, np.roll(self._points, 1 - length))
            in_bounds = self._ahead >= length
            if length in ngram_range:
                masks.append(in_bounds)
            elif 1 < length <= affix_letters + 1:
                masks.append(
                    in_bounds & ((self._before == 0) | (self._ahead == length))
                )
            else:
                continue
            buckets.append(hash_to_bucket(ngram_hashes, num_bits))
        feature_counts = RaggedArray(
            np.sum(masks, axis=0, dtype=np.int32), self._offsets
        ).sums()
        return RaggedArray(
            np.stack(buckets, axis=1)[np.stack(masks, axis=1)],
            lengths_to_offsets(feature_counts),
        )
