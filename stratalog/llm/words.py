"""Vectorised word tokenisation and n-gram hashing for batches of texts, without a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stratalog.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…、。！？"

# Odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Words:
    """Dictionary-encoded words of a batch of texts, split on ASCII whitespace.

    The words of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            np.asarray(encoded.indices),
            lengths_to_offsets(list_lengths(tokens)),
        )._without_empty()

    def normalised(self) -> "Words":
        """Lowercase the words and strip leading and trailing punctuation, dropping punctuation-only words."""
        vocabulary = pc.utf8_trim(
            pc.utf8_lower(self.vocabulary), _PUNCTUATION
        ).dictionary_encode()
        return Words(
            vocabulary.dictionary,
            np.asarray(vocabulary.indices)[self.codes],
            self.offsets,
        )._without_empty()

    def _without_empty(self) -> "Words":
        empty_indices = np.flatnonzero(
            (np.asarray(pc.binary_length(self.vocabulary)) == 0)[self.codes]
        )
        return Words(
            self.vocabulary,
            np.delete(self.codes, empty_indices),
            self.offsets - np.searchsorted(empty_indices, self.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spellings(self) -> list[bytes]:
        return (
            self.vocabulary.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def vocabulary_hashes(self, seed: int = 0) -> np.ndarray:
        word_bytes = self.spellings()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes, [seed] * len(word_bytes)),
            np.uint64,
            len(word_bytes),
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a hash for every word of every text."""
        return self.vocabulary_hashes(seed)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of `width` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return list_parent_indices(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two 64-bit values into an order-dependent hash."""
    mixed = first * _GOLDEN_RATIO_64
    mixed += second
    mixed ^= mixed >> 32
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def rolling_reduce(values: np.ndarray, width: int, reduce_fn=combine) -> np.ndarray:
    """Reduce each sliding window of `width` values, by default to a hash, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width += step
    return values


class HashIndex:
    """Lookup index over a sorted array of hashes. A bitmap filters out most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        bits = len(hashes).bit_length() + 5
        self._shift = 64 - bits
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes in `queries` and their positions in the sorted array."""
        candidates = np.flatnonzero(
            self._occupied[(queries >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, queries[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == queries[candidates]
        return candidates[is_match], positions[is_match]
