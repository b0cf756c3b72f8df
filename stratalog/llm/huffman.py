"""Canonical, length-limited Huffman coding, vectorized over blocks of token ids."""

from functools import cached_property

import numpy as np

from stratalog.llm.arrays import lengths_to_offsets, find_runs

# A code must fit in a 32-bit read starting at the byte that contains its first bit.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most `max_bits` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids can't be coded in {max_bits} bits; at most {MAX_CODE_BITS} are supported"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaf_weights = weights = counts[used_ids].astype(np.int64)
    leaf_masks = [np.ones(len(used_ids), bool)]
    for _ in range(max_bits - 1):
        merged = np.concatenate([leaf_weights, weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaf_masks.append(order < len(leaf_weights))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """Canonical Huffman code, fully defined by its lengths: codes increase in (length, id) order. Bits are MSB-first."""

    def __init__(self, lengths: np.ndarray):
        used_ids = np.flatnonzero(lengths)
        self._lengths = lengths
        self._longest = int(lengths.max(initial=1))
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._slots = 1 << (self._longest - lengths[self._ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._ids] = lengths_to_offsets(self._slots)[:-1].astype(
            np.uint64
        ) << (64 - self._longest)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table indexed by the lookahead bits. Entries hold the id, with its code length in the low 5 bits."""
        return np.repeat(
            (self._ids << 5 | self._lengths[self._ids]).astype(np.uint32), self._slots
        )

    def encode(self, ids: np.ndarray, interval: int) -> tuple[bytes, np.ndarray]:
        """Encode one block and return its payload and checkpoints: the bit offset of every `interval`-th id."""
        offsets = lengths_to_offsets(self._lengths[ids])
        starts = offsets[:-1]
        # Codes don't overlap, so summing those that start in a 32-bit word gives that word and its spill into the next.
        shifted_codes = self._left_aligned[ids] >> (starts & 31).view(np.uint64)
        sums = np.add.reduceat(shifted_codes, find_runs(starts >> 5)[0])
        words = np.append(sums >> 32, np.uint64(0))
        words[1:] |= sums & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::interval],
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, interval: int
    ) -> np.ndarray:
        """Decode `interval` ids from each checkpoint in lockstep. Ids past the end of the block are undefined."""
        padded = payload + bytes(interval * self._longest // 8 + 8)
        word_at_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty((interval, len(bit_offsets)), np.uint32)
        for step in range(interval):
            lookahead = word_at_byte[bit_offsets >> 3] << (bit_offsets & 7).astype(
                np.uint32
            )
            entries[step] = self._table[lookahead >> (32 - self._longest)]
            bit_offsets += entries[step] & 31
        return entries.T.ravel() >> 5
