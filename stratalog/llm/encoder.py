"""Text encoding that matches a tokenizer's output exactly, with a per-word cache to avoid repeated tokenization."""

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stratalog.llm.arrays import lengths_to_offsets
from stratalog.llm.words import Words, combine

_SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*"""

# A plain word consists only of Latin-1 letters, optionally followed by one of these punctuation suffixes.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION_SUFFIXES = ("", ".", ",")


class _WordCache:
    """Direct-mapped 34 MiB cache of token ids for short words. A slot collision evicts the existing entry."""

    _SLOT_BITS, _WIDTH = 20, 16
    _ENTRY = np.dtype(
        [
            ("word", f"S{_WIDTH}"),
            ("word_size", "u1"),
            ("ids", f"S{_WIDTH}"),
            ("ids_size", "u1"),
        ]
    )

    def __init__(self):
        self._table = np.zeros(1 << self._SLOT_BITS, self._ENTRY)

    def recall(
        self, words: pa.Array, encode: Callable[[list[bytes]], Iterator[bytes]]
    ) -> pa.Array:
        """Return the token ids of each word as bytes, calling `encode` for cache misses."""
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        padded = word_bytes.astype(self._ENTRY["word"])
        word_sizes = np.asarray(pc.binary_length(words))
        slots = combine(*padded.view(np.uint64).reshape(-1, 2).T) >> (
            64 - self._SLOT_BITS
        )
        cached = self._table[slots]
        is_miss = (cached["word"] != padded) | (cached["word_size"] != word_sizes)
        encoded = list(encode(word_bytes[is_miss].tolist()))

        ids_sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        entries = np.rec.fromarrays(
            [
                padded[is_miss],
                word_sizes[is_miss],
                np.array(encoded, object),
                ids_sizes,
            ],
            self._ENTRY,
        )
        is_cacheable = np.maximum(word_sizes[is_miss], ids_sizes) <= self._WIDTH
        self._table[slots[is_miss][is_cacheable]] = entries[is_cacheable]

        byte_mask = np.arange(self._WIDTH) < cached["ids_size"][:, None]
        buffers = (
            lengths_to_offsets(cached["ids_size"]),
            cached["ids"].copy().view(np.uint8)[byte_mask.ravel()],
        )
        cached_ids = pa.Array.from_buffers(
            pa.large_binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )
        return pc.replace_with_mask(
            cached_ids, is_miss, pa.array(encoded, pa.large_binary())
        )


class Encoder:
    """Tokenizer wrapper with two fast paths, each enabled only if a probe shows that it produces identical ids.

    A tokenizer that discards whitespace encodes each word independently, so token ids can be cached per word. If it
    also folds case and splits off punctuation, plain words are passed directly to its model, and their case and
    punctuation variants share one cache entry. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, definition: str, dtype: np.dtype):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = dtype
        self._memory = _WordCache()
        probe_text = "It's  12 o'clock,\n\nAnd\tthen ́ ΟΔΟΣ naïve.  ".encode()
        self._by_word = self._ids(probe_text) == b"".join(
            self._by_tokenizer(probe_text.split())
        )
        self._by_stem = self._by_word and self._probe_stems()

    def encode(
        self, texts: pa.Array, with_sentence_ends: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Return the concatenated token ids, the offsets of the texts and, if requested, the sentence end offsets."""
        if not self._by_word:
            return self._encode_whole(texts.to_pylist())
        words = Words.of(texts)
        _, offsets, data = self._spell(words.vocabulary).take(words.codes).buffers()
        token_offsets = (
            np.frombuffer(offsets, np.int64, len(words.codes) + 1)
            // self._dtype.itemsize
        )
        ids = np.frombuffer(data, self._dtype, token_offsets[-1])
        if not with_sentence_ends:
            return ids, token_offsets[words.offsets], None
        is_sentence_end = np.asarray(
            pc.match_substring_regex(words.vocabulary, f"{_SENTENCE_END}$")
        )
        return (
            ids,
            token_offsets[words.offsets],
            token_offsets[1:][is_sentence_end[words.codes]],
        )

    def _ids(self, text: bytes) -> bytes:
        return np.array(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
            self._dtype,
        ).tobytes()

    def _probe_stems(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return False
        self._model_letters = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in _LETTERS
        }
        stems = [*_LETTERS, _LETTERS, *(f"The{letter}s" for letter in _LETTERS)]
        model_ids = self._by_model([stem.lower().encode() for stem in stems])
        expected = [
            self._ids(f"{stem}{suffix}".encode())
            for stem in stems
            for suffix in _PUNCTUATION_SUFFIXES
        ]
        return expected == [
            ids + self._ids(suffix.encode())
            for ids in model_ids
            for suffix in _PUNCTUATION_SUFFIXES
        ]

    def _spell(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word as bytes."""
        if not self._by_stem:
            return self._memory.recall(words, self._by_tokenizer)
        is_plain = np.asarray(
            pc.match_substring_regex(
                words, f"^[{_LETTERS}]+[{''.join(_PUNCTUATION_SUFFIXES)}]?$"
            )
        )
        plain_words = words.filter(is_plain)
        stems = pc.utf8_lower(
            pc.ascii_rtrim(plain_words, "".join(_PUNCTUATION_SUFFIXES))
        ).dictionary_encode()
        suffix_ids = pa.array(
            [self._ids(suffix.encode()) for suffix in _PUNCTUATION_SUFFIXES],
            pa.large_binary(),
        )
        suffix_indices = sum(
            i * np.asarray(pc.ends_with(plain_words, suffix))
            for i, suffix in enumerate(_PUNCTUATION_SUFFIXES)
        )
        stem_ids = self._memory.recall(stems.dictionary, self._by_model).take(
            stems.indices
        )
        non_plain_ids = self._memory.recall(words.filter(~is_plain), self._by_tokenizer)
        all_ids = pa.concat_arrays(
            [
                pc.binary_join_element_wise(
                    stem_ids, suffix_ids.take(suffix_indices), suffix_ids[0]
                ),
                non_plain_ids,
            ]
        )
        return all_ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )

    def _by_model(self, stems: list[bytes]) -> Iterator[bytes]:
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._model_letters
        typecode = self._dtype.char
        for stem in stems:
            tokens = tokenize(
                stem.decode()
                if stem.isascii()
                else stem.decode().translate(translation_table)
            )
            yield array(typecode, [token.id for token in tokens]).tobytes()

    def _by_tokenizer(self, words: list[bytes]) -> Iterator[bytes]:
        for batch in batched(map(bytes.decode, words), 512):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed_ids = np.array(encoding.ids, self._dtype).tobytes()
            byte_offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * self._dtype.itemsize
            ).tolist()
            yield from (
                packed_ids[start:end]
                for start, end in zip(byte_offsets, byte_offsets[1:])
            )

    def _encode_whole(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        offsets = lengths_to_offsets([len(encoding) for encoding in encodings])
        sentence_ends = []
        for text, encoding, offset in zip(texts, encodings, offsets):
            end_char_offsets = [
                match.end() for match in re.finditer(rf"{_SENTENCE_END}(?=\s)", text)
            ]
            sentence_ends.append(
                offset
                + np.searchsorted(
                    [start for start, _ in encoding.offsets], end_char_offsets
                )
            )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._dtype
        )
        return ids, offsets, np.unique(np.concatenate(sentence_ends))
