"""Detect benchmark items in documents using SimHash of item-sized windows, multi-index search and exact verification.

Words are lowercased and stripped of surrounding punctuation. A shingle's weight is the total length of its words,
capped at `_WORD_WEIGHT` per word, which downweights runs of short function words. The similarity of a window and an
item is their weighted Dice coefficient: twice the shared weight divided by the sum of their weights.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.rows import union_by_name
from stratalog.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    find_runs,
    iter_text_chunks,
)
from stratalog.llm.corpus import (
    DOC_KEY,
    DOC_KEY_DDL,
    WORD_PATTERN,
    limit_arrow_batch_size,
    key_columns,
    sanitized_text,
    with_findings,
)
from stratalog.llm.scratch import ScratchSpace, Stored, store
from stratalog.llm.words import HashIndex, Words, rolling_reduce

# Bytes of benchmark items searched per corpus scan. Each item counts an extra `_ITEM_BYTES` for its index entries.
BLOCK_BYTES = 16 << 20
_ITEM_BYTES = 1000

_WORD_WEIGHT = 12
_WINDOWS_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 20
_MATCH_FIELDS = {
    "item_id": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
    "similarity": pa.float64(),
}


@dataclass(frozen=True)
class MatchCriteria:
    """A window matches if its 64-bit SimHash is within Hamming distance `radius` and its similarity is >= `threshold`.

    At a similarity of 0.8, fingerprints differ in 13 bits on average, and in more than 23 about 0.1% of the time.
    Each item line with at least one shingle is also searched separately, since a question often leaks without its
    answer, and line deduplication may have split a passage.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 23


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `contaminated` and `matches`, which lists each item's best window: `start`, `end` (in words), `similarity`.

    `benchmark` has `item_id` and `text`. A window has as many words as the item and may start at any word; a shorter
    document is a single window. The benchmark is broadcast in blocks of `block_bytes`, with one corpus scan per block.

    Documents and items that are null or shorter than one shingle never match. Rows that share an `item_id` count as
    one item. Ties between windows go to the earliest. Texts are never truncated. Other columns pass through
    regardless of their names, and an empty corpus returns no rows.
    """
    joined, findings_column = with_findings(
        docs, _find_contamination(docs, benchmark, criteria, block_bytes)
    )
    output_columns = {
        "contaminated": F.col(findings_column).isNotNull(),
        "matches": F.coalesce(F.col(findings_column)["matches"], F.array()),
    }
    return joined.withColumns(output_columns).drop(findings_column)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag, leaving the rest unchanged."""
    joined, findings_column = with_findings(
        docs,
        _find_contamination(docs, benchmark, criteria, BLOCK_BYTES).select(*DOC_KEY),
    )
    return joined.where(F.col(findings_column).isNull()).drop(findings_column)


class HammingIndex:
    """Multi-index hash table that finds all fingerprints of the same class within a Hamming radius.

    Each of a fingerprint's eight bytes has its own table. Two fingerprints within the radius differ by at most
    `radius // 8` bits in at least one byte, so each byte is indexed under all values within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, classes: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(np.bitwise_count(np.arange(256)) <= radius // 8)
        keys = (self._keys(fingerprints, classes)[:, :, None] ^ flip_masks).ravel()
        self._members = (np.argsort(keys) // (8 * len(flip_masks))).astype(np.int32)
        self._offsets = lengths_to_offsets(
            np.bincount(keys, minlength=2048 * (classes.max(initial=0) + 1))
        )

    @staticmethod
    def _keys(fingerprints: np.ndarray, classes: np.ndarray) -> np.ndarray:
        return (classes[:, None] * 8 + np.arange(8)) * 256 + fingerprints.view(
            np.uint8
        ).reshape(-1, 8)

    def search(
        self, fingerprints: np.ndarray, classes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (query index, entry index) for each pair of fingerprints within the radius, in sorted order."""
        keys = self._keys(fingerprints, classes)
        bucket_sizes = self._offsets[keys + 1] - self._offsets[keys]
        for start, count in zip(
            *find_runs(np.cumsum(bucket_sizes.sum(axis=1)) // _PAIRS_PER_BATCH)
        ):
            batch = slice(start, start + count)
            query_idx = start + list_parent_indices(bucket_sizes[batch].ravel()) // 8
            entry_idx = self._members[
                concat_ranges(
                    self._offsets[keys[batch].ravel()], bucket_sizes[batch].ravel()
                )
            ]
            within_radius = (
                np.bitwise_count(
                    fingerprints[query_idx] ^ self._fingerprints[entry_idx]
                )
                <= self._radius
            )
            yield from sorted(
                set(
                    zip(
                        query_idx[within_radius].tolist(),
                        entry_idx[within_radius].tolist(),
                    )
                )
            )


class _Shingles:
    """Weighted shingles for a batch of texts. The shingles of text `i` have indices in `[first[i], stop[i])`."""

    def __init__(self, texts: pa.Array, width: int):
        words = Words.of(texts).normalised()
        word_weight_cumsum = lengths_to_offsets(
            np.minimum(np.asarray(pc.utf8_length(words.vocabulary)), _WORD_WEIGHT)[
                words.codes
            ]
        )
        self.hashes = rolling_reduce(words.hashes(), width)
        self.weights = word_weight_cumsum[width:] - word_weight_cumsum[:-width]
        self.weight_before = lengths_to_offsets(self.weights)
        self.first = words.offsets[:-1]
        self.stop = np.maximum(words.offsets[1:] - width + 1, self.first)

    def weigh(self, starts: np.ndarray | int, ends: np.ndarray | int) -> np.ndarray:
        return self.weight_before[ends] - self.weight_before[starts]

    def simhash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each range from one prefix sum of per-bit votes. Ranges should be close together."""
        low, high = starts.min(), ends.max()
        signs = (
            2
            * np.unpackbits(self.hashes[low:high].view(np.uint8))
            .view(np.int8)
            .reshape(-1, 64)
            - 1
        )
        votes = np.zeros((high - low + 1, 64), np.int64)
        np.cumsum(signs * self.weights[low:high, None], axis=0, out=votes[1:])
        return np.packbits(votes[ends - low] > votes[starts - low]).view(np.uint64)

    def bag(self, start: int, end: int) -> Counter:
        return Counter(
            zip(self.hashes[start:end].tolist(), self.weights[start:end].tolist())
        )


class _BenchmarkMatcher:
    """Index over one block of benchmark items. Items with the same shingle count form a class."""

    def __init__(self, texts: list[str], criteria: MatchCriteria):
        self._criteria = criteria
        self._items = items = _Shingles(
            pa.array(texts, pa.string()), criteria.shingle_words
        )
        self._usable = np.flatnonzero(items.stop > items.first)
        self._first, self._stop = items.first[self._usable], items.stop[self._usable]
        self._sizes, classes = np.unique(self._stop - self._first, return_inverse=True)
        self._weights = items.weigh(self._first, self._stop)
        self._lightest = np.full(len(self._sizes), np.inf)
        np.minimum.at(self._lightest, classes, self._weights)
        self._known = HashIndex(
            np.unique(
                items.hashes[concat_ranges(self._first, self._stop - self._first)]
            )
        )
        fingerprints = [
            items.simhash(first, stop)[0]
            for first, stop in zip(self._first[:, None], self._stop[:, None])
        ]
        self._index = HammingIndex(
            np.array(fingerprints, np.uint64), classes, criteria.radius
        )

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield the best window for each matching text and item as (text index, item index, start, end, similarity)."""
        shingles = _Shingles(texts, self._criteria.shingle_words)
        best_matches = {}
        for text_idx, classes, starts, ends in self._windows(shingles):
            for window_idx, item_idx in self._index.search(
                shingles.simhash(starts, ends), classes
            ):
                similarity = self._similarity(
                    shingles, starts[window_idx], ends[window_idx], item_idx
                )
                if (
                    similarity >= self._criteria.threshold
                    and similarity
                    > best_matches.get((text_idx, item_idx), (0, 0, 0))[2]
                ):
                    start = starts[window_idx] - shingles.first[text_idx]
                    end = ends[window_idx] - shingles.first[text_idx]
                    best_matches[text_idx, item_idx] = (
                        start,
                        end + self._criteria.shingle_words - 1,
                        similarity,
                    )
        return (
            (text_idx, self._usable[item_idx], *window)
            for (text_idx, item_idx), window in best_matches.items()
        )

    def _windows(
        self, shingles: _Shingles
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate windows for every class and word offset, in batches that each cover part of one text.

        A window's overlap with the whole block is an upper bound on its overlap with any item. Windows whose bound
        cannot pass exact verification are pruned before fingerprinting. This skips nearly all and loses no matches.
        """
        hit_indices, _ = self._known.find(shingles.hashes)
        overlap_cumsum = lengths_to_offsets(
            np.bincount(hit_indices, minlength=len(shingles.weights)) * shingles.weights
        )
        sizes = self._sizes[:, None]
        for text_idx in np.unique(
            np.searchsorted(shingles.first, hit_indices, side="right") - 1
        ):
            first, stop, step = (
                shingles.first[text_idx],
                shingles.stop[text_idx],
                _WINDOWS_PER_BATCH // len(sizes) + 1,
            )
            for starts in (
                np.arange(low, min(low + step, stop))
                for low in range(first, stop, step)
            ):
                starts = starts[
                    overlap_cumsum[np.minimum(starts + sizes[-1], stop)]
                    > overlap_cumsum[starts]
                ]
                ends = np.minimum(starts + sizes, stop)
                min_overlap = (
                    self._criteria.threshold
                    * (shingles.weigh(starts, ends) + self._lightest[:, None])
                    / 2
                )
                is_candidate = overlap_cumsum[ends] - overlap_cumsum[
                    starts
                ] >= np.floor(min_overlap)
                classes, columns = np.nonzero(
                    is_candidate & ((starts + sizes <= stop) | (starts == first))
                )
                if len(classes):
                    yield text_idx, classes, starts[columns], ends[classes, columns]

    def _similarity(
        self, shingles: _Shingles, start: int, end: int, item_idx: int
    ) -> float:
        intersection = shingles.bag(start, end) & self._items.bag(
            self._first[item_idx], self._stop[item_idx]
        )
        shared_weight = sum(
            weight * count for (_, weight), count in intersection.items()
        )
        return (
            2
            * shared_weight
            / float(shingles.weigh(start, end) + self._weights[item_idx])
        )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria, block_bytes: int
) -> Stored:
    texts = limit_arrow_batch_size(docs).select(*key_columns(), sanitized_text())
    lines = F.filter(
        F.split("text", "\n"),
        lambda line: F.regexp_count(line, F.lit(WORD_PATTERN))
        >= criteria.shingle_words,
    )
    items = benchmark.select(
        "item_id", F.explode(F.array_union(F.array("text"), lines)).alias("text")
    )
    with ScratchSpace(docs.sparkSession, "decontamination") as scratch:
        block_matches = [
            scratch.write(_search_block(texts, block, criteria)).rows
            for block in _blocks(items, block_bytes)
        ]
        best_match = F.min_by(
            F.struct(*_MATCH_FIELDS),
            F.struct(-F.col("similarity"), "start", -F.col("end")),
        ).alias("match")
        best_per_item = (
            union_by_name(*block_matches).groupBy(*DOC_KEY, "item_id").agg(best_match)
        )
        matches = F.sort_array(F.collect_list("match")).alias("matches")
        return store(best_per_item.groupBy(*DOC_KEY).agg(matches), "contamination")


def _blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Stream the benchmark items to the driver in blocks of about `block_bytes`."""
    block, n_bytes = [], 0
    for item_id, text in benchmark.select(
        "item_id", sanitized_text()
    ).toLocalIterator():
        if n_bytes >= block_bytes:
            yield block
            block, n_bytes = [], 0
        block.append((item_id, text))
        n_bytes += len(text.encode()) + _ITEM_BYTES
    yield block


def _search_block(
    texts: DataFrame, block: list[tuple[int | None, str]], criteria: MatchCriteria
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(block)
    schema = pa.schema(dict.fromkeys(DOC_KEY, pa.int64()) | _MATCH_FIELDS)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _BenchmarkMatcher(
            [text for _, text in broadcast_items.value], criteria
        )
        for chunk in iter_text_chunks(batches):
            ids, hashes = (chunk[name].to_pylist() for name in DOC_KEY)
            matches = matcher.matches(chunk["text"])
            rows = [
                (
                    ids[text_idx],
                    hashes[text_idx],
                    broadcast_items.value[item_idx][0],
                    *window,
                )
                for text_idx, item_idx, *window in matches
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    return texts.mapInArrow(
        search_partition,
        f"{DOC_KEY_DDL}, item_id long, start long, end long, similarity double",
    )
