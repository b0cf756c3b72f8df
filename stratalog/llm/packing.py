"""Pack documents into training sequences in order, choosing the cut points by dynamic programming."""

from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratalog.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from stratalog.llm.corpus import NULL_ID
from stratalog.llm.tokens import (
    SHARD_BYTES,
    SHARD_ORDER,
    Vocabulary,
    iter_shard_groups,
    tokenize,
)

_SCHEMA = """sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""

# Approximate limit on the bytes of token ids optimised at once, which bounds task memory.
_GROUP_BYTES = 8 << 20


@dataclass(frozen=True)
class CutPenalties:
    """Penalties for cutting inside a document, measured in padding tokens. Cuts between documents have no penalty.

    Only sentences longer than `long_sentence` tokens may be cut mid-sentence, at every `stride`-th token.
    """

    between_sentences: int = 16
    inside_sentence: int = 64
    long_sentence: int = 64
    stride: int = 16


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    penalties: CutPenalties = CutPenalties(),
    pad_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per sequence of at most `capacity` tokens. Sorting by `sequence_id` gives the corpus in id order.

    `ids` holds little-endian uint32 token ids, padded to `capacity` unless their count, `n_tokens`, is a power of
    two. `pieces` maps each document's token span (`start`, `length`) to its `offset` in the sequence.
    Sequence ids are increasing but not consecutive. Neither they nor the cuts depend on the input partitioning.

    Cuts minimise padding plus penalties within each shard of consecutive documents. Solving shards independently
    costs one partially filled sequence per shard, but means the token ids are shuffled only once.

    A null or empty text yields only the end-of-document token. Duplicate rows are packed once per occurrence, and
    null ids sort last. Long texts are split across as many sequences as needed. Other columns are ignored, and empty
    input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    dtype = vocabulary.dtype

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_counts = Counter()
        for group in iter_shard_groups(batches, _GROUP_BYTES):
            shard = group[0]["shard"]
            doc_offsets = lengths_to_offsets(
                [len(row["ids"]) // dtype.itemsize for row in group]
            )
            positions, costs = find_candidate_cuts(
                doc_offsets,
                [row["sentence_ends"] for row in group],
                capacity,
                penalties,
            )
            cuts = np.array(
                find_optimal_cuts(positions.tolist(), costs.tolist(), capacity)
            )
            token_ids = np.frombuffer(b"".join(row["ids"] for row in group), dtype)
            yield pa.record_batch(
                {
                    "sequence_id": (shard << 40)
                    + sequence_counts[shard]
                    + np.arange(len(cuts) - 1),
                    "n_tokens": np.diff(cuts),
                    "ids": [
                        _pad_sequence(token_ids[start:end], capacity, pad_id)
                        for start, end in pairwise(cuts)
                    ],
                    "pieces": _build_pieces(
                        np.array([row["_id"] for row in group]), doc_offsets, cuts
                    ),
                }
            )
            sequence_counts[shard] += len(cuts) - 1

    tokens = tokenize(docs, vocabulary, shard_bytes, sentences=True)
    return (
        tokens.repartition("shard")
        .sortWithinPartitions(*SHARD_ORDER)
        .mapInArrow(pack_shards, _SCHEMA)
    )


def find_candidate_cuts(
    doc_offsets: np.ndarray,
    sentence_ends: list[list[int]],
    capacity: int,
    penalties: CutPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate cut positions in the token stream, at most `capacity` apart, and their penalties."""
    sentence_cuts = np.concatenate(
        [
            start + np.array(ends, np.int64)
            for start, ends in zip(doc_offsets, sentence_ends)
        ]
    )
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_cuts]))
    gaps = np.diff(boundaries)
    stride = min(penalties.stride, capacity)
    n_mid_sentence_cuts = np.where(
        gaps > min(penalties.long_sentence, capacity), (gaps - 1) // stride, 0
    )
    mid_sentence_cuts = np.repeat(
        boundaries[:-1], n_mid_sentence_cuts
    ) + stride * concat_ranges(np.ones_like(gaps), n_mid_sentence_cuts)
    positions = np.concatenate([doc_offsets, sentence_cuts, mid_sentence_cuts])
    costs = np.repeat(
        [0, penalties.between_sentences, penalties.inside_sentence],
        [len(doc_offsets), len(sentence_cuts), len(mid_sentence_cuts)],
    )
    order = np.argsort(positions)
    return positions[order], costs[order]


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return the cut positions, including the first and last, that minimise padding plus penalties.

    The token count up to a position is fixed, so minimising padding is equivalent to charging `capacity` per sequence.
    `min_cost[j]` is then `capacity + penalties[j]` plus the smallest `min_cost[i]` at most `capacity` tokens earlier.
    A monotonic queue provides that sliding-window minimum in amortised constant time.
    """
    min_cost = [0] * len(positions)
    previous = [0] * len(positions)
    queue = deque([0])
    for j in range(1, len(positions)):
        while positions[queue[0]] < positions[j] - capacity:
            queue.popleft()
        previous[j] = best = queue[0]
        min_cost[j] = cost = min_cost[best] + capacity + penalties[j]
        while queue and min_cost[queue[-1]] >= cost:
            queue.pop()
        queue.append(j)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(previous[path[-1]])
    return [positions[j] for j in reversed(path)]


def _pad_sequence(token_ids: np.ndarray, capacity: int, pad_id: int) -> bytes:
    sequence = np.full(
        len(token_ids) if len(token_ids).bit_count() == 1 else capacity, pad_id, "<u4"
    )
    sequence[: len(token_ids)] = token_ids
    return sequence.tobytes()


def _build_pieces(
    doc_ids: np.ndarray, doc_offsets: np.ndarray, cuts: np.ndarray
) -> pa.ListArray:
    piece_offsets = np.union1d(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
    fields = {
        "doc_id": pa.array(doc_ids[doc_indices], mask=doc_ids[doc_indices] == NULL_ID),
        "start": starts - doc_offsets[doc_indices],
        "length": np.diff(piece_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "offset": starts - cuts[sequence_indices],
    }
    return to_list_array(
        pa.record_batch(fields).to_struct_array(), np.bincount(sequence_indices)
    )
