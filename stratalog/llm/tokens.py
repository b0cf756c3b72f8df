"""Tokenize a corpus and split it into shards of consecutive documents."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratalog.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    list_parent_indices,
    slice_batches,
    iter_text_chunks,
)
from stratalog.llm.corpus import (
    DOC_KEY,
    DOC_KEY_DDL,
    limit_arrow_batch_size,
    key_columns,
    sanitized_text,
)
from stratalog.llm.encoder import Encoder

SHARD_BYTES = 4 << 20
MAX_SHARDS = 1 << 20
SHARD_ORDER = ("shard", *DOC_KEY)


def default_tokenizer_path() -> str:
    """Return the path of the word-level vocabulary in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Vocabulary:
    """A `tokenizers` definition and its end-of-document token id. The file is read only on the driver."""

    def __init__(self, path: str, end_id: int):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.size = (
            max(end_id, *Tokenizer.from_str(self.definition).get_vocab().values()) + 1
        )
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


def tokenize(
    docs: DataFrame,
    vocabulary: Vocabulary,
    shard_bytes: int = SHARD_BYTES,
    sentences: bool = False,
) -> DataFrame:
    """Return each row's `DOC_KEY`, `shard`, and `ids` as packed `vocabulary.dtype` values ending with the end id.

    If `sentences` is set, `sentence_ends` lists the exclusive end offset, in tokens, of every sentence but the last.
    """
    boundaries_bc = docs.sparkSession.sparkContext.broadcast(
        _sample_shard_boundaries(docs, shard_bytes)
    )
    # Workers keep broadcast values between tasks, so the encoder stored here and its word cache are reused.
    worker_cache = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    dtype = vocabulary.dtype
    end_id = vocabulary.end_id

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            if "encoder" not in worker_cache.value:
                worker_cache.value["encoder"] = Encoder(
                    worker_cache.value["definition"], dtype
                )
            ids, offsets, sentence_ends = worker_cache.value["encoder"].encode(
                chunk["text"], sentences
            )
            terminated_docs = np.split(
                np.insert(ids, offsets[1:], end_id),
                lengths_to_offsets(np.diff(offsets) + 1)[1:-1],
            )
            columns = {name: chunk[name] for name in DOC_KEY}
            columns["shard"] = np.searchsorted(
                boundaries_bc.value, _to_sortable_keys(chunk), side="right"
            )
            columns["ids"] = pa.array(
                [document.tobytes() for document in terminated_docs], pa.binary()
            )
            if sentences:
                sentence_ends = sentence_ends[~np.isin(sentence_ends, offsets)]
                counts = np.diff(np.searchsorted(sentence_ends, offsets))
                columns["sentence_ends"] = to_list_array(
                    (sentence_ends - offsets[list_parent_indices(counts)]).astype(
                        np.int32
                    ),
                    counts,
                )
            yield pa.record_batch(columns)

    schema = f"{DOC_KEY_DDL}, shard long, ids binary" + (
        ", sentence_ends array<int>" if sentences else ""
    )
    return (
        limit_arrow_batch_size(docs)
        .select(*key_columns(), sanitized_text())
        .mapInArrow(encode, schema)
    )


def iter_shard_groups(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[list[dict]]:
    """Group rows sorted by `SHARD_ORDER`. A group ends at a shard boundary or once its `ids` reach `max_bytes`."""
    group, group_bytes = [], 0
    for row in (
        row for batch in slice_batches(batches, 256) for row in batch.to_pylist()
    ):
        if group and (group_bytes >= max_bytes or row["shard"] != group[0]["shard"]):
            yield group
            group, group_bytes = [], 0
        group.append(row)
        group_bytes += len(row["ids"])
    if group:
        yield group


def _sample_shard_boundaries(docs: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the sorted keys of the documents that start a new shard.

    Documents are sampled by hash with probability proportional to size, so shards hold about `shard_bytes` regardless
    of id distribution and do not depend on partitioning. Once `MAX_SHARDS` is reached, shards grow larger instead.
    """
    doc_sizes = docs.select(
        *key_columns(),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 4).alias("bytes"),
    )
    sample_key = (
        F.pmod(F.xxhash64(*DOC_KEY), F.lit(1 << 52)) / (1 << 52) / F.col("bytes")
    )
    boundaries = (
        doc_sizes.where(sample_key < 1 / shard_bytes)
        .distinct()
        .orderBy(sample_key, *DOC_KEY)
        .limit(MAX_SHARDS - 1)
    )
    return np.sort(_to_sortable_keys(boundaries.toArrow()))


def _to_sortable_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(np.rec.fromarrays([np.asarray(rows[name]) for name in DOC_KEY]))
