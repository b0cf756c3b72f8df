"""Store a corpus as a single compressed stream of token ids, ordered by `doc_id`.

A token file directory holds two tables. Parquet is used only as a container: Spark commits it safely on any storage
system, and its column statistics let readers skip to the right block.

- `code`: the `token_id`, `count` and `bits` of every token that occurs. The lengths define a canonical Huffman code.
  This table is written last, so a directory without it is incomplete.
- `blocks`: independently decodable blocks of whole documents, in stream order. `start` and `n_tokens` locate the
  block in the stream, `doc_ids` and `doc_lengths` split it into documents, and `payload` holds the encoded bits.
  `checkpoints` holds the bit offset of every `interval`-th token.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.llm.arrays import to_list_array, lengths_to_offsets, slice_batches
from stratalog.llm.corpus import NULL_ID
from stratalog.llm.huffman import CanonicalCode, compute_code_lengths
from stratalog.llm.scratch import ScratchSpace
from stratalog.llm.tokens import (
    SHARD_BYTES,
    SHARD_ORDER,
    Vocabulary,
    iter_shard_groups,
    tokenize,
)

_CODE_SCHEMA = "token_id long, count long, bits int"
_BLOCK_SCHEMA = """start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, interval long,
    checkpoints array<long>, payload binary"""

# Rows are large and already compressed, so row groups are kept small and their size is checked after every row.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    max_code_bits: int = 18,
    block_tokens: int = 1 << 18,
    interval: int = 256,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize every text and write the token ids to a new `folder`, Huffman-coded by their corpus frequency.

    A block ends at the first document boundary after `block_tokens` tokens. Only per-token and per-shard counts are
    collected to the driver, and these are bounded by the vocabulary size and `MAX_SHARDS`.

    A null or empty text is stored as just the end-of-document token. Duplicate rows are preserved, and null ids sort
    last. A very long text produces an oversized block. An empty corpus produces output that reads back as no rows.
    Other columns are ignored.
    """
    spark, dtype = docs.sparkSession, vocabulary.dtype
    with ScratchSpace(spark, "tokens") as scratch:
        tokens = scratch.write(tokenize(docs, vocabulary, shard_bytes)).rows
        counts = _count_token_ids(tokens, vocabulary.size, dtype)
        code_lengths = compute_code_lengths(counts, max_code_bits)
        metadata_bc = spark.sparkContext.broadcast(
            (code_lengths, _compute_shard_offsets(tokens, dtype))
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            code = CanonicalCode(metadata_bc.value[0])
            shard_offsets = metadata_bc.value[1]
            tokens_written = Counter()
            for block_rows in iter_shard_groups(batches, block_tokens * dtype.itemsize):
                shard = block_rows[0]["shard"]
                doc_ids = np.array([row["_id"] for row in block_rows])
                ids = np.frombuffer(b"".join(row["ids"] for row in block_rows), dtype)
                payload, checkpoints = code.encode(ids, interval)
                yield pa.record_batch(
                    {
                        "start": [shard_offsets[shard] + tokens_written[shard]],
                        "n_tokens": [len(ids)],
                        "doc_ids": to_list_array(
                            pa.array(doc_ids, mask=doc_ids == NULL_ID),
                            [len(block_rows)],
                        ),
                        "doc_lengths": [
                            [len(row["ids"]) // dtype.itemsize for row in block_rows]
                        ],
                        "interval": [interval],
                        "checkpoints": [checkpoints],
                        "payload": [payload],
                    }
                )
                tokens_written[shard] += len(ids)

        sorted_tokens = tokens.repartitionByRange("shard").sortWithinPartitions(
            *SHARD_ORDER
        )
        sorted_tokens.mapInArrow(encode, _BLOCK_SCHEMA).write.options(
            **_BLOCK_WRITE_OPTIONS
        ).parquet(f"{folder}/blocks")
    used_ids = np.flatnonzero(counts)
    code_table = pa.table(
        {
            "token_id": used_ids,
            "count": counts[used_ids],
            "bits": code_lengths[used_ids].astype(np.int32),
        }
    )
    spark.createDataFrame(code_table, _CODE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/code"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, stream offset `start`, `n_tokens`, and `ids` as little-endian 32-bit integers."""
    code_lengths_bc = _broadcast_code_lengths(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(code_lengths_bc.value)
        for block in _iter_blocks(batches):
            ids = code.decode(
                block["payload"], np.array(block["checkpoints"]), block["interval"]
            ).astype("<u4")
            offsets = lengths_to_offsets(block["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": block["doc_lengths"],
                    "ids": [
                        document.tobytes()
                        for document in np.split(ids, offsets[1:])[:-1]
                    ],
                }
            )

    return _read_blocks(spark, folder).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in the range [`start`, `stop`), returning a row of `start` and `ids` per overlapping block.

    Decoding begins at the nearest preceding checkpoint, so its cost scales with the range rather than the block size.
    """
    code_lengths_bc = _broadcast_code_lengths(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(code_lengths_bc.value)
        for block in _iter_blocks(batches):
            interval = block["interval"]
            local_start = max(start - block["start"], 0)
            local_stop = min(stop - block["start"], block["n_tokens"])
            checkpoints = np.array(
                block["checkpoints"][
                    local_start // interval : (local_stop - 1) // interval + 1
                ]
            )
            ids = code.decode(block["payload"], checkpoints, interval)[
                local_start % interval :
            ][: local_stop - local_start]
            yield pa.record_batch(
                {
                    "start": [block["start"] + local_start],
                    "ids": [ids.astype("<u4").tobytes()],
                }
            )

    overlaps_range = (
        f"{start} < {stop} AND start < {stop} AND start + n_tokens > {start}"
    )
    return (
        _read_blocks(spark, folder)
        .where(overlaps_range)
        .mapInArrow(decode, "start long, ids binary")
    )


def _count_token_ids(tokens: DataFrame, vocab_size: int, dtype: np.dtype) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for documents in slice_batches(batches, 512):
            counts += np.bincount(
                np.frombuffer(b"".join(documents["ids"].to_pylist()), dtype),
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"key": np.flatnonzero(counts), "amount": counts[counts > 0]}
        )

    return _collect_sums_by_key(
        tokens.select("ids").mapInArrow(count_partition, "key long, amount long")
    )


def _compute_shard_offsets(tokens: DataFrame, dtype: np.dtype) -> np.ndarray:
    sizes = tokens.select(
        F.col("shard").alias("key"), F.octet_length("ids").alias("amount")
    )
    return lengths_to_offsets(_collect_sums_by_key(sizes) // dtype.itemsize)


def _collect_sums_by_key(df: DataFrame) -> np.ndarray:
    """Sum `amount` into a dense array indexed by `key`. Keys are token ids or shards, so its size is bounded."""
    keys, sums = map(
        np.asarray, df.groupBy("key").agg(F.sum("amount")).toArrow().columns
    )
    dense = np.zeros(keys.max(initial=0) + 1, np.int64)
    dense[keys] = sums
    return dense


def _broadcast_code_lengths(spark: SparkSession, folder: str) -> Broadcast:
    code_table = (
        spark.read.schema(_CODE_SCHEMA)
        .parquet(f"{folder}/code")
        .selectExpr("token_id AS key", "bits AS amount")
    )
    return spark.sparkContext.broadcast(
        _collect_sums_by_key(code_table).astype(np.uint8)
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (block.to_pylist()[0] for block in slice_batches(batches, 1))
