"""Shuffle large numbers of small entries as one row of arrays per chunk and shard, instead of one row per entry."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratalog.llm.arrays import to_list_array, flatten_lists, find_runs
from stratalog.llm.words import combine

# Approximate maximum shard size. The shard count scales with the input to stay within it.
ENTRIES_PER_SHARD = 1 << 20

Entries = dict[str, np.ndarray]


def choose_shard_count(spark: SparkSession, n_entries: int) -> int:
    """Return a shard count that bounds shard size and, unless shards would be tiny, balances the shuffle partitions."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(n_entries // ENTRIES_PER_SHARD, min(2 * n_partitions, n_entries // 1000))
        + 1
    )


def shard_batch_schema(**column_types: str) -> str:
    """Return the DDL schema of the `partition_by_hash` output for the given column types."""
    return ", ".join(
        [
            "shard long",
            *(f"{name} array<{data_type}>" for name, data_type in column_types.items()),
        ]
    )


def partition_by_hash(hashes: np.ndarray, n_shards: int, entries: Entries) -> pa.Table:
    """Hash-partition entries into one row per non-empty shard, preserving their order within each shard."""
    shard_ids = ((hashes >> 32) % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    starts, sizes = find_runs(shard_ids[order])
    columns = {
        name: to_list_array(values[order], sizes) for name, values in entries.items()
    }
    return pa.table({"shard": shard_ids[order[starts]].astype(np.int64), **columns})


def collect_entries(shard_batches: pa.Table) -> Entries:
    return {
        name: flatten_lists(shard_batches[name])
        for name in shard_batches.column_names
        if name != "shard"
    }


def apply_per_shard(
    shard_batches: DataFrame, func: Callable[[Entries], pa.Table], schema: str
) -> DataFrame:
    """Group by shard and apply `func` to all entries of each shard."""
    return shard_batches.groupBy("shard").applyInArrow(
        lambda shard: func(collect_entries(shard)), schema
    )


def select_entries(entries: Entries, selector: np.ndarray, *columns: str) -> Entries:
    """Select entries by boolean mask or index array, returning the given columns (all by default)."""
    return {name: entries[name][selector] for name in columns or entries}


def document_hashes(entries: Entries) -> np.ndarray:
    """Hash the document key, which co-locates a document's entries and spreads duplicate documents across shards."""
    return combine(entries["_id"].view(np.uint64), entries["_hash"].view(np.uint64))
