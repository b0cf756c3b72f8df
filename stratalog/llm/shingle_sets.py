"""Build the shingle sets of a corpus and losslessly prune them to the candidates for a similarity join.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.llm.arrays import (
    to_list_array,
    flatten_lists,
    list_lengths,
    lengths_to_offsets,
    list_parent_indices,
    find_runs,
    iter_text_chunks,
)
from stratalog.llm.corpus import DOC_KEY, DOC_KEY_DDL, select_keyed_texts, with_findings
from stratalog.llm.scratch import ScratchSpace, Stored
from stratalog.llm.shards import (
    ENTRIES_PER_SHARD,
    Entries,
    partition_by_hash,
    document_hashes,
    collect_entries,
    shard_batch_schema,
    apply_per_shard,
    select_entries,
    choose_shard_count,
)
from stratalog.llm.words import Words, combine, rolling_reduce


@dataclass(frozen=True)
class ShingleSets:
    """Input tables for the similarity join. `documents` has `DOC_KEY`, `size` and `digest` for every input row.

    `distinct` has a `node` id and the `first` document for each `digest` that may have an exact or near duplicate.
    `shared` has, for each node that may have a near duplicate, its `size` and the `shingles` that also occur in
    another node, sorted rarest first, with their `frequencies`.
    """

    documents: DataFrame
    distinct: Stored
    shared: Stored


def build_shingle_sets(
    scratch: ScratchSpace, docs: DataFrame, width: int, threshold: Fraction
) -> ShingleSets:
    """Build shingle sets, pruning those that share less than `threshold` of their shingles with the rest of the corpus.

    Most sets can be pruned, so the first pass counts only a sample of the hash space. A set with too many unique
    shingles in that sample alone cannot have a match. The remaining candidates are counted in full.
    """
    spark = docs.sparkSession
    profiles = scratch.write(
        _profile_documents(docs, width, min(1, (1 - threshold) * 3 / 2)),
        sliced=F.sum(F.size("slice")),
    )
    unique_counts = _count_unique_shingles(
        profiles.rows, choose_shard_count(spark, profiles.totals["sliced"] or 0)
    )
    documents = profiles.rows.drop("slice")
    is_candidate = f"(size - coalesce(n_own, 0)) * {threshold.denominator} >= size * {threshold.numerator}"
    candidates = (
        documents.where("size > 0")
        .join(unique_counts, list(DOC_KEY), "left")
        .where(is_candidate)
    )
    representatives = candidates.groupBy("digest", "size").agg(
        F.min(F.struct(*DOC_KEY)).alias("first")
    )
    distinct = scratch.write(
        representatives.withColumn("node", F.monotonically_increasing_id()),
        shingles=F.sum("size"),
    )
    n_shards = choose_shard_count(spark, distinct.totals["shingles"] or 0)
    full_sets = scratch.write(_build_full_sets(docs, distinct, width, n_shards))
    shared = _find_shared_shingles(full_sets.rows, n_shards, threshold)
    return ShingleSets(documents, distinct, scratch.write(shared))


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = rolling_reduce(hashes, width)
    for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
        if count < width:
            yield rolling_reduce(hashes[start : start + count], count) + np.uint64(
                count
            )
        else:
            sorted_shingles = np.sort(shingles[start : start + count - width + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.concatenate(sets).view(np.int64), list(map(len, sets)))


def _profile_documents(
    docs: DataFrame, width: int, sample_fraction: Fraction
) -> DataFrame:
    max_hash = np.uint64(int(sample_fraction * (2**64 - 1)))

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = list(_iter_shingle_sets(chunk["text"], width))
            columns = {
                "size": list(map(len, sets)),
                "digest": list(map(xxhash.xxh3_128_digest, sets)),
                "slice": _sets_to_list_array(
                    [shingles[shingles <= max_hash] for shingles in sets]
                ),
            }
            yield pa.record_batch({name: chunk[name] for name in DOC_KEY} | columns)

    return select_keyed_texts(docs).mapInArrow(
        profile_batches, f"{DOC_KEY_DDL}, size long, digest binary, slice array<long>"
    )


def _count_unique_shingles(profiles: DataFrame, n_shards: int) -> DataFrame:
    """Return `n_own` per document: the number of sampled shingles in its `slice` that occur in no other row."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, n_rows in zip(
                *find_runs(
                    lengths_to_offsets(list_lengths(batch["slice"]))[:-1]
                    // ENTRIES_PER_SHARD
                )
            ):
                chunk = batch.slice(offset, n_rows)
                shingles, first_indices, counts = np.unique(
                    flatten_lists(chunk["slice"]), return_index=True, return_counts=True
                )
                doc_order = np.argsort(first_indices)
                doc_indices = list_parent_indices(list_lengths(chunk["slice"]))[
                    first_indices[doc_order]
                ]
                entries = {
                    name: np.asarray(chunk[name])[doc_indices] for name in DOC_KEY
                }
                hashes = combine(shingles[doc_order].view(np.uint64), 0)
                # 32 bits are enough within a shard: a collision only adds a false positive to the full count.
                entries |= {
                    "shingle": hashes.astype(np.int32),
                    "single": counts[doc_order] == 1,
                }
                yield from partition_by_hash(hashes, n_shards, entries).to_batches()

    def count_unique_in_shard(entries: Entries) -> pa.Table:
        _, first_indices, counts = np.unique(
            entries["shingle"], return_index=True, return_counts=True
        )
        unique_entries = select_entries(
            entries,
            np.sort(first_indices[(counts == 1) & entries["single"][first_indices]]),
            *DOC_KEY,
        )
        run_starts, run_lengths = find_runs(*unique_entries.values())
        partial_counts = select_entries(unique_entries, run_starts) | {
            "n_own": run_lengths.astype(np.int32)
        }
        return partition_by_hash(
            document_hashes(partial_counts), n_shards, partial_counts
        )

    def sum_partial_counts(partial_counts: Entries) -> pa.Table:
        sums = (
            pa.table(partial_counts)
            .group_by(DOC_KEY, use_threads=False)
            .aggregate([("n_own", "sum")])
        )
        return sums.rename_columns({"n_own_sum": "n_own"})

    postings = profiles.select(*DOC_KEY, "slice").mapInArrow(
        emit_postings,
        shard_batch_schema(_id="long", _hash="long", shingle="int", single="boolean"),
    )
    partial_counts = apply_per_shard(
        postings,
        count_unique_in_shard,
        shard_batch_schema(_id="long", _hash="long", n_own="int"),
    )
    return apply_per_shard(
        partial_counts, sum_partial_counts, f"{DOC_KEY_DDL}, n_own long"
    )


def _build_full_sets(
    docs: DataFrame, distinct: Stored, width: int, n_shards: int
) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "shingles": _sets_to_list_array(
                        list(_iter_shingle_sets(chunk["text"], width))
                    ),
                }
            )

    joined, findings_col = with_findings(
        docs.select("doc_id", "text"), distinct.select("first.*", "node")
    )
    texts = joined.where(F.col(findings_col).isNotNull()).select(
        f"{findings_col}.node", "text"
    )
    sets = texts.mapInArrow(compute_shingles, "node long, shingles array<long>")
    return sets.withColumn("home", F.pmod(F.xxhash64("node"), F.lit(n_shards)))


def _find_shared_shingles(
    sets: DataFrame, n_shards: int, threshold: Fraction
) -> DataFrame:
    """Return each candidate's shared shingles. Each `home` bucket looks up a shingle's frequency once, avoiding hot keys."""

    def unpack_bucket(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nodes, first_indices = np.unique(bucket["node"], return_index=True)
        shingle_lists = bucket["shingles"].take(first_indices)
        return nodes, list_lengths(shingle_lists), flatten_lists(shingle_lists)

    def emit_partial_counts(bucket: pa.Table) -> pa.Table:
        shingles, counts = np.unique(unpack_bucket(bucket)[2], return_counts=True)
        bucket_ids = np.full(len(shingles), bucket["home"][0].as_py(), np.int32)
        return partition_by_hash(
            shingles.view(np.uint64),
            n_shards,
            {"shingle": shingles, "count": counts, "asker": bucket_ids},
        )

    def aggregate_frequencies(entries: Entries) -> pa.Table:
        _, shingle_indices = np.unique(entries["shingle"], return_inverse=True)
        entries["count"] = np.bincount(shingle_indices, entries["count"]).astype(
            np.int64
        )[shingle_indices]
        shared = select_entries(entries, entries["count"] > 1)
        return partition_by_hash(
            shared.pop("asker").astype(np.uint64) << 32, n_shards, shared
        )

    def prune_and_sort(bucket: pa.Table, shard_batches: pa.Table) -> pa.Table:
        (nodes, sizes, shingles), frequencies = unpack_bucket(bucket), collect_entries(
            shard_batches
        )
        frequencies = select_entries(
            frequencies, np.lexsort([frequencies["shingle"], frequencies["count"]])
        )
        ranks = np.asarray(
            pc.index_in(shingles, pa.array(frequencies["shingle"])).fill_null(-1)
        )
        node_indices = list_parent_indices(sizes)
        n_shared = np.bincount(node_indices[ranks >= 0], minlength=len(nodes))
        is_candidate = n_shared * threshold.denominator >= sizes * threshold.numerator
        ranks = (
            np.sort(
                (node_indices << 32 | ranks)[(ranks >= 0) & is_candidate[node_indices]]
            )
            & 0xFFFFFFFF
        )
        list_columns = (
            to_list_array(frequencies[name][ranks], n_shared[is_candidate])
            for name in ("shingle", "count")
        )
        return pa.table(
            [nodes[is_candidate], sizes[is_candidate], *list_columns],
            ["node", "size", "shingles", "frequencies"],
        )

    partial_counts = sets.groupBy("home").applyInArrow(
        emit_partial_counts,
        shard_batch_schema(shingle="long", count="long", asker="int"),
    )
    frequencies = apply_per_shard(
        partial_counts,
        aggregate_frequencies,
        shard_batch_schema(shingle="long", count="long"),
    )
    schema = "node long, size long, shingles array<long>, frequencies array<long>"
    return (
        sets.groupBy("home")
        .cogroup(frequencies.groupBy("shard"))
        .applyInArrow(prune_and_sort, schema)
    )
