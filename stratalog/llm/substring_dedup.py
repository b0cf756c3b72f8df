"""Remove passages that occur in an earlier document, using a count-min sketch prefilter and then exact grouping.

1. Each partition counts its windows in a count-min sketch, and the sketches are summed. The sketch is sharded and
   the shard count scales with the corpus, so it neither saturates nor needs to be broadcast. A window's address
   (its sketch key) is its minimizer: the minimum hash of its shorter word n-grams. Equal windows have equal
   addresses, so counts are never underestimated. Adjacent windows usually share an address, so there are far
   fewer addresses than windows.
2. Only windows with an estimated count of at least two are grouped, by a 128-bit fingerprint of their words.

Both passes first detect duplicates locally within each chunk of documents, so even a passage found in a third of
the corpus reaches its shard only once per chunk. An entry's target shard depends on its chunk, so partitions are
sorted for determinism: a task retried after executor loss must produce the same chunks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalog.llm.arrays import (
    to_list_array,
    flatten_lists,
    list_lengths,
    list_parent_indices,
    concat_ranges,
    find_runs,
    iter_text_chunks,
)
from stratalog.llm.corpus import (
    DOC_KEY,
    DOC_KEY_DDL,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    select_keyed_texts,
    with_findings,
)
from stratalog.llm.scratch import ScratchSpace, Stored, store
from stratalog.llm.shards import (
    Entries,
    partition_by_hash,
    document_hashes,
    shard_batch_schema,
    apply_per_shard,
    select_entries,
    choose_shard_count,
)
from stratalog.llm.words import Words, combine, rolling_reduce

_SPAN_FIELDS = {"_id": "long", "_hash": "long", "start": "int", "end": "int"}


class CountMinSketch:
    """A count-min sketch. An estimate is never below the true count, and sketches merge by addition."""

    def __init__(self, width: int, depth: int = 3):
        self.cells = np.zeros((depth, width), np.uint32)

    def add(self, addresses: np.ndarray, counts: np.ndarray) -> None:
        """Merge in sparse sketches, given as parallel arrays of addresses and counts."""
        for row, columns in zip(self.cells, self._columns(addresses)):
            np.add.at(row, columns, counts.astype(np.uint32))

    def estimate(self, addresses: np.ndarray) -> np.ndarray:
        return np.min(
            [
                row[columns]
                for row, columns in zip(self.cells, self._columns(addresses))
            ],
            axis=0,
        )

    def _columns(self, addresses: np.ndarray) -> Iterator[np.ndarray]:
        depth, width = self.cells.shape
        return (
            combine(addresses.astype(np.uint64), row) % width for row in range(depth)
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, cells_per_address: float = 4
) -> DataFrame:
    """Remove from `text` every run of `window` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, without normalising words. Retained words keep their trailing
    whitespace. Adds `n_removed`, and `removed_spans` with the `start` and `end` word offsets of each removed span.
    `cells_per_address` sets the sketch size. It affects the cost of the second pass, never the result.

    Texts that are null, empty or shorter than a window are unchanged. Duplicates within a document, or between
    rows with the same id, are kept. Null ids sort last. Long texts are never truncated.
    Other columns pass through regardless of their names, and an empty corpus returns no rows.
    """
    spark = docs.sparkSession
    # Upper bound on the window count: at most every second byte starts a word.
    max_windows = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 2
    with ScratchSpace(spark, "substrings") as scratch:
        candidate_spans = _find_candidate_repeats(
            docs,
            window,
            choose_shard_count(spark, 3 * max_windows // window),
            cells_per_address,
        )
        candidates = scratch.write(
            candidate_spans, windows=F.sum(_covered(F.col("starts"), F.col("ends")))
        )
        n_shards = choose_shard_count(spark, candidates.totals["windows"] or 0)
        duplicate_spans = store(
            _find_exact_repeats(docs, candidates, window, n_shards), "repeated-passages"
        )
    joined, findings_col = with_findings(docs, duplicate_spans)
    starts, ends = (
        F.coalesce(F.col(findings_col)[field], F.array())
        for field in ("starts", "ends")
    )
    output_columns = {
        "text": F.when(F.col(findings_col).isNull(), F.col("text")).otherwise(
            _remove_spans(starts, ends)
        ),
        "n_removed": _covered(starts, ends),
        "removed_spans": F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        ),
    }
    return joined.withColumns(output_columns).drop(findings_col)


def _find_candidate_repeats(
    docs: DataFrame, window: int, n_shards: int, cells_per_address: float
) -> DataFrame:
    """Return, per document, the spans of start offsets of windows with an estimated count of at least two."""
    ngram_size = -(-window // 3)

    def sketch_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"])
            doc_indices, window_starts = words.windows(window)
            minimizers = rolling_reduce(
                rolling_reduce(words.hashes(), ngram_size),
                window - ngram_size + 1,
                np.minimum,
            )[window_starts]
            run_starts, run_lengths = find_runs(doc_indices, minimizers)
            starts = window_starts[run_starts] - words.offsets[doc_indices[run_starts]]
            spans = _spans(chunk, doc_indices[run_starts], starts, starts + run_lengths)
            # The first span of each address holds the chunk's count. The rest are known repeats and can go to any shard.
            addresses = combine(minimizers[run_starts], 0)
            counts = np.zeros(len(run_starts), np.int8)
            _, first_indices, occurrences = np.unique(
                addresses, return_index=True, return_counts=True
            )
            counts[first_indices] = np.minimum(occurrences, 2)
            partition_hashes = np.where(counts > 0, addresses, document_hashes(spans))
            sparse_sketch = {"address": addresses.astype(np.int32), "count": counts}
            yield from partition_by_hash(
                partition_hashes, n_shards, spans | sparse_sketch
            ).to_batches()

    def merge_and_estimate(entries: Entries) -> pa.Table:
        sketch = CountMinSketch(int(cells_per_address * len(entries["address"])) + 1)
        sketch.add(entries["address"], entries["count"])
        candidates = select_entries(
            entries,
            (entries["count"] == 0) | (sketch.estimate(entries["address"]) >= 2),
            *_SPAN_FIELDS,
        )
        return partition_by_hash(document_hashes(candidates), n_shards, candidates)

    texts = select_keyed_texts(docs).sortWithinPartitions(*DOC_KEY)
    sketches = texts.mapInArrow(
        sketch_chunks, shard_batch_schema(**_SPAN_FIELDS, address="int", count="byte")
    )
    return _merge_spans_per_document(
        apply_per_shard(
            sketches, merge_and_estimate, shard_batch_schema(**_SPAN_FIELDS)
        )
    )


def _find_exact_repeats(
    docs: DataFrame, candidates: Stored, window: int, n_shards: int
) -> DataFrame:
    """Return, per document, the word spans of candidate windows that also occur in a document with a smaller id."""

    def fingerprint_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, lengths = Words.of(chunk["text"]), flatten_lists(
                chunk["ends"]
            ) - flatten_lists(chunk["starts"])
            doc_indices = np.repeat(
                list_parent_indices(list_lengths(chunk["starts"])), lengths
            )
            starts = concat_ranges(flatten_lists(chunk["starts"]), lengths)
            high, low = (
                rolling_reduce(words.hashes(seed), window)[
                    words.offsets[doc_indices] + starts
                ]
                for seed in (1, 2)
            )
            windows = _keys(chunk, doc_indices) | {"start": starts.astype(np.int32)}
            windows |= {"high": high.view(np.int64), "low": low.view(np.int64)}
            # Duplicates found within the chunk need no fingerprint and can go to any shard.
            windows["known"] = is_local_duplicate = _is_duplicate_of_smaller_id(windows)
            high[is_local_duplicate] = low[is_local_duplicate] = 0
            yield from partition_by_hash(
                np.where(is_local_duplicate, document_hashes(windows), high),
                n_shards,
                windows,
            ).to_batches()

    def find_duplicate_spans(windows: Entries) -> pa.Table:
        duplicates = select_entries(
            windows,
            windows["known"] | _is_duplicate_of_smaller_id(windows),
            *DOC_KEY,
            "start",
        )
        spans = _merge_overlapping_spans(
            duplicates | {"end": duplicates["start"] + window}
        )
        return partition_by_hash(document_hashes(spans), n_shards, spans)

    joined, findings_col = with_findings(docs.select("doc_id", "text"), candidates)
    texts = (
        joined.where(F.col(findings_col).isNotNull())
        .select(f"{findings_col}.*", "text")
        .sortWithinPartitions(*DOC_KEY)
    )
    schema = shard_batch_schema(
        _id="long", _hash="long", start="int", high="long", low="long", known="boolean"
    )
    return _merge_spans_per_document(
        apply_per_shard(
            texts.mapInArrow(fingerprint_chunks, schema),
            find_duplicate_spans,
            shard_batch_schema(**_SPAN_FIELDS),
        )
    )


def _is_duplicate_of_smaller_id(windows: Entries) -> np.ndarray:
    order = np.lexsort([windows["low"], windows["high"]])
    run_starts, run_lengths = find_runs(windows["high"][order], windows["low"][order])
    ids = windows["_id"][order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ids > np.repeat(
        np.minimum.reduceat(ids, run_starts), run_lengths
    )
    return is_duplicate


def _keys(chunk: pa.RecordBatch, doc_indices: np.ndarray) -> Entries:
    return {name: np.asarray(chunk[name])[doc_indices] for name in DOC_KEY}


def _spans(
    chunk: pa.RecordBatch, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Entries:
    return _keys(chunk, doc_indices) | {
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
    }


def _merge_overlapping_spans(spans: Entries) -> Entries:
    """Sort spans and merge those that overlap or are adjacent within a document."""
    spans = select_entries(
        spans, np.lexsort([spans["start"], spans["_hash"], spans["_id"]])
    )
    # Offset each document past the previous one so that a single running maximum works across all documents.
    doc_offsets = list_parent_indices(find_runs(spans["_id"], spans["_hash"])[1]) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    run_starts, run_lengths = find_runs(
        np.cumsum(doc_offsets + spans["start"] > np.roll(running_max_end, 1))
    )
    return select_entries(spans, run_starts) | {
        "end": (running_max_end - doc_offsets)[run_starts + run_lengths - 1].astype(
            np.int32
        )
    }


def _merge_spans_per_document(shard_batches: DataFrame) -> DataFrame:
    def merge_shard_spans(entries: Entries) -> pa.Table:
        spans = _merge_overlapping_spans(entries)
        run_starts, run_lengths = find_runs(spans["_id"], spans["_hash"])
        bounds = {
            "starts": to_list_array(spans["start"], run_lengths),
            "ends": to_list_array(spans["end"], run_lengths),
        }
        return pa.table(select_entries(spans, run_starts, *DOC_KEY) | bounds)

    return apply_per_shard(
        shard_batches,
        merge_shard_spans,
        f"{DOC_KEY_DDL}, starts array<int>, ends array<int>",
    )


def _covered(starts: Column, ends: Column) -> Column:
    lengths = F.zip_with(starts, ends, lambda start, end: end - start)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, length: acc + length)


def _remove_spans(starts: Column, ends: Column) -> Column:
    def keep_words_outside_spans(words: Column) -> Column:
        gap_starts = F.array_prepend(ends, 0)
        gap_ends = F.array_append(starts, F.size(words))
        return F.flatten(
            F.zip_with(
                gap_starts,
                gap_ends,
                lambda start, end: F.slice(words, start + 1, end - start),
            )
        )

    # Bind the words to a lambda variable so that the text is split once instead of once per span.
    words = F.regexp_extract_all(
        "text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return F.array_join(F.transform(F.array(words), keep_words_outside_spans)[0], "")
