import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stratalog.llm import queries, substring_dedup
from stratalog.llm.corpus import NULL_ID
from stratalog.llm.substring_dedup import CountMinSketch, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus,
    split_words,
    words,
)
from tests.support import assert_rows_equal, read_table_rows


def brute_force(rows, window):
    """Yield (doc_id, original word count, retained words) for each row using brute-force deduplication."""
    tokenized = [
        (doc_id, NULL_ID if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, tokens in sorted(tokenized, key=lambda row: row[1]):
        for i in range(len(tokens) - window + 1):
            first_seen.setdefault(" ".join(tokens[i : i + window]), sort_key)
    for doc_id, sort_key, tokens in tokenized:
        starts = [
            i
            for i in range(len(tokens) - window + 1)
            if first_seen[" ".join(tokens[i : i + window])] < sort_key
        ]
        removed_positions = {
            i for start in starts for i in range(start, start + window)
        }
        yield doc_id, len(tokens), [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]


def generate_overlapping_texts(rng):
    passages = [words(rng, rng.randint(3, 25)) for _ in range(25)]
    docs = [
        [rng.choice([*passages, words(rng, 5)])[rng.randrange(3) :] for _ in range(4)]
        for _ in range(120)
    ]
    rows = [
        (rng.randrange(-50, 200), " ".join(word for passage in doc for word in passage))
        for doc in docs
    ]
    long_text = " ".join(words(rng, 30_000))
    stress_rows = enumerate([long_text, long_text[900:], "x " * 99, "x " * 9], 300)
    return [*rows, *EDGE_CASE_ROWS, *stress_rows, (None, rows[0][1])]


def assert_matches_brute_force(result, rows, window):
    tokenized = [(row, split_words(row.text)) for row in result.collect()]
    actual = [
        (row.doc_id, row.n_removed + len(tokens), tokens) for row, tokens in tokenized
    ]
    assert_rows_equal(actual, brute_force(rows, window))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(-50, 50), min_size=1), min_size=1), st.integers(1, 64)
)
def test_merged_sketch_never_underestimates(partitions, width):
    sketch = CountMinSketch(width)
    for partition in partitions:
        sketch.add(*np.unique(partition, return_counts=True))
    hashes, counts = np.unique(np.concatenate(partitions), return_counts=True)
    assert (sketch.estimate(hashes) >= counts).all()


def test_passage_removal_matches_brute_force(spark, any_size):
    rows = generate_overlapping_texts(random.Random(1))
    result = remove_repeated_passages(corpus(spark, rows), window=7)
    assert_matches_brute_force(result, rows, 7)
    assert_extra_columns_preserved(result)


def test_saturated_sketch_does_not_affect_result(spark):
    rows = generate_overlapping_texts(random.Random(2))
    assert_matches_brute_force(
        remove_repeated_passages(corpus(spark, rows), window=10, cells_per_address=0),
        rows,
        10,
    )


def test_sketch_filters_out_most_unique_windows(spark):
    rng = random.Random(3)
    docs = corpus(spark, [(n, " ".join(words(rng, 549))) for n in range(100)])
    candidates = substring_dedup._find_candidate_repeats(
        docs, 50, n_shards=4, cells_per_address=4
    ).collect()
    assert sum(sum(row.ends) - sum(row.starts) for row in candidates) < 0.05 * 50_000


def test_preserves_whitespace_and_reports_removed_spans(spark):
    result = remove_repeated_passages(
        corpus(spark, [(1, "a b c"), (2, "x\n\na\tb c y  z a b c"), (3, " A b c ")]), 3
    )
    expected = [
        (1, "a b c", []),
        (2, "x\n\ny  z ", [(1, 4), (6, 9)]),
        (3, " A b c ", []),
    ]
    assert_rows_equal(result.select("doc_id", "text", "removed_spans"), expected)


def test_empty_corpus(spark):
    assert remove_repeated_passages(corpus(spark, [])).collect() == []


def test_sample_corpus(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, n_words, retained_words in brute_force(rows, 50)
    ]
    assert_rows_equal(queries.deduplicated_passages(spark, sample_dir), expected)
