import random
from collections import Counter

import numpy as np
import pytest

from stratalog.llm.decontamination import (
    MatchCriteria,
    HammingIndex,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus,
    words,
)
from tests.support import assert_rows_equal


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def similarity(left, right):
    def total_weight(shingle_counts):
        return sum(
            len("".join(shingle)) * count for shingle, count in shingle_counts.items()
        )

    left_counts, right_counts = (
        Counter(zip(*(text[offset:] for offset in range(5)))) for text in (left, right)
    )
    return (
        2
        * total_weight(left_counts & right_counts)
        / (total_weight(left_counts) + total_weight(right_counts))
    )


@pytest.mark.parametrize("radius", [0, 7, 8, 15, 23])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    classes = rng.integers(0, 3, 200)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + n % 2])
        for n in range(200)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    is_match = (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius) & (
        classes[:, None] == classes
    )
    assert list(
        HammingIndex(fingerprints, classes, radius).search(queries, classes)
    ) == list(zip(*np.nonzero(is_match)))


def test_matches_equal_brute_force_across_multiple_blocks(spark):
    rng = random.Random(1)
    items = [words(rng, rng.randint(6, 70)) for _ in range(12)]
    texts = []
    for _ in range(60):
        passage = list(rng.choice(items))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(passage))
            passage[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
        texts.append(
            words(rng, rng.choice([0, 30])) + passage + words(rng, rng.choice([0, 30]))
        )

    def find_expected_matches(text):
        for item_id, item in enumerate(items):
            windows = [
                (pos, min(pos + len(item), len(text)))
                for pos in range(max(len(text) - len(item), 0) + 1)
            ]
            start, end = max(
                windows, key=lambda window: similarity(text[slice(*window)], item)
            )
            if similarity(text[start:end], item) >= 0.8:
                yield item_id, start, end, similarity(text[start:end], item)

    doc_rows, item_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    result = mark_contamination(
        corpus(spark, doc_rows), benchmark(spark, item_rows), block_bytes=7000
    )
    expected = [
        (doc_id, list(find_expected_matches(text))) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(result.select("doc_id", "matches"), expected)
    assert 20 < sum(bool(matches) for _, matches in expected) < 55


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark, any_size):
    rng = random.Random(2)
    item = words(rng, 20)
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (None, "a text without an id"),
        (2, None),
        (3, ""),
        (4, "word"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(words(rng, 40_000) + item)),
        (2, " | ".join(item).upper() + "!"),
    ]
    rows += [(3, " ".join(item[:10])), (4, " ".join(item[10:]))]
    result = mark_contamination(corpus(spark, rows), benchmark(spark, items))
    assert result.count() == len(rows)
    assert_rows_equal(
        result.where("contaminated").select("doc_id", "matches.item_id"),
        [(1, [1]), (2, [1]), (None, [None])],
    )
    assert_extra_columns_preserved(result)


def test_radius_limits_candidates(spark):
    item = words(random.Random(3), 60)
    docs = corpus(
        spark, [(1, " ".join(item)), (2, " ".join([*item[:30], "changed", *item[31:]]))]
    )
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(1, " ".join(item))]), MatchCriteria(radius=0)
    )
    assert_rows_equal(clean_df.select("doc_id"), [(2,)])


def test_empty_benchmark_keeps_all_documents(spark):
    assert_rows_equal(
        drop_contaminated(corpus(spark, EDGE_CASE_ROWS), benchmark(spark, [])).select(
            "doc_id", "text"
        ),
        EDGE_CASE_ROWS,
    )


def test_long_item_lines_match_independently(spark):
    rng = random.Random(4)
    question, context, answer = (" ".join(words(rng, count)) for count in (8, 30, 7))
    item = "\n".join([question, context, answer])
    docs = corpus(
        spark, [(1, f"see {item}"), (2, f"see {question} again"), (3, answer)]
    )
    result = mark_contamination(docs, benchmark(spark, [(9, item)])).select(
        "doc_id", "matches"
    )
    assert_rows_equal(
        result, [(1, [(9, 1, 46, 1.0)]), (2, [(9, 1, 9, 1.0)]), (3, [(9, 0, 7, 1.0)])]
    )


def test_matches_every_item_line_with_at_least_one_shingle(spark):
    rng = random.Random(5)
    lines = {count: " ".join(words(rng, count)) for count in (4, 5, 6, 7, 30)}
    docs = corpus(
        spark,
        [(count, f"own words\n{line}\nand more") for count, line in lines.items()],
    )
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(1, "\n".join(lines.values()))])
    )
    assert_rows_equal(clean_df.select("doc_id"), [(4,)])
