import os
import random
from collections import Counter, defaultdict

import pytest

from stratalog.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from stratalog.llm.scratch import ScratchSpace
from stratalog.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus,
    sort_in_corpus_order,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan


def brute_force(ordered_rows, min_lines, long_line):
    """Compare each line suffix with all earlier ones, and remove its longest match if it meets the minimum run length."""
    seen_suffixes, removed = [], defaultdict(set)
    line_counts = Counter(
        line for _, text in set(ordered_rows) for line in (text or "").split("\n")
    )
    for row in dict.fromkeys(ordered_rows):
        lines = [
            (line_number, line)
            for line_number, line in enumerate((row[1] or "").split("\n"))
            if line.encode().strip()
        ]
        for pos, (_, line) in enumerate(lines):
            n_words = sum(any(map(str.isalnum, word)) for word in split_words(line))
            is_removable_alone = (
                len(line.encode()) >= long_line
                or n_words >= 3
                or (n_words and line_counts[line] >= 10)
            )
            min_run_length = 1 if is_removable_alone else min_lines
            suffix = [line for _, line in lines[pos:]]
            run_length = max(
                (
                    len(os.path.commonprefix([suffix, other]))
                    for other in seen_suffixes
                    if other[0] == line
                ),
                default=0,
            )
            if run_length >= min_run_length:
                removed[row].update(
                    line_number for line_number, _ in lines[pos : pos + run_length]
                )
            seen_suffixes.append(suffix)
    for doc_id, text in ordered_rows:
        removed_lines = removed[doc_id, text]
        yield doc_id, text and "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in removed_lines
        ), sorted(removed_lines)


@pytest.mark.parametrize("doublings_per_pass", [1, 3])
def test_suffix_array_matches_naive_sort(spark, doublings_per_pass):
    rng = random.Random(1)
    sequences = ["banana", "banana", "ana", "a" * 16, "a" * 8, "b"]
    sequences += ["".join(rng.choices("ab", k=rng.randint(1, 16))) for _ in range(30)]
    suffixes = [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]
    get_initial_rank = sorted("".join(sequences)).index
    symbols = [
        (pos, pos + len(suffix), get_initial_rank(suffix[0]))
        for pos, suffix in enumerate(suffixes)
    ]
    get_rank = sorted(suffixes).index
    distinct_suffixes = sorted(set(suffixes))
    with ScratchSpace(spark, "test") as scratch:
        suffix_array = build_suffix_array(
            scratch,
            spark.createDataFrame(symbols, ["at", "end", "rank"]),
            doublings_per_pass,
        )
        assert_rows_equal(
            suffix_array.suffixes.rows.select("at", "rank"),
            enumerate(map(get_rank, suffixes)),
        )
        assert_rows_equal(
            suffix_array.with_common_prefixes().select("rank", "lcp"),
            [
                (get_rank(pair[1]), len(os.path.commonprefix(pair)))
                for pair in zip(["", *distinct_suffixes], distinct_suffixes)
            ],
        )


def test_line_deduplication_matches_brute_force(spark, any_size):
    rng = random.Random(2)
    line_pool = [
        *"abcdef",
        "",
        " ",
        "a long line of boilerplate",
        "another long line\r",
    ]
    long_run = [f"line {n}" for n in range(200)]
    texts = [
        [rng.choice([*line_pool, str(rng.random())]) for _ in range(rng.randint(1, 12))]
        for _ in range(90)
    ]
    rows = list(enumerate(map("\n".join, texts)))
    rows += [
        (100, "\n".join(long_run)),
        (101, "\n".join(["new", *long_run[20:], "end"])),
        (102, "x\n" * 250),
    ]
    rows += [(n, "head\nmenu\nfoot") for n in range(200, 260)] + [
        (None, "head\nmenu\nfoot"),
        *EDGE_CASE_ROWS,
    ]
    symbols = [*"{}[]()", "=" * 15]
    rows += [
        (n, "\n".join(rng.choices(symbols, k=rng.randint(1, 12))))
        for n in range(300, 390)
    ]
    result = remove_repeated_lines(corpus(spark, rows), min_lines=3, long_line=15)
    assert_rows_equal(
        result.select("doc_id", "text", "removed_lines"),
        brute_force(sort_in_corpus_order(spark, rows), 3, 15),
    )
    assert_extra_columns_preserved(result)
    assert "Python" not in get_physical_plan(result)


def test_removes_short_lines_only_in_runs_and_drops_emptied_documents(spark):
    rows = [(1, "a\nb\n}"), (2, "c\n}\na\n\nb"), (3, "a\nb\n}\n"), (4, ""), (5, None)]
    result = drop_repeated_lines(corpus(spark, rows))
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(1, "a\nb\n}"), (2, "c\n}\n"), (4, ""), (5, None)],
    )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_diverging_duplicate_does_not_shorten_other_runs(spark, min_lines):
    long_line = "x" * 40
    rows = [
        (1, f"{long_line}\n}}"),
        (2, f"{long_line}\n}}"),
        (3, f"{long_line}\n]"),
        (4, f"{long_line}\n]\nown"),
    ]
    result = drop_repeated_lines(corpus(spark, rows), min_lines)
    assert_rows_equal(result.select("doc_id", "text"), [rows[0], (3, "]"), (4, "own")])


def test_removes_isolated_short_boilerplate_and_keeps_trivial_lines(spark):
    # The footers are synthetic.
    lines = (
        ["All rights reserved."] * 2
        + ["Read more"] * 10
        + ["} } }"] * 10
        + ["Yes."] * 9
    )
    rows = [(n, f"before {n}\n{line}\nafter {n}") for n, line in enumerate(lines)]
    rows += [rows[-1]] * 3
    result = remove_repeated_lines(corpus(spark, rows)).select(
        "doc_id", "removed_lines"
    )
    assert_rows_equal(
        result, [(n, [1] if n in (1, *range(3, 12)) else []) for n, _ in rows]
    )
