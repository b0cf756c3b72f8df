"""Test line alignment and three-way text merge with a reference LCS implementation and property-based tests."""

from random import Random
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stratalog.functions import alignment
from stratalog.functions.alignment import align_lines, split_lines, merge_texts
from stratalog.plans import files
from tests.support import read_table_rows

lines = st.lists(st.sampled_from(["", "a", "A", "a\r", "b", "c"]), max_size=30)
texts = lines.map("\n".join)


def lcs_length(old: list[str], new: list[str]) -> int:
    row = [0] * (len(new) + 1)
    for old_line in old:
        prev_row, row = row, [0]
        for index, new_line in enumerate(new):
            row.append(
                prev_row[index] + 1
                if old_line == new_line
                else max(prev_row[index + 1], row[-1])
            )
    return row[-1]


@given(lines, lines, st.sampled_from([1, 16, alignment.TABLE_BITS]))
def test_alignment_is_a_longest_common_subsequence(old, new, table_bits):
    with patch.object(alignment, "TABLE_BITS", table_bits):
        matches = align_lines(old, new)
    assert len(matches) == lcs_length(old, new)
    assert all(old[i] == new[j] for i, j in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(matches, matches[1:]))


def test_alignment_is_optimal_for_large_file_with_moved_blocks():
    old = [f"line {number}" for number in Random(0).sample(range(10**6), 40_000)]
    new = old[-100:] + old[50:-100] + old[:50]
    assert len(align_lines(old, new)) == len(old) - 150


@given(texts, texts)
def test_one_sided_or_identical_changes_merge_cleanly(base, edited):
    for ours, theirs in ((base, edited), (edited, base), (edited, edited)):
        assert merge_texts(base, ours, theirs) == (edited, [], [])


@given(texts, texts, texts)
def test_swapping_sides_preserves_conflicts_and_clean_merges(base, ours, theirs):
    (text, *regions), (swapped, *swapped_regions) = merge_texts(
        base, ours, theirs
    ), merge_texts(base, theirs, ours)
    assert regions == swapped_regions
    assert text == swapped or regions[0]


def test_merges_disjoint_edits_and_marks_conflicts():
    assert merge_texts("a\nb\nc\n", "A\nb\nc\n", "a\nb\nC\nD\n") == (
        "A\nb\nC\nD\n",
        [],
        [],
    )
    conflict_text = "a\n<<<<<<< ours\nx\n||||||| base\nb\n=======\n>>>>>>> theirs\nc"
    assert merge_texts("a\nb\nc", "a\nx\nc", "a\nc") == (conflict_text, [2], [7])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_every_revision_has_a_minimal_patch(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    revisions = {
        row["revision_id"]: row for row in read_table_rows(data_dir, "file_revisions")
    }
    patches = files.file_patches(spark, data_dir).collect()
    assert sorted(row.revision_id for row in patches) == sorted(revisions)
    for row in patches:
        revision = revisions[row.revision_id]
        old, new = split_lines(
            revisions.get(revision["prior_id"], {}).get("file_text")
        ), split_lines(revision["file_text"])
        unchanged_lines = [
            line for line_no, line in enumerate(old, 1) if line_no not in row.removed_at
        ]
        assert unchanged_lines == [
            line for line_no, line in enumerate(new, 1) if line_no not in row.added_at
        ]
        assert (
            len(unchanged_lines)
            == lcs_length(old, new)
            == len(old) - row.n_removed
            == len(new) - row.n_added
        )
        assert (row.removed_at, row.added_at) == (
            sorted(set(row.removed_at)),
            sorted(set(row.added_at)),
        )
