"""Line-level diff and three-way merge. These run in Python, row by row, because SQL can't express them."""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

Lines = list[str]
Matches = list[tuple[int, int]]

# Maximum LCS table size. Larger inputs are split in half first, so memory stays bounded for texts of any length.
TABLE_BITS = 1 << 27

# diff3-style conflict markers.
OURS_MARKER = "<<<<<<< ours"
BASE_MARKER = "||||||| base"
DIVIDER = "======="
THEIRS_MARKER = ">>>>>>> theirs"


def split_lines(text: str | None) -> Lines:
    return [] if text is None else text.split("\n")


def align_lines(old: Lines, new: Lines) -> Matches:
    """Return the (old, new) index pairs of a longest common subsequence (LCS).

    Lines unique to one side are filtered out first, then the common prefix and suffix are trimmed. This
    resolves most edits, and only the remaining lines need an LCS table.
    """
    common_lines = set(old).intersection(new)
    left, right = (
        [index for index, line in enumerate(lines) if line in common_lines]
        for lines in (old, new)
    )
    prefix_len, suffix_len, min_len = 0, 0, min(len(left), len(right))
    while prefix_len < min_len and old[left[prefix_len]] == new[right[prefix_len]]:
        prefix_len += 1
    while (
        prefix_len + suffix_len < min_len
        and old[left[-1 - suffix_len]] == new[right[-1 - suffix_len]]
    ):
        suffix_len += 1
    left_end = len(left) - suffix_len
    right_end = len(right) - suffix_len
    middle = _align_by_lcs(
        [old[i] for i in left[prefix_len:left_end]],
        [new[j] for j in right[prefix_len:right_end]],
    )
    return [
        *zip(left[:prefix_len], right[:prefix_len]),
        *((left[prefix_len + i], right[prefix_len + j]) for i, j in middle),
        *zip(left[left_end:], right[right_end:]),
    ]


def _iter_lcs_rows(old: Lines, new: Lines) -> Iterator[int]:
    """Yield the rows of the LCS length table as bit vectors, one per prefix of `old` (Crochemore et al., 2001).

    Bit j is 0 if line j of `new` extends the common subsequence.
    """
    indices_by_line = defaultdict(list)
    for index, line in enumerate(new):
        indices_by_line[line].append(index)

    @lru_cache(maxsize=1024)
    def get_match_mask(line: str) -> int:
        bits = bytearray(len(new) // 8 + 1)
        for index in indices_by_line[line]:
            bits[index >> 3] |= 1 << (index & 7)
        return int.from_bytes(bits, "little")

    row = full_mask = (1 << len(new)) - 1
    yield row
    for line in old:
        match_bits = row & get_match_mask(line)
        row = ((row + match_bits) | (row - match_bits)) & full_mask
        yield row


def _lcs_lengths(old: Lines, new: Lines) -> list[int]:
    """Return the LCS length between `old` and each prefix of `new`."""
    for row in _iter_lcs_rows(old, new):
        last_row = row
    return list(
        accumulate(
            (bit == "0" for bit in reversed(f"{last_row:0{len(new)}b}")), initial=0
        )
    )


def _align_by_lcs(old: Lines, new: Lines) -> Matches:
    """Backtrack through the LCS table, first splitting large inputs on an optimal path (Hirschberg, 1975)."""
    if not old or not new:
        return []
    if len(old) > 1 and len(old) * len(new) > TABLE_BITS:
        mid = len(old) // 2
        forward_lengths = _lcs_lengths(old[:mid], new)
        backward_lengths = _lcs_lengths(old[mid:][::-1], new[::-1])
        split = max(
            range(len(new) + 1),
            key=lambda j: forward_lengths[j] + backward_lengths[len(new) - j],
        )
        return align_lines(old[:mid], new[:split]) + [
            (mid + i, split + j) for i, j in align_lines(old[mid:], new[split:])
        ]
    rows, matches = list(_iter_lcs_rows(old, new)), []
    i, j = len(old), len(new)
    while i and j:
        if old[i - 1] == new[j - 1]:
            i, j = i - 1, j - 1
            matches.append((i, j))
        elif rows[i] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
    return matches[::-1]


def shortest_patch(
    old_text: str | None, new_text: str | None
) -> tuple[list[int], list[int]]:
    """Return a minimal diff as the 1-based numbers of the old lines to remove and the new lines to add."""
    old = split_lines(old_text)
    new = split_lines(new_text)
    old_to_new = dict(align_lines(old, new))
    matched_new = set(old_to_new.values())
    return [i + 1 for i in range(len(old)) if i not in old_to_new], [
        j + 1 for j in range(len(new)) if j not in matched_new
    ]


def merge_texts(
    base_text: str | None, our_text: str | None, their_text: str | None
) -> tuple[str, list[int], list[int]]:
    """Run a three-way merge and return the merged text and the start and end line numbers of its conflicts.

    Base lines that both sides left unchanged split the texts into hunks. Each hunk is taken from the side that
    changed it. If both sides changed it differently, all three versions are emitted between conflict markers.
    """
    base = split_lines(base_text)
    ours = split_lines(our_text)
    theirs = split_lines(their_text)
    base_to_theirs = dict(align_lines(base, theirs))
    anchors = [
        (b, o, base_to_theirs[b])
        for b, o in align_lines(base, ours)
        if b in base_to_theirs
    ]
    merged = []
    conflict_starts = []
    conflict_ends = []
    prev_anchor = (-1, -1, -1)
    for anchor in [*anchors, (len(base), len(ours), len(theirs))]:
        base_hunk, our_hunk, their_hunk = (
            lines[lo + 1 : hi]
            for lines, lo, hi in zip((base, ours, theirs), prev_anchor, anchor)
        )
        if our_hunk == base_hunk or their_hunk in (base_hunk, our_hunk):
            merged += their_hunk if our_hunk == base_hunk else our_hunk
        else:
            conflict_starts.append(len(merged) + 1)
            merged += [
                OURS_MARKER,
                *our_hunk,
                BASE_MARKER,
                *base_hunk,
                DIVIDER,
                *their_hunk,
                THEIRS_MARKER,
            ]
            conflict_ends.append(len(merged))
        merged += base[anchor[0] : anchor[0] + 1]
        prev_anchor = anchor
    return "\n".join(merged), conflict_starts, conflict_ends
