"""Tests for merging files across branches, using a full-checkout reference merge and hand-written cases."""

from collections import Counter

import pytest

from stratalog.functions.alignment import merge_texts
from stratalog.operators import text_merge
from stratalog.plans import files
from tests.histories import ReferenceHistory, write_repository
from tests.support import assert_rows_equal, read_table_rows


def merge_file(base, ours, theirs, is_renamed=False) -> tuple:
    text = next((side for side in (theirs, ours) if side is not None), None)
    if ours == theirs and not is_renamed:
        outcome, text = "same", theirs
    elif ours == base:
        outcome = "deleted" if theirs is None else "taken"
        text = theirs
    elif None in (ours, theirs):
        outcome = "delete_conflict"
    elif int in (type(ours), type(theirs)):
        outcome, text = "binary_conflict", None
    else:
        text, conflict_starts, conflict_ends = merge_texts(
            base if type(base) is str else None, ours, theirs
        )
        return (
            "conflict" if conflict_starts else "merged",
            text,
            len(conflict_starts),
            conflict_starts,
            conflict_ends,
        )
    return outcome, text if type(text) is str else None, 0, [], []


def detect_renames(before: dict, after: dict) -> dict[str, str]:
    """Map each deleted path to the most similar added path, among those that have it as their best match."""

    def count_lines_in_exclusive_files(tree, other_tree):
        texts = {
            path: text
            for path, text in tree.items()
            if type(text) is str and other_tree.get(path) is None
        }
        return {
            path: Counter(filter(None, text.split("\n")))
            for path, text in texts.items()
        }

    best_matches = []
    for new_path, new_lines in count_lines_in_exclusive_files(after, before).items():
        deleted_files = count_lines_in_exclusive_files(before, after).items()
        scores = [
            (
                -(old_lines & new_lines).total()
                / max(old_lines.total(), new_lines.total(), 1),
                path,
                new_path,
            )
            for path, old_lines in deleted_files
        ]
        best_matches += sorted(scores)[:1]
    return {
        old_path: new_path
        for score, old_path, new_path in sorted(best_matches, reverse=True)
        if score <= -0.5
    }


def merge_trees(bases: list[dict], ours: dict, theirs: dict):
    """Yield each changed path with its merge result, or a base conflict if the result depends on the merge base.

    `bases` must list the deepest merge base first.
    """
    paths = set(theirs).union(*bases)
    merge_inputs = {
        path: (
            [base.get(path) for base in bases],
            ours.get(path),
            theirs.get(path),
            None,
        )
        for path in paths
    }
    for renamed_tree, edited_tree in ((ours, theirs), (theirs, ours)):
        for old_path, new_path in detect_renames(bases[0], renamed_tree).items():
            if (
                edited_tree.get(old_path) not in (None, bases[0][old_path])
                and edited_tree.get(new_path) is None
            ):
                base_versions = [
                    base[path]
                    for base in bases
                    for path in (old_path, new_path)
                    if base.get(path) is not None
                ]
                merge_inputs[new_path] = (
                    base_versions,
                    *(
                        side[new_path if side is renamed_tree else old_path]
                        for side in (ours, theirs)
                    ),
                    old_path,
                )
                merge_inputs[old_path] = (
                    [ours.get(old_path)],
                    ours.get(old_path),
                    None,
                    None,
                )
    for path, (
        base_versions,
        our_version,
        their_version,
        moved_from,
    ) in merge_inputs.items():
        is_renamed = moved_from is not None
        results = [
            merge_file(base, our_version, their_version, is_renamed)
            for base in base_versions
            if base != their_version or is_renamed
        ]
        distinct_results = {
            "conflict" in outcome or (text if outcome == "merged" else their_version)
            for outcome, text, *_ in results
        }
        distinct_results |= (
            {our_version} if len(results) < len(base_versions) else set()
        )
        if results:
            yield path, (
                (*results[0], moved_from)
                if len(distinct_results) == 1
                else ("base_conflict", None, 0, [], [], None)
            )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_text_merge_matches_full_checkout_merge(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history = ReferenceHistory(data_dir)
    branches = [
        ref for ref in read_table_rows(data_dir, "file_refs") if ref["kind"] == "branch"
    ]
    main_by_repo = {
        ref["repo_id"]: ref
        for ref in branches
        if (ref["site"], ref["ref_name"]) == ("origin", "main")
    }
    expected = []
    for ref in (
        ref for ref in branches if main_by_repo.get(ref["repo_id"], ref) is not ref
    ):
        tips, ref_key = (main_by_repo[ref["repo_id"]]["commit_id"], ref["commit_id"]), (
            ref["ref_id"],
            ref["repo_id"],
        )
        if not all(map(history.reach, tips)):
            expected.append((*ref_key, None, None, "missing_commit", *[None] * 5))
            continue
        common_ancestors = set.intersection(*map(history.reach, tips))
        merge_bases = sorted(
            common_ancestors.difference(*map(history.parents, common_ancestors))
        )
        base_trees = [
            history.tree(base) for base in sorted(merge_bases, key=history.depth)[::-1]
        ] or [{}]
        merged_files = merge_trees(base_trees, *map(history.tree, tips))
        expected += [
            (*ref_key, path, merge_bases, *result) for path, result in merged_files
        ]
    assert_rows_equal(files.text_merge(spark, data_dir), expected)


def test_criss_cross_merge_conflicts_only_where_merge_bases_differ(spark, tmp_path):
    history = {
        1: {"files": {"colour": "grey", "size": "1"}},
        2: {"parents": [1], "files": {"colour": "red"}},
        3: {"parents": [1], "files": {"colour": "blue"}},
        4: {"parents": [2, 3]},
        5: {"parents": [3, 2], "files": {"size": "2"}},
    }
    merged_df = files.text_merge(
        spark, write_repository(tmp_path, history, {"main": 4, "topic": 5}, {})
    )
    assert_rows_equal(
        merged_df.select("file_path", "base_ids", "outcome", "merged_text"),
        [("colour", [2, 3], "base_conflict", None), ("size", [2, 3], "taken", "2")],
    )


def test_applies_edits_to_files_renamed_on_either_side(spark, tmp_path):
    history = {
        1: {"files": {"a": "a1\na2\na3\na4", "b": "b1\nb2", "c": "c1"}},
        2: {
            "parents": [1],
            "files": {"a": None, "lib/a": "A1\na2\na3\na4", "b": "b1\nB2", "c": None},
        },
        3: {
            "parents": [1],
            "files": {"a": "a1\na2\na3\nA4", "b": None, "lib/b": "b1\nb2", "c": "C1"},
        },
    }
    merged_df = files.text_merge(
        spark, write_repository(tmp_path, history, {"main": 2, "topic": 3}, {})
    )
    expected = [
        ("lib/a", "a", "merged", "A1\na2\na3\nA4"),
        ("lib/b", "b", "merged", "b1\nB2"),
    ]
    expected += [("b", None, "deleted", None), ("c", None, "delete_conflict", "C1")]
    assert_rows_equal(
        merged_df.select("file_path", "moved_from", "outcome", "merged_text"), expected
    )


def test_rename_detection_on_main_is_not_repeated_per_branch(
    spark, tmp_path, monkeypatch
):
    """Each branch forks from a different commit and edits one file, then main renames every file."""
    n_branches, n_files = 20, 200
    texts = {n: f"notice\na{n}\nb{n}\nc{n}" for n in range(n_files)}
    # "twin" is never edited, but it is the best rename source for "new/0", so the edit to "old/0" has no rename target.
    old_files = {f"old/{n}": text for n, text in texts.items()} | {
        "twin": texts[0] + "\nd"
    }
    new_files = {f"new/{n}": text for n, text in texts.items()} | {
        "new/0": old_files["twin"]
    }
    history = {1: {"files": old_files}}
    tips = {"main": 999}
    for n in range(n_branches):
        history[n + 2] = {"parents": [n + 1]}
        history[n + 100] = {
            "parents": [n + 2],
            "files": {f"old/{n}": texts[n] + "!"},
            "day": 30,
        }
        tips[f"topic{n}"] = n + 100
    history[999] = {
        "parents": [n_branches + 1],
        "files": dict.fromkeys(old_files) | new_files,
        "day": 30,
    }
    search_inputs = []
    original_search = text_merge.closest_sources
    monkeypatch.setattr(
        text_merge,
        "closest_sources",
        lambda *args: search_inputs.append(args[0]) or original_search(*args),
    )

    merged_df = files.text_merge(spark, write_repository(tmp_path, history, tips, {}))
    expected = [
        (f"new/{n}", f"old/{n}", "taken", texts[n] + "!") for n in range(1, n_branches)
    ]
    expected += [("old/0", None, "delete_conflict", texts[0] + "!")]
    assert_rows_equal(
        merged_df.select("file_path", "moved_from", "outcome", "merged_text"), expected
    )
    assert search_inputs[0].count() == 2 * n_branches + 1


def test_reports_missing_commit_when_main_tip_does_not_exist(spark, tmp_path):
    merged_df = files.text_merge(
        spark,
        write_repository(
            tmp_path, {1: {"files": {"a": ""}}}, {"main": 9, "topic": 1}, {}
        ),
    )
    assert_rows_equal(
        merged_df.select("ref_id", "file_path", "outcome"),
        [(2, None, "missing_commit")],
    )
