"""Test history search, folder extraction and activity reports against naive reference implementations."""

from collections import Counter, defaultdict

import pytest

from stratalog.functions.alignment import split_lines, shortest_patch
from stratalog.plans import commits, files
from stratalog.sources.store import Store
from tests import odd_tables
from tests.histories import ReferenceHistory
from tests.support import assert_rows_equal, stopped, read_table_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def walk_first_parents(history, commit):
    while commit in history.commits:
        yield commit
        commit = history.commits[commit]["parent_id"]


@pytest.mark.parametrize(("folder", "text"), [("sample_dir", "= 42"), ("odd_dir", "a")])
def test_search_finds_all_matching_lines_and_counts_containing_refs(
    spark, request, folder, text
):
    data_dir = request.getfixturevalue(folder)
    history = ReferenceHistory(data_dir)
    ref_counts = Counter()
    expected = []
    texts = {row["revision_id"]: row["file_text"] for row in history.revisions}
    for ref in read_table_rows(data_dir, "file_refs"):
        distance = {
            commit: steps
            for steps, commit in enumerate(
                walk_first_parents(history, ref["commit_id"])
            )
        }
        revisions = [row for row in history.revisions if row["commit_id"] in distance]
        revisions.sort(key=lambda row: -distance[row["commit_id"]])
        ref_counts.update(
            {row["file_path"]: row["revision_id"] for row in revisions}.values()
        )
    for row in (row for row in history.revisions if row["_op"] != "delete"):
        author = history.commits.get(row["commit_id"], {}).get("author")
        metadata, old_lines = (
            row["repo_id"],
            row["file_path"],
            row["commit_id"],
            author,
        ), split_lines(texts.get(row["prior_id"]))
        expected += [
            (
                row["revision_id"],
                line_number,
                line,
                *metadata,
                line not in old_lines,
                ref_counts[row["revision_id"]],
            )
            for line_number, line in enumerate(split_lines(row["file_text"]), 1)
            if text in line
        ]
    assert expected
    assert_rows_equal(files.search_history(spark, data_dir, text=text), expected)


def test_contributor_activity_aggregates_patches_of_non_merge_commits(spark, data_dir):
    history = ReferenceHistory(data_dir)
    groups = defaultdict(list)
    expected = []
    texts = {row["revision_id"]: row["file_text"] for row in history.revisions}
    for row in history.commits.values():
        month = row["committed_at"].date().replace(day=1)
        groups[row["repo_id"], row["author"] and row["author"].lower(), month].append(
            row
        )
    for group_key, commit_rows in groups.items():
        non_merge_ids = {
            row["commit_id"] for row in commit_rows if row["merged_id"] is None
        }
        revisions = [
            row for row in history.revisions if row["commit_id"] in non_merge_ids
        ]
        patches = [
            shortest_patch(texts.get(row["prior_id"]), row["file_text"])
            for row in revisions
        ]
        line_counts = (sum(len(patch[side]) for patch in patches) for side in (1, 0))
        paths = {row["file_path"] for row in revisions}
        expected.append(
            (
                *group_key,
                len(commit_rows),
                len(commit_rows) - len(non_merge_ids),
                len(paths),
                *line_counts,
            )
        )
    assert_rows_equal(files.contributor_activity(spark, data_dir), expected)


def test_folder_extraction_preserves_files_at_every_ref(
    spark, data_dir, tmp_path, store_dir
):
    with stopped(at_manifest=1):
        commits.extract_folder_history(spark, data_dir, store_dir=store_dir)
    report_df = commits.extract_folder_history(spark, data_dir, store_dir=store_dir)
    history = ReferenceHistory(data_dir)
    revision_counts = Counter(
        row["commit_id"]
        for row in history.revisions
        if row["file_path"].startswith("src/")
    )

    def find_nearest_retained(commit):
        return next(
            filter(revision_counts.get, walk_first_parents(history, commit)), None
        )

    expected = []
    for commit, row in history.commits.items():
        parent, merged = (
            find_nearest_retained(row[column]) if revision_counts[commit] else None
            for column in ("parent_id", "merged_id")
        )
        parents = parent, None if merged == parent else merged
        expected.append(
            (
                commit,
                row["repo_id"],
                revision_counts[commit],
                find_nearest_retained(commit),
                *parents,
            )
        )
    assert_rows_equal(report_df, expected)

    store = Store(spark, store_dir)
    output_tables = {
        f"file_{name}": store.read(name).toArrow().to_pylist()
        for name in ("commits", "revisions", "refs")
    }
    extracted_history = ReferenceHistory(odd_tables.write(output_tables, tmp_path))
    remapped_refs = {
        ref["ref_id"]: ref["commit_id"] for ref in output_tables["file_refs"]
    }
    for ref in read_table_rows(data_dir, "file_refs"):
        subtree = {
            path[4:]: text
            for path, text in history.tree(ref["commit_id"]).items()
            if path.startswith("src/")
        }
        assert extracted_history.tree(remapped_refs.get(ref["ref_id"])) == subtree
