"""Commit graph test helpers: a naive reference traversal and a writer for small hand-built repositories."""

from datetime import datetime
from functools import cache
from pathlib import Path

from tests import odd_tables
from tests.support import read_table_rows


class ReferenceHistory:
    """Naive reference implementation for traversing a commit graph and its file trees."""

    def __init__(self, data_dir: str):
        self.commits = {
            row["commit_id"]: row for row in read_table_rows(data_dir, "file_commits")
        }
        self.revisions = read_table_rows(data_dir, "file_revisions")
        self.reach, self.depth, self.tree = (
            cache(self.reach),
            cache(self.depth),
            cache(self.tree),
        )

    def parents(self, commit_id: int) -> list[int]:
        return [
            parent_id
            for parent_id in map(
                self.commits[commit_id].get, ("parent_id", "merged_id")
            )
            if parent_id in self.commits
        ]

    def reach(self, commit_id: int) -> set[int]:
        return (
            {commit_id}.union(*map(self.reach, self.parents(commit_id)))
            if commit_id in self.commits
            else set()
        )

    def depth(self, commit_id: int | None) -> int:
        return (
            1 + self.depth(self.commits[commit_id]["parent_id"])
            if commit_id in self.commits
            else -1
        )

    def tree(self, commit_id: int | None) -> dict[str, str | int | None]:
        """Map each path to its text, to its revision ID if it has no text, or to None if it was deleted."""
        if commit_id not in self.commits:
            return {}
        tree = dict(self.tree(self.commits[commit_id]["parent_id"]))
        for row in (row for row in self.revisions if row["commit_id"] == commit_id):
            content = (
                row["revision_id"] if row["file_text"] is None else row["file_text"]
            )
            tree[row["file_path"]] = None if row["_op"] == "delete" else content
        return tree


def write_repository(
    output_dir: Path,
    commits: dict[int, dict],
    branches: dict[str, int],
    tags: dict[str, int],
) -> str:
    """Write the commit, revision and ref tables of a test repository.

    Each commit may specify `parents`, `files` (path to text, or None to delete), `day` and `author`.
    A revision's ID is 10 * commit ID plus its index in the commit. Refs are numbered from 1, branches first.
    """
    trees = {}
    tables = {"file_commits": [], "file_revisions": []}
    for commit_id, commit in commits.items():
        parent_id, merged_id = [*commit.get("parents", ()), None, None][:2]
        commit_key = {"commit_id": commit_id, "repo_id": 1}
        tree = trees[commit_id] = dict(trees.get(parent_id, {}))
        metadata = {
            "author": commit.get("author"),
            "committed_at": datetime(2025, 1, commit.get("day", commit_id)),
        }
        tables["file_commits"].append(
            commit_key | {"parent_id": parent_id, "merged_id": merged_id} | metadata
        )
        for revision_id, (path, text) in enumerate(
            commit.get("files", {}).items(), 10 * commit_id
        ):
            prior_id = tree.pop(path, None)
            op = (
                "delete" if text is None else "insert" if prior_id is None else "update"
            )
            revision = {
                "revision_id": revision_id,
                "file_path": path,
                "prior_id": prior_id,
                "_op": op,
                "file_text": text,
            }
            tables["file_revisions"].append(commit_key | revision)
            tree |= {} if text is None else {path: revision_id}
    refs = [("branch", *branch) for branch in branches.items()] + [
        ("tag", *tag) for tag in tags.items()
    ]
    tables["file_refs"] = [
        {"ref_id": ref_id, "repo_id": 1, "kind": kind, "commit_id": commit_id}
        | {
            "site": name.rpartition(":")[0] or "origin",
            "ref_name": name.rpartition(":")[2],
        }
        for ref_id, (kind, name, commit_id) in enumerate(refs, 1)
    ]
    return odd_tables.write(tables, output_dir)
