"""Tests that the filtered searches for renames and coupled files find every match of an all-pairs comparison."""

from random import Random

import pytest

from stratalog import settings
from stratalog.operators import patches, renames
from stratalog.plans import files, files_sql
from stratalog.sources.tables import SCHEMAS
from tests import odd_tables
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write random repositories, plus a commit that replaces many files built from the same small set of lines."""
    rng = Random(11)
    tables = odd_tables.generate_repositories(rng, sizes=[30] * 20)

    def make_revision(
        revision_id: int, commit_id: int, op: str, prior_id: int | None = None
    ) -> dict:
        lines = rng.choices("abcdefghijkl", weights=range(1, 13), k=rng.randint(1, 12))
        key_fields = {
            "revision_id": revision_id,
            "repo_id": -1,
            "commit_id": commit_id,
            "file_path": f"file {prior_id or revision_id}",
        }
        return key_fields | {
            "_op": op,
            "prior_id": prior_id,
            "file_text": None if prior_id else "\n".join(lines),
        }

    for n in range(1, 150):
        delete_and_insert = make_revision(
            1000 + n, 2, "delete", prior_id=n
        ), make_revision(2000 + n, 2, "insert")
        tables["file_revisions"] += [make_revision(n, 1, "insert"), *delete_and_insert]
    return odd_tables.write(tables, tmp_path_factory.mktemp("crowded"))


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.7, 1.0])
def test_renames_match_sql(spark, crowded_dir, threshold):
    renames_df = files.file_renames(spark, crowded_dir, threshold=threshold)
    assert_matches_sql(
        renames_df, crowded_dir, files_sql.FILE_RENAMES.replace("0.5", str(threshold))
    )


@pytest.mark.parametrize(
    "lowered", [None, settings.MAX_PAIRWISE_FILES.key, settings.BROADCAST_BYTES.key]
)
def test_rename_edge_cases_are_consistent_across_query_plans(spark, configure, lowered):
    if lowered:
        configure(lowered, -1)

    def make_rename_rows(
        n: int, old_text: str | None, new_text: str | None
    ) -> list[tuple]:
        created = (10 * n, 1, 0, "old", None, "insert", old_text)
        deleted = (10 * n + 1, 1, n, "old", 10 * n, "delete", None)
        return [created, deleted, (10 * n + 2, 1, n, "new", None, "insert", new_text)]

    rows = (
        make_rename_rows(1, "a\nb\na\n\na", "b\na\nb\na\nA")
        + make_rename_rows(2, "\n", "\n\n")
        + make_rename_rows(3, None, "")
        + make_rename_rows(4, "a\r", "a")
    )
    rows += make_rename_rows(5, "a", "a") + [
        (53, 1, 5, "tied", 50, "delete", None),
        (54, 1, 5, None, None, "insert", "a\n1:a"),
    ]
    rows += [
        (61, 1, None, "old", 50, "delete", None),
        (62, 1, None, "new", None, "insert", "a"),
    ]
    rows += [
        (71, 1, 7, "old", 50, "delete", None),
        (None, 1, 7, "new", None, "insert", "a"),
    ]
    rows += make_rename_rows(8, "a\nb", "a") + [(82, 1, 8, "new", None, "insert", "a")]
    expected = [
        (12, 1, "old", "new", 0.6),
        (52, 5, "old", "new", 1.0),
        (54, 5, "old", None, 0.5),
    ]
    renames_df = renames.detect_file_renames(
        spark.createDataFrame(rows, SCHEMAS["file_revisions"])
    )
    assert_rows_equal(renames_df, [*expected, (82, 8, "old", "new", 0.5)])


@pytest.mark.parametrize("confidence", [0.1, 0.5, 0.7, 1.0])
def test_coupled_files_match_sql(spark, crowded_dir, confidence):
    coupled_df = files.files_changed_together(
        spark, crowded_dir, min_confidence=confidence
    )
    assert_matches_sql(
        coupled_df,
        crowded_dir,
        files_sql.FILES_CHANGED_TOGETHER.replace("0.5", str(confidence)),
    )


def test_equivalent_commits_match_sql(spark, crowded_dir):
    assert_matches_sql(
        files.equivalent_commits(spark, crowded_dir),
        crowded_dir,
        files_sql.EQUIVALENT_COMMITS,
    )


@pytest.mark.parametrize("broadcast_bytes", [settings.BROADCAST_BYTES.default, -1])
def test_equivalent_commits_edge_cases(spark, configure, broadcast_bytes):
    """Only the commit pairs (10, 11), (20, 21), ..., (70, 71) have identical patches."""
    configure(settings.BROADCAST_BYTES.key, broadcast_bytes)
    bases = [
        (0, 0, "base", None, "x"),
        (1, 1, "twice", None, "p"),
        (1, 1, "twice", None, "qq"),
        (2, 2, "f", None, ""),
    ]
    no_prior_text = [
        (10, 10, "a", None, "é"),
        (11, 11, "a", 0, "é\nx"),
        (12, 12, "a", None, "ee"),
    ]
    empty_line = [(20, 20, "b", 999, ""), (21, 21, "b", 2, "\n")]
    reordered = [
        (30, 30, "c", 0, None),
        (31, 31, "c", 11, "é"),
        (32, 31, "other", 11, "x\né"),
    ]
    duplicate_path = [
        (40, 40, "d", None, "x"),
        (41, 40, "d", 0, "yy"),
        (42, 41, "d", None, "yy"),
    ]
    duplicate_prior = [(50, 50, "e", 1, "p\nqq"), (51, 51, "e", None, "qq\np")]
    null_id = [(None, 60, "g", 0, "z"), (61, 61, "g", 0, "z")]
    null_path = [(70, 70, None, None, "z"), (71, 71, None, None, "z")]
    empty_patch = [(80, 80, "h", None, None), (81, 81, "h", 0, "x")]
    missing_commit = [(82, None, "a", None, "é"), (83, 999, "a", None, "é")]
    rows = (
        bases
        + no_prior_text
        + empty_line
        + reordered
        + duplicate_path
        + duplicate_prior
        + null_id
        + null_path
    )
    revisions_df = spark.createDataFrame(
        [(1, *row) for row in rows + empty_patch + missing_commit]
        + [(None, n, n, "a", None, "é") for n in (90, 91)],
        "repo_id long, revision_id long, commit_id long, file_path string, prior_id long, file_text string",
    )
    commits_df = spark.range(200).selectExpr(
        "id % 100 AS commit_id", "bigint(NULL) AS merged_id"
    )
    expected = [
        (first_id + n, 1, first_id, 2)
        for first_id in range(10, 80, 10)
        for n in range(2)
    ]
    assert_rows_equal(patches.equivalent_commits(revisions_df, commits_df), expected)
    assert_rows_equal(patches.equivalent_commits(revisions_df.limit(0), commits_df), [])
