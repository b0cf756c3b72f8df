"""Check query results and column types against hand-computed values for a small catalogue and repository."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from stratalog.cli import discover_queries
from tests import odd_tables
from tests.histories import write_repository
from tests.support import assert_rows_equal

EARLY = datetime(2025, 1, 1)
BRANCHED = datetime(2025, 1, 5)
LATE = datetime(2025, 5, 1)


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row)) for row in values]


def make_snapshot_rows(*values: tuple) -> list[dict]:
    return rows("record_id price_cents linked_id", *values, category="a")


CATALOGUE = {
    "main_log": rows(
        "record_id _version _seq _op category price_cents linked_id editor received_at",
        (1, 1, 1, "insert", "a", 10, 2, "ann"),
        (1, 2, 1, "update", "a", 11, 2, "bo", LATE),
        (1, 100, 1, "update", "b", -1, 2, "cy"),
        *[(2, 1, 2, "insert", "a", 20, None, "ann")] * 2,
        (2, 100, 2, "delete", "a", 20, None, "cy"),
        (3, 2, 2, "update", "b", 30, 9, "bo"),
        received_at=EARLY,
    ),
    "main_versions": rows(
        "_version committed_at", (1, datetime(2025, 1, 2)), (2, datetime(2025, 1, 3))
    ),
    "table_branches": rows(
        "branch_id branch_name fork_version parent_branch_id",
        (1, "repricing", 1),
        (2, "trial-6", 2, 1),
        (3, "idle", 2),
        is_open=True,
    ),
    "branch_log": rows(
        "branch_id record_id _version price_cents linked_id",
        *[(1, 1, 2, 15, 2), (1, 2, 2, 25), (1, 5, 2, 50)],
        *[(2, 1, 3, 16, 2), (2, 2, 3, 25)],
        _seq=1,
        _op="upsert",
        category="a",
        received_at=BRANCHED,
    ),
    "snap_base": make_snapshot_rows((1, 10, 2), (2, 21), (4, 40)),
    "snap_ours": make_snapshot_rows((1, 10, 2), (2, 21)),
    "snap_theirs": make_snapshot_rows((1, 10, 2), (2, 21, 4), (4, 40)),
    "staged_edits": rows(
        "_seq record_id _op price_cents",
        (1, 1, "update", 12),
        (2, 1, "update", 13),
        (3,),
        *[(4, 4, "delete")] * 2,
    ),
}

COMMITS = {
    1: {"author": "ann", "files": {"a": "x\ny"}},
    2: {"author": "bo", "parents": [1], "files": {"a": "x\ny\nz"}},
    3: {"author": "cy", "parents": [1], "files": {"a": "z\nx\ny"}},
    4: {
        "author": "dee",
        "parents": [2],
        "day": 1,
        "files": {"a": None, "b": "x\ny\nz"},
    },
    5: {"parents": [3, 77]},
}
BRANCHES = {
    "main": 4,
    "old": 2,
    "side": 5,
    "lost": 88,
    "laptop:main": 3,
    "laptop:wip": 1,
}
TAGS = {"v1": 1, "v2": 4}

EXPECTED = {
    "validate_keys": (
        "record_id bigint, problem string, n_rows bigint, n_variants bigint",
        [(1, "clash", 2, 2), (None, "null_key", 1, 1), (4, "copies", 2, 1)],
    ),
    "stage_status": (
        "record_id bigint, staged_change string, unstaged_change string",
        [(1, "update", "update"), (4, "delete", "none")],
    ),
    "merge_broken_links": (
        "record_id bigint, linked_id bigint, in_ours boolean, in_theirs boolean, by_merge boolean",
        [(2, 4, False, False, True)],
    ),
    "snapshot_at_time": (
        "record_id bigint, _version bigint, price_cents bigint, restated boolean",
        [(1, 1, 10, True), (2, 1, 20, False), (3, 2, 30, False)],
    ),
    "tracked_column_history": (
        "record_id bigint, _valid_from bigint, _valid_to bigint, category string, n_changes bigint",
        [
            (1, 1, 100, "a", 2),
            (1, 100, None, "b", 1),
            (2, 1, 100, "a", 1),
            (3, 2, None, "b", 1),
        ],
    ),
    "cell_blame": (
        "record_id bigint, column_name string, _version bigint, editor string",
        [(1, name, 1, "ann") for name in ("title", "weight", "linked_id", "tags")]
        + [(1, "category", 100, "cy"), (1, "price_cents", 100, "cy")]
        + [(3, name, 2, "bo") for name in odd_tables.CELL_VALUES],
    ),
    "version_stats": (
        "_version bigint, n_edits bigint, n_inserted bigint, n_updated bigint, n_deleted bigint, n_live bigint",
        [(1, 2, 2, 0, 0, 2), (2, 2, 1, 1, 0, 3), (100, 2, 0, 1, 1, 2)],
    ),
    "category_totals_by_version": (
        "_version bigint, category string, n_records bigint, price_cents_sum bigint",
        [(1, "a", 2, 30), (2, "a", 2, 31), (2, "b", 1, 30), (100, "b", 2, 29)],
    ),
    "as_of_link_join": (
        "record_id bigint, _version bigint, link_status string, linked_version bigint, linked_price_cents bigint",
        [
            (1, 1, "live", 1, 20),
            (1, 2, "live", 1, 20),
            (1, 100, "deleted", 100, None),
            (3, 2, "unknown", None, None),
        ],
    ),
    "history_overlap_join": (
        "record_id bigint, _valid_from bigint, _valid_to bigint, price_cents bigint, linked_price_cents bigint",
        [(1, 1, 2, 10, 20), (1, 2, 100, 11, 20)],
    ),
    "first_bad_version": (
        "record_id bigint, rule_name string, since_version bigint",
        [(1, "bad_price", 100), (1, "dangling_link", 100), (3, "dangling_link", 2)],
    ),
    "log_audit": (
        "record_id bigint, _version bigint, fault string",
        [(1, 2, "late"), (2, 1, "repeated"), (3, 2, "update_on_absent")]
        + [(1, 100, "unlisted_version"), (2, 100, "unlisted_version")],
    ),
    "replica_drift": (
        "record_id bigint, drift string, matched_version bigint",
        [
            (1, "stale", 1),
            (2, "diverged", None),
            (3, "missing", None),
            (4, "unknown", None),
        ],
    ),
    "nested_branch_snapshot": (
        "record_id bigint, depth int, price_cents bigint",
        [(1, 0, 16), (2, 0, 25), (5, 1, 50)],
    ),
    "branch_overlap": (
        "branch_a bigint, branch_b bigint, n_shared bigint, n_disagree bigint",
        [(1, 2, 2, 1)],
    ),
    "merge_into_parents": (
        "branch_id bigint, record_id bigint, _status string, _op string, price_cents bigint",
        [
            (1, 1, "conflict", None, None),
            (1, 2, "conflict", None, None),
            (1, 5, "theirs", "insert", 50),
        ]
        + [(2, 1, "theirs", "update", 16), (2, 2, "unchanged", None, None)],
    ),
    "cherry_pick_version": (
        "branch_id bigint, record_id bigint, outcome string, is_live boolean, price_cents bigint",
        [(1, 1, "conflict", True, 15), (1, 2, "conflict", True, 25)]
        + [(3, 1, "applied", True, -1), (3, 2, "applied", False, None)],
    ),
    "stream_row_history": (
        "record_id bigint, _valid_from bigint, _valid_to bigint, price_cents bigint",
        [
            (1, 1, 2, 10),
            (1, 2, 100, 11),
            (1, 100, None, -1),
            (2, 1, 100, 20),
            (3, 2, None, 30),
        ],
    ),
    "stream_category_totals": (
        "category string, n_records bigint, n_priced bigint, price_cents_sum bigint, price_cents_max bigint",
        [("b", 2, 2, 29, 30)],
    ),
    "stream_change_rates": (
        "window_start timestamp_ntz, n_changes bigint, n_deletes bigint, n_records bigint",
        [(EARLY - timedelta(hours=hours), 5, 1, 3) for hours in (0, 6, 12, 18)]
        + [(LATE - timedelta(hours=hours), 1, 0, 1) for hours in (0, 6, 12, 18)],
    ),
    "stream_conflict_alerts": (
        "branch_id bigint, record_id bigint, n_branch_edits bigint, n_main_edits bigint, contested_at timestamp_ntz",
        [(1, 1, 1, 2, BRANCHED), (1, 2, 1, 1, BRANCHED)],
    ),
    "clone_sync_status": (
        "ref_id bigint, n_ahead bigint, n_behind bigint, sync_status string",
        [(5, 1, 2, "diverged"), (6, None, None, "untracked")],
    ),
    "merged_branches": (
        "ref_id bigint, n_ahead bigint, n_behind bigint, is_merged boolean",
        [
            (2, 0, 1, True),
            (3, 2, 2, False),
            (4, None, None, False),
            (5, 1, 2, False),
            (6, 0, 2, True),
        ],
    ),
    "repository_audit": (
        "item_id bigint, target_id bigint, fault string",
        [
            (4, 2, "dated_before_parent"),
            (5, 77, "missing_parent"),
            (4, 88, "dangling_ref"),
        ],
    ),
    "first_containing_tag": (
        "commit_id bigint, n_tags bigint, first_tag string",
        [(1, 2, "v1"), (2, 1, "v2"), (3, 0, None), (4, 1, "v2"), (5, 0, None)],
    ),
    "line_blame": (
        "revision_id bigint, line_no int, origin_id bigint, commit_id bigint, author string",
        [(30, 1, 30, 3, "cy"), (30, 2, 10, 1, "ann"), (30, 3, 10, 1, "ann")]
        + [(41, line, 41, 4, "dee") for line in (1, 2, 3)],
    ),
    "file_owners": (
        "repo_id bigint, file_path string, owner string, share double, n_lines bigint, n_authors bigint",
        [(1, "a", "ann", 2 / 3, 3, 2), (1, "b", "dee", 1.0, 3, 1)],
    ),
    "equivalent_commits": (
        "commit_id bigint, group_id bigint, n_commits bigint",
        [(2, 2, 2), (3, 2, 2)],
    ),
    "file_lineage": (
        "revision_id bigint, origin_id bigint, origin_path string, n_steps bigint, n_renames bigint",
        [
            (10, 10, "a", 0, 0),
            (20, 10, "a", 1, 0),
            (30, 10, "a", 1, 0),
            (40, 10, "a", 2, 0),
            (41, 10, "a", 2, 1),
        ],
    ),
    "checkout_refs": (
        "ref_id bigint, file_path string, revision_id bigint, n_bytes bigint",
        [
            (1, "b", 41, 5),
            (2, "a", 20, 5),
            (3, "a", 30, 5),
            (7, "a", 10, 3),
            (8, "b", 41, 5),
        ],
    ),
}


def compare(session, data_dir: str, name: str) -> None:
    schema_ddl, expected = EXPECTED[name]
    expected_types = dict(column.split() for column in schema_ddl.split(", "))
    result = discover_queries()[name](session, data_dir).select(*expected_types)
    assert dict(result.dtypes) == expected_types
    assert_rows_equal(result, expected)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected cases in a thread pool, since each mostly waits on small Spark jobs."""
    tmp_dir = tmp_path_factory.mktemp("by_hand")
    odd_tables.write(CATALOGUE, tmp_dir)
    data_dir = write_repository(tmp_dir, COMMITS, BRANCHES, TAGS)
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, spark, data_dir, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query(outcomes, name):
    outcomes[name].result()
