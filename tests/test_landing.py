"""Tests that compare sequences of merges, reverts and cherry-picks with a sequential replay."""

from datetime import timedelta

import pytest

from stratalog.jobs import commit, landing
from stratalog.operators.branches import Branch
from stratalog.plans import storage
from stratalog.plans.catalogue_sql import PAYLOAD_COLUMNS
from stratalog.sources.store import Store
from tests.support import assert_rows_equal, comparable, stopped, read_table_rows

TOPIC_BRANCH = Branch(7, "topic", fork_version=1)


def states(rows, version=float("inf")):
    ordered = sorted(rows, key=lambda row: (row["_version"], row["_seq"]))
    return {
        row["record_id"]: (
            None
            if row["_op"] == "delete"
            else comparable([*map(row.get, PAYLOAD_COLUMNS)])
        )
        for row in ordered
        if row["_version"] <= version
    }


def apply(heads, record_id, base, tip, version):
    head = heads.get(record_id)
    if tip in (base, head) or head != base:
        return (
            "unchanged" if tip == base else "present" if tip == head else "conflict"
        ), *[None] * 7
    heads[record_id] = tip
    return (
        "insert" if head is None else "delete" if tip is None else "update",
        version,
        *(tip or head),
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def catalogue(request):
    data_dir = request.getfixturevalue(request.param)
    edits = read_table_rows(data_dir, "branch_log")
    branches = read_table_rows(data_dir, "table_branches")
    for branch in branches:
        branch["rows"] = [
            row for row in edits if row["branch_id"] == branch["branch_id"]
        ]
    main = read_table_rows(data_dir, "main_log")
    return (
        data_dir,
        main,
        max(row["_version"] for row in main),
        {branch["branch_name"]: branch for branch in branches},
    )


def test_weekly_merges_match_sequential_replay(spark, catalogue):
    data_dir, main, latest_version, branches = catalogue
    branch = branches["repricing"]
    rows = branch["rows"]
    heads = states(main)
    bases = states(main, branch["fork_version"])
    weeks = [
        row["received_at"].date() - timedelta(row["received_at"].weekday())
        for row in rows
    ]
    expected = []
    for step, week in enumerate(sorted(set(weeks)), 1):
        tips = states(
            row for row, received_week in zip(rows, weeks) if received_week <= week
        )
        for record_id in {
            row["record_id"]
            for row, received_week in zip(rows, weeks)
            if received_week == week
        }:
            expected.append(
                (
                    step,
                    record_id,
                    *apply(
                        heads,
                        record_id,
                        bases.get(record_id),
                        tips[record_id],
                        latest_version + step,
                    ),
                )
            )
            if expected[-1][2] != "conflict":
                bases[record_id] = tips[record_id]
    assert_rows_equal(storage.merge_branch_repeatedly(spark, data_dir), expected)


def test_merge_queue_matches_sequential_replay(spark, catalogue):
    data_dir, main, latest_version, branches = catalogue

    def get_branch_snapshot(branch, version=float("inf")):
        return states(main, branch["fork_version"]) | states(branch["rows"], version)

    open_branches = sorted(
        (b["branch_id"], b)
        for b in branches.values()
        if b["is_open"] and b["parent_branch_id"] is None
    )
    steps = [
        (states(main, 90), states(main, 89)),
        (
            get_branch_snapshot(branches["repricing"], 64),
            get_branch_snapshot(branches["repricing"], 65),
        ),
    ]
    steps += [
        (states(main, branch["fork_version"]), get_branch_snapshot(branch))
        for _, branch in open_branches
    ]
    heads = states(main)
    expected = [
        (
            step,
            record_id,
            *apply(
                heads,
                record_id,
                old.get(record_id),
                new.get(record_id),
                latest_version + step,
            ),
        )
        for step, (old, new) in enumerate(steps, 1)
        for record_id in old.keys() | new.keys()
        if old.get(record_id) != new.get(record_id)
    ]
    assert_rows_equal(storage.land_change_queue(spark, data_dir), expected)


def changes(spark, rows):
    """Build a change log from (id, version, price, day received in January) tuples."""
    values = ", ".join(map(str, rows))
    return spark.sql(
        f"""SELECT bigint(id) id, bigint(v) _version, 1L _seq, 'upsert' _op, price, 7L branch_id,
        make_timestamp_ntz(2025, 1, day, 0, 0, 0) received_at FROM VALUES {values} AS t(id, v, price, day)"""
    )


@pytest.fixture
def main(spark, store_dir):
    log = changes(
        spark, [(1, 1, 10, 1), (2, 1, 20, 1), (3, 1, 30, 1), (3, 2, 31, 1)]
    ).drop("branch_id")
    with Store(spark, store_dir).transaction() as transaction:
        transaction.append("log", log)
    return log.drop("received_at")


def reopen_log(spark, store_dir):
    return commit.StoredLog(Store(spark, store_dir), ["id"], ["received_at"])


def read_committed_changes(spark, store_dir):
    return (
        reopen_log(spark, store_dir)
        .changes()
        .where("_version > 2")
        .select("_version", "id", "price")
    )


def test_newer_and_late_arriving_edits_merge_once_without_false_conflicts(
    spark, store_dir, main
):
    first_edit = (1, 5, 11, 6)
    late_edit = (2, 3, 21, 7)
    newer_edit = (1, 6, 12, 8)
    for edits in (
        [first_edit],
        [first_edit, late_edit],
        [first_edit, late_edit],
        [first_edit, late_edit, newer_edit],
    ):
        report = commit.merge_branch(
            reopen_log(spark, store_dir), changes(spark, edits), TOPIC_BRANCH
        )
    assert_rows_equal(report.select("id", "_status"), [(1, "theirs"), (2, "unchanged")])
    assert_rows_equal(
        read_committed_changes(spark, store_dir), [(3, 1, 11), (4, 2, 21), (5, 1, 12)]
    )


def test_weekly_merges_resume_from_stored_state(spark, store_dir, main):
    edits = [(1, 5, 11, 6), (3, 5, 39, 6)]
    with stopped(at_manifest=2, published=True):
        landing.merge_weekly(
            reopen_log(spark, store_dir), main, changes(spark, edits), TOPIC_BRANCH
        )
    all_edits = changes(spark, [*edits, (2, 2, 21, 12), (1, 6, 12, 13)])
    for _ in range(2):
        landing.merge_weekly(
            reopen_log(spark, store_dir), main, all_edits, TOPIC_BRANCH
        )
    assert_rows_equal(
        read_committed_changes(spark, store_dir), [(3, 1, 11), (4, 2, 21), (5, 1, 12)]
    )
    conflicts = (
        Store(spark, store_dir)
        .read("weekly_conflicts")
        .select("step", "_base.*", "_head.*", "_tip.*")
    )
    assert_rows_equal(conflicts, [(1, 30, 31, 39), (2, 30, 31, 39)])


def test_interrupted_merge_queue_resumes_at_first_unfinished_step(
    spark, store_dir, main
):
    edits = changes(spark, [(3, 2, 39, 1)]).drop("received_at")
    queue = [
        landing.QueueStep("revert", version=2),
        landing.QueueStep("cherry_pick", None, 5),
        landing.QueueStep("merge", TOPIC_BRANCH),
    ]
    with stopped(at_manifest=3):
        landing.apply_merge_queue(
            reopen_log(spark, store_dir), main, edits, queue, per_pass=2
        )
    for _ in range(2):
        landing.apply_merge_queue(reopen_log(spark, store_dir), main, edits, queue)
    assert_rows_equal(
        read_committed_changes(spark, store_dir), [(3, 3, 30), (5, 3, 39)]
    )
    expected_steps = [
        (3, 1, "revert", None, 2),
        (4, 2, "cherry_pick", None, 5),
        (5, 3, "merge", 7, None),
    ]
    assert_rows_equal(Store(spark, store_dir).read("landed_steps"), expected_steps)
    with pytest.raises(ValueError, match="other steps"):
        landing.apply_merge_queue(reopen_log(spark, store_dir), main, edits, queue[1:])
