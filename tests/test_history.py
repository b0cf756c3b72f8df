"""Test invariants across the change log operators, using a composite key and a dotted column name."""

import pytest
from pyspark.sql import functions as F

from stratalog.operators import audit, branches, history, snapshots, time_travel
from stratalog.operators.branches import Branch
from stratalog.plans.history_sql import LOG_AUDIT
from stratalog.sources.tables import read_changes, read_table
from tests.support import assert_matches_sql, assert_rows_equal

KEYS = ["shelf", "slot"]


@pytest.fixture(scope="module")
def log(spark, odd_dir):
    changes_df = read_changes(spark, odd_dir, "main_log").withColumnRenamed(
        "weight", "weight.kg"
    )
    return changes_df.selectExpr(
        "string(record_id div 7) AS shelf", "int(record_id % 7) AS slot", "*"
    ).drop("record_id")


def table_at(log, version):
    return time_travel.snapshot_as_of(log, KEYS, version).drop("_version", "_seq")


@pytest.mark.parametrize("version", [0, 60, 200])
def test_all_time_travel_methods_return_the_same_snapshot(log, version):
    expected = table_at(log, version).collect()
    assert_rows_equal(
        table_at(time_travel.squash_changes(log, KEYS), version), expected
    )

    valid_df = history.row_history(log, KEYS).where(
        f"_valid_from <= {version} AND {version} < coalesce(_valid_to, 999)"
    )
    assert_rows_equal(valid_df.drop("_valid_from", "_valid_to"), expected)

    snapshots_df = time_travel.get_snapshots_at(log, KEYS, [200, 0, 61, 60])
    assert_rows_equal(
        snapshots_df.where(f"_as_of = {version}").drop("_as_of", "_version", "_seq"),
        expected,
    )

    images_df = history.change_images(log, KEYS).where("image <> 'update_before'")
    assert_rows_equal(
        table_at(
            images_df.withColumnRenamed("image", "_op").withColumn("_seq", F.lit(1)),
            version,
        ),
        expected,
    )


@pytest.mark.parametrize(("old", "new"), [(30, 100), (100, 30), (60, 60)])
def test_applying_version_diff_produces_target_snapshot(log, old, new):
    changes_df = time_travel.version_diff(log, KEYS, old, new).drop("n_edits")
    assert_rows_equal(
        snapshots.apply_changes(table_at(log, old), changes_df, KEYS),
        table_at(log, new),
    )


def test_reverting_latest_version_restores_previous_snapshot(log):
    changes_df = time_travel.revert_version(log, KEYS, 120).drop("outcome")
    assert_rows_equal(
        snapshots.apply_changes(table_at(log, 120), changes_df, KEYS),
        table_at(log, 119),
    )


def test_compaction_preserves_pinned_versions_and_is_idempotent(log):
    compacted_df = time_travel.compact_changes(log, KEYS, [7, 62, 115], keep_from=105)
    versions = [7, 62, 105, 109, 115, 120]
    assert_rows_equal(
        time_travel.get_snapshots_at(compacted_df, KEYS, versions),
        time_travel.get_snapshots_at(log, KEYS, versions),
    )
    assert_rows_equal(
        time_travel.compact_changes(compacted_df, KEYS, [7, 62, 115], keep_from=105),
        compacted_df,
    )


def test_branch_without_changes_matches_snapshot_at_fork_version(log):
    assert_rows_equal(
        branches.branch_snapshot(log, log.limit(0), KEYS, 60),
        time_travel.snapshot_as_of(log, KEYS, 60),
    )


def test_branch_identical_to_main_has_nothing_to_merge(log):
    branch_log = log.where("_version > 60").withColumn(
        "branch_id", F.lit(1).cast("bigint")
    )
    assert branches.merge_branches(
        log, branch_log, KEYS, [Branch(1, "copy", 60)]
    ).isEmpty()


def test_cyclic_parent_branches_raise_error():
    cyclic_branches = [
        Branch(1, "a", 5, parent_branch_id=2),
        Branch(2, "b", 5, parent_branch_id=1),
    ]
    with pytest.raises(ValueError, match="don't lead to main"):
        branches.get_lineage(cyclic_branches, cyclic_branches[0])


@pytest.mark.parametrize("n_slices", [1, 40])
def test_audit_is_independent_of_hot_key_partitioning(
    spark, odd_dir, configure, n_slices
):
    configure("spark.sql.shuffle.partitions", n_slices)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    log, versions_df = (
        read_table(spark, odd_dir, name) for name in ("main_log", "main_versions")
    )
    assert_matches_sql(
        audit.log_audit(log, versions_df, ["record_id"]), odd_dir, LOG_AUDIT
    )
