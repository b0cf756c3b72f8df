"""Tests for diff and merge invariants on a table with a composite key and column names that need quoting."""

from datetime import datetime

import pytest

from stratalog.functions.rows import SchemaMismatchError
from stratalog.operators import merge, patches, snapshots
from stratalog.plans import snapshots as plans
from stratalog.plans.snapshots_sql import DIFFERING_RANGES
from stratalog.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows_equal

KEYS = ["shop", "item"]
SCHEMA = "shop string, item int, `net.price` double, `sold on` array<int>"
NAN = float("nan")


@pytest.fixture(scope="module")
def base(spark):
    return spark.createDataFrame(
        [
            ("a", 1, 1.0, [1]),
            ("a", 2, NAN, None),
            ("b", 1, None, None),
            ("b", 2, 2.0, [1, 2]),
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def ours(spark):
    return spark.createDataFrame(
        [
            ("a", 1, 5.0, [1]),
            ("a", 2, NAN, None),
            ("b", 2, 2.0, [2, 1]),
            ("c", 1, None, None),
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def theirs(spark):
    return spark.createDataFrame(
        [
            ("a", 1, 1.0, []),
            ("b", 1, 3.0, None),
            ("b", 2, 2.0, [None]),
            ("c", 1, None, None),
        ],
        SCHEMA,
    )


def test_diff_distinguishes_null_values_from_missing_row(base, ours):
    assert_rows_equal(
        snapshots.snapshot_diff(base, ours, KEYS),
        [
            ("a", 1, "update", 5.0, [1]),
            ("b", 1, "delete", None, None),
            ("b", 2, "update", 2.0, [2, 1]),
            ("c", 1, "insert", None, None),
        ],
    )


def test_self_diff_is_empty_regardless_of_column_order(base):
    assert snapshots.snapshot_diff(
        base, base.select("sold on", "`net.price`", "item", "shop"), KEYS
    ).isEmpty()


def test_apply_changes_yields_new_snapshot_and_is_idempotent(base, theirs):
    changes_df = snapshots.snapshot_diff(base, theirs, KEYS)
    applied_df = snapshots.apply_changes(base, changes_df, KEYS)
    assert_rows_equal(applied_df, theirs)
    assert_rows_equal(snapshots.apply_changes(applied_df, changes_df, KEYS), theirs)


def test_cell_diff_preserves_types(base, ours):
    diff_df = snapshots.cell_diff(base, ours, KEYS)
    assert diff_df.columns == [
        *KEYS,
        "column_name",
        "old_float",
        "new_float",
        "old_array_int",
        "new_array_int",
    ]
    assert_rows_equal(
        diff_df,
        [
            ("a", 1, "net.price", 1.0, 5.0, None, None),
            ("b", 2, "sold on", None, None, [1, 2], [2, 1]),
        ],
    )


def test_change_counts_are_symmetric(base, theirs):
    for old_df, new_df in ((base, theirs), (theirs, base)):
        assert_rows_equal(
            snapshots.column_change_counts(old_df, new_df, KEYS),
            [("net.price", 1), ("sold on", 2)],
        )


def test_line_diff_counts_lines_and_ignores_order(spark):
    old_df = spark.createDataFrame(
        [(1, "a\nb\nb"), (2, "a\nb"), (3, None), (4, "gone\n")], "id int, text string"
    )
    new_df = spark.createDataFrame(
        [(1, "b\na\r"), (2, "b\na"), (3, ""), (5, None)], "id int, text string"
    )
    expected = [
        (1, "a", -1),
        (1, "b", -1),
        (1, "a\r", 1),
        (3, "", 1),
        (4, "gone", -1),
        (4, "", -1),
    ]
    assert_rows_equal(patches.line_diff(old_df, new_df, ["id"], "text"), expected)
    assert_rows_equal(
        patches.line_diff(new_df, old_df, ["id"], "text"),
        [(key, line, -delta) for key, line, delta in expected],
    )


def test_merge_with_unchanged_side_returns_changed_side(base, ours):
    merged_df = merge.three_way_merge(base, ours, base, KEYS)
    assert_rows_equal(
        merged_df.where("_merged IS NOT NULL").select(*KEYS, "_merged.*"), ours
    )


def test_merges_are_commutative(base, ours, theirs):
    forward_df, swapped_df = (
        merge.three_way_merge(base, left_df, right_df, KEYS).selectExpr(
            *KEYS, "_status = 'conflict'", "_merged"
        )
        for left_df, right_df in ((ours, theirs), (theirs, ours))
    )
    assert_rows_equal(forward_df, swapped_df)
    assert_rows_equal(
        merge.cell_merge(base, ours, theirs, KEYS),
        merge.cell_merge(base, theirs, ours, KEYS),
    )


def test_cell_merge_combines_edits_to_different_cells(base, ours, theirs):
    assert_rows_equal(
        merge.cell_merge(base, ours, theirs, KEYS),
        [
            ("a", 1, "merged", [], 5.0, []),
            ("a", 2, "deleted", [], None, None),
            ("b", 1, "row_conflict", [], None, None),
            ("b", 2, "cell_conflict", ["sold on"], None, None),
            ("c", 1, "merged", [], None, None),
        ],
    )


@pytest.mark.parametrize(
    ("policy", "settled"),
    [
        ("ours", []),
        ("our_edit", [("b", 1, "insert")]),
        ("theirs", [("a", 1, "update"), ("b", 1, "insert"), ("b", 2, "update")]),
    ],
)
def test_conflict_resolution_policies(base, ours, theirs, policy, settled):
    changes_df = merge.resolve_conflicts(base, ours, theirs, KEYS, policy)
    assert_rows_equal(changes_df.where("was_conflict").select(*KEYS, "_op"), settled)


@pytest.mark.parametrize(
    "schema",
    [
        SCHEMA.replace("item int", "item bigint"),
        SCHEMA.replace("double", "float"),
        SCHEMA.replace("sold", "made"),
        f"{SCHEMA}, more int",
    ],
)
def test_rejects_mismatched_schemas(spark, base, schema):
    mismatched_df = spark.createDataFrame([], schema)
    for snapshot_fn in (
        snapshots.snapshot_diff,
        snapshots.apply_changes,
        snapshots.column_change_counts,
    ):
        with pytest.raises(SchemaMismatchError):
            snapshot_fn(base, mismatched_df, KEYS)
    for merge_fn in (merge.three_way_merge, merge.cell_merge, merge.resolve_conflicts):
        with pytest.raises(SchemaMismatchError):
            merge_fn(base, base, mismatched_df, KEYS)


def test_rejects_map_columns_and_unknown_keys(spark, base):
    map_df = spark.createDataFrame([], "id int, labels map<string, int>")
    with pytest.raises(SchemaMismatchError, match="map"):
        snapshots.snapshot_diff(map_df, map_df, ["id"])
    with pytest.raises(SchemaMismatchError, match="keys"):
        snapshots.snapshot_diff(base, base, ["id"])


def test_read_table_rejects_renamed_column(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "snap_base").withColumnRenamed(
        "title", "name"
    ).write.parquet(str(tmp_path / "snap_base.parquet"))
    with pytest.raises(SchemaMismatchError, match="title"):
        read_table(spark, tmp_path, "snap_base")


def test_rekeyed_records_with_duplicate_payloads_are_matched_in_key_order(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    old_df, new_df = (
        spark.range(start, end).selectExpr("id", "'same' AS text")
        for start, end in ((0, 900), (5000, 5800))
    )
    assert_rows_equal(
        snapshots.find_rekeyed_records(old_df, new_df, "id"),
        [(key, 5000 + key, True) for key in range(800)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_digests_identify_exactly_the_differing_ranges(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ranges_df = plans.snapshot_range_digests(spark, data_dir)
    assert_matches_sql(
        ranges_df.drop("ours_digest", "theirs_digest"), data_dir, DIFFERING_RANGES
    )
    assert ranges_df.where(
        "(ours_digest IS NULL) <> (n_ours = 0) OR length(ours_digest) > 128"
    ).isEmpty()


def test_digests_are_consistent_with_row_equality(spark):
    schema = "id bigint, a string, b string, weights array<double>, seen timestamp_ntz"
    timestamp = datetime(2025, 1, 1)
    cases = [
        ((None, None, [0.0, NAN], None), (None, None, [-0.0, NAN], None), False),
        (("x", None, None, None), (None, "x", None, None), True),
        (("", None, [], None), (None, None, [], None), True),
        ((None, None, [None], None), (None, None, [], None), True),
        (
            (None, None, None, timestamp),
            (None, None, None, timestamp.replace(microsecond=1)),
            True,
        ),
    ]
    ours_df, theirs_df = (
        spark.createDataFrame(
            [(key, *case[side]) for key, case in enumerate(cases)], schema
        )
        for side in (0, 1)
    )
    comparison_df = snapshots.compare_ranges(ours_df, theirs_df, "id", width=1).select(
        "range_start", "differs"
    )
    assert_rows_equal(comparison_df, [(key, case[2]) for key, case in enumerate(cases)])
