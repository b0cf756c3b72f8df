"""Plans that diff, patch and merge full snapshots of the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from stratalog.operators import merge, snapshots, stage
from stratalog.plans.catalogue import KEY, KEYS, LINK_COLUMN, read_tables
from stratalog.sources.tables import read_changes, read_table

_OUR_EDIT = ("snap_base", "snap_ours")
_MERGE_SIDES = ("snap_base", "snap_ours", "snap_theirs")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change set from the base snapshot to our snapshot."""
    return snapshots.snapshot_diff(*read_tables(spark, data_dir, *_OUR_EDIT), KEYS)


def cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every cell changed in our snapshot."""
    return snapshots.cell_diff(*read_tables(spark, data_dir, *_OUR_EDIT), KEYS)


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed records per column between the base snapshot and their snapshot."""
    return snapshots.column_change_counts(
        *read_tables(spark, data_dir, "snap_base", "snap_theirs"), KEYS
    )


def rekeyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that appear in our snapshot with the same payload under a new key."""
    return snapshots.find_rekeyed_records(
        *read_tables(spark, data_dir, *_OUR_EDIT), KEY
    )


def snapshot_range_digests(
    spark: SparkSession, data_dir: str, *, width: int = 1000
) -> DataFrame:
    """Compute digests of both edited snapshots per key range, to find the ranges that need syncing."""
    return snapshots.compare_ranges(
        *read_tables(spark, data_dir, "snap_ours", "snap_theirs"), KEY, width
    )


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the valid staged edits to the base snapshot."""
    changes = stage.get_staged_changes(
        read_changes(spark, data_dir, "staged_edits"), KEYS
    )
    return snapshots.apply_changes(
        read_table(spark, data_dir, "snap_base"), changes, KEYS
    )


def validate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null and duplicate keys that make the raw staged edits invalid as a change set."""
    return stage.validate_keys(
        read_changes(spark, data_dir, "staged_edits").drop("_seq"), KEYS
    )


def stage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes staged against the base snapshot and the unstaged changes in our working copy."""
    committed, working = read_tables(spark, data_dir, *_OUR_EDIT)
    return stage.stage_status(
        committed, read_changes(spark, data_dir, "staged_edits"), working, KEYS
    )


def three_way_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both edited snapshots at row level, including all three sides of each record in the output."""
    return merge.flatten_merge(
        merge.three_way_merge(*read_tables(spark, data_dir, *_MERGE_SIDES), KEYS), KEYS
    )


def cell_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both edited snapshots at cell level, which produces fewer conflicts than a row-level merge."""
    return merge.cell_merge(*read_tables(spark, data_dir, *_MERGE_SIDES), KEYS)


def resolve_conflicts(
    spark: SparkSession, data_dir: str, *, policy: str = "their_edit"
) -> DataFrame:
    """Resolve all conflicts using `policy` and return the change set from our snapshot to the merge result."""
    return merge.resolve_conflicts(
        *read_tables(spark, data_dir, *_MERGE_SIDES), KEYS, policy
    )


def merge_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling links in the merge result and flag those introduced by the merge."""
    return merge.merge_broken_links(
        *read_tables(spark, data_dir, *_MERGE_SIDES), KEY, LINK_COLUMN
    )
