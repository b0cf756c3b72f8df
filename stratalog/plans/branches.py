"""Queries that read and compare the catalogue's branches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.operators import branches
from stratalog.plans.catalogue import (
    KEYS,
    OPEN_FORK_OF_MAIN,
    read_branches,
    branch_log,
    find_branch_by_name,
    main_log,
)
from stratalog.sources.tables import read_table


def _read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return main_log(spark, data_dir), branch_log(spark, data_dir)


def branch_snapshot(
    spark: SparkSession, data_dir: str, *, name: str = "repricing"
) -> DataFrame:
    """Return the catalogue snapshot on a branch of main. An unknown name returns no rows."""
    main_changes, branch_changes = _read_logs(spark, data_dir)
    branch = find_branch_by_name(spark, data_dir, name)
    if branch is None:
        return branches.branch_snapshot(
            main_changes.limit(0), main_changes.limit(0), KEYS, 0
        )
    branch_edits = branches.filter_branch_edits(branch_changes, [branch]).drop(
        "branch_id"
    )
    return branches.branch_snapshot(
        main_changes, branch_edits, KEYS, branch.fork_version
    )


def nested_branch_snapshot(
    spark: SparkSession, data_dir: str, *, name: str = "trial-6"
) -> DataFrame:
    """Return the catalogue snapshot on a branch nested to any depth. An unknown name returns no rows."""
    lineages = branches.list_lineages(
        read_table(spark, data_dir, "table_branches"), F.col("branch_name") == name
    )
    return branches.nested_branch_snapshot(
        *_read_logs(spark, data_dir), KEYS, lineages[0] if lineages else []
    )


def branch_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each branch of main is ahead and behind, and whether it would merge cleanly."""
    return branches.branch_divergence(
        *_read_logs(spark, data_dir),
        read_table(spark, data_dir, "table_branches"),
        KEYS
    )


def branch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of open branches that edit the same records, and how many of those records differ."""
    return branches.branch_overlap(
        branch_log(spark, data_dir), KEYS, read_branches(spark, data_dir, "is_open")
    )


def merge_open_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all open branches of main at once, accepting only non-conflicting changes."""
    return branches.merge_branches(
        *_read_logs(spark, data_dir),
        KEYS,
        read_branches(spark, data_dir, OPEN_FORK_OF_MAIN)
    )


def merge_into_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes and conflicts from merging each open branch, at any nesting depth, into its parent."""
    lineages = branches.list_lineages(
        read_table(spark, data_dir, "table_branches"), "is_open"
    )
    return branches.merge_into_parents(*_read_logs(spark, data_dir), KEYS, lineages)


def cherry_pick_version(
    spark: SparkSession, data_dir: str, *, version: int = 100
) -> DataFrame:
    """Cherry-pick one version of main onto every open branch that forked before it."""
    return branches.cherry_pick(
        *_read_logs(spark, data_dir),
        KEYS,
        read_branches(spark, data_dir, OPEN_FORK_OF_MAIN),
        version
    )
