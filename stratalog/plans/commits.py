"""Queries over the commit graphs of the file repositories and their branches, tags and clones."""

from pyspark.sql import DataFrame, SparkSession

from stratalog.jobs import repositories
from stratalog.operators import audit, commits
from stratalog.plans.catalogue import open_store, read_tables
from stratalog.sources.tables import read_table

_TABLES = ("file_commits", "file_revisions", "file_refs")


def commit_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign generation numbers so that parents precede their children, regardless of commit timestamps."""
    return commits.commit_generations(read_table(spark, data_dir, "file_commits"))


def merge_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best common ancestors of every branch and its repository's main branch."""
    return commits.merge_bases(
        *read_tables(spark, data_dir, "file_commits", "file_refs")
    )


def clone_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far every branch of every clone is ahead of and behind the origin."""
    return commits.clone_sync_status(
        *read_tables(spark, data_dir, "file_commits", "file_refs")
    )


def merged_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far every branch has diverged from main, and which are fully merged and safe to delete."""
    return commits.merged_branches(
        *read_tables(spark, data_dir, "file_commits", "file_refs")
    )


def repository_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling references to commits and revisions, and commits dated before their parents."""
    return audit.repository_audit(*read_tables(spark, data_dir, *_TABLES))


def first_containing_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first release that contains each commit."""
    return commits.first_containing_tag(
        *read_tables(spark, data_dir, "file_commits", "file_refs")
    )


def push_commits(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Bundle each clone's commits and revisions that are missing from the origin."""
    return repositories.push_commits(
        open_store(spark, store_dir, "push_commits"),
        *read_tables(spark, data_dir, *_TABLES)
    )


def prune_unreachable_commits(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_days: int = 14,
    store_dir: str | None = None
) -> DataFrame:
    """Write the repositories without unreachable commits older than `grace_days`, and return the pruned commits."""
    store = open_store(spark, store_dir, "prune_unreachable_commits")
    return repositories.prune_unreachable_commits(
        store, *read_tables(spark, data_dir, *_TABLES), grace_days
    )


def extract_folder_history(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "src",
    store_dir: str | None = None
) -> DataFrame:
    """Extract one folder from every repository into a separate history, and map the old commits to the new ones."""
    store = open_store(spark, store_dir, "extract_folder_history")
    return repositories.extract_folder(
        store, *read_tables(spark, data_dir, *_TABLES), folder
    )
