"""Plans over repository file contents: diffs, blame, renames, checkouts and merges."""

from pyspark.sql import DataFrame, SparkSession

from stratalog.operators import coupling, patches, renames, trees
from stratalog.operators.commits import AT_ORIGIN
from stratalog.operators.text_merge import text_merge as merge_branches
from stratalog.plans.catalogue import read_tables
from stratalog.sources.tables import read_table


def line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added or removed by each revision, ignoring line order."""
    return patches.revision_line_diff(read_table(spark, data_dir, "file_revisions"))


def file_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a minimal ordered line patch for each revision."""
    return patches.file_patches(read_table(spark, data_dir, "file_revisions"))


def line_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each line of every file's latest revisions to the commit and author that introduced it."""
    return patches.line_blame(
        *read_tables(spark, data_dir, "file_revisions", "file_commits")
    )


def file_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top author by line count and the number of authors for each file's latest revisions."""
    return patches.file_owners(
        line_blame(spark, data_dir), read_table(spark, data_dir, "file_revisions")
    )


def equivalent_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that make the same change, such as a fix cherry-picked to another branch."""
    return patches.equivalent_commits(
        *read_tables(spark, data_dir, "file_revisions", "file_commits")
    )


def file_renames(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Detect the files renamed in each commit, with or without content changes."""
    return renames.detect_file_renames(
        read_table(spark, data_dir, "file_revisions"), threshold
    )


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each revision back to its original file across edits and renames."""
    return renames.file_lineage(read_table(spark, data_dir, "file_revisions"))


def files_changed_together(
    spark: SparkSession, data_dir: str, *, min_confidence: float = 0.5
) -> DataFrame:
    """Find files that usually change together, to warn when a commit omits one of them."""
    tables = read_tables(spark, data_dir, "file_revisions", "file_commits")
    return coupling.files_changed_together(*tables, min_confidence=min_confidence)


def checkout_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file tree at every branch and tag on origin."""
    commits, revisions, refs = read_tables(
        spark, data_dir, "file_commits", "file_revisions", "file_refs"
    )
    return trees.checkout_refs(commits, revisions, refs.where(AT_ORIGIN))


def release_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added, modified or removed between consecutive releases, with line counts."""
    return trees.release_diffs(
        *read_tables(spark, data_dir, "file_commits", "file_revisions", "file_refs")
    )


def text_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each branch's files into its repository's main branch line by line, marking conflict regions."""
    return merge_branches(
        *read_tables(spark, data_dir, "file_commits", "file_revisions", "file_refs")
    )


def search_history(
    spark: SparkSession, data_dir: str, *, text: str = "= 42"
) -> DataFrame:
    """Search all revisions for lines containing `text`, reporting who added each and how many refs still have it."""
    return trees.search_history(
        *read_tables(spark, data_dir, "file_commits", "file_revisions", "file_refs"),
        text
    )


def contributor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits, files changed, and lines added and removed per repository, author and month."""
    return patches.contributor_activity(
        *read_tables(spark, data_dir, "file_commits", "file_revisions")
    )
