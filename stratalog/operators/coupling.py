"""Change coupling: find files that are frequently changed in the same commits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalog.operators.patches import exclude_merge_revisions
from stratalog.operators.skew import LookupTable, salted_join
from stratalog.sources.workspace import materialize


def files_changed_together(
    revisions: DataFrame,
    commits: DataFrame,
    min_support: int = 2,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return ordered path pairs where `other_path` is in at least `min_confidence` of the commits of `file_path`.

    Commits of any size are counted, but prefix filtering avoids generating every file pair. A coupled
    file can be absent from only a limited number of a file's commits, so it must appear in one of the
    smallest, and only those generate candidates. The file's large commits, such as a bulk import or a
    reformatting, are then probed only for the candidates that can still reach the threshold.
    """
    changes = exclude_merge_revisions(revisions, commits).select(
        "repo_id", "file_path", "commit_id", "revision_id"
    )
    files = LookupTable(
        changes.groupBy("repo_id", "file_path")
        .agg(F.min("revision_id").alias("file"), F.count("*").alias("n_commits"))
        .where(F.col("n_commits") >= min_support)
    )
    threshold_sql = f"greatest({int(min_support)}, bigint(ceil(n_commits * {min_confidence}BD))) AS needed"
    file_commits = files.join_from(
        changes, ["repo_id", "file_path"], spread_by=["commit_id"]
    )
    file_commits = materialize(
        file_commits.selectExpr("commit_id", "file", "n_commits", threshold_sql)
    )
    pairs = files.join_from(
        _count_pairs(materialize(_flag_prefix_commits(file_commits))),
        ["file"],
        spread_by=["other"],
    )
    other_aliases = {
        "file": "other",
        "file_path": "other_path",
        "n_commits": "other_commits",
    }
    return files.join_from(
        pairs, ["repo_id", "other"], spread_by=["file"], renamed=other_aliases
    ).selectExpr(
        "repo_id",
        "file_path",
        "other_path",
        "n_commits",
        "n_together",
        "n_together / n_commits AS confidence",
    )


def _count_pairs(file_commits: DataFrame) -> DataFrame:
    """Return the (`file`, `other`) pairs that share at least `needed` commits, with the exact count `n_together`."""
    other_files = file_commits.selectExpr(
        "commit_id", "file AS other", "n_commits AS other_commits"
    )
    candidate_pairs = (
        salted_join(
            file_commits.where("proposes"),
            other_files,
            ["commit_id"],
            spread_by=["file"],
        )
        .where("other <> file AND other_commits >= needed")
        .groupBy("file", "other", "needed", "n_large")
        .agg(F.count("*").alias("n"))
        .where("n + n_large >= needed")
        .select("file", "other", "needed", "n")
    )
    large_commits = file_commits.where("NOT proposes").select("file", "commit_id")
    large_commit_matches = (
        salted_join(large_commits, candidate_pairs, ["file"], spread_by=["commit_id"])
        .join(other_files, ["commit_id", "other"], "left_semi")
        .selectExpr("file", "other", "needed", "1L AS n")
    )
    grouped_pairs = candidate_pairs.union(large_commit_matches).groupBy(
        "file", "other", "needed"
    )
    return grouped_pairs.agg(F.sum("n").alias("n_together")).where(
        "n_together >= needed"
    )


def _flag_prefix_commits(file_commits: DataFrame) -> DataFrame:
    """Flag each file's prefix commits: all but the `n_large` largest, which alone cannot reach the threshold."""
    commit_sizes = file_commits.groupBy("commit_id").agg(F.count("*").alias("size"))
    with_sizes = salted_join(
        file_commits, commit_sizes, ["commit_id"], spread_by=["file"]
    )
    size_desc_window = Window.partitionBy("file").orderBy(F.desc("size"))
    size_limits = (
        with_sizes.groupBy("file", "needed", "size")
        .count()
        .withColumn("this_large", F.sum("count").over(size_desc_window))
        .where("this_large >= needed AND this_large - count < needed AND size > 1")
        .selectExpr("file", "size AS size_limit", "this_large - count AS n_large")
    )
    with_limits = salted_join(
        with_sizes.where("size > 1"),
        size_limits,
        ["file"],
        spread_by=["commit_id"],
        how="left",
    )
    return with_limits.withColumn("proposes", F.expr("size <= size_limit")).drop(
        "size", "size_limit"
    )
