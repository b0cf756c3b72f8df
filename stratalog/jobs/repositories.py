"""Repository maintenance jobs: bundling unpushed commits, garbage collection and folder extraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.rows import union_by_name
from stratalog.operators.commits import (
    find_surviving_ancestors,
    unpushed_commits,
    unreachable_commits,
)
from stratalog.operators.skew import LookupTable, salted_join
from stratalog.sources.store import Store


class BrokenHistoryError(RuntimeError):
    """Raised when a rewritten history references a missing commit. The history is not published."""


def push_commits(
    store: Store, commits: DataFrame, revisions: DataFrame, refs: DataFrame
) -> DataFrame:
    """Bundle the commits and revisions that each clone must push to the origin, and report each commit's size.

    The `commits` and `revisions` tables are partitioned by site. Rebalancing by site keeps the file count
    low while still spreading a large bundle over many tasks.
    """
    unpushed = LookupTable(unpushed_commits(commits, refs))

    def build_bundles(df: DataFrame, id_column: str) -> DataFrame:
        return unpushed.join_from(
            df, ["commit_id", "repo_id"], spread_by=[id_column]
        ).hint("rebalance", F.col("site"))

    with store.transaction() as transaction:
        transaction.replace(
            "commits", build_bundles(commits.distinct(), "commit_id"), folder_per="site"
        )
        bundled_revisions = transaction.replace(
            "revisions", build_bundles(revisions, "revision_id"), folder_per="site"
        )
    return _with_commit_sizes(unpushed.rows, bundled_revisions)


def prune_unreachable_commits(
    store: Store,
    commits: DataFrame,
    revisions: DataFrame,
    refs: DataFrame,
    grace_days: int = 14,
) -> DataFrame:
    """Write the retained `commits` and their `revisions`, and report the pruned commits.

    Commits from the last `grace_days` are retained even without a ref, since someone may be about to push one.
    """
    unreachable = LookupTable(unreachable_commits(commits, refs, grace_days))
    join_keys = ["commit_id", "repo_id"]
    with store.transaction() as transaction:
        retained_commits = transaction.replace(
            "commits",
            unreachable.join_from(
                commits.distinct(), join_keys, spread_by=join_keys, how="left_anti"
            ),
        )
        retained_revisions = LookupTable(
            retained_commits.select("commit_id")
        ).join_from(revisions, ["commit_id"], ["revision_id"], "left_semi")
        transaction.replace("revisions", retained_revisions.select(*revisions.columns))
    return _with_commit_sizes(
        unreachable.rows,
        unreachable.join_from(revisions, join_keys, spread_by=["revision_id"]),
    )


def extract_folder(
    store: Store, commits: DataFrame, revisions: DataFrame, refs: DataFrame, folder: str
) -> DataFrame:
    """Write one folder's history as `commits`, `revisions` and `refs`, and return the mapping for all commits.

    The folder becomes the root of the extracted repositories, and ids are preserved. The mapping comes from
    `find_surviving_ancestors`. Each ref moves to its commit's `stand_in_id`, or is dropped if there is none.
    The written tables are read back and checked for dangling references before they are published.
    """
    prefix = f"{folder.rstrip('/')}/"
    folder_revisions = revisions.where(F.col("file_path").startswith(prefix))
    with store.transaction() as transaction:
        commit_map = transaction.replace(
            "commit_map", find_surviving_ancestors(commits, folder_revisions)
        )
        new_parents = commit_map.where("n_revisions > 0").selectExpr(
            "commit_id", "new_parent_id AS parent_id", "new_merged_id AS merged_id"
        )
        reparented_commits = (
            commits.distinct()
            .drop("parent_id", "merged_id")
            .join(new_parents, "commit_id")
        )
        new_commits = transaction.replace(
            "commits", reparented_commits.select(*commits.columns)
        )
        commit_ids = new_commits.select("commit_id")
        relative_revisions = folder_revisions.withColumn(
            "file_path", F.substr("file_path", F.lit(len(prefix) + 1))
        )
        new_revisions = salted_join(
            relative_revisions, commit_ids, ["commit_id"], spread_by=["revision_id"]
        )
        transaction.replace("revisions", new_revisions.select(*revisions.columns))
        mapped_refs = salted_join(
            refs,
            commit_map.select("commit_id", "stand_in_id").dropna(),
            ["commit_id"],
            ["ref_id"],
        )
        new_refs = transaction.replace(
            "refs",
            mapped_refs.withColumn("commit_id", F.col("stand_in_id")).select(
                refs.columns
            ),
        )
        parent_edges = new_commits.selectExpr(
            "commit_id AS holder", "explode(array(parent_id, merged_id)) AS commit_id"
        )
        referenced_commits = parent_edges.dropna().union(
            new_refs.select("ref_id", "commit_id")
        )
        if n_dangling := salted_join(
            referenced_commits, commit_ids, ["commit_id"], ["holder"], "left_anti"
        ).count():
            raise BrokenHistoryError(
                f"{n_dangling} written parents and refs name no written commit"
            )
    return commit_map


def _with_commit_sizes(commits: DataFrame, commit_revisions: DataFrame) -> DataFrame:
    revision_sizes = commit_revisions.select(
        *commits.columns, "revision_id", F.octet_length("file_text").alias("_bytes")
    )
    return (
        union_by_name(commits, revision_sizes)
        .groupBy(*commits.columns)
        .agg(
            F.count("revision_id").alias("n_revisions"),
            F.expr("coalesce(sum(_bytes), 0) AS n_bytes"),
        )
    )
