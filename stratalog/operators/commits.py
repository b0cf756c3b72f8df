"""Queries over commit graphs and their refs (branches and tags).

The commits reachable from a commit are itself and everything reachable from its two parents. Timestamps
and ids do not imply topological order, and nothing is reachable from an id that is missing from the commits.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalog.functions.spans import intersect_spans_sql, count_span_nodes_sql
from stratalog.graph.ancestry import AncestryIndex
from stratalog.graph.depths import compute_depths
from stratalog.graph.marks import propagate_marks
from stratalog.operators.skew import rank_within_group, salted_join
from stratalog.sources.workspace import materialize

AT_ORIGIN = "site = 'origin'"
IS_BRANCH = "kind = 'branch'"
IS_RELEASE = f"{AT_ORIGIN} AND kind = 'tag'"
IS_MAIN_LINE = f"{AT_ORIGIN} AND {IS_BRANCH} AND ref_name = 'main'"


def build_commit_graph(commits: DataFrame, follow_merges: bool = True) -> DataFrame:
    second_parent = "merged_id" if follow_merges else "CAST(NULL AS bigint)"
    return commits.selectExpr(
        "commit_id AS node",
        "repo_id AS scope",
        "committed_at AS near",
        "parent_id AS first",
        f"{second_parent} AS second",
    )


def commit_generations(commits: DataFrame) -> DataFrame:
    """Compute each commit's generation number (parents before children) and its first-parent root and depth."""
    return compute_depths(
        build_commit_graph(commits).withColumn("weight", F.lit(1))
    ).selectExpr(
        "node AS commit_id",
        "scope AS repo_id",
        "generation",
        "root AS root_id",
        "depth AS first_parent_depth",
    )


def pair_branches_with_main(refs: DataFrame) -> DataFrame:
    """Join every branch except the origin's main to `main_id`, the tip of its repository's main branch."""
    main_tips = refs.where(IS_MAIN_LINE).selectExpr("repo_id", "commit_id AS main_id")
    other_branches = refs.where(f"{IS_BRANCH} AND NOT ({IS_MAIN_LINE})").select(
        "ref_id", "repo_id", "commit_id"
    )
    return salted_join(other_branches, main_tips, ["repo_id"], spread_by=["ref_id"])


def build_ancestry_index(commits: DataFrame, refs: DataFrame) -> AncestryIndex:
    """Build an index of the commits reachable from `refs`."""
    return AncestryIndex(build_commit_graph(commits), refs.select("commit_id"))


def merge_bases(commits: DataFrame, refs: DataFrame) -> DataFrame:
    """Return the best common ancestors of each branch and main. Criss-cross merges produce more than one."""
    index = build_ancestry_index(commits, refs.where(IS_BRANCH))
    common_ancestors = index.best_common_ancestors(
        pair_branches_with_main(refs), "main_id", "commit_id"
    )
    return common_ancestors.selectExpr("ref_id", "bases AS base_ids")


def _count_ahead_behind(pairs: DataFrame) -> DataFrame:
    """Count the commits only in the `_own` spans (ahead) and only in the `_upstream` spans (behind)."""
    return pairs.withColumn(
        "_shared",
        F.expr(count_span_nodes_sql(intersect_spans_sql("_own", "_upstream"))),
    ).selectExpr(
        "ref_id",
        f"{count_span_nodes_sql('_own')} - _shared AS n_ahead",
        f"{count_span_nodes_sql('_upstream')} - _shared AS n_behind",
    )


def _branches_with_spans(commits: DataFrame, refs: DataFrame) -> DataFrame:
    return build_ancestry_index(commits, refs.where(IS_BRANCH)).with_spans(
        refs.where(IS_BRANCH), "commit_id", "_own"
    )


def clone_sync_status(commits: DataFrame, refs: DataFrame) -> DataFrame:
    """Count how many commits each clone branch is ahead of and behind the origin branch with the same name."""
    branches = _branches_with_spans(commits, refs)
    upstreams = branches.where(AT_ORIGIN).selectExpr(
        "repo_id", "ref_name", "_own AS _upstream"
    )
    pairs = salted_join(
        branches.where(f"NOT {AT_ORIGIN}"),
        upstreams,
        ["repo_id", "ref_name"],
        ["ref_id"],
        "left",
    )
    status = F.expr("""CASE WHEN n_ahead IS NULL THEN 'untracked'
                            WHEN n_ahead > 0 THEN IF(n_behind > 0, 'diverged', 'ahead')
                            ELSE IF(n_behind > 0, 'behind', 'same') END""")
    return _count_ahead_behind(pairs).withColumn("sync_status", status)


def merged_branches(commits: DataFrame, refs: DataFrame) -> DataFrame:
    """Count how many commits each branch is ahead of and behind main. `is_merged` branches are safe to delete.

    If either tip commit is missing, or there is no main branch, the counts are null and `is_merged` is false.
    """
    branches = _branches_with_spans(commits, refs).withColumn(
        "_own", F.expr("IF(size(_own) > 0, _own, NULL)")
    )
    main_branches = branches.where(IS_MAIN_LINE).selectExpr(
        "repo_id", "_own AS _upstream"
    )
    pairs = salted_join(
        branches.where(f"NOT ({IS_MAIN_LINE})"),
        main_branches,
        ["repo_id"],
        ["ref_id"],
        "left",
    )
    return _count_ahead_behind(pairs).withColumn("is_merged", F.expr("n_ahead <=> 0"))


def releases(commits: DataFrame, refs: DataFrame) -> DataFrame:
    """Return the origin's tags that point to an existing commit, with that commit's `committed_at`."""
    commit_times = commits.select("commit_id", "committed_at").distinct()
    return salted_join(
        refs.where(IS_RELEASE), commit_times, ["commit_id"], spread_by=["ref_id"]
    )


def pair_consecutive_releases(commits: DataFrame, refs: DataFrame) -> DataFrame:
    """Pair each release (`ref_id`, commit `new_id`) with the previous one (`previous_ref_id`, commit `old_id`).

    The previous release is the tagged ancestor with the highest generation. Ties are broken by commit time,
    then by tag name. Tags on the same commit are ordered by name.
    """
    graph = build_commit_graph(commits)
    generations = commit_generations(commits).select("commit_id", "generation")
    tags = salted_join(
        releases(commits, refs), generations, ["commit_id"], spread_by=["ref_id"]
    )
    ranked_tags = materialize(
        rank_within_group(
            tags, ["repo_id"], ["generation", "committed_at", "ref_name", "ref_id"]
        )
    )
    commit_window = Window.partitionBy("commit_id").orderBy("_rank")
    marks = ranked_tags.groupBy(F.col("commit_id").alias("node")).agg(
        F.max("_rank").alias("mark")
    )
    ancestor_ranks = (
        propagate_marks(graph, marks)
        .where("mark IS NOT NULL")
        .selectExpr("node AS commit_id", "received")
    )
    current_tags = ranked_tags.join(ancestor_ranks, "commit_id").withColumn(
        "_previous", F.coalesce(F.lag("_rank").over(commit_window), "received")
    )
    previous_tags = ranked_tags.selectExpr(
        "repo_id",
        "_rank AS _previous",
        "ref_id AS previous_ref_id",
        "commit_id AS old_id",
    )
    pairs = current_tags.join(previous_tags, ["repo_id", "_previous"], "left")
    return pairs.selectExpr(
        "ref_id", "previous_ref_id", "old_id", "commit_id AS new_id"
    )


def first_containing_tag(commits: DataFrame, refs: DataFrame) -> DataFrame:
    """Return, for each commit, the number of origin tags that contain it and the oldest of those tags.

    Tags are aggregated per index cell, which avoids generating every (tag, commit) pair.
    """
    index = build_ancestry_index(commits, refs.where(IS_RELEASE))
    tags = releases(commits, refs).selectExpr(
        "commit_id", "struct(committed_at, ref_name) AS _tag"
    )
    tags_per_cell = (
        index.cells_reached(tags, "commit_id")
        .groupBy("tree", "cell")
        .agg(F.count("*").alias("_tags"), F.min("_tag").alias("_tag"))
    )
    return (
        index.in_cells(tags_per_cell, "left")
        .groupBy(F.col("node").alias("commit_id"))
        .agg(
            F.expr("coalesce(sum(_tags), 0) AS n_tags"),
            F.expr("min(_tag).ref_name AS first_tag"),
        )
    )


def _find_commits_unreachable_from(commits: DataFrame, tips: DataFrame) -> DataFrame:
    """Return the commits that are not reachable from any `commit_id` in `tips`."""
    marks = tips.selectExpr("commit_id AS node", "1 AS mark").distinct()
    unreachable = propagate_marks(
        build_commit_graph(commits), marks, from_children=True
    ).where("coalesce(mark, received) IS NULL")
    return unreachable.selectExpr("node AS commit_id", "scope AS repo_id")


def unpushed_commits(commits: DataFrame, refs: DataFrame) -> DataFrame:
    """Return each clone's commits that the origin lacks. Only those commits are indexed and joined to sites."""
    missing_at_origin = materialize(
        commits.join(
            _find_commits_unreachable_from(commits, refs.where(AT_ORIGIN)),
            "commit_id",
            "left_semi",
        )
    )
    clone_refs = refs.where(f"NOT {AT_ORIGIN}")
    index = build_ancestry_index(missing_at_origin, clone_refs)
    cells = (
        index.cells_reached(clone_refs, "commit_id")
        .select("site", "tree", "cell")
        .distinct()
    )
    return (
        index.in_cells(cells)
        .selectExpr("site", "node AS commit_id", "scope AS repo_id")
        .distinct()
    )


def unreachable_commits(
    commits: DataFrame, refs: DataFrame, grace_days: int
) -> DataFrame:
    """Return the commits reachable neither from a ref nor from a commit within `grace_days` of the latest one."""
    cutoff = commits.selectExpr(
        f"max(committed_at) - INTERVAL {int(grace_days)} DAYS"
    ).scalar()
    recent_commits = commits.where(F.col("committed_at") >= cutoff)
    return _find_commits_unreachable_from(
        commits, refs.select("commit_id").union(recent_commits.select("commit_id"))
    )


def find_surviving_ancestors(
    commits: DataFrame, retained_revisions: DataFrame
) -> DataFrame:
    """Rewrite parent pointers to skip the commits that have no revision in `retained_revisions`.

    A commit's `stand_in_id` is the nearest retained commit on its first-parent chain, including itself. A retained
    commit's new parents are the `stand_in_id`s of its old ones. If both are the same, it is no longer a merge.
    """
    revision_counts = retained_revisions.groupBy("commit_id").agg(
        F.count("*").alias("n_revisions")
    )
    marks = revision_counts.selectExpr("commit_id AS node", "commit_id AS mark")
    commit_mapping = materialize(
        propagate_marks(
            build_commit_graph(commits, follow_merges=False), marks
        ).selectExpr(
            "node AS commit_id",
            "scope AS repo_id",
            "coalesce(mark, received) AS stand_in_id",
            "IF(mark IS NULL, NULL, received) AS new_parent_id",
        )
    )
    merges = commits.select("commit_id", "merged_id").dropna().distinct()
    second_parents = commit_mapping.selectExpr(
        "commit_id AS merged_id", "stand_in_id AS _merged"
    )
    new_merged_sql = "IF(n_revisions IS NULL OR _merged <=> new_parent_id, NULL, _merged) AS new_merged_id"
    return (
        commit_mapping.join(revision_counts, "commit_id", "left")
        .join(
            salted_join(merges, second_parents, ["merged_id"], spread_by=["commit_id"]),
            "commit_id",
            "left",
        )
        .selectExpr(
            "commit_id",
            "repo_id",
            "n_revisions",
            "stand_in_id",
            "new_parent_id",
            new_merged_sql,
        )
        .fillna(0, "n_revisions")
    )
