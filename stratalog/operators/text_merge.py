"""Line-based three-way merge of the file trees of two commits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalog.functions import texts
from stratalog.functions.rows import union_by_name
from stratalog.graph.ancestry import AncestryIndex
from stratalog.operators.commits import (
    IS_BRANCH,
    build_ancestry_index,
    pair_branches_with_main,
)
from stratalog.operators.renames import (
    closest_sources,
    find_similarity_candidates,
    sort_lines_by_frequency,
)
from stratalog.operators.skew import LookupTable, get_first_per_group
from stratalog.operators.trees import TreeResolver, get_file_contents
from stratalog.sources.workspace import write_out

_MERGE = ["main_id", "tip_id"]


def text_merge(
    commits: DataFrame,
    revisions: DataFrame,
    refs: DataFrame,
    move_threshold: float = 0.5,
) -> DataFrame:
    """Merge every branch into main, returning one row per branch and file that it changed since a merge base.

    The `outcome` is one of:

    - `same`: main already has the change;
    - `taken` or `deleted`: main did not modify the file, so the branch's change applies;
    - `merged`: both sides edited the text, in different regions;
    - `conflict`: both sides edited the same region. `merged_text` marks each such region, from the line in
      `conflict_starts` to the one in `conflict_ends`;
    - `delete_conflict`: one side deleted a file that the other edited. The edited text is kept;
    - `binary_conflict`: both sides changed a file that has no text on at least one side;
    - `base_conflict`: the file merges cleanly against some of the `base_ids`, but not to the same text against all;
    - `missing_commit`: the head commit of the branch or of main is missing. Such a branch has one row, without a path.

    If one side renamed a file since the deepest base and the other edited it, the edit is applied at the new path and
    `moved_from` holds the old path. Unrelated histories have no base and merge against an empty tree. Branches that
    point to the same commit, as is common across clones, are merged only once.
    """
    index = build_ancestry_index(commits, refs.where(IS_BRANCH))
    resolver = TreeResolver(commits, revisions)
    branches = LookupTable(
        pair_branches_with_main(refs).withColumnRenamed("commit_id", "tip_id")
    )
    pairs = valid_pairs = branches.rows.select(*_MERGE).distinct()
    for commit_col in _MERGE:
        valid_pairs = valid_pairs.join(
            index.nodes.select(F.col("node").alias(commit_col)), commit_col, "left_semi"
        )
    merges = write_out(
        index.best_common_ancestors(valid_pairs, *_MERGE).withColumnRenamed(
            "bases", "base_ids"
        )
    )
    paths = _get_paths_per_base(merges, index, resolver)
    contents = get_file_contents(revisions)
    merge_inputs = write_out(
        resolver.side_by_side(
            paths, contents, _base="base_id", _ours="main_id", _theirs="tip_id"
        )
    )
    base_results = _merge_files(
        _follow_renames(merge_inputs, resolver, contents, move_threshold)
    )
    missing = pairs.join(merges, _MERGE, "left_anti").withColumn(
        "outcome", F.lit("missing_commit")
    )
    merged = union_by_name(_reconcile_base_results(base_results, merges), missing)
    branch_results = branches.join_from(merged, _MERGE, spread_by=["file_path"])
    return branch_results.select("ref_id", "repo_id", *merged.columns).drop(*_MERGE)


def _get_paths_per_base(
    merges: DataFrame, index: AncestryIndex, resolver: TreeResolver
) -> DataFrame:
    """Return the file paths of each merge, once for every base in which their content may be distinct.

    Bases are ranked by `_turn`, deepest first. Each is diffed only against the previous base, and the first against
    the tip, so the cost scales with the differences between bases rather than with bases times files.
    """
    depths = index.nodes.selectExpr("node AS base_id", "depth")
    bases = merges.select(*_MERGE, F.explode_outer("base_ids").alias("base_id")).join(
        depths, "base_id", "left"
    )
    base_window = Window.partitionBy(*_MERGE).orderBy(
        F.desc("depth"), F.desc("base_id")
    )
    window_columns = {
        "_turn": F.row_number().over(base_window),
        "_deepest": F.first("base_id").over(base_window),
        "_before": F.coalesce(F.lag("base_id").over(base_window), "tip_id"),
    }
    changed_paths = resolver.paths_between(
        bases.withColumns(window_columns).drop("depth"), "base_id", "_before"
    )
    include_deepest_sql = "stack(2, base_id, _turn, _deepest, 1) AS (base_id, _turn)"
    return changed_paths.selectExpr(
        *_MERGE, "file_path", include_deepest_sql
    ).distinct()


def _follow_renames(
    merge_inputs: DataFrame,
    resolver: TreeResolver,
    contents: DataFrame,
    threshold: float,
) -> DataFrame:
    """Align the three sides of each renamed and edited file at its new path, unless the editing side uses that path."""
    deepest = merge_inputs.where("_turn = 1")
    one_side_only = "(_ours IS NULL) <> (_theirs IS NULL)"
    conflicts = deepest.where(
        f"_base IS NOT NULL AND {one_side_only} AND coalesce(_ours, _theirs) <> _base"
    )
    conflicts = conflicts.withColumn(
        "_mover", F.expr("IF(_ours IS NULL, main_id, tip_id)")
    )
    renames = _detect_renames(
        conflicts.select("base_id", "_mover", "file_path").distinct(),
        resolver,
        contents,
        threshold,
    )
    occupied = deepest.where("_ours IS NOT NULL AND _theirs IS NOT NULL").selectExpr(
        *_MERGE, "file_path AS new_path"
    )
    renamed = conflicts.join(
        renames, ["base_id", "_mover", "file_path"]
    ).withColumnRenamed("file_path", "moved_from")
    valid_renames = write_out(renamed.join(occupied, occupied.columns, "left_anti"))
    rename_paths = valid_renames.selectExpr(
        *_MERGE,
        "explode(array(moved_from, new_path)) AS file_path",
        "moved_from",
        "new_path",
        *[f"coalesce({side}, _moved) AS {side}" for side in ("_ours", "_theirs")],
    )
    file_keys = [*_MERGE, "file_path"]
    at_new_path = (
        merge_inputs.where("_base IS NOT NULL")
        .select(*file_keys, "_turn", "_base")
        .join(rename_paths, file_keys)
    )
    # Delete the old path if the branch renamed the file. Otherwise main has already removed it.
    deleted = valid_renames.where("_theirs IS NULL").withColumn("_ours", F.col("_base"))
    return union_by_name(
        merge_inputs.join(rename_paths, file_keys, "left_anti"),
        at_new_path.withColumn("file_path", F.col("new_path")),
        deleted.selectExpr(
            *_MERGE, "moved_from AS file_path", "_turn", "_base", "_ours"
        ),
    )


def _find_rename_candidate_paths(
    removed: DataFrame, resolver: TreeResolver, contents: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate rename targets of the removed files, and their competing sources, per `base_id` and `_mover`.

    Main differs from each of its many bases in a large share of its files. Its changes are therefore read once for
    all bases, and only the few that can affect rename detection are listed for each.
    """
    changed = resolver.changed_since_any(
        removed.selectExpr("base_id", "_mover AS commit_id").distinct()
    )
    with_texts = changed.join(contents, "revision_id").selectExpr(
        *changed.columns, "content.text AS file_text"
    )
    files = sort_lines_by_frequency(with_texts)
    base_revisions = resolver.look_up(removed.withColumn("commit_id", F.col("base_id")))
    query_files = base_revisions.selectExpr(
        "base_id", "_mover AS commit_id", "revision_id"
    )
    query_files = write_out(query_files.join(files, ["commit_id", "revision_id"]))
    targets = find_similarity_candidates(
        query_files, files.where("is_present"), "base_id", threshold
    )
    sources = find_similarity_candidates(
        targets, files.where("NOT is_present"), "base_id", threshold
    )
    return (
        union_by_name(targets, sources)
        .selectExpr("base_id", "commit_id AS _mover", "file_path")
        .distinct()
    )


def _detect_renames(
    removed: DataFrame, resolver: TreeResolver, contents: DataFrame, threshold: float
) -> DataFrame:
    """Return the best match's `new_path` and `_moved` content for files removed between `base_id` and `_mover`."""
    removed = write_out(removed)
    pair_keys = ["base_id", "_mover"]
    commit_pairs = write_out(
        removed.select(*pair_keys)
        .distinct()
        .withColumn("_step", F.monotonically_increasing_id())
    )
    paths = _find_rename_candidate_paths(removed, resolver, contents, threshold).join(
        commit_pairs, pair_keys
    )
    files = resolver.side_by_side(
        paths, contents, _old="base_id", _moved="_mover"
    ).where("_old IS NULL OR _moved IS NULL")
    # Assign IDs in sorted order so that ties between equally similar sources are broken by path.
    numbered = files.orderBy("_step", "file_path").withColumn(
        "revision_id", F.monotonically_increasing_id()
    )
    files = write_out(numbered.withColumnRenamed("_step", "commit_id"))
    deleted = files.selectExpr("*", "_old.text AS old_text")
    added = files.selectExpr("*", "_moved.text AS file_text")
    sources = closest_sources(deleted, added, threshold)
    best_matches = get_first_per_group(
        sources, ["commit_id", "old_path"], F.desc("similarity"), "new_path"
    ).join(files, "revision_id")
    return best_matches.selectExpr(
        "base_id", "_mover", "old_path AS file_path", "new_path", "_moved"
    )


def _merge_files(merge_inputs: DataFrame) -> DataFrame:
    """Add the `_result` of merging against one base, and its `_verdict`: a digest of the final file, or "conflict"."""
    file_level_outcome = F.expr(
        """CASE WHEN _theirs <=> _base AND moved_from IS NULL THEN 'unchanged'
                                WHEN _ours <=> _theirs AND moved_from IS NULL THEN 'same'
                                WHEN _ours <=> _base THEN IF(_theirs IS NULL, 'deleted', 'taken')
                                WHEN _ours IS NULL OR _theirs IS NULL THEN 'delete_conflict'
                                WHEN _ours.text IS NULL OR _theirs.text IS NULL THEN 'binary_conflict' END"""
    )
    result = F.expr("""struct(
        coalesce(_settled, IF(size(_merge.starts) > 0, 'conflict', 'merged')) AS outcome,
        CASE WHEN _settled IS NULL THEN _merge.text
             WHEN _settled = 'delete_conflict' THEN coalesce(_theirs.text, _ours.text)
             WHEN _settled <> 'binary_conflict' THEN _theirs.text END AS merged_text,
        _merge.starts, _merge.ends, moved_from)""")
    chosen_side = "IF(_settled = 'unchanged', _ours, _theirs)"
    text = f"IF(_settled IS NULL, _merge.text, {chosen_side}.text)"
    binary_id = f"{chosen_side}.binary_id"
    digest = f"coalesce(sha2({text}, 256), string({binary_id}), 'absent')"
    unresolved_texts = [
        F.expr(f"IF(_settled IS NULL, {side}.text, NULL)")
        for side in ("_base", "_ours", "_theirs")
    ]
    return (
        merge_inputs.withColumn("_settled", file_level_outcome)
        .withColumn("_merge", texts.merged(*unresolved_texts))
        .withColumn("_result", result)
        .withColumn(
            "_verdict",
            F.expr(f"IF(_result.outcome LIKE '%conflict', 'conflict', {digest})"),
        )
    )


def _reconcile_base_results(base_results: DataFrame, merges: DataFrame) -> DataFrame:
    """Reduce the per-base results to one row per merge and changed file.

    If all bases agree, use the result against the deepest base that the file differs from. Otherwise report a
    `base_conflict`.
    """
    return (
        base_results.groupBy(*_MERGE, "file_path")
        .agg(
            F.expr(
                "min_by(_result, _turn) FILTER (WHERE _result.outcome <> 'unchanged') AS _result"
            ),
            F.expr("min(_verdict) = max(_verdict) AS _agreed"),
        )
        .where("_result IS NOT NULL")
        .join(merges, _MERGE)
        .withColumn("_result", F.expr("IF(_agreed, _result, NULL)"))
        .selectExpr(
            *_MERGE,
            "file_path",
            "base_ids",
            "coalesce(_result.outcome, 'base_conflict') AS outcome",
            "_result.merged_text",
            "bigint(coalesce(array_size(_result.starts), 0)) AS n_conflicts",
            "coalesce(_result.starts, array()) AS conflict_starts",
            "coalesce(_result.ends, array()) AS conflict_ends",
            "_result.moved_from",
        )
    )
