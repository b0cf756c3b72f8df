"""Reconstruct the file tree at any commit from per-commit revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions import texts
from stratalog.functions.rows import ColumnNames, infer_operation
from stratalog.functions.spans import cells_containing, cells_covering
from stratalog.graph.ancestry import AncestryIndex
from stratalog.operators.commits import build_commit_graph, pair_consecutive_releases
from stratalog.operators.patches import with_authors
from stratalog.operators.skew import LookupTable, narrow_to, salted_join
from stratalog.sources.workspace import materialize


class TreeResolver:
    """Resolves the revision of a file visible at a commit: the nearest one on its first-parent chain.

    In a first-parent ancestry index, a commit's chain consists of a few spans and thus a few dozen cells. The
    latest revision of every path is precomputed once per cell, and the deepest among a commit's cells
    wins. Chains are never expanded commit by commit, so the cost scales with the size of the result.
    """

    def __init__(self, commits: DataFrame, revisions: DataFrame):
        self._commits = commits
        self._revisions = revisions
        self._index = AncestryIndex(build_commit_graph(commits, follow_merges=False))
        commit_positions = self._index.nodes.selectExpr(
            "node AS commit_id", "tree", "position", "tree_size", "depth"
        )
        revision_metadata = revisions.selectExpr(
            "commit_id",
            "file_path",
            "revision_id",
            "_op <> 'delete' AS is_live",
            "bigint(octet_length(file_text)) AS n_bytes",
        )
        indexed_revisions = salted_join(
            revision_metadata,
            commit_positions,
            ["commit_id"],
            spread_by=["revision_id"],
        )
        cell_revisions = indexed_revisions.withColumn(
            "cell", F.explode(cells_containing("position", "tree_size"))
        )
        self._cells = materialize(
            _get_nearest_revisions(cell_revisions, "tree", "cell", "file_path")
        )

    def _revisions_in(self, cells: DataFrame) -> DataFrame:
        """Join cells to their revisions. The join fans out, so it is distributed by path to balance even hot cells."""
        return LookupTable(cells).join_from(
            self._cells, ["tree", "cell"], spread_by=["file_path"]
        )

    def checkout(self, df: DataFrame) -> DataFrame:
        """Expand distinct rows to one per file at their `commit_id`, with `file_path`, `revision_id` and `n_bytes`."""
        candidates = self._revisions_in(self._index.cells_reached(df, "commit_id"))
        return (
            _get_nearest_revisions(candidates, *df.columns, "file_path")
            .where("is_live")
            .drop("depth", "is_live")
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add `revision_id` to distinct rows, dropping those whose `file_path` does not exist at their `commit_id`."""
        candidates = self._with_cells(df).join(
            self._cells, ["tree", "cell", "file_path"]
        )
        return (
            _get_nearest_revisions(candidates, *df.columns)
            .where("is_live")
            .select(*df.columns, "revision_id")
        )

    def _with_cells(self, files: DataFrame) -> DataFrame:
        """Join files to their commit's cells, computed once per commit. Distribute by path to handle hot commits."""
        files = materialize(files)
        cells = self._index.cells_reached(
            files.select("commit_id").distinct(), "commit_id"
        )
        return LookupTable(cells).join_from(
            files, ["commit_id"], spread_by=["file_path"]
        )

    def changed_since_any(self, pairs: DataFrame) -> DataFrame:
        """Return the revisions of files that may differ between a `commit_id` and any `base_id` paired with it.

        A file that `is_present` at the commit gets the revision visible there. Any other file gets at least all
        revisions visible at the bases. Each is listed once per commit, regardless of the number of bases.
        """
        paths = materialize(
            self.paths_between(pairs, "base_id", "commit_id", per=["commit_id"])
        )
        present = materialize(self.look_up(paths))
        cells = materialize(
            self._index.cells_reached(pairs, "base_id")
            .select("commit_id", "tree", "cell")
            .distinct()
        )
        base_trees = LookupTable(cells.select("commit_id", "tree").distinct())
        absent = (
            base_trees.join_from(
                paths.join(present, paths.columns, "left_anti"),
                ["commit_id"],
                spread_by=["file_path"],
            )
            .join(self._cells.where("is_live"), ["tree", "file_path"])
            .join(cells, cells.columns, "left_semi")
            .select(*present.columns)
            .distinct()
        )
        return present.withColumn("is_present", F.lit(True)).union(
            absent.withColumn("is_present", F.lit(False))
        )

    def count_showing(self, refs: DataFrame) -> DataFrame:
        """For each live `revision_id` on a ref's first-parent chain, count the refs where it is visible as `n_refs`.

        No checkout is needed. The count is the number of refs whose chain contains the revision's commit, minus those
        whose chain also contains a revision that supersedes it.
        """
        cell_counts = (
            self._index.cells_reached(refs.select("commit_id"), "commit_id")
            .groupBy("tree", "cell")
            .count()
        )
        ref_counts = (
            self._index.in_cells(cell_counts)
            .groupBy(F.col("node").alias("commit_id"))
            .agg(F.sum("count").alias("_n"))
        )
        ref_counts = ref_counts.join(
            self._commits.select("commit_id", "parent_id").distinct(), "commit_id"
        )
        revisions = self._revisions.selectExpr(
            "commit_id", "file_path", "revision_id AS _newer"
        )
        revision_counts = materialize(
            salted_join(revisions, ref_counts, ["commit_id"], spread_by=["_newer"])
        )
        superseded = self.look_up(
            revision_counts.selectExpr(
                "parent_id AS commit_id", "file_path", "_newer", "_n"
            ).dropna()
        )
        deltas = revision_counts.selectExpr("_newer AS revision_id", "_n").union(
            superseded.selectExpr("revision_id", "-_n")
        )
        return deltas.groupBy("revision_id").agg(F.sum("_n").alias("n_refs"))

    def paths_between(
        self, df: DataFrame, left_col: str, right_col: str, per: ColumnNames = ()
    ) -> DataFrame:
        """Expand distinct rows to one per `file_path` that may differ between the commits in the two given columns.

        These are the paths modified on one first-parent chain but not on the other. Every tree in this
        index is linear, and each chain covers a prefix of it. If `per` is given, only those columns are
        kept, and paths are deduplicated within each group.
        """
        chains = self._index.with_spans(
            self._index.with_spans(df, left_col, "_one"), right_col, "_other"
        )
        common_prefix_sql = "coalesce(get(filter(_rival, span -> span.tree = _span.tree), 0).position + 1, 0) AS _shared"
        divergent_cells = (
            chains.selectExpr(
                *df.columns, "stack(2, _one, _other, _other, _one) AS (_own, _rival)"
            )
            .withColumn("_span", F.explode("_own"))
            .selectExpr(*df.columns, "_span.tree", "_span.position", common_prefix_sql)
            .where("_shared <= position")
            .select(
                *df.columns,
                "tree",
                F.explode(cells_covering("_shared", "position")).alias("cell"),
            )
        )
        cells = (
            divergent_cells.select(*per, "tree", "cell").distinct()
            if per
            else divergent_cells
        )
        return (
            self._revisions_in(cells)
            .select(*(per or df.columns), "file_path")
            .distinct()
        )

    def side_by_side(
        self, df: DataFrame, contents: DataFrame, **commit_cols: str
    ) -> DataFrame:
        """For distinct rows with a `file_path`, add the file's `content` at each of the named commit columns.

        `contents` has one `content` per `revision_id`. An added column is null where its commit lacks the file,
        and rows whose file exists in none of the commits are dropped.
        """
        stack_args = ", ".join(
            f"'{side}', {commit_col}" for side, commit_col in commit_cols.items()
        )
        requests = df.selectExpr(
            "*", f"stack({len(commit_cols)}, {stack_args}) AS (_side, commit_id)"
        )
        return (
            self.look_up(requests.where("commit_id IS NOT NULL"))
            .join(contents, "revision_id")
            .groupBy(*df.columns)
            .agg(
                *[
                    F.expr(f"first(content) FILTER (WHERE _side = '{side}')").alias(
                        side
                    )
                    for side in commit_cols
                ]
            )
        )


def _get_nearest_revisions(revisions: DataFrame, *group_keys: str) -> DataFrame:
    aggregates = [
        F.expr(f"max_by({name}, depth) AS {name}")
        for name in ("revision_id", "is_live", "n_bytes")
    ]
    return revisions.groupBy(*group_keys).agg(
        F.max("depth").alias("depth"), *aggregates
    )


def get_file_contents(revisions: DataFrame) -> DataFrame:
    """Return a `content` struct per revision. Files without text can only be compared by revision ID."""
    content = "struct(file_text AS text, IF(file_text IS NULL, revision_id, NULL) AS binary_id) AS content"
    return revisions.selectExpr("revision_id", content)


def checkout_refs(
    commits: DataFrame, revisions: DataFrame, refs: DataFrame
) -> DataFrame:
    """Return the files at every ref, each with its visible revision and its size in bytes."""
    return (
        TreeResolver(commits, revisions)
        .checkout(refs.select("ref_id", "commit_id"))
        .drop("commit_id")
    )


def release_diffs(
    commits: DataFrame, revisions: DataFrame, refs: DataFrame
) -> DataFrame:
    """Return the files that each release changed since the previous release, with the lines removed and added.

    See `pair_consecutive_releases` for how the previous release is chosen. A release without a `previous_ref_id` is
    compared with an empty tree.
    """
    pairs = materialize(pair_consecutive_releases(commits, refs))
    resolver = TreeResolver(commits, revisions)
    paths = resolver.paths_between(pairs, "old_id", "new_id")
    return (
        resolver.side_by_side(
            paths, get_file_contents(revisions), _old="old_id", _new="new_id"
        )
        .where("NOT _old <=> _new")
        .withColumns(
            {
                "_op": infer_operation("_old", "_new"),
                "_patch": texts.compute_patch("_old.text", "_new.text"),
            }
        )
        .selectExpr(
            "ref_id",
            "previous_ref_id",
            "file_path",
            "_op",
            *texts.patch_size_sql("_patch"),
        )
    )


def search_history(
    commits: DataFrame, revisions: DataFrame, refs: DataFrame, text: str
) -> DataFrame:
    """Return every line of any revision that contains `text`, with its author and how many refs it is visible in.

    A line `is_new` unless the prior revision also has it. Only matching lines are shuffled, never full texts.
    """
    # Deletes are not reported, but one that carries text may still be the prior revision of another.
    matches = materialize(
        revisions.where(F.col("file_text").contains(text))
        .select("*", F.posexplode(texts.lines("file_text")).alias("_index", "line"))
        .where(F.col("line").contains(text))
        .withColumn("line_no", F.col("_index") + 1)
        .drop("file_text")
    )
    prior_lines = matches.selectExpr(
        "revision_id AS prior_id", "line", "false AS is_new"
    ).distinct()
    lines = salted_join(
        matches.where("_op <> 'delete'"),
        prior_lines,
        ["prior_id", "line"],
        ["revision_id"],
        "left",
    )
    ref_counts = TreeResolver(
        commits, narrow_to(revisions, matches, ["repo_id", "file_path"])
    ).count_showing(refs)
    return (
        with_authors(lines, commits)
        .join(ref_counts, "revision_id", "left")
        .fillna({"is_new": True, "n_refs": 0})
        .select(
            "revision_id",
            "line_no",
            "line",
            "repo_id",
            "file_path",
            "commit_id",
            "author",
            "is_new",
            "n_refs",
        )
    )
