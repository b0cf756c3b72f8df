"""Pointer doubling for traversing chains of any length in graphs too large for a single task.

Every node of a repository may point to the same root, so joins on roots are salted to avoid skew. Intermediate
tables written during iteration are deleted, and only the final result stays on disk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.graph import walks
from stratalog.operators.skew import get_latest_per_group, salted_join
from stratalog.sources.workspace import WorkFolder, write_out


def get_nodes_and_edges(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated rows of a graph and its edges (`node`, `up`, `is_first`) to parents that exist."""
    nodes = write_out(graph.distinct().withColumn("near", F.struct("scope", "near")))
    edges = nodes.selectExpr(
        "node", "stack(2, first, true, second, false) AS (up, is_first)"
    )
    return nodes, write_out(
        edges.join(nodes.selectExpr("node AS up"), "up", "left_semi")
    )


def climb(pointers: DataFrame) -> DataFrame:
    """Follow `up` from each `node` to its `root`, summing all other columns except `near` over the edges taken.

    `up` must be null for a root and reference an existing node otherwise.
    """
    with WorkFolder(pointers.sparkSession, "climb") as work_dir:
        return write_out(_find_roots(work_dir, pointers))


def _find_roots(work_dir: WorkFolder, pointers: DataFrame) -> DataFrame:
    sum_cols = [name for name in pointers.columns if name not in ("node", "up", "near")]
    initial_sums = [f"IF(up IS NULL, 0L, {name}) AS {name}" for name in sum_cols]
    state = pointers.selectExpr(
        "node",
        "near",
        "coalesce(up, node) AS root",
        "up IS NULL AS done",
        *initial_sums,
    )
    return _resolve_pointers(work_dir, state, sum_cols).drop("done")


def _resolve_pointers(
    work_dir: WorkFolder,
    state: DataFrame,
    sum_cols: list[str],
    prev_count: int | None = None,
) -> DataFrame:
    """Advance every `root` pointer until it is `done`.

    Each task first compresses the paths that stay within a bounded chunk of nearby rows. The nodes that are
    still pointed to form a smaller forest, which is resolved recursively at twice the stride. This takes two
    or three levels if `near` gives reasonable locality, and O(log depth) levels if it gives none.
    """
    partitioned = state.repartitionByRange("near", "node").sortWithinPartitions("near")
    keyed = partitioned.selectExpr(
        "*", "string(node) AS _node", "string(root) AS _root"
    )
    state = work_dir.write_out(
        keyed.mapInArrow(
            lambda batches: walks.compress_paths(batches, sum_cols), state.schema
        )
    )
    unresolved = state.where("NOT done")
    unresolved_count = unresolved.count()
    if not unresolved_count:
        return state
    if unresolved_count == prev_count:
        raise ValueError("the parent links form a cycle")
    targets = state.join(
        unresolved.selectExpr("root AS node").distinct(), "node", "left_semi"
    )
    return _jump_pointers(
        work_dir,
        state,
        _resolve_pointers(
            work_dir,
            _jump_pointers(work_dir, targets, state, sum_cols),
            sum_cols,
            unresolved_count,
        ),
        sum_cols,
    )


def _jump_pointers(
    work_dir: WorkFolder, state: DataFrame, targets: DataFrame, sum_cols: list[str]
) -> DataFrame:
    """Run one pointer-jumping step, replacing each unresolved node's pointer with its target's pointer."""
    targets = targets.selectExpr(
        "node AS root", *[f"{name} AS _{name}" for name in ("root", "done", *sum_cols)]
    )
    advanced = salted_join(
        state.where("NOT done"), targets, ["root"], spread_by=["node"]
    )
    advanced = advanced.selectExpr(
        "node", "near", "_root", "_done", *[f"{name} + _{name}" for name in sum_cols]
    )
    return work_dir.write_out(state.where("done").union(advanced))


def compute_first_parent_depths(
    nodes: DataFrame, edges: DataFrame, *sum_exprs: str
) -> DataFrame:
    """Compute each node's first-parent `root` and `depth`, and sum any `sum_exprs` along that path."""
    return climb(
        nodes.join(edges.where("is_first"), "node", "left").selectExpr(
            "node", "up", "near", "1 AS depth", *sum_exprs
        )
    )


def best_paths(nodes: DataFrame, edges: DataFrame, score_expr: str) -> DataFrame:
    """Compute each node's maximum `score` over all paths along `edges` from that node to a sink.

    `score_expr` is a SQL expression over the path's `length`, its last node `root`, and that node's columns in
    `nodes`. This uses policy iteration: each node selects one edge, the selected edges are followed as in `climb`,
    and all nodes with a higher-scoring neighbour switch simultaneously. The number of iterations depends on how
    deeply merges are nested rather than on the length of the history.
    """
    root_attrs = nodes.drop("near").withColumnRenamed("node", "root")
    policy = get_latest_per_group(edges, ["node"], ["is_first", "up"]).select(
        "node", "up"
    )
    with WorkFolder(nodes.sparkSession, "best-paths") as work_dir:
        while True:
            pointers = (
                nodes.select("node", "near")
                .join(policy, "node", "left")
                .withColumn("length", F.lit(1))
            )
            paths = salted_join(
                _find_roots(work_dir, pointers),
                root_attrs,
                ["root"],
                spread_by=["node"],
            )
            scores = paths.selectExpr("node", f"{score_expr} AS score")
            candidates = edges.join(scores.withColumnRenamed("node", "up"), "up")
            candidates = candidates.join(
                policy.withColumn("_picked", F.lit(True)), ["node", "up"], "left"
            )
            best_edges = work_dir.write_out(
                get_latest_per_group(candidates, ["node"], ["score", "_picked", "up"])
            )
            if best_edges.where("_picked IS NULL").isEmpty():
                return write_out(scores)
            work_dir.keep_only(best_edges)
            policy = best_edges.select("node", "up")
