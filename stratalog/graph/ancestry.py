"""A reachability index that answers ancestry queries without enumerating ancestors.

It uses interval labelling over a tree cover (Agrawal, Borgida and Jagadish, SIGMOD 1989). Each node is
assigned to one of its children, called its owner, and the resulting trees are numbered with parents first.
The nodes that a node transitively owns then form one contiguous span of positions, and the nodes reachable
from it form a short list of spans: roughly one per branch that was open at the time.

The owner is a child that leads to the deepest tip, with first-parent edges breaking ties. As a result, the
mainline's tree includes the branches merged into it, and a long-lived branch stays contiguous.

When two branches merge the same topic branches, the second needs one span per topic branch. Spans are therefore
computed only for the nodes that a job requests, and the rest of the index is linear in the size of the graph.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalog.functions.rows import union_by_name
from stratalog.functions.spans import (
    cells_containing,
    cells_covering,
    intersect_spans_sql,
)
from stratalog.graph import doubling, scopes, walks
from stratalog.operators.skew import LookupTable, get_latest_per_group
from stratalog.sources.workspace import WorkFolder, materialize, write_out

_SPAN_FIELDS = ("tree", "start", "position", "node", "depth")
_SPAN_DDL = ", ".join(f"{name} bigint" for name in _SPAN_FIELDS)
_SCHEMA = (
    f"scope bigint, {_SPAN_DDL}, tree_size bigint, spans array<struct<{_SPAN_DDL}>>"
)


class AncestryIndex:
    """Reachability index for a graph, built once and reused across queries.

    `nodes` has one row per node with its first-parent `depth`, its `tree`, its `position` among the
    `tree_size` nodes of that tree, and the `spans` reachable from it. A span runs from `start` to
    `position`, and all of it is reachable from the `node` at its end. If `tips` (a single-column DataFrame
    of nodes) is given, spans are computed only for those nodes.
    """

    def __init__(self, graph: DataFrame, tips: DataFrame | None = None):
        self._links = graph.selectExpr(
            "node", "explode(array(first, second)) AS up"
        ).where("up IS NOT NULL")
        if tips is None:
            graph = graph.withColumn("asked", F.lit(True))
        else:
            requested_tips = (
                tips.toDF("node").distinct().withColumn("asked", F.lit(True))
            )
            graph = graph.join(requested_tips, "node", "left").fillna(False, "asked")
        self.nodes = materialize(
            scopes.apply_by_scope(graph, _SCHEMA, walks.ancestry, _build_index_by_joins)
        )

    def with_spans(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Add the spans reachable from `node_col` as `output_col`. Missing nodes get an empty array.

        The index is materialized, so adaptive query execution can split partitions skewed by a hot node.
        """
        spans = self.nodes.select("node", "spans").toDF(node_col, output_col)
        return df.join(spans, node_col, "left").withColumn(
            output_col, F.expr(f"coalesce({output_col}, array())")
        )

    def cells_reached(self, tips: DataFrame, node_col: str) -> DataFrame:
        """Explode each tip into one row per reachable (`tree`, `cell`). The cells of a tip are disjoint."""
        spans = self.with_spans(tips, node_col, "_spans").select(
            *tips.columns, F.explode("_spans").alias("_span")
        )
        return spans.select(
            *tips.columns,
            "_span.tree",
            F.explode(cells_covering("_span.start", "_span.position")).alias("cell"),
        )

    def in_cells(self, cells: DataFrame, how: str = "inner") -> DataFrame:
        """Join each node to the rows of `cells` that contain it. Callers should aggregate `cells` first."""
        node_cells = self.nodes.drop("spans").withColumn(
            "cell", F.explode(cells_containing("position", "tree_size"))
        )
        return LookupTable(cells).join_from(
            node_cells, ["tree", "cell"], spread_by=["node"], how=how
        )

    def best_common_ancestors(
        self, pairs: DataFrame, ours_col: str, theirs_col: str
    ) -> DataFrame:
        """Add the merge bases of each pair of tips as a sorted `bases` array. Rows of `pairs` must be distinct.

        A merge base is a common ancestor with no child that is also a common ancestor. Only the end of a common
        span can qualify, and it always does if there is just one span. Otherwise, a sweep over the spans finds
        which of the candidates' children they contain.
        """
        pair_spans = self.with_spans(
            self.with_spans(pairs, ours_col, "_ours"), theirs_col, "_theirs"
        )
        common = pair_spans.select(
            *pairs.columns,
            F.expr(intersect_spans_sql("_ours", "_theirs")).alias("_common"),
        )
        spans = materialize(
            common.selectExpr(
                *pairs.columns, "size(_common) AS _n", "inline_outer(_common)"
            )
        )
        child_positions = self._links.join(self.nodes, "node").selectExpr(
            "up AS node", "tree", "position AS start"
        )
        children = (
            spans.where("_n > 1")
            .select(*pairs.columns, "node")
            .join(child_positions, "node")
        )
        sweep_window = Window.partitionBy(*pairs.columns, "tree").orderBy("start")
        is_common_child = F.isnull("position") & (
            F.col("start") <= F.max("position").over(sweep_window)
        )
        return (
            union_by_name(spans, children)
            .repartition(*pairs.columns)
            .withColumn("_outranked", F.when(is_common_child, F.col("node")))
            .groupBy(*pairs.columns)
            .agg(
                F.expr(
                    "sort_array(array_except(collect_set(node), collect_set(_outranked))) AS bases"
                )
            )
        )


def _build_index_by_joins(graph: DataFrame) -> DataFrame:
    nodes, edges = doubling.get_nodes_and_edges(graph)
    tips = nodes.where("asked").select("node")
    nodes = doubling.compute_first_parent_depths(nodes, edges).select(
        "node", "near", "near.scope", "depth"
    )
    child_edges = edges.selectExpr("up AS node", "node AS up", "is_first")
    deepest_tips = doubling.best_paths(
        nodes, child_edges, "struct(depth, root)"
    ).withColumnRenamed("node", "up")
    owner_candidates = child_edges.join(deepest_tips, "up")
    owners = write_out(
        get_latest_per_group(
            owner_candidates, ["node"], ["score", "is_first", "up"]
        ).select("node", "up")
    )
    positions = write_out(
        _compute_tree_positions(nodes, owners).join(nodes.drop("near"), "node")
    )
    tree_sizes = LookupTable(
        positions.where("node = tree").selectExpr("tree", "position + 1 AS tree_size")
    )
    positions = write_out(tree_sizes.join_from(positions, ["tree"], spread_by=["node"]))
    non_tree_edges = child_edges.join(owners, ["node", "up"], "left_anti")
    index_df = positions.join(
        _compute_reachable_spans(positions, non_tree_edges, tips), "node", "left"
    )
    return index_df.withColumn("spans", F.expr("coalesce(spans, array())"))


def _compute_tree_positions(nodes: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute each node's `tree`, `start` and `position` by list ranking over an Euler tour.

    The tour has an enter and an exit event for every node, and each event points to its predecessor. The number
    of exits before a node's enter event is its `start`, and the number before its exit event is its `position`.
    """
    siblings = owners.withColumn(
        "_elder", F.lag("node").over(Window.partitionBy("up").orderBy("node"))
    )
    last_owned = (
        owners.groupBy(F.col("up").alias("_owner"))
        .agg(F.max("node"))
        .toDF("node", "_youngest")
    )

    def event_sql(node_col: str, is_exit: bool) -> str:
        return f"IF({node_col} IS NULL, NULL, struct({node_col} AS id, {is_exit} AS leaving))"

    tour_events_sql = f"""stack(2,
        {event_sql("node", is_exit=False)}, coalesce({event_sql("_elder", is_exit=True)}, {event_sql("up", is_exit=False)}),
        {event_sql("node", is_exit=True)}, coalesce({event_sql("_youngest", is_exit=True)}, {event_sql("node", is_exit=False)}))"""
    tree_nodes = nodes.join(siblings, "node", "left").join(last_owned, "node", "left")
    tour_events = tree_nodes.selectExpr("near", f"{tour_events_sql} AS (node, up)")
    return (
        doubling.climb(tour_events.selectExpr("*", "bigint(up.leaving) AS passed"))
        .selectExpr("node.id AS node", "root.id AS tree", "passed")
        .groupBy("node", "tree")
        .agg(F.min("passed").alias("start"), F.max("passed").alias("position"))
    )


def _compute_reachable_spans(
    positions: DataFrame, non_tree_edges: DataFrame, tips: DataFrame
) -> DataFrame:
    """Compute the `spans` reachable from each tip. `non_tree_edges` link a `node` to a non-owner child `up`.

    Each cell is mapped to the spans outside it that its non-tree edges lead to. Starting from a tip's own span,
    each iteration adds the spans mapped to the cells of the newly found ones, until a fixed point is reached.
    This takes one iteration per consecutive span boundary crossed.
    """
    own_spans = positions.select("node", F.struct(*_SPAN_FIELDS).alias("span"))
    outgoing_edges = (
        non_tree_edges.join(own_spans, "node")
        .select(F.col("up").alias("node"), "span")
        .join(positions, "node")
        .withColumn("cell", F.explode(cells_containing("position", "tree_size")))
        .withColumn("_around_target", cells_containing("span.position", "tree_size"))
        .where("span.tree <> tree OR NOT array_contains(_around_target, cell)")
    )
    cell = F.explode(cells_covering("span.start", "span.position")).alias("cell")
    span_window = Window.partitionBy("node", "span.tree").orderBy(
        "span.start", F.desc("span.position"), "_new"
    )
    max_prev_end = F.max("span.position").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with WorkFolder(positions.sparkSession, "spans") as work_dir:
        cell_targets = work_dir.write_out(
            outgoing_edges.select("tree", "cell", "span").distinct()
        )
        reached = work_dir.write_out(
            own_spans.join(tips, "node").withColumn("_new", F.lit(True))
        )
        while not reached.where("_new").isEmpty():
            discovered = (
                reached.where("_new")
                .select("node", "span.tree", cell)
                .join(cell_targets, ["tree", "cell"])
            )
            spans = reached.withColumn("_new", F.lit(False)).union(
                discovered.selectExpr("node", "span", "true")
            )
            maximal_spans = spans.withColumn("_covered", max_prev_end).where(
                "span.position > coalesce(_covered, -1)"
            )
            reached = work_dir.write_out(maximal_spans.drop("_covered"))
            work_dir.keep_only(cell_targets, reached)
        return write_out(
            reached.groupBy("node").agg(
                F.sort_array(F.collect_list("span")).alias("spans")
            )
        )
