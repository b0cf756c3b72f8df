"""Mark propagation along the edges of a history graph, in linear space regardless of how many nodes are marked."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.graph import doubling, scopes, walks

_SCHEMA = "node bigint, scope bigint, mark bigint, received bigint"


def propagate_marks(
    graph: DataFrame, marks: DataFrame, from_children: bool = False
) -> DataFrame:
    """Return each node's own `mark` and the maximum mark `received` from its parents (children if `from_children`).

    `marks` must have at most one integer `mark` per `node`. A marked node propagates its own mark, and an unmarked
    node forwards the mark it received.
    """
    marked_graph = graph.join(
        marks.selectExpr("node", "bigint(mark) AS mark"), "node", "left"
    )
    local_solver, join_solver = (
        partial(solver, from_children=from_children)
        for solver in (walks.marks, _propagate_marks_by_joins)
    )
    return scopes.apply_by_scope(marked_graph, _SCHEMA, local_solver, join_solver)


def _propagate_marks_by_joins(graph: DataFrame, from_children: bool) -> DataFrame:
    nodes, edges = doubling.get_nodes_and_edges(graph)
    if from_children:
        edges = edges.selectExpr("up AS node", "node AS up", "is_first")
    unmarked_edges = edges.join(nodes.where("mark IS NULL"), "node", "left_semi")
    propagated = doubling.best_paths(
        nodes.select("node", "near", "mark"), unmarked_edges, "mark"
    ).toDF("up", "passed")
    received = (
        edges.join(propagated, "up")
        .groupBy("node")
        .agg(F.max("passed").alias("received"))
    )
    return nodes.join(received, "node", "left")
