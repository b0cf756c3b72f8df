"""Generation numbers and first-parent depths for the nodes of a history graph."""

from pyspark.sql import DataFrame

from stratalog.graph import doubling, scopes, walks

_SCHEMA = "node bigint, scope bigint, generation bigint, root bigint, depth bigint, distance bigint"


def compute_depths(graph: DataFrame) -> DataFrame:
    """Compute depth metrics for every node. `graph` must also have the `weight` of each first-parent edge.

    `generation` is 1 for a node without parents, and otherwise the maximum parent generation plus one. Following
    only first parents leads to `root` over `depth` edges, whose weights sum to `distance`.
    """
    return scopes.apply_by_scope(graph, _SCHEMA, walks.depths, _compute_depths_by_joins)


def _compute_depths_by_joins(graph: DataFrame) -> DataFrame:
    nodes, edges = doubling.get_nodes_and_edges(graph)
    depths = doubling.compute_first_parent_depths(
        nodes, edges, "weight AS distance"
    ).selectExpr("*", "near.scope")
    if edges.where("NOT is_first").isEmpty():
        return depths.selectExpr("*", "depth + 1 AS generation")
    generations = doubling.best_paths(nodes, edges, "length + 1").withColumnRenamed(
        "score", "generation"
    )
    return depths.join(generations, "node")
