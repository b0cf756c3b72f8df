"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog import settings
from stratalog.llm.scratch import ScratchSpace, Stored


def connected_components(scratch: ScratchSpace, edges: DataFrame) -> Stored:
    """Label each `node` with the minimum node id of its `component`. The minimum nodes themselves are omitted.

    `edges` has two columns of node ids. Each task first contracts its edges to star graphs. While the remaining edges
    exceed the per-task limit, every node is hooked to its minimum neighbour and the resulting trees are contracted.
    """
    max_edges = settings.MAX_TASK_NODES.get(edges.sparkSession)
    stars = scratch.write(_contract_to_stars(edges, max_edges))
    if stars.count <= max_edges:
        return scratch.write(_contract_to_stars(stars.rows.coalesce(1), max_edges))
    roots = _flatten_forest(
        scratch, stars.rows.groupBy("node").agg(F.min("component").alias("component"))
    )
    root_edges = with_component_label(
        with_component_label(stars.rows.toDF("one", "other"), roots, "one", "left"),
        roots,
        "other",
        "right",
    )
    root_labels = connected_components(
        scratch, root_edges.where("left != right").select("left", "right")
    )
    member_labels = with_component_label(
        roots.rows.toDF("member", "root"), root_labels, "root", "component"
    )
    return scratch.write(
        root_labels.rows.union(member_labels.select("member", "component"))
    )


def with_component_label(
    df: DataFrame, components: Stored, node_column: str, label: str
) -> DataFrame:
    """Add the component id of `node_column` as the column `label`. The join key may be heavily skewed."""
    labels = components.select(
        F.col("node").alias(node_column), F.col("component").alias(label)
    )
    joined = labels.join_from(
        df,
        [node_column],
        "left",
        spread_by=[name for name, dtype in df.dtypes if dtype == "bigint"],
    )
    return joined.withColumn(label, F.coalesce(label, node_column))


def _flatten_forest(scratch: ScratchSpace, forest: DataFrame) -> Stored:
    """Map every node of a forest to its root using pointer doubling."""
    pointers = scratch.write(forest)
    while True:
        grandparents = with_component_label(
            pointers.rows.toDF("child", "parent"), pointers, "parent", "component"
        )
        written = scratch.write(
            grandparents, moved=F.count_if(F.col("component") != F.col("parent"))
        )
        pointers = written.select(F.col("child").alias("node"), "component")
        if not written.totals["moved"]:
            return pointers


def _contract_to_stars(edges: DataFrame, max_edges: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer = []
        for batch in batches:
            edge_buffer.append(
                np.array([np.asarray(column) for column in batch.columns])
            )
            if sum(endpoints.shape[1] for endpoints in edge_buffer) > max_edges:
                yield _find_local_components(np.hstack(edge_buffer))
                edge_buffer = []
        if edge_buffer:
            yield _find_local_components(np.hstack(edge_buffer))

    return edges.mapInArrow(contract_partition, "node long, component long")


def _find_local_components(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[parents]
    return pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[parents][is_non_root]}
    )
