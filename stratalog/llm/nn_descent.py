"""Group near-duplicate embeddings with NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector keeps a list of its nearest known neighbours. Each pass compares a vector's neighbours with one
another, and also compares vectors that are close in a few new random-projection orderings, which seed the search and
help it escape local optima. Pairs that meet the similarity threshold are kept as links.

A neighbour list filled with links is saturated and may be missing further links. It is then extended to the vector's
whole cluster: its connected component over the links of saturated vectors. The cluster id represents those entries,
freeing the list's slots for vectors outside the cluster. Links within a cluster are counted exactly and never
materialised as pairs: those in its dense core follow from the triangle inequality, so only pairs involving the
non-core (rim) members are compared, tile by tile.

Once a pass finds almost no new links, recall is estimated against a brute-force search. Passes continue while it is
below the target. Both checks must also hold for unclustered vectors alone, so one large cluster cannot dominate them.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalog.functions.rows import union_by_name
from stratalog.llm.arrays import (
    flatten_lists,
    list_lengths,
    list_parent_indices,
    find_runs,
    slice_batches,
)
from stratalog.llm.components import connected_components, with_component_label
from stratalog.llm.scratch import ScratchSpace, Stored, store

_EDGE = "node long, neighbour long, cosine double"
_DIGEST = ("high", "low")
_ROWS_AT_ONCE = 256
_QUERIES_AT_ONCE = 1 << 14
_SETTLED_SHARE = 0.001
_CENTRE_SAMPLE = 64
_ROUNDING = 1e-9


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Each pass compares blocks of `run_length` vectors in each of `n_orders` random orderings.

    Recall estimation queries about `audit_size` vectors against all vectors, then samples more until `audit_linked`
    of them have a true link or none remain. `tile_size` bounds the number of vectors on each side of a tile.
    """

    list_size: int = 8
    n_orders: int = 6
    run_length: int = 512
    audit_size: int = 2048
    target_recall: float = 0.99
    max_passes: int = 20
    tile_size: int = 1024
    seed: int = 0
    audit_linked: int = 100


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.95,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Return `n_links`, `component_id`, `kept` and the estimated `recall` for each (`vec_id`, `embedding`) row.

    Rows are linked if the search finds that their double-precision cosine similarity is at least `threshold`.
    `component_id` is the minimum id in the connected component, and `kept` is true for the row with that id. Warns if
    recall is below the target.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match, nor do vectors of
    different dimensions. Duplicate rows match each other. Null ids sort last.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    is_valid = F.expr(f"{all_finite} AND exists(embedding, x -> x != 0)")
    digest_cols = [
        F.when(is_valid, F.xxhash64(F.lit(name), "embedding")).alias(name)
        for name in _DIGEST
    ]
    hashed = vectors.select(F.col("vec_id").cast("long"), "embedding", *digest_cols)
    aggregations = (
        F.first("embedding").alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("least"),
    )
    with ScratchSpace(vectors.sparkSession, "descent") as scratch:
        distinct_vectors = (
            hashed.dropna(subset=_DIGEST).groupBy(*_DIGEST).agg(*aggregations)
        )
        points = scratch.write(
            distinct_vectors.withColumn("node", F.monotonically_increasing_id())
        ).rows
        links, clusters, recall = _run_nn_descent(scratch, points, threshold, descent)
        link_counts = _count_links(
            scratch, points, links, clusters, threshold, descent.tile_size
        )
        members = with_component_label(
            points.drop("vector"), connected_components(scratch, links), "node", "group"
        )
        component_ids = scratch.write(
            members.groupBy("group").agg(F.min("least").alias("component_id"))
        )
        annotated = component_ids.join_from(
            members, ["group"], spread_by=["node"]
        ).join(link_counts, "node", "left")
        digest_stats = annotated.selectExpr(
            *_DIGEST, "copies - 1 + coalesce(n_links, 0) AS n_links", "component_id"
        )
        matched = store(digest_stats.where("n_links > 0"), "embedding-groups")
    component_id = F.coalesce("component_id", "vec_id")
    return matched.join_from(
        hashed.drop("embedding"), _DIGEST, "left", spread_by=["vec_id"]
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("recall"),
    )


def _run_nn_descent(
    scratch: ScratchSpace, points: DataFrame, threshold: float, descent: NNDescentConfig
) -> tuple[DataFrame, Stored, float]:
    """Return the links found (in both directions), the clusters of saturated vectors, and the estimated recall."""
    neighbour_lists = points.sparkSession.createDataFrame(
        [], f"{_EDGE}, is_new boolean"
    ).limit(0)
    links = neighbour_lists.select("node", "neighbour")
    n_links = 0
    clusters = Stored(links.toDF("node", "component"), count=0, n_bytes=0, totals={})
    vectors = points.select("node", "vector")
    is_link = F.col("cosine") >= threshold
    for pass_index in range(descent.max_passes):
        refined = _refine_neighbour_lists(
            scratch,
            with_component_label(vectors, clusters, "node", "cluster"),
            neighbour_lists,
            clusters,
            pass_index,
            descent,
        )
        stored_lists = scratch.write(
            refined, fresh=F.count_if(is_link & F.col("is_new"))
        )
        neighbour_lists = stored_lists.rows
        n_new_links = stored_lists.totals["fresh"]
        if n_new_links:
            updated_links = scratch.write(
                links.union(
                    _symmetrize_edges(
                        neighbour_lists.where(is_link).select("node", "neighbour")
                    )
                ).distinct()
            )
            links = updated_links.rows
            n_links = updated_links.count
            saturated = scratch.write(
                links.groupBy("node").count().where(F.col("count") >= descent.list_size)
            )
            clusters = connected_components(
                scratch,
                saturated.select("node").join_from(
                    links, ["node"], spread_by=["neighbour"]
                ),
            )
        scratch.keep_only(points, neighbour_lists, links, clusters.rows)
        has_converged = pass_index > 0 and n_new_links <= _SETTLED_SHARE * n_links
        if has_converged and n_new_links:
            new_links = neighbour_lists.where(is_link & F.col("is_new"))
            has_converged = _count_unclustered_edges(
                new_links, clusters
            ) <= _SETTLED_SHARE * _count_unclustered_edges(links, clusters)
        if has_converged or pass_index == descent.max_passes - 1:
            recall = _estimate_recall(
                scratch, vectors, links, clusters, threshold, descent
            )
            if recall >= descent.target_recall:
                return links, clusters, recall
    warnings.warn(
        f"recall is only {recall:.3f} after {descent.max_passes} passes", stacklevel=3
    )
    return links, clusters, recall


def _refine_neighbour_lists(
    scratch: ScratchSpace,
    members: DataFrame,
    neighbour_lists: DataFrame,
    clusters: Stored,
    number: int,
    descent: NNDescentConfig,
) -> DataFrame:
    """Update the neighbour lists with one pass. To enter a full list, a candidate must beat its lowest cosine (`floor`)."""
    cross_cluster_edges = _filter_cross_cluster_edges(neighbour_lists, clusters)
    min_cosines = cross_cluster_edges.groupBy("node").agg(
        F.when(F.count("*") >= descent.list_size, F.min("cosine")).alias("floor")
    )
    members = scratch.write(
        members.join(min_cosines, "node", "left").fillna({"floor": -2.0})
    ).rows
    candidates = _join_by_random_projection(members, number, descent).union(
        _join_neighbours(members, cross_cluster_edges, descent.list_size)
    )
    merged = union_by_name(
        cross_cluster_edges.withColumn("is_new", F.lit(False)),
        candidates.withColumn("is_new", F.lit(True)),
    )
    edges = (
        merged.groupBy("node", "neighbour")
        .agg(F.max("cosine"), F.min("is_new"))
        .toDF(*neighbour_lists.columns)
    )
    return _top_k_edges(edges, "node", descent.list_size)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return union_by_name(
        edges,
        edges.withColumns({"node": F.col("neighbour"), "neighbour": F.col("node")}),
    )


def _filter_cross_cluster_edges(edges: DataFrame, clusters: Stored) -> DataFrame:
    labelled = with_component_label(
        with_component_label(edges, clusters, "node", "own"),
        clusters,
        "neighbour",
        "other",
    )
    return labelled.where("own != other").select(edges.columns)


def _top_k_edges(edges: DataFrame, end: str, count: int) -> DataFrame:
    """Keep the top `count` edges by cosine per `end`. Spark also applies the limit before the shuffle, avoiding skew."""
    rank = F.row_number().over(
        Window.partitionBy(end).orderBy(F.desc("cosine"), "node", "neighbour")
    )
    return edges.withColumn("place", rank).where(F.col("place") <= count).drop("place")


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct `vector` dimension."""
    dims = list_lengths(rows["vector"])
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            flatten_lists(rows["vector"].take(indices))
            .astype(np.float64)
            .reshape(-1, dim)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _local_join(
    members: pa.RecordBatch, group: np.ndarray, list_size: int
) -> Iterator[pa.RecordBatch]:
    """Within each small group, yield each member's nearest neighbours from other clusters that would improve its list."""
    for indices, unit_vectors in _group_by_dimension(members):
        starts, sizes = find_runs(group[indices])
        valid_mask = np.arange(sizes.max()) < sizes[:, None]
        padded_indices = starts[:, None] + np.arange(sizes.max()) * valid_mask
        nodes, clusters, min_cosines = (
            np.asarray(members[name])[indices][padded_indices]
            for name in ("node", "cluster", "floor")
        )
        cosines = unit_vectors[padded_indices] @ unit_vectors[padded_indices].mT
        cosines[
            (clusters[:, :, None] == clusters[:, None, :]) | ~valid_mask[:, None, :]
        ] = -np.inf
        nearest = np.argpartition(cosines, -min(list_size, sizes.max()), axis=2)[
            :, :, -list_size:
        ]
        cosines = np.take_along_axis(cosines, nearest, axis=2)
        improved = np.nonzero(
            (cosines > min_cosines[:, :, None]) & valid_mask[:, :, None]
        )
        columns = (
            nodes[improved[:2]],
            nodes[improved[0], nearest[improved]],
            cosines[improved],
        )
        yield pa.record_batch(list(columns), ["node", "neighbour", "cosine"])


def _join_by_random_projection(
    members: DataFrame, number: int, descent: NNDescentConfig
) -> DataFrame:
    """Compare vectors that are close when sorted by their random-hyperplane LSH signatures."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, unit_vectors in _group_by_dimension(batch):
                for order_index in range(descent.n_orders):
                    hyperplanes = np.random.default_rng(
                        [descent.seed, number, order_index]
                    ).normal(size=(unit_vectors.shape[1], 48))
                    signatures = (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(48))
                    yield batch.take(indices).append_column(
                        "position", pa.array(order_index << 48 | signatures)
                    )

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches(batches, descent.run_length):
            yield from _local_join(
                block, np.asarray(block["position"]) >> 48, descent.list_size
            )

    hashed = members.mapInArrow(
        add_signatures, members.withColumn("position", F.col("node")).schema
    )
    sort_keys = [F.size("vector"), F.col("position"), F.xxhash64("node", F.lit(number))]
    return (
        hashed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(compare_blocks, _EDGE)
    )


def _join_neighbours(
    members: DataFrame, neighbour_lists: DataFrame, list_size: int
) -> DataFrame:
    """Compare pairwise the forward and reverse neighbours of each vector that has a new neighbour."""

    def compare_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for neighbourhoods in (
            batch["circle"] for batch in slice_batches(batches, _ROWS_AT_ONCE)
        ):
            flattened = pa.RecordBatch.from_struct_array(neighbourhoods.flatten())
            yield from _local_join(
                flattened, list_parent_indices(list_lengths(neighbourhoods)), list_size
            )

    edges = _top_k_edges(
        _top_k_edges(_symmetrize_edges(neighbour_lists), "neighbour", 2 * list_size),
        "node",
        2 * list_size,
    )
    by_centre = edges.groupBy(F.col("node").alias("centre"))
    changed = by_centre.agg(
        F.collect_set("neighbour").alias("nodes"), F.max("is_new").alias("is_new")
    ).where("is_new")
    neighbours = (
        changed.select("centre", F.explode("nodes").alias("node"))
        .join(members, "node")
        .repartition("centre")
    )
    neighbourhood = F.collect_list(F.struct(members.columns)).alias("circle")
    return (
        neighbours.groupBy("centre")
        .agg(neighbourhood)
        .mapInArrow(compare_neighbours, _EDGE)
    )


def _with_cluster_membership(rows: DataFrame, clusters: Stored) -> DataFrame:
    """Add an `in_cluster` flag indicating whether each row's `node` belongs to a cluster."""
    clustered_nodes = clusters.rows.select(
        F.explode(F.array("node", "component")).alias("node")
    ).distinct()
    return rows.join(
        clustered_nodes.withColumn("in_cluster", F.lit(True)), "node", "left"
    ).fillna({"in_cluster": False})


def _count_unclustered_edges(edges: DataFrame, clusters: Stored) -> int:
    """Count the edges whose source node is not in any cluster."""
    degrees = _with_cluster_membership(edges.groupBy("node").count(), clusters)
    return degrees.where("NOT in_cluster").agg(F.sum("count")).first()[0] or 0


def _estimate_recall(
    scratch: ScratchSpace,
    points: DataFrame,
    links: DataFrame,
    clusters: Stored,
    threshold: float,
    descent: NNDescentConfig,
) -> float:
    """Estimate the mean per-vector recall for clustered and unclustered vectors separately, and return the lower.

    Each stratum's sample grows until it contains enough linked vectors, so a stratum is only treated as having no
    true links after all of its vectors have been checked by brute force.
    """
    # A vector with cross-cluster links isn't saturated, so its collected list stays small.
    known_neighbours = (
        _filter_cross_cluster_edges(links, clusters)
        .groupBy("node")
        .agg(F.collect_list("neighbour").alias("known"))
    )
    annotated = _with_cluster_membership(
        with_component_label(points, clusters, "node", "cluster"), clusters
    ).join(known_neighbours, "node", "left")
    population = scratch.write(
        annotated.withColumn("known", F.coalesce("known", F.array())),
        n_in=F.count_if("in_cluster"),
    )
    members = population.rows.select("node", "vector", "cluster")
    recalls = []
    for in_cluster, stratum_size in (
        (True, population.totals["n_in"]),
        (False, population.count - population.totals["n_in"]),
    ):
        stratum = population.rows.where(F.col("in_cluster") == in_cluster)
        sample_bucket = F.pmod(
            F.xxhash64("vector", F.lit(descent.seed)), F.lit(stratum_size)
        )
        start, query_recalls = 0, []
        while start < stratum_size and len(query_recalls) < descent.audit_linked:
            stop = start + max(descent.audit_size, min(start, _QUERIES_AT_ONCE), 1)
            queries = stratum.where(sample_bucket.between(start, stop - 1)).toArrow()
            query_recalls += _compute_recall_per_query(
                queries, members, threshold, descent.tile_size
            )
            start = stop
        if query_recalls:
            recalls.append(sum(query_recalls) / len(query_recalls))
    return min(recalls, default=1.0)


def _compute_recall_per_query(
    queries: pa.Table, members: DataFrame, threshold: float, tile_size: int
) -> list[float]:
    """Return the recall of each query that has at least one true link among `members`."""
    if not len(queries):
        return []
    broadcast_queries = members.sparkSession.sparkContext.broadcast(queries)

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            broadcast_queries.value.slice(start, tile_size)
            for start in range(0, len(broadcast_queries.value), tile_size)
        )
        query_tiles = [
            (chunk.take(indices), unit_vectors)
            for chunk in chunks
            for indices, unit_vectors in _group_by_dimension(chunk)
        ]
        for block in slice_batches(batches, tile_size):
            for indices, unit_vectors in _group_by_dimension(block):
                rows = block.take(indices)
                for query_tile, query_vectors in query_tiles:
                    if query_vectors.shape[1] == unit_vectors.shape[1]:
                        yield _evaluate_recall_block(
                            query_tile, query_vectors, rows, unit_vectors, threshold
                        )

    per_query = members.mapInArrow(
        evaluate_batches, "query long, n_true long, n_found long"
    ).groupBy("query")
    recalls = [
        row.share
        for row in per_query.agg(
            F.expr("sum(n_found) / sum(n_true) AS share")
        ).collect()
    ]
    broadcast_queries.destroy()
    return recalls


def _evaluate_recall_block(
    queries: pa.Table,
    query_vectors: np.ndarray,
    block: pa.RecordBatch,
    block_vectors: np.ndarray,
    threshold: float,
) -> pa.RecordBatch:
    def pairwise_equal(column: str) -> np.ndarray:
        return np.asarray(queries[column])[:, None] == np.asarray(block[column])

    is_link = (query_vectors @ block_vectors.T >= threshold) & ~pairwise_equal("node")
    hit_query_indices = list_parent_indices(list_lengths(queries["known"]))[
        np.isin(flatten_lists(queries["known"]), block["node"])
    ]
    n_true = is_link.sum(axis=1)
    n_found = (is_link & pairwise_equal("cluster")).sum(axis=1) + np.bincount(
        hit_query_indices, minlength=len(queries)
    )
    counts = pa.record_batch(
        {"query": np.asarray(queries["node"]), "n_true": n_true, "n_found": n_found}
    )
    return counts.filter(n_true > 0)


def _get_cluster_members(
    scratch: ScratchSpace, points: DataFrame, clusters: Stored, threshold: float
) -> DataFrame:
    """Return each `cluster`'s points, with `is_core` set for those within half the threshold angle of its centre.

    Any two core points are linked, whichever centre is used. Using a sample centroid only serves to enlarge the core.
    """
    min_core_cosine = np.sqrt((1 + threshold) / 2) + _ROUNDING

    def compute_centroid(sample: pa.Table) -> pa.Table:
        [(_, unit_vectors)] = _group_by_dimension(sample)
        return pa.table(
            {"cluster": sample["cluster"][:1], "centre": [unit_vectors.mean(axis=0)]}
        )

    def flag_core_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, unit_vectors in _group_by_dimension(batch):
                rows = batch.take(indices)
                centroid = flatten_lists(rows["centre"]).reshape(unit_vectors.shape)
                is_core = np.vecdot(
                    unit_vectors, centroid
                ) > min_core_cosine * np.linalg.norm(centroid, axis=1)
                yield rows.drop_columns("centre").append_column(
                    "is_core", pa.array(is_core)
                )

    sample_rank = F.row_number().over(
        Window.partitionBy("component").orderBy(F.xxhash64("node"))
    )
    sampled = (
        clusters.rows.withColumn("turn", sample_rank)
        .where(F.col("turn") <= _CENTRE_SAMPLE)
        .join(points, "node")
    )
    samples_by_cluster = sampled.selectExpr("component AS cluster", "vector").groupBy(
        "cluster"
    )
    centroids = scratch.write(
        samples_by_cluster.applyInArrow(
            compute_centroid, "cluster long, centre array<double>"
        )
    )
    members = with_component_label(
        points.select("node", "vector", "copies"), clusters, "node", "cluster"
    )
    with_centroids = centroids.join_from(members, ["cluster"], spread_by=["node"])
    schema = with_centroids.drop("centre").withColumn("is_core", F.lit(True)).schema
    return scratch.write(with_centroids.mapInArrow(flag_core_points, schema)).rows


def _tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each member to every tile (a pair of blocks, `first` and `second`) that includes its own `block`.

    A cluster's `n_rim` rim members go in its first blocks and its `n_core` core members in the rest. Pairs of core
    blocks are skipped.
    """
    n_rim_blocks, n_core_blocks = (
        F.ceil(F.col(name) / tile_size) for name in ("n_rim", "n_core")
    )
    is_core = F.col("is_core")
    node_hash = F.xxhash64("node")
    return (
        members.where("n_rim > 0")
        .withColumn(
            "block",
            F.when(is_core, n_rim_blocks + F.pmod(node_hash, n_core_blocks)).otherwise(
                F.pmod(node_hash, n_rim_blocks)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_core, n_rim_blocks).otherwise(
                        n_rim_blocks + n_core_blocks
                    )
                    - 1,
                )
            ),
        )
        .withColumns(
            {"first": F.least("block", "other"), "second": F.greatest("block", "other")}
        )
    )


def _count_links(
    scratch: ScratchSpace,
    points: DataFrame,
    links: DataFrame,
    clusters: Stored,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Return `n_links` for each linked `node`: the number of input rows it links to, excluding its exact duplicates."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        [(_, unit_vectors)] = _group_by_dimension(tile)
        nodes, copies, blocks = (
            np.asarray(tile[name]) for name in ("node", "copies", "block")
        )
        rows, columns = (
            np.flatnonzero(blocks == tile[side][0].as_py())
            for side in ("first", "second")
        )
        is_link = (unit_vectors[rows] @ unit_vectors[columns].T >= threshold) & (
            rows[:, None] != columns
        )
        counts = np.zeros(len(nodes), np.int64)
        counts[rows], counts[columns] = (
            is_link @ copies[columns],
            copies[rows] @ is_link,
        )
        return pa.table({"node": nodes, "n_links": counts})

    members = _get_cluster_members(scratch, points, clusters, threshold)
    aggregations = (
        "count_if(NOT is_core) AS n_rim",
        "count_if(is_core) AS n_core",
        "sum(IF(is_core, copies, 0)) AS core_rows",
    )
    cluster_sizes = scratch.write(
        members.groupBy("cluster").agg(*map(F.expr, aggregations))
    )
    with_sizes = cluster_sizes.join_from(members, ["cluster"], spread_by=["node"])
    core_counts = with_sizes.where("is_core").selectExpr(
        "node", "core_rows - copies AS n_links"
    )
    tiles = _tiles(with_sizes, tile_size).groupBy("cluster", "first", "second")
    rim_counts = tiles.applyInArrow(count_tile_links, "node long, n_links long")
    neighbour_copies = points.selectExpr("node AS neighbour", "copies AS n_links")
    cross_cluster_counts = (
        _filter_cross_cluster_edges(links, clusters)
        .join(neighbour_copies, "neighbour")
        .select("node", "n_links")
    )
    return (
        union_by_name(core_counts, rim_counts, cross_cluster_counts)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
