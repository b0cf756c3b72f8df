import numpy as np
import pytest

from stratalog.llm import nn_descent
from stratalog.llm.nn_descent import NNDescentConfig, embedding_groups
from tests.llm.corpora import find_connected_components
from tests.support import assert_rows_equal


def table(spark, rows):
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    return vectors.selectExpr("*", "1 AS node", "2 AS high", "3 AS n_links")


def generate_clustered_vectors(rng):
    """Generate singletons, pairs, a chain, exact duplicates, and two adjacent clusters far larger than a neighbour list."""
    singletons = rng.normal(size=(400, 32))
    centroid = rng.normal(size=32)
    adjacent_centroid = centroid + 0.27 * rng.normal(size=32)
    return np.vstack(
        [
            singletons,
            singletons[:40] + 0.2 * rng.normal(size=(40, 32)),
            singletons[50] + np.cumsum(0.25 * rng.normal(size=(12, 32)), axis=0),
            np.tile(singletons[0], (30, 1)),
            centroid + 0.12 * rng.normal(size=(170, 32)),
            adjacent_centroid + 0.02 * rng.normal(size=(60, 32)),
        ]
    )


def test_groups_match_brute_force(spark, any_size):
    matrix = np.random.default_rng(0).permutation(
        generate_clustered_vectors(np.random.default_rng(1))
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    vectors = table(spark, list(enumerate(matrix.tolist())))
    result = embedding_groups(
        vectors, descent=NNDescentConfig(run_length=32, tile_size=64, target_recall=1)
    )
    assert_rows_equal(
        result,
        [
            (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n, 1.0)
            for n in component_ids
        ],
    )


def test_counts_links_in_large_cluster_core_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    tile_row_counts = []
    original_tiles = nn_descent._tiles

    def spy_tiles(members, tile_size):
        tile_row_counts.append(original_tiles(members, tile_size).count())
        return original_tiles(members, tile_size)

    monkeypatch.setattr(nn_descent, "_tiles", spy_tiles)
    matrix = 1 + np.repeat([0.03, 0.26], [2000, 12])[:, None] * rng.normal(
        size=(2012, 32)
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    result = embedding_groups(
        table(spark, list(enumerate(matrix.tolist()))),
        descent=NNDescentConfig(tile_size=16),
    )
    assert_rows_equal(
        result.select("vec_id", "n_links"),
        enumerate((unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1),
    )
    assert tile_row_counts[0] < 2 * len(matrix)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0]),
        (21, [1.0, 0.0]),
        (22, [1e300, 1e290]),
        (None, [1e-300, 0.0]),
    ]
    rows += [(23, [1.0, 0.0, 0.0]), (24, [-1.0, 0.0]), (24, [-1.0, 0.0])]
    expected = [(n, 0, n, True) for n in [*range(len(invalid_vectors)), 20, 23]]
    expected += [
        (21, 2, 21, True),
        (22, 2, 21, False),
        (None, 2, 21, False),
        (24, 1, 24, True),
        (24, 1, 24, True),
    ]
    assert_rows_equal(embedding_groups(table(spark, rows)).drop("recall"), expected)


def test_recall_audit_warns_when_search_stops_early(spark):
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(300, 32)), 2, axis=0) + 0.18 * rng.normal(
        size=(600, 32)
    )
    with pytest.warns(UserWarning, match="recall is only"):
        embedding_groups(
            table(spark, list(enumerate(matrix.tolist()))),
            descent=NNDescentConfig(2, 1, 2, max_passes=1),
        )


@pytest.mark.parametrize(
    "n_hot, descent",
    [
        (3000, NNDescentConfig(2, 1, 8, max_passes=3)),
        (0, NNDescentConfig(2, 1, 8, audit_size=16, max_passes=1)),
    ],
    ids=["beside a large cluster", "beyond the first sample"],
)
def test_recall_audit_warns_when_rare_pairs_are_missed(spark, n_hot, descent):
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.normal(size=(32, 32))).Q
    pairs = [basis[:10], 0.96 * basis[:10] + 0.28 * basis[10:20]]
    matrix = np.vstack(
        [*pairs, rng.normal(size=(3000, 32)), 1 + 0.01 * rng.normal(size=(n_hot, 32))]
    )
    with pytest.warns(UserWarning, match="recall is only"):
        result = embedding_groups(
            table(spark, list(enumerate(matrix.tolist()))), descent=descent
        )
    paired_rows = result.where("vec_id < 20").collect()
    assert paired_rows[0].recall == pytest.approx(
        np.mean([row.n_links for row in paired_rows])
    )


def test_empty_table(spark):
    assert embedding_groups(table(spark, [])).collect() == []
