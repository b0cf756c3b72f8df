"""Tests that jobs and iterative algorithms clean up their intermediate data in the shared directory."""

import pytest

from stratalog.graph import doubling
from stratalog.sources import workspace
from stratalog.sources.workspace import WorkFolder
from tests.support import assert_rows_equal


@pytest.fixture
def shared(tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda session: str(tmp_path))
    return tmp_path


def test_work_folder_cleans_up_only_its_own_tables_on_error(spark, shared):
    (shared / "another-job").mkdir()
    with pytest.raises(RuntimeError, match="on purpose"), WorkFolder(
        spark, "loop"
    ) as work_folder:
        work_folder.write_out(spark.range(1))
        latest_df = work_folder.write_out(spark.range(2))
        work_folder.keep_only(latest_df)
        assert len(list(shared.glob("loop-*/*"))) == 1
        assert_rows_equal(latest_df, [(0,), (1,)])
        raise RuntimeError("stopped on purpose")
    assert [path.name for path in shared.iterdir()] == ["another-job"]


def test_pointer_doubling_on_single_root_chain_cleans_up_intermediate_data(
    spark, shared, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain_df = spark.range(3000).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS up", "id AS near", "1 AS depth"
    )
    assert_rows_equal(
        doubling.climb(chain_df).select("node", "root", "depth"),
        [(n, 0, n) for n in range(3000)],
    )
    assert len(list(shared.iterdir())) == 1


def test_multi_pass_path_search_cleans_up_intermediate_data(spark, shared):
    nodes_df = spark.range(4).selectExpr("id AS node", "id AS near")
    edge_rows = [(1, 0, True), (2, 0, True), (3, 0, True), (2, 1, False), (3, 2, False)]
    edges_df = spark.createDataFrame(edge_rows, "node long, up long, is_first boolean")
    assert_rows_equal(
        doubling.best_paths(nodes_df, edges_df, "length"), [(n, n) for n in range(4)]
    )
    assert len(list(shared.iterdir())) == 1
