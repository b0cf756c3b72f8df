"""Tests for transaction atomicity and upsert cost."""

from unittest.mock import Mock

import pytest

from stratalog.functions.rows import SchemaMismatchError
from stratalog.sources import store as store_module
from stratalog.sources.store import Store
from stratalog.sources.workspace import new_work_path
from tests.support import assert_rows_equal


def test_failed_transaction_rolls_back(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.transaction() as transaction:
        transaction.append("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        transaction.replace("numbers", spark.range(5))
        transaction.append("more", spark.range(5))
        transaction.notes["done"] = True
        raise KeyboardInterrupt
    for reader in (store, Store(spark, tmp_path)):
        assert ("more" in reader, reader.notes) == (False, {})
        assert_rows_equal(reader.read("numbers"), [(0,), (1,)])


def test_second_concurrent_commit_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), Store(
        spark, tmp_path
    ).transaction() as slow_transaction:
        slow_transaction.notes["winner"] = "slow"
        with Store(spark, tmp_path).transaction() as fast_transaction:
            fast_transaction.notes["winner"] = "fast"
    assert Store(spark, tmp_path).notes == {"winner": "fast"}


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.transaction() as transaction:
        transaction.append("numbers", spark.range(1))
    snapshot_df = store.read("numbers")
    with store.transaction() as transaction:
        transaction.replace("numbers", spark.range(7, 8))
    assert_rows_equal(snapshot_df, [(0,)])
    assert_rows_equal(store.read("numbers"), [(7,)])


def test_append_rejects_mismatched_schema(spark, tmp_path):
    with pytest.raises(SchemaMismatchError), Store(
        spark, tmp_path
    ).transaction() as transaction:
        transaction.append("numbers", spark.range(1))
        transaction.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_small_upserts_are_compacted_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store = Store(spark, tmp_path)
    with store.transaction() as transaction:
        transaction.upsert(
            "cells", spark.range(50_000).selectExpr("id", "-1 AS value"), ["id"]
        )
    (large_part,) = store.folders("cells")
    for step in range(6):
        with store.transaction() as transaction:
            transaction.upsert(
                "cells",
                spark.range(step, step + 2, numPartitions=1).selectExpr(
                    "id", f"{step} AS value"
                ),
                ["id"],
            )
    assert store.folders("cells")[0] == large_part and len(store.folders("cells")) <= 3
    assert_rows_equal(
        store.read("cells").where("value >= 0"),
        [(key, min(key, 5)) for key in range(7)],
    )
    assert store.read("cells").count() == 50_000


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_work_path_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_work_path(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_path(mock_cluster_session({}), "job")
