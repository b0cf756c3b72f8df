"""Tests shared by the queries and operators: SQL parity, empty input, and scratch file handling."""

import pytest

from stratalog.llm import queries, queries_sql
from stratalog.llm.jaccard_join import similarity_groups
from stratalog.llm.line_dedup import remove_repeated_lines
from stratalog.llm.substring_dedup import remove_repeated_passages
from stratalog.sources import workspace
from tests.llm.corpora import corpus
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize("name", ["similar_documents", "deduplicated_passages"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir),
        sample_dir,
        getattr(queries_sql, name.upper()),
    )


@pytest.mark.parametrize("operator", [remove_repeated_lines, similarity_groups])
def test_empty_corpus(spark, operator):
    assert operator(corpus(spark, [])).collect() == []


def test_only_findings_remain_on_disk_and_result_survives_executor_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda session: str(tmp_path))
    result = remove_repeated_passages(
        corpus(spark, [(1, "a b"), (2, "c a b")]), window=2
    ).select("doc_id", "text")
    assert [path.name.rpartition("-")[0] for path in tmp_path.iterdir()] == [
        "repeated-passages"
    ]
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert_rows_equal(result, [(1, "a b"), (2, "c ")])
