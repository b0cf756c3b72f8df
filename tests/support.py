"""Test helpers for comparing DataFrames with expected rows and injecting failures."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from stratalog.sources.files import FileSystem


def comparable(value):
    """Normalize a value to a hashable form in which NaNs compare equal."""
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return "NaN" if value != value else value


def bag(rows) -> Counter:
    return Counter(
        map(comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual, expected = bag(actual), bag(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (unexpected[:5], missing[:5]) == ([], [])


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.execute(statement)


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows_equal(df, expected.fetchall())


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped(at_manifest: int, published: bool = False):
    """Inject a failure when manifest number `at_manifest` is published and expect the block to raise it.

    The failure occurs just before the manifest is written, or just after if `published` is true.
    """
    publish_text = FileSystem.publish_text

    def publish_or_fail(fs, path, text):
        is_target_manifest = path.endswith(f"/_manifests/{at_manifest:012d}.json")
        if published or not is_target_manifest:
            publish_text(fs, path, text)
        if is_target_manifest:
            raise RuntimeError("stopped on purpose")

    with patch.object(FileSystem, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
