"""Tests for diffing snapshots across schema changes."""

import pytest

from stratalog.functions.rows import SchemaMismatchError
from stratalog.operators.schemas import diff_across_schemas, migrate, get_schema_changes
from stratalog.operators.snapshots import apply_changes
from tests.support import assert_rows_equal

RENAMES = {"title": "name"}


@pytest.fixture
def old(spark):
    rows = [(1, "a", 1.5, 5), (2, "b", 2.5, 6), (3, None, None, None)]
    return spark.createDataFrame(rows, "id int, title string, kg double, n int")


@pytest.fixture
def new(spark):
    rows = [(1, 5, "a", None), (2, 6, "B", True), (4, None, None, None)]
    return spark.createDataFrame(rows, "id int, n int, name string, fragile boolean")


def test_diff_ignores_schema_only_changes(old, new):
    changes = diff_across_schemas(old, new, ["id"], RENAMES)
    nulls = [None] * 3
    expected = [
        (2, "update", ["fragile", "name"], 6, "B", True),
        (3, "delete", [], *nulls),
        (4, "insert", [], *nulls),
    ]
    assert_rows_equal(changes, expected)
    assert_rows_equal(
        apply_changes(
            migrate(old, new, RENAMES), changes.drop("changed_columns"), ["id"]
        ),
        new,
    )


def test_changed_columns_are_reported_with_their_types(old, new):
    expected = [
        ("added", None, "fragile", "boolean"),
        ("dropped", "kg", None, "double"),
        ("renamed", "title", "name", "string"),
    ]
    assert get_schema_changes(old, new, RENAMES) == expected


@pytest.mark.parametrize(
    "renames", [{"label": "name"}, {"title": "label"}, {"title": "n"}, {"kg": "name"}]
)
def test_invalid_renames_raise_schema_mismatch(old, new, renames):
    with pytest.raises(SchemaMismatchError):
        diff_across_schemas(old, new, ["id"], renames)
