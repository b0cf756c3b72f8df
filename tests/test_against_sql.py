"""Check that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import product

import pytest

from stratalog import settings
from stratalog.cli import discover_queries
from stratalog.plans import estimates
from tests.support import assert_matches_sql

QUERIES = discover_queries()

# Other test modules check these against a brute-force implementation or an error bound.
QUERIES_WITHOUT_SQL = {
    *(
        name
        for name, query in QUERIES.items()
        if query.__module__ == estimates.__name__
    ),
    "snapshot_range_digests",
    "ingest_change_feed",
    "feed_schema_drift",
    "stream_feed_ingest",
    "file_patches",
    "release_diffs",
    "text_merge",
    "merge_branch_repeatedly",
    "land_change_queue",
    "extract_folder_history",
    "search_history",
    "contributor_activity",
}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]


def statement(name: str) -> str:
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, name.removeprefix("stream_").upper())


def compare_with_sql(session, data_dir: str, name: str) -> None:
    assert_matches_sql(QUERIES[name](session, data_dir), data_dir, statement(name))


def expect_nothing(session, data_dir: str, name: str) -> None:
    assert len(QUERIES[name](session, data_dir).collect()) == (
        6 if name == "column_change_counts" else 0
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected cases in a thread pool, since each mostly waits on small Spark jobs.

    The edge-case dataset runs with broadcasts disabled to exercise the plans used for large data.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set(settings.BROADCAST_BYTES.key, "-1")
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    checks = {
        "sample": partial(compare_with_sql, spark, sample_dir),
        "odd": partial(compare_with_sql, no_broadcast_session, odd_dir),
        "empty": partial(expect_nothing, spark, empty_dir),
    }
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (dataset, name): pool.submit(checks[dataset], name)
        for dataset, name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case",
    [*product(["sample", "odd"], QUERIES_WITH_SQL), *product(["empty"], QUERIES)],
    ids="-".join,
)
def test_query(outcomes, case):
    outcomes[case].result()
