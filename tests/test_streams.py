"""Tests for streams whose sources grow between runs, and for the I/O cost of a micro-batch."""

import pyarrow.parquet as pq
import pytest

from stratalog import settings
from stratalog.operators.skew import narrow_to
from stratalog.plans import streams, streams_sql
from stratalog.sources import store as store_module
from stratalog.sources.store import Store
from stratalog.streaming.monitors import maintain_totals
from stratalog.streaming.replay import SourceChangedError
from stratalog.streaming.sink import run_available_now
from tests.support import assert_matches_sql, assert_rows_equal


def write_source_batch(source_dir, target_dir, batch_index):
    for name in ("main_log", "branch_log", "feed_lines", "table_branches"):
        rows = pq.read_table(f"{source_dir}/{name}.parquet")
        (target_dir / f"{name}.parquet").mkdir(exist_ok=True)
        batch = (
            rows[: 0 if batch_index else None]
            if name == "table_branches"
            else rows[batch_index::3]
        )
        pq.write_table(batch, target_dir / f"{name}.parquet" / f"{batch_index}.parquet")


@pytest.mark.parametrize(
    "name",
    [
        "feed_ingest",
        "head_table",
        "row_history",
        "category_totals",
        "change_rates",
        "conflict_alerts",
    ],
)
def test_processes_source_files_added_between_runs(
    spark, odd_dir, tmp_path, store_dir, name
):
    query = getattr(streams, f"stream_{name}")
    for batch_index in range(3):
        write_source_batch(odd_dir, tmp_path, batch_index)
        result_df = query(spark, tmp_path, batches=1, store_dir=store_dir)
    if name == "feed_ingest":
        assert_rows_equal(result_df, query(spark, odd_dir, batches=1))
    else:
        assert_matches_sql(result_df, odd_dir, getattr(streams_sql, name.upper()))


def test_rejects_modified_source_file(spark, odd_dir, tmp_path, store_dir):
    rows = pq.read_table(f"{odd_dir}/main_log.parquet")
    pq.write_table(rows[:10], tmp_path / "main_log.parquet")
    streams.stream_head_table(spark, tmp_path, batches=1, store_dir=store_dir)
    pq.write_table(rows, tmp_path / "main_log.parquet")
    with pytest.raises(SourceChangedError):
        streams.stream_head_table(spark, tmp_path, store_dir=store_dir)


def run_totals_stream(changes_df, tmp_path, store_dir):
    spark = changes_df.sparkSession
    input_dir = str(tmp_path / "inbox")
    changes_df.write.mode("append").parquet(input_dir)
    source_df = spark.readStream.schema(changes_df.schema).parquet(input_dir)
    store = Store(spark, store_dir)
    run_available_now(maintain_totals(source_df, store, ["id"], "shelf", "price"))
    return store


def test_recomputes_max_when_max_row_is_retracted(spark, tmp_path, store_dir):
    schema = "id bigint, _version bigint, _seq bigint, _op string, shelf string, price bigint"
    for batch in (
        [
            (n, 1, n, "insert", *row)
            for n, row in enumerate([(None, 9), (None, 5), ("b", 7), ("b", None)], 1)
        ],
        [(1, 2, 1, "update", "c", 9), (3, 2, 2, "delete", "b", 7)],
    ):
        store = run_totals_stream(
            spark.createDataFrame(batch, schema), tmp_path, store_dir
        )
    assert_rows_equal(
        store.read("totals"),
        [(None, 1, 1, 5, 5), ("b", 1, 0, 0, None), ("c", 1, 1, 9, 9)],
    )


def rows_scanned(rows):
    """Return the number of rows output by the Parquet scan, after data skipping but before any other filter."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_small_batch_reads_and_writes_fraction_of_large_state(
    spark, tmp_path, store_dir, configure, monkeypatch
):
    configure(settings.BROADCAST_BYTES.key, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    n_rows = 1_000_000
    columns = ("1L AS _seq", "'upsert' AS _op", "string(id div 500) AS shelf")
    scans = []
    run_totals_stream(
        spark.range(n_rows).selectExpr("id", "1L AS _version", *columns, "id AS price"),
        tmp_path,
        store_dir,
    )
    monkeypatch.setattr(
        store_module,
        "narrow_to",
        lambda rows, *args: scans.append(rows) or narrow_to(rows, *args),
    )
    sparse_updates_df = spark.range(499, n_rows, n_rows // 4).selectExpr(
        "id", "2L AS _version", *columns, "0L AS price"
    )
    store = run_totals_stream(sparse_updates_df, tmp_path, store_dir)
    assert len(scans) == 3 and max(map(rows_scanned, scans)) < n_rows / 8
    assert [
        spark.read.parquet(store.folders(name)[-1]).count()
        for name in ("heads", "histogram")
    ] == [4, 8]
    assert_rows_equal(
        store.read("totals").where("shelf = '0'"),
        [("0", 500, 500, sum(range(499)), 498)],
    )
