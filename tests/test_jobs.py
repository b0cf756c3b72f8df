"""Tests for the tables that jobs write to their stores, and for idempotent reruns after an interruption."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stratalog import settings
from stratalog.functions.digests import table_fingerprint
from stratalog.functions.rows import SchemaMismatchError
from stratalog.jobs import commit, ingest, publish, rewrite
from stratalog.operators import branches
from stratalog.operators.time_travel import snapshot_as_of
from stratalog.plans import commits, storage, storage_sql, streams, streams_sql
from stratalog.plans.catalogue import KEY, KEYS, LINK_COLUMN, branch_log, main_log
from stratalog.sources.store import MAX_PARTS, Store
from stratalog.sources.tables import PROVENANCE_COLUMNS, read_table
from stratalog.streaming.sink import run_available_now
from stratalog.streaming.tables import maintain_heads
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    run_sql,
    stopped,
    read_table_rows,
)


def current_table(log):
    return snapshot_as_of(log, KEYS).drop("_version", "_seq", *PROVENANCE_COLUMNS)


def test_commit_snapshot_updates_table_and_is_idempotent(spark, odd_dir, store_dir):
    with stopped(at_manifest=2):
        storage.commit_snapshot(spark, odd_dir, store_dir=store_dir)
    assert_rows_equal(
        Store(spark, store_dir).read("log"), read_table(spark, odd_dir, "main_log")
    )
    assert not storage.commit_snapshot(spark, odd_dir, store_dir=store_dir).isEmpty()
    assert storage.commit_snapshot(spark, odd_dir, store_dir=store_dir).isEmpty()
    log = Store(spark, store_dir).read("log")
    assert_rows_equal(current_table(log), read_table(spark, odd_dir, "snap_ours"))
    assert log.where("received_at IS NULL OR _version > 121").isEmpty()


@pytest.mark.parametrize("bad_key", ["1L", "CAST(NULL AS bigint)"])
def test_commit_snapshot_rejects_duplicate_or_null_keys(spark, store_dir, bad_key):
    store = Store(spark, store_dir)
    with store.transaction() as transaction:
        transaction.append(
            "log",
            spark.createDataFrame(
                [], "id bigint, _version bigint, _seq bigint, _op string, n int"
            ),
        )
    snapshot = spark.sql(f"SELECT * FROM VALUES (1L, 1), ({bad_key}, 1) AS t(id, n)")
    with pytest.raises(commit.InvalidKeysError):
        commit.commit_snapshot(commit.StoredLog(store, ["id"]), snapshot)


def test_commit_jobs_reject_schema_mismatch(spark, odd_dir, store_dir):
    store = Store(spark, store_dir)
    with store.transaction() as transaction:
        transaction.append(
            "log",
            read_table(spark, odd_dir, "main_log").withColumnRenamed("title", "name"),
        )
    log = commit.StoredLog(store, KEYS, PROVENANCE_COLUMNS)
    with pytest.raises(SchemaMismatchError):
        commit.commit_snapshot(log, read_table(spark, odd_dir, "snap_ours"))
    with pytest.raises(SchemaMismatchError):
        commit.commit_stage(log, read_table(spark, odd_dir, "staged_edits"))
    with pytest.raises(SchemaMismatchError):
        commit.merge_branch(
            log, branch_log(spark, odd_dir), branches.Branch(0, "repricing", 60)
        )


def test_commit_stage_is_idempotent(spark, odd_dir, store_dir):
    for published in (False, True):
        with stopped(at_manifest=2, published=published):
            storage.commit_stage(spark, odd_dir, store_dir=store_dir)
    report = storage.commit_stage(spark, odd_dir, store_dir=store_dir)
    assert_matches_sql(report, odd_dir, storage_sql.COMMIT_STAGE)
    store = Store(spark, store_dir)
    edits = read_table(spark, odd_dir, "staged_edits").distinct()
    added = (
        store.read("log").where("_version > 120").withColumnRenamed("_op", "outcome")
    )
    assert_rows_equal(added.select(*report.columns), report.where("_version = 121"))
    assert_rows_equal(
        store.read("stage"),
        edits.join(report.where("outcome = 'stale'"), "_seq", "left_semi"),
    )
    invalid = edits.where(
        "record_id IS NULL OR coalesce(_op, '') NOT IN ('insert', 'update', 'upsert', 'delete')"
    )
    assert_rows_equal(
        store.read("quarantine"),
        invalid.selectExpr("*", "IF(record_id IS NULL, 'null_key', 'bad_op')"),
    )


def test_stale_edits_commit_on_retry_with_new_read_version(spark, odd_dir, store_dir):
    storage.commit_stage(spark, odd_dir, store_dir=store_dir)
    store = Store(spark, store_dir)
    retried = store.read("stage").withColumn("read_version", F.expr("121L"))
    report = commit.commit_stage(
        commit.StoredLog(store, KEYS, PROVENANCE_COLUMNS), retried
    )
    assert report.where("_version = 122").count() == retried.count() > 0
    assert store.read("stage").isEmpty()


def test_merge_branch_is_idempotent(spark, odd_dir, store_dir):
    with stopped(at_manifest=2, published=True):
        storage.merge_branch_into_main(spark, odd_dir, store_dir=store_dir)
    report = storage.merge_branch_into_main(spark, odd_dir, store_dir=store_dir)
    assert_matches_sql(report, odd_dir, storage_sql.MERGE_BRANCH_INTO_MAIN)
    store = Store(spark, store_dir)
    merged = report.where("_status = 'theirs'").drop("_status")
    assert_rows_equal(
        store.read("log").where("_version > 120").select(*merged.columns), merged
    )
    conflicts = store.read("conflicts").where(
        "NOT (_base <=> _ours OR _base <=> _theirs OR _ours <=> _theirs)"
    )
    assert_rows_equal(
        conflicts.select(KEY), report.where("_status = 'conflict'").select(KEY)
    )


def test_import_is_idempotent(spark, odd_dir, store_dir):
    for _ in range(2):
        report = storage.import_snapshot(spark, odd_dir, store_dir=store_dir)
    assert_matches_sql(report, odd_dir, storage_sql.IMPORT_SNAPSHOT)
    store = Store(spark, store_dir)
    items = read_table(spark, odd_dir, "lineitem")
    loaded = (
        store.read("log")
        .where("_version = 1 AND _op = 'insert'")
        .select(*items.columns)
    )
    assert_rows_equal(
        items.exceptAll(store.read("quarantine").drop("reason")).distinct(), loaded
    )


def test_import_rerun_rejects_different_source_table(
    spark, odd_dir, tmp_path, store_dir
):
    rows = read_table_rows(odd_dir, "lineitem")
    storage.import_snapshot(spark, odd_dir, store_dir=store_dir)
    modified_dir = odd_tables.write(
        {"lineitem": [rows[0] | {"l_tax": 1.0}, *rows[1:]]}, tmp_path
    )
    with pytest.raises(ValueError, match="another table"):
        storage.import_snapshot(spark, modified_dir, store_dir=store_dir)


def test_import_scans_source_once_and_preserves_negative_zero(
    spark, store_dir, configure
):
    configure(settings.BROADCAST_BYTES.key, -1)
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda key: rows_read.add(1) or key % 8, "bigint"
    ).asNondeterministic()
    table = spark.range(10).select(
        counting_udf("id").alias("id"), F.lit(-0.0).alias("x")
    )
    store = Store(spark, store_dir)
    assert ingest.import_snapshot(store, table, ["id"]).count() == 8
    assert rows_read.value == 10
    assert {str(row.x) for row in store.read("log").collect()} == {"-0.0"}


def test_import_validates_unskewed_keys_with_one_shuffle_and_no_join(
    spark, store_dir, configure, monkeypatch
):
    configure(settings.BROADCAST_BYTES.key, -1)
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or write(writer, path),
    )
    table = spark.range(150).selectExpr("id % 100 AS key", "id AS value")
    report = ingest.import_snapshot(Store(spark, store_dir), table, ["key"])
    assert_rows_equal(
        report.groupBy("outcome").count(), [("clash", 50), ("loaded", 50)]
    )
    assert "".join(plans).count("Exchange") == 1 and "Join" not in "".join(plans)


def test_import_counts_hot_keys_exceeding_max_task_rows(spark, store_dir, configure):
    configure(settings.MAX_TASK_ROWS.key, 10)
    rows = (
        [(key, n % 20) for key in (None, 1) for n in range(40)]
        + [(2, 0)] * 30
        + [(3, 0), (4, 0), (4, 1)]
    )
    report = ingest.import_snapshot(
        Store(spark, store_dir),
        spark.createDataFrame(rows, "key int, value int"),
        ["key"],
    )
    hot_key_rows = [
        (None, "null_key", 40, 20, 0, 40),
        (1, "clash", 40, 20, 0, 40),
        (2, "loaded", 30, 1, 1, 0),
    ]
    assert_rows_equal(
        report, [*hot_key_rows, (3, "loaded", 1, 1, 1, 0), (4, "clash", 2, 2, 0, 2)]
    )


def test_import_avoids_copying_parquet_source_and_prunes_partitions_per_output(
    spark, odd_dir, store_dir, monkeypatch
):
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or write(writer, path),
    )
    storage.import_snapshot(spark, odd_dir, store_dir=store_dir)
    variants_plan, *output_plans = plans
    assert (
        "CollectMetrics" in variants_plan
        and variants_plan.count("Sort ") == 1
        and "Aggregate" not in variants_plan
    )
    assert [
        bool(re.search(r"PartitionFilters: \[\w", plan)) for plan in output_plans
    ] == [True] * 3


@pytest.mark.parametrize("task_rows", [settings.MAX_TASK_ROWS.default, 2])
def test_import_records_reproducible_fingerprint_for_edge_case_rows(
    spark, tmp_path, configure, task_rows
):
    configure(settings.MAX_TASK_ROWS.key, task_rows)
    rows = (
        [(None, None, None)] * 3
        + [(1, float("nan"), [None])] * 2
        + [(2, 0.0, []), (2, -0.0, [])]
    )
    rows += [
        (3, None, ["a"]),
        (3, None, ["A"]),
        (3, None, None),
        (3, None, ["a"]),
        (4, None, None),
    ]
    spark.createDataFrame(
        rows, "key int, `net.kg` double, tags array<string>"
    ).write.parquet(str(tmp_path / "table"))
    table = spark.read.parquet(str(tmp_path / "table"))
    store = Store(spark, tmp_path / "store")
    expected = [(None, "null_key", 3, 1, 0, 3), (3, "clash", 4, 3, 0, 4)]
    expected += [
        (key, "loaded", n_rows, 1, 1, 0) for key, n_rows in ((1, 2), (2, 2), (4, 1))
    ]
    assert_rows_equal(ingest.import_snapshot(store, table, ["key"]), expected)
    assert_rows_equal(
        store.read("quarantine").drop("reason"),
        [row for row in rows if row[0] in (None, 3)],
    )
    assert store.notes["imported"] == [table_fingerprint(table), "key"]


@pytest.mark.parametrize(
    ("size", "payload"), [(0, ["id"]), (2, []), (2, ["map('a', 1) AS counts"])]
)
def test_import_supports_empty_key_only_and_map_column_tables(
    spark, store_dir, size, payload
):
    table = spark.range(size).selectExpr("7 AS key", *payload)
    for _ in range(2):
        report = ingest.import_snapshot(Store(spark, store_dir), table, ["key"])
        assert_rows_equal(report, [(7, "loaded", size, 1, 1, 0)] if size else [])


def test_release_changed_by_late_arriving_rows_is_reexported(spark, odd_dir, store_dir):
    log = main_log(spark, odd_dir)
    versions = read_table(spark, odd_dir, "main_versions")
    publish.export_releases(
        Store(spark, store_dir), log.where("_version <> 59"), versions, KEYS
    )
    exported = storage.export_tagged_versions(spark, odd_dir, store_dir=store_dir)
    assert_matches_sql(exported, odd_dir, storage_sql.EXPORT_TAGGED_VERSIONS)


def test_restarted_export_writes_only_missing_releases(spark, odd_dir, store_dir):
    log = main_log(spark, odd_dir)
    versions = read_table(spark, odd_dir, "main_versions")
    with stopped(at_manifest=2):
        publish.export_releases(
            Store(spark, store_dir), log, versions, KEYS, per_pass=2
        )
    first_pass_folders = Store(spark, store_dir).folders("releases")
    exported = storage.export_tagged_versions(spark, odd_dir, store_dir=store_dir)
    assert_matches_sql(exported, odd_dir, storage_sql.EXPORT_TAGGED_VERSIONS)
    store = Store(spark, store_dir)
    assert store.folders("releases")[:1] == first_pass_folders
    folder = store.read("manifest").where("release_version = 30").first().folder
    assert_rows_equal(
        spark.read.parquet(folder), exported.where("release_version = 30")
    )
    row_counts_sql = f"""SELECT v._version, v.release_tag, count(record_id) FROM main_versions v
        LEFT JOIN ({storage_sql.EXPORT_TAGGED_VERSIONS}) ON release_version = v._version
        WHERE v.release_tag IS NOT NULL GROUP BY ALL"""
    assert_rows_equal(
        store.read("manifest").drop("folder"),
        run_sql(odd_dir, row_counts_sql).fetchall(),
    )


def test_replica_refresh_resumes_and_ignores_redelivered_batch(
    spark, odd_dir, store_dir
):
    with stopped(at_manifest=3):
        storage.refresh_replica(spark, odd_dir, store_dir=store_dir)
    assert [name.split()[0] for name in Store(spark, store_dir).notes["batches"]] == [
        "2024-12",
        "2025-01",
    ]
    storage.refresh_replica(spark, odd_dir, store_dir=store_dir)
    store = Store(spark, store_dir)
    publish.refresh_replica(store, {"everything again": main_log(spark, odd_dir)}, KEYS)
    assert_matches_sql(store.read("replica"), odd_dir, storage_sql.REFRESH_REPLICA)


def test_monthly_batch_with_new_rows_is_reloaded(spark, odd_dir, store_dir):
    january = main_log(spark, odd_dir, "received_at").where("month(received_at) = 1")
    store = Store(spark, store_dir)
    for received in (january.where("day(received_at) < 10"), january):
        publish.refresh_replica(
            store, publish.split_into_monthly_batches(received), KEYS
        )
    expected = current_table(january)
    assert_rows_equal(
        store.read("replica").where("NOT is_deleted").select(*expected.columns),
        expected,
    )


def test_interrupted_compaction_preserves_previous_log(spark, odd_dir, store_dir):
    previous_log = storage.compact_log(spark, odd_dir, keep_from=1, store_dir=store_dir)
    with stopped(at_manifest=2):
        storage.compact_log(spark, odd_dir, store_dir=store_dir)
    assert_rows_equal(
        Store(spark, store_dir).read("log").drop(*PROVENANCE_COLUMNS), previous_log
    )
    assert_matches_sql(
        storage.compact_log(spark, odd_dir, store_dir=store_dir),
        odd_dir,
        storage_sql.COMPACT_LOG,
    )
    pinned_ranges = [(version, version) for version in (0, 30, 60, 61, 62, 89, 95)]
    assert_rows_equal(
        Store(spark, store_dir).read("readable_versions"), [*pinned_ranges, (110, None)]
    )


def test_purge_preserves_other_data_and_is_idempotent(spark, odd_dir, store_dir):
    with stopped(at_manifest=1):
        storage.purge_records(spark, odd_dir, store_dir=store_dir)
    storage.purge_records(spark, odd_dir, store_dir=store_dir)
    store = Store(spark, store_dir)
    erased_sql = "SELECT record_id FROM (FROM main_log UNION BY NAME FROM branch_log) WHERE list_contains(tags, 'erase')"
    for name in ("main_log", "branch_log"):
        expected_sql = f"""SELECT DISTINCT * REPLACE (CASE WHEN linked_id NOT IN ({erased_sql}) THEN linked_id END AS linked_id)
            FROM {name} WHERE record_id NOT IN ({erased_sql})"""
        assert_matches_sql(store.read(name), odd_dir, expected_sql)
    rerun_report = rewrite.purge_records(
        store,
        store.read("main_log"),
        store.read("branch_log"),
        KEY,
        LINK_COLUMN,
        F.array_contains("tags", "erase"),
    )
    assert rerun_report.where("n_removed + n_unlinked > 0").isEmpty()


def test_incomplete_purge_is_not_published(spark, odd_dir, store_dir, monkeypatch):
    def read_unpurged_log(log, keys):
        return read_table(
            spark, odd_dir, "branch_log" if "branch_id" in keys else "main_log"
        )

    monkeypatch.setattr(rewrite, "distinct_changes", read_unpurged_log)
    with pytest.raises(rewrite.IncompletePurgeError):
        storage.purge_records(spark, odd_dir, store_dir=store_dir)
    assert "main_log" not in Store(spark, store_dir)


def test_rebased_branches_merge_without_conflict(spark, odd_dir, store_dir):
    report = storage.rebase_branches(spark, odd_dir, store_dir=store_dir)
    store = Store(spark, store_dir)
    rebased = store.read("branch_log").drop(*PROVENANCE_COLUMNS)
    divergence = branches.branch_divergence(
        main_log(spark, odd_dir), rebased, store.read("branches"), KEYS
    )
    assert {row.verdict for row in divergence.collect()} == {"fast_forward", "empty"}
    assert (
        rebased.drop("_version")
        .exceptAll(branch_log(spark, odd_dir).drop("_version"))
        .isEmpty()
    )
    assert rebased.count() == report.where("outcome = 'replayed'").count()
    assert (
        store.read("conflicts").count() == report.where("outcome = 'conflict'").count()
    )


def test_pruning_retains_reachable_commits_and_their_revisions(
    spark, odd_dir, store_dir
):
    with stopped(at_manifest=1):
        commits.prune_unreachable_commits(spark, odd_dir, store_dir=store_dir)
    assert "commits" not in Store(spark, store_dir)
    pruned = commits.prune_unreachable_commits(spark, odd_dir, store_dir=store_dir)
    store = Store(spark, store_dir)
    retained = store.read("commits")
    revisions = read_table(spark, odd_dir, "file_revisions")
    assert_rows_equal(
        retained,
        read_table(spark, odd_dir, "file_commits")
        .distinct()
        .join(pruned, "commit_id", "left_anti"),
    )
    assert_rows_equal(
        store.read("revisions"),
        revisions.join(retained, "commit_id", "left_semi").select(*revisions.columns),
    )
    assert (
        retained.selectExpr("explode(array(parent_id, merged_id)) AS commit_id")
        .join(pruned, "commit_id")
        .isEmpty()
    )


def test_push_writes_one_bundle_per_site(spark, odd_dir, store_dir):
    report = commits.push_commits(spark, odd_dir, store_dir=store_dir)
    store = Store(spark, store_dir)
    assert_rows_equal(
        store.read("commits").select("site", "commit_id"),
        report.select("site", "commit_id"),
    )
    bundle = spark.read.parquet(f"{store.folders('revisions')[0]}/for_site=Origin")
    assert (
        bundle.count()
        == report.where("site = 'Origin'").agg(F.sum("n_revisions")).first()[0]
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (streams.stream_head_table, streams_sql.HEAD_TABLE),
        (streams.stream_row_history, streams_sql.ROW_HISTORY),
        (streams.stream_category_totals, streams_sql.CATEGORY_TOTALS),
        (streams.stream_change_rates, streams_sql.CHANGE_RATES),
        (streams.stream_conflict_alerts, streams_sql.CONFLICT_ALERTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_is_exactly_once_across_restarts(
    spark, odd_dir, store_dir, query, statement
):
    for published in (False, True):
        with stopped(at_manifest=2, published=published):
            query(spark, odd_dir, store_dir=store_dir)
    assert_matches_sql(query(spark, odd_dir, store_dir=store_dir), odd_dir, statement)
    assert Store(spark, store_dir).notes["batch"] == streams.BATCHES - 1


def test_long_running_stream_stays_within_max_parts(spark, odd_dir, store_dir):
    history = streams.stream_row_history(
        spark, odd_dir, batches=MAX_PARTS + 4, store_dir=store_dir
    )
    assert_matches_sql(history, odd_dir, streams_sql.ROW_HISTORY)
    assert len(Store(spark, store_dir).folders("spans")) <= MAX_PARTS


def test_feed_stream_counts_each_line_once_across_restarts(spark, odd_dir, store_dir):
    for published in (False, True):
        with stopped(at_manifest=2, published=published):
            streams.stream_feed_ingest(spark, odd_dir, store_dir=store_dir)
    valid_count = (
        streams.stream_feed_ingest(spark, odd_dir, store_dir=store_dir)
        .agg(F.sum("n_lines"))
        .first()[0]
    )
    rejected_count = Store(spark, store_dir).read("quarantine").count()
    assert (
        valid_count + rejected_count == read_table(spark, odd_dir, "feed_lines").count()
    )


def test_log_partitioned_by_version_supports_commits_and_streaming(
    spark, odd_dir, tmp_path, store_dir
):
    read_table(spark, odd_dir, "main_log").write.partitionBy("_version").parquet(
        str(tmp_path / "main_log.parquet")
    )
    read_table(spark, odd_dir, "snap_ours").write.parquet(
        str(tmp_path / "snap_ours.parquet")
    )
    assert_matches_sql(
        storage.commit_snapshot(spark, tmp_path), odd_dir, storage_sql.COMMIT_SNAPSHOT
    )
    assert_matches_sql(
        streams.stream_head_table(spark, tmp_path, store_dir=store_dir),
        odd_dir,
        streams_sql.HEAD_TABLE,
    )
    store = Store(spark, store_dir)
    assert store.notes["batch"] == streams.BATCHES - 1


def test_late_arriving_change_does_not_restore_deleted_record(
    spark, tmp_path, store_dir
):
    schema = "id bigint, _version bigint, _seq bigint, _op string, text string"
    input_dir = str(tmp_path / "inbox")
    for batch in (
        [(1, 5, 1, "delete", None), (2, 5, 2, "upsert", "new")],
        [(1, 4, 9, "insert", "old"), (2, 5, 1, "delete", None)],
    ):
        spark.createDataFrame(batch, schema).write.mode("append").parquet(input_dir)
        run_available_now(
            maintain_heads(
                spark.readStream.schema(schema).parquet(input_dir),
                Store(spark, store_dir),
                ["id"],
            )
        )
    assert_rows_equal(
        Store(spark, store_dir).read("heads"),
        [(1, 5, 1, "delete", None), (2, 5, 2, "upsert", "new")],
    )
