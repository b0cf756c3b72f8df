"""Test sketch estimates against exact results, and models against held-out labels."""

from collections import Counter, defaultdict
from itertools import combinations
from math import ceil, floor
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratalog.models import logistic
from stratalog.models.failing_commits import predict_failing_commits
from stratalog.models.record_change import predict_record_change
from stratalog.models.unusual_versions import unusual_versions
from stratalog.operators import sketches
from stratalog.plans import estimates
from stratalog.plans.catalogue import KEYS, main_log, read_tables
from stratalog.plans.storage_sql import EXPORT_TAGGED_VERSIONS
from stratalog.sources.store import Store
from tests.support import assert_rows_equal, comparable, run_sql, read_table_rows


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_changed_record_estimates_are_within_five_percent(spark, data_dir, tmp_path):
    ids_by_version = dict(
        run_sql(
            data_dir, "SELECT _version, list(record_id) FROM main_log GROUP BY ALL"
        ).fetchall()
    )

    def approx_count(first, last):
        exact = len(
            set().union(
                *(
                    ids
                    for version, ids in ids_by_version.items()
                    if first <= version <= last
                )
            )
        )
        return pytest.approx(exact, rel=0.05, abs=2)

    rows = estimates.approx_changed_records(
        spark, data_dir, store_dir=str(tmp_path)
    ).collect()
    assert sorted(row[0] for row in rows) == sorted(ids_by_version)
    for version, *counts in rows:
        assert counts == [
            approx_count(version, version),
            approx_count(version - 6, version),
            approx_count(0, version),
        ]
    sketches_df = Store(spark, tmp_path).read("version_sketches")
    assert sketches.estimate_records_in_range(sketches_df, 30, 90) == approx_count(
        30, 90
    )
    assert sketches.estimate_records_in_range(sketches_df, 500, 600) == 0


def test_hot_records_are_found_and_counted_exactly(spark, data_dir):
    counts = Counter(
        row[0] for row in run_sql(data_dir, "SELECT record_id FROM main_log").fetchall()
    )
    expected = [
        (record_id, count)
        for record_id, count in counts.items()
        if count >= 0.002 * counts.total()
    ]
    assert_rows_equal(estimates.approx_hot_records(spark, data_dir), expected)


def test_hot_records_with_a_composite_key(spark):
    log = spark.range(30_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS shelf", "id % 3 AS slot"
    )
    assert_rows_equal(
        sketches.find_hot_records(log, ["shelf", "slot"], 0.01), [("hot", 0, 10_000)]
    )


def test_lag_quantiles_are_within_rank_error_bound(spark, data_dir):
    lags = defaultdict(list)
    changes = {
        (row["record_id"], row["_version"], row["_seq"]): row
        for row in read_table_rows(data_dir, "main_log")
    }
    for row in changes.values():
        for group in (row["_version"], None) if row["edited_at"] else ():
            lags[group].append((row["received_at"] - row["edited_at"]).total_seconds())
    rows = estimates.approx_arrival_lag(spark, data_dir).collect()
    assert {row[0]: row[1] for row in rows} == {
        group: len(values) for group, values in lags.items()
    }
    for group, count, *quantiles in rows:
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            assert (
                lag
                in sorted(lags[group])[
                    max(floor((probability - 0.002) * count) - 1, 0) : ceil(
                        (probability + 0.002) * count
                    )
                ]
            )


def test_snapshot_similarity_approximates_exact_jaccard(spark, data_dir):
    snapshots = {
        row["_version"]: set()
        for row in read_table_rows(data_dir, "main_versions")
        if row["release_tag"] is not None
    }
    for version, record_id, _, _, *payload in run_sql(
        data_dir, EXPORT_TAGGED_VERSIONS
    ).fetchall():
        snapshots[version].add(comparable((record_id, *payload)))
    rows = sorted(estimates.approx_snapshot_similarity(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(snapshots), 2))
    for row in rows:
        a = snapshots[row.version_a]
        b = snapshots[row.version_b]
        assert (row.n_a, row.n_b) == (len(a), len(b))
        assert row.similarity == pytest.approx(len(a & b) / len(a | b), abs=0.02)


def test_identical_snapshots_have_similarity_one_even_above_sketch_capacity(spark):
    """Versions 0 and 1 are empty, and version 3 upserts every row of version 2 unchanged."""
    log = spark.range(400_000).selectExpr(
        "id div 2 AS id",
        "2 + id % 2 AS _version",
        "id AS _seq",
        "'upsert' AS _op",
        "'x' AS text",
    )
    similar_df = sketches.estimate_snapshot_similarity(log, ["id"], range(4)).where(
        "similarity > 0"
    )
    assert_rows_equal(similar_df, [(0, 1, 0, 0, 1.0), (2, 3, 200_000, 200_000, 1.0)])


def area_under_roc(rows) -> float:
    predictions = pd.DataFrame(
        [row[1:] for row in rows if row[2] is not None],
        columns=["probability", "label"],
    )
    positive_ranks = predictions.probability.rank()[predictions.label]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions) - len(positive_ranks)
    )


def test_record_changes_are_predicted_without_data_leakage(spark, large_dir):
    predictions = estimates.predict_record_change(spark, large_dir).collect()
    assert area_under_roc(predictions) >= 0.77
    labels_sql = """SELECT record_id, max(_version) > 100 FROM main_log WHERE _version <= 120 GROUP BY ALL
        HAVING arg_max(_op, (_version, _seq)) FILTER (_version <= 100) <> 'delete'"""
    assert_rows_equal(
        [(row.record_id, row.changed) for row in predictions],
        run_sql(large_dir, labels_sql).fetchall(),
    )
    past_only_df = predict_record_change(
        main_log(spark, large_dir).where("_version <= 100"), KEYS, 100, 20
    )
    assert_rows_equal(past_only_df.drop("changed"), [row[:2] for row in predictions])


def test_failing_commits_are_predicted_without_label_leakage(
    spark, large_dir, sample_dir
):
    assert (
        area_under_roc(estimates.predict_failing_commits(spark, sample_dir).collect())
        >= 0.60
    )
    predictions = estimates.predict_failing_commits(spark, large_dir).collect()
    assert area_under_roc(predictions) >= 0.72
    commits, revisions = read_tables(spark, large_dir, "file_commits", "file_revisions")
    flipped_df = commits.withColumn(
        "check_failed",
        F.expr("check_failed <> (committed_at >= TIMESTAMP_NTZ '2025-04-10')"),
    )
    since = estimates.predict_failing_commits.__kwdefaults__["since"]
    assert_rows_equal(
        predict_failing_commits(flipped_df, revisions, since).drop("check_failed"),
        [row[:2] for row in predictions],
    )


@pytest.mark.parametrize(
    "query", [estimates.predict_record_change, estimates.predict_failing_commits]
)
def test_probabilities_are_stable_under_tighter_convergence_tolerance(
    spark, large_dir, monkeypatch, query
):
    baseline = {row[0]: row.probability for row in query(spark, large_dir).collect()}
    monkeypatch.setattr(logistic, "TOLERANCE", logistic.TOLERANCE / 1000)
    assert {
        row[0]: row.probability for row in query(spark, large_dir).collect()
    } == pytest.approx(baseline, abs=0.001)


def test_only_injected_anomalies_are_flagged(spark):
    rng = Random(3)
    prices = dict.fromkeys(range(3000), 1000)
    log_rows = [
        (record_id, 0, record_id, "insert", "name", price)
        for record_id, price in prices.items()
    ]
    for version in range(1, 40):
        for record_id in rng.sample(
            list(prices), 1500 if version == 35 else rng.randint(60, 140)
        ):
            prices[record_id] += 100 if version == 30 else rng.randint(-50, 50)
            op = (
                "delete"
                if rng.random() < (0.6 if version == 10 else 0.03)
                else "upsert"
            )
            name = None if rng.random() < (0.5 if version == 20 else 0.02) else "name"
            log_rows.append(
                (record_id, version, record_id, op, name, prices[record_id])
            )
    changes_df = spark.createDataFrame(
        log_rows,
        "id bigint, _version bigint, _seq bigint, _op string, name string, price bigint",
    )
    flagged_df = (
        unusual_versions(changes_df, ["id"], ["price"])
        .where("is_unusual")
        .select("_version", "signal")
    )
    assert_rows_equal(
        flagged_df,
        [(10, "deleted"), (20, "name_blanked"), (30, "price_raised"), (35, "volume")],
    )
