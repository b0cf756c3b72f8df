"""Scalability tests for the operators: physical plan shapes and hot-key skew handling."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from stratalog import settings
from stratalog.graph.ancestry import AncestryIndex
from stratalog.operators import patches, renames
from stratalog.operators.branches import branch_divergence
from stratalog.operators.coupling import files_changed_together
from stratalog.operators.history import totals_by_version
from stratalog.operators.links import history_overlap_join
from stratalog.operators.patches import file_patches, line_blame, revision_line_diff
from stratalog.operators.renames import detect_file_renames
from stratalog.operators.skew import LookupTable, with_range_slices, salted_join
from stratalog.operators.snapshots import snapshot_diff
from stratalog.plans import branches, commits, history, snapshots
from stratalog.sources.store import Store
from stratalog.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture
def shuffled(configure):
    """Disable automatic broadcast joins and partition coalescing so that plans match those at cluster scale."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def count_shuffles(df) -> int:
    return get_physical_plan(df).count("Exchange hashpartitioning")


def test_time_travel_pushes_down_filter_and_group_limit_before_single_shuffle(
    spark, sample_dir
):
    result = history.snapshot_as_of(spark, sample_dir)
    assert count_shuffles(result) == 1
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(result)
    )
    assert "LessThanOrEqual(_version,60)" in get_physical_plan(result)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (snapshots.three_way_merge, 1),
        (branches.nested_branch_snapshot, 1),
        (history.change_images, 2),
        (history.tracked_column_history, 2),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_no_unnecessary_shuffles(spark, sample_dir, shuffled, query, expected):
    assert count_shuffles(query(spark, sample_dir)) == expected


def test_bucketed_snapshot_diff_requires_no_shuffle(spark, shuffled, tmp_path):
    for name, size in (("monday", 100), ("tuesday", 101)):
        df = spark.range(size).withColumn("value", F.lit(0))
        df.write.bucketBy(4, "id").option("path", str(tmp_path / name)).saveAsTable(
            name
        )
    changes = snapshot_diff(spark.table("monday"), spark.table("tuesday"), ["id"])
    assert count_shuffles(changes) == 0
    assert_rows_equal(changes, [(100, "insert", 0)])


def test_as_of_link_join_prunes_unused_columns(spark, sample_dir):
    assert not re.search(
        "tags|weight|editor",
        get_physical_plan(history.as_of_link_join(spark, sample_dir)),
    )


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, shuffled):
    left = spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS target"
    )
    right = spark.range(30_000).selectExpr("id AS target", "id * 2 AS value")
    joined = salted_join(left, right, ["target"], spread_by=["id"], how="left")
    assert_rows_equal(joined, left.join(right, "target", "left"))
    partition_sizes = [
        row[1] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.3 * 60_000 / 8


def test_unsalted_joins_use_aqe_skew_handling(spark, shuffled, configure):
    """Two thirds of the rows reference the same revision or commit. Skew thresholds are lowered for the small input."""
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1kb")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1kb")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS revision_id",
        "IF(id % 3 = 0, id - 1, 0) AS prior_id",
        "md5(string(id)) AS file_text",
    )
    index = AncestryIndex(
        spark.range(30_000).selectExpr(
            "id AS node", "0L AS scope", "id - 1 AS first", "-1L AS second"
        )
    )
    for result in (
        revision_line_diff(skewed_df),
        index.with_spans(skewed_df, "prior_id", "spans"),
    ):
        result.collect()
        assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (10_000, False)])
def test_lookup_table_broadcast_depends_on_measured_size(
    spark, shuffled, configure, length, is_broadcast
):
    configure(settings.BROADCAST_BYTES.key, 50_000)
    lookup = LookupTable(
        spark.range(100).selectExpr("id", f"repeat('x', {length}) AS text")
    )
    assert (
        "Broadcast"
        in get_physical_plan(lookup.join_from(spark.range(5), ["id"], ["id"]))
    ) == is_broadcast


def test_small_batch_filters_stored_table_before_shuffle(spark, shuffled, tmp_path):
    store = Store(spark, tmp_path)
    with store.transaction() as transaction:
        for value in range(2):
            transaction.upsert(
                "cells", spark.range(1000).withColumn("value", F.lit(value)), ["id"]
            )
    result = store.read_around("cells", spark.range(10, 30, 10), ["id"])
    above_shuffle, _, below_shuffle = get_physical_plan(result).partition(
        "Exchange hashpartitioning"
    )
    assert (
        "LeftSemi" not in above_shuffle
        and "LeftSemi" in below_shuffle
        and "LessThanOrEqual(id,20)" in below_shuffle
    )
    assert_rows_equal(result, [(10, 1), (20, 1)])


@pytest.mark.parametrize(
    "query",
    [snapshots.rekeyed_records, history.history_overlap_join, commits.merge_bases],
)
def test_results_are_recomputable_after_executor_loss(spark, odd_dir, shuffled, query):
    result = query(spark, odd_dir)
    rows = result.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert_rows_equal(result, rows)


def revisions(spark, size: int, batch_index: int, **columns: str):
    defaults = {
        "revision_id": f"id + {batch_index * size}",
        "repo_id": "1L",
        "prior_id": "bigint(NULL)",
        "_op": "'insert'",
    }
    return spark.range(size).select(
        *[F.expr(value).alias(name) for name, value in (defaults | columns).items()]
    )


def test_bulk_rename_of_boilerplate_files_is_not_quadratic(spark):
    """Every new file meets the similarity threshold with every old file, giving 400 million possible pairs."""
    size = 20_000
    text = "'notice\\nterms\\nend\\nown ' || id"
    created = revisions(
        spark, size, 0, commit_id="1L", file_path="'old/' || id", file_text=text
    )
    deleted = revisions(
        spark,
        size,
        1,
        commit_id="2L",
        file_path="'old/' || id",
        file_text="NULL",
        prior_id="id",
        _op="'delete'",
    )
    moved = revisions(
        spark,
        size,
        2,
        commit_id="2L",
        file_path="'new/' || id",
        file_text=f"{text} || IF(id % 2 = 0, '\\nmore', '!')",
    )
    result = detect_file_renames(
        created.unionByName(deleted).unionByName(moved)
    ).select("new_path", "old_path", "similarity")
    assert_rows_equal(
        result,
        [
            (f"new/{n}", "old/0", 0.75) if n % 2 else (f"new/{n}", f"old/{n}", 0.8)
            for n in range(size)
        ],
    )


def test_bulk_import_counts_towards_coupling_without_enumerating_file_pairs(spark):
    """One commit adds all files, then each small commit edits two adjacent files."""
    size = 50_000
    imported = revisions(spark, size, 0, commit_id="-1L", file_path="string(id)")
    edited = revisions(spark, size, 1, commit_id="id div 2", file_path="string(id)")
    non_merge_commits = spark.range(-1, size).selectExpr(
        "id AS commit_id", "bigint(NULL) AS merged_id"
    )
    pairs = files_changed_together(imported.unionByName(edited), non_merge_commits)
    assert_rows_equal(
        pairs, [(1, str(number), str(number ^ 1), 2, 2, 1.0) for number in range(size)]
    )


def test_log_operators_scale_to_many_versions(spark):
    size = 200_000
    columns = (
        "id AS _version",
        "1L AS _seq",
        "'insert' AS _op",
        "'a' AS shelf",
        "2 AS n",
    )
    log = spark.range(1, size + 1).selectExpr("id", *columns)
    totals = totals_by_version(log, ["id"], "shelf", "n")
    assert totals.where("n_records = _version AND n_sum = 2 * _version").count() == size
    branches_df = spark.createDataFrame(
        [(1, "topic", None, 10, True, None)], SCHEMAS["table_branches"]
    )
    edits = log.where("id = 11").selectExpr("*", "1L AS branch_id")
    assert_rows_equal(
        branch_divergence(log, edits, branches_df, ["id"]),
        [(1, 1, size - 10, 1, 0, "clean")],
    )


def test_range_slices_split_hot_key_evenly_despite_sequence_gaps(spark, shuffled):
    changes = spark.range(40_000).selectExpr("1 AS key", "id * 5000000 AS _seq")
    assert (
        max(
            row[1]
            for row in with_range_slices(changes, ["key", "_seq"])
            .groupBy("_slice")
            .count()
            .collect()
        )
        < 1.5 * 5000
    )


def test_history_overlap_join_avoids_cartesian_product(spark):
    """Two records link to each other and change alternately. Pairing all their rows would give five billion pairs."""
    size = 100_000
    columns = (
        "id AS _version",
        "1L AS _seq",
        "'upsert' AS _op",
        "1 - id % 2 AS link",
        "id AS n",
    )
    log = spark.range(size).selectExpr("id % 2 AS key", *columns)
    joined = history_overlap_join(log, "key", "link", ["n"])
    assert_rows_equal(
        joined.groupBy(F.expr("abs(n - linked_n)")).count(), [(1, 2 * (size - 1))]
    )


@pytest.fixture
def proposed(monkeypatch):
    """Capture the DataFrames of candidate pairs that rename detection generates for comparison."""
    captured = []
    original_candidates = renames._candidates
    monkeypatch.setattr(
        renames,
        "_candidates",
        lambda *args: captured.append(original_candidates(*args)) or captured[-1],
    )
    return captured


def test_rename_detection_shuffles_lines_only_for_large_commits(
    spark, shuffled, proposed
):
    """Commit 0 moves 100 files, and 100 other commits move one each."""
    files = revisions(
        spark,
        200,
        0,
        commit_id="IF(id < 100, 0, id)",
        file_path="string(id)",
        file_text="'line ' || id",
    )
    added = files.withColumn("revision_id", F.col("revision_id") + 200)
    matches = renames.closest_sources(
        files.withColumnRenamed("file_text", "old_text"), added, 0.5
    )
    assert_rows_equal(
        matches.select("old_path", "new_path"), [(str(n), str(n)) for n in range(200)]
    )
    assert_rows_equal(proposed[0], [(n + 200, n) for n in range(100)])


def test_small_commits_are_split_into_lines_once_after_single_shuffle(spark, shuffled):
    rows = [(1, 1, "old", False, "a\nb"), (1, 2, "new", True, "a")]
    files = spark.createDataFrame(
        rows, ["commit_id", "revision_id", "file_path", "_added", "_text"]
    )
    matches = renames._match_by_all_pairs(files, 0.5)
    assert (
        re.findall(r"Exchange|split\(", get_physical_plan(matches))
        == ["split(", "Exchange"] * 2
    )
    assert_rows_equal(matches, [(2, 1, "old", "new", 0.5)])


def test_files_of_very_different_lengths_are_not_candidate_pairs(spark, proposed):
    variable_length_text = "array_join(sequence(0, id), '\\n')"
    files = revisions(
        spark,
        300,
        0,
        commit_id="1L",
        file_path="string(id)",
        file_text=variable_length_text,
    )
    added = files.withColumn("revision_id", F.col("revision_id") + 300)
    matches = renames.closest_sources(
        files.withColumnRenamed("file_text", "old_text"), added, 0.5
    )
    assert matches.where("old_path = new_path").count() == 300
    assert proposed[0].count() < 2 * 300


def test_config_files_without_rare_lines_match_exactly_with_few_candidates(
    spark, proposed
):
    """Every file has 20 keys with one of 4 values each, so nearly every pair of files shares a line."""
    size, rng = 500, Random(3)
    old, new = (
        [{f"key{key}={rng.randrange(4)}" for key in range(20)} for _ in range(size)]
        for _ in range(2)
    )

    def create_files_df(files: list[set[str]], first_id: int, text_column: str):
        rows = [
            (1, first_id + n, str(n), "\n".join(sorted(lines)))
            for n, lines in enumerate(files)
        ]
        return spark.createDataFrame(
            rows,
            f"commit_id long, revision_id long, file_path string, {text_column} string",
        )

    matches = renames.closest_sources(
        create_files_df(old, 0, "old_text"),
        create_files_df(new, size, "file_text"),
        0.5,
    )
    best_matches = [
        max((len(lines & source), -n) for n, source in enumerate(old)) for lines in new
    ]
    expected = [
        (str(n), str(-source), overlap / 20)
        for n, (overlap, source) in enumerate(best_matches)
        if overlap >= 10
    ]
    assert_rows_equal(matches.select("new_path", "old_path", "similarity"), expected)
    assert proposed[0].count() < 0.05 * size**2


def test_patches_of_new_files_skip_python_udf(spark, shuffled):
    result = file_patches(revisions(spark, 2, 0, file_text="repeat('line\\n', id)"))
    assert "Python" not in get_physical_plan(result)
    assert_rows_equal(result, [(0, 0, 1, [], [1]), (1, 0, 2, [], [1, 2])])


def test_line_diff_avoids_aggregating_by_line(spark, shuffled, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rows = [(n, n - 1 if n else None, f"kept\n{n}\n{n}") for n in range(50)]
    rows += [(50, None, ""), (50, None, "é\r\n"), (51, 0, None), (None, 99, "x")]
    result = revision_line_diff(
        spark.createDataFrame(rows, "revision_id long, prior_id long, file_text string")
    )
    expected = [(n, str(n), 2) for n in range(50)] + [
        (n, str(n - 1), -2) for n in range(1, 50)
    ]
    expected += [
        (0, "kept", 1),
        (50, "", 2),
        (50, "é\r", 1),
        (51, "kept", -1),
        (51, "0", -2),
        (None, "x", 1),
    ]
    assert_rows_equal(result, expected)
    assert not re.search(r"Aggregate\(keys=\[[^\]]*line#", get_physical_plan(result))


def test_equivalent_commits_avoids_aggregating_by_line(spark, shuffled, monkeypatch):
    plans, materialize = [], patches.materialize
    monkeypatch.setattr(
        patches,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    text = "IF(id < 5, 'a\\nb', 'a\\nb\\nb')"
    files = revisions(
        spark, 6, 0, commit_id="id div 2", file_path="string(id % 2)", file_text=text
    )
    non_merge_commits = spark.range(3).selectExpr(
        "id AS commit_id", "bigint(NULL) AS merged_id"
    )
    assert_rows_equal(
        patches.equivalent_commits(files, non_merge_commits),
        [(0, 1, 0, 2), (1, 1, 0, 2)],
    )
    assert not re.search(r"Aggregate\(keys=\[[^\]]*line#", plans[0])


@pytest.mark.parametrize("broadcast_bytes", [settings.BROADCAST_BYTES.default, -1])
def test_equivalent_commits_diffs_only_candidate_commits(
    spark, shuffled, configure, monkeypatch, broadcast_bytes
):
    """Commits 0 and 1 add the same file, 2 adds a different file of equal size, 3 is a merge, and the rest differ in size."""
    configure(settings.BROADCAST_BYTES.key, broadcast_bytes)
    join_inputs = []
    with_old_text = patches.with_old_text
    monkeypatch.setattr(
        patches,
        "with_old_text",
        lambda *dfs: join_inputs.extend(dfs) or with_old_text(*dfs),
    )
    text = "CASE WHEN id = 2 THEN 'b' WHEN id < 4 THEN 'a' ELSE repeat('a', id) END"
    files = revisions(spark, 100, 0, commit_id="id", file_path="'file'", file_text=text)
    commits_df = spark.range(100).selectExpr(
        "id AS commit_id", "IF(id = 3, 0L, NULL) AS merged_id"
    )
    assert_rows_equal(
        patches.equivalent_commits(files, commits_df), [(0, 1, 0, 2), (1, 1, 0, 2)]
    )
    assert [sorted(row.commit_id for row in df.collect()) for df in join_inputs] == [
        [0, 1, 2]
    ] * 2


@pytest.fixture
def compressed_history(spark, tmp_path):
    """Return revisions with 30 MB of highly compressible text: commit 0 adds 100 files, and 1 and 2 make identical edits."""
    files = revisions(
        spark,
        300,
        0,
        commit_id="id div 100",
        file_path="string(id % 100)",
        prior_id="IF(id < 100, NULL, id % 100)",
        file_text="repeat('x', 100000) || IF(id < 100, '', '\\nfix')",
    )
    files.write.parquet(str(tmp_path / "revisions"))
    return spark.read.parquet(str(tmp_path / "revisions"))


def test_equivalent_commits_does_not_broadcast_based_on_compressed_size(
    spark, compressed_history, configure, monkeypatch
):
    configure(settings.BROADCAST_BYTES.key, -1)
    materialized_dfs = []
    materialize = patches.materialize
    monkeypatch.setattr(
        patches,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    non_merge_commits = spark.range(3).selectExpr(
        "id AS commit_id", "bigint(NULL) AS merged_id"
    )
    assert_rows_equal(
        patches.equivalent_commits(compressed_history, non_merge_commits),
        [(1, 1, 1, 2), (2, 1, 1, 2)],
    )
    plan = get_physical_plan(materialized_dfs[0])
    assert "Broadcast" not in plan
    assert plan.index("SortMergeJoin [commit_id") < plan.index(
        "bit_xor"
    ), "digests are joined, not lines"


def test_highly_compressed_prior_texts_are_not_broadcast(compressed_history):
    result = patches.with_old_text(compressed_history).selectExpr(
        "revision_id", "length(old_text)"
    )
    assert_rows_equal(result, [(n, None if n < 100 else 100_000) for n in range(300)])
    assert "Broadcast" not in get_physical_plan(result)


def test_rename_detection_shuffles_only_deleted_file_texts(compressed_history):
    files = compressed_history.withColumn(
        "_op", F.expr("IF(revision_id IN (207, 290), 'delete', _op)")
    )
    result = renames._get_deleted_texts(files).selectExpr(
        "revision_id", "prior_id", "length(old_text)"
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*AS old_text.*\n.*BroadcastHashJoin.*LeftSemi",
        get_physical_plan(result),
    )
    assert_rows_equal(result, [(207, 7, 100_000), (290, 90, 100_000)])


def test_blame_joins_authors_without_shuffling_text(spark, shuffled, configure):
    configure(settings.BROADCAST_BYTES.key, -1)
    files = revisions(
        spark, 2, 0, commit_id="id", file_path="string(id)", file_text="'line'"
    )
    result = line_blame(
        files, spark.range(2).selectExpr("id AS commit_id", "'author ' || id AS author")
    )
    assert count_shuffles(result) and "text#" not in get_physical_plan(result)
    assert_rows_equal(
        result.select("revision_id", "author"), [(0, "author 0"), (1, "author 1")]
    )
