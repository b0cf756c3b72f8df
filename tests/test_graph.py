"""Test the task-local and join-based graph algorithms against brute-force results."""

from datetime import datetime
from functools import cache
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratalog import settings
from stratalog.functions.alignment import shortest_patch
from stratalog.functions.spans import (
    cells_containing,
    cells_covering,
    count_span_nodes_sql,
)
from stratalog.graph import doubling, walks
from stratalog.graph.ancestry import AncestryIndex
from stratalog.graph.depths import compute_depths
from stratalog.graph.marks import propagate_marks
from stratalog.operators.commits import build_ancestry_index, build_commit_graph
from stratalog.plans import commits, commits_sql, files, files_sql
from stratalog.plans.catalogue import read_tables
from tests import odd_tables
from tests.histories import ReferenceHistory, write_repository
from tests.support import assert_matches_sql, assert_rows_equal, read_table_rows


def test_spans_match_ancestors_with_task_local_and_join_strategies(
    spark, odd_dir, configure
):
    """The node limit forces the largest repository onto the join-based path; the others stay task-local."""
    configure(settings.MAX_TASK_NODES.key, 40)
    history = ReferenceHistory(odd_dir)
    nodes = AncestryIndex(
        build_commit_graph(spark.read.parquet(f"{odd_dir}/file_commits.parquet"))
    ).nodes.collect()
    node_by_position = {(row.tree, row.position): row.node for row in nodes}
    assert sorted(node_by_position.values()) == sorted(history.commits)
    for row in nodes:
        ancestors = [
            node_by_position[span.tree, position]
            for span in row.spans
            for position in range(span.start, span.position + 1)
        ]
        assert sorted(ancestors) == sorted(history.reach(row.node))
        assert all(
            node_by_position[span.tree, span.position] == span.node
            for span in row.spans
        )
        assert row.depth == history.depth(row.node)
        assert row.tree_size == sum(other.tree == row.tree for other in nodes)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (commits.commit_generations, commits_sql.COMMIT_GENERATIONS),
        (files.file_lineage, files_sql.FILE_LINEAGE),
        (files.line_blame, files_sql.LINE_BLAME),
        (files.checkout_refs, files_sql.CHECKOUT_REFS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_histories_above_task_limits_match_reference_sql(
    spark, odd_dir, configure, query, statement
):
    configure(settings.MAX_TASK_NODES.key, 40)
    configure(settings.MAX_TASK_TEXT_BYTES.key, 700)
    assert_matches_sql(query(spark, odd_dir), odd_dir, statement)


def test_merge_bases_and_sync_status_on_random_graphs(spark, tmp_path):
    data_dir = odd_tables.write(
        odd_tables.generate_repositories(Random(7), sizes=[40] * 40), tmp_path
    )
    bases_df = commits.merge_bases(spark, data_dir)
    assert not bases_df.where("size(base_ids) > 1").isEmpty()
    assert_matches_sql(bases_df, data_dir, commits_sql.MERGE_BASES)
    assert_matches_sql(
        commits.clone_sync_status(spark, data_dir),
        data_dir,
        commits_sql.CLONE_SYNC_STATUS,
    )


def test_deep_ladder_graph_needs_at_most_two_spans_per_commit(spark):
    """Even nodes form one branch, and each odd node merges the latest even node into a second branch."""
    size = 60_000
    ladder_df = spark.range(size).selectExpr(
        "id AS node",
        "0L AS scope",
        "id - 2 AS first",
        "IF(id % 2 = 1, id - 1, NULL) AS second",
    )
    count_condition = (
        f"{count_span_nodes_sql('spans')} = IF(node % 2 = 1, node, node div 2) + 1"
    )
    assert (
        AncestryIndex(ladder_df)
        .nodes.where(f"size(spans) <= 2 AND {count_condition}")
        .count()
        == size
    )
    depths_df = compute_depths(ladder_df.withColumn("weight", F.lit(1)))
    assert (
        depths_df.where(
            "generation = (node + 3) div 2 AND depth = node div 2 AND root = node % 2"
        ).count()
        == size
    )


@pytest.mark.parametrize("near", ["id", "hash(id)"])
def test_pointer_doubling_resolves_cross_partition_chain_regardless_of_locality_hint(
    spark, configure, near
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain_df = spark.range(300).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS up", f"{near} AS near", "id AS total"
    )
    result_df = doubling.climb(chain_df).select("node", "root", "total")
    assert_rows_equal(
        result_df, [(node, 0, node * (node + 1) // 2) for node in range(300)]
    )


def test_cycle_raises_instead_of_looping_forever(spark):
    with pytest.raises(ValueError, match="cycle"):
        doubling.climb(
            spark.range(3).selectExpr("id AS node", "(id + 1) % 3 AS up", "id AS near")
        )
    with pytest.raises(ValueError, match="cycle"):
        next(
            walks.ancestry(
                pa.table(
                    {"node": [1, 2], "scope": [0, 0], "first": [2, 1], "second": [9, 9]}
                )
            )
        )


def test_rebatching_does_not_split_or_accumulate_scopes():
    batches = [
        pa.record_batch({"scope": pa.array(scopes, pa.int64())})
        for scopes in ([1, 1], [], [1, 2, 3], [3], [4, 4], [5])
    ]
    assert [
        table["scope"].to_pylist() for table in walks.rebatch_by_scope(batches)
    ] == [[1, 1, 1, 2], [3, 3], [4, 4], [5]]


def test_range_shares_one_cell_with_positions_inside_and_none_outside(spark):
    size = 70
    cases_df = spark.range(size**3).selectExpr(
        f"id % {size} AS low",
        f"id div {size} % {size} AS high",
        f"id div {size**2} AS at",
    )
    n_shared_cells = F.size(
        F.array_intersect(
            cells_covering("low", "high"), cells_containing("at", f"{size}L")
        )
    )
    assert (
        cases_df.where("low <= high")
        .where(n_shared_cells != F.expr("int(at BETWEEN low AND high)"))
        .isEmpty()
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_release_diffs_match_full_checkout_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history = ReferenceHistory(data_dir)
    get_generation = cache(
        lambda commit: 1 + max(map(get_generation, history.parents(commit)), default=0)
    )
    refs = [
        ref
        for ref in read_table_rows(data_dir, "file_refs")
        if ref["commit_id"] in history.commits
    ]
    tags = sorted(
        (
            get_generation(ref["commit_id"]),
            history.commits[ref["commit_id"]]["committed_at"],
            ref["ref_name"],
        )
        + (ref["ref_id"], ref["commit_id"])
        for ref in refs
        if (ref["site"], ref["kind"]) == ("origin", "tag")
    )
    tags, expected = [(tag[3], tag[-1]) for tag in tags], []
    for index, (ref_id, commit) in enumerate(tags):
        previous_tag = next(
            (tag for tag in reversed(tags[:index]) if tag[1] in history.reach(commit)),
            (None, None),
        )
        old_tree = history.tree(previous_tag[1])
        new_tree = history.tree(commit)
        for path in old_tree.keys() | new_tree.keys():
            old, new = old_tree.get(path), new_tree.get(path)
            if old != new:
                op = "insert" if old is None else "delete" if new is None else "update"
                patch = shortest_patch(
                    *(
                        content if type(content) is str else None
                        for content in (old, new)
                    )
                )
                expected.append((ref_id, previous_tag[0], path, op, *map(len, patch)))
    assert_rows_equal(files.release_diffs(spark, data_dir), expected)


def test_release_diffs_follow_ancestry_when_timestamps_are_out_of_order(
    spark, tmp_path
):
    history = {
        1: {"day": 20, "files": {"a": "one"}},
        2: {"day": 10, "parents": [1], "files": {"a": "one\ntwo"}},
        3: {"day": 30, "parents": [1], "files": {"fix": "x"}},
    }
    data_dir = write_repository(tmp_path, history, {}, {"v1": 1, "v2": 2, "v1.1": 3})
    expected = [
        (1, None, "a", "insert", 0, 1),
        (2, 1, "a", "update", 0, 1),
        (3, 1, "fix", "insert", 0, 1),
    ]
    assert_rows_equal(files.release_diffs(spark, data_dir), expected)


@pytest.mark.parametrize("from_children", [False, True])
def test_task_local_and_join_based_mark_propagation_match(
    spark, odd_dir, configure, from_children
):
    graph_df = build_commit_graph(spark.read.parquet(f"{odd_dir}/file_commits.parquet"))
    marks_df = (
        graph_df.where("node % 7 = 0")
        .selectExpr("node", "node % 1000 AS mark")
        .distinct()
    )
    task_local_rows = propagate_marks(graph_df, marks_df, from_children).collect()
    configure(settings.MAX_TASK_NODES.key, 40)
    assert_rows_equal(
        propagate_marks(graph_df, marks_df, from_children), task_local_rows
    )


def test_two_branches_merging_the_same_topics_need_linear_space(spark, tmp_path):
    """Topic commit 3n forks from the root. Main merges it as 3n + 1, and a release branch as 3n + 2."""
    size, commit_time = 40_000, datetime(2025, 1, 1)
    commit_rows = [(0, None, None), (1, 0, None), (2, 0, None)]
    commit_rows += [
        row
        for n in range(3, 3 * size + 1, 3)
        for row in ((n, 0, None), (n + 1, n - 2, n), (n + 2, n - 1, n))
    ]
    main_tip, release_tip = 3 * size + 1, 3 * size + 2
    refs = [
        ("origin", "branch", "main", main_tip),
        ("origin", "branch", "release", release_tip - 3),
    ]
    refs += [
        ("clone", "branch", "release", release_tip),
        ("origin", "tag", "v1", release_tip - 6),
    ]
    tables = {
        "file_commits": [
            dict(
                zip(["commit_id", "parent_id", "merged_id"], row),
                repo_id=1,
                committed_at=commit_time,
            )
            for row in commit_rows
        ],
        "file_refs": [
            dict(
                zip(["site", "kind", "ref_name", "commit_id"], ref), repo_id=1, ref_id=n
            )
            for n, ref in enumerate(refs)
        ],
        "file_revisions": [
            dict(
                revision_id=1,
                repo_id=1,
                commit_id=release_tip,
                file_path="a",
                _op="insert",
            )
        ],
    }
    data_dir = odd_tables.write(tables, tmp_path)

    index = build_ancestry_index(
        *read_tables(spark, data_dir, "file_commits", "file_refs")
    )
    assert index.nodes.selectExpr("sum(size(spans))").first()[0] < 4 * size
    topic_ids = list(range(3, 3 * size + 1, 3))
    assert_rows_equal(
        commits.merge_bases(spark, data_dir), [(1, topic_ids[:-1]), (2, topic_ids)]
    )
    assert_rows_equal(
        commits.merged_branches(spark, data_dir),
        [(1, size, size + 2, False), (2, size + 1, size + 1, False)],
    )
    assert_rows_equal(commits.clone_sync_status(spark, data_dir), [(2, 2, 0, "ahead")])
    assert (
        commits.first_containing_tag(spark, data_dir).where("first_tag = 'v1'").count()
        == 2 * size - 2
    )
    assert_rows_equal(
        commits.push_commits(spark, data_dir).select("site", "commit_id"),
        [("clone", release_tip)],
    )
    assert commits.prune_unreachable_commits(spark, data_dir).isEmpty()
    assert_rows_equal(
        files.text_merge(spark, data_dir).select("ref_id", "file_path", "outcome"),
        [(2, "a", "taken")],
    )
