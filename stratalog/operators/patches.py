"""Line-level diffs, patches and blame for file revisions."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalog import settings
from stratalog.functions import texts
from stratalog.functions.digests import set_digest
from stratalog.functions.rows import ColumnNames, quote_columns, union_by_name
from stratalog.graph import doubling, scopes, walks
from stratalog.operators.checksums import find_equivalence_candidates
from stratalog.operators.skew import (
    LookupTable,
    get_first_per_group,
    narrow_to,
    salted_join,
)
from stratalog.operators.snapshots import align_snapshots
from stratalog.sources.workspace import materialize, write_out


def with_old_text(revisions: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Add `old_text`, the text of the prior revision in `history`, which defaults to `revisions`.

    New files bypass the join because their null join keys would all go to one partition. Skew from a prior
    revision with many successors is left to AQE, since salting would shuffle every text twice.

    The hint forces a sort-merge join, which can spill to disk. Without it, Spark estimates the history from its
    compressed size, which may be a tiny fraction of the text size, and would broadcast all the texts.
    """
    prior_texts = (revisions if history is None else history).selectExpr(
        "revision_id AS prior_id", "file_text AS old_text"
    )
    edits = revisions.where("prior_id IS NOT NULL").join(
        prior_texts.hint("merge"), "prior_id", "left"
    )
    return union_by_name(edits, revisions.where("prior_id IS NULL"))


def exclude_merge_revisions(revisions: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the revisions of non-merge commits. A merge's revisions only duplicate the merged branch's changes."""
    non_merge_commits = LookupTable(
        commits.where("merged_id IS NULL").select("commit_id").distinct()
    )
    return non_merge_commits.join_from(
        revisions, ["commit_id"], spread_by=["revision_id"], how="left_semi"
    )


def compute_line_deltas(
    rows: DataFrame, keys: ColumnNames, old: str, new: str
) -> DataFrame:
    """Return, per key and distinct `line`, the non-zero `delta`: its count in the `new` text minus that in the `old`.

    Texts are shuffled whole, which is far cheaper than shuffling lines, and each task counts lines one Arrow
    batch at a time. Rows with duplicate keys are aggregated together.
    """

    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_tables = []
            for column, sign in (("_olds", -1), ("_news", 1)):
                lines = pc.split_pattern(batch[column].flatten(), "\n")
                row_indices = pc.list_parent_indices(batch[column]).take(
                    pc.list_parent_indices(lines)
                )
                line_tables.append(
                    pa.table(
                        {
                            "row": row_indices,
                            "line": lines.flatten(),
                            "sign": pa.repeat(sign, len(row_indices)),
                        }
                    )
                )
            deltas = (
                pa.concat_tables(line_tables)
                .group_by(["row", "line"], use_threads=False)
                .aggregate([("sign", "sum")])
            )
            for delta_batch in deltas.filter(
                pc.not_equal(deltas["sign_sum"], 0)
            ).to_batches():
                key_batch = batch.drop_columns(["_olds", "_news"]).take(
                    delta_batch["row"]
                )
                yield key_batch.append_column(
                    "line", delta_batch["line"]
                ).append_column("delta", delta_batch["sign_sum"])

    text_aggs = F.collect_list(old).alias("_olds"), F.collect_list(new).alias("_news")
    changed_texts = rows.where(f"NOT {old} <=> {new}").groupBy(*keys).agg(*text_aggs)
    return changed_texts.mapInArrow(
        count_lines,
        changed_texts.schema[: len(keys)].add("line", "string").add("delta", "long"),
    )


def line_diff(
    old: DataFrame, new: DataFrame, keys: ColumnNames, text: str
) -> DataFrame:
    """Return the lines added to or removed from the `text` column between two snapshots, ignoring line order."""
    aligned = align_snapshots(
        keys, _old=old.select(*keys, text), _new=new.select(*keys, text)
    )
    return compute_line_deltas(
        aligned, keys, f"_old.{quote_columns(text)}", f"_new.{quote_columns(text)}"
    )


def revision_line_diff(revisions: DataFrame) -> DataFrame:
    """Return the lines that each revision adds or removes, ignoring line order."""
    return compute_line_deltas(
        with_old_text(revisions), ["revision_id"], "old_text", "file_text"
    )


def file_patches(revisions: DataFrame) -> DataFrame:
    """Compute a minimal order-aware patch for each revision, as the line numbers removed and added."""
    with_patches = with_old_text(revisions).withColumn(
        "_patch", texts.compute_patch("old_text", "file_text")
    )
    return with_patches.selectExpr(
        "revision_id", *texts.patch_size_sql("_patch"), "_patch.*"
    )


def equivalent_commits(revisions: DataFrame, commits: DataFrame) -> DataFrame:
    """Group the commits within a repository that add and remove the same lines in the same files.

    Commits that pass the file size prefilter are each reduced to a digest of their patch and grouped by that
    digest. `group_id` is the smallest commit id in the group.
    """
    line_hash_sql = (
        "sha2(concat_ws('\\n', string(delta), line, file_path), 256) AS _entry"
    )
    non_merge_commits = (
        commits.where("merged_id IS NULL").select("commit_id").distinct()
    )
    candidates, history = find_equivalence_candidates(revisions, non_merge_commits)
    edits = with_old_text(narrow_to(history, candidates, ["commit_id"]), history)
    patch_digests = materialize(
        compute_line_deltas(
            edits, ["repo_id", "commit_id", "file_path"], "old_text", "file_text"
        )
        .selectExpr("repo_id", "commit_id", line_hash_sql)
        .groupBy("repo_id", "commit_id")
        .agg(set_digest("_entry").alias("_patch"))
        # Use an inner join: Spark would push a semi join below the aggregate and shuffle every changed line.
        .join(candidates.hint("merge"), "commit_id")
    )
    groups = patch_digests.groupBy("repo_id", "_patch").agg(
        F.min("commit_id").alias("group_id"), F.count("*").alias("n_commits")
    )
    members = salted_join(
        patch_digests,
        groups.where("n_commits > 1"),
        ["repo_id", "_patch"],
        spread_by=["commit_id"],
    )
    return members.select("commit_id", "repo_id", "group_id", "n_commits")


def line_blame(revisions: DataFrame, commits: DataFrame) -> DataFrame:
    """Attribute every line of each file's latest revisions to the revision, commit and author that introduced it.

    The k-th occurrence of a line is inherited as long as the prior revision has at least k occurrences,
    so a moved line keeps its origin.
    """
    graph = revisions.selectExpr(
        "revision_id AS node",
        "xxhash64(repo_id, file_path) AS scope",
        "prior_id AS first",
        "CAST(NULL AS bigint) AS second",
        "_op <> 'delete' AS is_live",
        "struct(revision_id AS origin_id, commit_id) AS origin",
        "file_text AS text",
    )
    line_origins = scopes.apply_by_scope(
        graph,
        "node bigint, line_no int, origin struct<origin_id bigint, commit_id bigint>",
        walks.line_origins,
        _line_origins_by_joins,
        size="coalesce(octet_length(text), 0) + 128L",
        limit=settings.MAX_TASK_TEXT_BYTES,
    )
    return with_authors(
        line_origins.selectExpr("node AS revision_id", "line_no", "origin.*"), commits
    )


def with_authors(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Add the commit's `author` to rows with a `revision_id` and `line_no`. It is null if the commit is missing."""
    authors = LookupTable(commits.select("commit_id", "author").distinct())
    join_input = lines if authors.is_small else write_out(lines)
    return authors.join_from(
        join_input, ["commit_id"], ["revision_id", "line_no"], "left"
    ).select(*lines.columns, "author")


def file_owners(blame: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each blamed revision's `owner`, the author with the most lines, and their `share` of the lines.

    Authors are compared ignoring case and surrounding spaces. Lines with an unknown author count
    towards `n_lines`, but `owner` is null only if no line has a known author.
    """
    revision_window_sql = "OVER (PARTITION BY revision_id)"
    author_line_counts = (
        blame.groupBy("revision_id", F.expr("lower(trim(author)) AS owner"))
        .count()
        .selectExpr(
            "*",
            f"sum(count) {revision_window_sql} AS n_lines",
            f"count(owner) {revision_window_sql} AS n_authors",
        )
    )
    owners = get_first_per_group(
        author_line_counts, ["revision_id"], F.isnull("owner"), F.desc("count"), "owner"
    )
    return owners.join(revisions, "revision_id").selectExpr(
        "revision_id",
        "repo_id",
        "file_path",
        "owner",
        "count / n_lines AS share",
        "n_lines",
        "n_authors",
    )


def contributor_activity(commits: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count commits, changed files, and added and removed lines per repository, lowercased author and month.

    Merges count as commits, but their revisions are excluded because they only duplicate other commits' changes.
    """
    group_keys = ["repo_id", "author", "month"]
    month_sql = "trunc(date(committed_at), 'month') AS month"
    author_commits = commits.selectExpr(
        "commit_id", "repo_id", "lower(author) AS author", month_sql, "merged_id"
    ).distinct()
    with_patches = with_old_text(revisions).withColumn(
        "_patch", texts.compute_patch("old_text", "file_text")
    )
    patch_sizes = write_out(
        with_patches.selectExpr(
            "commit_id", "file_path", *texts.patch_size_sql("_patch")
        )
    )
    edits = salted_join(
        patch_sizes,
        author_commits.where("merged_id IS NULL"),
        ["commit_id"],
        spread_by=["file_path"],
    )
    return (
        union_by_name(author_commits, edits.drop("commit_id"))
        .groupBy(*group_keys)
        .agg(
            F.count("commit_id").alias("n_commits"),
            F.count("merged_id").alias("n_merges"),
            F.count_distinct("file_path").alias("n_files"),
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("n_added", "n_removed")
            ],
        )
    )


def _line_origins_by_joins(graph: DataFrame) -> DataFrame:
    """Link each line to the same occurrence in the prior revision, then find its origin by pointer doubling."""
    graph = write_out(graph)
    lines = write_out(
        graph.select(
            "node",
            "scope",
            "first",
            F.posexplode(texts.lines("text")).alias("_index", "line"),
        )
        .withColumn(
            "_nth",
            F.row_number().over(Window.partitionBy("node", "line").orderBy("_index")),
        )
        .withColumn("_line", F.expr("struct(node, _index + 1 AS line_no)"))
    )
    prior_lines = lines.selectExpr("node AS first", "line", "_nth", "_line AS up")
    linked_lines = lines.where("first IS NOT NULL").join(
        prior_lines, ["first", "line", "_nth"], "left"
    )
    pointers = union_by_name(linked_lines, lines.where("first IS NULL")).selectExpr(
        "_line AS node", "up", "xxhash64(scope, line, _nth) AS near"
    )
    tips = graph.where("is_live").join(
        graph.selectExpr("first AS node").distinct(), "node", "left_anti"
    )
    line_sources = (
        doubling.climb(pointers)
        .selectExpr("node.*", "root.node AS _source")
        .join(tips, "node", "left_semi")
    )
    origins = graph.selectExpr("node AS _source", "origin")
    return salted_join(
        line_sources, origins, ["_source"], spread_by=["node", "line_no"]
    )
