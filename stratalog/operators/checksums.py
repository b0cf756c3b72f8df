"""Prefilter for patch equivalence that uses only file sizes to exclude commits with a unique patch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.rows import union_by_name
from stratalog.operators.skew import LookupTable, narrow_to
from stratalog.sources.workspace import materialize

# Prime modulus that keeps the checksum sums from overflowing.
_MODULUS = 2**31 - 1


def find_equivalence_candidates(
    revisions: DataFrame, commits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the `commits` that may share a patch with another, and the revisions they create or replace.

    Equal patches change each file's size by the same number of bytes, so a commit is excluded if its checksum of
    size deltas is unique within its repository. Checksums can collide, so callers must still compare the texts.
    """
    file_sizes = materialize(
        revisions.selectExpr(
            "revision_id",
            "prior_id",
            "repo_id",
            "commit_id",
            "hash(file_path) AS _weight",
            "coalesce(octet_length(file_text) + 1L, 0) AS _bytes",
        )
    )
    checksums = materialize(
        _compute_checksums(file_sizes).join(commits.hint("merge"), "commit_id")
    )
    # Materialize the counts: AQE can split a join on a skewed checksum only if it doesn't directly follow the aggregate.
    duplicate_checksums = materialize(
        checksums.groupBy("repo_id", "_checksum").count().where("count > 1")
    )
    matching_commits = checksums.join(
        duplicate_checksums.hint("merge"), ["repo_id", "_checksum"], "left_semi"
    )
    candidates = LookupTable(matching_commits.select("commit_id").distinct())
    edits = candidates.join_from(
        file_sizes, ["commit_id"], spread_by=["revision_id"], how="left_semi"
    )
    return candidates.rows, _select_own_and_prior_revisions(revisions, edits)


def _compute_checksums(file_sizes: DataFrame) -> DataFrame:
    """Compute each commit's checksum: the sum of each file's change in `_bytes` times its path hash `_weight`.

    `_bytes` counts a line feed for every line, including the last, so it depends only on the lines in the file.
    """
    prior_sizes = file_sizes.selectExpr(
        "revision_id AS prior_id", "_bytes AS _old_bytes"
    )
    edits = file_sizes.where("prior_id IS NOT NULL").join(
        prior_sizes.hint("merge"), "prior_id", "left"
    )
    delta_sql = (
        f"pmod(_weight * (_bytes - coalesce(_old_bytes, 0)), {_MODULUS}) AS _gain"
    )
    # Materialize before aggregating so that no task holds the aggregation state as well as both sides of the join.
    deltas = materialize(
        union_by_name(edits, file_sizes.where("prior_id IS NULL")).selectExpr(
            "repo_id", "commit_id", delta_sql
        )
    )
    return deltas.groupBy("repo_id", "commit_id").agg(
        F.expr(f"pmod(sum(_gain), {_MODULUS}) AS _checksum")
    )


def _select_own_and_prior_revisions(
    revisions: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return the revisions that `edits` reference by `revision_id` or `prior_id`. Null ids map to 0 so they match."""
    ids = edits.selectExpr("explode(array(revision_id, prior_id)) AS _id").selectExpr(
        "coalesce(_id, 0) AS _id"
    )
    keyed_revisions = revisions.withColumn("_id", F.expr("coalesce(revision_id, 0)"))
    return materialize(
        narrow_to(keyed_revisions, materialize(ids), ["_id"], exactly=True).drop("_id")
    )
