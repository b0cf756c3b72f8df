"""Integrity checks for change logs, their replicas and file repositories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalog.functions.rows import (
    POSITION_COLUMNS,
    ColumnNames,
    to_struct,
    get_common_payload_columns,
    union_by_name,
    state_after,
)
from stratalog.operators.skew import with_range_slices, salted_join

_VIOLATION_CONDITIONS = {
    "repeated": "_copies > 1",
    "insert_on_live": "_op = 'insert' AND _was_live",
    "update_on_absent": "_op = 'update' AND NOT _was_live",
    "delete_on_absent": "_op = 'delete' AND NOT _was_live",
    "unlisted_version": "_listed IS NULL",
    "late": "received_at > committed_at",
}


def log_audit(log: DataFrame, versions: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return one row per change and `fault`: duplicate, invalid state transition, unknown version or late arrival."""
    changes = log.groupBy(*keys, *POSITION_COLUMNS, "_op", "received_at").agg(
        F.count("*").alias("_copies")
    )
    violations_sql = ", ".join(
        f"IF({condition}, '{violation}', NULL)"
        for violation, condition in _VIOLATION_CONDITIONS.items()
    )
    return (
        _with_was_live(changes, keys)
        .join(
            versions.selectExpr("_version", "committed_at", "true AS _listed"),
            "_version",
            "left",
        )
        .select(
            *keys,
            *POSITION_COLUMNS,
            F.expr(f"explode(array({violations_sql})) AS fault"),
        )
        .where("fault IS NOT NULL")
    )


def _with_was_live(changes: DataFrame, keys: ColumnNames) -> DataFrame:
    """Add `_was_live`, which indicates whether the record existed before each change.

    Compaction can't reduce skew here, so the changes are range-partitioned into equal-sized slices, with a hot key
    spanning many. Most changes have their predecessor in the same slice. Only a key's first and last rows in each
    slice share a second, per-key window, where the first row of a slice follows the last row of the previous one.
    """
    is_live = F.expr("_op <> 'delete'")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*POSITION_COLUMNS)
    is_interior = "_inner_live IS NOT NULL AND _next_seq IS NOT NULL"
    interior_salt = F.expr(f"IF({is_interior}, xxhash64(_version, _seq), NULL)")
    boundary_window = Window.partitionBy(*keys, interior_salt).orderBy(
        *POSITION_COLUMNS
    )
    return (
        with_range_slices(changes, [*keys, *POSITION_COLUMNS])
        .withColumns(
            {
                "_inner_live": F.lag(is_live).over(slice_window),
                "_next_seq": F.lead("_seq").over(slice_window),
            }
        )
        .withColumn(
            "_was_live",
            F.coalesce(
                "_inner_live", F.lag(is_live, default=False).over(boundary_window)
            ),
        )
    )


def replica_drift(replica: DataFrame, log: DataFrame, keys: ColumnNames) -> DataFrame:
    """Reconcile a replica with the log, classifying every record in the replica or the current table.

    `drift` is `current`, `stale` (matches a past state, most recently at `matched_version`), `diverged`
    (matches no logged state), `unknown` (not in the log) or `missing` (not in the replica). The two
    sides are grouped by both key and payload, which distributes a hot key's rows across tasks.
    """
    payload_columns = get_common_payload_columns(keys, replica, log)
    log_states = log.select(
        *keys,
        state_after(payload_columns).alias("_state"),
        to_struct(POSITION_COLUMNS).alias("_at"),
    )
    replica_states = replica.select(*keys, to_struct(payload_columns).alias("_state"))
    records = (
        union_by_name(log_states, replica_states)
        .groupBy(*keys, "_state")
        .agg(F.expr("bool_or(_at IS NULL) AS _copied"), F.max("_at").alias("_last"))
        .groupBy(*keys)
        .agg(
            F.expr("bool_or(_copied) AS _in_replica"),
            F.expr(
                "max_by(struct(_state IS NOT NULL AS is_live, _copied AS is_copied), _last) AS _head"
            ),
            F.expr("max(_last._version) FILTER (WHERE _copied) AS matched_version"),
        )
    )
    drift = F.expr("""CASE WHEN NOT _in_replica THEN 'missing'
                           WHEN _head IS NULL THEN 'unknown'
                           WHEN _head.is_copied THEN 'current'
                           WHEN matched_version IS NOT NULL THEN 'stale'
                           ELSE 'diverged' END AS drift""")
    return records.where("_in_replica OR _head.is_live").select(
        *keys, drift, "matched_version"
    )


def repository_audit(
    commits: DataFrame, revisions: DataFrame, refs: DataFrame
) -> DataFrame:
    """Return one row per invalid reference from a commit, revision or ref, with `item_id`, `target_id` and `fault`.

    Faults are `missing_parent`, `dated_before_parent`, `missing_commit` (of a revision), `missing_prior`
    and `dangling_ref`. The other operators tolerate all of these, so they are only reported here.
    """

    def select_references(
        df: DataFrame,
        id_column: str,
        target_sql: str,
        violation: str,
        *extra_columns: str,
    ) -> DataFrame:
        references = df.selectExpr(
            "repo_id",
            f"{id_column} AS item_id",
            f"{target_sql} AS target_id",
            f"'{violation}' AS fault",
            *extra_columns,
        )
        return references.where("target_id IS NOT NULL")

    parent_references = select_references(
        commits,
        "commit_id",
        "explode(array(parent_id, merged_id))",
        "missing_parent",
        "committed_at",
    )
    commit_references = union_by_name(
        parent_references.distinct(),
        select_references(revisions, "revision_id", "commit_id", "missing_commit"),
        select_references(refs, "ref_id", "commit_id", "dangling_ref"),
    )
    commit_times = commits.selectExpr(
        "commit_id AS target_id", "committed_at AS _target_at"
    ).distinct()
    commit_violations = (
        salted_join(
            commit_references,
            commit_times,
            ["target_id"],
            spread_by=["item_id"],
            how="left",
        )
        .where("_target_at IS NULL OR committed_at < _target_at")
        .selectExpr(
            "repo_id",
            "item_id",
            "target_id",
            "IF(_target_at IS NULL, fault, 'dated_before_parent') AS fault",
        )
    )
    prior_references = select_references(
        revisions, "revision_id", "prior_id", "missing_prior"
    )
    revision_ids = revisions.selectExpr("revision_id AS target_id")
    return commit_violations.unionByName(
        salted_join(
            prior_references, revision_ids, ["target_id"], ["item_id"], "left_anti"
        )
    )
