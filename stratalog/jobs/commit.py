"""Jobs that add versions to a stored change log from a full snapshot, staged edits or a branch merge."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.digests import table_fingerprint
from stratalog.functions.rows import (
    ColumnNames,
    get_payload_columns,
    get_common_payload_columns,
    union_by_name,
    escape_columns,
)
from stratalog.operators.branches import (
    Branch,
    with_merge_changes,
    get_three_way_states,
    filter_branch_edits,
)
from stratalog.operators.snapshots import snapshot_diff
from stratalog.operators.stage import (
    rejection_reason,
    classify_staged_edits,
    validate_keys,
)
from stratalog.operators.time_travel import get_head_version, snapshot_as_of
from stratalog.sources.store import Store, Transaction


class InvalidKeysError(ValueError):
    """Raised when a table that must have one row per key has null or duplicate keys."""


@dataclass(frozen=True)
class StoredLog:
    """A store's `log` table. The `provenance` columns hold change metadata and are not part of the payload."""

    store: Store
    keys: ColumnNames
    provenance: ColumnNames = ()

    def changes(self) -> DataFrame:
        return self.store.read("log").drop(*self.provenance)

    def next_version(self) -> int:
        return get_head_version(self.changes()) + 1

    def append(self, transaction: Transaction, changes: DataFrame) -> DataFrame:
        """Append changes using the log's schema.

        `received_at`, if tracked, is set to the current time. Other missing provenance columns are null.
        """
        log = self.store.read("log")
        if "received_at" in self.provenance:
            changes = changes.withColumn(
                "received_at", F.expr("convert_timezone('UTC', localtimestamp())")
            )
        aligned_df = union_by_name(log.limit(0), changes)
        return transaction.append(
            "log", aligned_df.select(*escape_columns(log.columns))
        ).drop(*self.provenance)

    def remember_merged(self, transaction: Transaction, resolved_df: DataFrame) -> None:
        """Upsert each record's `_tip` as its base for the next merge of the same `branch_id`."""
        merge_bases = resolved_df.select(
            *self.keys, "branch_id", F.col("_tip").alias("_merged")
        )
        transaction.upsert("merged", merge_bases, [*self.keys, "branch_id"])

    def with_merged_bases(self, states_df: DataFrame) -> DataFrame:
        """Replace the fork-point `_base` with the state last merged from the same branch, if there is one."""
        if "merged" not in self.store:
            return states_df
        merge_bases = self.store.read("merged").withColumn("_known", F.lit(True))
        joined_df = states_df.join(merge_bases, [*self.keys, "branch_id"], "left")
        return joined_df.withColumn(
            "_base", F.expr("IF(_known, _merged, _base)")
        ).select(*states_df.columns)


def commit_snapshot(log: StoredLog, snapshot: DataFrame) -> DataFrame:
    """Commit the diff between the current table and `snapshot` as one version, and return those changes.

    Idempotent: committing the same snapshot again produces an empty diff and appends nothing.
    """
    get_common_payload_columns(log.keys, log.changes(), snapshot)
    if invalid_key := validate_keys(snapshot.select(*log.keys), log.keys).first():
        raise InvalidKeysError(
            f"the snapshot's keys must be unique and not null, but found {invalid_key}"
        )
    changes = snapshot_diff(snapshot_as_of(log.changes(), log.keys), snapshot, log.keys)
    with log.store.transaction() as transaction:
        return log.append(
            transaction,
            changes.selectExpr("*", f"{log.next_version()}L AS _version", "1L AS _seq"),
        )


def commit_stage(log: StoredLog, edits: DataFrame) -> DataFrame:
    """Commit the staged edits as one version, and report the `outcome` of each record's latest edit.

    Invalid edits are written to `quarantine` with their rejection reason, and stale edits remain in the `stage` table.
    A stage is identified by its content fingerprint, so committing it again only returns the original report.
    """
    stage_id = table_fingerprint(edits)
    if f"stage:{stage_id}" not in log.store.notes:
        classified_df = classify_staged_edits(
            log.changes(), edits, log.keys, log.provenance
        )
        version = log.next_version()
        metadata_columns = {
            "_version": F.expr(
                f"IF(outcome IN ('unchanged', 'stale'), NULL, {version}L)"
            ),
            "stage_id": F.lit(stage_id),
        }
        invalid_df = edits.withColumn("reason", rejection_reason(log.keys)).where(
            "reason IS NOT NULL"
        )
        with log.store.transaction() as transaction:
            report = transaction.append(
                "stage_reports", classified_df.withColumns(metadata_columns)
            )
            log.append(
                transaction,
                report.where("_version IS NOT NULL").withColumn(
                    "_op", F.col("outcome")
                ),
            )
            transaction.replace(
                "stage",
                report.where("outcome = 'stale'").select(
                    *escape_columns(edits.columns)
                ),
            )
            transaction.append("quarantine", invalid_df.dropDuplicates(["_seq"]))
            transaction.notes[f"stage:{stage_id}"] = version
    report = log.store.read("stage_reports").where(F.col("stage_id") == stage_id)
    return report.select(
        *log.keys,
        "outcome",
        "_version",
        "_seq",
        *escape_columns(get_payload_columns(log.changes(), log.keys)),
    )


def merge_branch(log: StoredLog, branch_log: DataFrame, branch: Branch) -> DataFrame:
    """Commit the changes made only on the branch as one version, and report the `_status` of each record it edits.

    Main is "ours" and the branch is "theirs". Records changed differently on both are written to the `conflicts`
    table with all three states. A merge is identified by a fingerprint of the branch's edits, so a rerun only returns
    its report. Any further edit, even a late-arriving one, triggers a new merge based on the previously merged state.
    """
    branch_log = branch_log.drop(*log.provenance)
    merge_id = f"merge:{branch.branch_id}@{table_fingerprint(filter_branch_edits(branch_log, [branch]).distinct())}"
    if merge_id not in log.store.notes:
        states_df = log.with_merged_bases(
            get_three_way_states(log.changes(), branch_log, log.keys, [branch])
        )
        version = log.next_version()
        metadata_columns = {
            "_version": F.expr(f"IF(_op IS NULL, NULL, {version}L)"),
            "merge_id": F.lit(merge_id),
        }
        with log.store.transaction() as transaction:
            report = transaction.append(
                "merge_reports",
                with_merge_changes(states_df).withColumns(metadata_columns),
            )
            changes = report.where("_op IS NOT NULL")
            conflicts = report.where("_status = 'conflict'")
            log.append(
                transaction,
                changes.select(
                    *log.keys, "_version", F.expr("1L AS _seq"), "_op", "_row.*"
                ),
            )
            state_columns = map(F.expr, ("_base", "_head AS _ours", "_tip AS _theirs"))
            transaction.append(
                "conflicts",
                conflicts.select("merge_id", "branch_id", *log.keys, *state_columns),
            )
            log.remember_merged(
                transaction, report.where("_status IN ('both', 'theirs')")
            )
            transaction.notes[merge_id] = version
    report = log.store.read("merge_reports").where(F.col("merge_id") == merge_id)
    return report.select(*log.keys, "_status", "_version", "_op", "_row.*")
