"""Jobs that apply a sequence of reverts, cherry-picks and merges to main in order, as one version each.

A step proposes changing records from a `_base` state to a `_tip` state. Steps interact only through the records they
share, so many steps can be resolved in one pass over the log by folding each record's proposed changes in order.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalog.functions.rows import (
    POSITION_COLUMNS,
    ColumnNames,
    infer_operation,
    get_common_payload_columns,
    union_by_name,
    state_after,
)
from stratalog.jobs.commit import StoredLog
from stratalog.operators.branches import (
    Branch,
    get_three_way_states,
    filter_branch_edits,
)
from stratalog.operators.skew import narrow_to
from stratalog.operators.time_travel import get_version_effects, get_states_at
from stratalog.sources.store import Transaction
from stratalog.sources.workspace import materialize

_CONFLICT_SQL_TEMPLATE = (
    "NOT ({0}_tip <=> {0}_base OR {0}_tip <=> {0}_head OR {0}_head <=> {0}_base)"
)


@dataclass(frozen=True)
class QueueStep:
    """A `revert` of main's `version`, a `cherry_pick` of a branch's `version`, or a `merge` of a whole branch.

    A cherry-pick or merge without a branch is a no-op, but still consumes a step number.
    """

    kind: str
    branch: Branch | None = None
    version: int | None = None

    def __post_init__(self) -> None:
        if self.kind not in ("revert", "cherry_pick", "merge") or (
            self.version is None
        ) != (self.kind == "merge"):
            raise ValueError(
                f"{self} is neither a revert or cherry_pick of a version, nor a merge"
            )

    def described(self) -> dict:
        return {
            "kind": self.kind,
            "branch_id": self.branch and self.branch.branch_id,
            "source_version": self.version,
        }


def apply_merge_queue(
    log: StoredLog,
    main_log: DataFrame,
    branch_log: DataFrame,
    queue: Sequence[QueueStep],
    per_pass: int = 32,
) -> DataFrame:
    """Commit the queued steps using the changes in the two logs, and report the `outcome` per `step` and record.

    The outcome is `present` if main already has the change, `conflict` if main has diverged, and otherwise the
    operation applied. `step_conflicts` stores all three states, and `landed_steps` maps each version to its step.
    Each batch of `per_pass` steps is committed in one transaction. A rerun resumes after the last committed batch,
    even if the queue has been extended.
    """
    if not queue:
        raise ValueError("the queue is empty")
    step_metadata = [step.described() for step in queue]
    applied_steps = log.store.notes.get("queue", {}).get("done", [])
    if step_metadata[: len(applied_steps)] != applied_steps:
        raise ValueError(
            f"{log.store.root} has landed other steps than this queue begins with"
        )
    for steps in batched(list(enumerate(queue, 1))[len(applied_steps) :], per_pass):
        offset = _get_version_offset(log, "queue")
        proposed_df = _build_proposed_changes(
            main_log, branch_log, log.keys, dict(steps)
        ).where("NOT _base <=> _tip")
        steps_json = json.dumps(
            [
                {"_version": offset + n, "step": n} | step.described()
                for n, step in steps
            ]
        )
        schema = "array<struct<_version bigint, step int, kind string, branch_id bigint, source_version bigint>>"
        with log.store.transaction() as transaction:
            _commit_resolved_changes(
                log,
                transaction,
                "step",
                _settled(log, proposed_df, "next._base"),
                offset,
            )
            transaction.append(
                "landed_steps",
                log.store.spark.tvf.inline(F.from_json(F.lit(steps_json), schema)),
            )
            transaction.notes["queue"] = {
                "done": step_metadata[: steps[-1][0]],
                "offset": offset,
            }
    return _build_report(log.store.read("step_reports"), log.keys)


def merge_weekly(
    log: StoredLog, main_log: DataFrame, branch_log: DataFrame, branch: Branch
) -> DataFrame:
    """Merge a branch once per `received_at` week, and report the `outcome` per `merge_no` and record.

    A record's merged state becomes its base for the next merge, so neither subsequent nor late-arriving edits cause
    false conflicts. The `outcome` is as in `apply_merge_queue`, or `unchanged` if the branch state equals the base.
    `weekly_conflicts` stores all three states. A rerun merges only new weeks, preceded by one catch-up merge if
    previously merged weeks have gained rows.
    """
    keys = log.keys
    checkpoint_key = f"weeks:{branch.branch_id}"
    payload_columns = get_common_payload_columns(
        keys, main_log, branch_log.drop("branch_id", *log.provenance)
    )
    branch_edits = filter_branch_edits(branch_log, [branch]).withColumn(
        "_week", F.expr("string(trunc(date(received_at), 'week'))")
    )
    week_counts = dict(
        branch_edits.groupBy("_week")
        .agg(F.count_distinct(*keys, *POSITION_COLUMNS))
        .collect()
    )
    checkpoint = log.store.notes.get(checkpoint_key, {"done": [], "sizes": {}})
    changed_weeks = [
        week
        for week in week_counts
        if week_counts[week] != checkpoint["sizes"].get(week)
    ]
    last_merged_week = max(checkpoint["done"], default="")
    weeks_to_merge = sorted({max(week, last_merged_week) for week in changed_weeks})
    if weeks_to_merge or "weekly_reports" not in log.store:
        merge_position = F.array_position(
            F.lit(weeks_to_merge).cast("array<string>"),
            F.greatest("_week", F.lit(last_merged_week)),
        )
        latest_change = F.max(
            F.struct(*POSITION_COLUMNS, state_after(payload_columns).alias("state"))
        ).alias("_change")
        tip_states = (
            branch_edits.groupBy(
                *keys,
                (merge_position.cast("int") + len(checkpoint["done"])).alias("step"),
            )
            .agg(
                latest_change,
                F.bool_or(F.col("_week").isin(changed_weeks)).alias("_received"),
            )
            .withColumn(
                "_tip",
                F.max("_change").over(Window.partitionBy(*keys).orderBy("step"))[
                    "state"
                ],
            )
            .where("_received")
        )
        fork_states = get_states_at(
            narrow_to(main_log, branch_edits, keys), keys, _base=branch.fork_version
        )
        branch_id_column = {"branch_id": F.lit(branch.branch_id).cast("bigint")}
        proposed_df = log.with_merged_bases(
            tip_states.join(fork_states, list(keys), "left").withColumns(
                branch_id_column
            )
        )
        resolved_df = _settled(
            log,
            proposed_df,
            f"IF({_CONFLICT_SQL_TEMPLATE.format('prior.')}, prior._base, prior._tip)",
        )
        offset = _get_version_offset(log, checkpoint_key)
        with log.store.transaction() as transaction:
            report = _commit_resolved_changes(
                log,
                transaction,
                "weekly",
                resolved_df.withColumns(branch_id_column),
                offset,
            )
            merged_by_key = report.where("outcome <> 'conflict'").groupBy(
                *keys, "branch_id"
            )
            log.remember_merged(
                transaction, merged_by_key.agg(F.max_by("_tip", "step").alias("_tip"))
            )
            transaction.notes[checkpoint_key] = {
                "done": checkpoint["done"] + weeks_to_merge,
                "sizes": week_counts,
                "offset": offset,
            }
    reports = log.store.read("weekly_reports").where(
        F.col("branch_id") == branch.branch_id
    )
    return _build_report(reports, keys).withColumnRenamed("step", "merge_no")


def _get_version_offset(log: StoredLog, checkpoint_key: str) -> int:
    """Return the offset from a step's number to its version. A no-op step still consumes a version."""
    checkpoint = log.store.notes.get(checkpoint_key, {"done": []})
    min_offset = log.next_version() - 1 - len(checkpoint["done"])
    return max(min_offset, checkpoint.get("offset", min_offset))


def _build_proposed_changes(
    main_log: DataFrame,
    branch_log: DataFrame,
    keys: ColumnNames,
    steps: dict[int, QueueStep],
) -> DataFrame:
    merge_branches = {
        step_no: step.branch
        for step_no, step in steps.items()
        if step.kind == "merge" and step.branch
    }
    step_exprs = [
        F.when(F.col("branch_id") == branch.branch_id, step_no)
        for step_no, branch in merge_branches.items()
    ]
    merge_states = get_three_way_states(
        main_log, branch_log, keys, list(set(merge_branches.values()))
    )
    proposed_dfs = [
        merge_states.withColumn(
            "step", F.explode(F.array_compact(F.array(*step_exprs).cast("array<int>")))
        )
    ]
    for step_no, step in steps.items():
        if step.kind == "revert":
            effects_df = get_version_effects(main_log, keys, step.version)
            proposed_dfs.append(
                effects_df.selectExpr(
                    *keys, f"{step_no} AS step", "_after AS _base", "_before AS _tip"
                )
            )
        elif step.kind == "cherry_pick" and step.branch:
            proposed_dfs.append(
                _picked(main_log, branch_log, keys, step).withColumn(
                    "step", F.lit(step_no)
                )
            )
    return union_by_name(*proposed_dfs)


def _picked(
    main_log: DataFrame, branch_log: DataFrame, keys: ColumnNames, step: QueueStep
) -> DataFrame:
    branch_edits = (
        filter_branch_edits(branch_log, [step.branch])
        .where(F.col("_version") <= step.version)
        .drop("branch_id")
    )
    inherited_log = main_log.where(F.col("_version") <= step.branch.fork_version)
    branch_history = union_by_name(
        inherited_log.withColumn("_own", F.lit(False)),
        branch_edits.withColumn("_own", F.lit(True)),
    )
    latest_state_sql = "max_by(_state, struct(_own, _version, _seq))"
    return (
        narrow_to(
            branch_history, branch_edits.where(F.col("_version") == step.version), keys
        )
        .withColumn(
            "_state",
            state_after(get_common_payload_columns(keys, inherited_log, branch_edits)),
        )
        .groupBy(*keys)
        .agg(
            F.expr(
                f"{latest_state_sql} FILTER (WHERE NOT _own OR _version < {step.version}) AS _base"
            ),
            F.expr(f"{latest_state_sql} AS _tip"),
        )
    )


def _settled(log: StoredLog, proposed_df: DataFrame, next_base_sql: str) -> DataFrame:
    """Resolve proposed changes in step order, adding the `_head` state each is applied to and its `outcome`.

    A record has at most one proposed change per step. `next_base_sql` is a SQL expression for the base of the change
    `next`. It can reference `prior`, the record's previous proposed change, including its `_head`.
    """
    keys = log.keys
    sorted_steps_sql = "array_sort(collect_list(struct(step, _base, _tip)), (a, b) -> a.step - b.step) AS _steps"
    steps_by_key = materialize(proposed_df.groupBy(*keys).agg(F.expr(sorted_steps_sql)))
    head_states = get_states_at(
        narrow_to(log.changes(), steps_by_key, keys), keys, _now=None
    )
    first_step_sql = "transform(slice(_steps, 1, 1), next -> struct(next.step, next._base, _now AS _head, next._tip))"
    next_head_sql = "IF(prior._head <=> prior._base, prior._tip, prior._head)"
    next_step_sql = f"prior -> struct(next.step, {next_base_sql} AS _base, {next_head_sql} AS _head, next._tip)"
    fold_sql = f"""aggregate(slice(_steps, 2, size(_steps)), {first_step_sql},
        (done, next) -> concat(done, transform(slice(done, -1, 1), {next_step_sql})))"""
    outcome = F.expr("""CASE WHEN _tip <=> _base THEN 'unchanged'
                             WHEN _tip <=> _head THEN 'present'
                             WHEN NOT _head <=> _base THEN 'conflict' END""")
    states_df = steps_by_key.join(head_states, list(keys), "left").selectExpr(
        *keys, f"inline({fold_sql})"
    )
    return states_df.withColumn(
        "outcome", F.coalesce(outcome, infer_operation("_head", "_tip"))
    )


def _commit_resolved_changes(
    log: StoredLog,
    transaction: Transaction,
    table_prefix: str,
    resolved_df: DataFrame,
    offset: int,
) -> DataFrame:
    version = F.expr(
        f"IF(outcome IN ('insert', 'update', 'delete'), step + {offset}L, NULL)"
    )
    report = transaction.append(
        f"{table_prefix}_reports", resolved_df.withColumn("_version", version)
    )
    changes = _build_report(report, log.keys).where("_version IS NOT NULL")
    log.append(transaction, changes.selectExpr("*", "outcome AS _op", "1L AS _seq"))
    transaction.append(
        f"{table_prefix}_conflicts",
        report.where("outcome = 'conflict'").drop("outcome", "_version"),
    )
    return report


def _build_report(stored_report: DataFrame, keys: ColumnNames) -> DataFrame:
    df = stored_report.withColumn(
        "_row", F.expr("IF(_version IS NULL, NULL, coalesce(_tip, _head))")
    )
    return df.select("step", *keys, "outcome", "_version", "_row.*")
