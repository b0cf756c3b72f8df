"""Branch operations on a versioned table.

A branch consists of a fork version and a log of its own edits; its parent's rows are never copied.
All branches share one `branch_log`, keyed by `branch_id`. A job's branches are passed as parameters
and inlined into the query plan as literals, so filters on them are pushed down to the Parquet scan.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalog.functions.rows import (
    POSITION_COLUMNS,
    ColumnNames,
    infer_operation,
    merge_status,
    get_payload_columns,
    get_common_payload_columns,
    union_by_name,
    state_after,
    escape_columns,
)
from stratalog.functions.versions import bigint_array_sql
from stratalog.operators.skew import LookupTable, get_latest_per_group, narrow_to
from stratalog.operators.time_travel import (
    get_changes_visible_at,
    distinct_changes,
    get_version_effects,
    get_live_rows,
    look_up_as_of,
)
from stratalog.sources.workspace import materialize

_MAX_VERSION = 2**63 - 1


@dataclass(frozen=True)
class Branch:
    branch_id: int
    branch_name: str
    fork_version: int
    parent_branch_id: int | None = None
    is_open: bool = True


def list_branches(branch_table: DataFrame) -> list[Branch]:
    """Collect the branches to the driver, sorted by id. Filter the table to the branches the job needs first."""
    rows = branch_table.select(*[field.name for field in fields(Branch)]).collect()
    return sorted((Branch(*row) for row in rows), key=lambda branch: branch.branch_id)


def list_lineages(
    branch_table: DataFrame, condition: Column | str
) -> list[list[Branch]]:
    """Return the lineage of each branch matching `condition`, collecting only those branches and their ancestors."""
    selected = list_branches(branch_table.where(condition))
    collected, queried_ids = list(selected), {
        None,
        *(branch.branch_id for branch in selected),
    }
    while parent_ids := {branch.parent_branch_id for branch in collected} - queried_ids:
        collected += list_branches(
            branch_table.where(F.col("branch_id").isin(parent_ids))
        )
        queried_ids |= parent_ids
    return [get_lineage(collected, branch) for branch in selected]


def filter_branch_edits(branch_log: DataFrame, branches: Sequence[Branch]) -> DataFrame:
    ids = ", ".join(str(int(branch.branch_id)) for branch in branches)
    return branch_log.where(f"branch_id IN ({ids})" if ids else "false")


def _lookup_by_branch(values: dict[int, int]) -> Column:
    return F.expr(
        f"map_from_arrays({bigint_array_sql(values)}, {bigint_array_sql(values.values())})[branch_id]"
    )


def fork_version(branches: Sequence[Branch]) -> Column:
    """Return a column that maps each row's `branch_id` to its fork version."""
    return _lookup_by_branch(
        {branch.branch_id: branch.fork_version for branch in branches}
    )


def branch_snapshot(
    parent_log: DataFrame, own_log: DataFrame, keys: ColumnNames, forked_at: int
) -> DataFrame:
    """Return the parent's snapshot at the fork version with the branch's own edits applied."""
    get_common_payload_columns(keys, parent_log, own_log)
    inherited = parent_log.where(F.col("_version") <= forked_at).withColumn(
        "_own", F.lit(False)
    )
    changes = inherited.unionByName(own_log.withColumn("_own", F.lit(True)))
    return get_live_rows(
        get_latest_per_group(changes, keys, ["_own", *POSITION_COLUMNS])
    ).drop("_own")


def get_lineage(branches: Sequence[Branch], start: Branch) -> list[Branch]:
    """Return `start` followed by its ancestors, ending with the branch forked from main."""
    unvisited = {branch.branch_id: branch for branch in branches}
    lineage = [start]
    while lineage[-1].parent_branch_id is not None:
        if lineage[-1].parent_branch_id not in unvisited:
            raise ValueError(
                f"the parents of branch {start.branch_name!r} don't lead to main"
            )
        lineage.append(unvisited.pop(lineage[-1].parent_branch_id))
    return lineage


def nested_branch_snapshot(
    main_log: DataFrame,
    branch_log: DataFrame,
    keys: ColumnNames,
    lineage: Sequence[Branch],
) -> DataFrame:
    """Return the snapshot of the first branch in `lineage`, with the `depth` of the ancestor each row comes from.

    An ancestor's changes are visible only up to the earliest fork version among its descendants in the lineage.
    This takes one shuffle regardless of nesting depth.
    """
    payload_columns = get_common_payload_columns(
        keys, main_log, branch_log.drop("branch_id")
    )
    fork_versions = [branch.fork_version for branch in lineage]
    depths = {branch.branch_id: depth for depth, branch in enumerate(lineage)}
    max_visible_versions = {
        branch_id: min(fork_versions[:depth])
        for branch_id, depth in depths.items()
        if depth > 0
    }
    branch_changes = (
        filter_branch_edits(branch_log, lineage)
        .where(
            F.col("_version")
            <= F.coalesce(_lookup_by_branch(max_visible_versions), "_version")
        )
        .withColumn("_nearness", -_lookup_by_branch(depths))
        .drop("branch_id")
    )
    main_changes = main_log.where(
        f"_version <= {min(fork_versions)}" if lineage else "false"
    )
    visible_changes = branch_changes.unionByName(
        main_changes.withColumn("_nearness", F.lit(-len(lineage)))
    )
    latest_changes = get_latest_per_group(
        visible_changes, keys, ["_nearness", *POSITION_COLUMNS]
    )
    return get_live_rows(latest_changes).select(
        *keys,
        F.expr("CAST(-_nearness AS int) AS depth"),
        *POSITION_COLUMNS,
        *escape_columns(payload_columns),
    )


def get_branch_tips(
    branch_log: DataFrame, keys: ColumnNames, branches: Sequence[Branch]
) -> DataFrame:
    """Return the latest state (`_tip`) for each branch and edited record."""
    tip = state_after(get_payload_columns(branch_log.drop("branch_id"), keys)).alias(
        "_tip"
    )
    return get_latest_per_group(
        filter_branch_edits(branch_log, branches), [*keys, "branch_id"]
    ).select("branch_id", *keys, tip)


def _with_main_states(
    df: DataFrame, main_log: DataFrame, keys: ColumnNames, branches: Sequence[Branch]
) -> DataFrame:
    """Add main's state at the fork (`_base`) and its current state (`_head`) to rows keyed by branch and record."""
    visible_changes = get_changes_visible_at(
        main_log, keys, [branch.fork_version for branch in branches]
    )
    joined = look_up_as_of(
        df.withColumn("_as_of", fork_version(branches)), visible_changes, keys
    )
    return joined.select(
        *df.columns, F.expr("_then.state AS _base"), F.expr("_now.state AS _head")
    )


def get_three_way_states(
    main_log: DataFrame,
    branch_log: DataFrame,
    keys: ColumnNames,
    branches: Sequence[Branch],
) -> DataFrame:
    """Return the inputs of a three-way merge into main (`_base`, `_head`, `_tip`) per branch and edited record."""
    columns = [
        *keys,
        *POSITION_COLUMNS,
        "_op",
        *get_common_payload_columns(keys, main_log, branch_log.drop("branch_id")),
    ]
    tips = get_branch_tips(
        branch_log.select("branch_id", *escape_columns(columns)), keys, branches
    )
    return _with_main_states(
        tips,
        narrow_to(main_log, filter_branch_edits(branch_log, branches), keys),
        keys,
        branches,
    )


def branch_divergence(
    main_log: DataFrame,
    branch_log: DataFrame,
    branch_table: DataFrame,
    keys: ColumnNames,
) -> DataFrame:
    """Return how far each branch forked from main is ahead of and behind it, with a `verdict` on merging it now."""
    direct_children = branch_table.where("parent_branch_id IS NULL")
    branches = list_branches(direct_children)
    forks = direct_children.selectExpr("branch_id", "fork_version AS _version")
    # The unpartitioned window processes only one row per version and one per branch. A fork row sorts before its
    # own version, which the branch already includes, so that version isn't counted.
    behind_counts = (
        union_by_name(forks, main_log.select("_version").distinct())
        .withColumn(
            "n_behind",
            F.expr(
                "count_if(branch_id IS NULL) OVER (ORDER BY _version DESC, branch_id DESC)"
            ),
        )
        .where("branch_id IS NOT NULL")
    )
    ahead_counts = (
        filter_branch_edits(branch_log, branches)
        .groupBy("branch_id")
        .agg(F.count_distinct("_version").alias("n_ahead"))
    )
    record_counts = (
        get_three_way_states(main_log, branch_log, keys, branches)
        .withColumn("_status", merge_status("_base", "_head", "_tip"))
        .groupBy("branch_id")
        .agg(
            F.count("*").alias("n_records"),
            F.expr("count_if(_status = 'conflict') AS n_conflicts"),
        )
    )
    verdict = F.expr("""CASE WHEN n_ahead = 0 THEN 'empty'
                             WHEN n_behind = 0 THEN 'fast_forward'
                             WHEN n_conflicts > 0 THEN 'conflict'
                             ELSE 'clean' END""")
    return (
        behind_counts.join(
            ahead_counts.join(record_counts, "branch_id"), "branch_id", "left"
        )
        .select("branch_id", "n_ahead", "n_behind", "n_records", "n_conflicts")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def branch_overlap(
    branch_log: DataFrame, keys: ColumnNames, branches: Sequence[Branch]
) -> DataFrame:
    """For each pair of branches, count the records that both edit and how many of those have different tips.

    To avoid a self-join, each record is reduced to a pattern of which branches edit it and which of them
    agree, with at most one entry per branch. Only the distinct patterns are exploded into pairs.
    """
    patterns = (
        get_branch_tips(branch_log, keys, branches)
        .repartition(*keys)
        .withColumn("camp", F.min("branch_id").over(Window.partitionBy(*keys, "_tip")))
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(struct(branch_id, camp))) AS _pattern"))
        .where("size(_pattern) > 1")
        .groupBy("_pattern")
        .agg(F.count("*").alias("_records"))
    )
    return (
        patterns.selectExpr("*", "posexplode(_pattern) AS (_index, a)")
        .selectExpr(
            "_records", "a", "explode(slice(_pattern, _index + 2, size(_pattern))) AS b"
        )
        .groupBy(F.expr("a.branch_id AS branch_a"), F.expr("b.branch_id AS branch_b"))
        .agg(
            F.sum("_records").alias("n_shared"),
            F.expr("sum(IF(a.camp = b.camp, 0, _records)) AS n_disagree"),
        )
    )


def merge_branches(
    main_log: DataFrame,
    branch_log: DataFrame,
    keys: ColumnNames,
    branches: Sequence[Branch],
) -> DataFrame:
    """Merge several branches into main at once, returning one row per record that any of them would change.

    A change is accepted only if all branches changing the record agree and its state on main still matches each
    branch's merge base. `outcome` is the operation to apply to main if accepted, and `conflict` otherwise.
    """
    return (
        get_three_way_states(main_log, branch_log, keys, branches)
        .where("NOT _tip <=> _base AND NOT _tip <=> _head")
        .groupBy(*keys)
        .agg(
            F.expr("sort_array(collect_list(branch_id)) AS branch_ids"),
            F.expr(
                "bool_and(_base <=> _head) AND min(struct(_tip)) <=> max(struct(_tip)) AS _accepted"
            ),
            F.first("_head").alias("_old"),
            F.first("_tip").alias("_new"),
        )
        .withColumns(
            {
                "outcome": F.when(
                    F.col("_accepted"), infer_operation("_old", "_new")
                ).otherwise("conflict"),
                "_row": F.expr("IF(_accepted, _new, NULL)"),
            }
        )
        .select(*keys, "branch_ids", "outcome", "_row.*")
    )


def merge_into_parents(
    main_log: DataFrame,
    branch_log: DataFrame,
    keys: ColumnNames,
    lineages: Sequence[Sequence[Branch]],
) -> DataFrame:
    """Compute the result of merging the first branch of each lineage into its parent, at any nesting depth.

    For each branch and edited record, `_status` is the three-way merge status with the parent as "ours".
    If only the branch changed the record, `_op` and the payload hold the change to apply to the parent.
    """
    columns = escape_columns(
        [
            *keys,
            *POSITION_COLUMNS,
            "_op",
            *get_common_payload_columns(keys, main_log, branch_log.drop("branch_id")),
        ]
    )
    branch_log = branch_log.select("branch_id", *columns)
    tips = materialize(
        get_branch_tips(branch_log, keys, [lineage[0] for lineage in lineages])
    )
    ancestor_versions = main_log.sparkSession.createDataFrame(
        [row for lineage in lineages for row in _iter_ancestor_versions(lineage)],
        "_child bigint, _side string, _depth int, branch_id bigint, _as_of bigint",
    )
    ancestor_log = union_by_name(
        main_log.select(*columns),
        filter_branch_edits(
            branch_log, [ancestor for lineage in lineages for ancestor in lineage[1:]]
        ),
    )
    fork_versions = [branch.fork_version for lineage in lineages for branch in lineage]
    visible_changes = get_changes_visible_at(
        narrow_to(ancestor_log, tips, keys), [*keys, "branch_id"], fork_versions
    )
    lookups = LookupTable(ancestor_versions).join_from(
        tips.select(*keys, F.col("branch_id").alias("_child")), ["_child"], keys
    )
    nearest_state_template = "min_by(_then.state, _depth) FILTER (WHERE _side = '{0}' AND _then IS NOT NULL) AS {0}"
    parent_states = (
        look_up_as_of(lookups, visible_changes, [*keys, "branch_id"])
        .groupBy(*keys, F.col("_child").alias("branch_id"))
        .agg(
            F.expr(nearest_state_template.format("_base")),
            F.expr(nearest_state_template.format("_head")),
        )
    )
    return with_merge_changes(tips.join(parent_states, ["branch_id", *keys])).select(
        "branch_id", *keys, "_status", "_op", "_row.*"
    )


def _iter_ancestor_versions(lineage: Sequence[Branch]) -> Iterator[tuple]:
    """Yield each ancestor's last version visible in the parent at the fork and now. Main's branch id is None."""
    for side, start in (("_base", 0), ("_head", 1)):
        for depth, child in enumerate(lineage):
            max_visible_version = min(
                (branch.fork_version for branch in lineage[start : depth + 1]),
                default=_MAX_VERSION,
            )
            yield lineage[
                0
            ].branch_id, side, depth, child.parent_branch_id, max_visible_version


def with_merge_changes(states: DataFrame) -> DataFrame:
    """Add the `_status` of merging `_tip` into `_head` and, if only the tip changed, the `_op` and `_row` to apply."""
    is_clean = F.expr("_status = 'theirs'")
    change_columns = {
        "_op": F.when(is_clean, infer_operation("_head", "_tip")),
        "_row": F.when(is_clean, F.coalesce("_tip", "_head")),
    }
    return states.withColumn(
        "_status", merge_status("_base", "_head", "_tip")
    ).withColumns(change_columns)


def cherry_pick(
    main_log: DataFrame,
    branch_log: DataFrame,
    keys: ColumnNames,
    branches: Sequence[Branch],
    version: int,
) -> DataFrame:
    """Apply one version of main to each of `branches` that forked before it.

    For each branch and record changed by the version, return the `outcome` and the branch's resulting
    state. The outcome is `applied`, `present` (the branch already has the change) or `conflict`.
    """
    columns = [
        *keys,
        *POSITION_COLUMNS,
        "_op",
        *get_common_payload_columns(keys, main_log, branch_log.drop("branch_id")),
    ]
    target_branches = [branch for branch in branches if branch.fork_version < version]
    main_log = main_log.where(F.col("_version") <= version)
    version_changes = materialize(
        get_version_effects(main_log, keys, version).drop("_head")
    )
    changes_per_branch = version_changes.withColumn(
        "branch_id",
        F.expr(f"explode({bigint_array_sql(b.branch_id for b in target_branches)})"),
    )
    tips = get_branch_tips(
        narrow_to(branch_log, version_changes, keys).select(
            "branch_id", *escape_columns(columns)
        ),
        keys,
        target_branches,
    )
    return (
        _with_main_states(
            changes_per_branch,
            narrow_to(main_log, version_changes, keys),
            keys,
            target_branches,
        )
        .join(tips.withColumn("_edited", F.lit(True)), ["branch_id", *keys], "left")
        .withColumn("_current", F.expr("IF(_edited, _tip, _base)"))
        .withColumn(
            "outcome",
            F.expr("""CASE WHEN _current <=> _before THEN 'applied'
                           WHEN _current <=> _after THEN 'present'
                           ELSE 'conflict' END"""),
        )
        .withColumn("_row", F.expr("IF(outcome = 'applied', _after, _current)"))
        .select(
            "branch_id",
            *keys,
            "outcome",
            F.expr("_row IS NOT NULL AS is_live"),
            "_row.*",
        )
    )


def rebase(
    main_log: DataFrame,
    branch_log: DataFrame,
    keys: ColumnNames,
    branches: Sequence[Branch],
    onto: int,
) -> DataFrame:
    """Return the branches' deduplicated log rows with the `outcome` of replaying them on main's latest version `onto`.

    The outcome is `replayed` if the record is unchanged on main since the fork, `dropped` if main reached the
    same state as the branch, and `conflict` otherwise. Replayed rows get a `new_version`, numbered consecutively
    after `onto`. Columns that exist only in `branch_log` are passed through.
    """
    states = get_three_way_states(
        main_log,
        branch_log.select("branch_id", *escape_columns(main_log.columns)),
        keys,
        branches,
    )
    outcome = F.expr(
        "CASE WHEN _head <=> _base THEN 'replayed' WHEN _tip <=> _head THEN 'dropped' ELSE 'conflict' END"
    )
    outcomes = LookupTable(states.select("branch_id", *keys, outcome.alias("outcome")))
    branch_edits = filter_branch_edits(branch_log, branches)

    def with_outcome(df: DataFrame) -> DataFrame:
        return outcomes.join_from(df, ["branch_id", *keys], spread_by=POSITION_COLUMNS)

    branch_window = Window.partitionBy("branch_id").orderBy("_version")
    new_versions = LookupTable(
        with_outcome(branch_edits)
        .where("outcome = 'replayed'")
        .select("branch_id", "_version", "outcome")
        .distinct()
        .withColumn(
            "new_version", F.row_number().over(branch_window).cast("bigint") + onto
        )
    )
    changes = with_outcome(distinct_changes(branch_edits, [*keys, "branch_id"]))
    return new_versions.join_from(
        changes,
        ["branch_id", "_version", "outcome"],
        spread_by=[*keys, "_seq"],
        how="left",
    )
