"""Time travel queries that reconstruct past states of a table from its change log.

A log holds the key columns, `_version`, `_seq`, `_op` and the full payload of every change. The
highest (`_version`, `_seq`) wins, and rows with the same keys and position are duplicates. Deletes are
filtered out only after the latest change is selected, since dropping them earlier would resurrect older rows.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalog.functions.rows import (
    POSITION_COLUMNS,
    ColumnNames,
    infer_operation,
    get_payload_columns,
    quote_columns,
    union_by_name,
    state_after,
)
from stratalog.functions.versions import (
    bigint_array_sql,
    version_bucket_index,
    timestamp_sql,
)
from stratalog.operators.skew import get_latest_per_group, narrow_to
from stratalog.operators.snapshots import to_change_set


def get_head_version(log: DataFrame) -> int:
    """Return the log's latest version, or 0 if the log is empty."""
    return log.selectExpr("coalesce(max(_version), 0)").first()[0]


def distinct_changes(log: DataFrame, keys: ColumnNames) -> DataFrame:
    """Deduplicate the log by keys and position, preserving all values exactly."""
    return get_latest_per_group(log, [*keys, *POSITION_COLUMNS], ["_seq"])


def squash_changes(log: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return each record's last change in each version.

    This limits every record, even a hot key, to one row per table version, which makes it safe to
    run a window over one record's history.
    """
    return get_latest_per_group(log, [*keys, "_version"], ["_seq"])


def get_live_rows(latest_changes: DataFrame) -> DataFrame:
    """Convert each record's latest change to a table row, dropping deletes and the `_op` column."""
    return latest_changes.where("_op <> 'delete'").drop("_op")


def snapshot_as_of(
    log: DataFrame, keys: ColumnNames, version: int | None = None
) -> DataFrame:
    """Return the table at `version`, by default the latest, with the position of each row's last change."""
    return get_live_rows(
        get_latest_per_group(
            log if version is None else log.where(F.col("_version") <= version), keys
        )
    )


def get_snapshots_at(
    log: DataFrame, keys: ColumnNames, versions: Iterable[int]
) -> DataFrame:
    """Return snapshots at several versions, identified by `_as_of`, in one pass over the log."""
    sorted_versions = sorted(set(versions))
    visible = log.where(
        f"_version <= array_max({bigint_array_sql(sorted_versions)})"
    ).withColumn("_slot", version_bucket_index(sorted_versions))
    next_bucket = F.lead("_slot", default=len(sorted_versions)).over(
        Window.partitionBy(*keys).orderBy("_slot")
    )
    return (
        get_live_rows(
            get_latest_per_group(visible, [*keys, "_slot"]).withColumn(
                "_next", next_bucket
            )
        )
        .withColumn(
            "_as_of",
            F.expr(
                f"explode(slice({bigint_array_sql(sorted_versions)}, _slot + 1, _next - _slot))"
            ),
        )
        .drop("_slot", "_next")
    )


def get_changes_visible_at(
    log: DataFrame, keys: ColumnNames, versions: Iterable[int]
) -> DataFrame:
    """Keep only each record's latest change as of each of `versions` and as of the head version."""
    return get_latest_per_group(
        log.withColumn("_slot", version_bucket_index(sorted(set(versions)))),
        [*keys, "_slot"],
    ).drop("_slot")


def get_states_at(
    log: DataFrame, keys: ColumnNames, **versions: int | None
) -> DataFrame:
    """Return one row per record with a state column for each named version. None means the latest version."""

    def build_state_sql(version: int | None) -> str:
        version_filter = "true" if version is None else f"_version <= {int(version)}"
        return f"max_by(_state, struct(_version, _seq)) FILTER (WHERE {version_filter})"

    changes = log.withColumn("_state", state_after(get_payload_columns(log, keys)))
    return changes.groupBy(*keys).agg(
        *[
            F.expr(build_state_sql(version)).alias(name)
            for name, version in versions.items()
        ]
    )


def look_up_as_of(
    requests: DataFrame, changes: DataFrame, keys: ColumnNames
) -> DataFrame:
    """As-of join `requests` to `changes` at the version in each request's `_as_of` column.

    Adds `_then`, the change in effect at that version, and `_now`, the record's latest change. Each is
    a struct of `_version` and `state`, or null if there is no such change. A record's requests and changes
    share one window partition, so both must be small: squash the log and deduplicate the requests first.
    """
    change = F.struct(
        "_version", state_after(get_payload_columns(changes, keys)).alias("state")
    )
    timeline = union_by_name(
        changes.select(
            *keys, F.col("_version").alias("_as_of"), change.alias("_change")
        ),
        requests,
    )
    window = Window.partitionBy(*keys).orderBy("_as_of", F.isnull("_change"))
    last_change = F.last("_change", ignorenulls=True)
    resolved = timeline.withColumns(
        {
            "_then": last_change.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_now": last_change.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return resolved.where("_change IS NULL").drop("_change")


def get_version_at_time(versions: DataFrame, timestamp: datetime) -> int | None:
    """Return the highest version committed at or before `timestamp`, if any. Commit times need not be monotonic."""
    return (
        versions.where(f"committed_at <= {timestamp_sql(timestamp)}")
        .selectExpr("max(_version)")
        .first()[0]
    )


def snapshot_at_time(
    log: DataFrame, versions: DataFrame, keys: ColumnNames, timestamp: datetime
) -> DataFrame:
    """Return the table as a reader saw it at `timestamp`, based on each change's `received_at`.

    A row is `restated` if a newer change within the same version range arrived after `timestamp`.
    """
    version = get_version_at_time(versions, timestamp)
    columns = quote_columns(
        *POSITION_COLUMNS, "_op", *get_payload_columns(log.drop("received_at"), keys)
    )
    latest_received_sql = f"max_by(struct({columns}), struct(_version, _seq)) FILTER (WHERE received_at <= {timestamp_sql(timestamp)})"
    return get_live_rows(
        log.where("false" if version is None else f"_version <= {version}")
        .groupBy(*keys)
        .agg(
            F.expr(latest_received_sql).alias("_seen"),
            F.expr("max(struct(_version, _seq)) AS _final"),
        )
        .select(
            *keys,
            "_seen.*",
            F.expr("_final > struct(_seen._version, _seen._seq) AS restated"),
        )
    )


def version_diff(
    log: DataFrame, keys: ColumnNames, old_version: int, new_version: int
) -> DataFrame:
    """Return the net changes from `old_version` to `new_version`, in either direction, with each record's `n_edits`."""
    earlier, later = sorted((old_version, new_version))
    log = log.where(F.col("_version") <= later)
    changes_in_range = log.where(F.col("_version") > earlier)
    edit_counts = changes_in_range.groupBy(*keys).agg(
        F.count_distinct(*POSITION_COLUMNS).alias("n_edits")
    )
    states = get_states_at(
        narrow_to(log, changes_in_range, keys), keys, _old=old_version, _new=new_version
    )
    return to_change_set(states, keys, "_old", "_new").join(edit_counts, list(keys))


def get_version_effects(log: DataFrame, keys: ColumnNames, version: int) -> DataFrame:
    """Return the records with a net change in `version`, with their states `_before` it, `_after` it and at `_head`."""
    affected_log = narrow_to(log, log.where(F.col("_version") == version), keys)
    return get_states_at(
        affected_log, keys, _before=version - 1, _after=version, _head=None
    ).where("NOT _before <=> _after")


def revert_version(log: DataFrame, keys: ColumnNames, version: int) -> DataFrame:
    """Return the changes that undo one version without overwriting later edits.

    A record whose current state matches its state after that version is `reverted` and gets an `_op` and
    payload. The others are reported as `already_undone` or as a `conflict`.
    """
    return (
        get_version_effects(log, keys, version)
        .withColumn(
            "outcome",
            F.expr("""CASE WHEN _head <=> _after THEN 'reverted'
                           WHEN _head <=> _before THEN 'already_undone'
                           ELSE 'conflict' END"""),
        )
        .withColumns(
            {
                "_op": F.when(
                    F.expr("outcome = 'reverted'"), infer_operation("_head", "_before")
                ),
                "_row": F.expr(
                    "IF(outcome = 'reverted', coalesce(_before, _head), NULL)"
                ),
            }
        )
        .select(*keys, "outcome", "_op", "_row.*")
    )


def compact_changes(
    log: DataFrame, keys: ColumnNames, pinned_versions: Iterable[int], keep_from: int
) -> DataFrame:
    """Return the minimal log that reproduces the table at `pinned_versions` and every version from `keep_from` on."""
    boundaries = sorted(
        {version for version in pinned_versions if version < keep_from} | {keep_from}
    )
    bucketed = log.withColumns(
        {
            "_slot": version_bucket_index(boundaries),
            "_recent": F.greatest("_version", F.lit(keep_from)),
        }
    )
    previous_op = F.lag("_op", default="delete").over(
        Window.partitionBy(*keys).orderBy("_version")
    )
    return (
        get_latest_per_group(bucketed, [*keys, "_slot", "_recent"])
        .withColumn("_previous_op", previous_op)
        .where("_op <> 'delete' OR _previous_op <> 'delete'")
        .drop("_slot", "_recent", "_previous_op")
    )
