"""Operators over a table's full history: validity intervals, change images, blame and per-version totals.

Every operator squashes the log first, so window functions see at most one row per record and version.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stratalog.functions.rows import (
    METADATA_COLUMNS,
    ColumnNames,
    infer_operation,
    get_payload_columns,
    quote_columns,
    state_after,
    escape_columns,
)
from stratalog.operators.time_travel import get_live_rows, squash_changes


def version_window(keys: ColumnNames) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_version")


def with_validity_intervals(log: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return each squashed change, including deletes, with its validity interval `[_valid_from, _valid_to)`."""
    return squash_changes(log, keys).select(
        *keys,
        F.col("_version").alias("_valid_from"),
        F.lead("_version").over(version_window(keys)).alias("_valid_to"),
        "_op",
        *escape_columns(get_payload_columns(log, keys)),
    )


def row_history(log: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return every version of every row, valid over `[_valid_from, _valid_to)`. Current rows have a null end."""
    return get_live_rows(with_validity_intervals(log, keys))


def get_state_transitions(
    log: DataFrame, keys: ColumnNames, *passthrough_columns: str
) -> DataFrame:
    """Return each record's state `_before` and `_after` each version that writes to it.

    `passthrough_columns` are included in the output but are not part of the payload.
    """
    payload_columns = get_payload_columns(log.drop(*passthrough_columns), keys)
    return (
        squash_changes(log, keys)
        .select(
            *keys,
            "_version",
            *passthrough_columns,
            state_after(payload_columns).alias("_after"),
        )
        .withColumn("_before", F.lag("_after").over(version_window(keys)))
    )


def change_images(log: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return each version's net changes as `insert`, `delete`, `update_before` and `update_after` CDC images."""
    images = F.expr("""stack(2,
        IF(_after IS NULL, 'delete', 'update_before'), _before,
        IF(_before IS NULL, 'insert', 'update_after'), _after) AS (image, _row)""")
    return (
        get_state_transitions(log, keys)
        .where("NOT _before <=> _after")
        .select(*keys, "_version", images)
        .where("_row IS NOT NULL")
        .select(*keys, "_version", "image", "_row.*")
    )


def tracked_column_history(
    log: DataFrame, keys: ColumnNames, tracked_columns: ColumnNames
) -> DataFrame:
    """Build an SCD Type 2 table: one row per run of equal `tracked_columns` values, with its `n_changes`."""
    window = version_window(keys)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        get_state_transitions(
            log.select(*keys, *METADATA_COLUMNS, *tracked_columns), keys
        )
        .withColumn(
            "_remaining",
            F.count("*").over(unbounded_window) - F.row_number().over(window) + 1,
        )
        .where("NOT _before <=> _after")
        .withColumns(
            {
                "_valid_to": F.lead("_version").over(window),
                "n_changes": F.col("_remaining")
                - F.lead("_remaining", default=0).over(window),
            }
        )
        .where("_after IS NOT NULL")
        .select(
            *keys,
            F.col("_version").alias("_valid_from"),
            "_valid_to",
            "_after.*",
            "n_changes",
        )
    )


def cell_blame(log: DataFrame, versions: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return the `_version` and `editor` that last changed the value of each cell in the current table."""
    payload_columns = get_payload_columns(log.drop("editor"), keys)

    def last_change_sql(name: str) -> str:
        is_changed = f"_before IS NULL OR NOT _before.{quote_columns(name)} <=> _after.{quote_columns(name)}"
        return f"max(struct(_version, editor)) FILTER (WHERE {is_changed})"

    return (
        get_state_transitions(log, keys, "editor")
        .groupBy(*keys)
        .agg(
            F.expr("max_by(_after IS NOT NULL, _version) AS _live"),
            *[F.expr(last_change_sql(name)).alias(name) for name in payload_columns],
        )
        .where("_live")
        .unpivot(list(keys), escape_columns(payload_columns), "column_name", "_set")
        .select(*keys, "column_name", "_set.*")
        .join(versions.select("_version", "committed_at"), "_version", "left")
        .select(*keys, "column_name", "_version", "editor", "committed_at")
    )


def version_stats(log: DataFrame, versions: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return each version's edit count, net inserts, updates and deletes, and resulting row count."""
    edit_counts = log.groupBy("_version").agg(
        F.count_distinct(*keys, "_seq").alias("n_edits")
    )
    operation_counts = (
        get_state_transitions(log, keys)
        .withColumn("_op", infer_operation("_before", "_after"))
        .groupBy("_version")
        .agg(
            F.expr("count_if(_op = 'insert') AS n_inserted"),
            F.expr("count_if(_op = 'update') AS n_updated"),
            F.expr("count_if(_op = 'delete') AS n_deleted"),
        )
    )
    # The running sum uses an unpartitioned window, but its input is only one row per version.
    return (
        versions.select("_version", "author", "committed_at")
        .join(edit_counts.join(operation_counts, "_version"), "_version", "full")
        .fillna(0)
        .withColumn(
            "n_live", F.expr("sum(n_inserted - n_deleted) OVER (ORDER BY _version)")
        )
    )


def totals_by_version(
    log: DataFrame, keys: ColumnNames, group_column: str, amount_column: str
) -> DataFrame:
    """Return the live record count and the sum of `amount_column` per `group_column` at every version of the log.

    Totals are computed incrementally, without rebuilding snapshots. Each change is subtracted from its old group
    and added to its new one. These deltas are aggregated per group and version, then accumulated in a running sum.
    """
    numbering_exprs = (
        "row_number() OVER (ORDER BY _version) AS _number",
        "int(count(*) OVER ()) AS _last",
    )
    versions = (
        log.select("_version").distinct().selectExpr("_version", *numbering_exprs)
    )
    total_column = f"{amount_column}_sum"
    deltas = (
        get_state_transitions(
            log.select(*keys, *METADATA_COLUMNS, group_column, amount_column), keys
        )
        .where("NOT _before <=> _after")
        .selectExpr("_version", "stack(2, -1, _before, 1, _after) AS (_sign, _row)")
        .where("_row IS NOT NULL")
        .select("_version", "_sign", "_row.*")
        .groupBy(group_column, "_version")
        .agg(
            F.sum("_sign").alias("_count"),
            F.expr(
                f"sum(_sign * coalesce({quote_columns(amount_column)}, 0)) AS _amount"
            ),
        )
    )
    window = version_window([group_column])
    return (
        deltas.join(versions, "_version")
        .select(
            group_column,
            "_number",
            F.coalesce(F.lead("_number").over(window) - 1, "_last").alias(
                "_unchanged_until"
            ),
            F.sum("_count").over(window).alias("n_records"),
            F.sum("_amount").over(window).alias(total_column),
        )
        .where("n_records > 0")
        .withColumn("_number", F.expr("explode(sequence(_number, _unchanged_until))"))
        .join(versions, "_number")
        .select("_version", group_column, "n_records", total_column)
    )
