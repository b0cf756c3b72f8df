"""The staging area: unvalidated edits, ordered by `_seq`, pending the next commit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalog.functions.rows import (
    OPS,
    ColumnNames,
    infer_operation,
    to_struct,
    get_payload_columns,
    quote_columns,
    get_common_payload_columns,
    state_after,
    escape_columns,
)
from stratalog.operators.skew import get_latest_per_group, narrow_to
from stratalog.operators.snapshots import side_by_side


def has_null_key(keys: ColumnNames) -> str:
    return " OR ".join(f"{quote_columns(key)} IS NULL" for key in keys)


def rejection_reason(keys: ColumnNames) -> Column:
    """Return the reason an edit is invalid (`null_key` or `bad_op`), or null if it is valid."""
    return F.expr(
        f"CASE WHEN {has_null_key(keys)} THEN 'null_key' WHEN _op IN {OPS} THEN NULL ELSE 'bad_op' END"
    )


def get_staged_changes(edits: DataFrame, keys: ColumnNames) -> DataFrame:
    """Deduplicate staged edits into a change set, keeping the latest valid edit per key."""
    return get_latest_per_group(
        edits.where(rejection_reason(keys).isNull()), keys, ["_seq"]
    )


def count_variants(table: DataFrame, keys: ColumnNames) -> DataFrame:
    """Count the total rows (`n_rows`) and distinct rows (`n_variants`) per key, including null keys."""
    row_counts = table.groupBy(*escape_columns(table.columns)).agg(
        F.count("*").alias("_copies")
    )
    return row_counts.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants")
    )


def validate_keys(table: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return keys that are null (`null_key`) or duplicated, with identical (`copies`) or conflicting (`clash`) rows."""
    get_payload_columns(table, keys)
    problem = f"CASE WHEN {has_null_key(keys)} THEN 'null_key' WHEN n_variants = 1 THEN 'copies' ELSE 'clash' END"
    invalid_keys = count_variants(table, keys).where(
        f"n_rows > 1 OR {has_null_key(keys)}"
    )
    return invalid_keys.select(
        *keys, F.expr(problem).alias("problem"), "n_rows", "n_variants"
    )


def stage_status(
    committed: DataFrame, edits: DataFrame, working: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Return each changed record's staged change (committed to staged) and unstaged change (staged to working)."""
    payload = get_common_payload_columns(keys, committed, edits, working)
    states = side_by_side(
        keys,
        committed.select(*keys, to_struct(payload).alias("_committed")),
        get_staged_changes(edits, keys).select(
            *keys, "_op", state_after(payload).alias("_edited")
        ),
        working.select(*keys, to_struct(payload).alias("_working")),
    ).withColumn("_staged", F.expr("IF(_op IS NULL, _committed, _edited)"))
    change_columns = {
        "staged_change": infer_operation("_committed", "_staged"),
        "unstaged_change": infer_operation("_staged", "_working"),
    }
    changed = (
        states.withColumns(change_columns)
        .select(*keys, *change_columns)
        .dropna(how="all", subset=list(change_columns))
    )
    return changed.fillna("none", list(change_columns))


def classify_staged_edits(
    log: DataFrame,
    edits: DataFrame,
    keys: ColumnNames,
    passthrough_columns: ColumnNames = (),
) -> DataFrame:
    """Return the latest valid edit per key, with the `outcome` of committing it.

    The outcome is `unchanged` if the edit is a no-op, `stale` if the record was written after the edit's
    `read_version`, and otherwise the effective operation on the current table.
    `passthrough_columns` lists additional columns of `edits` that are not part of the payload.
    """
    payload = get_common_payload_columns(
        keys, log, edits.drop("read_version", *passthrough_columns)
    )
    latest_records = get_latest_per_group(narrow_to(log, edits, keys), keys).select(
        *keys,
        F.col("_version").alias("_head_version"),
        state_after(payload).alias("_head"),
    )
    outcome = F.expr("""CASE WHEN _effect IS NULL THEN 'unchanged'
                             WHEN _head_version > read_version THEN 'stale'
                             ELSE _effect END AS outcome""")
    return (
        get_staged_changes(edits, keys)
        .withColumn("_edited", state_after(payload))
        .join(latest_records, list(keys), "left")
        .withColumn("_effect", infer_operation("_head", "_edited"))
        .select(*escape_columns(edits.columns), outcome)
    )
