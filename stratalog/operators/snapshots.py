"""Diff and patch snapshots: tables with one row per key and no null keys."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.digests import row_digest, set_digest
from stratalog.functions.rows import (
    ColumnNames,
    infer_operation,
    to_struct,
    quote_columns,
    get_common_payload_columns,
    union_by_name,
    escape_columns,
)
from stratalog.operators.skew import rank_within_group
from stratalog.sources.workspace import materialize

_TYPE_LABELS = {
    "string": "text",
    "bigint": "integer",
    "double": "float",
    "array<string>": "list",
}


def side_by_side(keys: ColumnNames, *tables: DataFrame) -> DataFrame:
    """Full outer join any number of tables with unique keys, shuffling each table once.

    Two tables use a plain join, which needs no shuffle if they are bucketed by the keys. Chaining more
    full joins would reshuffle the intermediate results, so additional tables use a union and group-by instead.
    """
    if len(tables) == 2:
        return tables[0].join(tables[1], list(keys), "full")
    unioned = union_by_name(*tables)
    aggregates = [
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in keys
    ]
    return unioned.repartition(*keys).groupBy(*keys).agg(*aggregates)


def align_snapshots(keys: ColumnNames, **snapshots: DataFrame) -> DataFrame:
    """Full outer join snapshots on `keys`, with each payload in a struct column named after its keyword argument."""
    payload = get_common_payload_columns(keys, *snapshots.values())
    return side_by_side(
        keys,
        *[
            table.select(*keys, to_struct(payload).alias(name))
            for name, table in snapshots.items()
        ],
    )


def to_change_set(
    states: DataFrame, keys: ColumnNames, old: str, new: str, *extra_columns: str
) -> DataFrame:
    """Build a change set from two state columns. Deletes carry the old payload; inserts and updates carry the new."""
    changed = states.withColumns(
        {"_op": infer_operation(old, new), "_row": F.coalesce(new, old)}
    ).where("_op IS NOT NULL")
    return changed.select(*keys, "_op", *extra_columns, "_row.*")


def snapshot_diff(old: DataFrame, new: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return the inserts, updates and deletes that turn `old` into `new`."""
    return to_change_set(
        align_snapshots(keys, _old=old, _new=new), keys, "_old", "_new"
    )


def apply_changes(base: DataFrame, changes: DataFrame, keys: ColumnNames) -> DataFrame:
    """Apply a change set with one row per key: deletes remove the record and all other operations upsert it.

    Only the changed keys are joined to `base`, so `base` isn't shuffled when they are small enough for
    Spark to broadcast.
    """
    columns = [*keys, *escape_columns(get_common_payload_columns(keys, base, changes))]
    unchanged = base.join(changes.select(*keys), list(keys), "left_anti")
    return unchanged.select(*columns).unionByName(
        changes.where("_op <> 'delete'").select(*columns)
    )


def _get_updated_records(
    old: DataFrame, new: DataFrame, keys: ColumnNames
) -> DataFrame:
    states = align_snapshots(keys, _old=old, _new=new)
    return states.where("_old IS NOT NULL AND _new IS NOT NULL AND NOT _old <=> _new")


def _cell_differs(column: str) -> str:
    return f"NOT _old.{quote_columns(column)} <=> _new.{quote_columns(column)}"


def column_change_counts(
    old: DataFrame, new: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Count the changed values in each payload column, for records present in both snapshots."""
    payload = get_common_payload_columns(keys, old, new)
    counts = _get_updated_records(old, new, keys).agg(
        *[F.expr(f"count_if({_cell_differs(name)})").alias(name) for name in payload]
    )
    return counts.unpivot([], None, "column_name", "n_changed")


def cell_diff(old: DataFrame, new: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return one row per changed cell, for records present in both snapshots.

    Data types are preserved: each type in the payload gets a pair of columns such as `old_text` and
    `new_text`, and each row populates only the pair that matches its cell's type.
    """
    payload = get_common_payload_columns(keys, old, new)
    column_types = dict(old.dtypes)
    type_labels = {
        column_types[name]: _TYPE_LABELS.get(
            column_types[name], re.sub(r"\W+", "_", column_types[name]).strip("_")
        )
        for name in payload
    }

    def build_cell_struct(index: int, name: str) -> str:
        values = [
            (
                f"_{side}.{quote_columns(name)}"
                if data_type == column_types[name]
                else "NULL"
            )
            + f" AS {side}_{label}"
            for data_type, label in type_labels.items()
            for side in ("old", "new")
        ]
        return f"struct({_cell_differs(name)} AS _differs, {index} AS column_name, {', '.join(values)})"

    cells = F.expr(
        f"inline(array({', '.join(build_cell_struct(index, name) for index, name in enumerate(payload))}))"
    )
    changed = (
        _get_updated_records(old, new, keys)
        .select(*keys, cells)
        .where("_differs")
        .drop("_differs")
    )
    return changed.withColumn("column_name", F.get(F.lit(payload), "column_name"))


def find_rekeyed_records(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Match deleted records to inserted records with the same payload, returning `old_id` and `new_id`.

    When several records share a payload, they are matched in key order and flagged `ambiguous`. All-null
    payloads can't identify a record and are excluded.
    """
    has_value = " OR ".join(
        f"_row.{quote_columns(name)} IS NOT NULL"
        for name in get_common_payload_columns([key], old, new)
    )
    unmatched = materialize(
        align_snapshots([key], _old=old, _new=new)
        .where("_old IS NULL OR _new IS NULL")
        .selectExpr(
            f"{quote_columns(key)} AS _id",
            "_old IS NULL AS _added",
            "coalesce(_old, _new) AS _row",
        )
        .where(has_value)
    )
    return (
        rank_within_group(unmatched, ["_row", "_added"], ["_id"])
        .groupBy("_row", "_rank")
        .agg(
            F.expr("max(_id) FILTER (WHERE NOT _added) AS old_id"),
            F.expr("max(_id) FILTER (WHERE _added) AS new_id"),
            F.expr("max(_size) > 1 AS ambiguous"),
        )
        .where("old_id IS NOT NULL AND new_id IS NOT NULL")
        .drop("_row", "_rank")
    )


def compute_range_digests(snapshot: DataFrame, key: str, width: int) -> DataFrame:
    """Compute `n_records` and `digest` for each range of `width` integer keys. Replicas can run this independently."""
    return (
        snapshot.select(
            F.expr(
                f"{quote_columns(key)} - pmod({quote_columns(key)}, {int(width)}) AS range_start"
            ),
            row_digest(snapshot, snapshot.columns).alias("_digest"),
        )
        .groupBy("range_start")
        .agg(F.count("*").alias("n_records"), set_digest("_digest").alias("digest"))
    )


def compare_ranges(
    ours: DataFrame, theirs: DataFrame, key: str, width: int
) -> DataFrame:
    """Report which key ranges differ between two snapshots. Only digests are shuffled, never records."""
    get_common_payload_columns([key], ours, theirs)
    range_digests = [
        compute_range_digests(snapshot, key, width).toDF(
            "range_start", f"n_{side}", f"{side}_digest"
        )
        for side, snapshot in (("ours", ours), ("theirs", theirs))
    ]
    return side_by_side(["range_start"], *range_digests).selectExpr(
        "range_start",
        "coalesce(n_ours, 0) AS n_ours",
        "coalesce(n_theirs, 0) AS n_theirs",
        "NOT ours_digest <=> theirs_digest AS differs",
        "ours_digest",
        "theirs_digest",
    )
