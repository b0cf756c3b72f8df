"""Three-way merge of two edited copies of a snapshot against their common base."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.rows import (
    ColumnNames,
    merge_status,
    get_payload_columns,
    quote_columns,
    escape_columns,
)
from stratalog.operators.skew import salted_join
from stratalog.operators.snapshots import align_snapshots, to_change_set
from stratalog.sources.workspace import materialize

MERGE_SIDES = ("base", "ours", "theirs", "merged")

# SQL expression that resolves a conflict under each policy. The "edit" policies always prefer an edit to a delete.
CONFLICT_POLICIES = {
    "ours": "_ours",
    "theirs": "_theirs",
    "our_edit": "coalesce(_ours, _theirs)",
    "their_edit": "coalesce(_theirs, _ours)",
}


def three_way_merge(
    base: DataFrame, ours: DataFrame, theirs: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Return one row per key with its `_status` and the states `_base`, `_ours`, `_theirs` and `_merged`.

    Whole rows are compared. A null `_merged` means the record was deleted, unless the status is
    `conflict`, which the caller must resolve.
    """
    return (
        align_snapshots(keys, _base=base, _ours=ours, _theirs=theirs)
        .select(
            *keys,
            merge_status("_base", "_ours", "_theirs").alias("_status"),
            "_base",
            "_ours",
            "_theirs",
        )
        .withColumn(
            "_merged",
            F.expr(
                "CASE _status WHEN 'conflict' THEN NULL WHEN 'theirs' THEN _theirs ELSE _ours END"
            ),
        )
    )


def flatten_merge(merged: DataFrame, keys: ColumnNames) -> DataFrame:
    """Flatten the state structs of a merge result into flags like `in_base` and columns like `base_title`."""
    payload_columns = merged.schema["_base"].dataType.names
    flag_exprs = [f"_{side} IS NOT NULL AS in_{side}" for side in MERGE_SIDES]
    value_exprs = [
        f"_{side}.{quote_columns(name)} AS {quote_columns(f'{side}_{name}')}"
        for side in MERGE_SIDES
        for name in payload_columns
    ]
    return merged.selectExpr(
        *escape_columns(keys), "_status", *flag_exprs, *value_exprs
    )


def cell_merge(
    base: DataFrame, ours: DataFrame, theirs: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Merge column by column, preserving edits that the two sides made to different cells of a record.

    The `outcome` is `merged`, `deleted`, `cell_conflict` (see `conflict_columns`) or `row_conflict`.
    A `row_conflict` occurs when a conflicting record is missing from a snapshot, so it can only be merged as a whole.
    """
    payload_columns = get_payload_columns(base, keys)
    cell_refs = {
        name: [f"_{side}.{quote_columns(name)}" for side in ("base", "ours", "theirs")]
        for name in payload_columns
    }
    conflict_columns = F.array(
        *[
            F.when(merge_status(*cell_refs[name]) == "conflict", name)
            for name in sorted(payload_columns)
        ]
    )
    merged_cells_sql = ", ".join(
        f"IF({our_cell} <=> {base_cell}, {their_cell}, {our_cell}) AS {quote_columns(name)}"
        for name, (base_cell, our_cell, their_cell) in cell_refs.items()
    )
    return (
        three_way_merge(base, ours, theirs, keys)
        .withColumn(
            "_by_cell",
            F.expr(
                "_status = 'conflict' AND _base IS NOT NULL AND _ours IS NOT NULL AND _theirs IS NOT NULL"
            ),
        )
        .withColumn(
            "conflict_columns",
            F.when(F.col("_by_cell"), F.array_compact(conflict_columns)).otherwise(
                F.array()
            ),
        )
        .withColumn(
            "outcome",
            F.expr(
                """CASE WHEN _by_cell THEN IF(size(conflict_columns) > 0, 'cell_conflict', 'merged')
                           WHEN _status = 'conflict' THEN 'row_conflict'
                           WHEN _merged IS NULL THEN 'deleted'
                           ELSE 'merged' END"""
            ),
        )
        .withColumn(
            "_row",
            F.expr(
                f"IF(_by_cell AND outcome = 'merged', struct({merged_cells_sql}), _merged)"
            ),
        )
        .select(*keys, "outcome", "conflict_columns", "_row.*")
    )


def resolve_conflicts(
    base: DataFrame,
    ours: DataFrame,
    theirs: DataFrame,
    keys: ColumnNames,
    policy: str = "their_edit",
) -> DataFrame:
    """Return the change set from `ours` to the merge result, resolving conflicts by one of `CONFLICT_POLICIES`."""
    return to_change_set(
        _settled(base, ours, theirs, keys, policy),
        keys,
        "_ours",
        "_merged",
        "was_conflict",
    )


def _settled(
    base: DataFrame, ours: DataFrame, theirs: DataFrame, keys: ColumnNames, policy: str
) -> DataFrame:
    if policy not in CONFLICT_POLICIES:
        raise ValueError(
            f"unknown policy {policy!r}; choose one of {sorted(CONFLICT_POLICIES)}"
        )
    return (
        three_way_merge(base, ours, theirs, keys)
        .withColumn("was_conflict", F.expr("_status = 'conflict'"))
        .withColumn(
            "_merged", F.expr(f"IF(was_conflict, {CONFLICT_POLICIES[policy]}, _merged)")
        )
    )


def merge_broken_links(
    base: DataFrame,
    ours: DataFrame,
    theirs: DataFrame,
    key: str,
    link: str,
    policy: str = "ours",
) -> DataFrame:
    """Return the merged records whose `link` references a record that is missing from the merge result.

    `in_ours` and `in_theirs` indicate whether that side already had the broken link. If neither did, the
    merge introduced it (`by_merge`): one side linked to a record that the other deleted.
    """
    quoted_link = quote_columns(link)
    records = materialize(
        _settled(base, ours, theirs, [key], policy).selectExpr(
            quote_columns(key),
            f"_merged.{quoted_link} AS {quoted_link}",
            *[
                f"_{side}.{quoted_link} <=> _merged.{quoted_link} AS _{side}_links"
                for side in ("ours", "theirs")
            ],
            *[
                f"_{side} IS NOT NULL AS _in_{side}"
                for side in ("ours", "theirs", "merged")
            ],
        )
    )
    links = records.where(f"{quoted_link} IS NOT NULL").select(
        key, link, "_ours_links", "_theirs_links"
    )
    targets = records.select(
        F.col(key).alias(link), "_in_ours", "_in_theirs", "_in_merged"
    )
    return (
        salted_join(links, targets, [link], spread_by=[key], how="left")
        .where("_in_merged IS NOT TRUE")
        .selectExpr(
            quote_columns(key),
            quoted_link,
            "_ours_links AND _in_ours IS NOT TRUE AS in_ours",
            "_theirs_links AND _in_theirs IS NOT TRUE AS in_theirs",
        )
        .withColumn("by_merge", F.expr("NOT (in_ours OR in_theirs)"))
    )
