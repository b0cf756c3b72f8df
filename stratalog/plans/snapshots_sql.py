"""DuckDB reference queries for `snapshots`."""

from stratalog.plans.catalogue_sql import (
    PAYLOAD,
    PAYLOAD_COLUMNS,
    PAYLOAD_STRUCT,
    STAGED_CHANGES,
    change_op_sql,
    payload_fields_sql,
    merge_status_sql,
    same,
)

_JOINED_SNAPSHOTS = f"""(SELECT * FROM (SELECT record_id, {PAYLOAD_STRUCT} AS base FROM snap_base)
    FULL JOIN (SELECT record_id, {PAYLOAD_STRUCT} AS ours FROM snap_ours) USING (record_id)
    FULL JOIN (SELECT record_id, {PAYLOAD_STRUCT} AS theirs FROM snap_theirs) USING (record_id))"""
_MERGED = f"""(SELECT *, {merge_status_sql("base", "ours", "theirs")} AS _status,
    CASE WHEN _status = 'theirs' THEN theirs WHEN _status <> 'conflict' THEN ours END AS merged FROM {_JOINED_SNAPSHOTS})"""
_COLUMN_TYPE_LABELS = dict(
    zip(PAYLOAD_COLUMNS, ("text", "text", "integer", "float", "integer", "list"))
)

SNAPSHOT_DIFF = f"""
SELECT record_id, {change_op_sql("base", "ours")} AS _op, {payload_fields_sql("coalesce(ours, base)")}
FROM {_JOINED_SNAPSHOTS} WHERE _op IS NOT NULL"""

CELL_DIFF = " UNION ALL BY NAME ".join(
    f"""SELECT record_id, '{name}' AS column_name, base.{name} AS old_{type_label}, ours.{name} AS new_{type_label}
    FROM snap_base base JOIN snap_ours ours USING (record_id) WHERE base.{name} IS DISTINCT FROM ours.{name}"""
    for name, type_label in _COLUMN_TYPE_LABELS.items()
)

COLUMN_CHANGE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_changed
    FROM snap_base base JOIN snap_theirs theirs USING (record_id) WHERE base.{name} IS DISTINCT FROM theirs.{name}"""
    for name in PAYLOAD_COLUMNS
)

REKEYED_RECORDS = f"""
WITH unmatched AS (
    SELECT record_id, base IS NULL AS added, coalesce(base, ours) AS content,
        row_number() OVER (PARTITION BY content, added ORDER BY record_id) AS place,
        count(*) OVER (PARTITION BY content, added) AS alike
    FROM {_JOINED_SNAPSHOTS} WHERE (base IS NULL) <> (ours IS NULL))
SELECT gone.record_id AS old_id, came.record_id AS new_id, gone.alike > 1 OR came.alike > 1 AS ambiguous
FROM unmatched gone JOIN unmatched came ON {same("gone.content", "came.content")} AND gone.place = came.place
WHERE came.added AND NOT gone.added
    AND ({" OR ".join(f"gone.content.{name} IS NOT NULL" for name in PAYLOAD_COLUMNS)})"""

# Returns only the row counts and whether each range differs; the digest values are not reproduced.
DIFFERING_RANGES = f"""
SELECT record_id - (record_id % 1000 + 1000) % 1000 AS range_start, count(ours) AS n_ours, count(theirs) AS n_theirs,
    bool_or(ours IS DISTINCT FROM theirs) AS differs
FROM {_JOINED_SNAPSHOTS} WHERE coalesce(ours, theirs) IS NOT NULL GROUP BY ALL"""

APPLY_CHANGES = f"""
SELECT record_id, {PAYLOAD} FROM snap_base ANTI JOIN {STAGED_CHANGES} USING (record_id)
UNION ALL SELECT record_id, {PAYLOAD} FROM {STAGED_CHANGES} WHERE _op <> 'delete'"""

VALIDATE_KEYS = f"""
SELECT record_id,
    CASE WHEN record_id IS NULL THEN 'null_key' WHEN n_variants = 1 THEN 'copies' ELSE 'clash' END AS problem,
    n_rows, n_variants
FROM (SELECT record_id, count(*) AS n_rows, count(DISTINCT struct_pack(_op, {PAYLOAD})) AS n_variants
      FROM staged_edits GROUP BY ALL)
WHERE n_rows > 1 OR record_id IS NULL"""

STAGE_STATUS = f"""
SELECT record_id, coalesce({change_op_sql("base", "staged")}, 'none') AS staged_change,
    coalesce({change_op_sql("staged", "ours")}, 'none') AS unstaged_change
FROM {_JOINED_SNAPSHOTS} FULL JOIN (SELECT record_id, {PAYLOAD_STRUCT} AS staged FROM ({APPLY_CHANGES})) USING (record_id)
WHERE staged_change <> 'none' OR unstaged_change <> 'none'"""

THREE_WAY_MERGE = f"""
SELECT record_id, _status, base IS NOT NULL AS in_base, ours IS NOT NULL AS in_ours, theirs IS NOT NULL AS in_theirs,
    merged IS NOT NULL AS in_merged,
    {", ".join(payload_fields_sql(side, f"{side}_") for side in ("base", "ours", "theirs", "merged"))}
FROM {_MERGED}"""

_CELL_STATUS = {
    name: merge_status_sql(f"base.{name}", f"ours.{name}", f"theirs.{name}")
    for name in PAYLOAD_COLUMNS
}
_CONFLICT_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {status} = 'conflict' THEN '{name}' END"
    for name, status in _CELL_STATUS.items()
)
_MERGED_COLUMN_EXPRS = ", ".join(
    f"{name} := if({status} = 'theirs', theirs.{name}, ours.{name})"
    for name, status in _CELL_STATUS.items()
)

CELL_MERGE = f"""
WITH cells AS (
    SELECT *, base IS NOT NULL AND ours IS NOT NULL AND theirs IS NOT NULL AS in_all,
        if(in_all, list_sort(list_distinct([{_CONFLICT_COLUMN_EXPRS}])), []) AS conflict_columns,
        if(in_all, struct_pack({_MERGED_COLUMN_EXPRS}), merged) AS result
    FROM {_MERGED})
SELECT record_id,
    CASE WHEN NOT in_all AND _status = 'conflict' THEN 'row_conflict'
         WHEN len(conflict_columns) > 0 THEN 'cell_conflict'
         WHEN result IS NULL THEN 'deleted' ELSE 'merged' END AS outcome,
    conflict_columns, {payload_fields_sql("CASE WHEN outcome = 'merged' THEN result END")}
FROM cells"""

RESOLVE_CONFLICTS = f"""
SELECT record_id, {change_op_sql("ours", "result")} AS _op, _status = 'conflict' AS was_conflict,
    {payload_fields_sql("coalesce(result, ours)")}
FROM (SELECT *, if(_status = 'conflict', coalesce(theirs, ours), merged) AS result FROM {_MERGED})
WHERE _op IS NOT NULL"""


def _broken_links_sql(table: str) -> str:
    return f"""(SELECT record_id, linked_id, true AS broken FROM {table}
        WHERE linked_id IS NOT NULL AND linked_id NOT IN (SELECT record_id FROM {table}))"""


MERGE_BROKEN_LINKS = f"""
WITH result AS (
    SELECT record_id, kept.linked_id FROM (SELECT *, if({same("ours", "base")}, theirs, ours) AS kept FROM {_JOINED_SNAPSHOTS})
    WHERE kept IS NOT NULL)
SELECT record_id, linked_id, ours.broken IS NOT NULL AS in_ours, theirs.broken IS NOT NULL AS in_theirs,
    NOT (in_ours OR in_theirs) AS by_merge
FROM {_broken_links_sql("result")}
LEFT JOIN {_broken_links_sql("snap_ours")} ours USING (record_id, linked_id)
LEFT JOIN {_broken_links_sql("snap_theirs")} theirs USING (record_id, linked_id)"""
