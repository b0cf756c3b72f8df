"""DuckDB SQL equivalents of the `storage` reports. Feed reports are omitted: DuckDB's JSON parser is too lenient."""

from stratalog.plans.catalogue_sql import (
    BRANCH_SIDES,
    LATEST_CHANGES,
    NEXT_VERSION,
    OPEN_FORKS,
    PAYLOAD,
    PAYLOAD_STRUCT,
    VALIDITY_INTERVALS,
    STAGED_CHANGES,
    change_op_sql,
    payload_fields_sql,
    merge_status_sql,
    same,
    valid_at_sql,
)

IMPORT_SNAPSHOT = """
SELECT l_orderkey, l_linenumber,
    CASE WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'null_key'
         WHEN n_variants > 1 THEN 'clash' ELSE 'loaded' END AS outcome,
    n_rows, n_variants, (outcome = 'loaded')::BIGINT AS n_logged, if(outcome = 'loaded', 0, n_rows) AS n_quarantined
FROM (SELECT l_orderkey, l_linenumber, count(*) AS n_rows, count(DISTINCT lineitem) AS n_variants
FROM lineitem GROUP BY ALL)"""

COMMIT_STAGE = f"""
SELECT record_id,
    CASE WHEN {same("edit.state", "head.state")} THEN 'unchanged' WHEN head._version > read_version THEN 'stale'
         ELSE {change_op_sql("head.state", "edit.state")} END AS outcome,
    CASE WHEN outcome IN ('insert', 'update', 'delete') THEN {NEXT_VERSION} END AS _version, edit._seq, {payload_fields_sql("edit")}
FROM {STAGED_CHANGES} edit LEFT JOIN {LATEST_CHANGES} head USING (record_id)"""

COMMIT_SNAPSHOT = f"""
SELECT record_id, {NEXT_VERSION} AS _version, 1::BIGINT AS _seq, {change_op_sql("state", "exported")} AS _op,
    {payload_fields_sql("coalesce(exported, state)")}
FROM {LATEST_CHANGES} FULL JOIN (SELECT record_id, {PAYLOAD_STRUCT} AS exported FROM snap_ours) USING (record_id)
WHERE state IS DISTINCT FROM exported"""

MERGE_BRANCH_INTO_MAIN = f"""
SELECT record_id, {merge_status_sql("base", "head", "tip")} AS _status,
    CASE WHEN _status = 'theirs' THEN {NEXT_VERSION} END AS _version,
    CASE WHEN _status = 'theirs' THEN {change_op_sql("head", "tip")} END AS _op,
    {payload_fields_sql("CASE WHEN _status = 'theirs' THEN coalesce(tip, head) END")}
FROM {BRANCH_SIDES} JOIN table_branches USING (branch_id) WHERE branch_name = 'repricing'"""

REBASE_BRANCHES = f"""
WITH judged AS (
    SELECT DISTINCT branch_id, record_id, _version, _seq, _op,
        CASE WHEN {same("head", "base")} THEN 'replayed'
            WHEN {same("tip", "head")} THEN 'dropped' ELSE 'conflict' END AS outcome
    FROM branch_log JOIN {OPEN_FORKS} USING (branch_id) JOIN {BRANCH_SIDES} USING (branch_id, record_id))
SELECT *, CASE WHEN outcome = 'replayed'
    THEN {NEXT_VERSION} - 1 + dense_rank() OVER (PARTITION BY branch_id, outcome ORDER BY _version) END AS new_version
FROM judged"""

EXPORT_TAGGED_VERSIONS = f"""
SELECT tagged._version AS release_version, record_id, release_tag, span._version, {PAYLOAD}
FROM main_versions tagged JOIN {VALIDITY_INTERVALS} span ON {valid_at_sql("tagged._version", "span")}
WHERE release_tag IS NOT NULL AND _op <> 'delete'"""

REFRESH_REPLICA = f"""
WITH held AS (
    SELECT record_id, max((_version, _seq)) OVER (PARTITION BY record_id ORDER BY date_trunc('month',
        received_at)) AS position
    FROM main_log)
SELECT record_id, _version, _seq, _op = 'delete' AS is_deleted, {payload_fields_sql("state")}, n_writes
FROM {LATEST_CHANGES} JOIN (SELECT record_id, count(DISTINCT held.position) AS n_writes
FROM held GROUP BY ALL) USING (record_id)"""

COMPACT_LOG = f"""
WITH pins AS (
    SELECT _version AS pin FROM main_versions WHERE release_tag IS NOT NULL
    UNION SELECT fork_version FROM table_branches WHERE parent_branch_id IS NULL
    UNION SELECT greatest(_version, 110) FROM main_log)
SELECT record_id, _version, _seq, _op, {PAYLOAD} FROM {VALIDITY_INTERVALS} span SEMI JOIN pins ON {valid_at_sql("pin", "span")}
QUALIFY _op <> 'delete' OR lag(_op) OVER (PARTITION BY record_id ORDER BY _version) <> 'delete'"""

PURGE_RECORDS = """
WITH history AS (SELECT * FROM branch_log UNION BY NAME SELECT * FROM main_log),
erased AS (SELECT record_id FROM history WHERE list_contains(tags, 'erase')),
judged AS (SELECT *, record_id IN (FROM erased) AS removed, linked_id IN (FROM erased) AS unlinked FROM history)
SELECT branch_id, _version, count(*) FILTER (NOT removed) AS n_kept, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (unlinked AND NOT removed) AS n_unlinked
FROM judged GROUP BY ALL"""
