"""DuckDB reference SQL for the queries in `branches`."""

from stratalog.plans.catalogue_sql import (
    BRANCH_SIDES,
    OPEN_FORKS,
    PAYLOAD,
    VALIDITY_INTERVALS,
    STATE,
    change_op_sql,
    payload_fields_sql,
    latest_changes_sql,
    merge_status_sql,
    same,
    valid_at_sql,
)

_BRANCH_TIPS = latest_changes_sql("branch_log", per="branch_id, record_id")
_CHANGE_COLUMNS = f"record_id, _version, _seq, _op, {PAYLOAD}"
_QUALIFY_NEAREST_LIVE = """
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY depth, _version DESC, _seq DESC) = 1 AND _op <> 'delete'"""

BRANCH_SNAPSHOT = f"""
WITH branch AS (SELECT * FROM table_branches WHERE branch_name = 'repricing'),
visible AS (
    SELECT 0 AS depth, {_CHANGE_COLUMNS} FROM branch_log JOIN branch USING (branch_id)
    UNION ALL SELECT 1, {_CHANGE_COLUMNS} FROM main_log JOIN branch ON _version <= fork_version)
SELECT record_id, _version, _seq, {PAYLOAD} FROM visible {_QUALIFY_NEAREST_LIVE}"""

NESTED_BRANCH_SNAPSHOT = f"""
WITH RECURSIVE path AS (
    SELECT branch_id, 0 AS depth, 9223372036854775807 AS horizon FROM table_branches WHERE branch_name = 'trial-6'
    UNION ALL
    SELECT parent_branch_id, depth + 1, least(horizon, fork_version) FROM path JOIN table_branches USING (branch_id)),
visible AS (
    SELECT depth, {_CHANGE_COLUMNS} FROM branch_log JOIN path USING (branch_id) WHERE _version <= horizon
    UNION ALL SELECT depth, {_CHANGE_COLUMNS} FROM main_log JOIN path ON branch_id IS NULL AND _version <= horizon)
SELECT record_id, depth, _version, _seq, {PAYLOAD} FROM visible {_QUALIFY_NEAREST_LIVE}"""

BRANCH_DIVERGENCE = f"""
WITH sides AS {BRANCH_SIDES},
counts AS (
    SELECT branch_id,
        (SELECT count(DISTINCT _version) FROM branch_log WHERE branch_id = b.branch_id) AS n_ahead,
        (SELECT count(DISTINCT _version) FROM main_log WHERE _version > b.fork_version) AS n_behind,
        (SELECT count(*) FROM sides WHERE branch_id = b.branch_id) AS n_records,
        (SELECT count(*) FROM sides WHERE branch_id = b.branch_id
            AND {merge_status_sql("base", "head", "tip")} = 'conflict') AS n_conflicts
    FROM table_branches b WHERE parent_branch_id IS NULL)
SELECT *, CASE WHEN n_ahead = 0 THEN 'empty' WHEN n_behind = 0 THEN 'fast_forward'
               WHEN n_conflicts > 0 THEN 'conflict' ELSE 'clean' END AS verdict
FROM counts"""

BRANCH_OVERLAP = f"""
WITH tips AS (SELECT * FROM {_BRANCH_TIPS} JOIN table_branches USING (branch_id) WHERE is_open)
SELECT a.branch_id AS branch_a, b.branch_id AS branch_b, count(*) AS n_shared,
    count(*) FILTER (a.state IS DISTINCT FROM b.state) AS n_disagree
FROM tips a JOIN tips b ON a.record_id = b.record_id AND a.branch_id < b.branch_id GROUP BY ALL"""

MERGE_OPEN_BRANCHES = f"""
WITH proposals AS (
    SELECT record_id, list(branch_id ORDER BY branch_id) AS branch_ids, first(head) AS on_main, first(tip) AS proposed,
        count(DISTINCT [tip]) > 1 OR bool_or(base IS DISTINCT FROM head) AS contested
    FROM {BRANCH_SIDES} JOIN {OPEN_FORKS} USING (branch_id)
    WHERE tip IS DISTINCT FROM base AND tip IS DISTINCT FROM head GROUP BY record_id)
SELECT record_id, branch_ids, if(contested, 'conflict', {change_op_sql("on_main", "proposed")}) AS outcome,
    {payload_fields_sql("CASE WHEN NOT contested THEN proposed END")}
FROM proposals"""

MERGE_INTO_PARENTS = f"""
WITH RECURSIVE views AS (
    SELECT branch_id AS child, unnest(['base', 'head']) AS side, 0 AS depth, parent_branch_id AS line,
        unnest([fork_version, 9223372036854775807]) AS horizon
    FROM table_branches WHERE is_open
    UNION ALL
    SELECT child, side, depth + 1, parent_branch_id, least(horizon, fork_version)
    FROM views JOIN table_branches ON branch_id = line),
seen AS (
    SELECT child AS branch_id, side, record_id, {STATE} AS state
    FROM views JOIN (FROM main_log UNION ALL BY NAME FROM branch_log) logs ON {same("line", "logs.branch_id")}
    WHERE _version <= horizon
    QUALIFY row_number() OVER (PARTITION BY child, side, record_id ORDER BY depth, _version DESC, _seq DESC) = 1)
SELECT branch_id, record_id, {merge_status_sql("base.state", "head.state", "tip.state")} AS _status,
    CASE WHEN _status = 'theirs' THEN {change_op_sql("head.state", "tip.state")} END AS _op,
    {payload_fields_sql("CASE WHEN _status = 'theirs' THEN coalesce(tip.state, head.state) END")}
FROM {_BRANCH_TIPS} tip JOIN table_branches USING (branch_id)
LEFT JOIN (FROM seen WHERE side = 'base') base USING (branch_id, record_id)
LEFT JOIN (FROM seen WHERE side = 'head') head USING (branch_id, record_id)
WHERE is_open"""

CHERRY_PICK_VERSION = f"""
WITH spans AS {VALIDITY_INTERVALS},
judged AS (
    SELECT b.branch_id, picked.record_id, if(tip._op IS NULL, base.state, tip.state) AS held,
        CASE WHEN {same("held", "picked.previous")} THEN 'applied'
             WHEN {same("held", "picked.state")} THEN 'present' ELSE 'conflict' END AS outcome,
        if(outcome = 'applied', picked.state, held) AS result
    FROM spans picked JOIN {OPEN_FORKS} b ON fork_version < picked._version
    LEFT JOIN {_BRANCH_TIPS} tip ON tip.branch_id = b.branch_id AND tip.record_id = picked.record_id
    LEFT JOIN spans base ON base.record_id = picked.record_id AND {valid_at_sql("fork_version", "base")}
    WHERE picked._version = 100 AND picked.previous IS DISTINCT FROM picked.state)
SELECT branch_id, record_id, outcome, result IS NOT NULL AS is_live, {payload_fields_sql("result")} FROM judged"""
