"""DuckDB SQL equivalents of the final `streams` tables, computed as batch queries over the full logs."""

from stratalog.plans.catalogue_sql import (
    LATEST_CHANGES,
    OPEN_FORKS,
    PAYLOAD,
    VALIDITY_INTERVALS,
)

HEAD_TABLE = f"SELECT record_id, _version, _seq, {PAYLOAD} FROM {LATEST_CHANGES} WHERE _op <> 'delete'"

ROW_HISTORY = f"SELECT record_id, _valid_from, _valid_to, _seq, {PAYLOAD} FROM {VALIDITY_INTERVALS} WHERE _op <> 'delete'"

CATEGORY_TOTALS = f"""
SELECT category, count(*) AS n_records, count(price_cents) AS n_priced,
    coalesce(sum(price_cents), 0)::BIGINT AS price_cents_sum, max(price_cents) AS price_cents_max
FROM ({HEAD_TABLE}) GROUP BY ALL"""

CHANGE_RATES = """
WITH windowed AS (
    SELECT record_id, _op,
        time_bucket(INTERVAL 6 HOURS, coalesce(edited_at, received_at))
            - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT * FROM main_log))
SELECT window_start, count(*) AS n_changes, count(*) FILTER (_op = 'delete') AS n_deletes,
    count(DISTINCT record_id) AS n_records
FROM windowed GROUP BY ALL"""

CONFLICT_ALERTS = f"""
WITH on_branch AS (
    SELECT branch_id, record_id, count(DISTINCT (_version, _seq)) AS n_branch_edits, min(received_at) AS since
    FROM branch_log GROUP BY ALL)
SELECT branch_id, record_id, n_branch_edits, count(DISTINCT (_version, _seq)) AS n_main_edits,
    greatest(since, min(received_at)) AS contested_at
FROM on_branch JOIN {OPEN_FORKS} USING (branch_id) JOIN main_log USING (record_id)
WHERE _version > fork_version GROUP BY branch_id, record_id, n_branch_edits, since"""
