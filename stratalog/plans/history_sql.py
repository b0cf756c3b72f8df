"""DuckDB reference queries for `history`."""

from stratalog.plans.catalogue_sql import (
    LATEST_CHANGES,
    PAYLOAD,
    PAYLOAD_COLUMNS,
    PAYLOAD_STRUCT,
    VALIDITY_INTERVALS,
    SQUASHED_CHANGES,
    STATE,
    change_op_sql,
    payload_fields_sql,
    latest_changes_sql,
    same,
    valid_at_sql,
)

_AS_OF_TIMESTAMP = "TIMESTAMP '2025-04-01 12:00:00'"
_COMMITTED_FILTER = f"_version <= (SELECT max(_version) FROM main_versions WHERE committed_at <= {_AS_OF_TIMESTAMP})"
_ALL_SNAPSHOTS = f"""(SELECT versions._version, record_id, category, price_cents, linked_id
    FROM (SELECT DISTINCT _version FROM main_log) versions JOIN {VALIDITY_INTERVALS} span ON {valid_at_sql("versions._version", "span")}
    WHERE _op <> 'delete')"""

SQUASH_CHANGES = (
    f"SELECT record_id, _version, _seq, _op, {PAYLOAD} FROM {SQUASHED_CHANGES}"
)

SNAPSHOT_AS_OF = f"""SELECT record_id, _version, _seq, {PAYLOAD} FROM {latest_changes_sql(where="_version <= 60")}
WHERE _op <> 'delete'"""

SNAPSHOT_AT_TIME = f"""
SELECT record_id, seen._version, seen._seq, {payload_fields_sql("seen.state")}, newest.received_at > {_AS_OF_TIMESTAMP} AS restated
FROM {latest_changes_sql(where=f"{_COMMITTED_FILTER} AND received_at <= {_AS_OF_TIMESTAMP}")} seen
JOIN {latest_changes_sql(where=_COMMITTED_FILTER)} newest USING (record_id)
WHERE seen._op <> 'delete'"""

VERSION_DIFF = f"""
SELECT record_id, {change_op_sql("earlier.state", "later.state")} AS _op, {payload_fields_sql("coalesce(later.state, earlier.state)")},
    n_edits
FROM {latest_changes_sql(where="_version <= 90")} later
LEFT JOIN {latest_changes_sql(where="_version <= 60")} earlier USING (record_id)
LEFT JOIN (SELECT record_id, count(DISTINCT (_version, _seq)) AS n_edits FROM main_log
           WHERE _version BETWEEN 61 AND 90 GROUP BY ALL) USING (record_id)
WHERE earlier.state IS DISTINCT FROM later.state"""

REVERT_VERSION = f"""
SELECT record_id,
    CASE WHEN {same("head.state", "undone.state")} THEN 'reverted'
         WHEN {same("head.state", "previous")} THEN 'already_undone' ELSE 'conflict' END AS outcome,
    CASE WHEN outcome = 'reverted' THEN {change_op_sql("head.state", "previous")} END AS _op,
    {payload_fields_sql("CASE WHEN outcome = 'reverted' THEN coalesce(previous, head.state) END")}
FROM {VALIDITY_INTERVALS} undone JOIN {LATEST_CHANGES} head USING (record_id)
WHERE undone._version = 90 AND previous IS DISTINCT FROM undone.state"""

ROW_HISTORY = f"SELECT record_id, _valid_from, _valid_to, {PAYLOAD} FROM {VALIDITY_INTERVALS} WHERE _op <> 'delete'"

TRACKED_COLUMN_HISTORY = f"""
WITH runs AS (
    SELECT *, count_if(previous IS NULL OR previous.title IS DISTINCT FROM title
        OR previous.category IS DISTINCT FROM category)
        OVER (PARTITION BY record_id ORDER BY _version) AS run
    FROM {VALIDITY_INTERVALS} WHERE _op <> 'delete')
SELECT record_id, min(_valid_from) AS _valid_from, last(_valid_to ORDER BY _version) AS _valid_to, title, category,
    count(*) AS n_changes
FROM runs GROUP BY record_id, run, title, category"""

CHANGE_IMAGES = f"""
WITH changed AS (SELECT * FROM {VALIDITY_INTERVALS} WHERE previous IS DISTINCT FROM state)
SELECT record_id, _version, if(state IS NULL, 'delete', 'update_before') AS image, {payload_fields_sql("previous")}
FROM changed WHERE previous IS NOT NULL
UNION ALL
SELECT record_id, _version, if(previous IS NULL, 'insert', 'update_after'), {PAYLOAD} FROM changed
WHERE state IS NOT NULL"""

_CELL_WRITES = " UNION ALL ".join(
    f"""SELECT record_id, '{name}' AS column_name, _version, editor FROM spans
    WHERE previous IS NULL OR previous.{name} IS DISTINCT FROM {name}"""
    for name in PAYLOAD_COLUMNS
)

CELL_BLAME = f"""
WITH spans AS {VALIDITY_INTERVALS}
SELECT record_id, column_name, _version, editor, committed_at
FROM ({_CELL_WRITES}) LEFT JOIN main_versions USING (_version)
WHERE record_id IN (SELECT record_id FROM spans WHERE _valid_to IS NULL AND _op <> 'delete')
QUALIFY row_number() OVER (PARTITION BY record_id, column_name ORDER BY _version DESC) = 1"""

VERSION_STATS = f"""
WITH effects AS (SELECT _version, {change_op_sql("previous", "state")} AS effect FROM {VALIDITY_INTERVALS})
SELECT v._version, author, committed_at,
    (SELECT count(DISTINCT (record_id, _seq)) FROM main_log WHERE _version = v._version) AS n_edits,
    (SELECT count(*) FROM effects WHERE _version = v._version AND effect = 'insert') AS n_inserted,
    (SELECT count(*) FROM effects WHERE _version = v._version AND effect = 'update') AS n_updated,
    (SELECT count(*) FROM effects WHERE _version = v._version AND effect = 'delete') AS n_deleted,
    (SELECT count(*) FROM {VALIDITY_INTERVALS} span WHERE _op <> 'delete' AND {valid_at_sql("v._version", "span")}) AS n_live
FROM (SELECT _version FROM main_log UNION SELECT _version FROM main_versions) v
LEFT JOIN main_versions USING (_version)"""

CATEGORY_TOTALS_BY_VERSION = f"""
SELECT _version, category, count(*) AS n_records, coalesce(sum(price_cents), 0)::BIGINT AS price_cents_sum
FROM {_ALL_SNAPSHOTS} GROUP BY ALL"""

AS_OF_LINK_JOIN = f"""
SELECT DISTINCT change.record_id, change._version, change._seq, change.linked_id,
    CASE WHEN target._op IS NULL THEN 'unknown'
        WHEN target._op = 'delete' THEN 'deleted' ELSE 'live' END AS link_status,
    target._version AS linked_version, target.state.title AS linked_title,
        target.state.price_cents AS linked_price_cents
FROM main_log change LEFT JOIN {VALIDITY_INTERVALS} target ON target.record_id = change.linked_id
    AND {valid_at_sql("change._version", "target")}
WHERE change._op <> 'delete' AND change.linked_id IS NOT NULL"""

HISTORY_OVERLAP_JOIN = f"""
WITH spans AS ({ROW_HISTORY})
SELECT own.record_id, greatest(own._valid_from, target._valid_from) AS _valid_from,
    least(own._valid_to, target._valid_to) AS _valid_to, own.linked_id, own.price_cents,
        target.price_cents AS linked_price_cents
FROM spans own JOIN spans target ON target.record_id = own.linked_id
WHERE {valid_at_sql("own._valid_from", "target")} OR {valid_at_sql("target._valid_from", "own")}"""

FIRST_BAD_VERSION = f"""
WITH live AS {_ALL_SNAPSHOTS},
breaches AS (
    SELECT record_id, 'bad_price' AS rule_name, _version FROM live WHERE price_cents IS NULL OR price_cents < 0
    UNION ALL
    SELECT record_id, 'dangling_link', _version
    FROM live ANTI JOIN live target ON target.record_id = live.linked_id AND target._version = live._version
    WHERE linked_id IS NOT NULL),
versions AS (SELECT _version, row_number() OVER (ORDER BY _version DESC) AS age
FROM (SELECT DISTINCT _version FROM main_log)),
unbroken AS (
    SELECT * FROM breaches JOIN versions USING (_version)
    QUALIFY age = row_number() OVER (PARTITION BY record_id, rule_name ORDER BY _version DESC))
SELECT record_id, rule_name, min(_version) AS since_version FROM unbroken GROUP BY ALL"""

LOG_AUDIT = """
WITH changes AS (
    SELECT *, coalesce(lag(_op) OVER (PARTITION BY record_id ORDER BY _version, _seq) <> 'delete', false) AS was_live
    FROM (SELECT record_id, _version, _seq, _op, received_at, count(*) AS copies FROM main_log GROUP BY ALL))
SELECT record_id, _version, _seq, unnest(list_distinct([
    CASE WHEN copies > 1 THEN 'repeated' END,
    CASE WHEN _op = 'insert' AND was_live THEN 'insert_on_live' END,
    CASE WHEN _op IN ('update', 'delete') AND NOT was_live THEN _op || '_on_absent' END,
    CASE WHEN committed_at IS NULL THEN 'unlisted_version' WHEN received_at > committed_at THEN 'late' END])) AS fault
FROM changes LEFT JOIN main_versions USING (_version)"""

REPLICA_DRIFT = f"""
WITH copied AS (SELECT record_id, {PAYLOAD_STRUCT} AS held FROM snap_base),
matches AS (
    SELECT record_id, max(_version) AS matched_version FROM main_log JOIN copied USING (record_id)
    WHERE {same("held", STATE)} GROUP BY ALL)
SELECT record_id,
    CASE WHEN held IS NULL THEN 'missing' WHEN _op IS NULL THEN 'unknown' WHEN {same("held", "state")} THEN 'current'
         WHEN matched_version IS NOT NULL THEN 'stale' ELSE 'diverged' END AS drift, matched_version
FROM copied FULL JOIN {LATEST_CHANGES} USING (record_id) LEFT JOIN matches USING (record_id)
WHERE held IS NOT NULL OR state IS NOT NULL"""
