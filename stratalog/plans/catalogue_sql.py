"""Shared SQL fragments for the DuckDB reference queries used in the tests."""

PAYLOAD_COLUMNS = ("title", "category", "price_cents", "weight", "linked_id", "tags")
PAYLOAD = ", ".join(PAYLOAD_COLUMNS)
PAYLOAD_STRUCT = f"struct_pack({PAYLOAD})"
STATE = f"CASE WHEN _op <> 'delete' THEN {PAYLOAD_STRUCT} END"
NEXT_VERSION = "(SELECT coalesce(max(_version), 0) + 1 FROM main_log)"
OPEN_FORKS = "(SELECT branch_id, fork_version FROM table_branches WHERE is_open AND parent_branch_id IS NULL)"

STAGED_CHANGES = f"""(SELECT *, {STATE} AS state FROM staged_edits
    WHERE record_id IS NOT NULL AND _op IN ('insert', 'update', 'upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _seq DESC) = 1)"""


def latest_changes_sql(
    log: str = "main_log", where: str = "true", per: str = "record_id"
) -> str:
    """Return a subquery for the latest change in each group, with its resulting `state`."""
    return f"""(SELECT *, {STATE} AS state FROM {log} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY _version DESC, _seq DESC) = 1)"""


def payload_fields_sql(state: str, prefix: str = "") -> str:
    return ", ".join(f"({state}).{name} AS {prefix}{name}" for name in PAYLOAD_COLUMNS)


def same(left: str, right: str) -> str:
    return f"({left} IS NOT DISTINCT FROM {right})"


def change_op_sql(old: str, new: str) -> str:
    return f"""CASE WHEN {same(old, new)} THEN NULL WHEN {old} IS NULL THEN 'insert'
        WHEN {new} IS NULL THEN 'delete' ELSE 'update' END"""


def merge_status_sql(base: str, ours: str, theirs: str) -> str:
    return f"""CASE WHEN {same(base, ours)} AND {same(base, theirs)} THEN 'unchanged'
        WHEN {same(ours, theirs)} THEN 'both'
        WHEN {same(theirs, base)} THEN 'ours' WHEN {same(ours, base)} THEN 'theirs' ELSE 'conflict' END"""


LATEST_CHANGES = latest_changes_sql()
SQUASHED_CHANGES = latest_changes_sql(per="record_id, _version")
VALIDITY_INTERVALS = f"""(SELECT *, _version AS _valid_from, lead(_version) OVER timeline AS _valid_to,
    lag(state) OVER timeline AS previous
    FROM {SQUASHED_CHANGES} WINDOW timeline AS (PARTITION BY record_id ORDER BY _version))"""


def valid_at_sql(version: str, table_alias: str) -> str:
    return f"{version} >= {table_alias}._valid_from AND {version} < coalesce({table_alias}._valid_to, 9223372036854775807)"


BRANCH_SIDES = f"""(SELECT tip.branch_id, tip.record_id, tip.state AS tip, base.state AS base, head.state AS head
    FROM {latest_changes_sql("branch_log", per="branch_id, record_id")} tip
    JOIN table_branches USING (branch_id)
    LEFT JOIN {VALIDITY_INTERVALS} base ON base.record_id = tip.record_id AND {valid_at_sql("fork_version", "base")}
    LEFT JOIN {LATEST_CHANGES} head ON head.record_id = tip.record_id)"""
