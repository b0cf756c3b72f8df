"""DuckDB reference queries for `commits`, using recursive CTEs to traverse the commit graph."""

_GRAPH_CTES = """commits AS (SELECT DISTINCT * FROM file_commits),
edges AS (
    SELECT * FROM (SELECT commit_id, unnest([parent_id, merged_id]) AS up FROM commits)
    WHERE up IN (SELECT commit_id FROM commits))"""
_REACHABLE_CTES = f"""{_GRAPH_CTES},
reached AS (
    SELECT ref_id, commit_id FROM file_refs SEMI JOIN commits USING (commit_id)
    UNION SELECT ref_id, up FROM reached JOIN edges USING (commit_id))"""
_SIZE_AGGREGATES = "count(revision_id) AS n_revisions, coalesce(sum(strlen(file_text)), 0)::BIGINT AS n_bytes"

COMMIT_GENERATIONS = f"""
WITH RECURSIVE {_GRAPH_CTES},
paths AS (
    SELECT commit_id, 1::BIGINT AS generation FROM commits ANTI JOIN edges USING (commit_id)
    UNION SELECT edges.commit_id, generation + 1 FROM paths JOIN edges ON up = paths.commit_id),
chains AS (
    SELECT commit_id, repo_id, commit_id AS root_id, 0::BIGINT AS first_parent_depth
    FROM commits ANTI JOIN commits parent ON parent.commit_id = commits.parent_id
    UNION ALL
    SELECT commits.commit_id, commits.repo_id, root_id, first_parent_depth + 1
    FROM chains JOIN commits ON parent_id = chains.commit_id)
SELECT commit_id, repo_id, max(generation) AS generation, root_id, first_parent_depth
FROM chains JOIN paths USING (commit_id) GROUP BY ALL"""

MERGE_BASES = f"""
WITH RECURSIVE {_REACHABLE_CTES},
pairs AS (
    SELECT branch.ref_id, line.ref_id AS main_ref FROM file_refs branch JOIN file_refs line USING (repo_id, kind)
    WHERE kind = 'branch' AND line.site = 'origin' AND line.ref_name = 'main' AND branch.ref_id <> line.ref_id),
common AS (
    SELECT pairs.ref_id, own.commit_id FROM pairs JOIN reached own USING (ref_id)
    JOIN reached on_main ON on_main.ref_id = main_ref AND on_main.commit_id = own.commit_id),
bases AS (SELECT * FROM common EXCEPT SELECT ref_id, up FROM common JOIN edges USING (commit_id))
SELECT ref_id, coalesce(list(commit_id ORDER BY commit_id) FILTER (commit_id IS NOT NULL), []) AS base_ids
FROM pairs LEFT JOIN bases USING (ref_id) GROUP BY ref_id"""

CLONE_SYNC_STATUS = f"""
WITH RECURSIVE {_REACHABLE_CTES},
branches AS (
    SELECT ref_id, repo_id, site, ref_name, list_distinct(list(reached.commit_id)) AS history
    FROM file_refs LEFT JOIN reached USING (ref_id) WHERE kind = 'branch' GROUP BY ALL),
counts AS (
    SELECT own.ref_id, len(own.history) AS own_size, len(upstream.history) AS upstream_size,
        CASE WHEN upstream.ref_id IS NOT NULL THEN list_unique(own.history || upstream.history) END AS either
    FROM branches own LEFT JOIN (FROM branches WHERE site = 'origin') upstream USING (repo_id, ref_name)
    WHERE own.site <> 'origin')
SELECT ref_id, either::BIGINT - upstream_size AS n_ahead, either::BIGINT - own_size AS n_behind,
    CASE WHEN either IS NULL THEN 'untracked' WHEN n_ahead + n_behind = 0 THEN 'same'
         WHEN n_behind = 0 THEN 'ahead' WHEN n_ahead = 0 THEN 'behind' ELSE 'diverged' END AS sync_status
FROM counts"""

MERGED_BRANCHES = f"""
WITH RECURSIVE {_REACHABLE_CTES},
branches AS (
    SELECT ref_id, repo_id, site = 'origin' AND ref_name = 'main' AS is_main,
        list_distinct(list(reached.commit_id)) AS history
    FROM file_refs LEFT JOIN reached USING (ref_id) WHERE kind = 'branch' GROUP BY ALL)
SELECT own.ref_id, list_unique(own.history || line.history)::BIGINT - len(line.history) AS n_ahead,
    n_ahead + len(line.history) - len(own.history) AS n_behind, coalesce(n_ahead = 0, false) AS is_merged
FROM branches own LEFT JOIN branches line
    ON line.repo_id = own.repo_id AND line.is_main AND len(own.history) > 0 AND len(line.history) > 0
WHERE NOT own.is_main"""

REPOSITORY_AUDIT = """
WITH ids AS (SELECT commit_id FROM file_commits),
parents AS (
    SELECT repo_id, commit_id AS item_id, unnest([parent_id, merged_id]) AS target_id, committed_at FROM file_commits)
SELECT repo_id, item_id, target_id, 'missing_parent' AS fault FROM parents WHERE target_id NOT IN (FROM ids)
UNION SELECT parents.repo_id, item_id, target_id, 'dated_before_parent'
    FROM parents JOIN file_commits ON commit_id = target_id WHERE parents.committed_at < file_commits.committed_at
UNION SELECT repo_id, revision_id, commit_id, 'missing_commit' FROM file_revisions WHERE commit_id NOT IN (FROM ids)
UNION SELECT repo_id, ref_id, commit_id, 'dangling_ref' FROM file_refs WHERE commit_id NOT IN (FROM ids)
UNION SELECT repo_id, revision_id, prior_id, 'missing_prior'
    FROM file_revisions WHERE prior_id NOT IN (SELECT revision_id FROM file_revisions)"""

FIRST_CONTAINING_TAG = f"""
WITH RECURSIVE {_REACHABLE_CTES},
containing AS (
    SELECT reached.commit_id, ref_name, committed_at AS tagged_at
    FROM file_refs JOIN commits USING (commit_id) JOIN reached USING (ref_id) WHERE site = 'origin' AND kind = 'tag')
SELECT commit_id, count(ref_name) AS n_tags, first(ref_name ORDER BY tagged_at, ref_name) AS first_tag
FROM commits LEFT JOIN containing USING (commit_id) GROUP BY commit_id"""

PUSH_COMMITS = f"""
WITH RECURSIVE {_REACHABLE_CTES},
held AS (SELECT DISTINCT site, reached.commit_id, repo_id FROM file_refs JOIN reached USING (ref_id))
SELECT site, commit_id, repo_id, {_SIZE_AGGREGATES}
FROM held LEFT JOIN file_revisions USING (commit_id, repo_id)
WHERE commit_id NOT IN (SELECT commit_id FROM held WHERE site = 'origin') GROUP BY ALL"""

PRUNE_UNREACHABLE_COMMITS = f"""
WITH RECURSIVE {_GRAPH_CTES},
kept AS (
    SELECT commit_id FROM commits WHERE commit_id IN (SELECT commit_id FROM file_refs)
        OR committed_at >= (SELECT max(committed_at) - INTERVAL 14 DAYS FROM commits)
    UNION SELECT up FROM kept JOIN edges USING (commit_id))
SELECT commit_id, repo_id, {_SIZE_AGGREGATES}
FROM commits LEFT JOIN file_revisions USING (commit_id, repo_id) WHERE commit_id NOT IN (FROM kept) GROUP BY ALL"""
