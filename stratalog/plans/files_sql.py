"""DuckDB reference queries for `files`. Patches and merges are omitted because they have multiple valid results."""

_REVISION_LINES = "(SELECT revision_id, unnest(string_split(file_text, chr(10))) AS line FROM file_revisions)"
_NON_MERGE_REVISIONS = "(FROM file_revisions WHERE commit_id IN (SELECT commit_id FROM file_commits WHERE merged_id IS NULL))"

LINE_DIFF = f"""
SELECT revision_id, line, sum(sign)::BIGINT AS delta
FROM (SELECT *, 1 AS sign FROM {_REVISION_LINES}
      UNION ALL SELECT edit.revision_id, line, -1
      FROM file_revisions edit JOIN {_REVISION_LINES} earlier ON earlier.revision_id = prior_id)
GROUP BY ALL HAVING delta <> 0"""

LINE_BLAME = """
WITH RECURSIVE lines AS (
    SELECT *, row_number() OVER (PARTITION BY revision_id, line ORDER BY line_no) AS nth
    FROM (SELECT revision_id, prior_id, commit_id, _op, unnest(pieces) AS line,
        generate_subscripts(pieces, 1)::INT AS line_no
          FROM (SELECT *, string_split(file_text, chr(10)) AS pieces FROM file_revisions))),
traced AS (
    SELECT revision_id, line_no, line, nth, revision_id AS origin_id, commit_id, prior_id, 0 AS steps
    FROM lines ANTI JOIN file_revisions later ON later.prior_id = lines.revision_id WHERE _op <> 'delete'
    UNION ALL
    SELECT traced.revision_id, traced.line_no, traced.line, traced.nth, lines.revision_id, lines.commit_id,
        lines.prior_id, steps + 1
    FROM traced JOIN lines ON lines.revision_id = traced.prior_id AND lines.line = traced.line
        AND lines.nth = traced.nth)
SELECT revision_id, line_no, origin_id, commit_id, author FROM traced LEFT JOIN file_commits USING (commit_id)
QUALIFY row_number() OVER (PARTITION BY revision_id, line_no ORDER BY steps DESC) = 1"""

FILE_OWNERS = f"""
SELECT revision_id, repo_id, file_path, owner, owned / sum(owned) OVER in_file AS share,
    (sum(owned) OVER in_file)::BIGINT AS n_lines, count(owner) OVER in_file AS n_authors
FROM (SELECT revision_id, lower(trim(author)) AS owner, count(*) AS owned FROM ({LINE_BLAME}) GROUP BY ALL)
JOIN file_revisions USING (revision_id)
WINDOW in_file AS (PARTITION BY revision_id)
QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY owner IS NULL, owned DESC, owner) = 1"""

EQUIVALENT_COMMITS = f"""
WITH patches AS (
    SELECT commit_id, repo_id, list_sort(list(struct_pack(file_path, line, delta))) AS patch
    FROM ({LINE_DIFF}) JOIN {_NON_MERGE_REVISIONS} USING (revision_id) GROUP BY ALL)
SELECT commit_id, repo_id, min(commit_id) OVER alike AS group_id, count(*) OVER alike AS n_commits
FROM patches WINDOW alike AS (PARTITION BY repo_id, patch) QUALIFY n_commits > 1"""

FILE_RENAMES = f"""
WITH counted AS (
    SELECT revision_id, line, count(*) AS times, sum(count(*)) OVER (PARTITION BY revision_id) AS size
    FROM {_REVISION_LINES} WHERE line <> '' GROUP BY revision_id, line),
added AS MATERIALIZED (
    SELECT commit_id, revision_id, file_path, line, times, size
    FROM file_revisions JOIN counted USING (revision_id) WHERE _op = 'insert'),
gone AS MATERIALIZED (
    SELECT commit_id, deleted.revision_id, file_path, line, times, size
    FROM file_revisions deleted JOIN counted ON counted.revision_id = prior_id WHERE _op = 'delete'),
scored AS (
    SELECT added.revision_id, commit_id, gone.file_path AS old_path, added.file_path AS new_path,
        gone.revision_id AS gone_id,
        sum(least(gone.times, added.times)) / max(greatest(gone.size, added.size)) AS similarity
    FROM added JOIN gone USING (commit_id, line) GROUP BY ALL)
SELECT * EXCLUDE gone_id FROM scored WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY similarity DESC, gone_id) = 1"""

FILE_LINEAGE = """
WITH RECURSIVE links AS (
    SELECT revision_id, prior_id AS up, 0 AS moved FROM file_revisions
    WHERE prior_id IN (SELECT revision_id FROM file_revisions)
    UNION ALL
    SELECT added.revision_id, arg_min(gone.prior_id, gone.revision_id), 1
    FROM file_revisions added JOIN file_revisions gone USING (commit_id)
    JOIN file_revisions earlier ON earlier.revision_id = gone.prior_id AND earlier.file_text = added.file_text
    WHERE added._op = 'insert' AND added.prior_id IS NULL AND added.file_text <> '' AND gone._op = 'delete'
    GROUP BY added.revision_id),
traced AS (
    SELECT revision_id, revision_id AS origin_id, file_path AS origin_path, 0::BIGINT AS n_steps, 0::BIGINT AS n_renames
    FROM file_revisions ANTI JOIN links USING (revision_id)
    UNION ALL
    SELECT links.revision_id, origin_id, origin_path, n_steps + 1, n_renames + moved
    FROM traced JOIN links ON up = traced.revision_id)
SELECT * FROM traced"""

FILES_CHANGED_TOGETHER = f"""
WITH touches AS (SELECT *, count(*) OVER (PARTITION BY repo_id, file_path) AS n_commits FROM {_NON_MERGE_REVISIONS}),
pairs AS (
    SELECT own.repo_id, own.file_path, other.file_path AS other_path, own.n_commits, count(*) AS n_together
    FROM touches own JOIN touches other USING (commit_id) WHERE own.file_path <> other.file_path GROUP BY ALL)
SELECT *, n_together / n_commits AS confidence FROM pairs WHERE n_together >= 2 AND confidence >= 0.5"""

CHECKOUT_REFS = """
WITH RECURSIVE commits AS (SELECT DISTINCT commit_id, parent_id FROM file_commits),
chains AS (
    SELECT ref_id, commit_id, parent_id, 0 AS steps FROM file_refs JOIN commits USING (commit_id) WHERE site = 'origin'
    UNION ALL
    SELECT ref_id, commits.commit_id, commits.parent_id, steps + 1
    FROM chains JOIN commits ON commits.commit_id = chains.parent_id)
SELECT ref_id, file_path, revision_id, strlen(file_text) AS n_bytes FROM chains JOIN file_revisions USING (commit_id)
QUALIFY row_number() OVER (PARTITION BY ref_id, file_path ORDER BY steps) = 1 AND _op <> 'delete'"""
