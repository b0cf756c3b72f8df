"""Detect file renames, which the history records only as a delete and an insert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog import settings
from stratalog.functions import texts
from stratalog.functions.rows import union_by_name
from stratalog.graph.depths import compute_depths
from stratalog.operators.patches import with_old_text
from stratalog.operators.skew import (
    LookupTable,
    get_first_per_group,
    narrow_to,
    salted_join,
)
from stratalog.sources.workspace import materialize, write_out

_FILE = ("commit_id", "revision_id", "file_path")
_AS_OLD = {
    "revision_id": "_old_id",
    "file_path": "old_path",
    "_size": "_old_size",
    "_tokens": "_old_tokens",
    "_shared": "_old_shared",
    "_bitmap": "_old_bitmap",
}
_LONGER = "greatest(_size, _old_size)"
_SIMILARITY = f"size(array_intersect(_tokens, _old_tokens)) / {_LONGER}"
_LAST_TILE = "col._holders div 64"

# Each token sets one bit in its file's bitmap. Every bit that differs between two files implies a token only one has.
_BITMAP_WORDS = 4
_BITMAP = f"""transform(sequence(0, {_BITMAP_WORDS - 1}), word -> aggregate(
    transform(_shared._token, token -> pmod(hash(token), {64 * _BITMAP_WORDS})),
    0L, (bits, bit) -> IF(bit div 64 = word, bits | shiftleft(1L, bit % 64), bits)))"""
_DIFFERING = " + ".join(
    f"bit_count(_bitmap[{word}] ^ _old_bitmap[{word}])" for word in range(_BITMAP_WORDS)
)


def _get_deleted_texts(revisions: DataFrame) -> DataFrame:
    deleted = revisions.where("_op = 'delete'")
    prior_revisions = narrow_to(
        revisions, deleted.selectExpr("prior_id AS revision_id"), ["revision_id"]
    )
    return with_old_text(deleted, prior_revisions).where("old_text <> ''")


def file_lineage(revisions: DataFrame) -> DataFrame:
    """Trace each revision back to its file's creation, following edits and renames that left the content unchanged."""
    rename_sources = LookupTable(
        _get_deleted_texts(revisions)
        .groupBy("commit_id", F.sha2("old_text", 256).alias("_text"))
        .agg(F.min_by("prior_id", "revision_id").alias("_moved_from"))
    )
    is_new = "_op = 'insert' AND prior_id IS NULL"
    new_files = revisions.where(is_new).selectExpr("*", "sha2(file_text, 256) AS _text")
    new_with_source = rename_sources.join_from(
        new_files, ["commit_id", "_text"], spread_by=["revision_id"], how="left"
    )
    graph = union_by_name(
        new_with_source, revisions.where(f"NOT ({is_new})")
    ).selectExpr(
        "revision_id AS node",
        "repo_id AS scope",
        "xxhash64(file_path) AS near",
        "coalesce(prior_id, _moved_from) AS first",
        "CAST(NULL AS bigint) AS second",
        "int(_moved_from IS NOT NULL) AS weight",
    )
    origins = revisions.selectExpr("revision_id AS root", "file_path AS origin_path")
    return salted_join(
        materialize(compute_depths(graph)), origins, ["root"], spread_by=["node"]
    ).selectExpr(
        "node AS revision_id",
        "root AS origin_id",
        "origin_path",
        "depth AS n_steps",
        "distance AS n_renames",
    )


def detect_file_renames(revisions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Match each inserted file to the most similar file deleted in the same commit, if similarity reaches `threshold`.

    Similarity is the number of shared non-empty lines divided by the longer file's non-empty line count.
    """
    added = narrow_to(
        revisions.where("_op = 'insert'"),
        revisions.where("_op = 'delete'"),
        ["commit_id"],
    )
    return closest_sources(_get_deleted_texts(revisions), added, threshold)


def closest_sources(
    deleted: DataFrame, added: DataFrame, threshold: float
) -> DataFrame:
    """Match the `file_text` of each added file to the most similar deleted `old_text` with the same `commit_id`.

    For small commits, the full texts are shuffled once and compared pairwise. Only large commits incur the
    cost of an inverted line index, which distributes the work across tasks and prunes most pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    files = materialize(
        deleted.selectExpr(*_FILE, "false AS _added", "old_text AS _text")
        .union(added.selectExpr(*_FILE, "true", "file_text"))
        .where("btrim(_text, '\\n') <> ''")
    )
    commits_to_index = LookupTable(_find_commits_to_index(files))
    pairwise_files = commits_to_index.join_from(
        files, ["commit_id"], spread_by=["revision_id"], how="left_anti"
    )
    indexed_files = commits_to_index.join_from(
        files, ["commit_id"], spread_by=["revision_id"], how="left_semi"
    )
    return union_by_name(
        _match_by_all_pairs(pairwise_files, threshold),
        _match_by_prefix_filter(indexed_files, threshold),
    )


def _find_commits_to_index(files: DataFrame) -> DataFrame:
    """Return commits with too many files or bytes to compare in one task, or with duplicate or null revision IDs."""
    too_many_files = F.count("*") > settings.MAX_PAIRWISE_FILES.get(files.sparkSession)
    too_many_bytes = F.sum(F.octet_length("_text")) > settings.MAX_TASK_TEXT_BYTES.get(
        files.sparkSession
    )
    has_ambiguous_ids = F.count_distinct("revision_id") < F.count("*")
    commits = files.groupBy("commit_id").agg(
        (too_many_files | too_many_bytes | has_ambiguous_ids).alias("_needs_index")
    )
    return commits.where("_needs_index").select("commit_id")


def _match_by_all_pairs(files: DataFrame, threshold: float) -> DataFrame:
    """Compare each added file with every deleted file in its commit, using a single shuffle on `commit_id`."""
    added = _with_tokens(
        files.where("_added").repartition("commit_id")
    ).withColumnRenamed("file_path", "new_path")
    deleted = _with_tokens(
        files.where("NOT _added").repartition("commit_id")
    ).withColumnsRenamed(_AS_OLD)
    scored = added.join(deleted.hint("merge"), "commit_id").selectExpr(
        "revision_id",
        "commit_id",
        "_old_id",
        "old_path",
        "new_path",
        f"{_SIMILARITY} AS similarity",
    )
    matches = scored.where(F.col("similarity") >= threshold)
    return get_first_per_group(
        matches, ["commit_id", "revision_id"], F.desc("similarity"), "_old_id"
    ).drop("_old_id")


def _with_tokens(files: DataFrame) -> DataFrame:
    """Replace `_text` with its non-empty lines (`_tokens`) and their count (`_size`).

    Duplicate lines are numbered by occurrence, so the tokens form a set.
    """
    run_ends = (
        "filter(sequence(1, size(_lines)), n -> NOT _lines[n - 1] <=> get(_lines, n))"
    )
    occurrence_numbers = "flatten(transform(_ends, (n, run) -> sequence(1, n - coalesce(get(_ends, run - 1), 0))))"
    tokens = (
        f"zip_with({occurrence_numbers}, _lines, (nth, line) -> nth || ':' || line)"
    )
    return (
        files.withColumn(
            "_lines", F.sort_array(F.array_remove(texts.lines("_text"), ""))
        )
        .withColumn("_ends", F.expr(run_ends))
        .selectExpr(*_FILE, "size(_lines) AS _size", f"{tokens} AS _tokens")
    )


def _match_by_prefix_filter(files: DataFrame, threshold: float) -> DataFrame:
    """Match added files to deleted files with a similarity join that scales to commits of any size.

    The result is exact without comparing all pairs: sufficiently similar files must share one of their
    rarest lines (prefix filtering; Bayardo, Ma and Srikant, WWW 2007). An initial match for each added
    file raises its similarity lower bound, which stops common boilerplate from generating candidate
    pairs. Files with identical profiles are deduplicated and compared only once.
    """
    files = materialize(_build_line_profiles(files, threshold))
    added = files.where("_added").withColumnRenamed("file_path", "new_path")
    deleted = files.where("NOT _added").withColumnsRenamed(_AS_OLD)
    old_files = deleted.selectExpr(
        "_old_id", "old_path", "_old_size", "_old_shared._token AS _old_tokens"
    )
    new_files = get_first_per_group(added, ["_profile"], "revision_id").withColumn(
        "_tokens", F.col("_shared._token")
    )

    pairs = _candidates(
        new_files,
        get_first_per_group(deleted, ["_profile"], "_old_id"),
        old_files,
        threshold,
    )
    pairs_with_tokens = pairs.join(
        new_files.select("revision_id", "_profile", "_size", "_tokens"), "revision_id"
    )
    scored = (
        salted_join(
            pairs_with_tokens, old_files, ["_old_id"], spread_by=["revision_id"]
        )
        .selectExpr("_profile", "_old_id", "old_path", f"{_SIMILARITY} AS similarity")
        .where(F.col("similarity") >= threshold)
    )
    best_matches = get_first_per_group(
        scored, ["_profile"], F.desc("similarity"), "_old_id"
    )
    renamed = salted_join(added, best_matches, ["_profile"], spread_by=["revision_id"])
    return renamed.select(
        "revision_id", "commit_id", "old_path", "new_path", "similarity"
    )


def sort_lines_by_frequency(files: DataFrame) -> DataFrame:
    """Replace `file_text` with `_lines`: its non-empty line hashes, sorted by ascending frequency per `commit_id`."""
    file_columns = [name for name in files.columns if name != "file_text"]
    line_keys = ["commit_id", "_line"]
    hashes = F.transform(
        F.array_remove(texts.lines("file_text"), ""), lambda line: F.xxhash64(line)
    )
    lines = write_out(files.select(*file_columns, hashes.alias("_lines"))).selectExpr(
        *file_columns, "explode(_lines) AS _line"
    )
    return write_out(
        LookupTable(lines.groupBy(*line_keys).count().where("count > 1"))
        .join_from(lines, line_keys, spread_by=["revision_id"], how="left")
        .groupBy(*file_columns)
        .agg(F.expr("sort_array(collect_list(struct(count, _line)))._line AS _lines"))
    )


def find_similarity_candidates(
    query_files: DataFrame, files: DataFrame, group: str, threshold: float
) -> DataFrame:
    """Per `commit_id` and `group`, return the commit's `files` that may reach `threshold` similarity to a query file.

    Both inputs must come from the same `sort_lines_by_frequency` call. A file is a candidate if its prefix (its rarest
    lines) overlaps a query file's prefix and it shares enough lines with the group as a whole. The filter has no false
    negatives, even with hash collisions, and never compares files pairwise.
    """
    group_keys = ["commit_id", group]
    all_lines = F.explode("_lines").alias("_line")
    size = F.size("_lines")
    prefix_lines = F.explode(
        F.filter("_lines", lambda _, index: (size - index) / size >= threshold)
    ).alias("_line")
    probes = query_files.select(*group_keys, prefix_lines).distinct()
    postings = files.select("commit_id", "revision_id", prefix_lines)
    candidates = (
        LookupTable(probes)
        .join_from(postings, ["commit_id", "_line"], spread_by=["revision_id"])
        .drop("_line")
        .distinct()
    )
    return write_out(
        candidates.join(files, ["commit_id", "revision_id"])
        .select(*candidates.columns, size.alias("_size"), all_lines)
        .join(
            query_files.select(*group_keys, all_lines).distinct(),
            [*group_keys, "_line"],
            "left_semi",
        )
        .groupBy(*candidates.columns, "_size")
        .count()
        .where(F.col("count") / F.col("_size") >= threshold)
        .select(*candidates.columns)
        .join(files, ["commit_id", "revision_id"])
    )


def _candidates(
    new_files: DataFrame,
    distinct_old: DataFrame,
    old_files: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return the candidate pairs that could score at least as high as each new file's initial match.

    The initial match is a deleted file that contains the new file's rarest shared line. The overlap of two files is
    bounded by the tokens each has `_left` from their rarest common line onward, which also prunes pairs whose lengths
    differ too much. When no line is rare, as in config files, a bitmap filter prunes most pairs inside the join
    (Sandes, Teodoro and Melo, 2020). The posting list of a frequent line is split into tiles that can run in
    separate tasks.
    """
    initial_matches = new_files.withColumn("_old_id", F.expr("_shared[0]._holder"))
    probes = (
        salted_join(
            initial_matches,
            old_files,
            ["_old_id"],
            spread_by=["revision_id"],
            how="left",
        )
        .withColumn("_bar", F.greatest(F.expr(_SIMILARITY), F.lit(threshold)))
        .selectExpr(
            "revision_id",
            "_size",
            "_bitmap",
            "_bar",
            "size(_shared) AS _n",
            "posexplode(_shared)",
        )
        .where("(_n - pos) / _size >= _bar")
        .selectExpr(
            "*",
            "col._token",
            "_n - pos AS _left",
            f"explode(sequence(0, {_LAST_TILE})) AS _tile",
        )
    )
    old_columns = ("_old_id", "_old_size", "_old_bitmap", "_old_n")
    postings = (
        distinct_old.withColumn("_old_n", F.size("_old_shared"))
        .selectExpr(*old_columns, "_needed", "posexplode(_old_shared)")
        .where("_old_n - pos >= _needed")
        .withColumn("_tile", F.expr(f"pmod(xxhash64(_old_id), {_LAST_TILE} + 1)"))
        .selectExpr(*old_columns, "col._token", "_old_n - pos AS _old_left", "_tile")
    )
    # The join's inputs are small but its output may be large, so AQE must not coalesce its partitions by input size.
    partitioned_probes = probes.repartition(
        new_files.sparkSession.sparkContext.defaultParallelism, "_token", "_tile"
    )
    max_overlap = f"least(_left, _old_left, (_n + _old_n - ({_DIFFERING})) div 2)"
    candidate_pairs = partitioned_probes.join(postings, ["_token", "_tile"]).where(
        f"{max_overlap} / {_LONGER} >= _bar"
    )
    return materialize(candidate_pairs.select("revision_id", "_old_id").distinct())


def _build_line_profiles(files: DataFrame, threshold: float) -> DataFrame:
    """Profile the inserted (`_added`) and deleted files that have at least the `_needed` shared lines for a match.

    `_size` is a file's non-empty line count. `_shared` lists, rarest first, its lines that occur in both added
    and deleted files of the commit. A `_token` is an integer ID for one occurrence of a line, so intersecting
    token sets gives the line overlap. Files with the same `_profile` are equally similar to any other file.
    """
    file_columns = (*_FILE, "_added", "_size")
    lines = materialize(
        files.withColumn("_lines", F.array_remove(texts.lines("_text"), ""))
        .selectExpr(
            *_FILE,
            "_added",
            "bigint(size(_lines)) AS _size",
            "explode(_lines) AS _text",
        )
        .groupBy(*file_columns, "_text")
        .count()
        .selectExpr(*file_columns, "_text", "explode(sequence(1, count)) AS _nth")
        .selectExpr(*file_columns, "_nth || ':' || _text AS _line")
    )
    line_keys = ["commit_id", "_line"]
    shared_lines = (
        lines.groupBy(*line_keys)
        .agg(
            F.expr("count_if(NOT _added) AS _holders"),
            F.expr("min(revision_id) FILTER (WHERE NOT _added) AS _holder"),
            F.expr("bool_or(_added) AS _wanted"),
        )
        .where("_wanted AND _holders > 0")
        .withColumn("_token", F.monotonically_increasing_id())
    )
    return (
        LookupTable(shared_lines.drop("_wanted"))
        .join_from(lines, line_keys, spread_by=["revision_id"])
        .groupBy(*file_columns)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(_holders, _holder, _token))) AS _shared"
            )
        )
        .withColumn("_needed", F.expr(f"bigint(ceil(_size * {threshold}BD))"))
        .where("size(_shared) >= _needed")
        .withColumn("_bitmap", F.expr(_BITMAP))
        .withColumn(
            "_profile", F.expr("sha2(to_json(struct(commit_id, _size, _shared)), 256)")
        )
    )
