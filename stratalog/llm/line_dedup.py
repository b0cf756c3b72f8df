"""Deduplicate runs of lines with a suffix array, keeping the first occurrence. No Python runs on the executors.

Lines are mapped to integer ids, and sequences are split at unique lines, since no duplicate run can contain one.
Suffixes with a common prefix form an LCP interval of the suffix array, and longer common prefixes form nested
intervals. For each suffix, the prefix of the deepest interval that contains an earlier occurrence is removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalog.llm.corpus import DOC_KEY, WORD_PATTERN, key_columns, with_findings
from stratalog.llm.scratch import ScratchSpace, Stored, store
from stratalog.llm.suffix_array import SuffixArray, build_suffix_array, with_prefix_sum

MIN_LINES = 2
LONG_LINE_LENGTH = 40
PHRASE_WORDS = 3
FREQUENT_LINE_THRESHOLD = 10

# Matches once per word that contains a letter or digit.
_ALNUM_WORD_PATTERN = rf"[\p{{L}}\p{{N}}](?:{WORD_PATTERN})?"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line: int = LONG_LINE_LENGTH
) -> DataFrame:
    """Remove from `text` the runs of lines that already occurred in an earlier document or earlier in the same one.

    A run qualifies if it has at least `min_lines` lines or starts with a line that qualifies on its own: one with at
    least `long_line` bytes, at least `PHRASE_WORDS` words, or at least one word and `FREQUENT_LINE_THRESHOLD`
    occurrences. Words must contain a letter or digit. A closing brace, or a word or two that repeat by chance, are
    therefore removed only as part of a longer duplicate run.

    Lines are split on line feeds and compared exactly, using a 128-bit hash. Blank lines don't count towards a run,
    don't interrupt one, and are never removed. Adds a `removed_lines` column of zero-based line numbers.

    Null and empty texts are unchanged, and a text may end up empty. Duplicate rows are treated as one document, not
    as copies of each other. Null ids sort last. Texts are never truncated.
    Other columns pass through regardless of name, and empty input returns no rows.
    """
    joined, findings_col = with_findings(
        docs, _find_duplicate_lines(docs, min_lines, long_line)
    )
    removed_lines = F.col(findings_col)["lines"]
    return joined.withColumns(
        {
            "text": _remove_lines(removed_lines),
            "removed_lines": F.coalesce(removed_lines, F.array()),
        }
    ).drop(findings_col)


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line: int = LONG_LINE_LENGTH
) -> DataFrame:
    """Like `remove_repeated_lines`, but omit `removed_lines` and drop documents whose lines were all removed."""
    joined, findings_col = with_findings(
        docs, _find_duplicate_lines(docs, min_lines, long_line)
    )
    remaining = joined.where(~F.col(findings_col)["emptied"].eqNullSafe(True))
    return remaining.withColumn(
        "text", _remove_lines(F.col(findings_col)["lines"])
    ).drop(findings_col)


def _find_duplicate_lines(docs: DataFrame, min_lines: int, long_line: int) -> Stored:
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    with ScratchSpace(docs.sparkSession, "line-runs") as scratch:
        lines = scratch.write(_lines(docs, min_lines, long_line)).rows
        suffix_array = build_suffix_array(scratch, _rank_repeated_lines(scratch, lines))
        occurrences = _find_earlier_runs(scratch, suffix_array, min_lines).join_from(
            suffix_array.suffixes.rows, ["rank"], spread_by=["at"]
        )
        run_length = F.when(
            _line_location() > F.col("earliest"), F.expr("end - at")
        ).otherwise(F.col("run"))
        run_end = F.when(run_length >= F.col("shortest_run"), F.col("at") + run_length)
        max_run_end = F.max(run_end).over(
            Window.partitionBy(*DOC_KEY, "end").orderBy("at")
        )
        duplicate_lines = occurrences.withColumn("reach", max_run_end).where(
            "at < reach"
        )
        findings = duplicate_lines.groupBy(*DOC_KEY, "n_lines").agg(
            F.sort_array(F.collect_set("line")).alias("lines")
        )
        return store(
            findings.selectExpr(*DOC_KEY, "lines", "size(lines) = n_lines AS emptied"),
            "repeated-lines",
        )


def _lines(docs: DataFrame, min_lines: int, long_line: int) -> DataFrame:
    """Return one row per non-blank line. Lines from the same input row get consecutive `at` positions."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        is_long = F.octet_length(line) >= long_line
        n_words = F.regexp_count(line, F.lit(_ALNUM_WORD_PATTERN))
        min_run_length = F.when(is_long | (n_words >= PHRASE_WORDS), 1).otherwise(
            min_lines
        )
        features = min_run_length.alias("shortest_run"), line.rlike(
            _ALNUM_WORD_PATTERN
        ).alias("has_word")
        hashes = F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
        return F.when(
            line.rlike(WORD_PATTERN.removesuffix("+")),
            F.struct(line_number.alias("line"), *features, *hashes),
        )

    split_docs = docs.select(
        *key_columns(),
        F.array_compact(F.transform(F.split("text", "\n"), build_line_struct)).alias(
            "lines"
        ),
    )
    # A non-outer explode would make the optimiser split every text a second time, to check for empty arrays.
    exploded = split_docs.select(
        *DOC_KEY, F.size("lines").alias("n_lines"), F.posexplode_outer("lines")
    ).where("pos >= 0")
    return exploded.select(
        *DOC_KEY, "n_lines", "pos", "col.*", F.monotonically_increasing_id().alias("at")
    )


def _rank_repeated_lines(scratch: ScratchSpace, lines: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, with their id as `rank` and the `end` of their contiguous segment."""
    repeated = lines.groupBy("high", "low").count().where("count > 1")
    line_ids = with_prefix_sum(scratch, repeated, "count", ["high", "low"]).selectExpr(
        "high", "low", "before AS rank"
    )
    flagged = line_ids.join(_find_frequent_short_lines(lines), ["high", "low"], "left")
    ranked = scratch.write(flagged).join_from(lines, ["high", "low"], spread_by=["at"])
    return (
        ranked.withColumn("row", F.expr("at - pos"))
        .withColumn(
            "stretch",
            F.col("pos")
            - F.row_number().over(Window.partitionBy("row").orderBy("pos")),
        )
        .withColumn("end", F.max("at").over(Window.partitionBy("row", "stretch")) + 1)
        .withColumn(
            "shortest_run",
            F.when(F.col("is_frequent"), 1).otherwise(F.col("shortest_run")),
        )
        .select(*DOC_KEY, "n_lines", "line", "shortest_run", "at", "end", "rank")
    )


def _find_frequent_short_lines(lines: DataFrame) -> DataFrame:
    """Return the short lines that are frequent enough to qualify on their own. Duplicate rows are counted once."""
    occurrences = (
        lines.where("has_word AND shortest_run > 1")
        .select("high", "low", *DOC_KEY, "line")
        .distinct()
    )
    frequent = (
        occurrences.groupBy("high", "low")
        .count()
        .where(F.col("count") >= FREQUENT_LINE_THRESHOLD)
    )
    return frequent.select("high", "low", F.lit(True).alias("is_frequent"))


def _find_earlier_runs(
    scratch: ScratchSpace, suffix_array: SuffixArray, min_lines: int
) -> Stored:
    """Return each `rank`'s `earliest` location and, as `run`, its longest common prefix with any earlier location.

    Interval depth is capped at `min_lines`: every window of that many lines in a longer run also has an earlier
    occurrence, so the subsequent suffixes remove the rest.
    """
    distinct_suffixes = suffix_array.with_common_prefixes(
        F.min(_line_location()).alias("earliest")
    )
    depths = F.explode(F.sequence(F.lit(1), F.least("length", F.lit(min_lines)))).alias(
        "depth"
    )
    by_depth = distinct_suffixes.select("rank", "earliest", "lcp", depths).withColumn(
        "opens", F.expr("int(lcp < depth)")
    )
    numbered = with_prefix_sum(scratch, by_depth, "opens", ["rank"], group=["depth"])
    members = numbered.selectExpr(
        "rank", "earliest", "depth", "before + opens AS interval"
    )
    intervals = scratch.write(
        members.groupBy("depth", "interval").agg(F.min("earliest").alias("origin"))
    )
    with_origin = intervals.join_from(
        members, ["depth", "interval"], spread_by=["rank"]
    )
    run_length = F.max(
        F.when(F.col("origin") < F.col("earliest"), F.col("depth")).otherwise(0)
    )
    return scratch.write(
        with_origin.groupBy("rank", "earliest").agg(run_length.alias("run"))
    )


def _line_location() -> Column:
    return F.struct(*DOC_KEY, "line")


def _remove_lines(removed_lines: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.transform(kept_indices, lambda i: F.get(lines, i))

    # Passing the lines through a lambda splits the text once instead of once per line.
    remaining_text = F.array_join(
        F.transform(F.array(F.split("text", "\n")), filter_lines)[0], "\n"
    )
    return F.when(removed_lines.isNull(), F.col("text")).otherwise(remaining_text)
