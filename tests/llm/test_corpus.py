"""Test that joining findings to documents gives the same rows under every join strategy, with minimal text shuffled."""

import pytest
from pyspark.sql import functions as F

from stratalog.llm.corpus import (
    FINDINGS_BYTES,
    _split_by_bloom_filter,
    key_columns,
    with_findings,
)
from stratalog.llm.jaccard_join import drop_near_duplicates
from stratalog.llm.line_dedup import remove_repeated_lines
from stratalog.llm.scratch import store
from stratalog.llm.substring_dedup import remove_repeated_passages
from stratalog.llm.surrogates import replace_personal_data
from tests.llm.corpora import EDGE_CASE_ROWS, assert_extra_columns_preserved, corpus
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize(
    ("budget", "is_shuffled", "is_screened"),
    [(1 << 20, False, False), (1000, True, True), (24, True, False)],
)
def test_all_join_strategies_return_same_rows(
    spark, configure, budget, is_shuffled, is_screened
):
    configure(FINDINGS_BYTES.key, budget)
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, "marked twice")] * 2,
        *((n, "plain" if n % 3 else "marked") for n in range(300)),
    ]
    docs = corpus(spark, rows)
    findings_df = (
        docs.where("text LIKE 'marked%'")
        .select(*key_columns(), F.length("text").alias("n"))
        .distinct()
    )
    joined_df, findings_column = with_findings(docs, store(findings_df, "marks"))
    expected = [
        (doc_id, len(text) if (text or "").startswith("marked") else None)
        for doc_id, text in rows
    ]
    assert_rows_equal(joined_df.select("doc_id", F.col(findings_column)["n"]), expected)
    assert_extra_columns_preserved(joined_df)
    assert (
        "ShuffledHashJoin" in get_physical_plan(joined_df),
        "Union" in get_physical_plan(joined_df),
    ) == (is_shuffled, is_screened)


@pytest.mark.parametrize(("keys_per_block", "most_passing"), [(4, 0.02), (24, 0.35)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, keys_per_block, most_passing
):
    docs = spark.range(48_000).selectExpr("id AS doc_id", "string(id) AS text")
    candidates_df, unmatched_df = _split_by_bloom_filter(
        docs, docs.where("doc_id < 4800").select(*key_columns()), 4800 // keys_per_block
    )
    assert unmatched_df.where("doc_id < 4800").isEmpty()
    assert (
        candidates_df.count()
        == 48_000 - unmatched_df.count()
        < 4800 + most_passing * 43_200
    )


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_lines,
        drop_near_duplicates,
        lambda docs: remove_repeated_passages(docs, window=4),
        lambda docs: replace_personal_data(docs, "test key"),
    ],
    ids=["lines", "near duplicates", "passages", "personal data"],
)
def test_bloom_filter_does_not_change_operator_results(spark, configure, operator):
    # The email addresses are synthetic.
    email_rows = [
        (n, f"write to\nuser{n % 10}@example.org\nbefore day {n % 10}")
        for n in range(40)
    ]
    docs = corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            *email_rows,
            email_rows[0],
            *((n, f"note {n}") for n in range(40, 80)),
        ],
    )
    expected = operator(docs).select("doc_id", "text").collect()
    configure(FINDINGS_BYTES.key, 200)
    result = operator(docs)
    assert "bit_or" in get_physical_plan(result)
    assert_rows_equal(result.select("doc_id", "text"), expected)
