import random
import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stratalog.llm import queries
from stratalog.llm.huffman import CanonicalCode, compute_code_lengths
from stratalog.llm.token_files import read_documents, read_range, write_token_files
from stratalog.llm.tokens import Vocabulary, default_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    sort_in_corpus_order,
    generate_prose,
)
from tests.support import assert_rows_equal, read_table_rows


def stream_of(rows):
    """Yield the expected (doc_id, start, n_tokens, ids) for each row. Rows must be in corpus order."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    start = 0
    for (doc_id, _), encoding in zip(
        rows, tokenizer.encode_batch([text or "" for _, text in rows], False, False)
    ):
        yield doc_id, start, len(encoding) + 1, np.array(
            [*encoding.ids, 2], "<u4"
        ).tobytes()
        start += len(encoding) + 1


@settings(deadline=None)
@given(st.lists(st.integers(1, 500), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, limit):
    lengths = compute_code_lengths(np.array(counts), limit).tolist()
    feasible = [
        bits
        for bits in product(range(1, limit + 1), repeat=len(counts))
        if sum(2.0**-n for n in bits) <= 1
    ]
    assert tuple(lengths) in feasible
    assert np.dot(lengths, counts) == np.dot(feasible, counts).min()


def test_codes_are_canonical():
    payload, checkpoints = CanonicalCode(np.array([2, 1, 0, 3, 3], np.uint8)).encode(
        np.array([0, 1, 3, 4, 1]), 2
    )
    assert payload == bytes([0b10_0_110_11, 0b1_0_000000])
    assert checkpoints.tolist() == [0, 3, 9]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.integers(6, 20),
    st.integers(1, 20),
)
def test_blocks_round_trip(ids, limit, interval):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(40), limit))
    assert (
        code.decode(*code.encode(np.array(ids), interval), interval)[
            : len(ids)
        ].tolist()
        == ids
    )


def test_rejects_too_many_ids_for_length_limit():
    with pytest.raises(ValueError, match="can't be coded"):
        compute_code_lengths(np.ones(9, np.int64), 3)


def test_token_files_preserve_corpus_order_and_support_random_access(spark, tmp_path):
    rng = random.Random(3)
    output_dir = str(tmp_path / "tokens")
    rows = [
        (rng.randrange(5000), generate_prose(rng, rng.randrange(300)))
        for _ in range(80)
    ]
    rows += [*EDGE_CASE_ROWS, (6000, generate_prose(rng, 30_000))]
    vocabulary = Vocabulary(default_tokenizer_path(), 2)
    write_token_files(
        corpus(spark, rows),
        output_dir,
        vocabulary,
        12,
        block_tokens=900,
        interval=32,
        shard_bytes=9000,
    )
    expected = list(stream_of(sort_in_corpus_order(spark, rows)))
    assert_rows_equal(read_documents(spark, output_dir), expected)

    stream = b"".join(ids for *_, ids in expected)
    files = sorted((tmp_path / "tokens" / "blocks").glob("part-*"))
    blocks = [block for file in files for block in pq.read_table(file).to_pylist()]
    assert [doc_id for block in blocks for doc_id in block["doc_ids"]] == [
        row[0] for row in expected
    ]
    assert (
        len(blocks) > 10
        and sum(len(block["payload"]) for block in blocks) < len(stream) / 3
    )
    for start, stop in [
        (0, 1),
        (33, 64),
        (777, 4321),
        (50, 50),
        (len(stream) // 4 - 3, 10**9),
    ]:
        parts = sorted(read_range(spark, output_dir, start, stop).collect())
        assert b"".join(part.ids for part in parts) == stream[4 * start : 4 * stop]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_with_zero_or_one_distinct_token_round_trips(spark, tmp_path, rows):
    write_token_files(
        corpus(spark, rows),
        str(tmp_path / "tokens"),
        Vocabulary(default_tokenizer_path(), 2),
    )
    assert_rows_equal(read_documents(spark, str(tmp_path / "tokens")), stream_of(rows))


def test_sample_corpus_round_trips(spark, sample_dir):
    rows = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    )
    assert_rows_equal(
        queries.stored_tokens(spark, sample_dir),
        [(*row, zlib.crc32(ids)) for *row, ids in stream_of(rows)],
    )
