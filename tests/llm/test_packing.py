import os
import random
import zlib
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stratalog.llm import queries
from stratalog.llm.packing import CutPenalties, find_optimal_cuts, pack
from stratalog.llm.tokens import Vocabulary, default_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    sort_in_corpus_order,
    generate_prose,
)
from tests.support import assert_rows_equal, read_table_rows


@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_cuts_minimize_cost(segments):
    positions = [0, *np.cumsum([length for length, _ in segments]).tolist()]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in segments)]))

    def compute_cost(cuts):
        return sum(
            8 - (end - start) + penalties[end] if end - start <= 8 else np.inf
            for start, end in pairwise(cuts)
        )

    inner_positions = positions[1:-1]
    all_cut_sets = [
        [0, *subset, positions[-1]]
        for size in range(len(inner_positions) + 1)
        for subset in combinations(inner_positions, size)
    ]
    assert compute_cost(
        find_optimal_cuts(positions, list(penalties.values()), 8)
    ) == min(map(compute_cost, all_cut_sets))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_reconstruct_corpus_in_order(spark, name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    rows = [
        (rng.randrange(5000), generate_prose(rng, rng.randrange(200)))
        for _ in range(60)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (7000, generate_prose(rng, 20_000)),
        (7001, "ab " * 3000),
        (7002, "x" * 5000),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ordered_rows = sort_in_corpus_order(spark, rows)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in ordered_rows
    ]

    reconstructed = []
    for sequence in sorted(
        pack(
            corpus(spark, rows),
            Vocabulary(tokenizer_path, 1),
            100,
            pad_id=7,
            shard_bytes=8000,
        ).collect()
    ):
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        n_tokens = sequence.n_tokens
        assert (
            token_ids[n_tokens:]
            == ([] if n_tokens.bit_count() == 1 else [7] * (100 - n_tokens))
            and n_tokens <= 100
        )
        end_offsets = np.cumsum([piece.length for piece in sequence.pieces]).tolist()
        assert [piece.offset for piece in sequence.pieces] + [n_tokens] == [
            0,
            *end_offsets,
        ]
        for piece in sequence.pieces:
            if piece.start == 0:
                reconstructed.append((piece.doc_id, []))
            assert (piece.start, piece.doc_tokens) == (
                len(reconstructed[-1][1]),
                len(expected[len(reconstructed) - 1][1]),
            )
            reconstructed[-1][1].extend(
                token_ids[piece.offset : piece.offset + piece.length]
            )
    assert reconstructed == expected


def test_cut_penalty_trades_off_padding_against_splitting_documents(spark):
    docs = corpus(spark, [(n, "a b c. d e.") for n in range(3)])
    vocabulary = Vocabulary(default_tokenizer_path(), 1)

    def get_piece_lengths(penalty):
        sequences = sorted(
            pack(
                docs, vocabulary, 12, CutPenalties(between_sentences=penalty)
            ).collect()
        )
        return [[piece.length for piece in sequence.pieces] for sequence in sequences]

    assert get_piece_lengths(11) == [[8, 4], [4, 8]]
    assert get_piece_lengths(13) == [[8], [8], [8]]


def test_result_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    vocabulary = Vocabulary(default_tokenizer_path(), 1)
    rows = [(n, generate_prose(rng, 80)) for n in range(80)]
    input_dfs = corpus(spark, rows, partitions=1), corpus(
        spark, rows[::-1], partitions=5
    )
    single_partition_result, multi_partition_result = (
        pack(docs, vocabulary, 64, shard_bytes=4000) for docs in input_dfs
    )
    assert_rows_equal(single_partition_result, multi_partition_result)


def test_empty_corpus(spark):
    assert (
        pack(corpus(spark, []), Vocabulary(default_tokenizer_path(), 1)).collect() == []
    )


def test_packs_sample_corpus_losslessly_with_little_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    docs = read_table_rows(sample_dir, "documents")
    encodings = tokenizer.encode_batch(
        [doc["text"] or "" for doc in docs], add_special_tokens=False
    )
    tokens_by_doc = {
        doc["doc_id"]: np.array([*encoding.ids, 1], "<u4")
        for doc, encoding in zip(docs, encodings)
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert all(
        zlib.crc32(tokens_by_doc[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32
        for p in pieces
    )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens / (2048 * len({piece.sequence_id for piece in pieces})) > 0.985
