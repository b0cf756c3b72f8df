import random
from fractions import Fraction
from itertools import combinations

import pytest

from stratalog.llm import jaccard_join
from stratalog.llm.components import connected_components
from stratalog.llm.corpus import NULL_ID
from stratalog.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from stratalog.llm.scratch import ScratchSpace
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus,
    find_connected_components,
    words,
)
from tests.support import assert_rows_equal


def brute_force(rows, shingle_size, threshold):
    sets = {}
    for row_index, (doc_id, text) in enumerate(rows):
        tokens = (text or "").encode().lower().split()
        shingles = {
            tuple(tokens[pos : pos + shingle_size])
            for pos in range(max(len(tokens) - shingle_size, 0) + 1)
        } - {()}
        sets[NULL_ID if doc_id is None else doc_id, row_index] = shingles
    pairs = combinations((node for node in sets if sets[node]), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    component_ids = find_connected_components(sets, edges)
    return [
        (rows[node[1]][0], len(shingles), rows[component_ids[node][1]][0])
        for node, shingles in sets.items()
    ]


def generate_near_duplicates(rng):
    """Generate texts derived from one another by small edits, so that many pairs are near the similarity threshold."""
    texts = [
        words(rng, size) for size in (3, 5, 8, 12, 20, 23, 30, 45, 60, 90, 150, 3000)
    ]
    for _ in range(260):
        variant = list(rng.choice(texts[:11] + texts[12:]))
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([0, len(variant), rng.randint(0, len(variant))])
            variant[pos : pos + rng.randint(0, 1)] = rng.choices(
                ["the", "of", "OF", "É"], k=rng.randint(0, 2)
            )
        texts.append(variant)
    texts.append(texts[11][:2700])
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice([" ", "\n\t"]).join(text))
        for doc_id, text in enumerate(texts)
    ]


def test_groups_match_brute_force(spark, any_size):
    rows = [
        *generate_near_duplicates(random.Random(1)),
        *EDGE_CASE_ROWS,
        (9006, "A TEXT without an id"),
    ]
    assert_rows_equal(
        similarity_groups(corpus(spark, rows), 4, 0.85, boundary=30),
        brute_force(rows, 4, Fraction(85, 100)),
    )


@pytest.mark.parametrize("boundary", [0, 1000])
def test_each_candidate_strategy_alone_matches_brute_force(spark, boundary):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(1, 11))))
        for doc_id in range(300)
    ]
    assert_rows_equal(
        similarity_groups(corpus(spark, rows), 1, 0.75, boundary),
        brute_force(rows, 1, Fraction(3, 4)),
    )


def test_similar_pairs_returns_all_edges_between_distinct_sets(spark):
    rng = random.Random(5)
    sets = [
        frozenset(rng.sample("abcdefghijkl", rng.randint(1, 10))) for _ in range(200)
    ]
    edges, members = similar_pairs(
        corpus(spark, list(enumerate(map(" ".join, sets)))), 1, 0.7
    )
    all_pairs = [
        (sets.index(a), sets.index(b), len(a & b) / len(a | b))
        for a, b in combinations(dict.fromkeys(sets), 2)
    ]
    assert_rows_equal(edges, [pair for pair in all_pairs if pair[2] >= 0.7])
    assert_rows_equal(members, enumerate(map(sets.index, sets)))


def test_size_boundary_increases_with_shingle_frequency(spark):
    def get_boundary(frequency):
        sets = [
            (size, list(range(size)), [frequency] * size)
            for size in (10, 100, 1000, 10_000)
        ]
        return choose_size_boundary(
            spark.createDataFrame(sets, ["size", "shingles", "frequencies"]),
            Fraction(4, 5),
        )

    assert [get_boundary(2), get_boundary(10_000), get_boundary(100_000)] == [
        0,
        101,
        1001,
    ]


def test_verification_cost_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    rng = random.Random(3)
    candidate_counts = []
    original_verify = jaccard_join._verified
    base_words = words(rng, 100)
    rows = [
        (n, " ".join([*base_words[: n % 100], f"edit{n}", *base_words[n % 100 + 1 :]]))
        for n in range(1500)
    ]
    rows += [(0, rows[0][1]), (2000, "alone"), (2001, None), (2002, ""), (2002, "")]
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    deduplicated_df = drop_near_duplicates(corpus(spark, rows))
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(0,), (2000,), (2001,), (2002,), (2002,)]
    )
    assert_extra_columns_preserved(deduplicated_df)
    assert sum(candidate_counts) < 20 * 1500


def test_threshold_must_exceed_one_half(spark):
    with pytest.raises(ValueError, match="over 0.5"):
        similarity_groups(corpus(spark, []), threshold=0.5)


def test_connected_components_on_chain_and_star_graphs(spark, any_size):
    rng = random.Random(4)
    chain = rng.sample(range(1000), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1500, 1540)),
        (3000, 3001),
        (3001, 3000),
    ]
    rng.shuffle(edges)
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with ScratchSpace(spark, "test") as scratch:
        result = connected_components(scratch, spark.createDataFrame(edges))
        assert_rows_equal(
            result.rows, [pair for pair in component_ids.items() if pair[0] != pair[1]]
        )
