"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "_id",
    "_hash",
    "_found",
    "shard",
    "ids",
    "node",
    "size",
    "rank",
    "_lines",
    "a.b",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, None),
    (None, "a text without an id"),
    (-7, "Ünïcödé 字 🙂 no break\x1fhere <|endoftext|> ΟΔΟΣ é ́x \x00"),
    (9004, "one id with two texts"),
    (9004, "and this is the other text"),
    (9005, "a row that is there twice over"),
    (9005, "a row that is there twice over"),
    (2**62, "word"),
]


def words(rng: random.Random, count: int) -> list[str]:
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, n_words: int) -> str:
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [18, 2, 1])[0]
        for word in words(rng, n_words)
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)
    return docs.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMNS})


def sort_in_corpus_order(spark: SparkSession, rows: list[tuple]) -> list[tuple]:
    """Sort rows in corpus order: by `doc_id` with nulls last, then by text hash."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return [
        tuple(row)
        for row in docs.orderBy(
            F.asc_nulls_last("doc_id"), F.xxhash64("text")
        ).collect()
    ]


def assert_extra_columns_preserved(result: DataFrame) -> None:
    extra_values = (
        result.select(*(f"`{name}`" for name in COLLIDING_COLUMNS)).distinct().collect()
    )
    assert [tuple(row) for row in extra_values] == [("extra",) * len(COLLIDING_COLUMNS)]


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
