"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory containing the labels and the benchmark,
and processes the full output of the previous stage. Every stage except the last returns the columns of `docs`.

Documents with null or empty text pass every filter and are packed as a single end-of-document token. Duplicate rows
that contain words are reduced to one copy by the Jaccard join. Null ids sort last, extra columns are passed through
regardless of their names, and empty inputs produce empty outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.llm import decontamination, jaccard_join, line_dedup, queries, toxicity
from stratalog.sources.tables import repartition_to_cores
from stratalog.sources.workspace import write_out


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXIC_FROM
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines (keeping the first), drop documents this empties, and update `n_chars` if present."""
    deduped_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return queries.pieces_of(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, writing each result to shared storage and reading it back for the next stage."""
    docs = repartition_to_cores(queries.read(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = write_out(stage(spark, docs, sf_dir))
    return docs
