"""Apply a training-data operator to any Parquet table. One command's output can be the input corpus of the next."""

from pyspark.sql import DataFrame, SparkSession

from stratalog import cli
from stratalog.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    nn_descent,
    packing,
    substring_dedup,
    surrogates,
    token_files,
    toxicity,
    url_filter,
)
from stratalog.llm.queries import TOXIC_FROM
from stratalog.llm.tokens import Vocabulary
from stratalog.sources.files import FileSystem


def train_toxicity(
    spark: SparkSession, corpus: str, labels: str, model_file: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents, save it to a new file, and score the corpus with it."""
    docs = spark.read.parquet(corpus)
    model = toxicity.train(docs, spark.read.parquet(labels))
    toxicity.save_model(spark, model, model_file)
    return toxicity.score_toxicity(docs, model)


def drop_toxic(
    spark: SparkSession, corpus: str, model_file: str, *, threshold: float = TOXIC_FROM
) -> DataFrame:
    """Drop documents that a saved model classifies as toxic."""
    return toxicity.drop_toxic(
        spark.read.parquet(corpus), toxicity.load_model(spark, model_file), threshold
    )


def judge_urls(spark: SparkSession, pages: str, seeds: str) -> DataFrame:
    """Allow or block pages by propagating trust and distrust from a table of labelled seed hosts."""
    return url_filter.judge_urls(
        spark.read.parquet(pages), [], spark.read.parquet(seeds)
    )


def drop_repeated_lines(
    spark: SparkSession, corpus: str, *, min_lines: int = line_dedup.MIN_LINES
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that contained only duplicates."""
    return line_dedup.drop_repeated_lines(spark.read.parquet(corpus), min_lines)


def remove_repeated_passages(
    spark: SparkSession, corpus: str, *, window: int = 50
) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return substring_dedup.remove_repeated_passages(
        spark.read.parquet(corpus), window=window
    )


def drop_near_duplicates(
    spark: SparkSession, corpus: str, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents by shingle similarity and keep the first of each cluster."""
    return jaccard_join.drop_near_duplicates(
        spark.read.parquet(corpus), shingle_words, threshold
    )


def group_embeddings(
    spark: SparkSession, embeddings: str, *, threshold: float = 0.95
) -> DataFrame:
    """Cluster near-duplicate embeddings and mark the one to keep in each cluster."""
    return nn_descent.embedding_groups(spark.read.parquet(embeddings), threshold)


def drop_contaminated(spark: SparkSession, corpus: str, benchmark: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        spark.read.parquet(corpus), spark.read.parquet(benchmark)
    )


def replace_personal_data(spark: SparkSession, corpus: str, key_file: str) -> DataFrame:
    """Swap personal data for surrogates. The key comes from a file, to keep it out of the list of processes."""
    key = FileSystem(spark, key_file).read_text(key_file).strip()
    if not key:
        raise ValueError(f"{key_file} holds no key")
    return surrogates.replace_personal_data(spark.read.parquet(corpus), key)


def pack(
    spark: SparkSession,
    corpus: str,
    tokenizer: str,
    *,
    end_id: int = 1,
    capacity: int = 2048,
) -> DataFrame:
    """Tokenize the documents and pack them, in order, into training sequences."""
    return packing.pack(
        spark.read.parquet(corpus), Vocabulary(tokenizer, end_id), capacity
    )


def write_tokens(
    spark: SparkSession, corpus: str, tokenizer: str, folder: str, *, end_id: int = 1
) -> DataFrame:
    """Write the documents as compressed token files to a new folder, and return each document's location in them."""
    token_files.write_token_files(
        spark.read.parquet(corpus), folder, Vocabulary(tokenizer, end_id)
    )
    return token_files.read_documents(spark, folder).drop("ids")


COMMANDS = (
    train_toxicity,
    drop_toxic,
    judge_urls,
    drop_repeated_lines,
    remove_repeated_passages,
    drop_near_duplicates,
    group_embeddings,
    drop_contaminated,
    replace_personal_data,
    pack,
    write_tokens,
)


def main(argv: list[str] | None = None) -> None:
    cli.run(cli.build_parser("stratalog.llm", __doc__, COMMANDS), argv)
