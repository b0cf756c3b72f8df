"""Queries that run each operator with production parameters on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
from stratalog.llm.corpus import WORD_PATTERN
from stratalog.llm.tokens import Vocabulary, default_tokenizer_path
from stratalog.llm.url_filter import ALLOW, BLOCK, Rule
from stratalog.sources.tables import repartition_to_cores, table_path
from stratalog.sources.workspace import new_work_path

TOXIC_FROM = 0.3

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Spark config holding the secret key for surrogate generation. The default key is public, so use it only for testing.
SURROGATE_SECRET = "spark.stratalog.llm.surrogateSecret"
_TRIAL_KEY = "stratalog trial"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with a checksum of its token ids."""
    return pieces_of(_read_documents(spark, data_dir))


def pieces_of(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    sequences = packing.pack(docs, Vocabulary(default_tokenizer_path(), end_id=1))
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    ids = F.expr("substring(ids, 4 * offset + 1, 4 * length)")
    columns = [
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return (
        pieces.select(*columns, ids.alias("ids"))
        if with_ids
        else pieces.select(*columns)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed line numbers."""
    deduplicated = line_dedup.remove_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("long"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files, read them back, and return a token id checksum for each."""
    output_dir = new_work_path(spark, "token-files")
    token_files.write_token_files(
        _read_documents(spark, data_dir),
        output_dir,
        Vocabulary(default_tokenizer_path(), end_id=2),
    )
    stored = token_files.read_documents(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95 and keep the first of each group."""
    return nn_descent.embedding_groups(
        read(spark, data_dir, "embeddings"), threshold=0.95
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the trust and distrust propagated to its host."""
    pages = read(spark, data_dir, "pages")
    return url_filter.judge_urls(
        pages, URL_RULES, url_filter.derive_seed_hosts(pages, URL_RULES)
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_join.similarity_groups(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the labels of the 25% holdout set."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").where(~_is_held_out()),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document that contains benchmark items, and report the matched items and their positions."""
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.mark_contamination(
        _read_documents(spark, data_dir), benchmark
    ).drop("text")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and return word counts and a digest of the remaining words."""
    deduplicated = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir), window=50
    )
    return deduplicated.withColumn(
        "kept",
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0),
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data, under the key in the option `SURROGATE_SECRET`."""
    secret_key = spark.conf.get(SURROGATE_SECRET, _TRIAL_KEY)
    pseudonymised = surrogates.replace_personal_data(
        _read_documents(spark, data_dir), secret_key
    )
    return pseudonymised.withColumn("n_replaced", F.size("replacements").cast("long"))
