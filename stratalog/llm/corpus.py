"""The document schema shared by all operators, and helpers to join per-document findings back to the corpus.

A corpus has an integer `doc_id`, a string `text` and any other columns.

- Documents are ordered by id, with nulls last. Ties are broken by a hash of the text.
- Rows with the same id and text are duplicates of one document and all get the same result.
- Other columns are never read and may have any name. An output column replaces an existing column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalog.llm.scratch import Stored
from stratalog.settings import Setting

# Broadcast threshold for findings, or a Bloom filter of their keys. It is higher than Spark's default because the
# fallback shuffles all texts.
FINDINGS_BYTES = Setting("spark.stratalog.llm.findingsBytes", 32 << 20)

# Each Bloom filter block is a row with a 64-bit mask. At maximum load, the false positive rate is about a third.
_BLOCK_BYTES = 24
_FEWEST_KEYS_PER_BLOCK = 4
_MOST_KEYS_PER_BLOCK = 24

_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

DOC_KEY = ("_id", "_hash")
DOC_KEY_DDL = "_id long, _hash long"
NULL_ID = 2**63 - 1

# Words are delimited by ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def key_columns() -> list[Column]:
    """Return the two non-null key columns that identify and order documents."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("_id"),
        F.xxhash64("text").alias("_hash"),
    ]


def restore_nullable_id(id_column: Column | str = "_id") -> Column:
    """Restore the original id by converting the `NULL_ID` sentinel back to null."""
    return F.nullif(id_column, F.lit(NULL_ID))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return limit_arrow_batch_size(docs).select(*key_columns(), "text")


def sanitized_text() -> Column:
    """Return `text` as valid UTF-8 for Python: nulls become empty strings and invalid bytes become U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python to `_BATCH_BYTES`, unless the session already configures a size.

    Each task holds several copies of a batch outside the JVM heap, where executor memory is limited.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_OPTION, None) is None:
        conf.set(_BATCH_OPTION, _BATCH_BYTES)
    return docs


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_findings(docs: DataFrame, findings: Stored) -> tuple[DataFrame, str]:
    """Left-join `findings` to `docs` as a nullable struct column, and return the result and that column's name.

    `findings` has at most one row per `DOC_KEY`. Small findings are broadcast, so no text is shuffled. Otherwise, if a
    Bloom filter of their keys can be broadcast, only texts that pass it are shuffled. The result is the same either way.
    """
    findings_column = unique_column_name(docs, "_found")
    findings_structs = findings.rows.select(F.struct("*").alias(findings_column))
    join_condition = [
        key_column == F.col(findings_column)[field]
        for key_column, field in zip(key_columns(), DOC_KEY)
    ]
    max_broadcast_bytes = FINDINGS_BYTES.get(docs.sparkSession)
    if findings.n_bytes <= max_broadcast_bytes:
        return (
            docs.join(F.broadcast(findings_structs), join_condition, "left"),
            findings_column,
        )
    n_blocks = min(
        max_broadcast_bytes // _BLOCK_BYTES,
        findings.count // _FEWEST_KEYS_PER_BLOCK + 1,
    )
    if findings.count >= n_blocks * _MOST_KEYS_PER_BLOCK:
        return (
            docs.join(findings_structs.hint("shuffle_hash"), join_condition, "left"),
            findings_column,
        )
    candidates, non_candidates = _split_by_bloom_filter(docs, findings.rows, n_blocks)
    unmatched = non_candidates.withColumn(findings_column, F.lit(None))
    return (
        candidates.join(
            findings_structs.hint("shuffle_hash"), join_condition, "left"
        ).union(unmatched),
        findings_column,
    )


def _split_by_bloom_filter(
    docs: DataFrame, keys: DataFrame, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into possible matches for `keys` and definite non-matches, using a blocked Bloom filter."""

    def compute_block_and_mask(*key: Column | str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*key)
        one = F.lit(1).cast("long")
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        first, second, third = (
            F.call_function("shiftleft", one, position) for position in bit_positions
        )
        return F.shiftrightunsigned(key_hash, 18) % n_blocks, first.bitwiseOR(
            second
        ).bitwiseOR(third)

    block_column = unique_column_name(docs, "_block")
    bits_column = unique_column_name(docs, "_bits")
    block, mask = compute_block_and_mask(*DOC_KEY)
    bloom_filter = keys.groupBy(block.alias(block_column)).agg(
        F.bit_or(mask).alias(bits_column)
    )
    block, mask = compute_block_and_mask(*key_columns())
    probed = docs.join(F.broadcast(bloom_filter), block == F.col(block_column), "left")
    might_match = F.col(bits_column).bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(might_match).drop(block_column, bits_column), probed.where(
        ~might_match
    ).drop(block_column, bits_column)
