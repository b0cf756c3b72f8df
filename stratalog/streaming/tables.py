"""Incrementally maintain change log, current-state and history tables from late, duplicate or out-of-order changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stratalog.functions.rows import (
    POSITION_COLUMNS,
    ColumnNames,
    to_struct,
    get_payload_columns,
    union_by_name,
    escape_columns,
)
from stratalog.jobs.publish import get_newer_changes
from stratalog.operators.history import version_window
from stratalog.operators.skew import get_latest_per_group
from stratalog.operators.time_travel import get_live_rows, squash_changes
from stratalog.sources.feed import parse_feed
from stratalog.sources.store import Store, Transaction
from stratalog.sources.workspace import materialize
from stratalog.streaming.sink import create_store_writer, read_matching_rows


def maintain_heads(
    changes: DataFrame, store: Store, keys: ColumnNames
) -> DataStreamWriter:
    """Upsert the latest change per key into the `heads` table. Apply `get_live_rows` to it for the current state."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.upsert(
            "heads",
            get_newer_changes(store, "heads", batch_df, keys).drop("_held"),
            keys,
        )

    return create_store_writer(changes, store, process_batch)


def maintain_history(
    changes: DataFrame, store: Store, keys: ColumnNames
) -> DataStreamWriter:
    """Upsert the last change per key and version, with its `_valid_to`, into the `spans` table.

    A late-arriving change truncates the preceding validity interval and covers the remainder. Only new
    and corrected intervals are written. `to_history_rows` converts the table to a row history.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        incoming_df = batch_df.withColumn("_valid_to", F.expr("CAST(NULL AS bigint)"))
        may_be_affected = F.isnull("_valid_to") | (
            F.col("_valid_to") > batch_df.selectExpr("min(_version)").scalar()
        )
        stored_df = (
            read_matching_rows(store, "spans", incoming_df, keys)
            .where(may_be_affected)
            .withColumn("_stored", F.lit(True))
        )
        candidates_df = union_by_name(
            stored_df, squash_changes(incoming_df, keys)
        ).repartition(*keys)
        changed_df = (
            get_latest_per_group(
                candidates_df, [*keys, "_version"], ["_seq", "_stored"]
            )
            .withColumn("_next", F.lead("_version").over(version_window(keys)))
            .where("_stored IS NULL OR NOT _valid_to <=> _next")
            .withColumn("_valid_to", F.col("_next"))
        )
        transaction.upsert(
            "spans",
            changed_df.select(*escape_columns(incoming_df.columns)),
            [*keys, "_version"],
        )

    return create_store_writer(changes, store, process_batch)


def to_history_rows(spans: DataFrame, keys: ColumnNames) -> DataFrame:
    payload_columns = get_payload_columns(spans.drop("_valid_to"), keys)
    return get_live_rows(spans).select(
        *keys,
        F.col("_version").alias("_valid_from"),
        "_valid_to",
        "_seq",
        *escape_columns(payload_columns)
    )


def maintain_feed_log(
    lines: DataFrame, store: Store, schema: StructType, keys: ColumnNames
) -> DataStreamWriter:
    """Deduplicate a raw feed's valid changes into the `log` table and append invalid lines to `quarantine`.

    Among duplicates, the line with the smallest `line_id` is kept, regardless of arrival order.
    """
    dedup_keys = [*keys, *POSITION_COLUMNS]
    upsert_keys = [*POSITION_COLUMNS, *keys]
    content_columns = [name for name in schema.names if name not in dedup_keys]

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        parsed_df = materialize(parse_feed(batch_df, schema, keys))
        valid_df = parsed_df.where("reason IS NULL").selectExpr(
            *dedup_keys, "line_id", "1L AS n_lines", *escape_columns(content_columns)
        )
        merged_df = (
            valid_df.unionByName(
                read_matching_rows(store, "log", valid_df, upsert_keys)
            )
            .groupBy(*dedup_keys)
            .agg(
                F.min("line_id").alias("line_id"),
                F.sum("n_lines").alias("n_lines"),
                F.min_by(to_struct(content_columns), "line_id").alias("_content"),
            )
        )
        transaction.upsert(
            "log", merged_df.select("*", "_content.*").drop("_content"), upsert_keys
        )
        transaction.append(
            "quarantine",
            parsed_df.where("reason IS NOT NULL").select(*batch_df.columns, "reason"),
        )

    return create_store_writer(lines, store, process_batch)
