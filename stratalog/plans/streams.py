"""Streaming jobs that replay the stored logs. Each returns its output table after the final micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from stratalog.functions.rows import METADATA_COLUMNS, POSITION_COLUMNS
from stratalog.operators.time_travel import get_live_rows
from stratalog.plans.catalogue import (
    KEY,
    KEYS,
    OPEN_FORK_OF_MAIN,
    read_branches,
    change_schema,
    open_store,
)
from stratalog.sources.store import Store
from stratalog.sources.tables import CHANGE_DDL, PAYLOAD_DDL
from stratalog.streaming import monitors, tables
from stratalog.streaming.replay import replay_table
from stratalog.streaming.sink import run_available_now

BATCHES = 3


def _result(store: Store, table_name: str, schema_if_empty: str) -> DataFrame:
    """Read an output table, or return an empty DataFrame if the stream had no input files and never created it."""
    return (
        store.read(table_name)
        if table_name in store
        else store.spark.createDataFrame([], schema_if_empty)
    )


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Ingest the raw feed incrementally, deduplicating valid changes and quarantining invalid lines."""
    store = open_store(spark, store_dir, "stream_feed_ingest")
    lines = replay_table(store, data_dir, "feed_lines", batches)
    run_available_now(tables.maintain_feed_log(lines, store, change_schema(), KEYS))
    schema = f"{KEY} bigint, _version bigint, _seq bigint, line_id bigint, n_lines bigint, _op string, {PAYLOAD_DDL}"
    return _result(store, "log", schema)


def stream_head_table(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain the current state of the catalogue, handling out-of-order changes."""
    store = open_store(spark, store_dir, "stream_head_table")
    changes = replay_table(store, data_dir, "main_log", batches, change_schema().names)
    run_available_now(tables.maintain_heads(changes, store, KEYS))
    return get_live_rows(_result(store, "heads", CHANGE_DDL))


def stream_row_history(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain the row history, correcting validity intervals for late-arriving changes."""
    store = open_store(spark, store_dir, "stream_row_history")
    changes = replay_table(store, data_dir, "main_log", batches, change_schema().names)
    run_available_now(tables.maintain_history(changes, store, KEYS))
    return tables.to_history_rows(
        _result(store, "spans", f"{CHANGE_DDL}, _valid_to bigint"), KEYS
    )


def stream_category_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain the record count, total price and maximum price per category."""
    store = open_store(spark, store_dir, "stream_category_totals")
    changes = replay_table(
        store,
        data_dir,
        "main_log",
        batches,
        [KEY, *METADATA_COLUMNS, "category", "price_cents"],
    )
    run_available_now(
        monitors.maintain_totals(changes, store, KEYS, "category", "price_cents")
    )
    schema = "category string, n_records bigint, n_amounts bigint, price_cents_sum bigint, price_cents_max bigint"
    return _result(store, "totals", schema).withColumnRenamed("n_amounts", "n_priced")


def stream_change_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Count changes, deletes and distinct records in one-day sliding windows to detect bulk changes."""
    store = open_store(spark, store_dir, "stream_change_rates")
    changes = replay_table(
        store,
        data_dir,
        "main_log",
        batches,
        [KEY, *METADATA_COLUMNS, "edited_at", "received_at"],
    )
    run_available_now(monitors.maintain_change_rates(changes, store, KEYS))
    return _result(
        store,
        "rates",
        "window_start timestamp_ntz, n_changes bigint, n_deletes bigint, n_records bigint",
    )


def stream_conflict_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Emit an alert as soon as main and one of its open branches have both edited a record since the fork."""
    store = open_store(spark, store_dir, "stream_conflict_alerts")
    main_changes = replay_table(
        store, data_dir, "main_log", batches, [KEY, *POSITION_COLUMNS, "received_at"]
    )
    branch_changes = replay_table(
        store, data_dir, "branch_log", batches, ["branch_id", *main_changes.columns]
    )
    open_branches = read_branches(spark, data_dir, OPEN_FORK_OF_MAIN)
    run_available_now(
        monitors.maintain_conflict_alerts(
            main_changes, branch_changes, store, KEYS, open_branches
        )
    )
    schema = f"branch_id bigint, {KEY} bigint, n_branch_edits bigint, n_main_edits bigint, contested_at timestamp_ntz"
    return _result(store, "alerts", schema)
