"""Exactly-once delivery of micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stratalog.functions.rows import ColumnNames
from stratalog.sources.store import Store, Transaction


def create_store_writer(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Return a stream writer that runs `process_batch` on each micro-batch in a single transaction.

    The caller sets the trigger and starts the query. Spark may replay the last batch after a restart.
    The batch ID is committed atomically with the tables, so an already committed batch is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("batch", -1):
            with store.transaction() as transaction:
                process_batch(transaction, batch_df)
                transaction.notes["batch"] = batch_id

    checkpoint_path = f"{store.root}/_stream"
    if "batch" in store.notes and not store.files.exists(checkpoint_path):
        raise ValueError(
            f"{checkpoint_path} is gone: batches would be numbered anew and taken for repeats"
        )
    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def read_matching_rows(
    store: Store,
    table: str,
    batch_df: DataFrame,
    keys: ColumnNames,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return the stored rows whose keys appear in `batch_df`.

    If the table does not exist, return an empty DataFrame with the schema of `like` (default: `batch_df`).
    """
    if table not in store:
        return (batch_df if like is None else like).limit(0)
    return store.read_around(table, batch_df, keys, exactly=True)


def get_unseen_rows(
    store: Store, table: str, batch_df: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Return the distinct rows of `batch_df` whose keys are not yet in the stored table."""
    if table not in store:
        return batch_df.distinct()
    return batch_df.distinct().join(
        store.read_around(table, batch_df, keys), list(keys), "left_anti"
    )
