"""Incremental aggregates over a change stream: per-group totals, change rates and conflict alerts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stratalog.functions.rows import (
    METADATA_COLUMNS,
    POSITION_COLUMNS,
    ColumnNames,
    to_struct,
    quote_columns,
    union_by_name,
    escape_columns,
)
from stratalog.jobs.publish import get_newer_changes
from stratalog.operators.branches import Branch, filter_branch_edits, fork_version
from stratalog.sources.store import Store, Transaction
from stratalog.sources.workspace import materialize
from stratalog.streaming.sink import (
    create_store_writer,
    read_matching_rows,
    get_unseen_rows,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def maintain_totals(
    changes: DataFrame, store: Store, keys: ColumnNames, group_col: str, amount_col: str
) -> DataStreamWriter:
    """Maintain the `totals` table: per `group_col`, the live record count and the count, sum and max of `amount_col`.

    Each change retracts its record's old values and adds the new ones. A maximum can't be retracted, so the
    deltas are also applied to a histogram. Unchanged bins are read only for groups whose maximum was removed.
    """
    quoted_amount = quote_columns(amount_col)
    bin_keys = ["_group", "_amount", group_col, amount_col]
    sum_col, max_col = escape_columns([f"{amount_col}_sum", f"{amount_col}_max"])

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        newer_changes = materialize(get_newer_changes(store, "heads", batch, keys))
        transaction.upsert("heads", newer_changes.drop("_held"), keys)
        additions = newer_changes.where("_op <> 'delete'").select(
            group_col, amount_col, F.expr("1L AS n")
        )
        retractions = (
            newer_changes.select("_held.*")
            .where("_op <> 'delete'")
            .select(group_col, amount_col, F.expr("-1L AS n"))
        )
        # Hash the nullable values to get non-null lookup keys. They only locate bins, so collisions are harmless.
        bin_deltas = additions.union(retractions).withColumns(
            {
                "_group": F.xxhash64(group_col),
                "_amount": F.xxhash64(amount_col),
                "_moved": F.col("n"),
            }
        )
        stored_bins = read_matching_rows(
            store, "histogram", bin_deltas, bin_keys[:2]
        ).drop("_moved")
        merged_bins = (
            union_by_name(bin_deltas, stored_bins)
            .groupBy(*bin_keys)
            .agg(F.sum("n").alias("n"), F.sum("_moved").alias("_moved"))
        )
        changed_bins = transaction.upsert(
            "histogram", merged_bins.where("_moved <> 0"), bin_keys
        )
        deltas = changed_bins.selectExpr(
            quote_columns(group_col),
            "_moved AS n_records",
            f"IF({quoted_amount} IS NULL, 0, _moved) AS n_amounts",
            f"_moved * coalesce({quoted_amount}, 0) AS {sum_col}",
            f"IF(n > 0, {quoted_amount}, NULL) AS {max_col}",
        )
        partial_totals = (
            union_by_name(deltas, read_adjusted_totals(changed_bins))
            if "totals" in store
            else deltas
        )
        sum_exprs = (
            F.expr(f"sum({name}) AS {name}")
            for name in ("n_records", "n_amounts", sum_col)
        )
        totals = partial_totals.groupBy(group_col).agg(
            *sum_exprs, F.expr(f"max({max_col}) AS {max_col}")
        )
        transaction.replace("totals", totals.where("n_records > 0"))

    def read_adjusted_totals(changed_bins: DataFrame) -> DataFrame:
        """Read the stored totals, replacing each retracted maximum with its group's remaining amounts as candidates."""
        emptied_bins = changed_bins.where("n = 0").select(
            to_struct([group_col, amount_col]).alias("_emptied")
        )
        totals = store.read("totals").withColumn(amount_col, F.col(max_col))
        totals = totals.join(
            emptied_bins,
            to_struct([group_col, amount_col]) == F.col("_emptied"),
            "left",
        )
        stale_max_groups = totals.where("_emptied IS NOT NULL").select(
            F.xxhash64(group_col).alias("_group")
        )
        bins = store.read_around("histogram", stale_max_groups, ["_group"]).where(
            "n > 0"
        )
        remaining_bins = bins.join(
            emptied_bins,
            to_struct([group_col, amount_col]) == F.col("_emptied"),
            "left_anti",
        )
        adjusted_totals = totals.withColumn(
            f"{amount_col}_max", F.expr(f"IF(_emptied IS NULL, {max_col}, NULL)")
        )
        return union_by_name(
            adjusted_totals,
            remaining_bins.selectExpr(
                quote_columns(group_col), f"{quoted_amount} AS {max_col}"
            ),
        )

    return create_store_writer(
        changes.select(*keys, *METADATA_COLUMNS, group_col, amount_col),
        store,
        process_batch,
    )


def maintain_change_rates(
    changes: DataFrame,
    store: Store,
    keys: ColumnNames,
    slide: timedelta = timedelta(hours=6),
    slides_per_window: int = 4,
) -> DataStreamWriter:
    """Maintain the `rates` table: exact counts of changes, deletes and distinct records per sliding window.

    Event time is `edited_at`, falling back to `received_at`, and changes are deduplicated across batches.
    The windows that have already counted a record are tracked in bitmaps, 64 windows per row.
    """
    slide_seconds = int(slide.total_seconds())
    bitmap_keys = [*keys, "_block"]
    dedup_keys = ["_slide", *POSITION_COLUMNS, *keys]

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        new_changes = transaction.append(
            "changes",
            get_unseen_rows(store, "changes", batch, dedup_keys),
            order=dedup_keys,
        )
        windowed = new_changes.selectExpr(
            "*",
            f"explode(sequence(_slide - {slides_per_window - 1}, _slide)) AS _window",
        )
        batch_bitmaps = windowed.groupBy(
            *keys, F.expr("shiftright(_window, 6) AS _block")
        ).agg(F.expr("bit_or(shiftleft(1L, int(_window & 63))) AS _bits"))
        stored_bitmaps = read_matching_rows(
            store, "visits", new_changes, keys, like=batch_bitmaps
        ).select(*bitmap_keys, F.expr("_bits AS _counted"))
        bitmaps = batch_bitmaps.join(stored_bitmaps, bitmap_keys, "left").fillna(
            0, "_counted"
        )
        bitmaps = bitmaps.select(
            *bitmap_keys,
            F.expr("_bits | _counted AS _bits"),
            F.expr("_bits & ~_counted AS _new"),
        )
        record_deltas = (
            transaction.upsert("visits", bitmaps.where("_new <> 0"), bitmap_keys)
            .selectExpr(
                "_block",
                "explode(filter(sequence(0, 63), bit -> getbit(_new, bit) = 1)) AS _bit",
            )
            .selectExpr(
                "_block * 64 + _bit AS _window",
                "0L AS n_changes",
                "0L AS n_deletes",
                "1L AS n_records",
            )
        )
        count_columns = record_deltas.columns[1:]
        deltas = record_deltas.union(
            windowed.selectExpr("_window", "1L", "bigint(_is_delete)", "0L")
        ).selectExpr(
            f"{_EPOCH} + _window * INTERVAL {slide_seconds} SECONDS AS window_start",
            *count_columns,
        )
        rates = (
            store.read("rates", like=deltas).unionByName(deltas).groupBy("window_start")
        )
        transaction.replace(
            "rates", rates.agg(*[F.sum(name).alias(name) for name in count_columns])
        )

    epoch_seconds = (
        f"floor(CAST(coalesce(edited_at, received_at) - {_EPOCH} AS decimal(20, 6)))"
    )
    bucketed_changes = changes.selectExpr(
        *keys,
        *POSITION_COLUMNS,
        "_op = 'delete' AS _is_delete",
        f"bigint(floor({epoch_seconds} / {slide_seconds})) AS _slide",
    )
    return create_store_writer(bucketed_changes, store, process_batch)


def maintain_conflict_alerts(
    main_changes: DataFrame,
    branch_changes: DataFrame,
    store: Store,
    keys: ColumnNames,
    branches: Sequence[Branch],
) -> DataStreamWriter:
    """Maintain the `alerts` table: records edited on both main and one of `branches` since the fork.

    New edits are pre-aggregated by record, branch (or main) and version. Alerts are derived from the
    counts for the records in the batch, so a hot key costs one row per version rather than one per edit.
    """
    dedup_keys = [*POSITION_COLUMNS, *keys, "_on_main", "branch_id"]
    count_keys = ["_on_main", "branch_id", "_version"]

    def aggregate_edits(
        edit_counts: DataFrame,
        group_by: ColumnNames,
        count_alias: str = "n_edits",
        first_seen_alias: str = "received_at",
    ) -> DataFrame:
        return edit_counts.groupBy(*keys, *group_by).agg(
            F.sum("n_edits").alias(count_alias),
            F.min("received_at").alias(first_seen_alias),
        )

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        new_edits = transaction.append(
            "edits",
            get_unseen_rows(store, "edits", batch, dedup_keys),
            order=dedup_keys,
        )
        deltas = new_edits.selectExpr(
            *keys, *count_keys, "1L AS n_edits", "received_at"
        )
        merged_counts = aggregate_edits(
            read_matching_rows(store, "tallies", deltas, keys).unionByName(deltas),
            count_keys,
        )
        edit_counts = transaction.upsert("tallies", merged_counts, [*keys, *count_keys])
        conflicts = (
            aggregate_edits(
                edit_counts.where("NOT _on_main"),
                ["branch_id"],
                count_alias="n_branch_edits",
                first_seen_alias="_since",
            )
            .join(edit_counts.where("_on_main").drop("branch_id"), list(keys))
            .where(F.col("_version") > fork_version(branches))
        )
        alerts = aggregate_edits(
            conflicts,
            ["branch_id", "n_branch_edits", "_since"],
            count_alias="n_main_edits",
        ).selectExpr(
            "branch_id",
            *keys,
            "n_branch_edits",
            "n_main_edits",
            "greatest(_since, received_at) AS contested_at",
        )
        transaction.upsert("alerts", alerts, ["branch_id", *keys])

    earliest_fork = min((branch.fork_version for branch in branches), default=0)
    main_edits = main_changes.where(f"_version > {earliest_fork}").selectExpr(
        "*", "true AS _on_main", "0L AS branch_id"
    )
    branch_edits = filter_branch_edits(branch_changes, branches).selectExpr(
        "*", "false AS _on_main"
    )
    edits = main_edits.select(*dedup_keys, "received_at").union(
        branch_edits.select(*dedup_keys, "received_at")
    )
    return create_store_writer(edits, store, process_batch)
