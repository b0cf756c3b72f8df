"""Jobs that publish a versioned table to consumers, as exported releases or an incrementally refreshed replica."""

from collections.abc import Mapping
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.rows import (
    POSITION_COLUMNS,
    ColumnNames,
    to_struct,
    get_payload_columns,
    union_by_name,
    state_after,
    escape_columns,
)
from stratalog.operators.skew import get_latest_per_group
from stratalog.operators.time_travel import get_snapshots_at
from stratalog.sources.store import Store
from stratalog.sources.workspace import materialize


def export_releases(
    store: Store,
    log: DataFrame,
    versions: DataFrame,
    keys: ColumnNames,
    per_pass: int = 8,
) -> DataFrame:
    """Export a snapshot of each tagged version to its own partition of `releases`, and return all releases.

    The `manifest` table lists each release's tag, `n_rows` and `folder`, which is null for an empty release.
    Each pass over the log exports `per_pass` releases in its own transaction, so a restart, or a later run after
    new tags, writes only the missing releases. If late-arriving rows have restated an exported release, all
    releases are rewritten and replaced atomically.
    """
    tags_df = versions.where("release_tag IS NOT NULL").selectExpr(
        "_version AS release_version", "release_tag"
    )
    log_counts = _count_log_rows_by_release(
        log, tags_df.selectExpr("release_version AS _version")
    )
    exported_counts = dict(store.notes.get("releases", []))
    is_restated = any(
        log_counts.get(version, count) != count
        for version, count in exported_counts.items()
    )
    pending_versions = sorted(
        log_counts if is_restated else log_counts.keys() - exported_counts
    )

    def build_releases(release_versions: tuple[int, ...]) -> DataFrame:
        snapshots = get_snapshots_at(log, keys, release_versions).withColumnRenamed(
            "_as_of", "release_version"
        )
        payload_columns = escape_columns(get_payload_columns(log, keys))
        return snapshots.join(tags_df, "release_version").select(
            "release_version", *keys, "release_tag", "_version", *payload_columns
        )

    for release_versions in batched(
        pending_versions, len(pending_versions) if is_restated else per_pass
    ):
        with store.transaction() as transaction:
            write = transaction.replace if is_restated else transaction.append
            written_df = write(
                "releases",
                build_releases(release_versions),
                folder_per="release_version",
            )
            folder = F.expr("regexp_replace(min(file_path), '/[^/]*$', '') AS folder")
            rows_per_file = written_df.groupBy(
                "release_version", "_metadata.file_path"
            ).count()
            release_stats = rows_per_file.groupBy("release_version").agg(
                F.sum("count").alias("n_rows"), folder
            )
            batch_tags = tags_df.where(F.col("release_version").isin(*release_versions))
            write(
                "manifest",
                batch_tags.join(release_stats, "release_version", "left").fillna(0),
            )
            previous_exports = [] if is_restated else store.notes.get("releases", [])
            transaction.notes["releases"] = previous_exports + [
                (version, log_counts[version]) for version in release_versions
            ]
    return store.read("releases") if "releases" in store else build_releases(())


def _count_log_rows_by_release(log: DataFrame, releases: DataFrame) -> dict[int, int]:
    """Count the log rows up to each release. The log is aggregated per version first to keep the global window small."""
    version_counts = union_by_name(log.groupBy("_version").count(), releases)
    running_totals = version_counts.withColumn(
        "total", F.expr("coalesce(sum(count) OVER (ORDER BY _version), 0)")
    )
    return dict(
        running_totals.where("count IS NULL").select("_version", "total").collect()
    )


def split_into_monthly_batches(log: DataFrame) -> dict[str, DataFrame]:
    """Split the log by calendar month of `received_at`, oldest first, using range filters that allow Parquet pruning.

    A batch's name includes its row count, so a month that has gained rows since the last run is reloaded.
    """
    month_counts = (
        log.groupBy(F.expr("trunc(date(received_at), 'month')")).count().collect()
    )

    def filter_by_month(month_start: date) -> DataFrame:
        start_sql = f"TIMESTAMP_NTZ '{month_start}'"
        return log.where(
            f"received_at >= {start_sql} AND received_at < {start_sql} + INTERVAL 1 MONTH"
        ).drop("received_at")

    return {
        f"{month_start:%Y-%m} ({n_rows} rows)": filter_by_month(month_start)
        for month_start, n_rows in sorted(month_counts)
    }


def get_newer_changes(
    store: Store, table_name: str, batch: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Return each record's latest change in `batch` if it is newer than the existing row in the stored table.

    The existing row is included as the struct `_held`, which is null for a new record. The table must keep
    tombstones, or a late-arriving change would restore a deleted record.
    """
    existing_df = (
        store.read_around(table_name, batch, keys)
        if table_name in store
        else batch.limit(0)
    )
    return (
        get_latest_per_group(batch, keys)
        .join(
            existing_df.select(*keys, to_struct(existing_df.columns).alias("_held")),
            list(keys),
            "left",
        )
        .where(
            "_held IS NULL OR struct(_version, _seq) > struct(_held._version, _held._seq)"
        )
    )


def refresh_replica(
    store: Store, batches: Mapping[str, DataFrame], keys: ColumnNames
) -> None:
    """Upsert named batches of changes into the store's `replica` in order, skipping batches already applied.

    Each batch writes only the records for which it has a newer change, and increments their `n_writes`.
    """
    for batch_name, changes in batches.items():
        if batch_name in store.notes.get("batches", []):
            continue
        newer_changes = get_newer_changes(
            store,
            "replica",
            materialize(get_latest_per_group(to_replica_rows(changes, keys), keys)),
            keys,
        )
        upserts_df = newer_changes.withColumn(
            "n_writes", F.expr("n_writes + coalesce(_held.n_writes, 0)")
        ).drop("_held")
        with store.transaction() as transaction:
            transaction.upsert("replica", upserts_df, keys)
            transaction.notes.setdefault("batches", []).append(batch_name)


def to_replica_rows(changes: DataFrame, keys: ColumnNames) -> DataFrame:
    """Convert changes to the replica's schema. A delete becomes a tombstone with its log position and a null payload."""
    states_df = changes.withColumn(
        "_state", state_after(get_payload_columns(changes, keys))
    )
    return states_df.select(
        *keys,
        *POSITION_COLUMNS,
        F.expr("_op = 'delete' AS is_deleted"),
        "_state.*",
        F.expr("1L AS n_writes"),
    )
