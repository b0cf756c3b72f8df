"""Time travel, history and audits over the change log of the catalogue's main branch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.functions.rows import METADATA_COLUMNS
from stratalog.operators import audit, history, links, time_travel
from stratalog.plans.catalogue import KEY, KEYS, LINK_COLUMN, main_log
from stratalog.sources.tables import read_table


def squash_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log to the latest change per record and version."""
    return time_travel.squash_changes(main_log(spark, data_dir), KEYS)


def snapshot_as_of(
    spark: SparkSession, data_dir: str, *, version: int = 60
) -> DataFrame:
    """Return the catalogue snapshot as of `version`."""
    return time_travel.snapshot_as_of(main_log(spark, data_dir), KEYS, version)


def snapshot_at_time(
    spark: SparkSession, data_dir: str, *, moment: datetime = datetime(2025, 4, 1, 12)
) -> DataFrame:
    """Return the snapshot visible to readers at `moment`, flagging rows restated by late-arriving changes."""
    versions = read_table(spark, data_dir, "main_versions")
    return time_travel.snapshot_at_time(
        main_log(spark, data_dir, "received_at"), versions, KEYS, moment
    )


def version_diff(
    spark: SparkSession, data_dir: str, *, old: int = 60, new: int = 90
) -> DataFrame:
    """Return the net changes between two versions."""
    return time_travel.version_diff(main_log(spark, data_dir), KEYS, old, new)


def revert_version(
    spark: SparkSession, data_dir: str, *, version: int = 90
) -> DataFrame:
    """Return the changes that revert `version`, flagging records that conflict with later edits."""
    return time_travel.revert_version(main_log(spark, data_dir), KEYS, version)


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current and historical catalogue row with the version range in which it was valid."""
    return history.row_history(main_log(spark, data_dir), KEYS)


def tracked_column_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Type 2 slowly changing dimension that tracks only changes to title and category."""
    return history.tracked_column_history(
        main_log(spark, data_dir), KEYS, ["title", "category"]
    )


def change_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change data feed with before and after images, excluding no-op changes."""
    return history.change_images(main_log(spark, data_dir), KEYS)


def cell_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the editor and commit time of the last change to each cell in the current catalogue."""
    return history.cell_blame(
        main_log(spark, data_dir, "editor"),
        read_table(spark, data_dir, "main_versions"),
        KEYS,
    )


def version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit history with each version's change counts and resulting record count."""
    return history.version_stats(
        main_log(spark, data_dir), read_table(spark, data_dir, "main_versions"), KEYS
    )


def category_totals_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and total price per category at every version."""
    return history.totals_by_version(
        main_log(spark, data_dir), KEYS, "category", "price_cents"
    )


def as_of_link_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each change to its linked record's title and price as of the same version."""
    return links.as_of_link_join(
        main_log(spark, data_dir), KEY, LINK_COLUMN, ["title", "price_cents"]
    )


def history_overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record's price history to that of its linked record on overlapping validity intervals."""
    return links.history_overlap_join(
        main_log(spark, data_dir), KEY, LINK_COLUMN, ["price_cents"]
    )


def first_bad_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the version at which each ongoing violation began: a null or negative price, or a dangling link."""
    log = main_log(spark, data_dir).select(
        KEY, *METADATA_COLUMNS, LINK_COLUMN, "price_cents"
    )
    rules = {"bad_price": F.expr("price_cents IS NULL OR price_cents < 0")}
    return links.first_bad_version(log, KEY, rules, {"dangling_link": LINK_COLUMN})


def log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the log for duplicates, invalid state transitions, unregistered versions and late arrivals."""
    return audit.log_audit(
        main_log(spark, data_dir, "received_at"),
        read_table(spark, data_dir, "main_versions"),
        KEYS,
    )


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the base snapshot with the log, marking records as current, stale, diverged, missing or unknown."""
    return audit.replica_drift(
        read_table(spark, data_dir, "snap_base"), main_log(spark, data_dir), KEYS
    )
