"""Plans based on sketches and ML models. Their results are approximate, so they have no exact reference SQL."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stratalog.models import failing_commits, record_change
from stratalog.models import unusual_versions as outliers
from stratalog.operators import sketches
from stratalog.plans.catalogue import KEYS, main_log, open_store, read_tables
from stratalog.sources.tables import read_table


def approx_changed_records(
    spark: SparkSession,
    data_dir: str,
    *,
    trailing: int = 7,
    store_dir: str | None = None
) -> DataFrame:
    """Store one sketch per version and use them to estimate the distinct records changed over version ranges."""
    with open_store(
        spark, store_dir, "approx_changed_records"
    ).transaction() as transaction:
        sketches_df = transaction.replace(
            "version_sketches",
            sketches.version_sketches(main_log(spark, data_dir), KEYS),
        )
    return sketches.estimate_records_by_version(sketches_df, trailing)


def approx_hot_records(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find the heavy hitters: records that account for a large share of all changes."""
    return sketches.find_hot_records(main_log(spark, data_dir), KEYS, share)


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival lag of changes, to help decide how long a version should stay open."""
    return sketches.estimate_arrival_lag(
        main_log(spark, data_dir, "edited_at", "received_at"), KEYS
    )


def approx_snapshot_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise similarity of releases, from 0 to 1."""
    releases = (
        read_table(spark, data_dir, "main_versions")
        .where("release_tag IS NOT NULL")
        .select("_version")
    )
    return sketches.estimate_snapshot_similarity(
        main_log(spark, data_dir), KEYS, [row[0] for row in releases.collect()]
    )


def predict_record_change(
    spark: SparkSession, data_dir: str, *, cutoff: int = 100, horizon: int = 20
) -> DataFrame:
    """Predict each record's probability of changing on main within `horizon`, to warn branch authors of conflicts."""
    return record_change.predict_record_change(
        main_log(spark, data_dir), KEYS, cutoff, horizon
    )


def predict_failing_commits(
    spark: SparkSession, data_dir: str, *, since: datetime = datetime(2025, 4, 10)
) -> DataFrame:
    """Predict the probability that each new commit fails its check, to prioritize review before merging."""
    return failing_commits.predict_failing_commits(
        *read_tables(spark, data_dir, "file_commits", "file_revisions"), since
    )


def unusual_versions(
    spark: SparkSession, data_dir: str, *, threshold: float = 5.0
) -> DataFrame:
    """Flag versions with mass deletes, nulled columns or price shifts as candidates for a revert."""
    return outliers.unusual_versions(
        main_log(spark, data_dir), KEYS, ["price_cents", "weight"], threshold
    )
