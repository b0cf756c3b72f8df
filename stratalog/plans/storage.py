"""Plans that ingest, commit, export and rewrite the catalogue. They write to a store and return a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.jobs import commit, ingest, landing, publish, rewrite
from stratalog.plans.catalogue import (
    KEY,
    KEYS,
    LINK_COLUMN,
    OPEN_FORK_OF_MAIN,
    read_branches,
    branch_log,
    find_branch_by_name,
    change_schema,
    main_log,
    open_store,
    read_tables,
)
from stratalog.sources import feed
from stratalog.sources.store import Store
from stratalog.sources.tables import (
    PAYLOAD_DDL,
    PROVENANCE_COLUMNS,
    repartition_to_cores,
    read_table,
    table_path,
)


def _open_main_log(store: Store, data_dir: str) -> commit.StoredLog:
    """Open the store's copy of the main log, initialized as a shallow clone that never modifies the source files."""
    if "log" not in store:
        with store.transaction() as transaction:
            transaction.link(
                "log",
                table_path(data_dir, "main_log"),
                read_table(store.spark, data_dir, "main_log"),
            )
    return commit.StoredLog(store, KEYS, PROVENANCE_COLUMNS)


def import_snapshot(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Import `lineitem` as a versioned table, quarantining rows that violate its composite key."""
    store = open_store(spark, store_dir, "import_snapshot")
    return ingest.import_snapshot(
        store, read_table(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"]
    )


def ingest_change_feed(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Append valid changes from the raw JSON feed to a log and quarantine the remaining lines."""
    store = open_store(spark, store_dir, "ingest_change_feed")
    return ingest.ingest_feed(
        store,
        repartition_to_cores(read_table(spark, data_dir, "feed_lines")),
        change_schema(),
        KEYS,
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types used by each feed producer, to detect schema drift and when it began."""
    return feed.feed_schema_drift(
        repartition_to_cores(read_table(spark, data_dir, "feed_lines")),
        change_schema(),
        KEYS,
    )


def commit_stage(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Commit the staged edits as the next version of main, excluding invalid and stale edits."""
    log = _open_main_log(open_store(spark, store_dir, "commit_stage"), data_dir)
    return commit.commit_stage(log, read_table(spark, data_dir, "staged_edits"))


def commit_snapshot(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Commit our full snapshot as the next version of main, storing only the diff."""
    log = _open_main_log(open_store(spark, store_dir, "commit_snapshot"), data_dir)
    return commit.commit_snapshot(log, read_table(spark, data_dir, "snap_ours"))


def merge_branch_into_main(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "repricing",
    store_dir: str | None = None,
) -> DataFrame:
    """Commit a branch's changes to main, quarantining conflicts. Return no rows for an unknown branch."""
    branch = find_branch_by_name(spark, data_dir, name)
    if branch is None:
        return spark.createDataFrame(
            [],
            f"{KEY} bigint, _status string, _version bigint, _op string, {PAYLOAD_DDL}",
        )
    log = _open_main_log(
        open_store(spark, store_dir, "merge_branch_into_main"), data_dir
    )
    return commit.merge_branch(log, branch_log(spark, data_dir), branch)


def merge_branch_repeatedly(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "repricing",
    store_dir: str | None = None,
) -> DataFrame:
    """Merge a long-lived branch into main weekly, tracking previous merges. Return no rows for an unknown branch."""
    branch = find_branch_by_name(spark, data_dir, name)
    if branch is None:
        return spark.createDataFrame(
            [],
            f"merge_no int, {KEY} bigint, outcome string, _version bigint, {PAYLOAD_DDL}",
        )
    log = _open_main_log(
        open_store(spark, store_dir, "merge_branch_repeatedly"), data_dir
    )
    return landing.merge_weekly(
        log,
        main_log(spark, data_dir),
        read_table(spark, data_dir, "branch_log"),
        branch,
    )


def land_change_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    revert: int = 90,
    pick_from: str = "repricing",
    pick: int = 65,
    store_dir: str | None = None,
) -> DataFrame:
    """Commit a revert, a cherry-pick and then a merge of each open branch of main, one version per step."""
    queue = [
        landing.QueueStep("revert", version=revert),
        landing.QueueStep(
            "cherry_pick", find_branch_by_name(spark, data_dir, pick_from), pick
        ),
        *(
            landing.QueueStep("merge", branch)
            for branch in read_branches(spark, data_dir, OPEN_FORK_OF_MAIN)
        ),
    ]
    log = _open_main_log(open_store(spark, store_dir, "land_change_queue"), data_dir)
    return landing.apply_merge_queue(
        log, main_log(spark, data_dir), branch_log(spark, data_dir), queue
    )


def rebase_branches(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Rebase every open branch of main onto main's latest version, excluding conflicting changes."""
    branch_changes, branches = read_tables(
        spark, data_dir, "branch_log", "table_branches"
    )
    store = open_store(spark, store_dir, "rebase_branches")
    return rewrite.rebase_branches(
        store,
        main_log(spark, data_dir),
        branch_changes,
        branches.where(OPEN_FORK_OF_MAIN),
        KEYS,
    )


def export_tagged_versions(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Export each release snapshot to its own directory and write a manifest."""
    store = open_store(spark, store_dir, "export_tagged_versions")
    return publish.export_releases(
        store,
        main_log(spark, data_dir),
        read_table(spark, data_dir, "main_versions"),
        KEYS,
    )


def refresh_replica(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh a stored replica, batching changes by month of arrival."""
    store = open_store(spark, store_dir, "refresh_replica")
    log = main_log(spark, data_dir, "received_at")
    publish.refresh_replica(store, publish.split_into_monthly_batches(log), KEYS)
    return store.read(
        "replica", like=publish.to_replica_rows(log.drop("received_at"), KEYS)
    )


def compact_log(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_from: int = 110,
    store_dir: str | None = None,
) -> DataFrame:
    """Compact the main log, retaining only the changes needed for recent versions, releases and branch fork points."""
    log, versions, branches = read_tables(
        spark, data_dir, "main_log", "main_versions", "table_branches"
    )
    releases = versions.where("release_tag IS NOT NULL").select("_version")
    fork_points = branches.where("parent_branch_id IS NULL").select("fork_version")
    pinned_versions = [
        row[0]
        for row in releases.union(fork_points)
        .where(F.col("_version") < keep_from)
        .distinct()
        .collect()
    ]
    store = open_store(spark, store_dir, "compact_log")
    return rewrite.compact_log(store, log, KEYS, pinned_versions, keep_from).drop(
        *PROVENANCE_COLUMNS
    )


def purge_records(
    spark: SparkSession,
    data_dir: str,
    *,
    tag: str = "erase",
    store_dir: str | None = None,
) -> DataFrame:
    """Hard-delete records that ever had `tag` from main and all branches, and null out links to them."""
    logs = read_tables(spark, data_dir, "main_log", "branch_log")
    store = open_store(spark, store_dir, "purge_records")
    return rewrite.purge_records(
        store, *logs, KEY, LINK_COLUMN, F.array_contains("tags", tag)
    )
