"""Jobs that rewrite history into new tables: compaction, erasure and rebasing. Input tables are never modified."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalog.functions.rows import (
    POSITION_COLUMNS,
    ColumnNames,
    quote_columns,
    union_by_name,
    escape_columns,
)
from stratalog.functions.versions import bigint_array_sql
from stratalog.operators.branches import list_branches, rebase
from stratalog.operators.skew import LookupTable
from stratalog.operators.time_travel import (
    compact_changes,
    distinct_changes,
    get_head_version,
)
from stratalog.sources.store import Store


class IncompletePurgeError(RuntimeError):
    """A rewritten log still contains or references an erased record, so it was not committed."""


def compact_log(
    store: Store,
    log: DataFrame,
    keys: ColumnNames,
    pinned_versions: Iterable[int],
    keep_from: int,
) -> DataFrame:
    """Write and return the compacted `log`. Version ranges that remain queryable are written to `readable_versions`."""
    pinned_versions = sorted(
        {version for version in pinned_versions if version < keep_from}
    )
    readable_versions = store.spark.sql(f"""
        SELECT pin AS first_version, IF(pin < {keep_from}, pin, NULL) AS last_version
        FROM explode({bigint_array_sql([*pinned_versions, keep_from])}) AS pins(pin)""")
    with store.transaction() as transaction:
        transaction.replace("readable_versions", readable_versions)
        return transaction.replace(
            "log", compact_changes(log, keys, pinned_versions, keep_from)
        )


def purge_records(
    store: Store,
    main_log: DataFrame,
    branch_log: DataFrame,
    key: str,
    link_column: str,
    erase_condition: Column,
) -> DataFrame:
    """Rewrite both logs, removing records with any row matching `erase_condition` and nulling references to them.

    The output files are read back and validated before the commit. Returns the number of rows kept,
    removed and unlinked per branch (null for main) and version.
    """
    history = union_by_name(main_log, branch_log)
    erased_keys = LookupTable(
        history.where(erase_condition)
        .selectExpr(f"{quote_columns(key)} AS _id", "true AS _found")
        .distinct()
    )

    def with_purge_flags(df: DataFrame) -> DataFrame:
        for column, flag in ((key, "_erased"), (link_column, "_unlinked")):
            df = erased_keys.join_from(
                df,
                [column],
                [key, *POSITION_COLUMNS],
                "left",
                renamed={"_id": column, "_found": flag},
            )
        return df

    def purge_log(log: DataFrame, *branch_columns: str) -> DataFrame:
        retained = (
            with_purge_flags(log)
            .where("_erased IS NULL")
            .withColumn(
                link_column,
                F.expr(f"IF(_unlinked, NULL, {quote_columns(link_column)})"),
            )
        )
        return distinct_changes(
            retained.select(*escape_columns(log.columns)), [key, *branch_columns]
        )

    with store.transaction() as transaction:
        written = union_by_name(
            transaction.replace("main_log", purge_log(main_log)),
            transaction.replace("branch_log", purge_log(branch_log, "branch_id")),
        )
        if (
            n_unpurged := with_purge_flags(written)
            .where("_erased OR _unlinked")
            .count()
        ):
            raise IncompletePurgeError(
                f"{n_unpurged} written rows hold or link to an erased record"
            )
    affected = (
        with_purge_flags(history)
        .where("_erased OR _unlinked")
        .select("branch_id", key, *POSITION_COLUMNS, "_erased")
        .distinct()
    )
    return (
        written.selectExpr("branch_id", "_version", "'kept' AS _fate")
        .unionByName(
            affected.selectExpr(
                "branch_id", "_version", "IF(_erased, 'removed', 'unlinked') AS _fate"
            )
        )
        .groupBy("branch_id", "_version")
        .agg(
            *[
                F.expr(f"count_if(_fate = '{outcome}') AS n_{outcome}")
                for outcome in ("kept", "removed", "unlinked")
            ]
        )
    )


def rebase_branches(
    store: Store,
    main_log: DataFrame,
    branch_log: DataFrame,
    branch_table: DataFrame,
    keys: ColumnNames,
) -> DataFrame:
    """Rebase the branches in `branch_table` onto main's head version and return the outcome of each change.

    Writes the replayed rows to `branch_log`, the branches with their new fork version to `branches`, and the
    conflicting rows to `conflicts`.
    """
    head_version = get_head_version(main_log)
    with store.transaction() as transaction:
        report = transaction.replace(
            "rebase_report",
            rebase(
                main_log, branch_log, keys, list_branches(branch_table), head_version
            ),
        )
        replayed = report.where("outcome = 'replayed'").withColumn(
            "_version", F.col("new_version")
        )
        transaction.replace(
            "branch_log", replayed.select(*escape_columns(branch_log.columns))
        )
        transaction.replace(
            "branches",
            branch_table.withColumn("fork_version", F.expr(f"{head_version}L")),
        )
        transaction.replace(
            "conflicts",
            report.where("outcome = 'conflict'").select(
                *escape_columns(branch_log.columns)
            ),
        )
    return report.select(
        "branch_id", *keys, *POSITION_COLUMNS, "_op", "outcome", "new_version"
    )
