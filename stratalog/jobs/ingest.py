"""Jobs that ingest external data into a change log and quarantine rejected rows."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratalog import settings
from stratalog.functions.digests import fingerprint_aggregates, table_fingerprint
from stratalog.functions.rows import (
    POSITION_COLUMNS,
    ColumnNames,
    to_struct,
    get_payload_columns,
    quote_columns,
    union_by_name,
    escape_columns,
)
from stratalog.operators.skew import (
    LookupTable,
    detect_hot_keys,
    get_first_per_group,
    narrow_to,
)
from stratalog.operators.stage import has_null_key
from stratalog.sources.feed import parse_feed
from stratalog.sources.files import is_plain_parquet
from stratalog.sources.store import Store
from stratalog.sources.workspace import WorkFolder, materialize


def import_snapshot(store: Store, source_df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Load a table as version 1 of the store's `log`, and report the outcome for each key value.

    Exact duplicates are logged once. All rows whose key is null or has conflicting variants are written to
    `quarantine`. The report counts the rows actually written. A store can only be loaded once: a rerun just
    returns the report, and a different table or key is rejected.
    """
    if "log" not in store:
        _load_initial_version(store, source_df, keys)
    elif store.notes.get("imported") != [table_fingerprint(source_df), *keys]:
        raise ValueError(f"{store.root} already holds the log of another table")
    logged_df = (
        store.read("log")
        .where("_version = 1")
        .select(*keys, F.lit(1).alias("n_logged"))
    )
    quarantined_df = store.read("quarantine").select(
        *keys, F.lit(1).alias("n_quarantined")
    )
    defaults = {"n_rows": 1, "n_variants": 1, "n_logged": 0, "n_quarantined": 0}
    return (
        union_by_name(store.read("repeated_keys"), logged_df, quarantined_df)
        .groupBy(*keys)
        .agg(
            *[
                F.expr(f"coalesce(sum({name}), {default}) AS {name}")
                for name, default in defaults.items()
            ]
        )
        .select(*keys, _classify_key(keys).alias("outcome"), *defaults)
    )


def _classify_key(keys: ColumnNames) -> Column:
    return F.expr(
        f"CASE WHEN {has_null_key(keys)} THEN 'null_key' WHEN n_variants > 1 THEN 'clash' ELSE 'loaded' END"
    )


def _load_initial_version(
    store: Store, source_df: DataFrame, keys: ColumnNames
) -> None:
    """Read the full rows once, deduplicate them into variants, and write the log and the quarantine from those.

    Variants are partitioned by outcome, so each output reads only its own partitions. Keys are counted in an earlier
    pass, so a source that would otherwise be computed twice is materialized first.
    """
    source_columns = escape_columns(source_df.columns)
    log_columns = [
        *keys,
        "1L AS _version",
        "1L AS _seq",
        "'insert' AS _op",
        *escape_columns(get_payload_columns(source_df, keys)),
    ]
    with WorkFolder(
        store.spark, "import"
    ) as work_folder, store.transaction() as transaction:
        df = (
            source_df
            if is_plain_parquet(source_df)
            else work_folder.write_out(source_df)
        )
        observation = Observation()
        # Observe in the write stage, where Spark counts a retried task only once.
        variants = _count_variants_per_key(df, keys, work_folder).observe(
            observation, *fingerprint_aggregates(df, copies="_copies")
        )
        partition_columns = {
            "reason": _classify_key(keys),
            "_repeated": F.expr("n_variants > 1 OR _copies > 1"),
        }
        classified_df = work_folder.write_out(
            variants.withColumns(partition_columns), folder_per=list(partition_columns)
        )
        transaction.notes["imported"] = [table_fingerprint(df, observation), *keys]
        work_folder.keep_only(classified_df)
        duplicate_keys = classified_df.where("_repeated AND _n_rows > 1").selectExpr(
            *keys, "_n_rows AS n_rows", "n_variants"
        )
        transaction.append("repeated_keys", duplicate_keys)
        transaction.append(
            "log", classified_df.where("reason = 'loaded'").selectExpr(*log_columns)
        )
        transaction.append(
            "quarantine",
            _expand_duplicates(classified_df.where("reason <> 'loaded'")).select(
                *source_columns, "reason"
            ),
        )


def _count_variants_per_key(
    df: DataFrame, keys: ColumnNames, work_folder: WorkFolder
) -> DataFrame:
    """Return the distinct rows with their key's `n_variants`. The key's `_n_rows` is set on only one of its rows.

    Rows are shuffled once, by key, into partitions of bounded size where all the counting happens. Only hot keys,
    which may be too large for one task, are partitioned by variant instead and have their counts joined back.
    """
    max_task_rows = settings.MAX_TASK_ROWS.get(df.sparkSession)
    is_hot_key, n_regular_rows = detect_hot_keys(df, keys, max_task_rows)
    regular_df = df if is_hot_key is None else df.where(~is_hot_key)
    n_partitions = max(
        n_regular_rows // max_task_rows + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    ordered_window = Window.partitionBy(*keys).orderBy(*keys)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regular_counted_df = _deduplicate_with_counts(
        regular_df.repartition(n_partitions, *keys), shuffled_by=keys
    ).select(
        "*",
        F.count("*").over(unbounded_window).alias("n_variants"),
        F.when(
            F.row_number().over(ordered_window) == 1,
            F.sum("_copies").over(unbounded_window),
        ).alias("_n_rows"),
    )
    if is_hot_key is None:
        return regular_counted_df
    hot_df = work_folder.write_out(
        _deduplicate_with_counts(df.where(is_hot_key)).withColumn(
            "_variant", F.monotonically_increasing_id()
        )
    )
    hot_key_counts = hot_df.groupBy(to_struct(keys).alias("_key")).agg(
        F.count("*").alias("n_variants"),
        F.sum("_copies").alias("_n_rows"),
        F.min("_variant").alias("_first"),
    )
    joined_df = LookupTable(hot_key_counts).join_from(
        hot_df.withColumn("_key", to_struct(keys)), ["_key"], spread_by=["_variant"]
    )
    hot_counted_df = joined_df.withColumn(
        "_n_rows", F.expr("IF(_variant = _first, _n_rows, NULL)")
    )
    return regular_counted_df.unionByName(
        hot_counted_df.drop("_key", "_variant", "_first")
    )


def _deduplicate_with_counts(df: DataFrame, shuffled_by: ColumnNames = ()) -> DataFrame:
    """Return the distinct rows, each with its number of occurrences in `_copies`.

    Rows that are already `shuffled_by` their keys need no hash aggregation, only a sort that later windows over the
    same keys reuse. Spark can't sort maps, so schemas that contain them fall back to aggregation.
    """
    all_columns = escape_columns(df.columns)
    if shuffled_by and not any("map<" in dtype for _, dtype in df.dtypes):
        window = Window.partitionBy(*shuffled_by).orderBy(*shuffled_by, *all_columns)
        rank, row_number, running_count = (
            expr.over(window) for expr in (F.rank(), F.row_number(), F.count("*"))
        )
        counted_df = df.withColumns(
            {"_copies": running_count - rank + 1, "_is_first": row_number == rank}
        )
        return counted_df.where("_is_first").drop("_is_first")
    # Grouping normalizes -0.0 to 0.0, so take floating-point values from an input row instead.
    float_aliases = {
        name: f"_float_{i}"
        for i, (name, dtype) in enumerate(df.dtypes)
        if dtype in ("float", "double")
    }
    original_floats = [
        F.first(quote_columns(name)).alias(alias)
        for name, alias in float_aliases.items()
    ]
    grouped_df = df.groupBy(*all_columns).agg(
        F.count("*").alias("_copies"), *original_floats
    )
    restored_df = grouped_df.withColumns(
        {name: F.col(alias) for name, alias in float_aliases.items()}
    )
    return restored_df.select(*all_columns, "_copies")


def _expand_duplicates(variants: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Repeat each row `_copies` times, exploding in chunks to bound the array size for heavily duplicated rows."""
    chunks = variants.withColumn(
        "_copies", F.expr(f"explode(sequence(_copies, 1, -{chunk_size}))")
    )
    return chunks.withColumn(
        "_copies", F.expr(f"explode(sequence(1, least(_copies, {chunk_size})))")
    )


def ingest_feed(
    store: Store, lines: DataFrame, schema: StructType, keys: ColumnNames
) -> DataFrame:
    """Append a feed's valid changes to the store's `log`, and report the `outcome` of every line.

    Changes are deduplicated within and across runs: the first line is `accepted` and the rest are marked `repeat`.
    Rejected lines are written to `quarantine` unchanged. Lines that were already ingested are skipped, so
    deliveries may overlap.
    """
    dedup_keys = [*keys, *POSITION_COLUMNS]
    new_lines = lines
    if "log" in store:
        new_lines = lines.join(
            narrow_to(_read_line_outcomes(store), lines, ["line_id"]),
            "line_id",
            "left_anti",
        )
    parsed_df = materialize(parse_feed(new_lines, schema, keys))
    changes = get_first_per_group(
        parsed_df.where("reason IS NULL").select("line_id", *schema.names),
        dedup_keys,
        "line_id",
    )
    if "log" in store:
        changes = changes.join(
            store.read_around("log", parsed_df, dedup_keys), dedup_keys, "left_anti"
        )
    with store.transaction() as transaction:
        accepted_df = transaction.append("log", changes)
        rejected_df = parsed_df.join(
            accepted_df.select("line_id"), "line_id", "left_anti"
        )
        transaction.append(
            "quarantine",
            rejected_df.select(
                *lines.columns, F.expr("coalesce(reason, 'repeat') AS reason")
            ),
        )
    return (
        _read_line_outcomes(store)
        .join(lines, "line_id", "left_semi")
        .select("line_id", "outcome", *schema.names)
    )


def _read_line_outcomes(store: Store) -> DataFrame:
    accepted_df = store.read("log").withColumn("outcome", F.lit("accepted"))
    rejected_df = store.read("quarantine").selectExpr("line_id", "reason AS outcome")
    return union_by_name(accepted_df, rejected_df)
