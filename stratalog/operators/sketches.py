"""Approximate statistics from small, mergeable sketches, for queries that don't justify an exact computation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.digests import serialize_row
from stratalog.functions.rows import (
    METADATA_COLUMNS,
    POSITION_COLUMNS,
    ColumnNames,
    to_struct,
    get_payload_columns,
    quote_columns,
)
from stratalog.functions.versions import bigint_array_sql
from stratalog.operators.time_travel import get_snapshots_at

# With 2**14 entries, both HyperLogLog and theta sketches have a standard error below 1%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def version_sketches(log: DataFrame, keys: ColumnNames) -> DataFrame:
    """Build a HyperLogLog `sketch` of the keys modified in each version. Each sketch is at most 16 kB."""
    return log.groupBy("_version").agg(
        F.hll_sketch_agg(F.xxhash64(*keys), SKETCH_BITS).alias("sketch")
    )


def estimate_records_in_range(
    sketches: DataFrame, first_version: int, last_version: int
) -> int:
    """Estimate the distinct records modified in an inclusive version range, using only `version_sketches` output."""
    in_range = sketches.where(F.col("_version").between(first_version, last_version))
    return in_range.selectExpr("hll_sketch_estimate(hll_union_agg(sketch))").first()[0]


def estimate_records_by_version(sketches: DataFrame, window_size: int) -> DataFrame:
    """Estimate the distinct records modified per version, over the trailing `window_size` versions and cumulatively."""
    estimate_template = "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY _version RANGE {} PRECEDING))"
    return sketches.selectExpr(
        "_version",
        "hll_sketch_estimate(sketch) AS n_version",
        f"{estimate_template.format(window_size - 1)} AS n_last_{window_size}",
        f"{estimate_template.format('UNBOUNDED')} AS n_so_far",
    )


def find_hot_records(
    log: DataFrame, keys: ColumnNames, min_fraction: float
) -> DataFrame:
    """Return the keys that account for at least `min_fraction` of the log's rows, with their `n_rows`.

    The first pass keeps 2 / `min_fraction` frequent-item counters, which guarantees no false negatives.
    The second pass counts only those candidates, so neither pass shuffles one row per key.
    """
    records = log.select(
        to_struct(keys).alias("_key") if len(keys) > 1 else F.col(keys[0]).alias("_key")
    )
    candidates = records.freqItems(["_key"], min_fraction / 2).selectExpr(
        "explode(_key_freqItems) AS _candidate"
    )
    counts = (
        records.join(F.broadcast(candidates), F.expr("_key = _candidate"), "left")
        .groupBy("_candidate")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("_total", F.expr("sum(n_rows) OVER ()"))
    )
    hot_keys = counts.where(
        f"_candidate IS NOT NULL AND n_rows >= {float(min_fraction)} * _total"
    )
    return hot_keys.selectExpr(
        "_candidate.*" if len(keys) > 1 else f"_candidate AS {quote_columns(*keys)}",
        "n_rows",
    )


def estimate_arrival_lag(
    log: DataFrame, keys: ColumnNames, percentiles: Iterable[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the seconds from `edited_at` to `received_at`, per version and overall (null version)."""
    percentiles = list(percentiles)
    # Unlike timestampdiff, subtraction is unaffected by the session time zone and its daylight saving transitions.
    lag = F.expr(
        "CAST(CAST(received_at - edited_at AS decimal(20, 6)) AS double) AS _lag"
    )
    quantiles = F.percentile_approx(
        "_lag", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        log.where("edited_at IS NOT NULL")
        .select(*keys, *POSITION_COLUMNS, lag)
        .distinct()
        .rollup("_version")
        .agg(F.count("*").alias("n_changes"), quantiles.alias("_lags"))
        .selectExpr(
            "_version",
            "n_changes",
            *[f"_lags[{index}] AS lag_p{p}" for index, p in enumerate(percentiles)],
        )
    )


def estimate_snapshot_similarity(
    log: DataFrame, keys: ColumnNames, versions: Iterable[int]
) -> DataFrame:
    """Estimate the Jaccard similarity between the table's snapshots for every pair of `versions`.

    Rows are hashed before the first shuffle and each version is aggregated into a theta sketch, so only
    sketches are compared pairwise. Results are exact for tables small enough to fit in a sketch.
    """
    versions_sql = bigint_array_sql(sorted(versions := set(versions)))
    content_hash = F.xxhash64(
        serialize_row(log, [*keys, *get_payload_columns(log, keys)])
    ).alias("_content")
    snapshots = get_snapshots_at(
        log.select(*keys, *METADATA_COLUMNS, content_hash), keys, versions
    )
    version_placeholders = log.sparkSession.sql(
        f"SELECT explode({versions_sql}) AS _as_of"
    )
    sketches = (
        snapshots.unionByName(version_placeholders, allowMissingColumns=True)
        .groupBy("_as_of")
        .agg(
            F.count("_content").alias("_size"),
            F.theta_sketch_agg("_content", SKETCH_BITS).alias("_sketch"),
        )
    )
    intersection_size = "theta_sketch_estimate(theta_intersection(_common, _either))"
    return (
        sketches.withColumn(
            "_other", F.expr(f"explode(array_remove({versions_sql}, _as_of))")
        )
        .groupBy(
            F.least("_as_of", "_other").alias("version_a"),
            F.greatest("_as_of", "_other").alias("version_b"),
        )
        .agg(
            F.min_by("_size", "_as_of").alias("n_a"),
            F.max_by("_size", "_as_of").alias("n_b"),
            F.theta_intersection_agg("_sketch").alias("_common"),
            F.theta_union_agg("_sketch", SKETCH_BITS).alias("_either"),
        )
        .withColumn(
            "similarity",
            F.expr(
                f"IF(n_a + n_b = 0, 1D, {intersection_size} / theta_sketch_estimate(_either))"
            ),
        )
        .drop("_common", "_either")
    )
