"""Detect anomalous versions in a change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.rows import ColumnNames, get_payload_columns, quote_columns
from stratalog.operators.history import version_window, get_state_transitions
from stratalog.operators.skew import get_first_per_group

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

# Lower bounds on the spread, so that a low-variance history doesn't inflate the scores of small deviations.
_MIN_VOLUME_SPREAD = 0.25
_MIN_SHARE_SPREAD = 0.02


def _build_signal_expressions(
    payload_columns: ColumnNames, amount_columns: ColumnNames
) -> dict[str, str]:
    """Return a SQL predicate for each kind of edit to an existing record, keyed by signal name.

    Edits that revert towards the value before the previous change are excluded. Otherwise, versions
    that fix a bad write would be flagged along with it.
    """
    signals = {"deleted": "_after IS NULL"}
    for name in payload_columns:
        earlier, old, new = (
            f"{state}.{quote_columns(name)}"
            for state in ("_earlier", "_before", "_after")
        )
        signals[f"{name}_blanked"] = (
            f"_after IS NOT NULL AND {old} IS NOT NULL AND {new} IS NULL"
        )
        signals[f"{name}_replaced"] = f"{old} <> {new} AND NOT {new} <=> {earlier}"
        if name in amount_columns:
            earlier = f"double(coalesce({earlier}, {old}))"
            old = f"double({old})"
            new = f"double({new})"
            is_not_revert = f"abs({new} - {earlier}) > abs({old} - {earlier}) / 2"
            signals[f"{name}_raised"] = f"{is_not_revert} AND {new} > {old}"
            signals[f"{name}_lowered"] = f"{is_not_revert} AND {new} < {old}"
            signals[f"{name}_jumped"] = (
                f"{is_not_revert} AND abs({new} - {old}) > least(abs({new}), abs({old}))"
            )
    return signals


def unusual_versions(
    log: DataFrame,
    keys: ColumnNames,
    amount_columns: ColumnNames = (),
    threshold: float = 5.0,
) -> DataFrame:
    """Score each version by how far its most anomalous `signal` exceeds the baseline.

    A signal is the fraction of the version's `n_edited` existing records that were deleted, had a column
    set to null or replaced, or had one of `amount_columns` increased, decreased or changed by more than a
    factor of two. The `volume` signal is `n_edited` itself. New records overwrite nothing and are excluded.

    The baseline is each signal's median (`typical`) and median absolute deviation across all versions,
    which are robust to a few outliers. Fractions are compared on the arcsine scale, where sampling noise
    has a standard deviation of 1 / (2 sqrt(n)), so small versions need stronger evidence. `score` is in
    standard deviations.
    """
    signals = _build_signal_expressions(get_payload_columns(log, keys), amount_columns)
    signal_counts = [
        F.expr(f"count_if(_before IS NOT NULL AND {condition})").alias(name)
        for name, condition in signals.items()
    ]
    n_edited = F.expr("count_if(_before IS NOT NULL)")
    signal_window_sql = "OVER (PARTITION BY signal)"
    scores = (
        get_state_transitions(log, keys)
        .withColumn("_earlier", F.lag("_after", 2).over(version_window(keys)))
        .groupBy("_version")
        .agg(n_edited.alias("n_edited"), n_edited.alias("volume"), *signal_counts)
        .unpivot(["_version", "n_edited"], None, "signal", "_count")
        .withColumn(
            "observed",
            F.expr("IF(signal = 'volume', _count, _count / greatest(n_edited, 1))"),
        )
        .withColumn(
            "_level",
            F.expr(
                "IF(n_edited = 0, NULL, IF(signal = 'volume', log(observed), asin(sqrt(observed))))"
            ),
        )
        .selectExpr(
            "*",
            f"median(observed) {signal_window_sql} AS typical",
            f"_level - median(_level) {signal_window_sql} AS _excess",
        )
        .selectExpr(
            "*",
            f"greatest({_MAD_TO_SIGMA} * median(abs(_excess)) {signal_window_sql}, {_MIN_SHARE_SPREAD}) AS _spread",
            f"IF(signal = 'volume', {_MIN_VOLUME_SPREAD}, 0.5 / sqrt(greatest(n_edited, 1))) AS _chance",
        )
        .withColumn(
            "score", F.expr("greatest(_excess / greatest(_spread, _chance), 0)")
        )
    )
    return get_first_per_group(
        scores, ["_version"], F.desc("score"), "signal"
    ).selectExpr(
        "_version",
        "n_edited",
        "score",
        f"score >= {float(threshold)} AS is_unusual",
        "signal",
        "observed",
        "typical",
    )
