"""Predict which records are likely to change soon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.rows import ColumnNames
from stratalog.models.logistic import fit_predict_probability
from stratalog.sources.workspace import materialize

# Aggregates over `_ago`, the number of versions since a change. It is null for changes after the as-of version.
_FEATURES = {
    "_idle": "log1p(min(_ago))",
    "_age": "log1p(max(_ago))",
    "_touches": "log1p(count(_ago))",
    "_rate": "log(count(_ago) / (max(_ago) + 20))",
    **{
        f"_recent_{lookback}": f"log1p(count_if(_ago < {lookback}))"
        for lookback in (10, 20, 40)
    },
}


def predict_record_change(
    log: DataFrame, keys: ColumnNames, cutoff: int, horizon: int
) -> DataFrame:
    """Predict the `probability` that each record live at `cutoff` changes in the next `horizon` versions.

    The model is trained on the same task one horizon earlier, using the frequency and recency of each
    record's changes, so no data after the cutoff leaks into it. `changed` holds the actual outcome.
    """
    changes = (
        log.where(f"_version <= {cutoff + horizon}")
        .groupBy(*keys, "_version")
        .agg(F.expr("max_by(_op <> 'delete', _seq) AS _live"))
        .withColumn("_as_of", F.expr(f"explode(array({cutoff - horizon}, {cutoff}))"))
        .where(f"_version <= _as_of + {horizon}")
        .withColumn("_ago", F.expr("IF(_version <= _as_of, _as_of - _version, NULL)"))
    )
    features = materialize(
        changes.groupBy(*keys, "_as_of")
        .agg(
            F.expr("min_by(_live, _ago) AS _live"),
            F.expr("bool_or(_ago IS NULL) AS changed"),
            *[F.expr(f"{feature} AS {name}") for name, feature in _FEATURES.items()],
        )
        .where("_live")
    )
    training_df = features.where(f"_as_of < {cutoff}")
    scoring_df = features.where(f"_as_of = {cutoff}")
    return fit_predict_probability(
        training_df, scoring_df, "changed", list(_FEATURES)
    ).select(*keys, "probability", "changed")
