"""Predict which commits are likely to fail their automated check."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.versions import timestamp_sql
from stratalog.models.logistic import fit_predict_probability
from stratalog.sources.workspace import materialize

_NUMERIC_FEATURES = {
    "_files": "log1p(coalesce(_n_files, 0))",
    "_bytes": "log1p(coalesce(_n_bytes, 0) / 1000)",
    "_merge": "int(merged_id IS NOT NULL)",
}

_MESSAGE_WORDS_SQL = r"regexp_extract_all(lower(coalesce(message, '')), '\\p{L}+', 0)"

# Author names are normalised because their spelling varies. The first word of a message is also a separate
# feature because it indicates the type of change.
_TOKEN_FEATURES = {
    "_author": "array(coalesce(lower(trim(author)), ''))",
    "_words": _MESSAGE_WORDS_SQL,
    "_verb": f"slice({_MESSAGE_WORDS_SQL}, 1, 1)",
    "_time": "array(string(hour(committed_at) div 2))",
}


def predict_failing_commits(
    commits: DataFrame, revisions: DataFrame, since: datetime
) -> DataFrame:
    """Predict the check failure `probability` of each commit from `since` on, training on earlier labelled commits."""
    commit_sizes = revisions.groupBy("commit_id").agg(
        F.count("*").alias("_n_files"),
        F.expr("sum(octet_length(file_text)) AS _n_bytes"),
    )
    features = materialize(
        commits.distinct()
        .join(commit_sizes, "commit_id", "left")
        .selectExpr(
            "commit_id",
            "check_failed",
            f"committed_at >= {timestamp_sql(since)} AS _is_new",
            *[
                f"{feature} AS {name}"
                for name, feature in (_NUMERIC_FEATURES | _TOKEN_FEATURES).items()
            ],
        )
    )
    training_df = features.where("NOT _is_new AND check_failed IS NOT NULL")
    predictions = fit_predict_probability(
        training_df,
        features.where("_is_new"),
        "check_failed",
        list(_NUMERIC_FEATURES),
        list(_TOKEN_FEATURES),
    )
    return predictions.select("commit_id", "probability", "check_failed")
