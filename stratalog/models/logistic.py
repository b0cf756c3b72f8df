"""Logistic regression over numeric features and hashed tokens, fitted to convergence by Newton's method."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalog.functions.rows import ColumnNames, quote_columns, escape_columns

TOKEN_BUCKETS = 1 << 17

# The L2 penalty is fixed rather than per example, so it shrinks rare token weights and matters less as data grows.
PRIOR_WEIGHT = 4.0

# Fitting stops when a step changes no weight by more than this. The loss is strictly convex, so it always converges.
TOLERANCE = 1e-5

# Probabilities are rounded to hide the remaining convergence error.
DIGITS = 4


def fit_predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    label: str,
    numeric_columns: ColumnNames,
    token_columns: ColumnNames = (),
    max_examples: int = 500_000,
) -> DataFrame:
    """Fit on `training_df` only, and add to `scoring_df` the `probability` that the boolean `label` is true.

    At most `max_examples` training rows, sampled by hash, are collected to the driver for fitting. Each of
    `token_columns` is an array of strings. Its vector is L2-normalised, so a long array doesn't outweigh the other
    features. Unless the sample contains both classes, every row gets the smoothed base rate.
    """
    indices, values = _build_sparse_features(numeric_columns, token_columns)
    sampled_df = training_df.orderBy(
        F.xxhash64(*escape_columns(training_df.columns))
    ).limit(max_examples)
    sample = sampled_df.select(
        indices.alias("slots"), values.alias("values"), F.col(label).cast("double")
    ).toArrow()
    labels = np.asarray(sample[label])
    if labels.all() or not labels.any():
        return scoring_df.withColumn(
            "probability", F.lit(float(labels.sum() + 1) / (len(labels) + 2))
        )
    weights = _fit(
        sample["slots"],
        sample["values"],
        labels,
        1 + len(numeric_columns) + TOKEN_BUCKETS * bool(token_columns),
    )

    @F.arrow_udf("double")
    def logit(indices: pa.Array, values: pa.Array) -> pa.Array:
        terms = weights[np.asarray(indices.flatten())] * np.asarray(values.flatten())
        return pa.array(np.bincount(np.asarray(indices.value_parent_indices()), terms))

    return scoring_df.withColumn(
        "probability", F.round(1 / (1 + F.exp(-logit(indices, values))), DIGITS)
    )


def _build_sparse_features(
    numeric_columns: ColumnNames, token_columns: ColumnNames
) -> tuple[Column, Column]:
    """Return the indices and values of each row's sparse feature vector. Index 0 is the intercept."""
    indices = [F.sequence(F.lit(0).cast("bigint"), F.lit(len(numeric_columns)))]
    values = [F.array(F.lit(1.0), *escape_columns(numeric_columns))]
    for position, name in enumerate(token_columns):
        index_sql = f"{1 + len(numeric_columns)} + pmod(xxhash64({position}, token), {TOKEN_BUCKETS})"
        indices.append(
            F.expr(
                f"array_distinct(transform({quote_columns(name)}, token -> {index_sql}))"
            )
        )
        values.append(
            F.array_repeat(F.pow(F.size(indices[-1]), -0.5), F.size(indices[-1]))
        )
    return F.concat(*indices), F.concat(*values)


def _fit(
    indices: pa.ChunkedArray,
    values: pa.ChunkedArray,
    labels: np.ndarray,
    n_features: int,
) -> np.ndarray:
    row_indices = np.repeat(np.arange(len(labels)), pc.list_value_length(indices))
    (active_features, column_indices), flat_values = np.unique(
        pc.list_flatten(indices), return_inverse=True
    ), np.asarray(pc.list_flatten(values))
    l2_penalty = PRIOR_WEIGHT * (active_features > 0)

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, flat_values * weights[column_indices])

    def rmatvec(row_values: np.ndarray) -> np.ndarray:
        return np.bincount(column_indices, flat_values * row_values[row_indices])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * matvec(weights)).sum()
            + l2_penalty @ weights**2 / 2
        )

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probabilities = 0.5 + 0.5 * np.tanh(matvec(weights) / 2)
        curvature = probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda direction: rmatvec(curvature * matvec(direction))
            + l2_penalty * direction,
            np.bincount(column_indices, flat_values**2 * curvature[row_indices])
            + l2_penalty,
            rmatvec(labels - probabilities) - l2_penalty * weights,
        )
        while np.abs(step).max() > TOLERANCE and loss(weights + step) > loss(weights):
            step /= 2
        return step

    weights, all_weights = np.zeros(len(active_features)), np.zeros(n_features)
    while np.abs(step := newton_step(weights)).max() > TOLERANCE:
        weights += step
    all_weights[active_features] = weights
    return all_weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system by Jacobi-preconditioned conjugate gradients, to a relative residual of 1e-3."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    initial_error = error = residual @ direction
    while error > 1e-6 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution
