"""Shared model utilities: ridge regression and persistence of parameters and metrics."""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marginbook.sources.store import OutputStore

log = logging.getLogger(__name__)


def fit_ridge(
    df: DataFrame,
    target_col: str,
    weight_col: str,
    prior: Mapping[str, float],
    strength: float,
) -> dict[str, float]:
    """Fit a weighted ridge regression of ``target_col`` on the ``prior`` columns, no intercept.

    Spark aggregates the normal equations in one pass. The coefficients are shrunk toward the prior,
    so little or no data gives a sensible result instead of a singular system.
    """
    feature_cols = list(prior)
    cross_products = [
        expr(f"sum({weight_col} * {a} * {b})")
        for a in feature_cols
        for b in [*feature_cols, target_col]
    ]
    sums = np.nan_to_num(np.array(df.agg(*cross_products).first(), float)).reshape(
        len(feature_cols), -1
    )
    regularized_gram = sums[:, :-1] + strength * np.eye(len(feature_cols))
    regularized_moments = sums[:, -1] + strength * np.array(list(prior.values()))
    return dict(
        zip(
            feature_cols,
            np.linalg.solve(regularized_gram, regularized_moments).round(9).tolist(),
        )
    )


def linear_combination_sql(coefficients: Mapping[str, float]) -> str:
    """Build the SQL expression for a weighted sum of the named columns."""
    return (
        "("
        + " + ".join(f"{value!r}D * {name}" for name, value in coefficients.items())
        + ")"
    )


def save_parameters(
    output: OutputStore, table_name: str, rows: Sequence[Mapping]
) -> None:
    """Write a model's fitted parameters to a small table."""
    output.table(table_name).overwrite(
        output.spark.createDataFrame(pa.Table.from_pylist(rows))
    )


def report_metrics(output: OutputStore, table_name: str, metrics: DataFrame) -> None:
    """Write and log a single row of evaluation metrics."""
    table = output.table(table_name).overwrite(metrics)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", table_name, table.read().first().asDict())
