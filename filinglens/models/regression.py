"""Single-pass ordinary least squares regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative variation below this is floating-point noise: the feature is constant, or collinear with others.
NOISE_TOLERANCE = 1e-12


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a linear model with an intercept and return its prediction expression, or zero for empty input.

    Only the means and covariances are collected to the driver. Unlike an iterative solver, the
    pseudo-inverse keeps the fitted values exact when features are constant or collinear.
    """
    columns = [*features, label]
    covariance_exprs = ", ".join(
        f"covar_pop({feature}, {column})" for feature in features for column in columns
    )
    moments = df.selectExpr(
        "count(*) AS n",
        f"array({', '.join(f'avg({c})' for c in columns)}) AS means",
        f"array({covariance_exprs}) AS cov",
    ).first()
    if moments.n == 0:
        return F.lit(0.0)
    covariance = np.reshape(moments.cov, (len(features), len(columns)))
    stddevs = np.sqrt(covariance.diagonal())
    has_variance = stddevs > NOISE_TOLERANCE * np.abs(moments.means[:-1])
    scale = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=has_variance)
    correlation = covariance[:, :-1] * np.outer(scale, scale)
    weights = scale * (
        np.linalg.pinv(correlation, NOISE_TOLERANCE) @ (scale * covariance[:, -1])
    )
    terms = [
        f"{weight}D * ({name} - {mean}D)"
        for name, weight, mean in zip(features, weights, moments.means)
    ]
    return F.expr(" + ".join([f"{moments.means[-1]}D", *terms]))
