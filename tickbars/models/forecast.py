"""Forecast the next absolute one-minute return from recent returns using least squares."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.models.holdout import split_by_time
from tickbars.operators.series import compute_sliced_returns, with_positions
from tickbars.plans.lookback import Lookback

# Relative tolerance for treating a feature as constant or collinear with the others.
_SINGULARITY_TOLERANCE = 1e-11


def forecast_absolute_returns(
    candles: DataFrame, horizons: Sequence[int] = (1, 5, 30)
) -> DataFrame:
    """Return ``actual`` and ``predicted`` absolute returns for the last 20% of the time range.

    Features are rolling means of a symbol's absolute returns over each horizon, ignoring time gaps.
    A single model is fitted to the earlier examples of all symbols. If the fit has no unique
    solution, all predictions are null.
    """
    lookback = Lookback("position", reach=max(horizons))
    features = {
        f"mean_of_{horizon}": F.avg("actual").over(
            lookback.window.rowsBetween(-horizon, -1)
        )
        for horizon in horizons
    }
    returns = with_positions(compute_sliced_returns(candles)).withColumn(
        "actual", F.abs("log_return")
    )
    examples = lookback.settle(lookback.spread(returns).withColumns(features))
    train_df, holdout_df = split_by_time(
        examples.filter(F.col("position") >= lookback.reach)
    )
    predicted = fit_least_squares(train_df, list(features), "actual")
    return holdout_df.select(
        "symbol", "start_time", "actual", predicted.alias("predicted")
    )


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], target: str
) -> Column:
    """Fit a linear model with an intercept and return its prediction expression.

    Uses a single aggregation of means and covariances. Predicts null if the fit is not unique.
    """
    columns = [*features, target]
    n_examples, means, covariances = train_df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(
            *(
                F.covar_pop(feature, column)
                for feature in features
                for column in columns
            )
        ),
    ).first()
    null_prediction = F.lit(None).cast("double")
    if n_examples <= len(features):
        return null_prediction

    means = np.array(means)
    covariances = np.reshape(covariances, (len(features), len(columns)))
    stddevs = np.sqrt(np.diag(covariances))
    if (stddevs <= _SINGULARITY_TOLERANCE * np.abs(means[:-1])).any():
        return null_prediction
    correlations = covariances[:, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] <= _SINGULARITY_TOLERANCE:
        return null_prediction

    weights = np.linalg.solve(correlations, covariances[:, -1] / stddevs) / stddevs
    intercept = F.lit(float(means[-1] - weights @ means[:-1]))
    terms = (F.col(name) * weight for name, weight in zip(features, weights.tolist()))
    return sum(terms, intercept)
