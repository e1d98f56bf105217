"""Queries that fit models to the candle lake and return their results."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tickbars.models import anomalies, direction, factors, forecast, garch, regimes
from tickbars.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candle_lake")


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three principal components of returns, with each symbol's loadings.

    Returns one row per ``symbol`` and ``factor`` with its ``loading``, and the factor's
    ``eigenvalue`` and ``explained_share``.
    """
    return factors.compute_return_factors(_read_lake(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast absolute returns for the most recent 20% of history.

    A linear model using the last 1, 5 and 30 absolute returns is trained on the earlier 80%. Rows
    contain the ``predicted`` and ``actual`` values.
    """
    return forecast.forecast_absolute_returns(_read_lake(spark, data_dir))


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price increase for the most recent 20% of history.

    A logistic regression model is trained on the earlier 80%. Rows contain the prediction ``p_up``
    and the label ``went_up``. The model's held-out loss is logged alongside a baseline's.
    """
    scores, evaluation = direction.predict_directions(_read_lake(spark, data_dir))
    log.info("direction model on held-out candles: %s", evaluation.first().asDict())
    return scores


def regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbol-hours into four market regimes.

    Hours with at least ten returns are clustered on ``return_count``, ``volatility`` and
    ``up_share``. Regime labels are arbitrary.
    """
    return regimes.cluster_regimes(_read_lake(spark, data_dir))


def candle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candle against its symbol's distribution of return, range and volume.

    ``score`` is the squared Mahalanobis distance. ``is_anomaly`` flags scores above the 99.9th
    percentile expected for normally distributed data.
    """
    return anomalies.compute_anomaly_scores(_read_lake(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to each symbol and forecast its variance over the next hour.

    Returns one row per symbol with ``omega``, ``alpha``, ``beta``, ``log_likelihood``,
    ``next_variance`` and ``horizon_variance`` (summed over the hour). If ``status`` is not
    ``fitted``, the symbol has too few returns or a flat price, and its variance is held constant.
    """
    return garch.forecast_garch_variance(_read_lake(spark, data_dir))
