"""Predict the probability that a symbol's next candle closes higher."""

import math
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.models.holdout import split_by_time
from tickbars.operators.series import build_close_series, log_return
from tickbars.plans.lookback import Lookback

_FEATURES = ("last_move", "move_before", "trend")
_TREND_MINUTES = 15

# Ridge penalty on the summed log loss. It shrinks the model toward the baseline on small training
# sets, and its effect diminishes as the number of examples grows.
_REGULARIZATION = 50.0

# Log odds are clipped to this magnitude to keep probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 30.0


class DirectionPredictions(NamedTuple):
    """Holdout scores and a single-row comparison of model and baseline log loss."""

    scores: DataFrame
    evaluation: DataFrame


def predict_directions(candles: DataFrame) -> DirectionPredictions:
    """Train on the first 80% of the time range and score the rest.

    The baseline uses only the previous minute's direction (up, down or flat). The model is a
    logistic regression on recent returns, with the baseline's log odds as an offset.
    """
    train_df, holdout_df = split_by_time(_build_examples(candles))
    counts = (
        train_df.groupBy("last_direction")
        .agg(F.count_if("went_up"), F.count("*"))
        .collect()
    )
    baseline = F.lit(0.0)
    for direction, n_up, n_examples in counts:
        log_odds = math.log((n_up + 1) / (n_examples - n_up + 1))
        baseline = F.when(F.col("last_direction") == direction, log_odds).otherwise(
            baseline
        )

    n_up, n_examples = (sum(row[index] for row in counts) for index in (1, 2))
    model = (
        baseline + _fit_log_odds_correction(train_df, baseline, n_examples)
        if 0 < n_up < n_examples
        else baseline
    )
    scored_df = holdout_df.withColumns(
        {"p_up": _sigmoid(model), "p_base": _sigmoid(baseline)}
    )
    evaluation = scored_df.agg(
        F.lit(n_examples).cast("long").alias("training_examples"),
        F.count("*").alias("held_out_examples"),
        _log_loss(F.col("p_up")).alias("log_loss"),
        _log_loss(F.col("p_base")).alias("baseline_log_loss"),
    )
    return DirectionPredictions(
        scored_df.select("symbol", "start_time", "went_up", "p_up"), evaluation
    )


def _build_examples(candles: DataFrame) -> DataFrame:
    """Build labelled examples from candles with a price change and two preceding candles.

    Features use earlier candles only. Returns are normalized by recent volatility and bounded with
    tanh, so all symbols share a scale and a bad tick cannot dominate the fit.
    """
    lookback = Lookback("minute", reach=_TREND_MINUTES + 1)
    window = lookback.window
    log_ret = F.col("log_return")
    close = F.col("close")
    trend_window = window.rangeBetween(-_TREND_MINUTES, -1)

    def normalize(value: Column, squared_scale: Column) -> Column:
        return F.zeroifnull(
            F.tanh(F.try_divide(value, F.sqrt(squared_scale.over(trend_window))))
        )

    features_df = (
        lookback.spread(build_close_series(candles))
        .withColumn("log_return", log_return(window))
        .withColumn("change", close - F.lag(close).over(window))
        .select(
            "*",
            (log_ret.isNotNull() & F.lag(log_ret).over(window).isNotNull()).alias(
                "follows_two"
            ),
            F.signum(F.lag("change").over(window)).alias("last_direction"),
            normalize(F.lag(log_ret).over(window), F.avg(log_ret * log_ret)).alias(
                "last_move"
            ),
            normalize(F.lag(log_ret, 2).over(window), F.avg(log_ret * log_ret)).alias(
                "move_before"
            ),
            normalize(
                F.sum(log_ret).over(trend_window), F.sum(log_ret * log_ret)
            ).alias("trend"),
        )
    )
    return (
        lookback.settle(features_df)
        .filter(F.col("follows_two") & (F.col("change") != 0))
        .withColumn("went_up", F.col("change") > 0)
        .select(
            "symbol", "start_time", "minute", "went_up", "last_direction", *_FEATURES
        )
    )


def _fit_log_odds_correction(
    train_df: DataFrame, baseline: Column, n_examples: int
) -> Column:
    """Fit the regression and return its additive correction to the baseline's log odds."""
    labelled_df = train_df.withColumns(
        {"label": F.col("went_up").cast("double"), "offset": baseline}
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial",
        offsetCol="offset",
        fitIntercept=False,
        # Spark divides the loss by the summed working weights, which are about 1/4 per example.
        regParam=4 * _REGULARIZATION / n_examples,
        tol=1e-3,
    )
    weights = (
        regression.fit(assembler.transform(labelled_df)).coefficients.toArray().tolist()
    )
    return sum(F.col(name) * weight for name, weight in zip(_FEATURES, weights))


def _sigmoid(log_odds: Column) -> Column:
    clipped = F.greatest(F.lit(-_MAX_LOG_ODDS), F.least(F.lit(_MAX_LOG_ODDS), log_odds))
    return 1 / (1 + F.exp(-clipped))


def _log_loss(p_up: Column) -> Column:
    return -F.avg(F.log(F.when(F.col("went_up"), p_up).otherwise(1 - p_up)))
