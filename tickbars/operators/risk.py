"""Realized volatility and one-minute tail risk for each symbol."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.numbers import truncating_divide
from tickbars.functions.times import utc_date
from tickbars.operators.series import compute_minute_returns
from tickbars.plans.scans import with_row_numbers, series_sum
from tickbars.plans.slices import assign_balanced_slices
from tickbars.workspace import materialize


def compute_realized_volatility(candles: DataFrame) -> DataFrame:
    """Compute total and downside volatility (root sum of squared returns) per symbol and UTC date."""
    log_return = F.col("log_return")
    downside_return = F.least(log_return, F.lit(0.0))
    return (
        compute_minute_returns(candles)
        .groupBy("symbol", utc_date("start_time").alias("trade_date"))
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("realized_vol"),
            F.sqrt(F.sum(downside_return * downside_return)).alias("downside_vol"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def compute_tail_risk(
    candles: DataFrame,
    confidence_levels: Sequence[int] = (95, 99),
    min_returns: int = 20,
) -> DataFrame:
    """Compute exact historical VaR and expected shortfall at each whole-percent confidence level."""
    loss = F.col("loss")
    return_count = F.col("return_count")
    tail_count = F.col("tail_count")
    returns = materialize(
        compute_minute_returns(candles).select("symbol", "log_return", "minute")
    )
    sort_keys = ["log_return", "minute"]
    sliced = assign_balanced_slices(returns, "symbol", *sort_keys)
    return (
        with_row_numbers(
            sliced, ["symbol"], sort_keys, return_count=series_sum(F.lit(1))
        )
        .filter(return_count >= min_returns)
        .withColumn("confidence", F.explode(F.lit(list(confidence_levels))))
        .withColumns(
            {
                "tail_count": truncating_divide(
                    return_count * (100 - F.col("confidence")) + 99, 100
                ),
                "loss": 0.0 - F.col("log_return"),
            }
        )
        .filter(F.col("position") < tail_count)
        .groupBy("symbol", "confidence", return_count, tail_count)
        .agg(
            F.min(loss).alias("value_at_risk"),
            F.greatest(F.avg(loss), F.min(loss)).alias("expected_shortfall"),
        )
    )
