"""Backtests of a long-or-cash moving-average crossover over full price histories.

Log equity is a sum of per-candle returns that each depend on a bounded lookback. Each slice of a
history is therefore backtested independently, and only the per-slice summaries are combined.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.operators.series import build_close_series, with_positions
from tickbars.plans.lookback import Lookback
from tickbars.plans.slices import SLICE, assign_daily_slices

_STRATEGY_KEYS = ("symbol", "fast_span", "slow_span")
_SLICE_CANDLES = 4096

# Prevents rounding differences between the averages of a flat series from triggering a signal.
_CROSSOVER_MARGIN = 1.000000001


def crossover_backtest(
    candles: DataFrame,
    fast_spans: Sequence[int] = (5, 10, 20),
    slow_spans: Sequence[int] = (50, 100, 200),
    fee: float = 0.001,
) -> DataFrame:
    """Backtest each pair of spans for each symbol against a buy-and-hold benchmark.

    A candle signals when the fast moving average of closes is above the slow one. The asset is held
    from the close after the signal to avoid look-ahead bias. Each order costs ``fee``.
    """
    span_pairs = list(product(fast_spans, slow_spans))
    slice_stats = _summarize_slices(
        _compute_strategy_returns(candles, span_pairs, fee), span_pairs
    )

    strategy_window = Window.partitionBy(*_STRATEGY_KEYS).orderBy(SLICE)
    prior_slices = strategy_window.rowsBetween(Window.unboundedPreceding, -1)
    start_equity = F.col("start")
    prior_peak = F.max(start_equity + F.col("highest")).over(prior_slices)
    return (
        slice_stats.withColumn("start", F.zeroifnull(F.sum("gain").over(prior_slices)))
        .withColumn(
            "fall", F.greatest("fall", prior_peak - start_equity - F.col("lowest"))
        )
        .groupBy(*_STRATEGY_KEYS)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("gain").alias("net_log_return"),
            (1 - F.exp(-F.max("fall"))).alias("max_drawdown"),
            F.zeroifnull(F.sum("move")).alias("hold_log_return"),
        )
    )


def _compute_strategy_returns(
    candles: DataFrame, span_pairs: list[tuple[int, int]], fee: float
) -> DataFrame:
    """Compute each candle's ``move``, plus ``is_order_n`` and ``gain_n`` for the n-th span pair.

    ``move`` is the close-to-close log return; ``gain_n`` is the strategy's log return net of fees.
    """
    spans = sorted({span for pair in span_pairs for span in pair})
    lookback = Lookback("position", reach=spans[-1] + 1, length=_SLICE_CANDLES)
    window = lookback.window

    def moving_average(span: int) -> Column:
        has_full_window = F.col("position") >= span - 1
        return F.when(
            has_full_window, F.avg("close").over(window.rowsBetween(1 - span, 0))
        )

    holdings, result_columns = {}, []
    for n, (fast, slow) in enumerate(span_pairs):
        is_long_col = f"holds_{n}"
        was_long_col = f"held_{n}"
        signal = (
            F.col(f"mean_{fast}") > _CROSSOVER_MARGIN * F.col(f"mean_{slow}")
        ).eqNullSafe(True)
        holdings[is_long_col] = F.lag(signal, 1, False).over(window)
        holdings[was_long_col] = F.lag(signal, 2, False).over(window)
        is_order = F.col(is_long_col) != F.col(was_long_col)
        gross_return = F.when(F.col(was_long_col), F.col("move")).otherwise(0.0)
        fee_adjustment = F.when(is_order, math.log1p(-fee)).otherwise(0.0)
        result_columns += [
            is_order.alias(f"is_order_{n}"),
            (gross_return + fee_adjustment).alias(f"gain_{n}"),
        ]

    return (
        lookback.spread(
            with_positions(assign_daily_slices(build_close_series(candles)))
        )
        .withColumns({f"mean_{span}": moving_average(span) for span in spans})
        .withColumn("move", F.log("close") - F.log(F.lag("close").over(window)))
        .withColumns(holdings)
        .filter(lookback.is_own)
        .select("symbol", SLICE, "position", "move", *result_columns)
    )


def _summarize_slices(
    returns: DataFrame, span_pairs: list[tuple[int, int]]
) -> DataFrame:
    """Aggregate orders, returns, log equity extremes and drawdown per slice and span pair.

    Span pairs stay in wide format until after aggregation, so they all reuse the candles' existing
    sort order. Exploding them first would require another sort, with one row per candle and pair.
    """
    slice_window = Window.partitionBy("symbol", SLICE).orderBy("position")
    equity_curves, drawdowns, summaries = {}, {}, []
    for n, (fast, slow) in enumerate(span_pairs):
        return_col = f"gain_{n}"
        equity_col = f"level_{n}"
        drawdown_col = f"fall_{n}"
        equity_curves[equity_col] = F.sum(return_col).over(slice_window)
        drawdowns[drawdown_col] = F.max(equity_col).over(slice_window) - F.col(
            equity_col
        )
        summaries.append(
            F.struct(
                F.lit(fast).alias("fast_span"),
                F.lit(slow).alias("slow_span"),
                F.count_if(f"is_order_{n}").alias("orders"),
                F.sum(return_col).alias("gain"),
                F.max(equity_col).alias("highest"),
                F.min(equity_col).alias("lowest"),
                F.max(drawdown_col).alias("fall"),
            )
        )
    return (
        returns.withColumns(equity_curves)
        .withColumns(drawdowns)
        .groupBy("symbol", SLICE)
        .agg(F.sum("move").alias("move"), F.array(*summaries).alias("outcomes"))
        .select("symbol", SLICE, "move", F.inline("outcomes"))
    )
