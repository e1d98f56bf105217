"""Cleaned, ordered trade and candle series used as inputs to the analytics."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickbars.functions.numbers import is_positive
from tickbars.functions.times import MINUTE, minute_start, period_index
from tickbars.plans.lookback import Lookback
from tickbars.plans.scans import Scan, with_row_numbers
from tickbars.plans.slices import SLICE, assign_balanced_slices

# Sort order for a symbol's trades: exchange timestamp, with ties broken by arrival.
TRADE_ORDER = ("timestamp", "seq")

# The order in which a stream receives trades.
ARRIVAL_ORDER = ("delivery", "seq")


def select_usable_trades(trades: DataFrame, *numeric_cols: str) -> DataFrame:
    """Filter to trades with a symbol, a timestamp and positive ``numeric_cols``.

    Only those columns and ``seq`` are returned.
    """
    is_usable = (
        F.col("symbol").isNotNull()
        & F.col("timestamp").isNotNull()
        & is_positive(*numeric_cols)
    )
    return trades.filter(is_usable).select("symbol", *TRADE_ORDER, *numeric_cols)


def build_trade_series(
    usable_trades: DataFrame, fit_in_memory: bool = False
) -> DataFrame:
    """Split each symbol's usable trades into ordered slices. Duplicates are not removed."""
    return assign_balanced_slices(
        usable_trades, "symbol", *TRADE_ORDER, fit_in_memory=fit_in_memory
    )


def build_candle_series(
    candles: DataFrame, is_usable: Column, *numeric_cols: str
) -> DataFrame:
    """Select ``symbol``, ``start_time``, ``minute`` index and ``numeric_cols`` of usable candles."""
    minute = period_index("start_time", MINUTE).alias("minute")
    usable_candles = candles.filter(F.col("symbol").isNotNull() & is_usable)
    return usable_candles.select("symbol", "start_time", minute, *numeric_cols)


def build_close_series(candles: DataFrame) -> DataFrame:
    """Return the series of positive close prices."""
    return build_candle_series(candles, is_positive("close"), "close")


def log_return(window: WindowSpec) -> Column:
    """Compute the close-to-close log return, or null if the previous minute is missing."""
    is_consecutive = F.lag("minute").over(window) == F.col("minute") - 1
    return F.when(is_consecutive, F.log(F.col("close") / F.lag("close").over(window)))


def compute_sliced_returns(candles: DataFrame) -> DataFrame:
    """Like ``compute_minute_returns``, but keep the daily slice column to avoid another shuffle."""
    lookback = Lookback("minute", reach=1)
    returns = (
        lookback.spread(build_close_series(candles).drop("start_time"))
        .withColumn("log_return", log_return(lookback.window))
        .filter(lookback.is_own & F.col("log_return").isNotNull())
    )
    return _with_start_time(returns.drop("close"))


def compute_minute_returns(candles: DataFrame, with_day: bool = False) -> DataFrame:
    """Compute the one-minute ``log_return`` series, excluding returns that span a gap.

    ``with_day`` adds the UTC ``day`` index. Grouping by symbol and day then requires no shuffle.
    """
    returns = compute_sliced_returns(candles)
    return returns.withColumnRenamed(SLICE, "day") if with_day else returns.drop(SLICE)


def with_positions(sliced: DataFrame, **scans: Scan) -> DataFrame:
    """Number the rows of each symbol's sliced series from 0, ignoring time gaps."""
    numbered = with_row_numbers(
        sliced.drop("start_time"), ["symbol"], ["minute"], **scans
    )
    return _with_start_time(numbered.drop(SLICE))


def _with_start_time(series: DataFrame) -> DataFrame:
    """Recompute ``start_time`` from ``minute``, which is cheaper than shuffling both columns."""
    return series.withColumn("start_time", minute_start(F.col("minute")))
