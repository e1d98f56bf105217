"""Technical indicators, risk metrics and cross-market analytics over the candle lake."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators import (
    arbitrage,
    backtest,
    conversion,
    correlation,
    indicators,
    market,
    patterns,
    peaks,
    risk,
)
from tickbars.sources.tables import read_table


def _read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candle_lake")


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour open, high, low and volume for each candle.

    ``candles`` is the number of candles in the window, and ``change_ratio`` is the close divided by
    the window's first open.
    """
    return indicators.compute_trailing_day_stats(_read_lake(spark, data_dir))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: a 20-candle moving average with bands at two standard deviations.

    Candles are treated as consecutive regardless of gaps. A symbol's first 19 have no bands.
    """
    return indicators.compute_bollinger_bands(_read_lake(spark, data_dir))


def macd_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast and slow EMAs, MACD and signal line for each candle.

    ``ema_fast``, ``ema_slow`` and ``signal_line`` have spans of 12, 26 and 9 candles respectively.
    All are computed over the symbol's full history.
    """
    return indicators.compute_macd(_read_lake(spark, data_dir))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index and average true range for each candle.

    ``rsi`` and ``atr`` are smoothed over 14 candles and are null for a symbol's first 14.
    """
    return indicators.relative_strength(_read_lake(spark, data_dir))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine long-only moving-average crossover strategies over each symbol's full history.

    Returns one row per ``symbol``, ``fast_span`` and ``slow_span`` with ``orders``,
    ``net_log_return`` (after a 0.1% fee per order), ``max_drawdown`` and ``hold_log_return``.
    """
    return backtest.crossover_backtest(_read_lake(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from its one-minute returns.

    ``realized_vol`` is not annualised, and ``downside_vol`` uses only negative returns. Price
    changes across gaps are excluded.
    """
    return risk.compute_realized_volatility(_read_lake(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery.

    ``max_drawdown`` is the loss as a fraction of the peak. The timestamps and ``peak_price`` are
    null if the close never declined.
    """
    return peaks.max_drawdown(_read_lake(spark, data_dir))


def tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's one-minute value at risk and expected shortfall.

    Each symbol has one row per ``confidence`` level (95% and 99%), with the minimum and mean of its
    ``tail_count`` largest losses.
    """
    return risk.compute_tail_risk(_read_lake(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top five gainers and losers.

    Each ``board`` ranks symbols by ``change_ratio``, the day's last close divided by its first open.
    """
    return market.top_movers(_read_lake(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked, equal-weighted index of USD markets, with advancers and decliners.

    ``index_level`` has a base of 100 and compounds the mean return of each minute's ``members``.
    """
    return market.compute_market_index(
        _read_lake(spark, data_dir), _read_products(spark, data_dir)
    )


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each symbol's volume and price range by hour of day.

    Returns one row per ``symbol`` and UTC ``hour_of_day``. Missing minutes are excluded from the
    averages rather than treated as zero.
    """
    return market.compute_intraday_profile(_read_lake(spark, data_dir))


def triangular_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cross pairs with the prices implied by their USD markets.

    A pair is ``dislocated`` if its close deviates by more than 0.1% from the ``implied`` price for
    the same minute.
    """
    return market.triangular_gaps(
        _read_lake(spark, data_dir), _read_products(spark, data_dir)
    )


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and hedge ratio of symbol pairs with at least 30 overlapping minutes.

    ``beta`` is the sensitivity of ``symbol_a`` returns to ``symbol_b`` returns, over the
    ``minutes`` in which both have a return.
    """
    return correlation.compute_correlations(_read_lake(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components of the return correlation graph.

    Two symbols are linked if their correlation exceeds 0.6 over at least 100 minutes. Returns each
    symbol's ``group_symbol``, ``group_size`` and number of ``links``.
    """
    return correlation.find_comovement_groups(_read_lake(spark, data_dir))


def similar_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three approximate nearest neighbours of each symbol's latest 15-minute window.

    Matches are earlier windows from any symbol. The ``distance`` at each rank (``place``) is at
    most 1.2 times that of an exact search.
    """
    return patterns.find_similar_patterns(_read_lake(spark, data_dir))


def usd_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's USD rate along the shortest path of traded pairs.

    Returns each ``asset`` with its ``hops`` from USD, the first pair on the path and its
    ``usd_rate``, or nulls if no path exists.
    """
    return conversion.compute_usd_rates(
        _read_products(spark, data_dir), _read_lake(spark, data_dir)
    )


def arbitrage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes with an arbitrage cycle that is profitable after fees.

    Returns one row per minute with ``markets`` and ``has_loop``. ``loop_assets`` lists the assets
    in one profitable cycle.
    """
    return arbitrage.find_arbitrage_cycles(
        _read_lake(spark, data_dir), _read_products(spark, data_dir)
    )
