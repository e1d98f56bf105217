"""Per-candle technical indicators. Each row depends only on the current and earlier candles."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickbars.functions.numbers import is_non_negative, is_positive
from tickbars.functions.times import MINUTES_PER_DAY, minute_start
from tickbars.operators.series import (
    build_candle_series,
    build_close_series,
    with_positions,
)
from tickbars.plans.decay import DecayingSum, with_decaying_sums
from tickbars.plans.lookback import Lookback
from tickbars.plans.slices import assign_daily_slices
from tickbars.schemas import OHLCV_COLUMNS, OHLC_COLUMNS


def compute_trailing_day_stats(candles: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour open, high, low and volume at each candle.

    A sliding window frame would be re-aggregated for every row. Instead, the 24 hours are split
    into today so far and the rest of yesterday: two running aggregates, one forward and one
    backward, over both days sorted together by time of day.
    """
    is_valid = is_positive(*OHLC_COLUMNS) & is_non_negative("volume")
    lookback = Lookback("minute", reach=MINUTES_PER_DAY - 1, length=MINUTES_PER_DAY)
    two_day_series = lookback.spread(
        build_candle_series(candles, is_valid, *OHLCV_COLUMNS)
    ).withColumns(
        {"is_today": lookback.is_own, "clock": F.pmod("minute", F.lit(MINUTES_PER_DAY))}
    )
    running_window = lookback.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def aggregate_stats(condition: Column, window: WindowSpec) -> Column:
        def mask_column(name: str) -> Column:
            return F.when(condition, F.col(name))

        return F.struct(
            F.count(mask_column("minute")).over(window).alias("candles"),
            F.min_by("open", mask_column("minute")).over(window).alias("open"),
            F.max(mask_column("high")).over(window).alias("high"),
            F.min(mask_column("low")).over(window).alias("low"),
            F.sum(mask_column("volume")).over(window).alias("volume"),
        )

    partial_stats = two_day_series.withColumns(
        {
            "today": aggregate_stats(
                F.col("is_today"), running_window.orderBy("clock", "is_today")
            ),
            "rest": aggregate_stats(
                ~F.col("is_today"),
                running_window.orderBy(F.desc("clock"), F.desc("is_today")),
            ),
        }
    )
    first_open = F.coalesce("rest.open", "today.open")
    return lookback.settle(partial_stats).select(
        "symbol",
        "start_time",
        (F.col("rest.candles") + F.col("today.candles")).alias("candles"),
        first_open.alias("open_24h"),
        F.greatest("rest.high", "today.high").alias("high_24h"),
        F.least("rest.low", "today.low").alias("low_24h"),
        (F.zeroifnull("rest.volume") + F.col("today.volume")).alias("volume_24h"),
        (F.col("close") / first_open).alias("change_ratio"),
    )


def compute_bollinger_bands(
    candles: DataFrame, length: int = 20, width: float = 2.0
) -> DataFrame:
    """Compute the moving average of ``length`` closes, with bands at ``width`` standard deviations."""
    lookback = Lookback("position", reach=length - 1)
    rolling_window = lookback.window.rowsBetween(1 - length, 0)
    is_window_full = F.col("position") >= length - 1
    closes = with_positions(assign_daily_slices(build_close_series(candles)))
    rolling_stats = lookback.spread(closes).withColumns(
        {
            "average": F.when(is_window_full, F.avg("close").over(rolling_window)),
            "margin": width * F.stddev_pop("close").over(rolling_window),
        }
    )
    average = F.col("average")
    margin = F.col("margin")
    return lookback.settle(rolling_stats).select(
        "symbol",
        "start_time",
        "close",
        average,
        (average + margin).alias("upper_band"),
        (average - margin).alias("lower_band"),
    )


def _exponential_average(name: str, span: int) -> DecayingSum:
    """Define an exponential moving average seeded with the first value, with alpha = 2 / (span + 1)."""
    alpha = 2 / (span + 1)
    return DecayingSum(
        1 - alpha,
        lambda seed_rows: seed_rows[0][name],
        lambda row, _: alpha * row[name],
    )


def compute_macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference (MACD) and its signal line.

    By partial fractions, an EMA of an EMA is a fixed linear combination of the two single EMAs.
    This gives the signal line in the same pass, unless its span equals the fast or slow span.
    """
    spans = {"ema_fast": fast, "ema_slow": slow, "ema_signal": signal}
    emas = with_decaying_sums(
        build_close_series(candles),
        ["close"],
        **{name: _exponential_average("close", span) for name, span in spans.items()},
    ).withColumn("macd", F.col("ema_fast") - F.col("ema_slow"))

    def smooth_ema(name: str) -> Column:
        weight = (signal - 1) / (signal - spans[name])
        return F.col(name) + weight * (F.col("ema_signal") - F.col(name))

    if signal in (fast, slow):
        signal_line = _exponential_average("macd", signal)
        signals = with_decaying_sums(emas, ["macd"], signal_line=signal_line)
    else:
        signals = emas.withColumn(
            "signal_line", smooth_ema("ema_fast") - smooth_ema("ema_slow")
        )
    start_time = minute_start(F.col("minute")).alias("start_time")
    return signals.select(
        "symbol", start_time, "ema_fast", "ema_slow", "macd", "signal_line"
    )


def relative_strength(candles: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) and average true range (ATR).

    Both are null for the first ``length`` candles. Smoothing starts from the simple mean of the
    first ``length`` changes, so each sum's seed offsets the decay of those changes during warm-up.
    """
    price_columns = ("high", "low", "close")
    decay = (length - 1) / length

    def build_wilder_average(
        change_fn: Callable[[Column, Column], Column],
    ) -> DecayingSum:
        def term(row: Column, previous: Column) -> Column:
            return F.greatest(change_fn(row, previous.close), F.lit(0.0)) / length

        def seed(seed_rows: Column) -> Column:
            def decay_correction(row: Column, previous_index: Column) -> Column:
                return term(row, seed_rows[previous_index]) * (
                    decay**-length - F.pow(decay, -1 - previous_index)
                )

            return F.aggregate(
                F.transform(F.slice(seed_rows, 2, length), decay_correction),
                F.lit(0.0),
                add,
            )

        return DecayingSum(decay, seed, term)

    def true_range(row: Column, previous_close: Column) -> Column:
        return F.greatest(
            row.high - row.low,
            F.abs(row.high - previous_close),
            F.abs(row.low - previous_close),
        )

    smoothed = with_decaying_sums(
        build_candle_series(candles, is_positive(*price_columns), *price_columns),
        price_columns,
        seed_rows=length + 1,
        gain=build_wilder_average(
            lambda row, previous_close: row.close - previous_close
        ),
        loss=build_wilder_average(
            lambda row, previous_close: previous_close - row.close
        ),
        true_range=build_wilder_average(true_range),
    )
    gain_ratio = F.try_divide("gain", F.col("gain") + F.col("loss"))
    is_warmed_up = F.col("position") >= length
    return smoothed.select(
        "symbol",
        minute_start(F.col("minute")).alias("start_time"),
        F.when(is_warmed_up, 100 * F.coalesce(gain_ratio, F.lit(0.5))).alias("rsi"),
        F.when(is_warmed_up, F.col("true_range")).alias("atr"),
    )
