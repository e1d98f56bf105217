"""All-time highs and maximum drawdowns.

Both depend on only a few days of a symbol's history. Daily aggregates identify those days, so
candles from all other days are never shuffled or sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.numbers import is_finite
from tickbars.functions.times import minute_start
from tickbars.operators.series import build_candle_series, build_close_series
from tickbars.plans.joins import lookup_join
from tickbars.plans.slices import SLICE, assign_daily_slices

_DAY_KEYS = ["symbol", SLICE]


def find_record_highs(candles: DataFrame) -> DataFrame:
    """Return each candle that set an all-time high for its symbol, along with the previous high."""
    peak = F.col("peak")

    def exceeds_peak(price_col: str) -> Column:
        return peak.isNull() | (F.col(price_col) > peak["price"])

    highs = assign_daily_slices(build_candle_series(candles, is_finite("high"), "high"))
    record_days = _summarize_days(highs, "high").filter(exceeds_peak("top.price"))
    return (
        _with_prior_peak(highs, record_days, "high")
        .filter(exceeds_peak("high"))
        .select(
            "symbol",
            "start_time",
            "high",
            peak["price"].alias("previous_high"),
            _extremum_time(peak).alias("previous_time"),
        )
    )


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and the time the price recovered to the prior peak."""
    closes = assign_daily_slices(build_close_series(candles))
    drawdown = 1 - F.col("close") / F.col("peak.price")
    drawdown_struct = F.struct(
        drawdown.alias("depth"), (-F.col("minute")).alias("earliness"), "peak"
    )
    trough = F.when(F.col("fall.depth") > 0, F.col("fall"))
    max_drawdowns = (
        _with_prior_peak(closes, _find_candidate_trough_days(closes), "close")
        .withColumn("peak", F.greatest("peak", _as_peak("close")))
        .groupBy("symbol")
        .agg(F.max(drawdown_struct).alias("fall"))
        .select(
            "symbol",
            F.col("fall.depth").alias("max_drawdown"),
            _extremum_time(trough).alias("trough_time"),
            trough["peak"]["price"].alias("peak_price"),
            _extremum_time(trough["peak"]).alias("peak_time"),
        )
    )
    start_time = F.col("start_time")
    has_recovered = (start_time > F.col("trough_time")) & (
        F.col("close") >= F.col("peak_price")
    )
    return (
        lookup_join(closes, max_drawdowns, ["symbol"], spread="minute")
        .groupBy(*max_drawdowns.columns)
        .agg(F.min(F.when(has_recovered, start_time)).alias("recovery_time"))
    )


def _find_candidate_trough_days(closes: DataFrame) -> DataFrame:
    """Return the days whose drawdown upper bound is at least the symbol's largest lower bound."""
    min_close = F.col("bottom")
    lower_bound = 1 - min_close / F.col("peak.price")
    upper_bound = 1 - min_close / F.greatest("peak.price", "top.price")
    return (
        _summarize_days(closes, "close")
        .withColumn(
            "deepest_certain", F.max(lower_bound).over(Window.partitionBy("symbol"))
        )
        .filter(upper_bound >= F.zeroifnull("deepest_certain"))
    )


def _summarize_days(series: DataFrame, price_col: str) -> DataFrame:
    """Compute each day's high (``top``), low (``bottom``) and the ``peak`` over all prior days."""
    preceding_window = (
        Window.partitionBy("symbol")
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        series.groupBy(*_DAY_KEYS)
        .agg(F.max(_as_peak(price_col)).alias("top"), F.min(price_col).alias("bottom"))
        .withColumn("peak", F.max("top").over(preceding_window))
    )


def _with_prior_peak(series: DataFrame, days: DataFrame, price_col: str) -> DataFrame:
    """Return the candles for the given days, each with the ``peak`` over all prior candles."""
    preceding_window = (
        Window.partitionBy(*_DAY_KEYS)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = lookup_join(
        series, days.select(*_DAY_KEYS, "peak"), _DAY_KEYS, spread="minute"
    )
    return joined.withColumn(
        "peak", F.greatest("peak", F.max(_as_peak(price_col)).over(preceding_window))
    )


def _as_peak(price_col: str) -> Column:
    """Build a struct whose maximum is the highest price, with ties broken by earliest minute."""
    return F.struct(
        F.col(price_col).alias("price"), (-F.col("minute")).alias("earliness")
    )


def _extremum_time(extremum: Column) -> Column:
    return minute_start(-extremum["earliness"])
