"""Tick and volume bars: candles sampled by trading activity instead of time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.numbers import floor_divide
from tickbars.functions.times import utc_date
from tickbars.operators.candles import trade_ohlcv_aggregates
from tickbars.operators.series import (
    TRADE_ORDER,
    build_trade_series,
    select_usable_trades,
)
from tickbars.plans.scans import with_row_numbers, series_sum, sum_before

# Sum volume in integer units of 1e-8 so that bar boundaries don't depend on summation order.
_UNITS_PER_VOLUME = 10**8
_MAX_VOLUME = 1e15


def _aggregate_bars(trades: DataFrame, *keys: str) -> DataFrame:
    """Aggregate numbered trades into one bar per ``keys`` and ``bar_no``."""
    return trades.groupBy(*keys, "bar_no").agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        *trade_ohlcv_aggregates(F.col("position")),
        F.count("*").alias("trades"),
    )


def tick_bars(trades: DataFrame, trades_per_bar: int = 100) -> DataFrame:
    """Build bars with a fixed number of trades over each symbol's full history."""
    series = build_trade_series(select_usable_trades(trades, "price", "volume"))
    numbered = with_row_numbers(series, ["symbol"], TRADE_ORDER, distinct=True)
    return _aggregate_bars(
        numbered.withColumn("bar_no", floor_divide("position", trades_per_bar)),
        "symbol",
    )


def volume_bars(trades: DataFrame, bars_per_day: int = 50) -> DataFrame:
    """Build bars of roughly equal volume for each symbol and UTC day.

    A trade is never split. It is assigned to the bar in which it starts, so a large trade can
    leave gaps in ``bar_no``.
    """
    day_keys = ["symbol", "trade_date"]
    volume = F.col("volume")
    is_valid_volume = volume.between(1 / _UNITS_PER_VOLUME, _MAX_VOLUME)
    series = build_trade_series(
        select_usable_trades(trades.filter(is_valid_volume), "price", "volume")
    ).withColumns(
        {"trade_date": utc_date("timestamp"), "volume": _to_integer_units(volume)}
    )
    with_totals = with_row_numbers(
        series,
        day_keys,
        TRADE_ORDER,
        distinct=True,
        done=sum_before(volume),
        total=series_sum(volume),
    )
    bar_no = _floor_divide(F.col("done") * bars_per_day, F.col("total"))
    bars = _aggregate_bars(with_totals.withColumn("bar_no", bar_no), *day_keys)
    return bars.withColumn("volume", volume.cast("double") / _UNITS_PER_VOLUME)


def _to_integer_units(volume: Column) -> Column:
    return (volume.cast("decimal(24,8)") * _UNITS_PER_VOLUME).cast("decimal(24,0)")


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    """Floor-divide two decimals exactly while avoiding slow decimal division.

    Round the quotient in double precision, then use an exact multiplication to check whether the
    result is one too high.
    """
    rounded_quotient = F.rint(dividend.cast("double") / divisor.cast("double")).cast(
        "int"
    )
    return rounded_quotient - (rounded_quotient * divisor > dividend).cast("int")
