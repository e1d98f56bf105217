"""Gap detection, gap filling, freshness checks and reconciliation for the candle lake."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.numbers import finite_or_null, is_positive, truncating_divide
from tickbars.functions.times import (
    MINUTE,
    to_micros,
    micros_between,
    minute_start,
    utc_date,
)
from tickbars.operators.series import build_candle_series
from tickbars.plans.joins import lookup_join, null_safe_join_condition
from tickbars.plans.lookback import Lookback
from tickbars.plans.scans import max_before, with_row_numbers, with_scans
from tickbars.plans.slices import SLICE, assign_daily_slices
from tickbars.schemas import OHLCV_COLUMNS, OHLC_COLUMNS
from tickbars.workspace import materialize


def find_gaps(candles: DataFrame) -> DataFrame:
    """Find gaps between each symbol's candles and count the minutes of total outage in each.

    Minutes in which any symbol has a candle get consecutive row numbers. The difference between
    the row numbers at the two ends of a gap gives its number of non-outage minutes.
    """
    series = build_candle_series(candles, F.lit(True))
    active_minutes = with_row_numbers(
        assign_daily_slices(series.select("minute").distinct()), [], ["minute"]
    ).drop(SLICE)
    minute = F.col("minute")
    position = F.col("position")
    with_previous = with_scans(
        assign_daily_slices(
            lookup_join(series, active_minutes, ["minute"], spread="symbol")
        ),
        ["symbol"],
        ["minute"],
        last_minute=max_before(minute),
        last_position=max_before(position),
    )
    missing_minutes = minute - F.col("last_minute") - 1
    non_outage_minutes = position - F.col("last_position") - 1
    return with_previous.filter(missing_minutes > 0).select(
        "symbol",
        minute_start(F.col("last_minute") + 1).alias("gap_start"),
        F.col("start_time").alias("gap_end"),
        missing_minutes.alias("missing_minutes"),
        (missing_minutes - non_outage_minutes).alias("outage_minutes"),
    )


def fill_gaps(candles: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Return candles with a positive close, forward-filling short gaps from the previous close.

    A gap longer than ``max_minutes`` is treated as an outage and is not filled.
    """
    lookback = Lookback("minute", reach=max_minutes + 1)
    series = build_candle_series(candles, is_positive("close"), *OHLCV_COLUMNS)
    with_previous = lookback.spread(series).withColumns(
        {
            f"last_{name}": F.lag(name).over(lookback.window)
            for name in ("minute", "close")
        }
    )
    minute = F.col("minute")
    slot = F.col("slot")
    first_missing = F.col("last_minute") + 1
    first_slot = F.when(minute - first_missing <= max_minutes, first_missing).otherwise(
        minute
    )
    is_filled = slot < minute
    fill_values = {
        **dict.fromkeys(OHLC_COLUMNS, F.col("last_close")),
        "volume": F.lit(0.0),
    }
    return (
        lookback.settle(with_previous)
        .withColumn("slot", F.explode(F.sequence(first_slot, minute)))
        .select(
            minute_start(slot).alias("start_time"),
            minute_start(slot + 1).alias("end_time"),
            "symbol",
            *(
                F.when(is_filled, fill_value).otherwise(F.col(name)).alias(name)
                for name, fill_value in fill_values.items()
            ),
            is_filled.alias("is_filled"),
        )
    )


def compute_freshness(
    candles: DataFrame, products: DataFrame, stale_after: int = 5
) -> DataFrame:
    """Compute how many minutes each listed or stored symbol lags the lake's latest candle."""
    latest_by_symbol = candles.groupBy("symbol").agg(
        F.max("end_time").alias("last_end"),
        F.max_by("close", "end_time").alias("last_close"),
    )
    max_end_time = candles.agg(F.max("end_time")).scalar()
    lag_minutes = F.col("minutes_behind")
    state = (
        F.when(lag_minutes.isNull(), "never")
        .when(lag_minutes > stale_after, "stale")
        .otherwise("fresh")
    )
    return (
        latest_by_symbol.filter(F.col("symbol").isNotNull())
        .join(products.select("symbol", F.lit(True).alias("listed")), "symbol", "full")
        .select(
            "symbol",
            F.col("listed").isNotNull().alias("listed"),
            "last_end",
            "last_close",
            truncating_divide(
                micros_between("last_end", max_end_time), to_micros(MINUTE)
            ).alias("minutes_behind"),
        )
        .withColumn("state", state)
    )


def reconcile(
    rebuilt: DataFrame, stored: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Count rebuilt candles that are ``missing`` or ``differing`` in the lake, per symbol and date.

    These are the rows a merge would change. Values match if both are null or if they are within
    ``tolerance`` relative to the rebuilt value, which allows for differences in summation order.
    """
    # A backfill covers a small part of the lake, so filter first to avoid shuffling the rest.
    rebuilt = materialize(rebuilt)
    periods = materialize(rebuilt.select("start_time").distinct())
    stored = lookup_join(stored, periods, ["start_time"], spread="symbol", how="semi")

    def values_match(name: str) -> Column:
        within_tolerance = F.abs(rebuilt[name] - stored[name]) <= tolerance * F.abs(
            rebuilt[name]
        )
        return within_tolerance.eqNullSafe(True) | rebuilt[name].eqNullSafe(
            stored[name]
        )

    is_stored = stored["start_time"].isNotNull()
    is_match = reduce(operator.and_, map(values_match, OHLCV_COLUMNS))
    close_diff = finite_or_null(F.abs(rebuilt["close"] - stored["close"]))
    return (
        rebuilt.join(
            stored,
            null_safe_join_condition(rebuilt, stored, ["symbol", "start_time"]),
            "left",
        )
        .groupBy(rebuilt["symbol"], utc_date(rebuilt["start_time"]).alias("trade_date"))
        .agg(
            F.count("*").alias("candles"),
            F.count_if(~is_stored).alias("missing"),
            F.count_if(is_stored & ~is_match).alias("differing"),
            F.max(close_diff).alias("largest_close_gap"),
        )
    )
