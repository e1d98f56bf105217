"""Identify late trades dropped by a watermark and measure their impact."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.defaults import CANDLE_WIDTH, WATERMARK_DELAY
from tickbars.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    minute_start,
    period_index,
    period_start,
    add_duration,
)
from tickbars.operators.candles import merge_candles, build_partial_candles
from tickbars.plans.joins import lookup_join
from tickbars.plans.scans import max_before, min_before, with_scans
from tickbars.plans.slices import assign_balanced_slices, assign_daily_slices
from tickbars.workspace import materialize

CANDIDATE_DELAY_SECONDS = (0, 30, 60, 120, 300, 900)


def candle_end(width: timedelta) -> Column:
    """Return the end time of the candle that a trade belongs to."""
    return add_duration(period_start("timestamp", width), width)


def compute_max_event_times(
    trades: DataFrame, time_col: str = "timestamp"
) -> DataFrame:
    """Return one row per delivery with its maximum event time as ``front``."""
    return trades.groupBy("delivery").agg(F.max(time_col).alias("front"))


def compute_delivery_watermarks(
    max_event_times: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Compute the ``watermark`` in effect for each delivery, truncated to milliseconds as in Spark."""
    preceding_window = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_times = max_event_times.withColumn(
        "front", F.max("front").over(preceding_window)
    )
    watermark = add_duration(period_start("front", MILLISECOND), -delay)
    return prior_max_times.select("delivery", watermark.alias("watermark"))


def find_late_trades(
    trades: DataFrame, watermarks: DataFrame, width: timedelta = CANDLE_WIDTH
) -> DataFrame:
    """Return trades delivered after their candle closed, each with its ``watermark``."""
    with_watermarks = lookup_join(trades, watermarks, ["delivery"], spread="seq")
    return with_watermarks.filter(candle_end(width) <= F.col("watermark"))


def build_corrected_candles(
    trades: DataFrame,
    width: timedelta = CANDLE_WIDTH,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Rebuild the candles that missed a late trade, using all of their trades.

    Trades with the same candle and delivery are either all late or all on time, so the input is
    read once and lateness is evaluated on partial candles.
    """
    partials = materialize(build_partial_candles(trades, width, by=["delivery"]))
    watermarks = compute_delivery_watermarks(
        compute_max_event_times(partials, "last_trade.time"), delay
    )
    with_watermarks = lookup_join(
        partials, watermarks, ["delivery"], spread="first_trade"
    )
    late_count = F.sum(
        F.when(F.col("end_time") <= F.col("watermark"), F.col("trades")).otherwise(0)
    )
    on_time_count = F.sum("trades") - late_count
    rebuilt = merge_candles(
        with_watermarks,
        late_count.alias("late_trades"),
        on_time_count.alias("timely_trades"),
    )
    return rebuilt.filter(F.col("late_trades") > 0)


def compute_watermark_delay_costs(
    trades: DataFrame,
    delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS,
    width: timedelta = CANDLE_WIDTH,
) -> DataFrame:
    """Count the dropped trades and affected candles for each watermark delay.

    Assumes the watermark is updated after every trade. Future-dated trades are excluded, because a
    stream that validates timestamps would not let them advance it.
    """
    valid_trades = trades.filter(F.col("timestamp") <= F.col("received_at"))
    arrivals = assign_balanced_slices(
        valid_trades.select("seq", "symbol", "timestamp"), "seq"
    )
    lateness_micros = micros_between("end_time", "front")
    dropped_cols = {seconds: f"lost_{seconds}" for seconds in delay_seconds}
    per_candle = (
        with_scans(
            arrivals, [], ["seq"], distinct=True, front=max_before(F.col("timestamp"))
        )
        .withColumn("end_time", candle_end(width))
        .groupBy("symbol", "end_time")
        .agg(
            F.count("*").alias("trades"),
            *(
                F.count_if(
                    lateness_micros >= to_micros(timedelta(seconds=seconds))
                ).alias(name)
                for seconds, name in dropped_cols.items()
            ),
        )
    )
    costs = (
        F.struct(
            F.lit(seconds).alias("delay_seconds"),
            F.zeroifnull(F.sum("trades")).alias("trades"),
            F.zeroifnull(F.sum(name)).alias("lost_trades"),
            F.count_if(F.col(name) > 0).alias("harmed_candles"),
        )
        for seconds, name in dropped_cols.items()
    )
    return per_candle.agg(F.array(*costs).alias("costs")).select(F.inline("costs"))


def compute_candle_delays(
    trades: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """For each minute with trades, find the ``appended_at`` of the record that closes its candles.

    Only a later trade advances the watermark, so during an idle period or an outage, data lake
    readers wait far longer than ``delay``. ``closed_at`` is null for a minute that is still open.
    """
    is_event_minute = F.col("is_own")
    appended_at = F.col("appended")
    last_closed_minute = period_index(add_duration("timestamp", -delay), MINUTE) - 1
    minute = F.when(is_event_minute, period_index("timestamp", MINUTE)).otherwise(
        last_closed_minute
    )
    # A record also closes all earlier minutes, so negate the index to scan in reverse time order.
    per_minute = materialize(
        trades.filter(F.col("timestamp").isNotNull())
        .withColumn("is_own", F.explode(F.lit([True, False])))
        .groupBy((-minute).alias("minute"))
        .agg(
            F.count_if(is_event_minute).alias("trades"),
            F.min(F.when(~is_event_minute, F.col("appended_at"))).alias("appended"),
        )
    )
    start_time = minute_start(-F.col("minute"))
    closed_at = F.least(appended_at, "by_later")
    wait_seconds = micros_between(
        add_duration(start_time, MINUTE), closed_at
    ) / to_micros(SECOND)
    return (
        with_scans(
            assign_daily_slices(per_minute),
            [],
            ["minute"],
            by_later=min_before(appended_at),
        )
        .filter(F.col("trades") > 0)
        .select(start_time, "trades", closed_at, wait_seconds)
        .toDF("start_time", "trades", "closed_at", "wait_seconds")
    )
