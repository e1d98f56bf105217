"""OHLCV (open, high, low, close, volume) aggregation per symbol and period.

Batch and streaming share the same semantics. Periods are aligned to the Unix epoch and are
end-exclusive. Null symbols form their own group, trades are not deduplicated, and trades without
a timestamp are dropped. Non-finite numbers become null. Open and close are the prices, even if
null, of the first and last trade by (timestamp, seq), so they don't depend on partitioning.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.defaults import CANDLE_WIDTH
from tickbars.functions.numbers import finite_or_null, composite_sort_key
from tickbars.functions.times import (
    MINUTE,
    to_micros,
    minute_start,
    period_index,
    period_start,
    add_duration,
)
from tickbars.schemas import CANDLE_SCHEMA, OHLCV_COLUMNS

CANDLE_KEYS = ("start_time", "end_time", "symbol")
ROLLUP_MINUTES = (5, 15, 60, 1440)


def clean_timestamped_trades(trades: DataFrame) -> DataFrame:
    """Drop trades without a timestamp and replace non-finite prices and volumes with null.

    A missing ``seq`` falls back to a hash of the price as a deterministic tiebreaker.
    """
    numeric_columns = {name: finite_or_null(name) for name in ("price", "volume")}
    input_seq = F.col("seq") if "seq" in trades.columns else F.lit(None)
    seq = F.coalesce(input_seq, F.hash("price")).cast("long")
    return trades.filter(F.col("timestamp").isNotNull()).withColumns(
        {**numeric_columns, "seq": seq}
    )


def trade_ohlcv_aggregates(sort_key: Column) -> list[Column]:
    """Return the OHLCV aggregate expressions for trades ordered by ``sort_key``."""
    return [
        F.min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", sort_key).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def candle_ohlcv_aggregates(
    open_sort_key: Column | str, close_sort_key: Column | str
) -> list[Column]:
    """Return the OHLCV aggregates that merge candles, picking open and close by their sort keys."""
    return [
        F.min_by("open", open_sort_key).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", close_sort_key).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def build_partial_candles(
    trades: DataFrame, width: timedelta = CANDLE_WIDTH, by: Sequence[str] = ()
) -> DataFrame:
    """Build partial candles, additionally grouped on the ``by`` columns, for ``merge_candles``.

    Ordering by a (timestamp, seq) struct would make Spark sort all trades. Instead, the offset
    within the period and the low bits of ``seq`` are packed into one long, which keeps the
    aggregation hash-based and several times faster. The high bits of ``seq`` are added to the
    grouping key to keep the order exact, so the rare candle that spans a change in those bits
    produces two partial candles.
    """
    seq_bits = 63 - to_micros(width).bit_length()
    seq_mask = (1 << seq_bits) - 1
    offset_micros = F.pmod(F.unix_micros("timestamp"), F.lit(to_micros(width)))
    sort_key = F.col("place")
    high_seq = F.col("high_seq")

    def build_trade_key(timestamp: Column, packed_key: Column) -> Column:
        return F.struct(
            timestamp.alias("time"),
            (high_seq + packed_key.bitwiseAND(seq_mask)).alias("seq"),
        )

    return (
        clean_timestamped_trades(trades)
        .withColumns(
            {
                "start_time": period_start("timestamp", width),
                "place": F.shiftleft(offset_micros, seq_bits)
                + F.col("seq").bitwiseAND(seq_mask),
                "high_seq": F.col("seq").bitwiseAND(~seq_mask),
            }
        )
        .groupBy("start_time", "symbol", "high_seq", *by)
        .agg(
            *trade_ohlcv_aggregates(sort_key),
            F.count("*").alias("trades"),
            build_trade_key(F.min("timestamp"), F.min(sort_key)).alias("first_trade"),
            build_trade_key(F.max("timestamp"), F.max(sort_key)).alias("last_trade"),
        )
        .withColumn("end_time", add_duration("start_time", width))
        .drop("high_seq")
    )


def merge_candles(partial_candles: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial candles into complete candles, appending any ``extra_aggs``."""
    return partial_candles.groupBy(*CANDLE_KEYS).agg(
        *candle_ohlcv_aggregates("first_trade", "last_trade"), *extra_aggs
    )


def with_event_order(trades: DataFrame) -> DataFrame:
    """Add ``place``, a numeric sort key that orders trades by timestamp and then by ``seq``."""
    return trades.withColumn(
        "place", composite_sort_key(F.unix_micros("timestamp"), "seq")
    )


def _aggregate_candles(
    trades: DataFrame, width: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Build candles and any ``extra_aggs`` in a single hash aggregation with one shuffle."""
    start = period_start("timestamp", width)
    return (
        with_event_order(clean_timestamped_trades(trades))
        .groupBy(
            start.alias("start_time"),
            add_duration(start, width).alias("end_time"),
            "symbol",
        )
        .agg(*trade_ohlcv_aggregates(F.col("place")), *extra_aggs)
    )


def candles(trades: DataFrame, width: timedelta = CANDLE_WIDTH) -> DataFrame:
    """Build one candle for each symbol and period that has trades."""
    return _aggregate_candles(trades, width)


def build_arrival_order_candles(
    trades: DataFrame, width: timedelta = CANDLE_WIDTH
) -> DataFrame:
    """Build candles with open and close chosen by ``seq`` alone, as a single log consumer would.

    ``order_matters`` flags candles whose open or close would differ in event-time order.
    """
    arrival_aggs = (
        F.min_by("price", "seq").alias("first"),
        F.max_by("price", "seq").alias("last"),
    )
    aggregated = _aggregate_candles(trades, width, *arrival_aggs)
    arrival_open = F.col("first")
    arrival_close = F.col("last")
    prices_match = arrival_open.eqNullSafe(F.col("open")) & arrival_close.eqNullSafe(
        F.col("close")
    )
    arrival_candles = aggregated.withColumns(
        {"open": arrival_open, "close": arrival_close, "order_matters": ~prices_match}
    )
    return arrival_candles.select(*CANDLE_SCHEMA.names, "order_matters")


def rollup(
    minute_candles: DataFrame, widths: Sequence[int] = ROLLUP_MINUTES
) -> DataFrame:
    """Roll up minute candles to each of ``widths`` (in minutes) with one scan and one shuffle."""
    width = F.col("width_minutes")
    minute = period_index("start_time", MINUTE)
    first_minute = F.col("minute") - F.pmod("minute", width)
    return (
        minute_candles.select(
            "symbol",
            minute.alias("minute"),
            *(finite_or_null(name).alias(name) for name in OHLCV_COLUMNS),
        )
        .withColumn("width_minutes", F.explode(F.lit(list(widths))))
        .groupBy(
            width,
            minute_start(first_minute).alias("start_time"),
            minute_start(first_minute + width).alias("end_time"),
            "symbol",
        )
        .agg(
            *candle_ohlcv_aggregates("minute", "minute"), F.count("*").alias("minutes")
        )
    )
