"""Sliding and session windows over the trade stream. Each is appended once, when finalized."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.defaults import WATERMARK_DELAY
from tickbars.functions.times import MINUTE, to_interval_string
from tickbars.schemas import DOUBLE, BOOLEAN, LONG, STRING, TIMESTAMP, schema
from tickbars.streaming.event_time import (
    STREAM_TIME_OFFSET_YEARS,
    from_stream_time,
    time_window,
    with_watermark,
    with_window_bounds,
)
from tickbars.streaming.runner import pin_parameters, start_append_stream

PRICE_RANGE_SCHEMA = schema(
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    symbol=STRING,
    trades=LONG,
    high=DOUBLE,
    low=DOUBLE,
    is_volatile=BOOLEAN,
)
SESSION_SCHEMA = schema(
    symbol=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    trades=LONG,
    high=DOUBLE,
    low=DOUBLE,
    volume=DOUBLE,
)


def start_sliding_ranges(
    trades: DataFrame,
    table: str,
    checkpoint: str,
    length: timedelta = timedelta(minutes=5),
    slide: timedelta = MINUTE,
    ratio: float = 1.01,
    delay: timedelta = WATERMARK_DELAY,
    bounded: bool = True,
) -> StreamingQuery:
    """Append each symbol's price range per window, flagged volatile if ``high > ratio * low``."""
    state_params = {
        "length": length,
        "slide": slide,
        "years_ahead": STREAM_TIME_OFFSET_YEARS,
    }
    pin_parameters(trades.sparkSession, checkpoint, **state_params)
    positive_price = F.when(F.col("price") > 0, F.col("price"))
    price_ranges = (
        with_watermark(trades, delay)
        .groupBy(time_window(length, slide), "symbol")
        .agg(
            F.count("*").alias("trades"),
            F.max(positive_price).alias("high"),
            F.min(positive_price).alias("low"),
        )
        .withColumn(
            "is_volatile", (F.col("high") > ratio * F.col("low")).eqNullSafe(True)
        )
    )
    return start_append_stream(
        with_window_bounds(price_ranges), table, checkpoint, bounded
    )


def start_trading_sessions(
    trades: DataFrame,
    table: str,
    checkpoint: str,
    silence: timedelta = timedelta(minutes=2),
    delay: timedelta = WATERMARK_DELAY,
    bounded: bool = True,
) -> StreamingQuery:
    """Append each symbol's trading sessions. A gap longer than ``silence`` starts a new session."""
    pin_parameters(
        trades.sparkSession,
        checkpoint,
        silence=silence,
        years_ahead=STREAM_TIME_OFFSET_YEARS,
    )
    sessions = (
        with_watermark(trades, delay)
        .groupBy("symbol", F.session_window("timestamp", to_interval_string(silence)))
        .agg(
            from_stream_time("session_window.start").alias("session_start"),
            from_stream_time("session_window.end").alias("session_end"),
            F.count("*").alias("trades"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum("volume").alias("volume"),
        )
        .drop("session_window")
    )
    return start_append_stream(sessions, table, checkpoint, bounded)
