"""Streaming jobs that replay the trade archive, restarting for each delivery."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.sources.lake import read_lake
from tickbars.sources.replay import TableReplay
from tickbars.sources.tables import read_parquet_if_exists, read_table
from tickbars.streaming.alerts import (
    CROSSING_SCHEMA,
    NOTIFICATION_SCHEMA,
    start_rule_alerts,
    start_threshold_crossings,
)
from tickbars.streaming.candles import start_candles_with_quarantine
from tickbars.streaming.live import (
    PRICE_BOARD_SCHEMA,
    LIVE_CANDLE_SCHEMA,
    start_live_candles,
    start_price_board,
)
from tickbars.streaming.runner import await_and_stop_queries
from tickbars.streaming.side_tables import DISTINCT_TRADE_SCHEMA, start_distinct_trades
from tickbars.workspace import make_stream_paths


def _create_replay(spark: SparkSession, data_dir: str) -> TableReplay:
    return TableReplay(read_table(spark, data_dir, "trades"))


def stream_live_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live candle table, upserting each candle as its trades arrive.

    Late trades are never dropped, and candles are written without waiting for a watermark.
    ``revisions`` counts the deliveries that updated a candle.
    """
    output_path, checkpoint = make_stream_paths(spark, "live-candles")
    replay = _create_replay(spark, data_dir)
    for _ in replay:
        await_and_stop_queries(
            start_live_candles(replay.stream, output_path, checkpoint)
        )
    return read_parquet_if_exists(spark, output_path, LIVE_CANDLE_SCHEMA)


def stream_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trade stream into a table, regardless of how far apart duplicates arrive.

    Duplicates match on symbol, time, price and volume. The first arrival is kept and never updated.
    """
    output_path, checkpoint = make_stream_paths(spark, "distinct-trades")
    replay = _create_replay(spark, data_dir)
    for _ in replay:
        await_and_stop_queries(
            start_distinct_trades(replay.stream, output_path, checkpoint)
        )
    return read_parquet_if_exists(spark, output_path, DISTINCT_TRADE_SCHEMA)


def stream_clock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream finalized candles while quarantining trades with out-of-range event times.

    Valid event times range from one day before the trade was received to two minutes after.
    """
    output_dir, checkpoint = make_stream_paths(spark, "guarded-candles")
    lake_path = f"{output_dir}/lake"
    quarantine_path = f"{output_dir}/quarantine"
    replay = _create_replay(spark, data_dir)
    for _ in replay:
        await_and_stop_queries(
            *start_candles_with_quarantine(
                replay.stream, lake_path, quarantine_path, checkpoint
            )
        )
    return read_lake(spark, lake_path)


def stream_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each time a symbol's price crosses the alert threshold in either direction.

    Each row contains the crossing trade and its ``event``. A symbol's events alternate between
    ``raised`` and ``cleared``.
    """
    output_path, checkpoint = make_stream_paths(spark, "threshold-crossings")
    replay = _create_replay(spark, data_dir)
    for _ in replay:
        await_and_stop_queries(
            start_threshold_crossings(replay.stream, output_path, checkpoint)
        )
    return read_parquet_if_exists(spark, output_path, CROSSING_SCHEMA)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each symbol's latest and highest price.

    Each row contains ``last_seq``, ``last_time`` and ``last_price`` (latest by event time),
    ``max_price``, and the alert ``status`` based on ``max_price``.
    """
    output_path, checkpoint = make_stream_paths(spark, "price-board")
    replay = _create_replay(spark, data_dir)
    for _ in replay:
        await_and_stop_queries(
            start_price_board(replay.stream, output_path, checkpoint)
        )
    return read_parquet_if_exists(spark, output_path, PRICE_BOARD_SCHEMA)


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification for the first trade that triggers each user's alert rule.

    Each row contains a ``rule_id`` and the triggering trade. A rule fires at most once, and only
    during its active period.
    """
    output_path, checkpoint = make_stream_paths(spark, "rule-alerts")
    rules = read_table(spark, data_dir, "alert_rules")
    replay = _create_replay(spark, data_dir)
    for _ in replay:
        await_and_stop_queries(
            start_rule_alerts(replay.stream, rules, output_path, checkpoint)
        )
    return read_parquet_if_exists(spark, output_path, NOTIFICATION_SCHEMA)
