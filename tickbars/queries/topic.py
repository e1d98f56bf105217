"""Queries over the recorded trade topic."""

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.times import MINUTE
from tickbars.jobs.monitor import check_price_alert
from tickbars.operators import lateness, quality
from tickbars.operators.wire import decode_trades
from tickbars.schemas import INT, TRADE_SCHEMA
from tickbars.sources.lake import read_lake
from tickbars.sources.replay import TableReplay
from tickbars.sources.tables import read_parquet_if_exists, read_table, stream_table
from tickbars.streaming.candles import start_candles, start_candle_rollups
from tickbars.streaming.ingest import start_decoding
from tickbars.streaming.runner import await_and_stop_queries
from tickbars.streaming.side_tables import LATE_TRADE_SCHEMA, start_late_trades
from tickbars.streaming.windows import (
    PRICE_RANGE_SCHEMA,
    SESSION_SCHEMA,
    start_sliding_ranges,
    start_trading_sessions,
)
from tickbars.workspace import materialize, make_stream_paths


def _read_topic_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_trades(read_table(spark, data_dir, "topic_records"))


def _stream_topic_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_trades(stream_table(spark, data_dir, "topic_records"))


def topic_to_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of typed trades, one per record.

    ``seq`` is the record's offset. No records are dropped; unparseable values become null.
    """
    output_path, checkpoint = make_stream_paths(spark, "decoded-trades")
    await_and_stop_queries(
        start_decoding(
            stream_table(spark, data_dir, "topic_records"), output_path, checkpoint
        )
    )
    return read_parquet_if_exists(spark, output_path, TRADE_SCHEMA)


def topic_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hour's records by decoding outcome.

    The ``records`` total is broken down into ``unreadable``, ``no_time``, ``no_symbol``,
    ``no_price``, ``no_volume`` and ``complete``.
    """
    return quality.count_decode_outcomes(_read_topic_trades(spark, data_dir))


def topic_to_candle_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire topic into a new lake of finalized one-minute candles.

    A candle is finalized once any symbol has a trade two minutes past the candle's end. The latest
    candles therefore remain in checkpoint state and are not returned.
    """
    lake_path, checkpoint = make_stream_paths(spark, "candles")
    await_and_stop_queries(
        start_candles(_stream_topic_trades(spark, data_dir), lake_path, checkpoint)
    )
    return read_lake(spark, lake_path)


def stream_arrival_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream finalized candles whose open and close follow offset order rather than event time."""
    lake_path, checkpoint = make_stream_paths(spark, "arrival-candles")
    await_and_stop_queries(
        start_candles(
            _stream_topic_trades(spark, data_dir),
            lake_path,
            checkpoint,
            arrival_order=True,
        )
    )
    return read_lake(spark, lake_path)


def candle_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the candle stream for each delivery, tagging each candle with the run that wrote it.

    The final restart has no new input, so it writes nothing.
    """
    lake_path, checkpoint = make_stream_paths(spark, "restarted-candles")
    replay = TableReplay(read_table(spark, data_dir, "topic_records"))
    trades = decode_trades(replay.stream)
    for delivery in chain(replay, [None]):
        tags = {"written_in": F.lit(delivery).cast("int")}
        await_and_stop_queries(start_candles(trades, lake_path, checkpoint, tags=tags))
    return read_lake(spark, lake_path, written_in=INT)


def alert_after_each_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price check before the lake exists and after each delivery's candle run.

    Returns one row per check with ``runs_done``, the number of ``candles`` written so far, their
    ``max_price`` and the ``status``.
    """
    lake_path, checkpoint = make_stream_paths(spark, "monitored-candles")
    replay = TableReplay(read_table(spark, data_dir, "topic_records"))
    trades = decode_trades(replay.stream)

    def snapshot_alert(runs_done: int) -> DataFrame:
        alert = check_price_alert(spark, lake_path).withColumn(
            "runs_done", F.lit(runs_done)
        )
        return materialize(alert.select("runs_done", "candles", "max_price", "status"))

    snapshots = [snapshot_alert(0)]
    for _ in replay:
        await_and_stop_queries(start_candles(trades, lake_path, checkpoint))
        snapshots.append(snapshot_alert(len(snapshots)))
    return reduce(DataFrame.unionByName, snapshots)


def stream_late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each delivery and record the trades that arrive after their candle is finalized.

    Each row includes the trade's ``record_offset``, its ``delivery`` and the ``watermark`` in
    effect when it arrived.
    """
    output_path, checkpoint = make_stream_paths(spark, "late-trades")
    replay = TableReplay(read_table(spark, data_dir, "topic_records"))
    trades = decode_trades(replay.stream)
    for _ in replay:
        await_and_stop_queries(start_late_trades(trades, output_path, checkpoint))
    return read_parquet_if_exists(spark, output_path, LATE_TRADE_SCHEMA)


def late_candle_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the candles affected by late trades that the stream drops.

    Each candle is rebuilt from all its trades, with ``late_trades`` and ``timely_trades`` counts.
    Candles with no on-time trades are entirely missing from the streamed lake.
    """
    return lateness.build_corrected_candles(_read_topic_trades(spark, data_dir))


def candle_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from the end of each minute until its candles can be written.

    Returns one row per minute that has trades. ``closed_at`` and ``wait_seconds`` are null while
    the window is still open.
    """
    return lateness.compute_candle_delays(_read_topic_trades(spark, data_dir))


def stream_sliding_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each symbol's price range over a five-minute window that slides every minute.

    Each finalized window has ``trades``, ``high``, ``low`` and ``is_volatile``, which is true if
    the high and low differ by more than 1%.
    """
    output_path, checkpoint = make_stream_paths(spark, "sliding-ranges")
    await_and_stop_queries(
        start_sliding_ranges(
            _stream_topic_trades(spark, data_dir), output_path, checkpoint
        )
    )
    return read_parquet_if_exists(spark, output_path, PRICE_RANGE_SCHEMA)


def stream_chained_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 1-minute and 15-minute candle lakes from one stream, and return their union.

    ``width_minutes`` identifies the source lake. Each 15-minute candle is an exact rollup of its
    1-minute candles.
    """
    output_dir, checkpoint = make_stream_paths(spark, "chained-candles")
    lake_paths = {
        minutes * MINUTE: f"{output_dir}/{minutes}-minute" for minutes in (1, 15)
    }
    await_and_stop_queries(
        start_candle_rollups(
            _stream_topic_trades(spark, data_dir), lake_paths, checkpoint
        )
    )
    candle_dfs = (
        read_lake(spark, lake_path).select(
            F.lit(width // MINUTE).alias("width_minutes"), "*"
        )
        for width, lake_path in lake_paths.items()
    )
    return reduce(DataFrame.unionByName, candle_dfs)


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trade stream to reveal halts and outages between sessions.

    A session ends after a two-minute inactivity gap, which is included in ``session_end``. Each
    finalized session has ``trades``, ``high``, ``low`` and ``volume``.
    """
    output_path, checkpoint = make_stream_paths(spark, "trading-sessions")
    await_and_stop_queries(
        start_trading_sessions(
            _stream_topic_trades(spark, data_dir), output_path, checkpoint
        )
    )
    return read_parquet_if_exists(spark, output_path, SESSION_SCHEMA)
