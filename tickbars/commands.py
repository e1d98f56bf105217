"""CLI commands for the jobs. Each parameter after ``spark`` maps to a command-line option.

A command returns its active streaming queries, a DataFrame to display, or None.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.columns import require_non_null
from tickbars.jobs import lake as lake_jobs
from tickbars.jobs import validation
from tickbars.jobs.monitor import (
    RunSettings,
    check_price_alert,
    run_feed_to_alert,
    run_frames_to_alert,
)
from tickbars.operators.wire import decode_trades, encode_trades
from tickbars.queries import get_query_catalog
from tickbars.schemas import (
    ALERT_RULE_SCHEMA,
    ARCHIVED_TRADE_SCHEMA,
    CANDLE_SCHEMA,
    CAPTURE_RUN_SCHEMA,
    FEED_MESSAGE_SCHEMA,
    PRODUCT_SCHEMA,
    TRADE_SCHEMA,
)
from tickbars.sources.frames import stream_frames, write_frames
from tickbars.sources.tables import read_parquet, overwrite_table, stream_parquet
from tickbars.sources.topic import resolve_topic
from tickbars.streaming.alerts import (
    start_lake_monitor,
    start_rule_alerts,
    start_threshold_crossings,
)
from tickbars.streaming.candles import (
    start_candles,
    start_candle_rollups,
    start_candles_with_quarantine,
)
from tickbars.streaming.ingest import (
    start_decoding,
    start_frame_ingestion,
    start_ingestion,
)
from tickbars.streaming.live import start_live_candles, start_price_board
from tickbars.streaming.side_tables import start_distinct_trades, start_late_trades
from tickbars.streaming.windows import start_sliding_ranges, start_trading_sessions
from tickbars.workspace import materialize

log = logging.getLogger(__name__)

Options = Mapping[str, str]

COMMANDS: dict[str, Callable] = {}


def _command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _stream_topic_trades(
    spark: SparkSession, topic: str, source_options: Options
) -> DataFrame:
    return decode_trades(resolve_topic(topic).stream(spark, **source_options))


def _stream_archived_trades(
    spark: SparkSession, trades: str, source_options: Options
) -> DataFrame:
    return stream_parquet(spark, trades, ARCHIVED_TRADE_SCHEMA, **source_options)


def _log_price_check(price_check: DataFrame) -> DataFrame:
    """Log the price check result, at WARNING level for an alert and INFO otherwise."""
    price_check = materialize(price_check)
    result = price_check.first()
    log.log(
        logging.WARNING if result.status == "alert" else logging.INFO, result.message
    )
    return price_check


@_command
def ingest(
    spark: SparkSession,
    feed: str,
    captures: str,
    topic: str,
    checkpoint: str,
    box: timedelta,
    source_options: Options,
) -> StreamingQuery:
    """Parse trades from captured feed messages and publish them to the topic."""
    messages = stream_parquet(spark, feed, FEED_MESSAGE_SCHEMA, **source_options)
    capture_runs = read_parquet(spark, captures, CAPTURE_RUN_SCHEMA)
    return start_ingestion(
        messages, capture_runs, resolve_topic(topic), checkpoint, box
    )


@_command
def ingest_frames(
    spark: SparkSession,
    frames: str,
    topic: str,
    checkpoint: str,
    symbols: Sequence[str],
    channels: Sequence[str],
    bounded: bool,
    source_options: Options,
) -> StreamingQuery:
    """Parse trades from text files of socket frames and publish them to the topic."""
    messages = stream_frames(spark, frames, **source_options)
    return start_frame_ingestion(
        messages, resolve_topic(topic), checkpoint, symbols, channels, bounded
    )


@_command
def candles(
    spark: SparkSession,
    topic: str,
    lake: str,
    checkpoint: str,
    width: timedelta,
    delay: timedelta,
    arrival_order: bool,
    bounded: bool,
    source_options: Options,
) -> StreamingQuery:
    """Aggregate trades from the topic and stream finalized candles to a lake."""
    trades = _stream_topic_trades(spark, topic, source_options)
    return start_candles(trades, lake, checkpoint, width, delay, bounded, arrival_order)


@_command
def monitor(
    spark: SparkSession, lake: str, threshold: float, since: date | None
) -> DataFrame:
    """Check the maximum price in a lake against the alert threshold."""
    return _log_price_check(check_price_alert(spark, lake, threshold, since))


@_command
def watch(
    spark: SparkSession,
    lake: str,
    table: str,
    checkpoint: str,
    threshold: float,
    bounded: bool,
) -> StreamingQuery:
    """Monitor a streamed lake incrementally, logging a price check for each batch of new files."""
    new_candles = stream_parquet(spark, lake, CANDLE_SCHEMA)
    return start_lake_monitor(new_candles, table, checkpoint, threshold, bounded)


@_command
def feed_to_alert(
    spark: SparkSession,
    feed: str,
    captures: str,
    topic: str,
    lake: str,
    checkpoint: str,
    threshold: float,
    box: timedelta,
    width: timedelta,
    delay: timedelta,
    arrival_order: bool,
    time_limit: timedelta | None,
    source_options: Options,
    topic_options: Options,
) -> DataFrame:
    """Run ingest, candles and monitor in sequence on data added since the last run."""
    messages = stream_parquet(spark, feed, FEED_MESSAGE_SCHEMA, **source_options)
    capture_runs = read_parquet(spark, captures, CAPTURE_RUN_SCHEMA)
    settings = RunSettings(
        threshold, width, delay, arrival_order, time_limit, topic_options
    )
    report = run_feed_to_alert(
        messages, capture_runs, resolve_topic(topic), lake, checkpoint, settings, box
    )
    return _log_price_check(report)


@_command
def frames_to_alert(
    spark: SparkSession,
    frames: str,
    topic: str,
    lake: str,
    checkpoint: str,
    symbols: Sequence[str],
    channels: Sequence[str],
    threshold: float,
    width: timedelta,
    delay: timedelta,
    time_limit: timedelta | None,
    source_options: Options,
    topic_options: Options,
) -> DataFrame:
    """Run ingest-frames, candles (in arrival order) and monitor on new data."""
    lines = stream_frames(spark, frames, **source_options)
    settings = RunSettings(threshold, width, delay, True, time_limit, topic_options)
    locations = (resolve_topic(topic), lake, checkpoint)
    return _log_price_check(
        run_frames_to_alert(lines, *locations, settings, symbols, channels)
    )


@_command
def export_frames(spark: SparkSession, feed: str, frames: str) -> None:
    """Export captured feed messages as text files of socket frames for replay."""
    write_frames(read_parquet(spark, feed, FEED_MESSAGE_SCHEMA), frames)


@_command
def decode(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    bounded: bool,
    source_options: Options,
) -> StreamingQuery:
    """Stream the topic into a table of typed trades."""
    records = resolve_topic(topic).stream(spark, **source_options)
    return start_decoding(records, table, checkpoint, bounded)


@_command
def chained_candles(
    spark: SparkSession,
    topic: str,
    lake: str,
    checkpoint: str,
    widths: Sequence[timedelta],
    delay: timedelta,
    bounded: bool,
    source_options: Options,
) -> StreamingQuery:
    """Stream candle rollups from the topic into one lake subdirectory per width."""
    lakes = {width: f"{lake}/{width.total_seconds():g}s" for width in widths}
    trades = _stream_topic_trades(spark, topic, source_options)
    return start_candle_rollups(trades, lakes, checkpoint, delay, bounded)


@_command
def sliding_ranges(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    delay: timedelta,
    bounded: bool,
    source_options: Options,
) -> StreamingQuery:
    """Stream price ranges over five-minute windows that slide every minute."""
    trades = _stream_topic_trades(spark, topic, source_options)
    return start_sliding_ranges(trades, table, checkpoint, delay=delay, bounded=bounded)


@_command
def trading_sessions(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    delay: timedelta,
    bounded: bool,
    source_options: Options,
) -> StreamingQuery:
    """Aggregate the trade stream into session windows per symbol."""
    trades = _stream_topic_trades(spark, topic, source_options)
    return start_trading_sessions(
        trades, table, checkpoint, delay=delay, bounded=bounded
    )


@_command
def late_trades(
    spark: SparkSession,
    records: str,
    table: str,
    checkpoint: str,
    width: timedelta,
    delay: timedelta,
    bounded: bool,
    source_options: Options,
) -> StreamingQuery:
    """Write late trades dropped by the candle stream's watermark to a table."""
    trades = _stream_topic_trades(spark, records, source_options)
    return start_late_trades(trades, table, checkpoint, width, delay, bounded)


@_command
def guarded_candles(
    spark: SparkSession,
    trades: str,
    lake: str,
    quarantine: str,
    checkpoint: str,
    width: timedelta,
    delay: timedelta,
    bounded: bool,
    source_options: Options,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Stream typed trades into a candle lake, quarantining those with invalid timestamps."""
    stream = require_non_null(
        _stream_archived_trades(spark, trades, source_options), "received_at"
    )
    return start_candles_with_quarantine(
        stream, lake, quarantine, checkpoint, width, delay, bounded
    )


@_command
def live_candles(
    spark: SparkSession,
    trades: str,
    table: str,
    checkpoint: str,
    width: timedelta,
    bounded: bool,
    source_options: Options,
) -> StreamingQuery:
    """Maintain a table of current candles, including those still in progress."""
    stream = _stream_archived_trades(spark, trades, source_options)
    return start_live_candles(stream, table, checkpoint, width, bounded)


@_command
def price_board(
    spark: SparkSession,
    trades: str,
    table: str,
    checkpoint: str,
    threshold: float,
    symbol_groups: int,
    bounded: bool,
    source_options: Options,
) -> StreamingQuery:
    """Maintain a table of the latest and maximum price per symbol."""
    stream = require_non_null(
        _stream_archived_trades(spark, trades, source_options), "received_at"
    )
    return start_price_board(
        stream, table, checkpoint, threshold, symbol_groups, bounded
    )


@_command
def distinct_trades(
    spark: SparkSession,
    trades: str,
    table: str,
    checkpoint: str,
    bounded: bool,
    source_options: Options,
) -> StreamingQuery:
    """Deduplicate trades and append them to a table."""
    stream = _stream_archived_trades(spark, trades, source_options)
    return start_distinct_trades(stream, table, checkpoint, bounded)


@_command
def crossings(
    spark: SparkSession,
    trades: str,
    table: str,
    checkpoint: str,
    threshold: float,
    bounded: bool,
    source_options: Options,
) -> StreamingQuery:
    """Record an event each time a symbol's price crosses the threshold."""
    stream = _stream_archived_trades(spark, trades, source_options)
    return start_threshold_crossings(stream, table, checkpoint, threshold, bounded)


@_command
def rule_alerts(
    spark: SparkSession,
    trades: str,
    rules: str,
    table: str,
    checkpoint: str,
    bounded: bool,
    source_options: Options,
) -> StreamingQuery:
    """Emit at most one notification per user-defined alert rule."""
    stream = _stream_archived_trades(spark, trades, source_options)
    user_rules = read_parquet(spark, rules, ALERT_RULE_SCHEMA)
    return start_rule_alerts(stream, user_rules, table, checkpoint, bounded)


@_command
def republish(spark: SparkSession, trades: str, topic: str) -> None:
    """Deduplicate archived trades and republish them to the topic."""
    archive = read_parquet(spark, trades, ARCHIVED_TRADE_SCHEMA).distinct()
    arrival_columns = (archive["received_at"].alias("appended_at"), "delivery")
    resolve_topic(topic).publish(encode_trades(archive, *arrival_columns))


@_command
def backfill(spark: SparkSession, trades: str, lake: str, width: timedelta) -> None:
    """Overwrite a lake with candles computed from archived trades."""
    lake_jobs.backfill(read_parquet(spark, trades, TRADE_SCHEMA), lake, width)


@_command
def merge_backfill(
    spark: SparkSession, trades: str, lake: str, width: timedelta
) -> None:
    """Merge candles computed from archived trades into a backfilled or compacted lake."""
    lake_jobs.merge_backfill(read_parquet(spark, trades, TRADE_SCHEMA), lake, width)


@_command
def correct_late(
    spark: SparkSession, records: str, lake: str, width: timedelta, delay: timedelta
) -> None:
    """Correct candles in a compacted lake to include late trades that the stream dropped."""
    trades = decode_trades(
        require_non_null(resolve_topic(records).read(spark), "delivery")
    )
    lake_jobs.correct_late(trades, lake, width, delay)


@_command
def compact(spark: SparkSession, lake: str, target: str) -> DataFrame:
    """Write a compacted copy of a lake with a few files per date partition."""
    return lake_jobs.compact(spark, lake, target)


@_command
def validate_feed(spark: SparkSession, feed: str, quarantine: str) -> None:
    """Quarantine the feed messages that can't be parsed or converted."""
    validation.quarantine_messages(
        read_parquet(spark, feed, FEED_MESSAGE_SCHEMA), quarantine
    )


@_command
def validate_trades(
    spark: SparkSession, trades: str, products: str, clean: str, quarantine: str
) -> None:
    """Validate archived trades and split them into clean and quarantine tables."""
    archive = read_parquet(spark, trades, ARCHIVED_TRADE_SCHEMA)
    validation.validate_trades(
        archive, read_parquet(spark, products, PRODUCT_SCHEMA), clean, quarantine
    )


@_command
def validate_lake(spark: SparkSession, lake: str, clean: str, quarantine: str) -> None:
    """Validate a lake's candles and split them into clean and quarantine tables."""
    validation.validate_candles(
        read_parquet(spark, lake, CANDLE_SCHEMA), clean, quarantine
    )


@_command
def query(
    spark: SparkSession, name: str, tables: str, output: str | None
) -> DataFrame | None:
    """Run a predefined query against a directory of tables."""
    result = get_query_catalog()[name](spark, tables)
    if output is None:
        return result
    overwrite_table(result, output)
    return None
