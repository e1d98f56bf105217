"""Queries over the captured feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.jobs.monitor import run_feed_to_alert, run_frames_to_alert
from tickbars.jobs.validation import quarantine_messages
from tickbars.operators import feed_audit, sketches, tickers
from tickbars.operators.wire import with_payload
from tickbars.schemas import WIRE_REJECT_SCHEMA, WIRE_TRADE_SCHEMA
from tickbars.sources.frames import stream_frames, write_frames
from tickbars.sources.lake import read_lake
from tickbars.sources.tables import (
    read_parquet,
    read_table,
    overwrite_table,
    stream_table,
)
from tickbars.sources.topic import FileTopic
from tickbars.streaming.ingest import start_frame_ingestion, start_ingestion
from tickbars.streaming.runner import await_and_stop_queries
from tickbars.workspace import make_unique_path

# Products in the recorded feed that `frames_to_alert` subscribes to.
WATCHED_PRODUCTS = ("KORVU-USD", "ELUNT-USD")


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a new topic and return the published trade records.

    A message is published if it is a valid trade that its capture subscribed to and received within
    the 120-second capture window. Rows contain the ``message_id`` and the record's four fields;
    ``timestamp`` is the raw string from the exchange.
    """
    work_dir = make_unique_path(spark, "feed-to-topic")
    topic = FileTopic(f"{work_dir}/topic")
    messages = stream_table(spark, data_dir, "feed_messages")
    captures = read_table(spark, data_dir, "capture_runs")
    await_and_stop_queries(
        start_ingestion(messages, captures, topic, f"{work_dir}/checkpoint")
    )
    records = with_payload(topic.read(spark), WIRE_TRADE_SCHEMA)
    return records.select(F.col("record_offset").alias("message_id"), "payload.*")


def feed_to_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, candle aggregation and the price check in sequence, and return a summary.

    Returns a single row with ``trades_published``, ``candles_written``, ``max_price``,
    ``threshold`` and ``status``. Only finalized candles can trigger the alert.
    """
    work_dir = make_unique_path(spark, "feed-to-alert")
    report = run_feed_to_alert(
        stream_table(spark, data_dir, "feed_messages"),
        read_table(spark, data_dir, "capture_runs"),
        FileTopic(f"{work_dir}/topic"),
        f"{work_dir}/lake",
        f"{work_dir}/checkpoint",
    )
    return report.withColumnRenamed("candles", "candles_written").drop("message")


def _replay_frames(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    write_frames(read_table(spark, data_dir, "feed_messages"), folder)
    return stream_frames(spark, folder)


def frames_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as text frames, ingest all products' tickers, and return the topic records.

    ``record_offset`` is the zero-based index of the record's frame among all frames.
    """
    work_dir = make_unique_path(spark, "frames-to-topic")
    # Safe to collect: the product list doesn't grow with data volume.
    products = [row.symbol for row in read_table(spark, data_dir, "products").collect()]
    topic = FileTopic(f"{work_dir}/topic")
    frames = _replay_frames(spark, data_dir, f"{work_dir}/frames")
    await_and_stop_queries(
        start_frame_ingestion(frames, topic, f"{work_dir}/checkpoint", products)
    )
    return with_payload(topic.read(spark), WIRE_TRADE_SCHEMA).select(
        "record_offset", "payload.*"
    )


def frames_to_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as text frames through the full pipeline for two products' tickers.

    Returns the finalized candles, with open and close determined by arrival order. Every row also
    includes the lake's ``max_price`` and the alert ``status``.
    """
    work_dir = make_unique_path(spark, "frames-to-alert")
    topic = FileTopic(f"{work_dir}/topic")
    lake_path = f"{work_dir}/lake"
    frames = _replay_frames(spark, data_dir, f"{work_dir}/frames")
    report = run_frames_to_alert(
        frames, topic, lake_path, f"{work_dir}/state", products=WATCHED_PRODUCTS
    )
    alert_cols = {
        name: report.select(name).scalar() for name in ("max_price", "status")
    }
    return read_lake(spark, lake_path).withColumns(alert_cols)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail parsing or conversion, and return them with the reason.

    ``reason`` is ``malformed``, ``bad_price`` or ``bad_volume``. Heartbeats and other non-trade
    frames do not count as rejects.
    """
    quarantine_path = make_unique_path(spark, "feed-rejects")
    quarantine_messages(read_table(spark, data_dir, "feed_messages"), quarantine_path)
    return read_parquet(spark, quarantine_path, WIRE_REJECT_SCHEMA)


def capture_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each capture's messages by ingestion outcome.

    The ``messages`` total is broken down into ``outside_box``, ``malformed``, ``skipped``,
    ``bad_number``, ``unsubscribed`` and ``published``, so every message is accounted for.
    """
    return feed_audit.count_capture_outcomes(
        read_table(spark, data_dir, "feed_messages"),
        read_table(spark, data_dir, "capture_runs"),
    )


def capture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals during which each product's ticker was being captured.

    Overlapping captures are merged into one row with ``symbol``, ``listened_from``, ``listened_to``
    and ``captures``.
    """
    return feed_audit.compute_capture_coverage(
        read_table(spark, data_dir, "capture_runs")
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of each message type to detect schema drift.

    Returns one row per ``message_type`` and ``field`` with ``messages`` and ``null_values`` counts,
    and first-seen and last-seen timestamps.
    """
    return feed_audit.profile_fields(read_table(spark, data_dir, "feed_messages"))


def feed_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate exchange trades across captures and write them to a table.

    Trades are keyed by ``symbol`` and ``trade_id``. Values come from the first message for each
    key, and ``copies`` counts all messages with that key.
    """
    output_path = make_unique_path(spark, "distinct-trades")
    trades = feed_audit.deduplicate_trades(read_table(spark, data_dir, "feed_messages"))
    overwrite_table(trades, output_path)
    return read_parquet(spark, output_path, trades.schema)


def feed_missed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the trade IDs received by each capture.

    Each row contains the capture, the symbol, the ID range from ``first_missing`` to
    ``last_missing``, and the ``missed`` count.
    """
    return feed_audit.find_trade_id_gaps(read_table(spark, data_dir, "feed_messages"))


def quote_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's hourly bid-ask spread.

    Spreads are in basis points of the mid price. Quotes with a bid above the ask are counted as
    ``crossed`` and excluded from the spread metrics. Identical frames are deduplicated.
    """
    return tickers.compute_quote_spreads(read_table(spark, data_dir, "feed_messages"))


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's buy and sell order flow per minute.

    Rows contain counts and totals of taker buys and sells. ``buy_share`` is the buy fraction of the
    minute's volume, and ``day_buy_share`` is the cumulative buy fraction for the UTC day.
    """
    return tickers.compute_order_flow(read_table(spark, data_dir, "feed_messages"))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trades received per day, per month and overall.

    Each ``period`` has an exact ``messages`` count and an approximate ``distinct_trades`` count.
    The difference estimates the number of duplicates captured.
    """
    return sketches.estimate_distinct_trades(
        read_table(spark, data_dir, "feed_messages")
    )
