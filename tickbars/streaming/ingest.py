"""Publish the captured feed to the trade topic and decode topic records into typed trades.

Messages that fail parsing or conversion go to the topic's dead-letter queue with a failure reason,
without stopping the stream. In a file-based topic, a record's offset is its ``message_id``, its
append time is the time its message was received, and its ``delivery`` is the ID of the batch that
published it.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.defaults import CAPTURE_DURATION, CHANNELS, PRODUCTS
from tickbars.operators.feed import is_subscribed, classify_messages, parse_messages
from tickbars.operators.wire import decode_trades, reject_value, trade_key, trade_value
from tickbars.schemas import LONG, schema
from tickbars.sources.files import FileSystemPath
from tickbars.sources.frames import assign_message_ids
from tickbars.sources.topic import REJECTS_LANE, TRADES_LANE, Topic
from tickbars.streaming.batches import load_state, save_state
from tickbars.streaming.runner import start_append_stream, start_foreach_batch

_FRAME_COUNT_SCHEMA = schema(id=LONG)


def start_ingestion(
    messages: DataFrame,
    captures: DataFrame,
    topic: Topic,
    checkpoint: str,
    capture_duration: timedelta = CAPTURE_DURATION,
) -> StreamingQuery:
    """Publish the trades that each capture subscribed to and received within ``capture_duration``.

    The query is always bounded. It only sees the captures that exist at startup, so it would skip
    messages from later captures if it kept running.
    """

    def build_records(batch: DataFrame, _batch_id: int) -> DataFrame:
        return _build_topic_records(
            classify_messages(batch, captures, capture_duration),
            F.col("outcome") == "published",
        )

    return _start_publishing(messages, build_records, topic, checkpoint, bounded=True)


def start_frame_ingestion(
    frames: DataFrame,
    topic: Topic,
    checkpoint: str,
    products: Sequence[str] = PRODUCTS,
    channels: Sequence[str] = CHANNELS,
    bounded: bool = True,
) -> StreamingQuery:
    """Publish the trades from a ``stream_frames`` stream that match a fixed subscription.

    Frames get sequential IDs from 0 in arrival order, across files, batches and restarts.
    """
    subscription = (
        F.lit(list(names)).cast("array<string>") for names in (products, channels)
    )
    should_publish = F.col("is_trade") & is_subscribed(*subscription)

    def build_records(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        (first_id,) = load_state(
            spark, checkpoint, _FRAME_COUNT_SCHEMA, batch_id
        ).first() or (0,)
        messages, next_id = assign_message_ids(batch, first_id)
        save_state(
            spark.range(next_id, next_id + 1, numPartitions=1), checkpoint, batch_id
        )
        return _build_topic_records(parse_messages(messages), should_publish)

    return _start_publishing(frames, build_records, topic, checkpoint, bounded)


def _start_publishing(
    source: DataFrame,
    build_records: Callable[[DataFrame, int], DataFrame],
    topic: Topic,
    checkpoint: str,
    bounded: bool,
) -> StreamingQuery:
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        topic.deliver(build_records(batch, batch_id), batch_id)

    # Create the directories up front, since consumers may start before the first batch is published.
    for directory in topic.folders:
        FileSystemPath(source.sparkSession, directory).make_folder()
    return start_foreach_batch(
        source, publish_batch, checkpoint, bounded, topic.folders
    )


def _build_topic_records(
    parsed_messages: DataFrame, should_publish: Column
) -> DataFrame:
    is_rejected = F.col("reason").isNotNull()
    return parsed_messages.filter(is_rejected | should_publish).select(
        F.col("message_id").alias("record_offset"),
        trade_key().alias("record_key"),
        F.when(is_rejected, reject_value()).otherwise(trade_value()).alias("value"),
        F.col("received_at").alias("appended_at"),
        F.when(is_rejected, REJECTS_LANE).otherwise(TRADES_LANE).alias("lane"),
    )


def start_decoding(
    records: DataFrame, table: str, checkpoint: str, bounded: bool = True
) -> StreamingQuery:
    """Append every topic record to a table of typed trades, decoding malformed records as nulls.

    A trade's ``received_at`` is the time its record was appended to the topic.
    """
    trades = decode_trades(records).withColumnRenamed("appended_at", "received_at")
    return start_append_stream(trades, table, checkpoint, bounded)
