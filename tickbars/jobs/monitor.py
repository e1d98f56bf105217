"""Price alert checks on a lake, run standalone or as the final stage of the feed pipeline."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.defaults import (
    ALERT_THRESHOLD,
    CANDLE_WIDTH,
    CAPTURE_DURATION,
    CHANNELS,
    PRODUCTS,
    WATERMARK_DELAY,
)
from tickbars.operators.alerts import price_alert
from tickbars.operators.wire import decode_trades
from tickbars.sources.lake import read_lake, read_lake_since
from tickbars.sources.topic import Topic
from tickbars.streaming.candles import start_candles
from tickbars.streaming.ingest import start_frame_ingestion, start_ingestion
from tickbars.streaming.runner import await_and_stop_queries


def check_price_alert(
    spark: SparkSession,
    lake: str,
    threshold: float = ALERT_THRESHOLD,
    since: date | None = None,
) -> DataFrame:
    """Return one row with the lake's ``candles`` count and the alert status for its maximum price.

    An alert over the full history never clears. Use ``since`` to exclude earlier UTC dates.
    """
    candles = (
        read_lake(spark, lake) if since is None else read_lake_since(spark, lake, since)
    )
    return price_alert(candles, threshold)


@dataclass(frozen=True)
class RunSettings:
    """Settings for a feed-to-alert pipeline run.

    Ingestion may use half of ``time_limit`` and the candle stream gets the remainder; the alert
    check runs even if time runs out. ``topic_options`` can limit the candle stream's micro-batch
    size, for example with ``maxOffsetsPerTrigger``.
    """

    threshold: float = ALERT_THRESHOLD
    width: timedelta = CANDLE_WIDTH
    delay: timedelta = WATERMARK_DELAY
    arrival_order: bool = False
    time_limit: timedelta | None = None
    topic_options: Mapping[str, str] = field(default_factory=dict)


def run_feed_to_alert(
    messages: DataFrame,
    captures: DataFrame,
    topic: Topic,
    lake: str,
    checkpoint: str,
    settings: RunSettings = RunSettings(),
    capture_duration: timedelta = CAPTURE_DURATION,
) -> DataFrame:
    """Ingest a message stream, aggregate the topic into candles, then check the price alert.

    Stages process data incrementally from the last run, and any stage failure aborts the job.
    Returns the ``check_price_alert`` row with the topic's trade count as the first column.
    """
    ingest_query = start_ingestion(
        messages, captures, topic, f"{checkpoint}/ingest", capture_duration
    )
    return _run_pipeline_stages(
        messages.sparkSession, ingest_query, topic, lake, checkpoint, settings
    )


def run_frames_to_alert(
    frames: DataFrame,
    topic: Topic,
    lake: str,
    checkpoint: str,
    settings: RunSettings = RunSettings(arrival_order=True),
    products: Sequence[str] = PRODUCTS,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Like ``run_feed_to_alert``, but ingest ``stream_frames`` output for a single subscription."""
    ingest_query = start_frame_ingestion(
        frames, topic, f"{checkpoint}/ingest", products, channels
    )
    return _run_pipeline_stages(
        frames.sparkSession, ingest_query, topic, lake, checkpoint, settings
    )


def _run_pipeline_stages(
    spark: SparkSession,
    ingest_query: StreamingQuery,
    topic: Topic,
    lake: str,
    checkpoint: str,
    settings: RunSettings,
) -> DataFrame:
    limit = settings.time_limit
    start_time = time.monotonic()
    await_and_stop_queries(ingest_query, time_limit=limit and limit / 2)
    candle_query = start_candles(
        decode_trades(topic.stream(spark, **settings.topic_options)),
        lake,
        f"{checkpoint}/candles",
        settings.width,
        settings.delay,
        arrival_order=settings.arrival_order,
    )
    await_and_stop_queries(
        candle_query,
        time_limit=limit and limit - timedelta(seconds=time.monotonic() - start_time),
    )
    published_count = (
        topic.read(spark).agg(F.count("*")).scalar().alias("trades_published")
    )
    return check_price_alert(spark, lake, settings.threshold).select(
        published_count, "*"
    )
