"""Batch queries over the trade archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.jobs.lake import backfill
from tickbars.jobs.validation import validate_trades
from tickbars.operators import (
    bars,
    candles,
    clipping,
    execution,
    lateness,
    quality,
    sketches,
)
from tickbars.operators import range_bars as ranges
from tickbars.operators.wire import decode_trades, encode_trades
from tickbars.schemas import LONG, STRING, TRADE_SCHEMA, WIRE_TRADE_SCHEMA, schema
from tickbars.sources.lake import read_lake
from tickbars.sources.tables import read_parquet, read_table
from tickbars.sources.topic import FileTopic
from tickbars.workspace import make_unique_path


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def trades_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a new topic and return the raw records with their decoded fields.

    Trades are deduplicated before publishing. Each record is keyed by symbol, and its offset is the
    trade's ``seq``.
    """
    topic = FileTopic(make_unique_path(spark, "replayed-topic"))
    topic.publish(
        encode_trades(
            _read_trades(spark, data_dir).select(*TRADE_SCHEMA.names).distinct()
        )
    )
    raw_record = F.struct(
        *(F.col(name).cast("string").alias(name) for name in ("record_key", "value"))
    )
    return decode_trades(topic.read(spark).withColumn("raw", raw_record)).select(
        F.col("seq").alias("record_offset"), "raw.*", *WIRE_TRADE_SCHEMA.names
    )


def candles_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new lake with one-minute candles for the entire archive.

    Unlike the streaming job, this includes late trades and emits every candle.
    """
    lake_path = make_unique_path(spark, "backfill")
    backfill(_read_trades(spark, data_dir), lake_path)
    return read_lake(spark, lake_path)


def candles_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles with open and close in arrival order, flagging differences from event order.

    ``order_matters`` is true when the open or close differs between the two orderings.
    """
    return candles.build_arrival_order_candles(_read_trades(spark, data_dir))


def trade_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into valid and quarantined trades, and return the quarantined ones.

    ``reason`` is the first failed check, in this order: ``unknown_symbol``, ``not_online``,
    ``no_time``, ``bad_clock``, ``bad_price``, ``bad_volume``.
    """
    work_dir = make_unique_path(spark, "trade-validation")
    clean_path = f"{work_dir}/clean"
    quarantine_path = f"{work_dir}/quarantine"
    validate_trades(
        _read_trades(spark, data_dir),
        _read_products(spark, data_dir),
        clean_path,
        quarantine_path,
    )
    return read_parquet(
        spark, quarantine_path, schema(seq=LONG, symbol=STRING, reason=STRING)
    )


def watermark_delay_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data loss for each candidate watermark delay.

    Returns one row per ``delay_seconds``, from zero to 15 minutes, with ``lost_trades``,
    ``harmed_candles`` and the total number of ``trades``.
    """
    return lateness.compute_watermark_delay_costs(_read_trades(spark, data_dir))


def bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced more than 5 percent from the median of their five-minute window.

    These outliers distort highs and lows. Each row includes the window's ``median_price``. Windows
    with fewer than five trades for the symbol are skipped.
    """
    return quality.find_bad_ticks(_read_trades(spark, data_dir))


def average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume-weighted and time-weighted average prices.

    Returns ``trades``, ``volume``, ``vwap`` and ``twap`` per ``symbol`` and ``hour_start``.
    """
    return execution.average_prices(_read_trades(spark, data_dir))


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars of 100 trades.

    ``bar_no`` is a zero-based index over each symbol's full history. Only the last bar can have
    fewer trades.
    """
    return bars.tick_bars(_read_trades(spark, data_dir))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's daily trades into 50 bars of approximately equal volume.

    ``bar_no`` ranges from 0 to 49 within each ``trade_date``, with gaps where a single large trade
    spans multiple bars.
    """
    return bars.volume_bars(_read_trades(spark, data_dir))


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close when their price range reaches 0.5 percent.

    ``bar_no`` is a zero-based index per symbol. All bars are ``complete`` except possibly the last.
    """
    return ranges.build_range_bars(_read_trades(spark, data_dir))


def usd_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly turnover in USD.

    Other quote assets are converted at their latest USD trade price within the preceding ten
    minutes. Trades with no conversion rate are counted as ``unpriced``.
    """
    return execution.compute_usd_turnover(
        _read_trades(spark, data_dir), _read_products(spark, data_dir)
    )


def volume_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's daily volume into bands of ten price ticks.

    Each ``band`` has its lowest price, trade count, volume and daily ``volume_share``.
    """
    return execution.compute_volume_at_price(
        _read_trades(spark, data_dir), _read_products(spark, data_dir)
    )


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute markouts for buys and sells.

    For each ``symbol`` and ``side``, returns the number of trades after which the price ``rose`` or
    ``fell``, and the ``mean_ratio`` of the later price to the trade price.
    """
    return execution.compute_markouts(_read_trades(spark, data_dir))


def clipped_reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean prices after removing outliers by sigma clipping.

    Prices more than three standard deviations from the mean are removed until convergence. Each row
    reports the number of trades ``kept`` and the number of iterations that removed outliers.
    """
    return clipping.sigma_clip_prices(_read_trades(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each symbol's trade sizes.

    ``p50``, ``p90`` and ``p99`` have a relative rank error of at most 0.001. ``trades`` and
    ``max_volume`` are exact.
    """
    return sketches.estimate_size_quantiles(_read_trades(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of trade arrival lag, per hour and overall.

    Lags are in microseconds, and the overall row has a null ``hour_start``. ``over_two_minutes``
    counts trades that the watermark might drop as late.
    """
    return sketches.estimate_lag_quantiles(_read_trades(spark, data_dir))


def approx_busy_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the price levels that account for at least 0.1 percent of all trades.

    A level is a ``symbol`` and exact ``price``. Each row includes the level's ``trades`` and the
    overall ``total_trades``.
    """
    return sketches.find_frequent_price_levels(_read_trades(spark, data_dir))
