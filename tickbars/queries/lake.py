"""Maintenance and monitoring queries for the candle lake."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.jobs.lake import compact, merge_backfill, read_merged_lake
from tickbars.jobs.monitor import check_price_alert
from tickbars.jobs.validation import validate_candles
from tickbars.operators import alerts, candles, coverage, peaks, rules
from tickbars.schemas import STRING, TIMESTAMP, schema
from tickbars.sources.lake import write_lake
from tickbars.sources.tables import (
    read_parquet_if_exists,
    read_parquet,
    read_table,
    stream_table,
    get_table_path,
)
from tickbars.streaming.alerts import PRICE_CHECK_SCHEMA, start_lake_monitor
from tickbars.streaming.runner import await_and_stop_queries
from tickbars.workspace import make_unique_path, make_stream_paths


def _read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candle_lake")


def lake_price_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the highest price in the lake with the alert threshold.

    Returns a single row with ``max_price``, ``threshold``, ``status`` (``alert``, ``ok`` or
    ``no_data``) and ``message``.
    """
    return check_price_alert(spark, get_table_path(data_dir, "candle_lake")).drop(
        "candles"
    )


def stream_lake_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the lake as a stream with a running maximum price, so each file is read only once."""
    output_path, checkpoint = make_stream_paths(spark, "lake-monitor")
    await_and_stop_queries(
        start_lake_monitor(
            stream_table(spark, data_dir, "candle_lake"), output_path, checkpoint
        )
    )
    return read_parquet_if_exists(spark, output_path, PRICE_CHECK_SCHEMA).select(
        "candles", "max_price", "status"
    )


def lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake against the trade archive, counting missing and mismatched candles.

    Returns one row per ``symbol`` and ``trade_date``, previewing what a backfill would change.
    """
    rebuilt_candles = candles.candles(read_table(spark, data_dir, "trades"))
    return coverage.reconcile(rebuilt_candles, _read_lake(spark, data_dir))


def lake_backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert candles rebuilt from the trade archive into a copy of the lake.

    Returns the full merged lake. Each candle's ``origin`` is ``kept``, ``replaced`` or
    ``inserted``.
    """
    lake_copy_path = make_unique_path(spark, "merged-lake")
    write_lake(_read_lake(spark, data_dir), lake_copy_path)
    merge_backfill(read_table(spark, data_dir, "trades"), lake_copy_path)
    return read_merged_lake(spark, lake_copy_path)


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into a few files per date partition and return partition statistics.

    Statistics are read back from the compacted lake: ``candles``, ``symbols``, first and last start
    time, ``max_high`` and ``files``.
    """
    return compact(
        spark,
        get_table_path(data_dir, "candle_lake"),
        make_unique_path(spark, "compacted-lake"),
    )


def lake_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the lake into valid and quarantined candles, and return the quarantined ones.

    ``reason`` is the first failed check, in this order: ``no_symbol``, ``missing_value``,
    ``not_finite``, ``bad_price``, ``bad_range``, ``bad_volume``.
    """
    work_dir = make_unique_path(spark, "lake-validation")
    clean_path = f"{work_dir}/clean"
    quarantine_path = f"{work_dir}/quarantine"
    validate_candles(_read_lake(spark, data_dir), clean_path, quarantine_path)
    return read_parquet(
        spark,
        quarantine_path,
        schema(symbol=STRING, start_time=TIMESTAMP, reason=STRING),
    )


def lake_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's candles, for planning backfills.

    ``missing_minutes`` is the gap length, and ``outage_minutes`` counts the minutes in the gap for
    which no symbol has a candle.
    """
    return coverage.find_gaps(_read_lake(spark, data_dir))


def lake_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the last close across gaps of up to an hour.

    Returns the candles with a positive close, plus flat, zero-volume candles flagged ``is_filled``
    in the gaps between them.
    """
    return coverage.fill_gaps(_read_lake(spark, data_dir))


def lake_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the lake into 5-minute, 15-minute, hourly and daily candles.

    Each row is a candle with its ``width_minutes`` and the number of source ``minutes`` aggregated.
    """
    return candles.rollup(_read_lake(spark, data_dir))


def lake_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's lag behind the latest candle to detect stale feeds.

    ``state`` is ``fresh``, ``stale`` (``minutes_behind`` above five) or ``never``. Symbols that are
    not ``listed`` as products are also included.
    """
    return coverage.compute_freshness(
        _read_lake(spark, data_dir), read_table(spark, data_dir, "products")
    )


def threshold_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each symbol's price exceeded the alert threshold.

    Returns one row per run of consecutive candles above the threshold, with its start and end, its
    ``peak`` and whether it is ``ongoing``.
    """
    return alerts.find_threshold_episodes(_read_lake(spark, data_dir))


def rule_first_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first candle that triggers each user's alert rule.

    Each rule's ``status`` is ``invalid``, ``quiet`` or ``triggered``. Triggered rules also have
    ``triggered_at`` and ``trigger_price``.
    """
    user_rules = read_table(spark, data_dir, "alert_rules")
    return rules.first_candle_triggers(user_rules, _read_lake(spark, data_dir))


def volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes whose absolute return exceeds four times the preceding hour's baseline.

    Each row compares ``log_return`` with ``baseline``, the root mean square of a ``history`` of at
    least 20 returns.
    """
    return alerts.detect_volatility_spikes(_read_lake(spark, data_dir))


def volume_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes whose volume exceeds ten times the preceding hour's median.

    Rows contain ``volume``, the median (``usual_volume``) and their ``ratio``. The preceding hour
    must have at least 20 candles.
    """
    return alerts.detect_volume_spikes(_read_lake(spark, data_dir))


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each new all-time high along with the previous high.

    A symbol's first candle counts as a new high with no ``previous_high``. Ties do not count.
    """
    return peaks.find_record_highs(_read_lake(spark, data_dir))
