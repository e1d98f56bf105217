"""Backfill, late-data correction and compaction jobs for candle lakes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.defaults import CANDLE_WIDTH, WATERMARK_DELAY
from tickbars.functions.numbers import finite_or_null
from tickbars.operators.candles import candles
from tickbars.operators.lateness import build_corrected_candles
from tickbars.plans.joins import null_safe_join_condition
from tickbars.schemas import CANDLE_SCHEMA, DATE, STRING, schema
from tickbars.sources.files import require_disjoint_paths
from tickbars.sources.lake import (
    DATE_PARTITION,
    read_lake,
    with_date_partition,
    write_lake,
)
from tickbars.sources.tables import read_parquet
from tickbars.sources.upsert import upsert
from tickbars.workspace import materialize


def backfill(trades: DataFrame, lake: str, width: timedelta = CANDLE_WIDTH) -> None:
    """Overwrite a lake with all candles for the trades. Unlike streaming, no watermark applies."""
    write_lake(candles(trades, width), lake)


def merge_backfill(
    trades: DataFrame, lake: str, width: timedelta = CANDLE_WIDTH
) -> None:
    """Rebuild all candles from the trades and upsert them into a lake."""
    merge_into_lake(candles(trades, width), lake)


def correct_late(
    delivered_trades: DataFrame,
    lake: str,
    width: timedelta = CANDLE_WIDTH,
    delay: timedelta = WATERMARK_DELAY,
) -> None:
    """Rebuild and upsert only the candles for which the stream dropped late trades."""
    merge_into_lake(build_corrected_candles(delivered_trades, width, delay), lake)


def merge_into_lake(rebuilt: DataFrame, lake: str) -> None:
    """Upsert candles into a date-partitioned lake.

    A rebuilt candle overwrites the entire matching row, and its ``origin`` records whether it was
    ``replaced`` or ``inserted``. An interrupted merge is safe to rerun.
    """
    updates = rebuilt.select(*CANDLE_SCHEMA.names, F.lit("inserted").alias("origin"))
    upsert(with_date_partition(updates), lake, DATE_PARTITION, _upsert_candles)


def _upsert_candles(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    is_rebuilt = rebuilt["start_time"].isNotNull()
    is_stored = stored["start_time"].isNotNull()
    origin = F.when(is_rebuilt & is_stored, "replaced").otherwise(
        F.coalesce(rebuilt["origin"], stored["origin"])
    )
    merged_cols = (
        F.when(is_rebuilt, rebuilt[name]).otherwise(stored[name]).alias(name)
        for name in (*CANDLE_SCHEMA.names, DATE_PARTITION)
    )
    joined = stored.join(
        rebuilt,
        null_safe_join_condition(stored, rebuilt, ["symbol", "start_time"]),
        "full",
    )
    return joined.select(*merged_cols, origin.alias("origin"))


def read_merged_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Read a lake with its ``origin`` column, which is ``kept`` for candles never upserted."""
    return read_lake(spark, lake, origin=STRING).fillna({"origin": "kept"})


def compact(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Compact a lake into a few files per date at ``target`` and return its partition statistics.

    The source is not modified. Raises ``RuntimeError`` if the row counts differ.
    """
    require_disjoint_paths(spark, source, target)
    source_df = read_parquet(spark, source, CANDLE_SCHEMA)
    write_lake(source_df, target)
    stats = materialize(summarize_date_partitions(spark, target))
    expected, (written,) = (
        source_df.count(),
        stats.agg(F.zeroifnull(F.sum("candles"))).first(),
    )
    if written != expected:
        raise RuntimeError(
            f"{target} holds {written} candles where {source} holds {expected}"
        )
    return stats


def summarize_date_partitions(spark: SparkSession, lake: str) -> DataFrame:
    """Return summary statistics for each date partition of a lake."""
    lake_df = spark.read.schema(
        schema(*CANDLE_SCHEMA, **{DATE_PARTITION: DATE})
    ).parquet(lake)
    return lake_df.groupBy(DATE_PARTITION).agg(
        F.count("*").alias("candles"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.max(finite_or_null("high")).alias("max_high"),
        F.count_distinct("_metadata.file_path").alias("files"),
    )
