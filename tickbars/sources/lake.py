"""Read and write the candle lake, a directory of Parquet files.

Streaming output is unpartitioned, since every state partition would otherwise write a separate
file for every date. Batch jobs, including compaction, partition their output by UTC date.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tickbars.functions.times import HOUR, period_index, utc_date
from tickbars.schemas import CANDLE_SCHEMA, DATE, schema
from tickbars.sources.tables import read_parquet_if_exists, overwrite_table

DATE_PARTITION = "trade_date"
HOUR_PARTITION = "trade_hour"


def with_date_partition(candles: DataFrame) -> DataFrame:
    """Add the partition column, the UTC date of ``start_time``."""
    return candles.withColumn(DATE_PARTITION, utc_date("start_time"))


def hour_partition(timestamp_col: str) -> Column:
    """Return a UTC hour partition column (``2025-01-01T09``) for tables accessed in every batch."""
    hour = F.pmod(period_index(timestamp_col, HOUR), F.lit(24)).cast("string")
    day = utc_date(timestamp_col).cast("string")
    return F.concat_ws("T", day, F.lpad(hour, 2, "0")).alias(HOUR_PARTITION)


def read_lake(spark: SparkSession, path: str, **extra_columns: DataType) -> DataFrame:
    """Read all candles from an unpartitioned or date-partitioned lake.

    A missing or empty lake returns an empty DataFrame. An unreadable file fails the query, since
    skipping it could cause a monitor to miss an alert.
    """
    return read_parquet_if_exists(spark, path, schema(*CANDLE_SCHEMA, **extra_columns))


def read_lake_since(spark: SparkSession, path: str, start_date: date) -> DataFrame:
    """Read candles on or after ``start_date`` (UTC), pruning earlier partitions."""
    partition_date = F.col(DATE_PARTITION)
    return (
        read_lake(spark, path, **{DATE_PARTITION: DATE})
        .filter(partition_date.isNull() | (partition_date >= start_date))
        .filter(F.col("start_time") >= datetime.combine(start_date, time.min, UTC))
        .drop(DATE_PARTITION)
    )


def write_lake(candles: DataFrame, path: str) -> None:
    """Overwrite a lake with the given candles, keeping the file count per date low.

    Rebalancing coalesces small date partitions and splits skewed ones across tasks. Files are
    sorted by symbol and time to enable data skipping with Parquet statistics.
    """
    sorted_candles = (
        with_date_partition(candles)
        .hint("rebalance", DATE_PARTITION)
        .sortWithinPartitions(DATE_PARTITION, "symbol", "start_time")
    )
    overwrite_table(sorted_candles, path, DATE_PARTITION)
