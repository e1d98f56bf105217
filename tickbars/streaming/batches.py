"""Idempotent output and state storage for ``foreachBatch`` jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.schemas import LONG, schema
from tickbars.sources.tables import (
    create_empty_df,
    read_parquet_if_exists,
    read_parquet,
    read_partitions,
)

_BATCH_PARTITION = "batch_id"


def with_delivery(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Default the ``delivery`` column to ``batch_id`` where it is missing or null."""
    source_delivery = (
        F.col("delivery") if "delivery" in batch_df.columns else F.lit(None)
    )
    return batch_df.withColumn(
        "delivery", F.coalesce(source_delivery, F.lit(batch_id)).cast("int")
    )


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write ``df`` to this batch's partition, overwriting any previous attempt."""
    df.write.mode("overwrite").parquet(f"{table_path}/{_BATCH_PARTITION}={batch_id}")


def append_partitioned_batch(
    df: DataFrame, partition_col: str, sort_col: str, table_path: str, batch_id: int
) -> None:
    """Like ``append_batch``, but partition first by ``partition_col``, the readers' lookup key.

    Rebalancing makes the file count depend on partition size rather than task count. Files are
    sorted by ``sort_col`` to enable data skipping with Parquet statistics.
    """
    sorted_df = (
        df.withColumn(_BATCH_PARTITION, F.lit(batch_id))
        .hint("rebalance", partition_col)
        .sortWithinPartitions(partition_col, _BATCH_PARTITION, sort_col)
    )
    writer = sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(partition_col, _BATCH_PARTITION).parquet(table_path)


def read_batch(
    spark: SparkSession, table_path: str, table_schema: StructType, batch_id: int
) -> DataFrame:
    """Read the rows written by the given batch."""
    return read_parquet(
        spark, f"{table_path}/{_BATCH_PARTITION}={batch_id}", table_schema
    )


def read_previous_batches(
    spark: SparkSession,
    table_path: str,
    table_schema: StructType,
    batch_id: int,
    partition_dirs: Iterable[str] | None = None,
) -> DataFrame:
    """Read the rows written before ``batch_id``, optionally restricted to ``partition_dirs``."""
    schema_with_batch_id = schema(*table_schema, **{_BATCH_PARTITION: LONG})
    if partition_dirs is None:
        existing_df = read_parquet_if_exists(spark, table_path, schema_with_batch_id)
    else:
        existing_df = read_partitions(
            spark, table_path, schema_with_batch_id, partition_dirs
        )
    return existing_df.filter(F.col(_BATCH_PARTITION) < batch_id).drop(_BATCH_PARTITION)


def load_state(
    spark: SparkSession, checkpoint: str, state_schema: StructType, batch_id: int
) -> DataFrame:
    """Load the state saved by the previous batch, or an empty DataFrame for the first batch."""
    if batch_id == 0:
        return create_empty_df(spark, state_schema)
    return read_parquet(spark, _get_state_dir(checkpoint, batch_id - 1), state_schema)


def save_state(state_df: DataFrame, checkpoint: str, batch_id: int) -> DataFrame:
    """Save the state for the next batch and return a DataFrame backed by the saved files."""
    state_dir = _get_state_dir(checkpoint, batch_id)
    state_df.write.mode("overwrite").parquet(state_dir)
    return read_parquet(state_df.sparkSession, state_dir, state_df.schema)


def _get_state_dir(checkpoint: str, batch_id: int) -> str:
    # Alternate between two directories so a batch never overwrites its input and can be replayed.
    return f"{checkpoint}/carried/{batch_id % 2}"
