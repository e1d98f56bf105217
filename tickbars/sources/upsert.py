"""Crash-safe upserts into partitioned Parquet tables.

Only affected partitions are read and rewritten. Spark overwrites a partition by deleting it and
then moving in the new files, so a crash between those steps would lose its unchanged rows. Merged
partitions are therefore fully staged first, and the next upsert starts by publishing any complete
but unpublished staging directory. Concurrent writers to the same table are not supported.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickbars.sources.files import (
    FileSystemPath,
    require_not_streaming_sink,
    require_partitioned_by,
)
from tickbars.sources.tables import get_partition_dirs, read_parquet, read_partitions

# Table readers ignore directories whose names start with an underscore.
_STAGING_DIR = "_staging"
_COMPLETE = "_COMPLETE"
_PUBLISHED = "_PUBLISHED"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def upsert(
    updates_df: DataFrame, path: str, partition: str, merge_fn: MergeFunction
) -> None:
    """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

    ``updates_df`` must match the table's schema. An interrupted upsert may already have been
    applied when it is retried, so ``merge_fn`` must be idempotent.
    """
    spark = updates_df.sparkSession
    table = FileSystemPath(spark, path)
    require_not_streaming_sink(spark, path)
    require_partitioned_by(table, partition)
    for name in (table / _STAGING_DIR).names():
        _publish(
            spark, table / _STAGING_DIR / name, table, updates_df.schema, partition
        )

    stage = table / _STAGING_DIR / uuid.uuid4().hex
    updates_df.persist()
    try:
        affected_partitions = get_partition_dirs(updates_df, partition)
        if not affected_partitions:
            return
        existing_df = read_partitions(
            spark, path, updates_df.schema, affected_partitions
        )
        merged_df = merge_fn(existing_df, updates_df).select(*updates_df.columns)
        merged_df.hint("rebalance", partition).write.partitionBy(partition).parquet(
            str(stage)
        )
    finally:
        updates_df.unpersist()
    (stage / _COMPLETE).touch()
    _publish(spark, stage, table, updates_df.schema, partition)
    # Delete the marker first so a partially deleted staging directory is never treated as complete.
    (stage / _COMPLETE).remove()
    stage.remove()


def _publish(
    spark: SparkSession,
    stage: FileSystemPath,
    table: FileSystemPath,
    schema: StructType,
    partition: str,
) -> None:
    """Overwrite the matching table partitions with staged data if complete and unpublished."""
    if not (stage / _COMPLETE).exists() or (stage / _PUBLISHED).exists():
        return
    writer = read_parquet(spark, str(stage), schema).write.partitionBy(partition)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        str(table)
    )
    (stage / _PUBLISHED).touch()
