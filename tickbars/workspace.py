"""Storage for intermediate results in the shared directory set by ``spark.checkpoint.dir``.

The directory survives executor loss, so a node failure only requires retrying its running tasks.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickbars.session import is_local
from tickbars.sources.files import FileSystemPath

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tickbars-")
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def make_stream_paths(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Return unique output and checkpoint paths for a streaming query."""
    base_dir = make_unique_path(spark, prefix)
    return f"{base_dir}/output", f"{base_dir}/checkpoint"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back to truncate its lineage.

    ``DataFrame.checkpoint`` would keep Catalyst's size estimate, whose error compounds in loops. A
    Parquet table has a known size, so downstream joins can tell whether it is safe to broadcast.
    """
    spark = df.sparkSession
    table = make_unique_path(spark, "intermediate")
    df.write.parquet(table)
    _scoped_tables.get([]).append(table)
    return spark.read.schema(df.schema).parquet(table)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` wrote inside the block.

    DataFrames built in the block must therefore be written or collected before it exits.
    """
    tables: list[str] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            FileSystemPath(spark, table).remove()
