"""Batch and streaming I/O for Parquet tables with explicit schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.schemas import TABLE_SCHEMAS
from tickbars.sources.files import FileSystemPath, require_not_streaming_sink


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that requires no Spark tasks to evaluate."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def _create_strict_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return spark.read.schema(schema).option("ignoreCorruptFiles", "false")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read only the columns in ``schema`` from a file or directory, failing on unreadable files."""
    return _create_strict_reader(spark, schema).parquet(path).select(*schema.names)


def read_parquet_if_exists(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like ``read_parquet``, but return an empty DataFrame if the path does not exist."""
    if FileSystemPath(spark, path).exists():
        return read_parquet(spark, path, schema)
    return create_empty_df(spark, schema)


def get_partition_dirs(df: DataFrame, partition_col: str) -> list[str]:
    """Return the partition directory names for ``df``, given a date or small integer column."""
    return [
        f"{partition_col}={value}"
        for (value,) in df.select(partition_col).distinct().collect()
    ]


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, partition_dirs: Iterable[str]
) -> DataFrame:
    """Read the given partitions, if present. A filter would first list every file in the table."""
    existing_dirs = sorted(
        set(partition_dirs).intersection(FileSystemPath(spark, path).names())
    )
    if not existing_dirs:
        return create_empty_df(spark, schema)
    reader = _create_strict_reader(spark, schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{name}" for name in existing_dirs)).select(
        *schema.names
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a directory or single file as a stream. ``options`` may set ``maxFilesPerTrigger``."""
    if FileSystemPath(spark, path).is_file():
        # The file stream source only accepts directories and globs, so convert the path to a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def overwrite_table(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite a job's entire output table with ``df``."""
    _require_safe_overwrite(df, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_cols).parquet(path)


def _require_safe_overwrite(df: DataFrame, path: str) -> None:
    """Guard against mistyped paths: existing data must be a table with all columns of ``df``."""
    spark = df.sparkSession
    require_not_streaming_sink(spark, path)
    contents = FileSystemPath(spark, path).contents()
    for name in contents:
        if not name.startswith("part-") and "=" not in name:
            raise ValueError(f"{path} holds {name}, which is no output of a job")
    if contents and not set(df.columns) <= set(spark.read.parquet(path).columns):
        raise ValueError(f"{path} holds a table with other columns")


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table declared in ``schemas.TABLE_SCHEMAS`` from ``data_dir``."""
    return read_parquet(
        spark, get_table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table declared in ``schemas.TABLE_SCHEMAS`` from ``data_dir``."""
    return stream_parquet(
        spark, get_table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )
