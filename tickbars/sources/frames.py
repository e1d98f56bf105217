"""Read and write captured socket frames as text files, one frame per line.

Arrival order is defined by file name, then line number. Listeners should name each file with a
timestamp or a zero-padded sequence number.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.plans.joins import lookup_join
from tickbars.session import get_shuffle_partitions
from tickbars.sources.files import FileSystemPath
from tickbars.workspace import materialize

# Spark splits large files into blocks, each read sequentially by a single task.
_BLOCK_KEY_COLUMNS = ["file", "block"]


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Read all frames as ``message_id``, ``received_at`` and ``value``."""
    # Unlike a micro-batch, a batch scan may be split differently each time it is planned.
    return _assign_ids_to_lines(
        materialize(_with_line_numbers(_with_file_metadata(spark.read.text(path)))), 0
    )[0]


def stream_frames(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream frames from a directory. Use ``assign_message_ids`` to add IDs to each micro-batch."""
    return _with_file_metadata(spark.readStream.options(**options).text(path))


def assign_message_ids(frames: DataFrame, start_id: int = 0) -> tuple[DataFrame, int]:
    """Assign IDs from ``start_id`` in arrival order, and return the messages and next unused ID.

    Only one count per block is shuffled. ``received_at`` is the source file's modification time.
    """
    return _assign_ids_to_lines(_with_line_numbers(frames), start_id)


def _with_line_numbers(frames: DataFrame) -> DataFrame:
    """Add a ``line`` number that is consecutive within each block."""
    return frames.withColumn("line", F.monotonically_increasing_id())


def _assign_ids_to_lines(lines: DataFrame, start_id: int) -> tuple[DataFrame, int]:
    block_counts = lines.groupBy(*_BLOCK_KEY_COLUMNS).agg(
        F.min("line").alias("line"), F.count("*").alias("lines")
    )
    end_id = start_id + F.sum("lines").over(Window.orderBy(*_BLOCK_KEY_COLUMNS))
    id_offset = end_id - F.col("lines") - F.col("line")
    block_offsets = materialize(
        block_counts.select(
            *_BLOCK_KEY_COLUMNS, id_offset.alias("shift"), end_id.alias("end")
        )
    )
    messages = lookup_join(
        lines, block_offsets, _BLOCK_KEY_COLUMNS, spread="line"
    ).select(
        (F.col("line") + F.col("shift")).alias("message_id"), "received_at", "value"
    )
    return messages, block_offsets.agg(F.max("end")).first()[0] or start_id


def write_frames(messages: DataFrame, path: str) -> None:
    """Write a recorded feed to a new directory in the listener's format, for replay.

    Frames are ordered by ``message_id`` across files. Line breaks are replaced with spaces, and
    null values are dropped.
    """
    spark = messages.sparkSession
    sorted_messages = (
        messages.filter(F.col("value").isNotNull())
        .select("message_id", F.regexp_replace("value", "[\r\n]", " ").alias("value"))
        .repartitionByRange(get_shuffle_partitions(spark), "message_id")
        .sortWithinPartitions("message_id")
    )
    sorted_messages.select("value").write.text(path)
    # A rate-limited file stream processes the oldest files first.
    FileSystemPath(spark, path).date_files_by_name()


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        "value",
    )
