"""Replay a recorded table as a stream, preserving its original delivery boundaries."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.sources.files import FileSystemPath
from tickbars.sources.tables import stream_parquet
from tickbars.workspace import make_unique_path

_DELIVERY_PARTITION = "parcel"

# A delivery usually spans only a few files. Small row groups let all tasks read it in parallel.
_SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.row.count.limit": "50000"}


class TableReplay:
    """Replay a table with a ``delivery`` column through ``stream``, one delivery at a time.

    Each iteration publishes the next delivery and yields its ID. Which rows are dropped as late
    depends on micro-batch boundaries, so one bounded run per delivery reproduces past results.
    """

    def __init__(self, recorded: DataFrame):
        spark = recorded.sparkSession
        replay_dir = FileSystemPath(spark, make_unique_path(spark, "replay"))
        self._waiting = replay_dir / "waiting"
        self._inbox = replay_dir / "inbox"
        deliveries = recorded.withColumn(_DELIVERY_PARTITION, F.col("delivery"))
        deliveries.write.options(**_SPLITTABLE_PARQUET_OPTIONS).partitionBy(
            _DELIVERY_PARTITION
        ).parquet(str(self._waiting))
        self._inbox.make_folder()
        self.stream = stream_parquet(
            spark, str(self._inbox), recorded.schema, recursiveFileLookup="true"
        )

    def __iter__(self) -> Iterator[int]:
        prefix = f"{_DELIVERY_PARTITION}="
        partition_dirs = (
            name for name in self._waiting.names() if name.startswith(prefix)
        )
        for delivery_id in sorted(
            int(name.removeprefix(prefix)) for name in partition_dirs
        ):
            (self._waiting / f"{prefix}{delivery_id}").move_to(
                self._inbox / str(delivery_id)
            )
            yield delivery_id
