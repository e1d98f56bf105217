"""The trade topic, backed by Kafka or by a Parquet directory when no broker is available.

Both implementations use DataFrames with ``schemas.TOPIC_RECORD_SCHEMA``. A topic has two lanes:
trades and dead letters. Streams route records by the ``lane`` column, so they can populate both in
a single write and parse their input only once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.schemas import TOPIC_RECORD_SCHEMA, STRING, schema
from tickbars.sources.files import FileSystemPath, require_not_streaming_sink
from tickbars.sources.tables import create_empty_df, read_parquet, stream_parquet

TRADES_LANE = "trades"
REJECTS_LANE = "rejects"

_STORED_RECORD_SCHEMA = schema(*TOPIC_RECORD_SCHEMA, lane=STRING)
_KAFKA_SCHEME = "kafka://"

# Kafka offsets are per partition, so the low bits of `record_offset` encode the partition ID.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class FileTopic:
    """A Parquet-backed topic, partitioned by lane. Streaming writes are exactly-once."""

    path: str

    @property
    def folders(self) -> list[str]:
        """The output directories for streaming writes."""
        return [self.path]

    def read(self, spark: SparkSession, lane: str = TRADES_LANE) -> DataFrame:
        """Read all records in the given lane."""
        return self._of_lane(
            read_parquet(spark, self.path, _STORED_RECORD_SCHEMA), lane
        )

    def stream(self, spark: SparkSession, **options: str) -> DataFrame:
        """Stream trade records, starting from the earliest."""
        records = stream_parquet(spark, self.path, _STORED_RECORD_SCHEMA, **options)
        return self._of_lane(records, TRADES_LANE)

    def publish(self, records: DataFrame) -> None:
        """Append trade records, defaulting ``appended_at`` to the current timestamp."""
        require_not_streaming_sink(records.sparkSession, self.path)
        empty_df = create_empty_df(records.sparkSession, TOPIC_RECORD_SCHEMA)
        aligned_records = empty_df.unionByName(records, allowMissingColumns=True)
        timestamped_records = aligned_records.withColumn(
            "appended_at", F.coalesce("appended_at", F.now())
        )
        lane_path = f"{self.path}/lane={TRADES_LANE}"
        timestamped_records.select(*TOPIC_RECORD_SCHEMA.names).write.mode(
            "append"
        ).parquet(lane_path)

    def deliver(self, records: DataFrame, delivery_id: int) -> None:
        """Idempotently append a micro-batch to its lanes, tagged with ``delivery_id``.

        Readers track files by name, so a retried batch must not write new files. Files are staged
        once and then moved into place; a retry only moves the remaining ones.
        """
        require_not_streaming_sink(records.sparkSession, self.path)
        topic_dir = FileSystemPath(records.sparkSession, self.path)
        staging_dir = topic_dir / "_deliveries" / str(delivery_id)
        if not (staging_dir / "_COMPLETE").exists():
            tagged_records = records.withColumn("delivery", F.lit(delivery_id)).select(
                *_STORED_RECORD_SCHEMA.names
            )
            writer = tagged_records.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("lane").parquet(str(staging_dir))
            (staging_dir / "_COMPLETE").touch()
        for lane_dir in staging_dir.contents():
            (topic_dir / lane_dir).make_folder()
            for file_name in (staging_dir / lane_dir).contents():
                (staging_dir / f"{lane_dir}/{file_name}").move_to(
                    topic_dir / f"{lane_dir}/{file_name}"
                )

    @staticmethod
    def _of_lane(records: DataFrame, lane: str) -> DataFrame:
        # Files from other producers have no lane column and are treated as trades.
        lane_records = records.filter(F.coalesce("lane", F.lit(TRADES_LANE)) == lane)
        return lane_records.select(*TOPIC_RECORD_SCHEMA.names)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with the dead-letter topic ``<name>.rejects``. Writes are at-least-once.

    Requires Spark's Kafka connector on the classpath, or a ``connector`` with the same options.
    """

    servers: str
    name: str
    connector: str = "kafka"

    @property
    def folders(self) -> list[str]:
        """Always empty, since a broker accepts writes from any number of streams."""
        return []

    def read(self, spark: SparkSession, lane: str = TRADES_LANE) -> DataFrame:
        """Read all records in the given lane."""
        reader = spark.read.format(self.connector).options(**self.source_options(lane))
        return self.from_kafka(reader.load())

    def stream(self, spark: SparkSession, **options: str) -> DataFrame:
        """Stream trade records. ``options`` may set ``maxOffsetsPerTrigger``."""
        merged_options = {**self.source_options(TRADES_LANE), **options}
        return self.from_kafka(
            spark.readStream.format(self.connector).options(**merged_options).load()
        )

    def publish(self, records: DataFrame) -> None:
        """Append trade records."""
        self._send(self.to_kafka(records, F.lit(TRADES_LANE)))

    def deliver(self, records: DataFrame, delivery_id: int) -> None:
        """Append a micro-batch to its lanes. ``delivery_id`` is not stored in Kafka."""
        self._send(self.to_kafka(records, F.col("lane")))

    def source_options(self, lane: str) -> dict[str, str]:
        """Return the connector options for reading a lane from its earliest offset."""
        subscription = {
            "subscribe": self._topic_of(lane),
            "startingOffsets": "earliest",
        }
        return {**self._connection(), **subscription}

    def to_kafka(self, records: DataFrame, lane: Column) -> DataFrame:
        """Convert records to the Kafka sink schema. The broker assigns the offsets."""
        topic = F.when(lane == REJECTS_LANE, self._topic_of(REJECTS_LANE)).otherwise(
            self.name
        )
        return records.select(
            topic.alias("topic"), F.col("record_key").alias("key"), "value"
        )

    @staticmethod
    def from_kafka(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to records whose offsets are unique across partitions."""
        offset = F.shiftleft(F.col("offset").cast("long"), _PARTITION_BITS) + F.col(
            "partition"
        )
        columns = (offset, "key", "value", "timestamp", F.lit(None).cast("int"))
        return kafka_df.select(*columns).toDF(*TOPIC_RECORD_SCHEMA.names)

    def _send(self, kafka_df: DataFrame) -> None:
        kafka_df.write.format(self.connector).options(**self._connection()).mode(
            "append"
        ).save()

    def _topic_of(self, lane: str) -> str:
        return self.name if lane == TRADES_LANE else f"{self.name}.{lane}"

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers}


Topic = FileTopic | KafkaTopic


def resolve_topic(location: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, else a ``FileTopic``."""
    if not location.startswith(_KAFKA_SCHEME):
        return FileTopic(location)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, got {location}")
    return KafkaTopic(servers, name)
