"""Tests for the Kafka jobs, using a fake data source with the connector's columns and options.

The fake stores topic records in a local directory, whose path is passed as the broker address.
"""

import sys
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import datasource

from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    timestamp_at,
    frame,
    rows,
    trade,
)
from tickbars.jobs.monitor import run_feed_to_alert
from tickbars.operators.wire import decode_rejects, decode_trades, encode_trades
from tickbars.schemas import TRADE_SCHEMA
from tickbars.session import session_setting
from tickbars.sources.tables import read_table, stream_table
from tickbars.sources.topic import REJECTS_LANE, KafkaTopic


class FakeKafkaReader(datasource.DataSourceReader):
    def __init__(self, options):
        assert options["startingOffsets"] == "earliest"
        self.folder = Path(options["kafka.bootstrap.servers"])
        self.topic = options["subscribe"]

    def read(self, partition=None):
        files = sorted(self.folder.iterdir())
        all_records = (row for file in files for row in pq.read_table(file).to_pylist())
        topic_records = (row for row in all_records if row["topic"] == self.topic)
        now = datetime.now(UTC)
        return (
            (row["key"], row["value"], offset, 0, now)
            for offset, row in enumerate(topic_records)
        )


class FakeKafkaStreamReader(datasource.SimpleDataSourceStreamReader):
    def __init__(self, options):
        self.consumer = FakeKafkaReader(options)

    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        log = list(self.consumer.read())
        return iter(log[start["offset"] :]), {"offset": len(log)}

    def readBetweenOffsets(self, start, end):
        return iter(list(self.consumer.read())[start["offset"] : end["offset"]])


class FakeKafkaWriter(datasource.DataSourceWriter):
    def __init__(self, options):
        self.folder = Path(options["kafka.bootstrap.servers"])

    def write(self, iterator):
        table = pa.Table.from_pylist([row.asDict() for row in iterator])
        pq.write_table(table, self.folder / uuid.uuid4().hex)
        return datasource.WriterCommitMessage()


class FakeKafkaDataSource(datasource.DataSource):
    def schema(self):
        return "key binary, value binary, offset bigint, partition int, timestamp timestamp"

    def reader(self, schema):
        return FakeKafkaReader(self.options)

    def simpleStreamReader(self, schema):
        return FakeKafkaStreamReader(self.options)

    def writer(self, schema, overwrite):
        assert schema.simpleString() == "struct<topic:string,key:binary,value:binary>"
        return FakeKafkaWriter(self.options)


@pytest.fixture
def topic(spark, tmp_path_factory) -> Iterator[KafkaTopic]:
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeKafkaDataSource)
    # Unlike the real connector, a Python data source needs this to support the availableNow trigger.
    with session_setting(
        spark, "spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true"
    ):
        yield KafkaTopic(
            str(tmp_path_factory.mktemp("broker")), "trades", FakeKafkaDataSource.name()
        )


def test_trades_round_trip_through_topic(spark, topic):
    trades_df = frame(
        spark,
        [trade(7, timestamp_at(1), 2.5), trade(9, None, None, symbol=None)],
        TRADE_SCHEMA,
    )
    topic.publish(encode_trades(trades_df))
    assert_rows_equal(
        decode_trades(topic.read(spark))[TRADE_SCHEMA.names[1:]],
        rows(trades_df.drop("seq")),
    )


def test_feed_to_alert_matches_reference_and_publishes_rejects(
    spark, awkward_dir, tmp_path, topic
):
    report_df = run_feed_to_alert(
        stream_table(spark, awkward_dir, "feed_messages"),
        read_table(spark, awkward_dir, "capture_runs"),
        topic,
        str(tmp_path / "lake"),
        str(tmp_path / "checkpoint"),
    )
    summary_df = report_df.withColumnRenamed("candles", "candles_written").drop(
        "message"
    )
    assert_matches_reference_sql(summary_df, "feed_to_alert", awkward_dir)
    rejects_df = decode_rejects(topic.read(spark, REJECTS_LANE))
    assert_matches_reference_sql(rejects_df, "feed_rejects", awkward_dir)
