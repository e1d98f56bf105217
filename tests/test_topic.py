"""Tests for record serialization and the file and Kafka topics. Corrupt values are synthetic."""

import json
import math
import random
import struct
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    timestamp_at,
    frame,
    records,
    rows,
    run_sql,
    trade,
    write_parquet_file,
)
from tickbars.functions.times import parse_iso_time
from tickbars.operators.wire import decode_trades, encode_trades
from tickbars.queries.trades import trades_to_topic
from tickbars.schemas import RECORD_SCHEMA, STRING, TRADE_SCHEMA, schema
from tickbars.sources.topic import (
    REJECTS_LANE,
    TRADES_LANE,
    FileTopic,
    KafkaTopic,
    resolve_topic,
)

NULL_ROW = (None, None, None, None)
DECODE_CASES = {
    b'{"symbol":"A","price":1.5,"volume":2,"timestamp":"2025-01-01T00:00:01Z","x":1}': (
        "A",
        1.5,
        2.0,
        timestamp_at(0, 1),
    ),
    b'{"symbol":"A","price":"1.5","volume":-2}': ("A", None, -2.0, None),
    b'{"price":{"price":1},"symbol":"A","volume":0,"timestamp":"soon"}': (
        "A",
        None,
        0.0,
        None,
    ),
    b'{"symbol":null,"price":NaN,"volume":Infinity,"timestamp":2025}': NULL_ROW,
    b'{"symbol":"A","price":1': NULL_ROW,
    b'{"symbol":"\xff","price":1}': NULL_ROW,
    b'[{"symbol":"A"}]': NULL_ROW,
    b'{"symbol":"A"} trailing': NULL_ROW,
    b'{"symbol":"A"},null] trailing': NULL_ROW,
    b"": NULL_ROW,
    None: NULL_ROW,
}
TIMESTAMP_CASES = {
    "2025-01-01T00:00:01.123456789Z": timestamp_at(0, 1.123456),
    "2025-01-01T02:00:01+02:00": timestamp_at(0, 1),
    "2024-12-31T18:30:00.5-0530": timestamp_at(0, 0.5),
    "2025-01-01T00:00:01": timestamp_at(0, 1),
    **dict.fromkeys(
        ["2025-02-30T00:00:00Z", "2025-01-01T25:61:00Z", "2025-01-01", "2025"]
    ),
    **dict.fromkeys(
        ["T10:00:00", "10:00", "now", "2025-01-01T00:00:00 Europe/Paris", "", None]
    ),
}


def test_decoding_preserves_all_records_and_valid_fields(spark):
    topic_records = frame(
        spark,
        [{"record_offset": n, "value": v} for n, v in enumerate(DECODE_CASES)],
        RECORD_SCHEMA,
    )
    assert_rows_equal(
        decode_trades(topic_records),
        [(n, *row) for n, row in enumerate(DECODE_CASES.values())],
    )


def test_parse_iso_time_accepts_only_complete_valid_timestamps(spark):
    df = frame(spark, [{"text": text} for text in TIMESTAMP_CASES], schema(text=STRING))
    assert_rows_equal(
        df.select("text", parse_iso_time(F.col("text"))), list(TIMESTAMP_CASES.items())
    )


def test_encode_decode_round_trip_is_lossless(spark):
    rng = random.Random(0)
    prices = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)] + [
        5e-324,
        2e23,
    ]
    symbols = [None, "", " a ", 'q"\\\n\x00', "ÖRE‑𝔘"]
    timestamps = [
        None,
        timestamp_at(0, 1e-6),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
    ]
    trades = [
        trade(seq, rng.choice(timestamps), price, None, rng.choice(symbols))
        for seq, price in enumerate(filter(math.isfinite, prices))
    ]
    original = frame(spark, trades, TRADE_SCHEMA)
    assert rows(decode_trades(encode_trades(original))) == rows(original)


def test_archived_trades_round_trip_through_topic(spark, market_dir):
    expected = run_sql(
        market_dir,
        """SELECT DISTINCT seq, symbol AS record_key, symbol, if(isfinite(price), price, NULL),
                  if(isfinite(volume), volume, NULL), "timestamp" FROM trades""",
    )
    result = trades_to_topic(spark, market_dir)
    assert_rows_equal(
        result.drop("value"), [tuple(row.values()) for row in expected.to_pylist()]
    )
    for row in records(result):
        payload = json.loads(row["value"])
        timestamp = payload.pop("timestamp")
        assert payload == {name: row[name] for name in ("symbol", "price", "volume")}
        assert (timestamp and datetime.fromisoformat(timestamp)) == row["timestamp"]


def test_file_topic_reads_unpartitioned_parquet_directory(spark, tmp_path):
    write_parquet_file(
        tmp_path / "a.parquet", [{"record_offset": 4, "value": b"{}"}], RECORD_SCHEMA
    )
    topic = FileTopic(str(tmp_path))
    assert_rows_equal(topic.read(spark), [(4, None, b"{}", None, None)])
    assert_rows_equal(topic.read(spark, REJECTS_LANE), [])


def test_resolve_topic_selects_kafka_or_file_topic_by_uri_scheme():
    assert resolve_topic("kafka://one:9092,two:9092/trades") == KafkaTopic(
        "one:9092,two:9092", "trades"
    )
    assert resolve_topic("hdfs:///market/topic") == FileTopic("hdfs:///market/topic")
    with pytest.raises(ValueError, match="host:port/name"):
        resolve_topic("kafka://one:9092")


def test_kafka_topic_maps_to_connector_columns_and_options(spark):
    topic = KafkaTopic("one:9092", "trades")
    topic_records = frame(
        spark, [{"record_offset": 4, "record_key": b"k", "value": b"v"}], RECORD_SCHEMA
    )
    for lane, topic_name in ((TRADES_LANE, "trades"), (REJECTS_LANE, "trades.rejects")):
        produced = topic.to_kafka(topic_records, F.lit(lane))
        assert records(produced) == [{"topic": topic_name, "key": b"k", "value": b"v"}]
        broker_records = produced.withColumns(
            {"offset": F.lit(4), "timestamp": F.lit(timestamp_at(1))}
        )
        consumed = topic.from_kafka(
            broker_records.withColumn("partition", F.explode(F.lit([0, 7])))
        )
        assert rows(consumed) == [
            ((4 << 16) + partition, b"k", b"v", timestamp_at(1), None)
            for partition in (0, 7)
        ]
        assert topic.source_options(lane) == {
            "kafka.bootstrap.servers": "one:9092",
            "subscribe": topic_name,
            "startingOffsets": "earliest",
        }
