"""Explicit schemas for all inputs. No job relies on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``fields``, followed by a nullable column for each keyword argument."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# A text frame received from the exchange socket.
FEED_MESSAGE_SCHEMA = schema(
    message_id=LONG, capture_id=LONG, received_at=TIMESTAMP, value=STRING
)

# A socket listener run and its subscriptions.
CAPTURE_RUN_SCHEMA = schema(
    capture_id=LONG,
    started_at=TIMESTAMP,
    product_ids=ArrayType(STRING),
    channels=ArrayType(STRING),
)

# A trade topic record, and the JSON payloads of the trade and dead-letter lanes.
RECORD_SCHEMA = schema(record_offset=LONG, record_key=BINARY, value=BINARY)
WIRE_TRADE_SCHEMA = schema(symbol=STRING, price=DOUBLE, volume=DOUBLE, timestamp=STRING)
WIRE_REJECT_SCHEMA = schema(message_id=LONG, value=STRING, reason=STRING)

# A stored topic record. `delivery` identifies the batch of records passed to one consumer run.
TOPIC_RECORD_SCHEMA = schema(*RECORD_SCHEMA, appended_at=TIMESTAMP, delivery=INT)

# A typed trade; `seq` is its arrival order. Archive ingestion is at-least-once, so rows with the
# same `seq` are duplicates.
TRADE_SCHEMA = schema(
    seq=LONG, symbol=STRING, price=DOUBLE, volume=DOUBLE, timestamp=TIMESTAMP
)
ARCHIVED_TRADE_SCHEMA = schema(*TRADE_SCHEMA, received_at=TIMESTAMP, delivery=INT)

# A candle covers [start_time, end_time). (symbol, start_time) is unique within a lake.
CANDLE_SCHEMA = schema(
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    symbol=STRING,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=DOUBLE,
)
OHLC_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*OHLC_COLUMNS, "volume")

# A user's price threshold, active during [valid_from, valid_to). A null bound means unbounded.
ALERT_RULE_SCHEMA = schema(
    rule_id=LONG,
    symbol=STRING,
    direction=STRING,
    threshold=DOUBLE,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)

# A tradable pair: `base_asset` is priced in `quote_asset`.
PRODUCT_SCHEMA = schema(
    symbol=STRING,
    base_asset=STRING,
    quote_asset=STRING,
    price_tick=DOUBLE,
    status=STRING,
)

TABLE_SCHEMAS = {
    "feed_messages": FEED_MESSAGE_SCHEMA,
    "capture_runs": CAPTURE_RUN_SCHEMA,
    "topic_records": TOPIC_RECORD_SCHEMA,
    "trades": ARCHIVED_TRADE_SCHEMA,
    "candle_lake": CANDLE_SCHEMA,
    "alert_rules": ALERT_RULE_SCHEMA,
    "products": PRODUCT_SCHEMA,
}
