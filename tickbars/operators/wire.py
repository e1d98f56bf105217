"""Serialize trades to topic records and back. All functions support batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.functions.columns import with_columns_evaluated_once
from tickbars.functions.json_text import to_json_bytes, with_json_object
from tickbars.functions.numbers import finite_or_null
from tickbars.functions.times import parse_iso_time
from tickbars.schemas import RECORD_SCHEMA, WIRE_REJECT_SCHEMA, WIRE_TRADE_SCHEMA


def trade_key() -> Column:
    """Return a trade's record key. Keying by symbol preserves per-symbol order on the broker."""
    return F.col("symbol").cast("binary")


def trade_value() -> Column:
    """Serialize a trade as a record value. JSON has no NaN or infinity, so these become null."""
    numeric_cols = (finite_or_null(name).alias(name) for name in ("price", "volume"))
    return to_json_bytes("symbol", *numeric_cols, "timestamp")


def reject_value() -> Column:
    """Serialize a rejected message as a record value."""
    return to_json_bytes(*WIRE_REJECT_SCHEMA.names)


def encode_trades(trades: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Encode each trade as a record with ``seq`` as its offset, followed by any ``extra_cols``."""
    record_fields = zip((F.col("seq"), trade_key(), trade_value()), RECORD_SCHEMA.names)
    return trades.select(
        *(value.alias(name) for value, name in record_fields), *extra_cols
    )


def with_payload(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record's value into a ``payload`` struct, or null if not a UTF-8 JSON object."""
    text = F.try_validate_utf8(F.col("value").cast("string"))
    return with_json_object(records, "payload", text, schema)


def decode_trades(records: DataFrame) -> DataFrame:
    """Decode each record into a typed trade with its offset as ``seq``, preserving extra columns.

    A number or timestamp that is missing, mistyped or non-finite becomes null without affecting
    the other fields. A symbol that is not a JSON string is kept as its JSON text.
    """
    timestamp = parse_iso_time(F.col("payload.timestamp"))
    return with_columns_evaluated_once(
        with_payload(records, WIRE_TRADE_SCHEMA), timestamp=timestamp
    ).select(
        F.col("record_offset").alias("seq"),
        "payload.symbol",
        finite_or_null("payload.price").alias("price"),
        finite_or_null("payload.volume").alias("volume"),
        "timestamp",
        *(name for name in records.columns if name not in RECORD_SCHEMA.names),
    )


def decode_rejects(records: DataFrame) -> DataFrame:
    """Decode dead-letter records into the original messages and their rejection reasons."""
    return with_payload(records, WIRE_REJECT_SCHEMA).select("payload.*")
