"""Parse raw exchange socket frames into trades. Supports both batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.defaults import CAPTURE_DURATION
from tickbars.functions.columns import with_columns_evaluated_once
from tickbars.functions.json_text import keys_if_any_null, with_json_object
from tickbars.functions.numbers import parse_number
from tickbars.functions.times import add_duration
from tickbars.plans.joins import lookup_join
from tickbars.schemas import (
    CAPTURE_RUN_SCHEMA,
    STRING,
    WIRE_REJECT_SCHEMA,
    WIRE_TRADE_SCHEMA,
    schema,
)

# Possible outcomes for a captured message, in order of precedence.
OUTCOMES = (
    "outside_box",
    "malformed",
    "skipped",
    "bad_number",
    "unsubscribed",
    "published",
)

# JSON keys used to build a trade.
_TRADE_KEYS = ("type", "product_id", "price", "last_size", "time")


def with_json_fields(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``fields`` struct of the given top-level keys as strings; null for a malformed frame."""
    return with_json_object(
        messages, "fields", F.col("value"), schema(**dict.fromkeys(keys, STRING))
    )


def parse_messages(messages: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Parse each frame as a trade and flag validation errors.

    Adds the four trade fields (``timestamp`` stays a string and a missing size defaults to 0), a
    string column for each of ``extra_keys``, and:

    - ``channel``: the frame's type.
    - ``is_trade``: whether the keys ``price`` and ``product_id`` are present, even if null.
      Frames without them, such as heartbeats, are not errors.
    - ``reason``: ``malformed``, ``bad_price`` or ``bad_volume`` if the frame is rejected.
    """
    fields = F.col("fields")
    is_trade = F.col("is_trade")

    def has_key(key: str) -> Column:
        return fields[key].isNotNull() | F.array_contains("keys", key).eqNullSafe(True)

    parsed = with_columns_evaluated_once(
        with_json_fields(messages, [*_TRADE_KEYS, *extra_keys]).withColumn(
            "keys", keys_if_any_null(F.col("value"))
        ),
        symbol=fields["product_id"],
        price=parse_number(fields["price"]),
        volume=F.when(
            has_key("last_size"), parse_number(fields["last_size"])
        ).otherwise(0.0),
        timestamp=fields["time"],
        channel=fields["type"],
        is_trade=fields.isNotNull() & has_key("price") & has_key("product_id"),
        is_malformed=fields.isNull(),
        **{key: fields[key] for key in extra_keys},
    )
    reason = (
        F.when(F.col("is_malformed"), "malformed")
        .when(is_trade & F.col("price").isNull(), "bad_price")
        .when(is_trade & F.col("volume").isNull(), "bad_volume")
    )
    return parsed.withColumn("reason", reason).drop("fields", "keys", "is_malformed")


def in_time_window(
    time: Column, start: Column, box: timedelta = CAPTURE_DURATION
) -> Column:
    """Check whether ``time`` is between ``start`` and ``start + box``, inclusive."""
    return time.between(start, add_duration(start, box))


def is_subscribed(products: Column, channels: Column) -> Column:
    """Check whether a parsed message's symbol and channel are in the arrays. Nulls never match."""
    matches = F.array_contains(products, F.col("symbol")) & F.array_contains(
        channels, F.col("channel")
    )
    return F.coalesce(matches, F.lit(False))


def classify_messages(
    messages: DataFrame, captures: DataFrame, box: timedelta = CAPTURE_DURATION
) -> DataFrame:
    """Parse messages and add an ``outcome`` column, which is null if the capture is unknown.

    ``value`` is retained only for rejected messages, to avoid shuffling the raw frames.
    """
    outcome = (
        F.when(F.col("started_at").isNull(), None)
        .when(
            ~in_time_window(F.col("received_at"), F.col("started_at"), box),
            "outside_box",
        )
        .when(F.col("reason") == "malformed", "malformed")
        .when(~F.col("is_trade"), "skipped")
        .when(F.col("reason").isNotNull(), "bad_number")
        .when(~is_subscribed(F.col("product_ids"), F.col("channels")), "unsubscribed")
        .otherwise("published")
    )
    capture_runs = captures.select(*CAPTURE_RUN_SCHEMA.names)
    rejected_value = F.when(F.col("reason").isNotNull(), F.col("value"))
    parsed = parse_messages(messages).withColumn("value", rejected_value)
    joined = lookup_join(
        parsed, capture_runs, ["capture_id"], spread="message_id", how="left"
    )
    return joined.withColumn("outcome", outcome)


def select_valid_trades(parsed: DataFrame) -> DataFrame:
    """Return valid trades, using ``message_id`` as ``seq`` and leaving timestamps as strings."""
    valid_trades = parsed.filter(F.col("is_trade") & F.col("reason").isNull())
    return valid_trades.select(
        F.col("message_id").alias("seq"), *WIRE_TRADE_SCHEMA.names
    )


def select_rejects(parsed: DataFrame) -> DataFrame:
    """Return rejected messages with their original payload and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*WIRE_REJECT_SCHEMA.names)
