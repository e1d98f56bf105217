"""Audit capture completeness and overlap, and profile the exchange's messages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.defaults import CAPTURE_DURATION, CHANNELS
from tickbars.functions.json_text import JSON_MAP_TYPE, get_json_field, with_json_object
from tickbars.functions.numbers import composite_sort_key
from tickbars.functions.times import parse_iso_time, add_duration
from tickbars.operators.feed import (
    OUTCOMES,
    classify_messages,
    parse_messages,
    with_json_fields,
)
from tickbars.plans.scans import max_before, with_scans
from tickbars.plans.slices import assign_balanced_slices
from tickbars.workspace import materialize


def count_capture_outcomes(
    messages: DataFrame,
    captures: DataFrame,
    capture_duration: timedelta = CAPTURE_DURATION,
) -> DataFrame:
    """Count each capture's messages by outcome. Captures without messages get zeros."""
    counts = (
        classify_messages(messages, captures, capture_duration)
        .groupBy("capture_id")
        .agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ),
        )
    )
    return captures.select("capture_id").join(counts, "capture_id", "left").fillna(0)


def compute_capture_coverage(
    captures: DataFrame,
    channels: Sequence[str] = CHANNELS,
    capture_duration: timedelta = CAPTURE_DURATION,
) -> DataFrame:
    """Merge each product's capture windows on any of ``channels`` into contiguous intervals.

    Outside these intervals, a missing candle does not indicate whether the product traded.
    """
    start = F.col("started_at")
    subscriptions = (
        captures.filter(F.exists("channels", lambda channel: channel.isin(*channels)))
        .select("started_at", "capture_id", F.explode("product_ids").alias("symbol"))
        .filter(F.col("symbol").isNotNull())
    )
    sort_keys = ["started_at", "capture_id"]
    sliced = assign_balanced_slices(subscriptions, "symbol", *sort_keys)
    with_previous = with_scans(
        sliced, ["symbol"], sort_keys, distinct=True, previous=max_before(start)
    )
    interval_start = F.when(
        start <= add_duration("previous", capture_duration), None
    ).otherwise(start)
    return (
        with_scans(
            with_previous, ["symbol"], sort_keys, opened=max_before(interval_start)
        )
        .groupBy("symbol", F.coalesce(interval_start, "opened").alias("listened_from"))
        .agg(
            add_duration(F.max(start), capture_duration).alias("listened_to"),
            F.count("*").alias("captures"),
        )
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Compute counts, null counts and first/last seen times per message type and top-level key."""
    fields = F.col("fields")
    keys = F.array_distinct(F.map_keys(fields))
    deduplicated_entries = F.transform(
        keys,
        lambda key: F.struct(
            key.alias("key"), get_json_field(fields, key).alias("value")
        ),
    )
    # Per-key lookups are expensive, so use them only for the rare frames with duplicate keys.
    entries = F.when(F.size(keys) == F.size(fields), F.map_entries(fields)).otherwise(
        deduplicated_entries
    )
    return (
        with_json_object(messages, "fields", F.col("value"), JSON_MAP_TYPE)
        .select(
            "received_at",
            "fields",
            get_json_field(fields, "type").alias("message_type"),
        )
        .select(
            "received_at", "message_type", F.inline(entries).alias("field", "content")
        )
        .groupBy("message_type", "field")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("content").isNull()).alias("null_values"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def with_trade_ids(messages: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Extract ``symbol`` and the 64-bit ``trade_id``, dropping messages that lack either."""
    return (
        with_json_fields(messages, ["product_id", "trade_id"])
        .select(
            *keep_columns,
            F.col("fields.product_id").alias("symbol"),
            F.col("fields.trade_id").try_cast("bigint").alias("trade_id"),
        )
        .dropna(subset=["symbol", "trade_id"])
    )


def deduplicate_trades(messages: DataFrame) -> DataFrame:
    """Deduplicate trades across captures, keeping the first received and counting ``copies``."""
    parsed = parse_messages(messages, ["trade_id"]).withColumn(
        "trade_id", F.col("trade_id").try_cast("bigint")
    )
    fields = ("message_id", "price", "volume", "timestamp")
    arrival_key = composite_sort_key(F.unix_micros("received_at"), "message_id")
    return (
        parsed.dropna(subset=["symbol", "trade_id", "price", "volume"])
        .withColumns(
            {"timestamp": parse_iso_time(F.col("timestamp")), "arrival": arrival_key}
        )
        .groupBy("symbol", "trade_id")
        .agg(
            *(F.min_by(name, "arrival").alias(name) for name in fields),
            F.count("*").alias("copies"),
        )
    )


def find_trade_id_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing trade IDs between the received IDs, per capture and symbol."""
    keys = ["capture_id", "symbol"]
    trade_id = F.col("trade_id")
    previous_id = F.col("previous")
    # Materialize because slicing reads its input more than once and parsing is expensive.
    received_ids = materialize(
        with_trade_ids(messages, ["capture_id"]).filter(trade_id >= 0)
    )
    sliced = assign_balanced_slices(received_ids, *keys, "trade_id")
    return (
        with_scans(
            sliced, keys, ["trade_id"], distinct=True, previous=max_before(trade_id)
        )
        .filter(trade_id - previous_id > 1)
        .select(
            *keys,
            (previous_id + 1).alias("first_missing"),
            (trade_id - 1).alias("last_missing"),
            (trade_id - previous_id - 1).alias("missed"),
        )
    )
