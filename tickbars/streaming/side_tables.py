"""Side tables for the candle stream: dropped late trades and deduplicated trades."""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.defaults import CANDLE_WIDTH, WATERMARK_DELAY
from tickbars.functions.numbers import composite_sort_key
from tickbars.functions.times import SECOND, period_index
from tickbars.operators.lateness import (
    compute_max_event_times,
    compute_delivery_watermarks,
    find_late_trades,
)
from tickbars.operators.series import ARRIVAL_ORDER
from tickbars.plans.joins import lookup_join
from tickbars.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, schema
from tickbars.sources.files import FileSystemPath, require_partitioned_by
from tickbars.sources.lake import HOUR_PARTITION, hour_partition
from tickbars.sources.tables import create_empty_df
from tickbars.streaming.batches import (
    append_batch,
    append_partitioned_batch,
    load_state,
    read_previous_batches,
    save_state,
    with_delivery,
)
from tickbars.streaming.runner import start_foreach_batch
from tickbars.workspace import materialize

LATE_TRADE_SCHEMA = schema(
    record_offset=LONG,
    delivery=INT,
    symbol=STRING,
    price=DOUBLE,
    volume=DOUBLE,
    timestamp=TIMESTAMP,
    watermark=TIMESTAMP,
)
DISTINCT_TRADE_SCHEMA = schema(
    seq=LONG,
    symbol=STRING,
    timestamp=TIMESTAMP,
    price=DOUBLE,
    volume=DOUBLE,
    delivery=INT,
)

_WATERMARK_STATE_SCHEMA = schema(delivery=INT, front=TIMESTAMP)

_DEDUP_KEY_COLUMNS = ("timestamp", "symbol", "price", "volume")

# Maximum number of gaps (time ranges with no trades in the batch) that the scan filter excludes.
_MAX_SKIPPED_GAPS = 32


def start_late_trades(
    trades: DataFrame,
    table: str,
    checkpoint: str,
    width: timedelta = CANDLE_WIDTH,
    delay: timedelta = WATERMARK_DELAY,
    bounded: bool = True,
) -> StreamingQuery:
    """Append the trades that a candle stream, run once per ``delivery``, drops as late.

    Spark only counts late rows. This job reproduces the watermark from each delivery's maximum
    event time and writes the rows themselves. If the input has no ``delivery`` column, run this
    job whenever the candle stream runs so that both see the same batches.
    """

    def append_late_trades(batch: DataFrame, batch_id: int) -> None:
        batch = with_delivery(batch, batch_id).persist()
        try:
            previous_state = load_state(
                batch.sparkSession, checkpoint, _WATERMARK_STATE_SCHEMA, batch_id
            )
            event_times = batch.select("delivery", F.col("timestamp").alias("front"))
            max_event_times = compute_max_event_times(
                event_times.unionByName(previous_state), "front"
            )
            watermarks = compute_delivery_watermarks(
                save_state(max_event_times, checkpoint, batch_id), delay
            )
            late_trades = find_late_trades(batch, watermarks, width).withColumnRenamed(
                "seq", "record_offset"
            )
            append_batch(late_trades.select(*LATE_TRADE_SCHEMA.names), table, batch_id)
        finally:
            batch.unpersist()

    return start_foreach_batch(trades, append_late_trades, checkpoint, bounded, [table])


def start_distinct_trades(
    trades: DataFrame, table: str, checkpoint: str, bounded: bool = True
) -> StreamingQuery:
    """Deduplicate trades by symbol, timestamp, price and volume, appending the first to arrive.

    Duplicates can arrive arbitrarily far apart, so a state store would grow without bound. Each
    batch is deduplicated against the output table instead. The lookup reads only the batch's hour
    partitions, skips row groups outside its time ranges, and shuffles only the stored trades that
    fall in the same second as an incoming trade.
    """

    def append_new_trades(batch: DataFrame, batch_id: int) -> None:
        incoming = with_delivery(batch, batch_id).select(*DISTINCT_TRADE_SCHEMA.names)
        timestamped = incoming.filter(F.col("timestamp").isNotNull())
        new_trades = _deduplicate_trades(
            timestamped, _read_duplicate_candidates(timestamped, table, batch_id)
        )
        trades_with_hour = new_trades.select("*", hour_partition("timestamp"))
        append_partitioned_batch(
            trades_with_hour, HOUR_PARTITION, "timestamp", table, batch_id
        )

    require_partitioned_by(FileSystemPath(trades.sparkSession, table), HOUR_PARTITION)
    return start_foreach_batch(trades, append_new_trades, checkpoint, bounded, [table])


def _read_duplicate_candidates(
    incoming: DataFrame, table: str, batch_id: int
) -> DataFrame:
    """Read the stored trades that incoming trades may duplicate (none for the first batch).

    The incoming trades are scanned once for their distinct epoch seconds, and all filters are
    derived from those.
    """
    spark = incoming.sparkSession
    if batch_id == 0:
        return create_empty_df(spark, DISTINCT_TRADE_SCHEMA)
    seconds = materialize(incoming.select(_epoch_second()).distinct())
    partition_dirs, time_filter = _build_pruning_filters(seconds)
    stored = read_previous_batches(
        spark, table, DISTINCT_TRADE_SCHEMA, batch_id, partition_dirs
    )
    return _filter_by_seconds(seconds, stored.filter(time_filter))


def _epoch_second() -> Column:
    return period_index("timestamp", SECOND).alias("second")


def _build_pruning_filters(seconds: DataFrame) -> tuple[list[str], Column]:
    """Return the hour partition directories and a timestamp filter that cover the given seconds."""
    timestamp = F.col("timestamp")
    start_times = seconds.withColumn("start", F.timestamp_seconds("second"))
    by_hour = start_times.groupBy(hour_partition("start"))
    hour_bounds = by_hour.agg(F.min("second"), F.max("second") + 1).collect()
    if not hour_bounds:
        return [], F.lit(False)

    def to_timestamp(second: int) -> Column:
        return F.lit(second).cast("timestamp")

    starts, ends = zip(*sorted(row[1:] for row in hour_bounds))
    largest_gaps = sorted(zip(ends, starts[1:]), key=lambda gap: gap[0] - gap[1])[
        :_MAX_SKIPPED_GAPS
    ]
    gap_filters = (
        (timestamp <= to_timestamp(start)) | (timestamp >= to_timestamp(end))
        for start, end in largest_gaps
    )
    time_filter = reduce(
        operator.and_,
        gap_filters,
        timestamp.between(to_timestamp(starts[0]), to_timestamp(ends[-1])),
    )
    return [f"{HOUR_PARTITION}={row[0]}" for row in hour_bounds], time_filter


def _deduplicate_trades(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first occurrence of each trade not already stored, using one hash aggregation."""
    # Grouping normalizes -0.0 to 0.0, so take numeric values from the row, not the grouping key.
    first_value_aliases = {name: f"first_{name}" for name in ("seq", "price", "volume")}
    return (
        incoming.withColumn("place", composite_sort_key(*ARRIVAL_ORDER))
        .unionByName(
            stored.withColumn("is_seen", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*_DEDUP_KEY_COLUMNS)
        .agg(
            F.count("is_seen").alias("seen"),
            F.min("delivery").alias("delivery"),
            *(
                F.min_by(name, "place").alias(alias)
                for name, alias in first_value_aliases.items()
            ),
        )
        .filter(F.col("seen") == 0)
        .select(
            *(
                F.col(first_value_aliases.get(name, name)).alias(name)
                for name in DISTINCT_TRADE_SCHEMA.names
            )
        )
    )


def _filter_by_seconds(seconds: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored trades whose epoch second appears in ``seconds``."""
    trades_with_second = stored.select("*", _epoch_second())
    matched = lookup_join(
        trades_with_second, seconds, ["second"], spread="seq", how="semi", measured=True
    )
    return matched.drop("second")
