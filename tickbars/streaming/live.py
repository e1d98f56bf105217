"""Live tables kept up to date by an upsert after every micro-batch."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.defaults import ALERT_THRESHOLD, CANDLE_WIDTH, MAX_CLOCK_LEAD
from tickbars.functions.numbers import composite_sort_key
from tickbars.functions.times import add_duration
from tickbars.operators.alerts import alert_status
from tickbars.operators.candles import merge_candles, build_partial_candles
from tickbars.operators.series import TRADE_ORDER, select_usable_trades
from tickbars.plans.joins import null_safe_join_condition
from tickbars.schemas import CANDLE_SCHEMA, DOUBLE, LONG, STRING, TIMESTAMP, schema
from tickbars.sources.lake import HOUR_PARTITION, hour_partition
from tickbars.sources.upsert import upsert
from tickbars.streaming.batches import with_delivery
from tickbars.streaming.runner import pin_parameters, start_foreach_batch

LIVE_CANDLE_SCHEMA = schema(*CANDLE_SCHEMA, trades=LONG, revisions=LONG)
PRICE_BOARD_SCHEMA = schema(
    symbol=STRING,
    last_seq=LONG,
    last_time=TIMESTAMP,
    last_price=DOUBLE,
    max_price=DOUBLE,
    status=STRING,
)

_PRICE_BOARD_PARTITION = "symbol_group"


def start_live_candles(
    trades: DataFrame,
    table: str,
    checkpoint: str,
    width: timedelta = CANDLE_WIDTH,
    bounded: bool = True,
) -> StreamingQuery:
    """Upsert candles, including incomplete ones, no matter how late their trades arrive.

    Candles are never finalized, so the table itself holds the state. It is partitioned by hour,
    and each batch is merged only into the affected partitions.
    ``revisions`` counts the deliveries that contributed trades. Batch replays are idempotent
    because each candle stores the ID of the last batch merged into it and upserts are atomic.
    """
    pin_parameters(trades.sparkSession, checkpoint, width=width)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        partial_candles = build_partial_candles(
            with_delivery(batch, batch_id), width, by=["delivery"]
        ).select(
            *CANDLE_SCHEMA.names,
            "trades",
            F.lit(1).cast("long").alias("revisions"),
            "first_trade",
            "last_trade",
            F.array("delivery").alias("deliveries"),
            F.lit(batch_id).cast("long").alias("last_batch"),
            hour_partition("start_time"),
        )
        upsert(
            partial_candles,
            table,
            HOUR_PARTITION,
            partial(_merge_partial_candles, batch_id=batch_id),
        )

    return start_foreach_batch(trades, upsert_batch, checkpoint, bounded, [table])


def _merge_partial_candles(
    stored: DataFrame, pieces: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a batch's partial candles into the stored candles, unless already merged."""
    already_merged = (
        stored.agg(F.count_if(F.col("last_batch") == batch_id)).scalar() > 0
    )
    deliveries = F.array_distinct(F.flatten(F.collect_set("deliveries")))
    join_condition = null_safe_join_condition(stored, pieces, ["symbol", "start_time"])
    merged = merge_candles(
        stored.join(pieces, join_condition, "semi").unionByName(
            pieces.filter(~already_merged)
        ),
        F.sum("trades").alias("trades"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.max("last_batch").alias("last_batch"),
        deliveries.alias("deliveries"),
        F.size(deliveries).cast("long").alias("revisions"),
    )
    unchanged = stored.join(pieces, join_condition, "anti")
    return unchanged.unionByName(merged.select("*", hour_partition("start_time")))


def start_price_board(
    trades: DataFrame,
    table: str,
    checkpoint: str,
    threshold: float = ALERT_THRESHOLD,
    symbol_groups: int = 1,
    bounded: bool = True,
) -> StreamingQuery:
    """Maintain one row per symbol with its latest trade and running maximum price.

    The latest trade is selected by event time, so late data never overwrites a newer trade.
    Future-dated trades are ignored. Both values are maxima, so batch replays are idempotent. The
    table has ``symbol_groups`` hash partitions, and that number must not change after creation.
    """
    pin_parameters(trades.sparkSession, checkpoint, symbol_groups=symbol_groups)
    partition_column = F.pmod(F.xxhash64("symbol"), F.lit(symbol_groups)).alias(
        _PRICE_BOARD_PARTITION
    )

    def aggregate_by_symbol(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "place", composite_sort_key(F.unix_micros("last_time"), "last_seq")
            )
            .groupBy("symbol")
            .agg(
                *(
                    F.max_by(name, "place").alias(name)
                    for name in ("last_seq", "last_price")
                ),
                *(F.max(name).alias(name) for name in ("last_time", "max_price")),
            )
            .withColumn("status", alert_status(F.col("max_price"), threshold))
            .select(*PRICE_BOARD_SCHEMA.names, partition_column)
        )

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        valid_trades = batch.filter(
            F.col("timestamp") <= add_duration("received_at", MAX_CLOCK_LEAD)
        )
        updates = (
            select_usable_trades(valid_trades, "price")
            .select("symbol", *TRADE_ORDER, "price", "price")
            .toDF("symbol", "last_time", "last_seq", "last_price", "max_price")
        )
        upsert(
            aggregate_by_symbol(updates),
            table,
            _PRICE_BOARD_PARTITION,
            lambda old, new: aggregate_by_symbol(old.unionByName(new)),
        )

    return start_foreach_batch(trades, upsert_batch, checkpoint, bounded, [table])
