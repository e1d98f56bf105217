"""Streams that append each candle once, when the watermark has passed its end.

One watermark serves all symbols: the latest event time seen, less a delay. A trade counts while
its candle is open and is dropped afterwards. Open candles wait in the checkpoint for a later run.
"""

from collections.abc import Iterable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.defaults import CANDLE_WIDTH, WATERMARK_DELAY
from tickbars.functions.times import (
    to_micros,
    micros_between,
    period_start,
    add_duration,
)
from tickbars.operators.candles import (
    candle_ohlcv_aggregates,
    trade_ohlcv_aggregates,
    with_event_order,
)
from tickbars.operators.quality import timestamp_checks, first_failed_check
from tickbars.streaming.batches import append_batch
from tickbars.streaming.event_time import (
    STREAM_TIME_OFFSET_YEARS,
    from_stream_time,
    to_stream_time,
    time_window,
    with_watermark,
    with_window_bounds,
)
from tickbars.streaming.runner import (
    pin_parameters,
    start_append_stream,
    start_foreach_batch,
)


def _aggregate_candle_windows(
    trades: DataFrame, width: timedelta, delay: timedelta, arrival_order: bool = False
) -> DataFrame:
    return (
        with_event_order(with_watermark(trades, delay))
        .groupBy(time_window(width), "symbol")
        .agg(*trade_ohlcv_aggregates(F.col("seq" if arrival_order else "place")))
    )


def start_candles(
    trades: DataFrame,
    lake: str,
    checkpoint: str,
    width: timedelta = CANDLE_WIDTH,
    delay: timedelta = WATERMARK_DELAY,
    bounded: bool = True,
    arrival_order: bool = False,
    tags: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Append finished candles to a lake.

    Candles open and close by event time, or by ``seq`` alone if ``arrival_order`` is set.
    ``tags`` are extra columns, such as a run number.
    """
    shape = {
        "width": width,
        "arrival_order": arrival_order,
        "years_ahead": STREAM_TIME_OFFSET_YEARS,
    }
    pin_parameters(trades.sparkSession, checkpoint, **shape)
    candles = with_window_bounds(
        _aggregate_candle_windows(trades, width, delay, arrival_order)
    )
    return start_append_stream(
        candles.withColumns(dict(tags or {})), lake, checkpoint, bounded
    )


def start_candles_with_quarantine(
    trades: DataFrame,
    lake: str,
    quarantine: str,
    checkpoint: str,
    width: timedelta = CANDLE_WIDTH,
    delay: timedelta = WATERMARK_DELAY,
    bounded: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Like ``start_candles``, but quarantine trades whose time is far from ``received_at``.

    Unguarded, one trade from the future would move the watermark, close every symbol's open
    candles and have the real trades after it dropped.
    """
    judged = trades.withColumn("reason", first_failed_check(**timestamp_checks()))
    is_plausible = F.col("reason").isNull()
    accepted = judged.filter(is_plausible)
    suspects = judged.filter(~is_plausible)
    return (
        start_candles(accepted, lake, f"{checkpoint}/candles", width, delay, bounded),
        start_append_stream(suspects, quarantine, f"{checkpoint}/quarantine", bounded),
    )


def start_candle_rollups(
    trades: DataFrame,
    lakes: Mapping[timedelta, str],
    checkpoint: str,
    delay: timedelta = WATERMARK_DELAY,
    bounded: bool = True,
) -> StreamingQuery:
    """Feed a lake per width, rolling the wider candles up from the narrowest.

    All widths share one query and so one watermark: a trade that is too late for its narrow
    candle is missing from the wide ones too, and the lakes always agree.
    """
    narrowest = min(lakes)
    if any(width % narrowest for width in lakes):
        raise ValueError("every width must be a multiple of the narrowest")
    widths = " ".join(map(str, sorted(lakes)))
    pin_parameters(
        trades.sparkSession,
        checkpoint,
        widths=widths,
        years_ahead=STREAM_TIME_OFFSET_YEARS,
    )
    all_widths = with_window_bounds(
        _roll_up_candles(_aggregate_candle_windows(trades, narrowest, delay), lakes)
    )

    def write(candles: DataFrame, batch_id: int) -> None:
        candles.persist()
        try:
            for width, lake in lakes.items():
                own = candles.filter(
                    micros_between("start_time", "end_time") == to_micros(width)
                )
                append_batch(own, lake, batch_id)
        finally:
            candles.unpersist()

    return start_foreach_batch(all_widths, write, checkpoint, bounded, lakes.values())


def _roll_up_candles(narrow: DataFrame, widths: Iterable[timedelta]) -> DataFrame:
    """Finished candles merged into each of the widths by one further aggregation.

    A union of one aggregation per width would read and parse the source once for each.
    """

    def window(width: timedelta) -> Column:
        start = to_stream_time(period_start("part_start", width))
        return F.struct(start.alias("start"), add_duration(start, width).alias("end"))

    return (
        narrow.withColumn("part_start", from_stream_time("window.start"))
        .withColumn("window", F.explode(F.array(*map(window, widths))))
        # A column's metadata is what ties it to the watermark.
        .withMetadata("window", narrow.schema["window"].metadata)
        .groupBy("window", "symbol")
        .agg(*candle_ohlcv_aggregates("part_start", "part_start"))
    )
