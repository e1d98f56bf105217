import math
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import assert_rows_equal, timestamp_at, frame, rows, trade
from tickbars.operators.candles import build_arrival_order_candles, candles, rollup
from tickbars.schemas import TRADE_SCHEMA
from tickbars.sources.tables import read_table

TRADES = [
    trade(1, timestamp_at(0, 20), 105.0, 1.0),
    trade(2, timestamp_at(0, 0), 100.0, 0.5),
    trade(3, timestamp_at(0, 59.999999), 103.0, 0.25),
    trade(4, timestamp_at(0, 59.999999), 102.0, 0.25),
    trade(5, timestamp_at(0, 40), 98.0, 0.0),
    trade(6, timestamp_at(1), 110.0, 2.0),
    trade(7, timestamp_at(0, 30), 20.0, 3.0, "BBB"),
    trade(8, timestamp_at(0, 30), 20.0, 3.0, "BBB"),
    trade(9, timestamp_at(3, 10), math.nan, math.inf, None),
    trade(10, timestamp_at(3, 11), -1.0, None, None),
    trade(11, None, 999.0, 9.0),
]
EXPECTED_CANDLES = [
    (timestamp_at(0), timestamp_at(1), "AAA", 100.0, 105.0, 98.0, 102.0, 2.0),
    (timestamp_at(0), timestamp_at(1), "BBB", 20.0, 20.0, 20.0, 20.0, 6.0),
    (timestamp_at(1), timestamp_at(2), "AAA", 110.0, 110.0, 110.0, 110.0, 2.0),
    (timestamp_at(3), timestamp_at(4), None, None, -1.0, -1.0, -1.0, None),
]


@pytest.mark.parametrize("partitions", [1, 7])
def test_candles_use_event_time_regardless_of_partitioning(spark, partitions):
    assert_rows_equal(
        candles(frame(spark, TRADES[::-1], TRADE_SCHEMA).repartition(partitions)),
        EXPECTED_CANDLES,
    )


def test_candles_are_deterministic_without_sequence_numbers(spark):
    no_ties_df = frame(
        spark,
        [*TRADES[:2], trade(3, timestamp_at(0, 58), 103.0, 0.25), *TRADES[3:]],
        TRADE_SCHEMA,
    )
    assert_rows_equal(candles(no_ties_df.drop("seq")), EXPECTED_CANDLES)
    null_seq_trades = [{**row, "seq": None} for row in TRADES]
    forward_df, reversed_df = (
        candles(frame(spark, null_seq_trades[::step], TRADE_SCHEMA)) for step in (1, -1)
    )
    assert_rows_equal(forward_df, rows(reversed_df))


def test_arrival_order_changes_only_open_and_close(spark):
    arrival_order_candle = (
        timestamp_at(0),
        timestamp_at(1),
        "AAA",
        105.0,
        105.0,
        98.0,
        98.0,
        2.0,
        True,
    )
    expected = [
        arrival_order_candle,
        *((*candle, False) for candle in EXPECTED_CANDLES[1:]),
    ]
    assert_rows_equal(
        build_arrival_order_candles(frame(spark, TRADES, TRADE_SCHEMA)), expected
    )


@pytest.mark.parametrize(
    "width", [timedelta(seconds=1), timedelta(minutes=1), timedelta(days=7)]
)
def test_sequence_numbers_break_timestamp_ties_across_int64_range(spark, width):
    boundary_seqs = [
        -(2**63),
        -(2**37),
        -1,
        0,
        2**23 - 1,
        2**23,
        2**37 - 1,
        2**37,
        2**43,
        2**63 - 1,
    ]
    pre_epoch_time = datetime(1970, 1, 1, tzinfo=UTC) - timedelta(microseconds=1)
    trades = [
        trade(seq, pre_epoch_time, price, symbol=f"{low_seq} {high_seq}")
        for low_seq, high_seq in zip(boundary_seqs, boundary_seqs[1:])
        for seq, price in ((high_seq, 2.0), (low_seq, 1.0))
    ]
    result_df = candles(frame(spark, trades, TRADE_SCHEMA), width)
    assert rows(result_df.select("open", "close")) == [(1.0, 2.0)] * (
        len(boundary_seqs) - 1
    )


def test_rollup_matches_direct_aggregation(spark, awkward_dir):
    trades_df = read_table(spark, awkward_dir, "trades")
    rollup_df = rollup(candles(trades_df), [60]).drop("width_minutes", "minutes")
    assert_rows_equal(rollup_df, rows(candles(trades_df, timedelta(hours=1))))
