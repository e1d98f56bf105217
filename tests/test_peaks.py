"""Test that day-level pruning preserves record highs and drawdown troughs, even with tied prices."""

import random

import pytest

from tests import plain
from tests.support import assert_rows_equal, make_candle, frame
from tickbars.operators.peaks import max_drawdown, find_record_highs
from tickbars.schemas import CANDLE_SCHEMA


@pytest.fixture(scope="module")
def candles() -> list[dict]:
    """Generate price series with few distinct values and about three candles per day."""
    rng = random.Random(0)
    price_paths = [
        [rng.randint(1, 6) for _ in range(rng.randint(1, 25))] for _ in range(80)
    ]
    price_paths += [range(1, 20), range(20, 1, -1), [3] * 20]
    return [
        make_candle(500 * step, float(price), f"S{symbol_index}")
        for symbol_index, prices in enumerate(price_paths)
        for step, price in enumerate(prices)
    ]


def test_record_highs_match_sequential_reference(spark, candles):
    expected = []
    for symbol, history in plain.group_candles_by_symbol(candles, "high").items():
        record_high = (None, None)
        for candle in history:
            if record_high[0] is None or candle["high"] > record_high[0]:
                expected.append(
                    (symbol, candle["start_time"], candle["high"], *record_high)
                )
                record_high = (candle["high"], candle["start_time"])
    assert_rows_equal(find_record_highs(frame(spark, candles, CANDLE_SCHEMA)), expected)


def test_drawdowns_match_sequential_reference(spark, candles):
    expected = []
    for symbol, history in plain.group_candles_by_symbol(candles, "close").items():
        closes, times = (
            [candle[name] for candle in history] for name in ("close", "start_time")
        )
        drawdowns = [1 - close / max(closes[: n + 1]) for n, close in enumerate(closes)]
        trough_index = drawdowns.index(max(drawdowns))
        peak = max(closes[: trough_index + 1])
        recovery_times = (
            times[n] for n in range(trough_index + 1, len(closes)) if closes[n] >= peak
        )
        details = (
            times[trough_index],
            peak,
            times[closes.index(peak)],
            next(recovery_times, None),
        )
        expected.append(
            (
                symbol,
                drawdowns[trough_index],
                *(details if drawdowns[trough_index] else [None] * 4),
            )
        )
    assert_rows_equal(max_drawdown(frame(spark, candles, CANDLE_SCHEMA)), expected)
