import random

import numpy as np
import pytest

from tests import plain
from tests.support import assert_rows_equal, timestamp_at, make_candle, frame, records
from tickbars.operators import indicators
from tickbars.queries import analytics
from tickbars.schemas import CANDLE_SCHEMA


@pytest.fixture(scope="module")
def long_history() -> list[dict]:
    """Generate 4,000 candles over several weeks, with a long flat period and an extreme outlier."""
    rng = random.Random(3)
    minute = -3000
    close = 100.0
    candles = []
    for index in range(4000):
        minute += rng.choices([1, 2, 1500], [90, 9, 1])[0]
        close *= 1 if 2000 < index < 3400 else 1 + rng.gauss(0, 0.01)
        price = 1e60 if index == 700 else close
        candles.append(make_candle(minute, price, high=price * 1.01, low=price * 0.98))
    return candles


def reference_ema(values, span: int) -> np.ndarray:
    averages = [values[0]]
    for value in values[1:]:
        averages.append(averages[-1] + 2 / (span + 1) * (value - averages[-1]))
    return np.array(averages)


def assert_macd(result, candles: list[dict], spans=(12, 26, 9)) -> None:
    actual_by_symbol = plain.group_rows(
        records(result.orderBy("start_time")), lambda row: row["symbol"]
    )
    histories = plain.group_candles_by_symbol(candles, "close")
    assert actual_by_symbol.keys() == histories.keys()
    for symbol, history in histories.items():
        closes = [row["close"] for row in history]
        fast = reference_ema(closes, spans[0])
        slow = reference_ema(closes, spans[1])
        expected = np.array(
            [fast, slow, fast - slow, reference_ema(fast - slow, spans[2])]
        ).T
        actual = np.array([list(row.values())[2:] for row in actual_by_symbol[symbol]])
        assert [row["start_time"] for row in actual_by_symbol[symbol]] == [
            c["start_time"] for c in history
        ]
        assert (
            np.abs(actual - expected) <= 1e-12 * np.maximum(fast, slow)[:, None]
        ).all()
        assert actual[0].tolist() == [closes[0], closes[0], 0, 0]


def reference_rsi(candles: list[dict]) -> list[tuple]:
    results = []
    for symbol, history in plain.group_candles_by_symbol(
        candles, "high", "low", "close"
    ).items():
        changes, smoothed = [], None
        for index, row in enumerate(history):
            if index:
                high, low, close = (
                    row[n] - history[index - 1]["close"]
                    for n in CANDLE_SCHEMA.names[4:7]
                )
                true_range = max(row["high"] - row["low"], abs(high), abs(low))
                changes.append(np.array([max(close, 0), max(-close, 0), true_range]))
            if index < 14:
                results.append((symbol, row["start_time"], None, None))
                continue
            smoothed = (
                sum(changes) / 14 if index == 14 else (13 * smoothed + changes[-1]) / 14
            )
            gain, loss, true_range = smoothed.tolist()
            rsi = 100 * gain / (gain + loss) if gain + loss else 50.0
            results.append((symbol, row["start_time"], rsi, true_range))
    return results


def test_macd_matches_reference(spark, market_dir):
    assert_macd(
        analytics.macd_signals(spark, market_dir),
        plain.table(market_dir, "candle_lake"),
    )


@pytest.mark.parametrize("spans", [(12, 26, 9), (5, 35, 5), (2, 400, 3)])
def test_macd_propagates_state_across_blocks(spark, long_history, spans):
    assert_macd(
        indicators.compute_macd(frame(spark, long_history, CANDLE_SCHEMA), *spans),
        long_history,
        spans,
    )


def test_rsi_and_atr_match_reference(spark, market_dir):
    expected = reference_rsi(plain.table(market_dir, "candle_lake"))
    assert_rows_equal(analytics.relative_strength(spark, market_dir), expected)


def test_rsi_and_atr_preserve_state_across_long_flat_period(spark, long_history):
    result = indicators.relative_strength(frame(spark, long_history, CANDLE_SCHEMA))
    assert_rows_equal(result, reference_rsi(long_history))


@pytest.mark.parametrize("gap", [1000, 20_000])
def test_smoothing_initializes_correctly_with_sparse_candles(spark, gap):
    candles = [
        make_candle((n - 5) * gap, 100.0 + n * n % 11, high=120.0 + n)
        for n in range(40)
    ]
    candles_df = frame(spark, candles, CANDLE_SCHEMA)
    assert_macd(indicators.compute_macd(candles_df), candles)
    assert_rows_equal(indicators.relative_strength(candles_df), reference_rsi(candles))


def test_close_near_max_double_does_not_overflow(spark):
    closes = [1e300 if n == 399 else 100.0 + n % 7 for n in range(3000)]
    candles = [make_candle(*args) for args in enumerate(closes)]
    candles_df = frame(spark, candles, CANDLE_SCHEMA)
    assert_macd(indicators.compute_macd(candles_df), candles)
    assert_rows_equal(indicators.relative_strength(candles_df), reference_rsi(candles))


def test_bollinger_bands_use_row_window_across_gaps_and_slices(spark, long_history):
    closes = np.array([row["close"] for row in long_history])
    expected = []
    for index, row in enumerate(long_history):
        bands = (None, None, None)
        if index >= 19:
            window = closes[index - 19 : index + 1]
            bands = (window.mean() + sign * 2 * window.std() for sign in (0, 1, -1))
        expected.append(("AAA", row["start_time"], row["close"], *bands))
    assert_rows_equal(
        indicators.compute_bollinger_bands(frame(spark, long_history, CANDLE_SCHEMA)),
        expected,
    )


def test_trailing_window_excludes_candle_exactly_24_hours_old(spark):
    candles = [
        make_candle(10, 9.0, volume=1e18),
        make_candle(1449, 2.0),
        make_candle(1450, 4.0),
    ]
    assert_rows_equal(
        indicators.compute_trailing_day_stats(frame(spark, candles, CANDLE_SCHEMA)),
        [
            ("AAA", timestamp_at(10), 1, 9.0, 9.0, 9.0, 1e18, 1.0),
            ("AAA", timestamp_at(1449), 2, 9.0, 9.0, 2.0, 1e18, 2 / 9),
            ("AAA", timestamp_at(1450), 2, 2.0, 4.0, 2.0, 2.0, 2.0),
        ],
    )
