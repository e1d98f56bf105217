import math

import numpy as np

from tests.support import (
    assert_rows_equal,
    make_candle,
    frame,
    make_candles_from_returns,
)
from tickbars.operators import backtest
from tickbars.schemas import CANDLE_SCHEMA


def reference_backtest(closes: list[float], fast: int, slow: int) -> tuple:
    equity = 1.0
    peak = 1.0
    max_drawdown = 0.0
    n_orders = 0
    is_long = False
    long_signal = False
    for n, close in enumerate(closes):
        equity *= close / closes[n - 1] if is_long else 1
        if is_long != long_signal:
            is_long = long_signal
            n_orders = n_orders + 1
            equity = equity * 0.999
        peak = max(peak, equity)
        max_drawdown = max(max_drawdown, 1 - equity / peak)
        moving_averages = [
            np.mean(closes[: n + 1][-window:]) for window in (fast, slow)
        ]
        long_signal = bool(
            n + 1 >= slow and moving_averages[0] > 1.000000001 * moving_averages[1]
        )
    return n_orders, math.log(equity), max_drawdown, math.log(closes[-1] / closes[0])


def test_sliced_backtest_matches_sequential_reference(spark, monkeypatch):
    monkeypatch.setattr(backtest, "_SLICE_CANDLES", 37)
    log_returns = np.random.default_rng(0).normal(0, 0.01, 1600)
    returns_by_symbol = {
        "walk": log_returns,
        "flat": [0.0] * 80,
        "short": log_returns[:9],
        "single": [],
    }
    candles = {
        symbol: make_candles_from_returns(returns, symbol)
        for symbol, returns in returns_by_symbol.items()
    }
    expected = [
        (
            symbol,
            fast,
            slow,
            *reference_backtest([row["close"] for row in rows], fast, slow),
        )
        for symbol, rows in candles.items()
        for fast in (2, 5)
        for slow in (10, 50)
    ]
    candles_df = frame(spark, sum(candles.values(), []), CANDLE_SCHEMA)
    assert_rows_equal(
        backtest.crossover_backtest(candles_df, (2, 5), (10, 50)),
        expected,
        tolerance=1e-9,
    )


def test_drops_invalid_candles_and_keeps_duplicates(spark):
    history = make_candles_from_returns(np.random.default_rng(1).normal(0, 0.01, 120))
    valid = sorted(history + history[::7], key=lambda row: row["start_time"])
    closes = [None, math.nan, math.inf, 0.0, -1.0]
    invalid = [
        make_candle(200 + n, close) for n, close in enumerate(closes)
    ] + make_candles_from_returns([0.1] * 20, None)
    expected = [
        ("AAA", 2, 10, *reference_backtest([row["close"] for row in valid], 2, 10))
    ]
    candles_df = frame(spark, valid + invalid, CANDLE_SCHEMA)
    assert_rows_equal(
        backtest.crossover_backtest(candles_df, (2,), (10,)), expected, tolerance=1e-9
    )
