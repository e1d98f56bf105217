import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import plain
from tests.support import assert_rows_equal, timestamp_at, frame, trade
from tickbars.operators.range_bars import find_bar_ends, build_range_bars
from tickbars.queries import trades as queries
from tickbars.schemas import ARCHIVED_TRADE_SCHEMA


def reference_range_bars(trades: list[dict], ratio: float = 1.005) -> list[tuple]:
    bars = []
    for symbol, history in plain.group_trades_by_symbol(
        trades, "price", "volume"
    ).items():
        bar_index, bar_trades = 0, []
        for row in history:
            bar_trades.append(row)
            prices = [t["price"] for t in bar_trades]
            is_complete = max(prices) > ratio * min(prices)
            if is_complete or row is history[-1]:
                times = (bar_trades[0]["timestamp"], row["timestamp"])
                ohlc = (prices[0], max(prices), min(prices), prices[-1])
                volume = sum(t["volume"] for t in bar_trades)
                bars.append(
                    (
                        symbol,
                        bar_index,
                        *times,
                        *ohlc,
                        volume,
                        len(bar_trades),
                        is_complete,
                    )
                )
                bar_index, bar_trades = bar_index + 1, []
    return bars


def test_matches_sequential_reference(spark, market_dir):
    expected = reference_range_bars(plain.table(market_dir, "trades"))
    assert_rows_equal(queries.range_bars(spark, market_dir), expected)


@pytest.mark.usefixtures("few_cuts")
def test_slices_too_large_for_memory_are_split(spark, awkward_dir):
    expected = reference_range_bars(plain.table(awkward_dir, "trades"))
    assert_rows_equal(queries.range_bars(spark, awkward_dir), expected)


def test_matches_reference_on_edge_case_price_paths(spark):
    price_paths = {
        "steady rise": [100 * 1.0007**n for n in range(400)],
        "slow fall": [100 - n / 300 for n in range(400)],
        "flat": [5.0] * 400,
        "flat, then a jump": [5.0] * 399 + [6.0],
        "zigzag": [100.0 + n % 2 for n in range(400)],
        "exactly the ratio": [200.0, 1.005 * 200.0] * 20,
        "lone": [1.0],
    }
    trades = [
        trade(1000 * symbol_index + n, timestamp_at(), price, symbol=symbol)
        for symbol_index, (symbol, prices) in enumerate(price_paths.items())
        for n, price in enumerate(prices)
    ]
    assert_rows_equal(
        build_range_bars(frame(spark, trades, ARCHIVED_TRADE_SCHEMA)),
        reference_range_bars(trades),
    )


@given(
    st.lists(st.integers(95, 105), min_size=1, max_size=70),
    st.sampled_from([1, 1.02, 1.09]),
)
def test_bars_end_at_first_trade_exceeding_ratio(prices, ratio):
    def find_expected_end(start: int) -> int:
        windows = ((n, prices[start : n + 1]) for n in range(start, len(prices)))
        return next(
            (n for n, window in windows if max(window) > ratio * min(window)),
            len(prices),
        )

    assert find_bar_ends(np.array(prices, float), ratio).tolist() == list(
        map(find_expected_end, range(len(prices)))
    )


def test_rejects_ratio_below_one(spark):
    with pytest.raises(ValueError, match="below 1"):
        build_range_bars(frame(spark, [], ARCHIVED_TRADE_SCHEMA), ratio=0.5)
