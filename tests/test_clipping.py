import statistics

import pytest

from tests import plain
from tests.support import assert_rows_equal, timestamp_at, frame, trade
from tickbars.operators.clipping import sigma_clip_prices
from tickbars.queries import trades as queries
from tickbars.schemas import ARCHIVED_TRADE_SCHEMA
from tickbars.sources.tables import read_table


def reference_clipping(trades: list[dict]) -> list[tuple]:
    results = []
    for symbol, history in plain.group_trades_by_symbol(trades, "price").items():
        for hour, hourly_trades in plain.group_rows(
            history, lambda t: plain.hour_of(t["timestamp"])
        ).items():
            prices, iterations = [row["price"] for row in hourly_trades], 0
            while len(prices) > 1:
                mean = statistics.fmean(prices)
                threshold = 3 * statistics.stdev(prices) + 1e-9 * mean
                inliers = [price for price in prices if abs(price - mean) <= threshold]
                if len(inliers) == len(prices):
                    break
                prices, iterations = inliers, iterations + 1
            mean = statistics.fmean(prices)
            results.append(
                (symbol, hour, len(hourly_trades), len(prices), iterations, mean)
            )
    return results


def test_hourly_clipping_matches_reference(spark, market_dir):
    expected = reference_clipping(plain.table(market_dir, "trades"))
    assert_rows_equal(queries.clipped_reference_prices(spark, market_dir), expected)


def test_hours_exceeding_max_levels_per_task_match_reference(spark, awkward_dir):
    result_df = sigma_clip_prices(
        read_table(spark, awkward_dir, "trades"), max_levels_per_task=3
    )
    assert_rows_equal(result_df, reference_clipping(plain.table(awkward_dir, "trades")))


@pytest.mark.parametrize("max_levels", [1, 1000])
def test_iteratively_removes_masked_outliers(spark, max_levels):
    prices = [0.1] * 40 + [100.0**power for power in range(1, 8)]
    trades = [trade(seq, timestamp_at(), price) for seq, price in enumerate(prices)]
    result_df = sigma_clip_prices(
        frame(spark, trades, ARCHIVED_TRADE_SCHEMA), max_levels_per_task=max_levels
    )
    assert_rows_equal(result_df, [("AAA", timestamp_at(), 47, 40, 7, 0.1)])
