import math
from itertools import combinations

import numpy as np
import pytest

from tests import plain
from tests.support import (
    assert_rows_equal,
    make_candle,
    frame,
    make_candles_from_returns,
)
from tickbars.operators.correlation import find_comovement_groups, compute_correlations
from tickbars.schemas import CANDLE_SCHEMA
from tickbars.session import session_setting

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY


def reference_correlations(candles: list[dict]) -> list[tuple]:
    returns, pairs = plain.returns(candles), []
    for a, b in combinations(sorted(returns), 2):
        common_times = returns[a].keys() & returns[b].keys()
        x, y = ([returns[symbol][time] for time in common_times] for symbol in (a, b))
        if len(common_times) >= 30:
            statistics = (None, None)
            if len(set(x)) > 1 and len(set(y)) > 1:
                statistics = (
                    np.corrcoef(x, y)[0, 1],
                    np.cov(x, y)[0, 1] / np.var(y, ddof=1),
                )
            pairs.append((a, b, len(common_times), *statistics))
    return pairs


@pytest.mark.parametrize("symbols_per_block", [2, 100])
def test_correlations_match_reference_across_weeks_and_blocks(spark, symbols_per_block):
    rng, candles = np.random.default_rng(0), []
    for week in range(3):
        for index, symbol in enumerate(["a", "B", "É", "ﬁ", "𝔘", ""]):
            returns = rng.normal(week / 100, 0.01, 25)
            candles += make_candles_from_returns(
                returns, symbol, week * MINUTES_PER_WEEK + 3 * index
            )
        candles += make_candles_from_returns(
            0.01 + rng.normal(0, 1e-8, 40), "nearly steady", week * MINUTES_PER_WEEK
        )
        candles += [
            make_candle(week * MINUTES_PER_WEEK + n, 3.0**n, "tripling")
            for n in range(30)
        ]
        candles += [
            make_candle(week * MINUTES_PER_WEEK + n, 7.0 + (n > 50), "flat at first")
            for n in range(60)
        ]
    candles += make_candles_from_returns(rng.normal(0, 0.01, 29), "too short")

    result = compute_correlations(
        frame(spark, candles, CANDLE_SCHEMA), symbols_per_block=symbols_per_block
    )
    assert_rows_equal(result, reference_correlations(candles), tolerance=1e-9)


@pytest.mark.parametrize(
    ("symbols_per_block", "partitions"), [(100, 1), (100, 8), (2, 12)]
)
def test_correlations_match_reference_across_partitions_with_dirty_data(
    spark, symbols_per_block, partitions
):
    rng, candles = np.random.default_rng(2), []
    # Each time range crosses midnight, and the first predates the Unix epoch.
    for start in (day * MINUTES_PER_DAY - 20 for day in (-25_000, *range(5))):
        for index, symbol in enumerate(["b", "A", "", None]):
            candles += make_candles_from_returns(
                rng.normal(0, 0.01, 40), symbol, start + index
            )
        candles += [make_candle(start + n, 2.0**n, "doubling") for n in range(40)]
        invalid_closes = [None, math.nan, math.inf, 0.0, -1.0]
        candles += [
            make_candle(start + 41 + n, close, "b")
            for n, close in enumerate(invalid_closes)
        ]
    candles += make_candles_from_returns(
        rng.normal(0, 0.01, 40), "alone", 9 * MINUTES_PER_DAY
    )
    candles += candles[::7]

    with session_setting(spark, "spark.sql.shuffle.partitions", str(partitions)):
        result = compute_correlations(
            frame(spark, candles, CANDLE_SCHEMA), symbols_per_block=symbols_per_block
        )
        assert_rows_equal(result, reference_correlations(candles), tolerance=1e-9)


def test_correlations_combine_dense_and_sparse_days_in_one_task(spark):
    returns = np.random.default_rng(3).normal(0, 0.01, (3, 2 * MINUTES_PER_DAY))
    candles = (
        make_candles_from_returns(returns[0], "c")
        + make_candles_from_returns(returns[1], "b", MINUTES_PER_DAY // 2)
        + make_candles_from_returns(returns[2], "a", MINUTES_PER_DAY + 9)
    )
    for day in range(5, 9):
        candles += make_candles_from_returns(
            returns[0, :day], "a", day * MINUTES_PER_DAY
        ) + make_candles_from_returns(returns[1, :day], "c", day * MINUTES_PER_DAY)
    with session_setting(spark, "spark.sql.shuffle.partitions", "1"):
        result = compute_correlations(frame(spark, candles, CANDLE_SCHEMA))
        assert_rows_equal(result, reference_correlations(candles), tolerance=1e-9)


def test_single_symbol_produces_no_pairs(spark):
    assert_rows_equal(
        compute_correlations(
            frame(spark, make_candles_from_returns([0.01, -0.02] * 50), CANDLE_SCHEMA)
        ),
        [],
    )


def test_comovement_groups_include_transitively_linked_symbols(spark):
    shocks = np.random.default_rng(1).normal(0, 0.01, (14, 2000))
    candles = [
        c
        for n in range(8)
        for c in make_candles_from_returns(shocks[n : n + 4].sum(axis=0), f"S{7 - n}")
    ]
    candles += make_candles_from_returns(shocks[13], "alone") + [
        make_candle(0, 1.0, "no return")
    ]
    expected = [(f"S{n}", "S0", 8, 1 if n in (0, 7) else 2) for n in range(8)]
    result = find_comovement_groups(frame(spark, candles, CANDLE_SCHEMA))
    assert_rows_equal(result, [*expected, ("alone", "alone", 1, 0)])
