import numpy as np
import pyarrow as pa
import pytest

from tests import plain
from tests.support import frame, records, make_candles_from_returns
from tickbars.operators import pattern_cells
from tickbars.operators.patterns import find_similar_patterns
from tickbars.queries import analytics
from tickbars.schemas import CANDLE_SCHEMA
from tickbars.sources.tables import read_table


def extract_all_patterns(candles: list[dict]) -> dict[tuple, np.ndarray]:
    patterns = {}
    for symbol, returns in plain.returns(candles).items():
        for time in returns:
            window = [
                returns.get(time - lag * plain.MINUTE) for lag in range(14, -1, -1)
            ]
            if None not in window and any(window):
                patterns[symbol, time] = window / np.linalg.norm(window)
    return patterns


def assert_approx_nearest_neighbours(result, candles: list[dict], slack: float) -> None:
    patterns = extract_all_patterns(candles)
    latest_times = dict(patterns.keys())
    matches_by_symbol = plain.group_rows(
        records(result.orderBy("place")), lambda row: row["symbol"]
    )
    assert matches_by_symbol.keys() <= latest_times.keys()
    for symbol, time in latest_times.items():
        distances = {
            key: np.linalg.norm(candidate - patterns[symbol, time])
            for key, candidate in patterns.items()
            if key[1] <= time - 15 * plain.MINUTE
        }
        nearest_distances, matches = (
            sorted(distances.values())[:3],
            matches_by_symbol[symbol],
        )
        keys = [(row["match_symbol"], row["match_time"]) for row in matches]
        actual_distances = [row["distance"] for row in matches]
        assert [row["place"] for row in matches] == [1, 2, 3][: len(nearest_distances)]
        assert all(row["pattern_time"] == time for row in matches)
        assert len(set(keys)) == len(keys) and actual_distances == sorted(
            actual_distances
        )
        assert actual_distances == pytest.approx(
            [distances[key] for key in keys], abs=1e-9
        )
        assert all(
            actual <= slack * nearest + 1e-7
            for actual, nearest in zip(actual_distances, nearest_distances)
        )


def test_matches_are_within_approximation_bound(spark, market_dir):
    result = analytics.similar_patterns(spark, market_dir)
    assert_approx_nearest_neighbours(
        result, plain.table(market_dir, "candle_lake"), slack=1.2
    )


@pytest.mark.parametrize("slack", [1.0, 1.2])
def test_approximation_bound_holds_with_many_bundles_and_probe_blocks(
    spark, data_dir, monkeypatch, slack
):
    monkeypatch.setattr(pattern_cells, "_BUNDLE_PATTERNS", 40)
    monkeypatch.setattr(pattern_cells, "_CELL_PATTERNS", 4)
    candles_df = read_table(spark, data_dir, "candle_lake")
    result = find_similar_patterns(candles_df, slack=slack, probes_per_block=8)
    assert_approx_nearest_neighbours(
        result, plain.table(data_dir, "candle_lake"), slack
    )


def test_fraction_of_pairs_compared_is_small_and_decreases_with_longer_history(spark):
    rng = np.random.default_rng(0)
    compared_fractions = []
    for minutes in (200, 8000):
        closes = np.exp(rng.normal(0, 0.01, (30, minutes + 15)).cumsum(axis=1))
        symbol, minute = np.indices(closes.shape).reshape(2, -1)
        times = pa.array(minute * 60_000_000, pa.timestamp("us", "UTC"))
        columns = {
            "symbol": symbol.astype(str),
            "start_time": times,
            "close": closes.ravel(),
        }
        candles_df = spark.createDataFrame(pa.table(columns))
        pairs_compared = spark.sparkContext.accumulator(0)
        assert (
            len(
                records(
                    find_similar_patterns(candles_df, pairs_compared=pairs_compared)
                )
            )
            == 90
        )
        compared_fractions.append(pairs_compared.value / (30 * 30 * minutes))
    assert 0 < compared_fractions[1] < min(compared_fractions[0] / 4, 0.1)


def test_returns_fewer_matches_when_candidates_are_insufficient(spark):
    returns = np.random.default_rng(0).normal(0, 0.01, 31)
    candles = (
        make_candles_from_returns(returns, "two earlier")
        + make_candles_from_returns(returns[:20], "none", 5)
        + make_candles_from_returns([0.0] * 60, "flat")
    )
    result = find_similar_patterns(frame(spark, candles, CANDLE_SCHEMA))
    assert result.count() == 2
    assert_approx_nearest_neighbours(result, candles, slack=1.0)
