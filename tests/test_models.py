import math

import numpy as np
import pytest

from tests import plain
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_candle,
    frame,
    records,
    rows,
    make_candles_from_returns,
)
from tickbars.models import factors
from tickbars.models.anomalies import compute_anomaly_scores
from tickbars.models.direction import predict_directions
from tickbars.models.forecast import forecast_absolute_returns
from tickbars.models.garch import forecast_garch_variance
from tickbars.models.regimes import FEATURE_COLUMNS, cluster_regimes
from tickbars.queries import models
from tickbars.schemas import CANDLE_SCHEMA, OHLCV_COLUMNS
from tickbars.sources.tables import read_table


@pytest.fixture
def lake(market_dir) -> list[dict]:
    return plain.table(market_dir, "candle_lake")


def split_train_test(examples: list[tuple]) -> tuple[list, list]:
    times = [example[1] for example in examples]
    cutoff = min(times) + (max(times) - min(times)) * 4 / 5
    return [e for e in examples if e[1] < cutoff], [
        e for e in examples if e[1] >= cutoff
    ]


class TestForecast:
    def test_matches_numpy_least_squares(self, spark, market_dir, lake):
        examples = []
        for symbol, returns in plain.returns(lake).items():
            abs_returns = np.abs(list(returns.values()))
            for n, time in list(enumerate(returns))[30:]:
                features = [
                    1,
                    *(abs_returns[n - lookback : n].mean() for lookback in (1, 5, 30)),
                ]
                examples.append((symbol, time, abs_returns[n], features))
        train_set, test_set = split_train_test(examples)
        weights = np.linalg.lstsq([e[3] for e in train_set], [e[2] for e in train_set])[
            0
        ]
        expected = [(*example[:3], weights @ example[3]) for example in test_set]
        assert_rows_equal(models.volatility_forecast(spark, market_dir), expected)

    @pytest.mark.parametrize("closes", [[1.0], [1.0, 2.0], [1.0, 1.0, 2.0, 2.0]])
    def test_predicts_null_when_features_are_rank_deficient(self, spark, closes):
        candles = [make_candle(n, closes[n % len(closes)]) for n in range(132)]
        predicted = rows(
            forecast_absolute_returns(frame(spark, candles, CANDLE_SCHEMA)).select(
                "predicted"
            )
        )
        assert predicted == [(None,)] * 21


class TestDirection:
    def test_log_loss_is_no_worse_than_baseline(self, spark, market_dir, lake):
        examples = [
            (
                symbol,
                c["start_time"],
                c["close"] > b["close"],
                np.sign(b["close"] - a["close"]),
            )
            for symbol, history in plain.group_candles_by_symbol(lake, "close").items()
            for a, b, c in zip(history, history[1:], history[2:])
            if c["start_time"] - a["start_time"] == 2 * plain.MINUTE
            and c["close"] != b["close"]
        ]
        train_set, test_set = split_train_test(examples)
        by_sign = plain.group_rows(train_set, lambda example: example[3])
        baseline_p_up = {
            sign: (sum(e[2] for e in by_sign[sign]) + 1) / (len(by_sign[sign]) + 2)
            for sign in (-1, 0, 1)
        }
        baseline_loss = self.log_loss((e[2], baseline_p_up[e[3]]) for e in test_set)

        scores = rows(models.direction_classifier(spark, market_dir))
        assert_rows_equal(
            [row[:3] for row in scores], [example[:3] for example in test_set]
        )
        loss = self.log_loss(row[2:] for row in scores)
        assert loss <= baseline_loss + 0.01

        evaluation = predict_directions(
            read_table(spark, market_dir, "candle_lake")
        ).evaluation
        assert_rows_equal(
            evaluation, [(len(train_set), len(test_set), loss, baseline_loss)]
        )

    def test_beats_baseline_on_lag_two_autocorrelation(self, spark):
        returns = np.random.default_rng(0).normal(0, 0.001, 4000)
        for n in range(2, len(returns)):
            returns[n] -= 0.7 * returns[n - 2]
        metrics = predict_directions(
            frame(spark, make_candles_from_returns(returns), CANDLE_SCHEMA)
        ).evaluation.first()
        assert metrics.log_loss < metrics.baseline_log_loss - 0.1

    def test_scores_have_no_lookahead_bias(self, spark):
        returns = np.random.default_rng(1).normal(0, 0.001, 500)
        altered_returns = np.concatenate([returns[:450], -5 * returns[450:]])
        original_df, altered_df = (
            predict_directions(
                frame(spark, make_candles_from_returns(series), CANDLE_SCHEMA)
            ).scores.drop("went_up")
            for series in (returns, altered_returns)
        )
        cutoff = timestamp_at(451)
        assert_rows_equal(
            original_df[original_df.start_time <= cutoff],
            rows(altered_df[altered_df.start_time <= cutoff]),
        )

    def test_probability_stays_below_one_when_prices_only_rise(self, spark):
        scores = predict_directions(
            frame(spark, make_candles_from_returns([0.01] * 100), CANDLE_SCHEMA)
        ).scores
        assert all(0.9 < row["p_up"] < 1 for row in records(scores))

    @staticmethod
    def log_loss(outcomes) -> float:
        return -np.mean(
            [math.log(p_up if went_up else 1 - p_up) for went_up, p_up in outcomes]
        )


class TestRegimes:
    def test_computes_and_clusters_hourly_features(self, spark, market_dir, lake):
        expected = []
        for symbol, returns in plain.returns(lake).items():
            for hour, times in plain.group_rows(returns, plain.hour_of).items():
                hour_returns = np.array([returns[time] for time in times])
                features = (
                    len(hour_returns),
                    np.sqrt(np.mean(hour_returns**2)),
                    np.mean(hour_returns > 0),
                )
                expected += (
                    [(symbol, hour, *features)] if len(hour_returns) >= 10 else []
                )
        result = models.regime_clusters(spark, market_dir)
        assert_rows_equal(result.drop("regime"), expected)
        self.assert_good_clusters(result)

    def test_keeps_four_regimes_when_most_hours_are_identical(self, spark):
        rng = np.random.default_rng(2)
        volatile_candles = make_candles_from_returns(
            rng.normal(0, 0.01, 1500), "live", -1
        )
        candles = (
            make_candles_from_returns([0.0] * 12_000, "flat", -1) + volatile_candles
        )
        self.assert_good_clusters(cluster_regimes(frame(spark, candles, CANDLE_SCHEMA)))

    def test_identical_hours_share_a_regime(self, spark):
        result = cluster_regimes(
            frame(
                spark,
                make_candles_from_returns([0.0] * 600, first_minute=-1),
                CANDLE_SCHEMA,
            )
        )
        assert len({row["regime"] for row in records(result)}) == 1

    @staticmethod
    def assert_good_clusters(result) -> None:
        hours = records(result.orderBy("volatility", "symbol", "hour_start"))
        features = np.array(
            [[hour[name] for name in FEATURE_COLUMNS] for hour in hours]
        )
        points = (features - features.mean(axis=0)) / np.where(
            features.std(axis=0) > 0, features.std(axis=0), 1
        )
        labels = np.array([hour["regime"] for hour in hours])
        assert set(labels) == {0, 1, 2, 3}

        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.98
        baseline_inertia = sum(
            len(quartile) * quartile.var(axis=0).sum()
            for quartile in np.array_split(points, 4)
        )
        assert (
            squared_distances[np.arange(len(points)), labels].sum() <= baseline_inertia
        )


def test_anomaly_scores_match_squared_mahalanobis_distance(spark, market_dir, lake):
    expected = []
    for symbol, history in plain.group_candles_by_symbol(lake, *OHLCV_COLUMNS).items():
        features = [
            (c["close"] / c["open"], c["high"] / c["low"], c["volume"]) for c in history
        ]
        points = np.log(features)
        if len(points) < 30 or not np.ptp(points, axis=0).all():
            continue
        if np.linalg.det(np.corrcoef(points.T)) >= 1e-6:
            centred = points - points.mean(axis=0)
            scores = (
                (centred * np.linalg.solve(np.cov(points.T), centred.T).T)
                .sum(axis=1)
                .tolist()
            )
            expected += [
                (symbol, c["start_time"], s, s > 16.27) for c, s in zip(history, scores)
            ]
    assert_rows_equal(
        models.candle_anomaly_scores(spark, market_dir), expected, tolerance=1e-9
    )


def test_anomaly_scores_exclude_symbols_with_constant_feature_after_repartition(spark):
    rng = np.random.default_rng(0)
    candles = [
        make_candle(minute, close, f"S{n}", open=1.0, high=3 + high, volume=0.1 + n / 7)
        for n in range(60)
        for minute, (close, high) in enumerate(rng.uniform(1, 2, (50, 2)))
    ]
    assert_rows_equal(
        compute_anomaly_scores(frame(spark, candles, CANDLE_SCHEMA).repartition(7)), []
    )


class TestFactors:
    def test_matches_leading_eigenvectors(self, spark, market_dir, lake):
        self.assert_eigenvectors(models.return_factors(spark, market_dir), lake)

    @pytest.mark.parametrize("starts", [[0], [0, 0], [0] * 9, range(0, 900, 100)])
    def test_handles_identical_or_disjoint_series_across_tiles(
        self, spark, monkeypatch, starts
    ):
        monkeypatch.setattr(factors, "_TILE_CELLS", 64)
        returns = np.random.default_rng(0).normal(0, 0.01, 40)
        candles = [
            c
            for n, start in enumerate(starts)
            for c in make_candles_from_returns(returns, f"S{n}", start)
        ]
        self.assert_eigenvectors(
            factors.compute_return_factors(frame(spark, candles, CANDLE_SCHEMA)),
            candles,
        )

    @pytest.mark.parametrize("minutes", [2, 50, 3000])
    def test_eigensolver_converges_in_few_passes_without_dominant_factor(self, minutes):
        returns = np.random.default_rng(0).normal(size=(1500, minutes))
        passes = []
        returns /= np.linalg.norm(returns, axis=1, keepdims=True)
        gram_matrix = returns @ returns.T

        def multiply(vectors: np.ndarray) -> np.ndarray:
            passes.append(vectors.shape[1])
            return gram_matrix @ vectors

        eigenvalues, eigenvectors = factors.compute_leading_eigenpairs(
            multiply, 1500, 3
        )
        assert eigenvalues == pytest.approx(
            np.linalg.eigvalsh(gram_matrix)[:-4:-1], abs=1e-6
        )
        assert (
            np.linalg.norm(
                gram_matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0
            ).max()
            < 1e-4
        )
        assert len(passes) < 40

    @staticmethod
    def assert_eigenvectors(result, candles: list[dict]) -> None:
        returns = plain.returns(candles)
        series = {s: r for s, r in returns.items() if len(r) >= 30 and any(r.values())}
        symbols = sorted(series)
        times = set().union(*series.values())
        matrix = np.array(
            [[series[symbol].get(time, 0) for time in times] for symbol in symbols]
        )
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        gram_matrix = matrix @ matrix.T
        eigenvalues = np.linalg.eigvalsh(gram_matrix)[::-1][:3]

        expected = [
            (symbol, factor + 1, eigenvalue, eigenvalue / len(symbols))
            for symbol in symbols
            for factor, eigenvalue in enumerate(eigenvalues)
        ]
        actual = rows(result.orderBy("symbol", "factor"))
        assert_rows_equal([row[:4] for row in actual], expected, tolerance=1e-6)
        eigenvectors = np.reshape(
            [row[4] for row in actual], (len(symbols), len(eigenvalues))
        )
        assert np.allclose(
            eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-6
        )
        assert (
            np.linalg.norm(
                gram_matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0
            ).max()
            < 1e-4
        )


class TestGarch:
    def test_recovers_parameters_from_simulated_returns(self, spark):
        omega, alpha, beta = 5e-8, 0.1, 0.85
        variance, returns = omega / (1 - alpha - beta), []
        for shock in np.random.default_rng(0).normal(size=20_000):
            returns.append(shock * math.sqrt(variance))
            variance = omega + alpha * returns[-1] ** 2 + beta * variance

        [fit] = records(
            forecast_garch_variance(
                frame(spark, make_candles_from_returns(returns), CANDLE_SCHEMA),
                block=3000,
            )
        )
        assert (fit["alpha"], fit["beta"]) == pytest.approx((alpha, beta), abs=0.02)
        assert fit["next_variance"] == pytest.approx(variance, rel=0.1)
        self.assert_follows_the_recursion(fit, returns)

    def test_high_persistence_fit_is_independent_of_block_size(self, spark):
        volatility = 0.01 * np.exp(np.linspace(0, 0.35, 12_000))
        returns = np.random.default_rng(1).normal(0, volatility).tolist()
        candles_df = frame(spark, make_candles_from_returns(returns), CANDLE_SCHEMA)
        small_block_fit, large_block_fit = (
            records(forecast_garch_variance(candles_df, block=size))[0]
            for size in (170, 20_000)
        )
        assert_rows_equal(
            [tuple(small_block_fit.values())],
            [tuple(large_block_fit.values())],
            tolerance=0,
        )
        assert large_block_fit["beta"] > 0.995
        self.assert_follows_the_recursion(small_block_fit, returns)

    def test_fits_each_symbol_as_well_as_coarse_grid_search(
        self, spark, market_dir, lake
    ):
        series = {s: list(r.values()) for s, r in plain.returns(lake).items()}
        fits = {
            fit["symbol"]: fit
            for fit in records(models.garch_volatility(spark, market_dir))
        }
        assert fits.keys() == {symbol for symbol, returns in series.items() if returns}
        for symbol, fit in fits.items():
            if not any(series[symbol]):
                assert (fit["status"], fit["horizon_variance"]) == ("never_moves", 0)
                continue
            self.assert_follows_the_recursion(fit, series[symbol])
            if len(series[symbol]) < 100:
                assert (fit["status"], fit["alpha"], fit["beta"]) == (
                    "too_few_returns",
                    0,
                    0,
                )
                continue
            param_grid = ((a / 10, b / 10) for a in range(10) for b in range(10 - a))
            best_log_likelihood = max(
                self.recursion(series[symbol], *params)[0] for params in param_grid
            )
            assert fit["log_likelihood"] >= best_log_likelihood - 0.5

    def assert_follows_the_recursion(self, fit: dict, returns: list[float]) -> None:
        assert fit["omega"] > 0 and min(fit["alpha"], fit["beta"]) >= 0
        log_likelihood, variance = self.recursion(returns, fit["alpha"], fit["beta"])
        expected = [variance]
        while len(expected) < 60:
            expected.append(fit["omega"] + (fit["alpha"] + fit["beta"]) * expected[-1])
        assert fit["return_count"] == len(returns)
        assert fit["log_likelihood"] == pytest.approx(log_likelihood, rel=1e-8)
        assert fit["horizon_variance"] == pytest.approx(sum(expected), rel=1e-8, abs=0)

    @staticmethod
    def recursion(
        returns: list[float], alpha: float, beta: float
    ) -> tuple[float, float]:
        variance = long_run_variance = sum(r**2 for r in returns) / len(returns)
        log_likelihood = 0.0
        for r in returns:
            log_likelihood -= (math.log(2 * math.pi * variance) + r**2 / variance) / 2
            variance = (
                (1 - alpha - beta) * long_run_variance + alpha * r**2 + beta * variance
            )
        return log_likelihood, variance
