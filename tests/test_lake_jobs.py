import math
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_candle,
    frame,
    records,
    rows,
    run_sql,
    trade,
    write_parquet_file,
)
from tickbars.jobs import lake as lake_jobs
from tickbars.jobs.lake import backfill, compact, merge_backfill, read_merged_lake
from tickbars.jobs.monitor import check_price_alert
from tickbars.jobs.validation import validate_candles, validate_trades
from tickbars.queries.lake import lake_compaction
from tickbars.schemas import CANDLE_SCHEMA, TRADE_SCHEMA
from tickbars.sources import upsert
from tickbars.sources.lake import read_lake, write_lake
from tickbars.sources.tables import read_table


class TestMonitor:
    @pytest.mark.parametrize(
        ("highs", "max_price", "status"),
        [
            ([99999.99, 20.0], 99999.99, "ok"),
            ([100000.0], 100000.0, "ok"),
            ([100000.01, 20.0], 100000.01, "alert"),
            ([math.nan, 200000.0], 200000.0, "alert"),
            ([-1.0, None], -1.0, "ok"),
            ([math.nan, None], None, "no_data"),
        ],
    )
    def test_alerts_strictly_above_the_threshold(
        self, spark, tmp_path, highs, max_price, status
    ):
        write_parquet_file(
            tmp_path / "a.parquet",
            [make_candle(*args) for args in enumerate(highs)],
            CANDLE_SCHEMA,
        )
        [alert] = records(check_price_alert(spark, str(tmp_path)))
        assert (alert["max_price"], alert["status"]) == (max_price, status)
        assert max_price is None or f"{max_price:.2f}" in alert["message"]

    @pytest.mark.parametrize("name", ["", "missing"])
    def test_reports_no_data_for_empty_or_missing_lake(self, spark, tmp_path, name):
        assert (
            check_price_alert(spark, str(tmp_path / name)).first().status == "no_data"
        )

    def test_since_filters_unpartitioned_lake(self, spark, tmp_path):
        write_parquet_file(
            tmp_path / "a.parquet",
            [make_candle(-1, 200000.0), make_candle(0, 5.0)],
            CANDLE_SCHEMA,
        )
        alert = check_price_alert(
            spark, str(tmp_path), since=timestamp_at(0).date()
        ).first()
        assert (alert.candles, alert.max_price, alert.status) == (1, 5.0, "ok")

    def test_since_prunes_earlier_partitions(self, spark, tmp_path):
        write_parquet_file(
            tmp_path / "trade_date=2025-01-01" / "a.parquet",
            [make_candle(0, 5.0)],
            CANDLE_SCHEMA,
        )
        (tmp_path / "trade_date=2024-12-31").mkdir()
        # Deliberately corrupt test file: the read fails unless this partition is pruned.
        (tmp_path / "trade_date=2024-12-31" / "a.parquet").write_bytes(
            b"not a Parquet file"
        )
        assert (
            check_price_alert(spark, str(tmp_path), since=timestamp_at(0).date())
            .first()
            .max_price
            == 5.0
        )

    def test_raises_on_corrupt_file(self, spark, tmp_path):
        # Deliberately corrupt test file.
        (tmp_path / "a.parquet").write_bytes(b"not a Parquet file")
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            check_price_alert(spark, str(tmp_path)).collect()


class TestBackfill:
    def test_rerun_overwrites_previous_output(self, spark, tmp_path):
        backfill(
            frame(spark, [trade(1, timestamp_at(-5000), 9.0)], TRADE_SCHEMA),
            str(tmp_path),
        )
        backfill(
            frame(spark, [trade(2, timestamp_at(7), 2.0)], TRADE_SCHEMA),
            str(tmp_path),
            timedelta(minutes=5),
        )
        assert_rows_equal(
            read_lake(spark, str(tmp_path)),
            [(timestamp_at(5), timestamp_at(10), "AAA", *[2.0] * 4, 1.0)],
        )

    @pytest.mark.parametrize("job", [backfill, merge_backfill])
    def test_rejects_streaming_sink_directory(self, spark, tmp_path, job):
        (tmp_path / "_spark_metadata").mkdir()
        with pytest.raises(ValueError, match="belongs to a stream"):
            job(frame(spark, [], TRADE_SCHEMA), str(tmp_path))


class TestMerge:
    STORED = (
        make_candle(-1, math.nan),
        make_candle(0, 1.0),
        make_candle(1, 1.0),
        make_candle(1, 1.0, None),
    )
    TRADES = (
        trade(1, timestamp_at(1), None),
        trade(2, timestamp_at(1), 5.0, symbol=None),
        trade(3, timestamp_at(2), 6.0),
    )

    @pytest.fixture
    def lake(self, spark, tmp_path) -> Path:
        write_lake(
            frame(spark, list(self.STORED), CANDLE_SCHEMA), str(tmp_path / "lake")
        )
        return tmp_path / "lake"

    def merge(self, spark, lake: Path, trades=TRADES):
        merge_backfill(frame(spark, list(trades), TRADE_SCHEMA), str(lake))
        return read_merged_lake(spark, str(lake)).select(
            "symbol", "start_time", "close", "origin"
        )

    def expected(self) -> list[tuple]:
        return [
            ("AAA", timestamp_at(-1), math.nan, "kept"),
            ("AAA", timestamp_at(0), 1.0, "kept"),
            ("AAA", timestamp_at(1), None, "replaced"),
            (None, timestamp_at(1), 5.0, "replaced"),
            ("AAA", timestamp_at(2), 6.0, "inserted"),
        ]

    def test_rewrites_only_affected_partitions(self, spark, lake):
        original_files = sorted((lake / "trade_date=2024-12-31").iterdir())
        assert_rows_equal(self.merge(spark, lake), self.expected())
        assert sorted((lake / "trade_date=2024-12-31").iterdir()) == original_files
        assert not list((lake / "_staging").iterdir())

    def test_recovers_from_interrupted_partition_overwrite(
        self, spark, lake, monkeypatch
    ):
        def fail_during_publish(*_):
            for file in (lake / "trade_date=2025-01-01").iterdir():
                file.unlink()
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(upsert, "_publish", fail_during_publish)
            self.merge(spark, lake)
        expected_prices = [row[:3] for row in self.expected()]
        assert_rows_equal(self.merge(spark, lake).drop("origin"), expected_prices)

        # Staged data left by the interrupted run must not overwrite later merges.
        self.merge(spark, lake, [trade(4, timestamp_at(2), 7.0)])
        latest_df = self.merge(spark, lake, [])
        assert_rows_equal(
            latest_df.drop("origin"),
            [*expected_prices[:-1], ("AAA", timestamp_at(2), 7.0)],
        )

    def test_rejects_unpartitioned_lake(self, spark, tmp_path):
        write_parquet_file(tmp_path / "a.parquet", list(self.STORED), CANDLE_SCHEMA)
        with pytest.raises(ValueError, match="not partitioned"):
            self.merge(spark, tmp_path)


class TestCompaction:
    def test_reports_statistics_per_partition(self, spark, market_dir):
        expected = run_sql(
            market_dir,
            """SELECT start_time::DATE, count(*), count(DISTINCT symbol), min(start_time),
                      max(start_time), max(high) FILTER (isfinite(high)), 1
               FROM candle_lake GROUP BY 1""",
        )
        result = lake_compaction(spark, market_dir)
        assert_rows_equal(result, [tuple(row.values()) for row in expected.to_pylist()])

    def test_is_idempotent_and_preserves_all_candles(
        self, spark, awkward_dir, tmp_path
    ):
        source = f"{awkward_dir}/candle_lake.parquet"
        for _ in range(2):
            compact(spark, source, str(tmp_path))
        assert_rows_equal(
            read_lake(spark, str(tmp_path)), rows(read_lake(spark, source))
        )

    def test_raises_on_row_count_mismatch(
        self, spark, awkward_dir, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(
            lake_jobs, "write_lake", lambda df, path: write_lake(df.limit(3), path)
        )
        with pytest.raises(RuntimeError, match="holds 3 candles"):
            compact(spark, f"{awkward_dir}/candle_lake.parquet", str(tmp_path))

    @pytest.mark.parametrize(
        "target", ["lake", "lake/", "lake/inner", "", "other/../lake"]
    )
    def test_rejects_overlapping_source_and_target(self, spark, tmp_path, target):
        with pytest.raises(ValueError, match="apart"):
            compact(spark, str(tmp_path / "lake"), f"file:{tmp_path}/{target}")


def test_validation_routes_each_row_to_exactly_one_table(spark, awkward_dir, tmp_path):
    trades_df, products_df, candles_df = (
        read_table(spark, awkward_dir, name)
        for name in ("trades", "products", "candle_lake")
    )
    clean_path, quarantine_path = str(tmp_path / "clean"), str(tmp_path / "quarantine")

    def read_outputs():
        return spark.read.parquet(clean_path).unionByName(
            spark.read.parquet(quarantine_path).drop("reason")
        )

    validate_trades(trades_df, products_df, clean_path, quarantine_path)
    assert_rows_equal(read_outputs(), rows(trades_df.distinct()))
    with pytest.raises(ValueError, match="other columns"):
        validate_candles(candles_df, clean_path, quarantine_path)

    clean_path, quarantine_path = str(tmp_path / "clean-candles"), str(
        tmp_path / "faulty-candles"
    )
    validate_candles(candles_df, clean_path, quarantine_path)
    assert_rows_equal(read_outputs(), rows(candles_df))
