from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import assert_rows_equal, records, rows, run_sql
from tickbars.operators import sketches
from tickbars.queries import feed, sql, trades


def assert_quantiles(row: dict, values: list, percentiles: tuple[int, ...]) -> None:
    values = sorted(values)
    assert row["trades"] == len(values)
    for percentile in percentiles:
        lower_rank, upper_rank = (
            bisect_fn(values, row[f"p{percentile}"])
            for bisect_fn in (bisect_left, bisect_right)
        )
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(values) - 0.005
            <= percentile / 100
            <= upper_rank / len(values) + 0.005
        )


def test_size_quantiles_are_within_rank_error_bound(spark, market_dir):
    archived_trades = plain.table(market_dir, "trades")
    valid_trades = (
        t
        for t in archived_trades
        if t["symbol"] is not None and plain.all_positive(t["volume"])
    )
    trades_by_symbol = plain.group_rows(valid_trades, lambda t: t["symbol"])
    actual = records(trades.approx_size_quantiles(spark, market_dir))
    assert sorted(row["symbol"] for row in actual) == sorted(trades_by_symbol)
    for row in actual:
        volumes = [t["volume"] for t in trades_by_symbol[row["symbol"]]]
        assert_quantiles(row, volumes, (50, 90, 99))
        assert row["max_volume"] == max(volumes)


def test_size_quantiles_are_accurate_across_group_sizes_and_partitions(spark):
    group_sizes = [*range(1, 120), 499, 500, 501, 999, 1000, 1001, 2500, 200_000]
    trades_df = (
        spark.createDataFrame([(size,) for size in group_sizes], "size int")
        .select(F.col("size").cast("string"), F.explode(F.sequence(F.lit(1), "size")))
        .toDF("symbol", "volume")
        .withColumn("volume", F.col("volume").cast("double"))
        .repartition(40)
    )
    for row in records(sketches.estimate_size_quantiles(trades_df)):
        assert_quantiles(row, list(range(1, int(row["symbol"]) + 1)), (50, 90, 99))


def test_lag_quantiles_are_within_rank_error_bound(spark, market_dir):
    timestamped_trades = [
        t for t in plain.table(market_dir, "trades") if t["timestamp"]
    ]
    trades_by_hour = {
        None: timestamped_trades,
        **plain.group_rows(
            timestamped_trades, lambda t: plain.hour_of(t["received_at"])
        ),
    }
    actual = records(trades.approx_lag_quantiles(spark, market_dir))
    assert len(actual) == len(trades_by_hour)
    for row in actual:
        lags = [
            t["received_at"] - t["timestamp"] for t in trades_by_hour[row["hour_start"]]
        ]
        assert_quantiles(
            row, [lag // timedelta(microseconds=1) for lag in lags], (50, 95, 99)
        )
        assert row["over_two_minutes"] == sum(lag > 2 * plain.MINUTE for lag in lags)


def test_distinct_trade_counts_are_exact_at_low_cardinality(spark, market_dir):
    exact_counts = run_sql(
        market_dir,
        f"""
        SELECT period, count(*), count(DISTINCT (symbol, trade_id))
        FROM (SELECT *, strftime(received_at, '%Y-%m-%d') AS date_text,
                     unnest([date_text, date_text[:7], 'all']) AS period
              FROM ({sql.load_query_sql("shared/feed_fields")}))
        WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
        GROUP BY period
        """,
    )
    expected = [tuple(row.values()) for row in exact_counts.to_pylist()]
    assert_rows_equal(feed.approx_distinct_trades(spark, market_dir), expected)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    messages_df = spark.range(150_000).select(
        F.timestamp_seconds(F.col("id") % 2 * 86_400).alias("received_at"),
        F.format_string('{"product_id":"AAA","trade_id":%d}', "id").alias("value"),
    )
    duplicated_df = messages_df.unionByName(
        messages_df.sample(0.5, seed=1)
    ).repartition(5)
    estimates, estimates_with_duplicates = (
        dict(rows(sketches.estimate_distinct_trades(df).drop("messages")))
        for df in (messages_df, duplicated_df)
    )
    exact_counts = {
        "1970-01-01": 75_000,
        "1970-01-02": 75_000,
        "1970-01": 150_000,
        "all": 150_000,
    }
    assert (
        estimates == estimates_with_duplicates == pytest.approx(exact_counts, rel=0.03)
    )
