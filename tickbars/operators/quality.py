"""Row-level data quality checks for trades and candles."""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.defaults import MAX_CLOCK_LAG, MAX_CLOCK_LEAD
from tickbars.functions.numbers import is_finite, is_non_negative, is_positive
from tickbars.functions.times import HOUR, to_micros, micros_between, period_start
from tickbars.operators.series import select_usable_trades
from tickbars.plans.joins import lookup_join
from tickbars.plans.scans import with_row_numbers, series_sum
from tickbars.plans.slices import assign_balanced_slices
from tickbars.schemas import OHLCV_COLUMNS, OHLC_COLUMNS, WIRE_TRADE_SCHEMA
from tickbars.workspace import materialize


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    failures = (F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    return F.coalesce(*failures)


def timestamp_checks(
    max_lead: timedelta = MAX_CLOCK_LEAD, max_lag: timedelta = MAX_CLOCK_LAG
) -> dict[str, Column]:
    """Return checks that a trade's timestamp is non-null and within tolerance of ``received_at``."""
    lag = micros_between("timestamp", "received_at")
    return {
        "no_time": F.col("timestamp").isNotNull(),
        "bad_clock": lag.between(-to_micros(max_lead), to_micros(max_lag)),
    }


def judge_trades(trades: DataFrame, products: DataFrame) -> DataFrame:
    """Validate and deduplicate archived trades, adding a failure ``reason`` (null if valid)."""
    product_status = products.select("symbol", "status", F.lit(True).alias("listed"))
    reason = first_failed_check(
        unknown_symbol=F.col("listed"),
        not_online=F.col("status") == "online",
        **timestamp_checks(),
        bad_price=is_positive("price"),
        bad_volume=is_non_negative("volume"),
    )
    enriched = lookup_join(trades, product_status, ["symbol"], spread="seq", how="left")
    return enriched.select(*trades.columns, reason.alias("reason")).distinct()


def judge_candles(candles: DataFrame) -> DataFrame:
    """Validate candles, adding a failure ``reason`` (null if valid)."""
    low, high = F.col("low"), F.col("high")
    reason = first_failed_check(
        no_symbol=F.col("symbol") != "",
        missing_value=reduce(operator.and_, map(F.isnotnull, OHLCV_COLUMNS)),
        not_finite=is_finite(*OHLCV_COLUMNS),
        bad_price=is_positive(*OHLC_COLUMNS),
        bad_range=F.col("open").between(low, high) & F.col("close").between(low, high),
        bad_volume=F.col("volume") >= 0,
    )
    return candles.withColumn("reason", reason)


def count_decode_outcomes(decoded: DataFrame) -> DataFrame:
    """Count each hour's decoded records by the first completeness check they fail.

    Decoding never raises an error, so producer schema drift shows up only as null fields.
    """
    checks = {
        "unreadable": reduce(operator.or_, map(F.isnotnull, WIRE_TRADE_SCHEMA.names)),
        "no_time": F.isnotnull("timestamp"),
        "no_symbol": F.isnotnull("symbol"),
        "no_price": F.isnotnull("price"),
        "no_volume": F.isnotnull("volume"),
    }
    failed_check = F.col("lack")
    return (
        decoded.withColumn("lack", first_failed_check(**checks))
        .groupBy(period_start("appended_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("records"),
            *(F.count_if(failed_check == name).alias(name) for name in checks),
            F.count_if(failed_check.isNull()).alias("complete"),
        )
    )


def find_bad_ticks(
    trades: DataFrame,
    bucket_width: timedelta = timedelta(minutes=5),
    min_trades: int = 5,
    band: tuple[float, float] = (0.95, 1.05),
) -> DataFrame:
    """Find trades priced outside a ``band`` around the exact lower median per symbol and bucket.

    Only buckets whose price range exceeds the band can contain outliers, so only those are
    shuffled. Their medians are selected by row number in price order, so no task ever holds all
    the prices in a bucket.
    """
    group_keys = ["symbol", "bucket"]
    sort_keys = ["price", "seq"]
    valid_trades = select_usable_trades(trades, "price").withColumn(
        "bucket", period_start("timestamp", bucket_width)
    )
    price, median, count = map(F.col, ("price", "median_price", "count"))
    exceeds_band = (F.min(price) < band[0] * F.max(price)) | (
        F.max(price) > band[1] * F.min(price)
    )
    candidate_buckets = (
        valid_trades.groupBy(*group_keys)
        .agg(exceeds_band.alias("is_wide"))
        .filter("is_wide")
    )
    candidates = materialize(
        lookup_join(
            valid_trades, candidate_buckets, group_keys, spread="seq", how="semi"
        )
    )

    sliced = assign_balanced_slices(
        candidates.drop("timestamp"), *group_keys, *sort_keys
    )
    medians = (
        with_row_numbers(
            sliced, group_keys, sort_keys, distinct=True, count=series_sum(F.lit(1))
        )
        .filter(
            (F.col("position") == F.shiftright(count - 1, 1)) & (count >= min_trades)
        )
        .select(*group_keys, price.alias("median_price"))
    )
    return (
        lookup_join(candidates, medians, group_keys, spread="seq")
        .filter(~price.between(band[0] * median, band[1] * median))
        .select("seq", "symbol", "timestamp", price, median)
        .distinct()
    )
