"""Sketch-based aggregations whose shuffles stay small regardless of input size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.defaults import WATERMARK_DELAY
from tickbars.functions.numbers import is_positive
from tickbars.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    period_start,
    utc_date,
)
from tickbars.operators.feed_audit import with_trade_ids

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# A theta sketch keeps 2**14 hashes: exact up to that many, then with a standard error of 0.8%.
_THETA_BITS = 14

# Hash buckets per potentially frequent price level. More buckets mean fewer false positives.
_BUCKETS_PER_FREQUENT_LEVEL = 16


def _quantile_aggregates(value: Column, *percentiles: int) -> list[Column]:
    """Build one aggregate per percentile, such as ``p50``, all sharing a single sketch."""
    sketch = F.percentile_approx(
        value, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return [sketch[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)]


def estimate_size_quantiles(trades: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact maximum of each symbol's trade sizes."""
    volume = F.col("volume")
    return (
        trades.filter(F.col("symbol").isNotNull() & is_positive(volume))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("trades"),
            *_quantile_aggregates(volume, 50, 90, 99),
            F.max(volume).alias("max_volume"),
        )
    )


def estimate_lag_quantiles(trades: DataFrame) -> DataFrame:
    """Return approximate quantiles of trade arrival lag in microseconds.

    The result has one row per arrival hour, plus a grand total row with a null hour.
    """
    lag = F.col("lag")
    return (
        trades.filter(F.col("timestamp").isNotNull())
        .select(
            period_start("received_at", HOUR).alias("hour_start"),
            micros_between("timestamp", "received_at").alias("lag"),
        )
        .rollup("hour_start")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(lag > to_micros(WATERMARK_DELAY)).alias("over_two_minutes"),
            *_quantile_aggregates(lag, 50, 95, 99),
        )
    )


def estimate_distinct_trades(messages: DataFrame) -> DataFrame:
    """Estimate the distinct exchange trades received per day, per month and overall (``all``).

    One theta sketch is built per day, then the sketches are merged. A union keeps the smallest
    hashes, so its estimate is unaffected by duplicates or row order.
    """
    day = F.col("day").cast("string")
    merged_sketch = F.theta_union_agg("sketch", _THETA_BITS)
    return (
        with_trade_ids(messages, ["received_at"])
        .groupBy(utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            F.theta_sketch_agg(F.xxhash64("symbol", "trade_id"), _THETA_BITS).alias(
                "sketch"
            ),
        )
        .withColumn(
            "period", F.explode(F.array(day, F.substring(day, 1, 7), F.lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("messages").alias("messages"),
            F.theta_sketch_estimate(merged_sketch).alias("distinct_trades"),
        )
    )


def find_frequent_price_levels(trades: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the (symbol, price) pairs that account for at least ``1 / one_in`` of all trades.

    Grouping by every distinct price would shuffle nearly the entire input. Instead, the first pass
    counts into a fixed number of hash buckets, like a count-min sketch. A frequent level is always
    in a frequent bucket, so the second pass computes exact counts only for levels in those buckets.
    """
    bucket = F.pmod(
        F.xxhash64("symbol", "price"), F.lit(one_in * _BUCKETS_PER_FREQUENT_LEVEL)
    )
    levels = trades.filter(F.col("symbol").isNotNull() & is_positive("price")).select(
        "symbol", "price", bucket.alias("bucket")
    )
    is_frequent = F.col("count") * one_in >= F.col("total_trades")
    counts = levels.groupBy("bucket").count()
    # At most `one_in` buckets can be frequent, which bounds the broadcast size.
    frequent_buckets = counts.withColumn(
        "total_trades", counts.agg(F.sum("count")).scalar()
    ).filter(is_frequent)
    return (
        levels.join(F.broadcast(frequent_buckets.drop("count")), "bucket")
        .groupBy("symbol", "price", "total_trades")
        .count()
        .filter(is_frequent)
        .select("symbol", "price", F.col("count").alias("trades"), "total_trades")
    )
