"""Market-wide analytics: top movers, a market index, intraday profiles and cross rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.defaults import USD_ASSET
from tickbars.functions.numbers import is_non_negative, is_positive
from tickbars.functions.times import HOUR, period_index, utc_date
from tickbars.operators.series import (
    build_candle_series,
    build_close_series,
    compute_minute_returns,
)
from tickbars.plans.joins import lookup_join
from tickbars.plans.scans import with_scans, sum_before
from tickbars.plans.slices import assign_daily_slices
from tickbars.workspace import materialize


def top_movers(candles: DataFrame, top_k: int = 5) -> DataFrame:
    """Rank each UTC date's top gainers and losers by the change from first open to last close."""
    ratio = F.col("change_ratio")
    daily_changes = (
        build_candle_series(candles, is_positive("open", "close"), "open", "close")
        .groupBy("symbol", utc_date("start_time").alias("trade_date"))
        .agg(
            F.min_by("open", "start_time").alias("day_open"),
            F.max_by("close", "start_time").alias("day_close"),
        )
        .withColumn("change_ratio", F.col("day_close") / F.col("day_open"))
    )
    sort_key = F.when(ratio > 1, -ratio).otherwise(ratio)
    # Spark applies the row_number limit before the shuffle, so no task gets a full window partition.
    rank_window = Window.partitionBy("trade_date", "board").orderBy(sort_key, "symbol")
    return (
        daily_changes.filter(ratio != 1)
        .withColumn("board", F.when(ratio > 1, "gainers").otherwise("losers"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_k)
        .select(
            "trade_date", "board", "place", "symbol", "day_open", "day_close", ratio
        )
    )


def compute_market_index(
    candles: DataFrame, products: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute an equal-weighted index of USD markets by compounding their mean minute returns."""
    constituents = products.filter(F.col("quote_asset") == USD_ASSET).select("symbol")
    log_return = F.col("log_return")
    mean_return = F.col("mean")
    per_minute = materialize(
        compute_minute_returns(
            lookup_join(candles, constituents, ["symbol"], "start_time", "semi")
        )
        .groupBy("start_time", "minute")
        .agg(
            F.count("*").alias("members"),
            F.count_if(log_return > 0).alias("advancers"),
            F.count_if(log_return < 0).alias("decliners"),
            F.avg(log_return).alias("mean"),
        )
    )
    level = base_level * F.exp(F.col("earlier") + mean_return)
    return with_scans(
        assign_daily_slices(per_minute), [], ["minute"], earlier=sum_before(mean_return)
    ).select(
        "start_time", "members", "advancers", "decliners", level.alias("index_level")
    )


def compute_intraday_profile(candles: DataFrame) -> DataFrame:
    """Aggregate each symbol's volume and relative price range by UTC hour of the day."""
    high, low, volume, candle_count = map(F.col, ("high", "low", "volume", "candles"))
    is_valid = is_positive(high, low) & (high >= low) & is_non_negative(volume)
    sum_exprs = [F.sum(name).alias(name) for name in ("candles", "volume", "range")]
    hourly_totals = (
        build_candle_series(candles, is_valid, "high", "low", "volume")
        .withColumns({"candles": F.lit(1), "range": (high - low) / low})
        .groupBy("symbol", period_index("start_time", HOUR).alias("hour"))
        .agg(*sum_exprs)
        .groupBy("symbol", F.pmod("hour", F.lit(24)).cast("int").alias("hour_of_day"))
        .agg(*sum_exprs, F.count("*").alias("active_days"))
    )
    symbol_window = Window.partitionBy("symbol")
    return hourly_totals.select(
        "symbol",
        "hour_of_day",
        candle_count,
        "active_days",
        (volume / candle_count).alias("mean_volume"),
        F.try_divide(volume, F.sum(volume).over(symbol_window)).alias("volume_share"),
        (F.col("range") / candle_count).alias("mean_range"),
    )


def get_listed_closes(candles: DataFrame, products: DataFrame) -> DataFrame:
    """Return the positive closes of listed symbols, with their base and quote assets."""
    pairs = products.select("symbol", "base_asset", "quote_asset")
    return lookup_join(build_close_series(candles), pairs, ["symbol"], spread="minute")


def triangular_gaps(
    candles: DataFrame, products: DataFrame, band: tuple[float, float] = (0.999, 1.001)
) -> DataFrame:
    """Compare each cross pair's close with the price implied by its USD legs in the same minute.

    There is at most one close per product per minute, so they can safely be collected into one row.
    """
    is_usd_quoted = F.col("quote_asset") == USD_ASSET
    market = F.struct("symbol", "base_asset", "quote_asset", "close")
    usd_markets = F.sort_array(F.collect_list(F.when(is_usd_quoted, market)))

    def get_usd_price(asset_col: str) -> Column:
        return F.get(
            "prices", (F.array_position("assets", F.col(asset_col)) - 1).cast("int")
        )

    cross_pairs = (
        get_listed_closes(candles, products)
        .groupBy("start_time")
        .agg(
            usd_markets["base_asset"].alias("assets"),
            usd_markets["close"].alias("prices"),
            F.collect_list(F.when(~is_usd_quoted, market)).alias("crosses"),
        )
        .select("start_time", "assets", "prices", F.inline("crosses"))
        .withColumns(
            {f"{leg}_price": get_usd_price(f"{leg}_asset") for leg in ("base", "quote")}
        )
        .dropna(subset=["base_price", "quote_price"])
    )
    implied_price = F.col("base_price") / F.col("quote_price")
    ratio = F.try_divide("close", implied_price)
    return cross_pairs.select(
        "symbol",
        "start_time",
        "close",
        implied_price.alias("implied"),
        ratio.alias("ratio"),
        (~ratio.between(*band)).alias("dislocated"),
    )
