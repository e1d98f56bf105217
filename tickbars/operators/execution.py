"""Execution benchmarks and valuations computed from individual trades."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.defaults import USD_ASSET
from tickbars.functions.numbers import floor_divide, is_positive
from tickbars.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_start,
    add_duration,
    utc_date,
)
from tickbars.operators.series import (
    TRADE_ORDER,
    build_trade_series,
    select_usable_trades,
)
from tickbars.plans.joins import lookup_join
from tickbars.plans.scans import next_value, last_before, with_scans
from tickbars.plans.slices import SLICE, assign_balanced_slices
from tickbars.workspace import materialize

# Above this many ticks, a double cannot reliably distinguish adjacent price levels.
_MAX_PRICE_LEVEL = 1e15

# Marks sort before trades on timestamp ties, which makes the end of the horizon inclusive.
_MARK_ORDER = ("timestamp", "is_trade", "seq")


def average_prices(trades: DataFrame) -> DataFrame:
    """Compute hourly volume-weighted (VWAP) and time-weighted (TWAP) average prices.

    TWAP weights each price by the time until the symbol's next trade, capped at the end of the hour.
    """
    series = build_trade_series(select_usable_trades(trades, "price", "volume"))
    price = F.col("price")
    next_time = next_value(F.col("timestamp"))
    duration_micros = micros_between(
        "timestamp", F.least("next_time", add_duration("hour_start", HOUR))
    )

    def weighted_avg_price(weight: Column) -> Column:
        # Clamp so floating-point error cannot push the average of equal prices outside their range.
        average = F.sum(price * weight) / F.sum(weight)
        return F.greatest(F.min(price), F.least(F.max(price), average))

    return (
        with_scans(series, ["symbol"], TRADE_ORDER, distinct=True, next_time=next_time)
        .withColumn("hour_start", period_start("timestamp", HOUR))
        .groupBy("symbol", "hour_start")
        .agg(
            F.count("*").alias("trades"),
            F.sum("volume").alias("volume"),
            weighted_avg_price(F.col("volume")).alias("vwap"),
            weighted_avg_price(duration_micros).alias("twap"),
        )
    )


def compute_usd_turnover(
    trades: DataFrame, products: DataFrame, max_age: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute hourly USD turnover, converting other quote assets at their last traded rate.

    A trade in a USD market sets the rate of its base asset; any other trade needs the rate of
    its quote asset. Sorting both kinds together per asset turns the as-of join into a forward
    fill. A trade whose rate is missing or older than ``max_age`` is counted as ``unpriced``.
    """
    needs_rate = F.col("needs_rate")
    markets = products.withColumn(
        "needs_rate", F.col("quote_asset") != USD_ASSET
    ).select(
        "symbol",
        needs_rate,
        F.when(needs_rate, F.col("quote_asset"))
        .otherwise(F.col("base_asset"))
        .alias("asset"),
    )
    listed_trades = lookup_join(
        select_usable_trades(trades, "price", "volume"), markets, ["symbol"], "seq"
    )
    # Rates sort first on ties, so a trade can use a rate with the same timestamp.
    sort_keys = ["timestamp", "needs_rate", "seq"]
    sliced = assign_balanced_slices(listed_trades, "asset", *sort_keys)
    quote = last_before(F.when(~needs_rate, F.struct("timestamp", "price")))
    is_recent = micros_between("quote.timestamp", "timestamp") <= to_micros(max_age)
    rate = F.when(~needs_rate, 1.0).when(is_recent, F.col("quote.price"))
    return (
        with_scans(sliced, ["asset"], sort_keys, distinct=True, quote=quote)
        .groupBy("symbol", period_start("timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("trades"),
            F.count_if(rate.isNull()).alias("unpriced"),
            F.sum(F.col("price") * F.col("volume") * rate).alias("usd_turnover"),
        )
    )


def compute_volume_at_price(
    trades: DataFrame, products: DataFrame, ticks_per_band: int = 10
) -> DataFrame:
    """Compute each symbol's daily volume by price band and each band's share of the daily total."""
    day_keys = ["symbol", "trade_date"]
    tick_sizes = products.filter(is_positive("price_tick")).select(
        "symbol", "price_tick"
    )
    ticks_plus_half = F.col("price") / F.col("price_tick") + 0.5
    bands = materialize(
        lookup_join(
            select_usable_trades(trades, "price", "volume").distinct(),
            tick_sizes,
            ["symbol"],
            "seq",
        )
        .filter(ticks_plus_half < _MAX_PRICE_LEVEL + 1)
        .withColumn("trade_date", utc_date("timestamp"))
        .groupBy(
            *day_keys,
            "price_tick",
            floor_divide(F.floor(ticks_plus_half), ticks_per_band).alias("band"),
        )
        .agg(F.count("*").alias("trades"), F.sum("volume").alias("volume"))
    )
    daily_totals = bands.groupBy(*day_keys).agg(F.sum("volume").alias("day_volume"))
    return lookup_join(bands, daily_totals, day_keys, spread="band").select(
        *day_keys,
        "band",
        (F.col("band") * ticks_per_band * F.col("price_tick")).alias("band_low"),
        "trades",
        "volume",
        (F.col("volume") / F.col("day_volume")).alias("volume_share"),
    )


def compute_markouts(trades: DataFrame, horizon: timedelta = MINUTE) -> DataFrame:
    """Aggregate price moves over the ``horizon`` after each trade, per symbol and side.

    A trade's side is inferred from the most recent price change (the tick test). Trades before
    the first price change in a slice inherit the previous slice's last side, which is
    forward-filled over the per-slice aggregates.
    """
    price = F.col("price")
    markout_price = F.col("later")
    previous_price = F.col("before")
    tick_side = F.when(price > previous_price, "buy").when(
        price < previous_price, "sell"
    )
    slice_window = Window.partitionBy("symbol", SLICE).orderBy(*_MARK_ORDER)
    slice_totals = (
        _with_neighbouring_prices(trades, horizon)
        .withColumns(
            {
                "side": F.last(tick_side, ignorenulls=True).over(slice_window),
                "place": F.row_number().over(slice_window),
            }
        )
        .groupBy("symbol", SLICE, "side")
        .agg(
            F.max("place").alias("place"),
            F.count("*").alias("trades"),
            F.count_if(markout_price > price).alias("rose"),
            F.count_if(markout_price < price).alias("fell"),
            F.sum(markout_price / price).alias("ratios"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy(SLICE, "place")
    return (
        slice_totals.withColumn(
            "side", F.last("side", ignorenulls=True).over(symbol_window)
        )
        .filter(F.col("side").isNotNull())
        .groupBy("symbol", "side")
        .agg(
            *(F.sum(name).alias(name) for name in ("trades", "rose", "fell")),
            (F.sum("ratios") / F.sum("trades")).alias("mean_ratio"),
        )
    )


def _with_neighbouring_prices(trades: DataFrame, horizon: timedelta) -> DataFrame:
    """Slice trades and add the previous price (``before``) and the price at the horizon (``later``).

    Each trade is duplicated as a mark one horizon earlier, so both prices can be forward-filled.
    """
    is_trade = F.col("is_trade")
    price = F.col("price")
    event_time = F.when(is_trade, F.col("timestamp")).otherwise(
        add_duration("timestamp", -horizon)
    )
    trades_and_marks = (
        select_usable_trades(trades, "price")
        .withColumn("is_trade", F.explode(F.lit([False, True])))
        .withColumn("timestamp", event_time)
    )
    return with_scans(
        assign_balanced_slices(trades_and_marks, "symbol", *_MARK_ORDER),
        ["symbol"],
        _MARK_ORDER,
        distinct=True,
        before=last_before(F.when(is_trade, price)),
        later=last_before(F.when(~is_trade, price)),
    ).filter(is_trade)
