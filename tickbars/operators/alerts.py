"""Checks of prices against the alert threshold and against each symbol's own past."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.defaults import ALERT_THRESHOLD
from tickbars.functions.numbers import is_finite, is_positive
from tickbars.operators.series import (
    ARRIVAL_ORDER,
    build_candle_series,
    build_close_series,
    log_return,
)
from tickbars.plans.joins import lookup_join
from tickbars.plans.lookback import Lookback
from tickbars.plans.scans import last_before, max_before, with_scans, series_max
from tickbars.plans.slices import assign_balanced_slices, assign_daily_slices


def alert_status(max_price: Column, threshold: float) -> Column:
    """``alert`` strictly above the threshold, ``no_data`` for null, otherwise ``ok``."""
    status = F.when(max_price.isNull(), "no_data").when(max_price > threshold, "alert")
    return status.otherwise("ok")


def with_alert(maxima: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Add the ``threshold``, ``status`` and a one-line ``message`` to rows with a ``max_price``."""
    price = F.col("max_price")
    limit = F.lit(float(threshold))
    above = F.format_string("Alert: %.2f is above the limit of %.2f", price, limit)
    within = F.format_string("OK: %.2f is within the limit of %.2f", price, limit)
    message = (
        F.when(price.isNull(), "No data: the lake holds no price yet")
        .when(price > limit, above)
        .otherwise(within)
    )
    return maxima.withColumns(
        {
            "threshold": limit,
            "status": alert_status(price, threshold),
            "message": message,
        }
    )


def price_alert(candles: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """One row: the number of ``candles``, and their highest price compared with the threshold.

    NaN is skipped, as it would outrank every price.
    """
    highest = F.max(F.when(~F.isnan("high"), F.col("high")))
    totals = candles.agg(F.count("*").alias("candles"), highest.alias("max_price"))
    return with_alert(totals, threshold)


def find_threshold_episodes(
    candles: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Each unbroken run of a symbol's candles with a high above the threshold.

    The candles of an episode are those that follow the same lower candle; missing minutes end
    nothing. Only the symbols that ever pass the threshold are put in order.
    """
    is_above = F.col("high") > threshold
    highs = build_candle_series(candles, is_finite("high"), "end_time", "high")
    passing = highs.filter(is_above).select("symbol").distinct()
    sliced = assign_daily_slices(
        lookup_join(highs, passing, ["symbol"], "minute", "left_semi")
    )
    minute = F.col("minute")
    last_low = max_before(F.when(~is_above, minute))
    return (
        with_scans(
            sliced, ["symbol"], ["minute"], last_low=last_low, newest=series_max(minute)
        )
        .filter(is_above)
        .groupBy("symbol", "last_low")
        .agg(
            F.min("start_time").alias("episode_start"),
            F.max("end_time").alias("episode_end"),
            F.count("*").alias("candles"),
            F.max("high").alias("peak"),
            F.min_by("start_time", F.struct(-F.col("high"), "minute")).alias(
                "peak_time"
            ),
            F.bool_or(minute == F.col("newest")).alias("ongoing"),
        )
        .drop("last_low")
    )


def find_threshold_crossings(
    trades: DataFrame, alerting: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """The trades that, in arrival order, took their symbol above the threshold or back.

    ``alerting`` lists the symbols that were above it before the first of these trades.
    """
    usable = trades.filter(F.col("symbol").isNotNull() & is_positive("price")).select(
        "symbol", *ARRIVAL_ORDER, "timestamp", "price"
    )
    is_above = F.col("price") > threshold
    # A symbol that neither is nor gets above the threshold crosses nothing and needn't be sorted.
    watched = (
        usable.filter(is_above)
        .select("symbol", F.lit(False).alias("began_above"))
        .unionByName(alerting.select("symbol", F.lit(True).alias("began_above")))
        .groupBy("symbol")
        .agg(F.max("began_above").alias("began_above"))
    )
    candidates = lookup_join(usable, watched, ["symbol"], spread="seq")
    sliced = assign_balanced_slices(candidates, "symbol", *ARRIVAL_ORDER)
    event = F.when(is_above, "raised").otherwise("cleared")
    return (
        with_scans(
            sliced,
            ["symbol"],
            ARRIVAL_ORDER,
            distinct=True,
            was_above=last_before(is_above),
        )
        .filter(is_above != F.coalesce("was_above", "began_above"))
        .select("seq", "symbol", "timestamp", "price", event.alias("event"))
    )


def detect_volatility_spikes(
    candles: DataFrame, minutes: int = 60, min_history: int = 20, multiple: float = 4.0
) -> DataFrame:
    """Returns above a ``multiple`` of the root mean square return of the preceding ``minutes``."""
    # The oldest return of the history needs the close before it.
    lookback = Lookback("minute", reach=minutes + 1)
    past = lookback.window.rangeBetween(-minutes, -1)
    move = F.col("log_return")
    baseline = F.col("baseline")
    measured = (
        lookback.spread(build_close_series(candles))
        .withColumn("log_return", log_return(lookback.window))
        .filter(move.isNotNull())
        .withColumns(
            {
                "baseline": F.sqrt(F.avg(move * move).over(past)),
                "history": F.count("*").over(past),
            }
        )
    )
    return (
        lookback.settle(measured)
        .filter((F.col("history") >= min_history) & (baseline > 0))
        .filter(F.abs(move) > multiple * baseline)
        .select("symbol", "start_time", "log_return", "baseline", "history")
    )


def detect_volume_spikes(
    candles: DataFrame, minutes: int = 60, min_history: int = 20, multiple: float = 10.0
) -> DataFrame:
    """Volumes above a ``multiple`` of the lower median volume of the preceding ``minutes``."""
    lookback = Lookback("minute", reach=minutes)
    volume = F.col("volume")
    usual = F.col("usual_volume")
    history = F.col("history")
    series = build_candle_series(candles, is_positive(volume), "volume")
    with_history = lookback.spread(series).withColumn(
        "history",
        F.collect_list(volume).over(lookback.window.rangeBetween(-minutes, -1)),
    )
    lower_median = F.get(F.sort_array(history), F.shiftright(F.size(history) - 1, 1))
    return (
        lookback.settle(with_history)
        .filter(F.size(history) >= min_history)
        .withColumn("usual_volume", lower_median)
        .filter(volume > multiple * usual)
        .select("symbol", "start_time", volume, usual, (volume / usual).alias("ratio"))
    )
