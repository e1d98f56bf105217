"""Liquidity and order flow metrics from the quotes and sides found only in raw ticker messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.columns import with_columns_evaluated_once
from tickbars.functions.numbers import is_positive, parse_number
from tickbars.functions.times import (
    HOUR,
    MINUTE,
    parse_iso_time,
    period_start,
    utc_date,
)
from tickbars.operators.feed import with_json_fields


def _parse_distinct_tickers(
    messages: DataFrame,
    numeric_fields: Sequence[str],
    string_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse symbol, time and the given fields of tickers whose ``numeric_fields`` are all positive.

    Identical messages are deduplicated by digest, which keeps the raw text out of the shuffle.
    """
    fields = F.col("fields")
    parsed = with_json_fields(
        messages.select("value"),
        ["type", "product_id", "time", *numeric_fields, *string_fields],
    )
    tickers = with_columns_evaluated_once(
        parsed.filter(fields["type"] == "ticker"),
        symbol=fields["product_id"],
        time=parse_iso_time(fields["time"]),
        **{key: parse_number(fields[key]) for key in numeric_fields},
        **{key: fields[key] for key in string_fields},
    )
    return (
        tickers.dropna(subset=["symbol", "time"])
        .filter(is_positive(*numeric_fields))
        .select(
            F.unhex(F.sha2("value", 256)).alias("digest"),
            "symbol",
            "time",
            *numeric_fields,
            *string_fields,
        )
        .distinct()
    )


def compute_quote_spreads(messages: DataFrame) -> DataFrame:
    """Compute the hourly mean and maximum bid-ask spread in basis points.

    Crossed quotes are counted but excluded from the spread statistics.
    """
    bid, ask = F.col("best_bid"), F.col("best_ask")
    spread = F.when(bid <= ask, 20_000 * (ask - bid) / (ask + bid))
    quotes = _parse_distinct_tickers(messages, ["best_bid", "best_ask"])
    return quotes.groupBy("symbol", period_start("time", HOUR).alias("hour_start")).agg(
        F.count("*").alias("quotes"),
        F.count_if(bid > ask).alias("crossed"),
        F.avg(spread).alias("mean_spread_bps"),
        F.max(spread).alias("max_spread_bps"),
    )


def compute_order_flow(messages: DataFrame) -> DataFrame:
    """Aggregate taker buys and sells per minute, with per-minute and day-to-date buy volume share."""
    side, size = F.lower("side"), F.col("last_size")
    is_buy = side == "buy"
    orders = _parse_distinct_tickers(messages, ["last_size"], ["side"]).filter(
        side.isin("buy", "sell")
    )
    minute_totals = orders.groupBy(
        "symbol", period_start("time", MINUTE).alias("start_time")
    ).agg(
        F.count_if(is_buy).alias("buys"),
        F.count_if(~is_buy).alias("sells"),
        F.sum(F.when(is_buy, size).otherwise(0.0)).alias("buy_volume"),
        F.sum(F.when(~is_buy, size).otherwise(0.0)).alias("sell_volume"),
    )
    buy_volume = F.col("buy_volume")
    total_volume = buy_volume + F.col("sell_volume")
    day_to_date = Window.partitionBy("symbol", utc_date("start_time")).orderBy(
        "start_time"
    )
    return minute_totals.withColumns(
        {
            "buy_share": buy_volume / total_volume,
            "day_buy_share": F.sum(buy_volume).over(day_to_date)
            / F.sum(total_volume).over(day_to_date),
        }
    )
