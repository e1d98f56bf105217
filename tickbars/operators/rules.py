"""Match users' price thresholds against candles and trades.

A popular symbol has both the most rules and the most prices, so a plain join on the symbol would
be quadratic on the hottest keys. Instead, if the rule count is within a limit, the rules are
broadcast and matched within each price partition (``rule_search``). Above that limit,
``rule_tree`` finds the same matches with both sides distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.numbers import is_finite, is_positive
from tickbars.operators.rule_search import match_broadcast_rules
from tickbars.operators.rule_tree import match_with_segment_tree
from tickbars.operators.series import ARRIVAL_ORDER

# About 10 MB of rules.
MAX_BROADCAST_RULES = 200_000

_UNBOUNDED_TIME = 2**63 - 1


def is_valid_rule() -> Column:
    """Return whether a rule has a symbol, a finite threshold and a known direction."""
    is_valid = F.col("direction").isin("above", "below") & is_finite("threshold")
    return F.col("symbol").isNotNull() & F.coalesce(is_valid, F.lit(False))


def first_candle_triggers(
    rules: DataFrame, candles: DataFrame, max_broadcast_rules: int = MAX_BROADCAST_RULES
) -> DataFrame:
    """Label each rule ``invalid``, ``quiet`` or ``triggered``, with its first triggering candle."""
    time = F.unix_micros("start_time")
    prices = candles.select(
        "symbol",
        time.alias("time"),
        *(
            F.when(is_positive(name), F.col(name)).alias(name)
            for name in ("high", "low")
        ),
        F.lit(0).alias("delivery"),
        time.alias("seq"),
    )
    status = (
        F.when(~is_valid_rule(), "invalid")
        .when(F.col("price").isNull(), "quiet")
        .otherwise("triggered")
    )
    matches = _find_first_matches(rules, prices, max_broadcast_rules).drop("symbol")
    return rules.join(matches, "rule_id", "left").select(
        "rule_id",
        status.alias("status"),
        F.timestamp_micros("time").alias("triggered_at"),
        F.col("price").alias("trigger_price"),
    )


def first_trade_matches(
    rules: DataFrame, trades: DataFrame, max_broadcast_rules: int = MAX_BROADCAST_RULES
) -> DataFrame:
    """Return the first matching trade, in arrival order, for each rule that has one."""
    prices = (
        trades.filter(F.col("timestamp").isNotNull() & is_positive("price"))
        .select("symbol", F.unix_micros("timestamp"), "price", "price", *ARRIVAL_ORDER)
        .toDF("symbol", "time", "high", "low", *ARRIVAL_ORDER)
    )
    return _find_first_matches(rules, prices, max_broadcast_rules).select(
        "rule_id",
        "seq",
        "symbol",
        F.timestamp_micros("time").alias("timestamp"),
        "price",
    )


def _find_first_matches(
    rules: DataFrame, prices: DataFrame, max_broadcast_rules: int
) -> DataFrame:
    """Return the ``symbol``, ``seq``, ``time`` and ``price`` of each valid rule's first match.

    ``prices`` must have a ``symbol``, a ``time`` in microseconds, the ``high`` and ``low`` to
    compare with "above" and "below" rules respectively, and the ``ARRIVAL_ORDER`` columns.
    """
    periods = _build_rule_periods(rules)
    if periods.count() <= max_broadcast_rules:
        candidates = match_broadcast_rules(
            periods.toArrow(), _prefilter_prices(prices, periods)
        )
    else:
        candidates = match_with_segment_tree(periods, prices)
    first_matches = candidates.groupBy("rule_id", "symbol").agg(
        F.min("match").alias("match")
    )
    return first_matches.select("rule_id", "symbol", "match.*")


def _prefilter_prices(prices: DataFrame, periods: DataFrame) -> DataFrame:
    """Keep prices that cross their symbol's loosest threshold within its rules' time range.

    Assumes there are few enough rules to broadcast.
    """

    def threshold_for(direction: str) -> Column:
        return F.when(F.col("direction") == direction, F.col("threshold"))

    symbol_bounds = periods.groupBy("symbol").agg(
        F.min(threshold_for("above")).alias("above"),
        F.max(threshold_for("below")).alias("below"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    crosses_threshold = (F.col("high") > F.col("above")) | (
        F.col("low") < F.col("below")
    )
    in_time_range = F.col("time").between(F.col("start"), F.col("end"))
    return prices.join(F.broadcast(symbol_bounds), "symbol").filter(
        crosses_threshold & in_time_range
    )[prices.columns]


def _build_rule_periods(rules: DataFrame) -> DataFrame:
    """Return valid rules with a non-empty validity period [``start``, ``end``) in microseconds."""
    start = F.coalesce(F.unix_micros("valid_from"), F.lit(-_UNBOUNDED_TIME))
    end = F.coalesce(F.unix_micros("valid_to"), F.lit(_UNBOUNDED_TIME))
    return rules.filter(is_valid_rule() & (start < end)).select(
        "rule_id",
        "symbol",
        "direction",
        "threshold",
        start.alias("start"),
        end.alias("end"),
    )
