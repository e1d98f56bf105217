"""Range bars: candles that close once their price range exceeds a threshold.

A bar's start depends on every earlier trade, but a symbol's history need not be processed in a
single task. The bar that is open at the start of a slice can only be completed by one of the few
trades that set a new high or low for that slice, which allows a three-step computation:

1. For each slice, list those trades and the slice's final state if each one completed the bar.
2. Scan each symbol's candidate lists in slice order to resolve the actual outcomes.
3. Split each slice into bars, then merge the partial bars that span slice boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.candles import candle_ohlcv_aggregates
from tickbars.operators.series import (
    TRADE_ORDER,
    build_trade_series,
    select_usable_trades,
)
from tickbars.plans.slices import SLICE

_ENDINGS_SCHEMA = f"""
    symbol string, {SLICE} bigint, trade array<bigint>, low array<double>, high array<double>,
    bars array<bigint>, open_low array<double>, open_high array<double>
"""
_ENTRIES_SCHEMA = f"symbol string, {SLICE} bigint, bar_no bigint, completed_by bigint"
_PARTIAL_BARS_SCHEMA = f"""
    symbol string, {SLICE} bigint, bar_no bigint, first_time timestamp, last_time timestamp,
    open double, high double, low double, close double, volume double, trades bigint
"""


def build_range_bars(trades: DataFrame, ratio: float = 1.005) -> DataFrame:
    """Build bars that close on the trade taking their high strictly above ``ratio`` times their low.

    Gaps in trading do not close a bar, and only a symbol's last bar can be incomplete.
    """
    if ratio < 1:
        raise ValueError("the ratio of high to low cannot be below 1")
    series = build_trade_series(
        select_usable_trades(trades, "price", "volume"), fit_in_memory=True
    )
    slices = series.groupBy("symbol", SLICE)
    entry_states = (
        slices.applyInArrow(
            lambda table: _find_candidate_endings(table, ratio), _ENDINGS_SCHEMA
        )
        .repartition("symbol")
        .sortWithinPartitions("symbol", SLICE)
        .mapInArrow(lambda batches: _entries(batches, ratio), _ENTRIES_SCHEMA)
    )
    partial_bars = slices.cogroup(entry_states.groupBy("symbol", SLICE)).applyInArrow(
        lambda table, entry_state: _pieces(table, entry_state, ratio),
        _PARTIAL_BARS_SCHEMA,
    )
    bars = partial_bars.groupBy("symbol", "bar_no").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *candle_ohlcv_aggregates(SLICE, SLICE),
        F.sum("trades").alias("trades"),
    )
    return bars.withColumn("complete", F.col("high") > ratio * F.col("low"))


def find_bar_ends(prices: np.ndarray, ratio: float) -> np.ndarray:
    """Return the closing index of a bar starting at each trade, or ``len(prices)`` if it stays open.

    All bars are extended together by aligned blocks of trades, first doubling and then halving in
    size. A block is added only if the bar remains incomplete. The padding acts as a sentinel that
    completes any bar.
    """
    levels = len(prices).bit_length()
    padding = (0, (1 << levels) - len(prices))
    lows = [np.pad(prices, padding, constant_values=0.0)]
    highs = [np.pad(prices, padding, constant_values=np.inf)]
    for _ in range(levels - 1):
        lows.append(np.minimum(lows[-1][::2], lows[-1][1::2]))
        highs.append(np.maximum(highs[-1][::2], highs[-1][1::2]))

    end = np.arange(len(prices))
    low = prices
    high = prices
    doubling_steps = [(level, 2 << level, 1 << level) for level in range(levels)]
    halving_steps = [(level, 1 << level, 0) for level in reversed(range(levels))]
    for level, modulus, remainder in doubling_steps + halving_steps:
        new_low = np.minimum(low, lows[level][end >> level])
        new_high = np.maximum(high, highs[level][end >> level])
        can_extend = (end & (modulus - 1) == remainder) & (new_high <= ratio * new_low)
        low = np.where(can_extend, new_low, low)
        high = np.where(can_extend, new_high, high)
        end = end + can_extend * (1 << level)
    return end


def _sort_and_deduplicate(trades: pa.Table) -> pa.Table:
    """Sort a slice's trades and drop consecutive duplicates by ``seq``."""
    sorted_trades = trades.sort_by([(name, "ascending") for name in TRADE_ORDER])
    seq = sorted_trades["seq"].to_numpy()
    return sorted_trades.filter(np.append(True, seq[1:] != seq[:-1]))


def _find_candidate_endings(trades: pa.Table, ratio: float) -> pa.Table:
    """Return one row listing the trades in a slice that could complete a carried-over bar.

    For each ``trade``, the row holds the slice's running ``low`` and ``high``, plus the outcome if
    the bar ends there: the number of ``bars`` completed and the range of the bar left open.
    """
    prices = _sort_and_deduplicate(trades)["price"].to_numpy()
    n_trades = len(prices)
    ends = find_bar_ends(prices, ratio)
    low = np.minimum.accumulate(prices)
    high = np.maximum.accumulate(prices)
    is_new_extremum = (np.diff(low, prepend=np.inf) < 0) | (
        np.diff(high, prepend=0.0) > 0
    )
    candidates = np.flatnonzero(is_new_extremum[: ends[0] + 1])

    # Use pointer jumping to map every possible bar start to the start of the last bar.
    is_complete = np.append(ends < n_trades, False)
    last_start = np.where(is_complete, np.append(ends, 0) + 1, np.arange(n_trades + 1))
    bar_counts = is_complete.astype(np.int64)
    while bar_counts[last_start].any():
        bar_counts = bar_counts + bar_counts[last_start]
        last_start = last_start[last_start]
    open_bar_start = last_start[candidates + 1]

    columns = {
        "trade": candidates,
        "low": low[candidates],
        "high": high[candidates],
        "bars": 1 + bar_counts[candidates + 1],
        "open_low": np.minimum.accumulate(np.append(prices, np.inf)[::-1])[
            n_trades - open_bar_start
        ],
        "open_high": np.maximum.accumulate(np.append(prices, 0.0)[::-1])[
            n_trades - open_bar_start
        ],
    }
    keys = {name: trades[name][:1] for name in ("symbol", SLICE)}
    return pa.table({**keys, **{name: [values] for name, values in columns.items()}})


def _entries(
    batches: Iterator[pa.RecordBatch], ratio: float
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's carried-over bar number and the index of its closing trade, if any."""
    symbol, bar_no, low, high = None, 0, np.inf, 0.0
    for batch in batches:
        bar_numbers, completed_by = [], []
        for endings in batch.to_pandas().itertuples():
            if endings.symbol != symbol:
                symbol = endings.symbol
                bar_no = 0
                low = np.inf
                high = 0.0
            lows = np.minimum(low, endings.low)
            highs = np.maximum(high, endings.high)
            closing_candidates = np.flatnonzero(highs > ratio * lows)
            bar_numbers.append(bar_no)
            if len(closing_candidates):
                first_idx = closing_candidates[0]
                completed_by.append(endings.trade[first_idx])
                bar_no += endings.bars[first_idx]
                low = endings.open_low[first_idx]
                high = endings.open_high[first_idx]
            else:
                completed_by.append(None)
                low, high = lows[-1], highs[-1]
        yield (
            batch.select(["symbol", SLICE])
            .append_column("bar_no", pa.array(bar_numbers, pa.int64()))
            .append_column("completed_by", pa.array(completed_by, pa.int64()))
        )


def _pieces(trades: pa.Table, entry_state: pa.Table, ratio: float) -> pa.Table:
    """Build the bars for one slice. The first and last may extend into adjacent slices."""
    trades = _sort_and_deduplicate(trades)
    prices = trades["price"].to_numpy()
    # Spark passes timestamps in the session time zone but only accepts UTC in the result.
    timestamps = trades["timestamp"].cast(pa.timestamp("us", "UTC"))
    ends = find_bar_ends(prices, ratio)
    starts = [0]
    end = entry_state["completed_by"][0].as_py()
    while end is not None and end + 1 < len(prices):
        starts.append(end + 1)
        end = ends[end + 1]
    first_idx = np.array(starts)
    last_idx = np.append(first_idx[1:], len(prices)) - 1
    return pa.table(
        {
            "symbol": trades["symbol"].take(first_idx),
            SLICE: trades[SLICE].take(first_idx),
            "bar_no": entry_state["bar_no"][0].as_py() + np.arange(len(first_idx)),
            "first_time": timestamps.take(first_idx),
            "last_time": timestamps.take(last_idx),
            "open": prices[first_idx],
            "high": np.maximum.reduceat(prices, first_idx),
            "low": np.minimum.reduceat(prices, first_idx),
            "close": prices[last_idx],
            "volume": np.add.reduceat(trades["volume"].to_numpy(), first_idx),
            "trades": last_idx - first_idx + 1,
        }
    )
