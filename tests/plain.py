"""Plain Python table helpers for brute-force reference implementations of queries."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

MINUTE = timedelta(minutes=1)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def all_positive(*values) -> bool:
    return all(value is not None and 0 < value < math.inf for value in values)


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def hour_of(time: datetime) -> datetime:
    return time.replace(minute=0, second=0, microsecond=0)


def group_trades_by_symbol(
    trades: list[dict], *positive_cols: str
) -> dict[str, list[dict]]:
    """Return deduplicated, time-ordered trades per symbol where ``positive_cols`` are finite and positive."""
    valid_by_seq = {
        row["seq"]: row
        for row in trades
        if None not in (row["symbol"], row["timestamp"])
        and all_positive(*map(row.get, positive_cols))
    }
    sorted_trades = sorted(
        valid_by_seq.values(), key=lambda row: (row["timestamp"], row["seq"])
    )
    return group_rows(sorted_trades, lambda row: row["symbol"])


def group_candles_by_symbol(
    candles: list[dict], *positive_cols: str
) -> dict[str, list[dict]]:
    """Return time-ordered candles per symbol where ``positive_cols`` are finite and positive."""
    valid_candles = (
        c
        for c in candles
        if c["symbol"] is not None and all_positive(*map(c.get, positive_cols))
    )
    return group_rows(
        sorted(valid_candles, key=lambda c: c["start_time"]), lambda c: c["symbol"]
    )


def returns(candles: list[dict]) -> dict[str, dict[datetime, float]]:
    """Compute one-minute log returns per symbol, keyed and ordered by start time."""
    return {
        symbol: {
            current["start_time"]: math.log(current["close"] / previous["close"])
            for previous, current in zip(history, history[1:])
            if previous["end_time"] == current["start_time"]
        }
        for symbol, history in group_candles_by_symbol(candles, "close").items()
    }
