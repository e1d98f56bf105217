"""Split tables into clean rows and quarantined rows tagged with a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.feed import parse_messages, select_rejects
from tickbars.operators.quality import judge_candles, judge_trades
from tickbars.sources.files import require_disjoint_paths
from tickbars.sources.tables import overwrite_table


def quarantine_messages(messages: DataFrame, quarantine_path: str) -> None:
    """Quarantine feed messages that fail parsing or conversion, regardless of their capture."""
    overwrite_table(select_rejects(parse_messages(messages)), quarantine_path)


def validate_trades(
    trades: DataFrame, products: DataFrame, clean_path: str, quarantine_path: str
) -> None:
    """Validate archived trades and write each once, to either the clean or the quarantine table."""
    _write_clean_and_quarantine(
        judge_trades(trades, products), clean_path, quarantine_path
    )


def validate_candles(candles: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Validate candles and write each to either the clean or the quarantine table."""
    _write_clean_and_quarantine(judge_candles(candles), clean_path, quarantine_path)


def _write_clean_and_quarantine(
    validated: DataFrame, clean_path: str, quarantine_path: str
) -> None:
    # Each write rescans the input but filters before any shuffle, which is cheaper than caching.
    require_disjoint_paths(validated.sparkSession, clean_path, quarantine_path)
    is_clean = F.col("reason").isNull()
    overwrite_table(validated.filter(~is_clean), quarantine_path)
    overwrite_table(validated.filter(is_clean).drop("reason"), clean_path)
