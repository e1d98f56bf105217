"""Streaming alerts on candles and trades. Trades are processed in (delivery, seq) order.

A stateful operator keyed by symbol would send all trades for a hot symbol to one task. To avoid
this skew, the trade jobs apply batch operators to each micro-batch and store their state in tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.defaults import ALERT_THRESHOLD
from tickbars.operators.alerts import price_alert, find_threshold_crossings
from tickbars.operators.rules import first_trade_matches
from tickbars.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from tickbars.streaming.batches import (
    append_batch,
    load_state,
    read_batch,
    read_previous_batches,
    save_state,
    with_delivery,
)
from tickbars.streaming.runner import start_foreach_batch

PRICE_CHECK_SCHEMA = schema(
    candles=LONG, max_price=DOUBLE, threshold=DOUBLE, status=STRING, message=STRING
)
CROSSING_SCHEMA = schema(
    seq=LONG, symbol=STRING, timestamp=TIMESTAMP, price=DOUBLE, event=STRING
)
NOTIFICATION_SCHEMA = schema(
    rule_id=LONG, seq=LONG, symbol=STRING, timestamp=TIMESTAMP, price=DOUBLE
)

_ALERT_STATE_SCHEMA = schema(symbol=STRING)


def start_lake_monitor(
    candles: DataFrame,
    log: str,
    checkpoint: str,
    threshold: float = ALERT_THRESHOLD,
    bounded: bool = True,
) -> StreamingQuery:
    """Log the lake-wide price alert status whenever candles are added, reading only new files."""

    def log_check(price_check: DataFrame, batch_id: int) -> None:
        append_batch(price_check, log, batch_id)

    price_checks = price_alert(candles, threshold)
    return start_foreach_batch(
        price_checks, log_check, checkpoint, bounded, [log], output_mode="complete"
    )


def start_threshold_crossings(
    trades: DataFrame,
    log: str,
    checkpoint: str,
    threshold: float = ALERT_THRESHOLD,
    bounded: bool = True,
) -> StreamingQuery:
    """Log ``raised`` when a symbol rises above the threshold and ``cleared`` when it falls back."""

    def log_crossings(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        active_alerts = load_state(spark, checkpoint, _ALERT_STATE_SCHEMA, batch_id)
        crossings = find_threshold_crossings(
            with_delivery(batch_df, batch_id), active_alerts, threshold
        )
        append_batch(crossings, log, batch_id)
        # Each event toggles its symbol's state, so an odd count means the alert is active.
        toggles = active_alerts.unionByName(
            read_batch(spark, log, _ALERT_STATE_SCHEMA, batch_id)
        )
        next_active_alerts = (
            toggles.groupBy("symbol").count().filter(F.col("count") % 2 == 1)
        )
        save_state(next_active_alerts.select("symbol"), checkpoint, batch_id)

    return start_foreach_batch(trades, log_crossings, checkpoint, bounded, [log])


def start_rule_alerts(
    trades: DataFrame,
    rules: DataFrame,
    table_path: str,
    checkpoint: str,
    bounded: bool = True,
) -> StreamingQuery:
    """Fire each rule once, on its first matching trade. The output table tracks fired rules."""

    def write_notifications(batch_df: DataFrame, batch_id: int) -> None:
        fired_rules = read_previous_batches(
            batch_df.sparkSession, table_path, NOTIFICATION_SCHEMA, batch_id
        )
        pending_rules = rules.join(fired_rules, "rule_id", "anti")
        append_batch(
            first_trade_matches(pending_rules, with_delivery(batch_df, batch_id)),
            table_path,
            batch_id,
        )

    return start_foreach_batch(
        trades, write_notifications, checkpoint, bounded, [table_path]
    )
