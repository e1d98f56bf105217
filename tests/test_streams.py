"""Tests for streaming watermarks, restarts and micro-batch replay."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import plain
from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    timestamp_at,
    rows,
    trade,
    write_parquet_file,
)
from tickbars.jobs.lake import compact, correct_late
from tickbars.jobs.monitor import run_feed_to_alert
from tickbars.operators.candles import candles
from tickbars.operators.wire import decode_rejects, decode_trades, with_payload
from tickbars.schemas import (
    ARCHIVED_TRADE_SCHEMA,
    CANDLE_SCHEMA,
    FEED_MESSAGE_SCHEMA,
    WIRE_TRADE_SCHEMA,
)
from tickbars.sources.frames import stream_frames
from tickbars.sources.lake import read_lake
from tickbars.sources.replay import TableReplay
from tickbars.sources.tables import (
    read_parquet_if_exists,
    read_table,
    stream_parquet,
    stream_table,
)
from tickbars.sources.topic import REJECTS_LANE, FileTopic
from tickbars.streaming import alerts, live, side_tables, windows
from tickbars.streaming.candles import (
    start_candles,
    start_candle_rollups,
    start_candles_with_quarantine,
)
from tickbars.streaming.ingest import (
    start_decoding,
    start_frame_ingestion,
    start_ingestion,
)
from tickbars.streaming.runner import (
    await_and_stop_queries,
    summarize_progress,
    start_foreach_batch,
)


class TradeStreamHarness:
    """A file-based trade stream that tests append to between runs, plus output and checkpoint paths."""

    def __init__(self, spark, base_dir: Path):
        self.folder, self.sent = base_dir / "inbox", 0
        self.folder.mkdir()
        self.stream = stream_parquet(spark, str(self.folder), ARCHIVED_TRADE_SCHEMA)
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")

    def send(self, *trades: tuple, **fields) -> None:
        trade_rows = [
            trade(self.sent + n, *values, **fields) for n, values in enumerate(trades)
        ]
        write_parquet_file(
            self.folder / f"{self.sent}.parquet", trade_rows, ARCHIVED_TRADE_SCHEMA
        )
        self.sent += len(trades)


@pytest.fixture
def inbox(spark, tmp_path) -> TradeStreamHarness:
    return TradeStreamHarness(spark, tmp_path)


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest commit file to simulate a crash between writing and committing a batch."""
    last_batch_id = max(
        int(file.name)
        for file in checkpoint.glob("commits/[0-9]*")
        if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def test_candles_are_emitted_once_and_late_trades_only_update_open_windows(
    spark, inbox
):
    first_candle = (
        timestamp_at(0),
        timestamp_at(1),
        "AAA",
        99.0,
        102.0,
        99.0,
        102.0,
        3.0,
    )
    later_candles = [
        (timestamp_at(n), timestamp_at(n + 1), "AAA", *[108.0 + n] * 4, 1.0)
        for n in (2, 3)
    ]
    runs = [
        ([(timestamp_at(0, 10), 100.0), (timestamp_at(0, 50), 102.0)], []),
        ([(timestamp_at(2, 30), 110.0)], []),
        ([(timestamp_at(0, 5), 99.0)], []),
        ([(timestamp_at(3), 111.0)], [first_candle]),
        ([(timestamp_at(0, 20), 500.0)], [first_candle]),
        ([(timestamp_at(10), 120.0)], [first_candle, *later_candles]),
        ([], [first_candle, *later_candles]),
    ]
    for trades, expected in runs:
        if trades:
            inbox.send(*trades)
        await_and_stop_queries(
            start_candles(inbox.stream, inbox.output, inbox.checkpoint)
        )
        assert_rows_equal(read_lake(spark, inbox.output), expected)


@pytest.mark.parametrize(
    ("arrival_order", "prices"), [(False, (2.0, 1.0)), (True, (1.0, 3.0))]
)
def test_open_and_close_ordering_is_preserved_across_restart(
    spark, inbox, arrival_order, prices
):
    for trades in (
        [(timestamp_at(0, 50), 1.0), (timestamp_at(0, 5), 2.0)],
        [(timestamp_at(0, 5), 3.0), (timestamp_at(3), 9.0)],
    ):
        inbox.send(*trades)
        paths = (inbox.output, inbox.checkpoint)
        await_and_stop_queries(
            start_candles(inbox.stream, *paths, arrival_order=arrival_order)
        )
    assert_rows_equal(read_lake(spark, inbox.output).select("open", "close"), [prices])


def test_event_time_takes_precedence_over_sequence_number_at_extreme_values(
    spark, inbox
):
    start = datetime(9999, 12, 30, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    trades = [
        trade(2**63 - 1, start, 1.0),
        trade(-(2**63), start + microsecond, 2.0),
        trade(0, start + timedelta(minutes=3), 3.0),
    ]
    write_parquet_file(inbox.folder / "far.parquet", trades, ARCHIVED_TRADE_SCHEMA)
    await_and_stop_queries(start_candles(inbox.stream, inbox.output, inbox.checkpoint))
    assert_rows_equal(
        read_lake(spark, inbox.output).select("open", "close"), [(1.0, 2.0)]
    )


@pytest.mark.parametrize(
    "width", [timedelta(minutes=1), timedelta(seconds=11), timedelta(days=4)]
)
def test_pre_1970_trades_are_included_and_windows_are_epoch_aligned(
    spark, inbox, width
):
    years = (1900, 1969, 2024, 2025)
    inbox.send(*((datetime(year, 12, 31, 23, tzinfo=UTC), 1.0) for year in years))
    await_and_stop_queries(
        start_candles(inbox.stream, inbox.output, inbox.checkpoint, width)
    )
    archive = spark.read.parquet(str(inbox.folder)).filter(
        F.col("timestamp") < timestamp_at(0)
    )
    assert_rows_equal(read_lake(spark, inbox.output), rows(candles(archive, width)))


def test_stream_inherits_session_checkpoint_and_shuffle_partition_settings(
    spark, inbox
):
    session, batch_conf = spark.newSession(), {}
    conf_keys = [key for key in spark.conf.getAll if ".streaming.checkpoint" in key]
    conf_keys.append("spark.sql.shuffle.partitions")
    for key in conf_keys:
        session.conf.unset(key)

    def capture_conf(batch_df, _batch_id) -> None:
        batch_conf.update(
            {key: batch_df.sparkSession.conf.get(key, None) for key in conf_keys}
        )

    inbox.send((timestamp_at(0), 1.0))
    stream = stream_parquet(session, str(inbox.folder), ARCHIVED_TRADE_SCHEMA)
    await_and_stop_queries(
        start_foreach_batch(stream, capture_conf, inbox.checkpoint, bounded=True)
    )
    assert len(batch_conf) == 3 and set(batch_conf.values()) <= {None, "200"}


@pytest.mark.parametrize(
    "start", [live.start_live_candles, side_tables.start_distinct_trades]
)
def test_batch_does_not_read_or_rewrite_unaffected_hour_partitions(spark, inbox, start):
    inbox.send(
        (timestamp_at(5), 1.0),
        (timestamp_at(65), 2.0),
        (timestamp_at(66), 3.0),
        (timestamp_at(125), 4.0),
    )
    await_and_stop_queries(start(inbox.stream, inbox.output, inbox.checkpoint))
    unaffected_files = sorted(
        Path(inbox.output).glob("trade_hour=*T0[02]/**/*.parquet")
    )
    for file in unaffected_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not a Parquet file")

    inbox.send((timestamp_at(65), 2.0), (timestamp_at(67), 5.0))
    await_and_stop_queries(start(inbox.stream, inbox.output, inbox.checkpoint))
    assert [file.read_bytes() for file in unaffected_files] == [
        b"not a Parquet file"
    ] * 2
    assert spark.read.parquet(f"{inbox.output}/trade_hour=2025-01-01T01").count() == 3


def test_deduplication_writes_one_sorted_file_per_hour_for_small_batches(spark, inbox):
    inbox.send(*((timestamp_at(n * 7 % 120), 1.0 + n) for n in range(240)))
    await_and_stop_queries(
        side_tables.start_distinct_trades(inbox.stream, inbox.output, inbox.checkpoint)
    )
    files = Path(inbox.output).glob("trade_hour=*/**/*.parquet")
    timestamps_per_file = [
        [row.timestamp for row in spark.read.parquet(str(file)).collect()]
        for file in files
    ]
    assert [len(timestamps) for timestamps in timestamps_per_file] == [120, 120]
    assert all(timestamps == sorted(timestamps) for timestamps in timestamps_per_file)


def test_deduplication_scans_first_batch_once_and_later_batches_twice(inbox):
    rows_read = []
    for _ in range(2):
        inbox.send(*((timestamp_at(n), 1.0) for n in range(100)))
        query = side_tables.start_distinct_trades(
            inbox.stream, inbox.output, inbox.checkpoint
        )
        await_and_stop_queries(query)
        rows_read.append(summarize_progress(query).rows_read)
    assert rows_read == [100, 200]


def test_deduplication_handles_boundary_timestamps_nulls_and_nans(spark, inbox):
    microsecond = timedelta(microseconds=1)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    timestamps = [
        epoch - microsecond,
        epoch,
        timestamp_at(60) - microsecond,
        timestamp_at(60),
        timestamp_at(61, 0.5),
        timestamp_at(300, 1) - microsecond,
    ]
    values = [(1.0, 1.0, "AAA"), (math.nan, None, "AAA"), (None, 1.0, None)]
    edge_cases = [(ts, *fields) for ts in timestamps for fields in values]
    null_timestamp_trades = [(None, 1.0)]
    for delivery, trades in enumerate(
        [
            null_timestamp_trades,
            edge_cases + edge_cases,
            null_timestamp_trades,
            [*edge_cases, (timestamps[-1], 2.0)],
        ]
    ):
        inbox.send(*trades, delivery=delivery)
        await_and_stop_queries(
            side_tables.start_distinct_trades(
                inbox.stream, inbox.output, inbox.checkpoint
            )
        )
    actual = read_parquet_if_exists(
        spark, inbox.output, side_tables.DISTINCT_TRADE_SCHEMA
    )
    expected = [(1 + n, 1) for n in range(len(edge_cases))] + [(inbox.sent - 1, 3)]
    assert_rows_equal(actual.select("seq", "delivery"), expected)


def test_progress_reports_rows_read_late_rows_and_watermark(inbox):
    for trades in (
        [(timestamp_at(9), 1.0)],
        [(timestamp_at(0), 2.0), (timestamp_at(10), 3.0)],
    ):
        inbox.send(*trades)
        query = start_candles(inbox.stream, inbox.output, inbox.checkpoint)
        await_and_stop_queries(query)
    progress = summarize_progress(query)
    assert (progress.rows_read, progress.dropped_as_late) == (2, 1)
    assert datetime.fromisoformat(progress.watermark) == timestamp_at(8)


def test_starting_a_stream_does_not_modify_session_config(spark, inbox):
    original_conf = spark.conf.getAll
    await_and_stop_queries(
        windows.start_trading_sessions(inbox.stream, inbox.output, inbox.checkpoint)
    )
    assert spark.conf.getAll == original_conf


def test_lake_monitor_tracks_max_price_incrementally(spark, inbox, tmp_path):
    log_path = str(tmp_path / "log")
    checkpoint = str(tmp_path / "monitor")
    for trades in (
        [(timestamp_at(0), 5.0), (timestamp_at(3), 11.0)],
        [(timestamp_at(6), 7.0)],
        [(timestamp_at(9), 99.0)],
    ):
        inbox.send(*trades)
        await_and_stop_queries(
            start_candles(inbox.stream, inbox.output, inbox.checkpoint)
        )
        candle_stream = stream_parquet(spark, inbox.output, CANDLE_SCHEMA)
        monitor = alerts.start_lake_monitor(
            candle_stream, log_path, checkpoint, threshold=10
        )
        await_and_stop_queries(monitor)
        assert summarize_progress(monitor).rows_read == 1
    checks = read_parquet_if_exists(spark, log_path, alerts.PRICE_CHECK_SCHEMA).select(
        "candles", "max_price", "status"
    )
    assert_rows_equal(checks, [(1, 5.0, "ok"), (2, 11.0, "alert"), (3, 11.0, "alert")])


@pytest.mark.parametrize("start", [start_candles, live.start_live_candles])
def test_restart_with_different_candle_width_raises(inbox, start):
    await_and_stop_queries(start(inbox.stream, inbox.output, inbox.checkpoint))
    with pytest.raises(ValueError, match="was started with .*0:01:00"):
        start(inbox.stream, inbox.output, inbox.checkpoint, width=timedelta(minutes=5))


@pytest.mark.parametrize("start", [start_candles, side_tables.start_distinct_trades])
def test_new_checkpoint_with_existing_output_raises(inbox, tmp_path, start):
    inbox.send((timestamp_at(0), 1.0), (timestamp_at(3), 2.0))
    await_and_stop_queries(start(inbox.stream, inbox.output, inbox.checkpoint))
    with pytest.raises(ValueError, match="no record of"):
        start(inbox.stream, inbox.output, str(tmp_path / "new-checkpoint"))


def test_unbounded_stream_applies_width_and_delay_and_runs_until_stopped(spark, inbox):
    width, delay = timedelta(seconds=10), timedelta(0)
    query = start_candles(
        inbox.stream, inbox.output, inbox.checkpoint, width, delay, bounded=False
    )
    inbox.send((timestamp_at(0, 9), 1.0), (timestamp_at(0, 10), 2.0))
    query.processAllAvailable()
    assert query.isActive
    await_and_stop_queries(query, time_limit=timedelta(seconds=0.1))
    assert not query.isActive
    assert_rows_equal(
        read_lake(spark, inbox.output),
        [(timestamp_at(0), timestamp_at(0, 10), "AAA", *[1.0] * 5)],
    )


def test_query_failure_stops_other_queries_and_raises(inbox, tmp_path):
    inbox.send((timestamp_at(0), 1.0))
    healthy_query = start_candles(
        inbox.stream, inbox.output, inbox.checkpoint, bounded=False
    )
    failing_query = start_foreach_batch(
        inbox.stream, lambda *_: 1 / 0, str(tmp_path / "other"), bounded=False
    )
    with pytest.raises(StreamingQueryException):
        await_and_stop_queries(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_invalid_timestamps_are_quarantined_and_do_not_advance_watermark(
    spark, inbox, tmp_path
):
    quarantine = str(tmp_path / "quarantine")
    for trades in (
        [(timestamp_at(0), 1.0), (timestamp_at(600), 2.0), (None, 3.0)],
        [(timestamp_at(0, 1), 4.0), (timestamp_at(3), 5.0)],
    ):
        inbox.send(*trades, received_at=timestamp_at(1))
        await_and_stop_queries(
            *start_candles_with_quarantine(
                inbox.stream, inbox.output, quarantine, inbox.checkpoint
            )
        )
    assert_rows_equal(
        read_lake(spark, inbox.output),
        [(timestamp_at(0), timestamp_at(1), "AAA", 1.0, 4.0, 1.0, 4.0, 2.0)],
    )
    quarantined = spark.read.parquet(quarantine).select("price", "reason")
    assert_rows_equal(quarantined, [(2.0, "bad_clock"), (3.0, "no_time")])


def test_candle_rollups_are_consistent_across_restarts_and_late_trades(spark, inbox):
    lakes = {timedelta(minutes=width): f"{inbox.output}/{width}" for width in (1, 15)}
    for trades in (
        [(timestamp_at(0), 1.0), (timestamp_at(9), 2.0)],
        [(timestamp_at(0, 30), 99.0), (timestamp_at(17), 3.0)],
    ):
        inbox.send(*trades)
        await_and_stop_queries(
            start_candle_rollups(inbox.stream, lakes, inbox.checkpoint)
        )
        delete_last_commit(Path(inbox.checkpoint))
        await_and_stop_queries(
            start_candle_rollups(inbox.stream, lakes, inbox.checkpoint)
        )
    candles_1m, candles_15m = (read_lake(spark, lake) for lake in lakes.values())
    assert_rows_equal(
        candles_1m.select("start_time", "high"),
        [(timestamp_at(0), 1.0), (timestamp_at(9), 2.0)],
    )
    assert_rows_equal(
        candles_15m,
        [(timestamp_at(0), timestamp_at(15), "AAA", 1.0, 2.0, 1.0, 2.0, 2.0)],
    )


def test_session_window_spans_restarts_and_includes_exact_gap_boundary(spark, inbox):
    for trades in (
        [(timestamp_at(0), 1.0)],
        [(timestamp_at(2), 2.0), (timestamp_at(4, 1e-6), 3.0)],
        [(timestamp_at(8), 4.0)],
    ):
        inbox.send(*trades)
        await_and_stop_queries(
            windows.start_trading_sessions(inbox.stream, inbox.output, inbox.checkpoint)
        )
    actual = read_parquet_if_exists(spark, inbox.output, windows.SESSION_SCHEMA)
    assert_rows_equal(
        actual, [("AAA", timestamp_at(0), timestamp_at(4), 2, 2.0, 1.0, 2.0)]
    )


@pytest.mark.parametrize(
    ("start", "operator"),
    [
        (start_candles, "HashAggregate"),
        (windows.start_sliding_ranges, "HashAggregate"),
        (windows.start_trading_sessions, "MergingSessions"),
    ],
)
def test_streams_apply_partial_aggregation_before_shuffle(
    inbox, capsys, start, operator
):
    inbox.send((timestamp_at(0), 1.0))
    query = start(inbox.stream, inbox.output, inbox.checkpoint)
    await_and_stop_queries(query)
    query.explain()
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert operator in pre_shuffle_plan and "StateStore" not in pre_shuffle_plan


def test_ingestion_output_is_independent_of_batching_restarts_and_replays(
    spark, awkward_dir, tmp_path
):
    messages = plain.table(awkward_dir, "feed_messages")
    feed = tmp_path / "feed"
    captures = read_table(spark, awkward_dir, "capture_runs")
    topic = FileTopic(str(tmp_path / "topic"))
    checkpoint = tmp_path / "checkpoint"
    for parts in ((0, 1), (2,), ()):
        for part in parts:
            write_parquet_file(
                feed / f"{part}.parquet", messages[part::3], FEED_MESSAGE_SCHEMA
            )
        stream = stream_parquet(
            spark, str(feed), FEED_MESSAGE_SCHEMA, maxFilesPerTrigger="1"
        )
        await_and_stop_queries(
            start_ingestion(stream, captures, topic, str(checkpoint))
        )
        delete_last_commit(checkpoint)

    published = with_payload(topic.read(spark), WIRE_TRADE_SCHEMA)
    assert rows(published.select(F.col("record_key").cast("string"))) == rows(
        published.select("payload.symbol")
    )
    trades = published.select(F.col("record_offset").alias("message_id"), "payload.*")
    assert_matches_reference_sql(trades, "feed_to_topic", awkward_dir)
    rejects = decode_rejects(topic.read(spark, REJECTS_LANE))
    assert_matches_reference_sql(rejects, "feed_rejects", awkward_dir)


def test_text_frames_are_published_under_the_default_subscription(spark, tmp_path):
    frame_specs = [
        ("ticker", "BTC-USD"),
        ("ticker", "ETH-USD"),
        ("match", "BTC-USD"),
        ("ticker", "X"),
    ]
    # Synthetic frames; the last one in the file is truncated.
    lines = [
        json.dumps({"type": message_type, "product_id": symbol, "price": "2"})
        for message_type, symbol in frame_specs
    ]
    (tmp_path / "frames").mkdir()
    (tmp_path / "frames" / "a.txt").write_text("\n".join([*lines, '{"type":']))
    topic = FileTopic(str(tmp_path / "topic"))
    frames = stream_frames(spark, f"{tmp_path}/frames")
    await_and_stop_queries(
        start_frame_ingestion(frames, topic, str(tmp_path / "checkpoint"))
    )
    expected = [("BTC-USD", 2.0, 0.0, None), ("ETH-USD", 2.0, 0.0, None)]
    assert_rows_equal(
        decode_trades(topic.read(spark))[WIRE_TRADE_SCHEMA.names], expected
    )
    rejects = decode_rejects(topic.read(spark, REJECTS_LANE))
    assert_rows_equal(rejects.drop("message_id"), [('{"type":', "malformed")])


def test_decoding_resumes_without_duplicating_rows(spark, awkward_dir, tmp_path):
    replay = TableReplay(read_table(spark, awkward_dir, "topic_records"))
    table = str(tmp_path / "table")
    checkpoint = tmp_path / "checkpoint"
    for _ in replay:
        await_and_stop_queries(start_decoding(replay.stream, table, str(checkpoint)))
        delete_last_commit(checkpoint)
    actual = spark.read.parquet(table).drop("received_at", "delivery")
    assert_matches_reference_sql(actual, "topic_to_trades", awkward_dir)


def test_feed_to_alert_is_idempotent(spark, awkward_dir, tmp_path):
    def run_pipeline() -> list[tuple]:
        report = run_feed_to_alert(
            stream_table(spark, awkward_dir, "feed_messages"),
            read_table(spark, awkward_dir, "capture_runs"),
            FileTopic(str(tmp_path / "topic")),
            str(tmp_path / "lake"),
            str(tmp_path / "checkpoint"),
        )
        return rows(report)

    assert run_pipeline() == run_pipeline()


def test_streamed_lake_matches_backfill_after_late_trade_correction(
    spark, awkward_dir, tmp_path
):
    streamed_path = str(tmp_path / "streamed")
    compacted_path = str(tmp_path / "compacted")
    topic_records = read_table(spark, awkward_dir, "topic_records")
    replay = TableReplay(topic_records)
    for _ in replay:
        query = start_candles(
            decode_trades(replay.stream), streamed_path, str(tmp_path / "checkpoint")
        )
        await_and_stop_queries(query)
    is_finalized = F.col("end_time") <= datetime.fromisoformat(
        summarize_progress(query).watermark
    )
    expected = rows(candles(decode_trades(topic_records)).filter(is_finalized))
    assert read_lake(spark, streamed_path).count() < len(expected)

    compact(spark, streamed_path, compacted_path)
    correct_late(decode_trades(topic_records), compacted_path)
    assert_rows_equal(read_lake(spark, compacted_path), expected)


def start_late_trades(records, table, checkpoint):
    return side_tables.start_late_trades(decode_trades(records), table, checkpoint)


@pytest.fixture
def batch_jobs(spark, awkward_dir) -> dict:
    """Map each job that manages its own state to (source table, start function, output schema)."""
    rules = read_table(spark, awkward_dir, "alert_rules")

    def start_rule_alerts(trades, table, checkpoint):
        return alerts.start_rule_alerts(trades, rules, table, checkpoint)

    return {
        "stream_late_trades": (
            "topic_records",
            start_late_trades,
            side_tables.LATE_TRADE_SCHEMA,
        ),
        "stream_distinct_trades": (
            "trades",
            side_tables.start_distinct_trades,
            side_tables.DISTINCT_TRADE_SCHEMA,
        ),
        "stream_live_candles": (
            "trades",
            live.start_live_candles,
            live.LIVE_CANDLE_SCHEMA,
        ),
        "stream_latest_prices": (
            "trades",
            live.start_price_board,
            live.PRICE_BOARD_SCHEMA,
        ),
        "stream_threshold_crossings": (
            "trades",
            alerts.start_threshold_crossings,
            alerts.CROSSING_SCHEMA,
        ),
        "stream_rule_alerts": ("trades", start_rule_alerts, alerts.NOTIFICATION_SCHEMA),
    }


BATCH_JOBS = [
    "stream_late_trades",
    "stream_distinct_trades",
    "stream_live_candles",
    "stream_latest_prices",
    "stream_threshold_crossings",
    "stream_rule_alerts",
]
