"""Integration tests for chained CLI commands. All feed frames are synthetic."""

import json
import os
from pathlib import Path

import pytest

from tests.support import (
    assert_rows_equal,
    timestamp_at,
    rows,
    trade,
    write_parquet_file,
)
from tests.test_cli import run_cli
from tests.test_streams import delete_last_commit
from tickbars.operators.wire import decode_trades
from tickbars.schemas import (
    CAPTURE_RUN_SCHEMA,
    FEED_MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    TRADE_SCHEMA,
)
from tickbars.session import session_setting
from tickbars.sources.frames import read_frames
from tickbars.sources.lake import read_lake
from tickbars.sources.topic import FileTopic


def make_ticker_json(event_time, price: float, symbol: str = "BTC-USD") -> str:
    fields = {
        "type": "ticker",
        "product_id": symbol,
        "price": price,
        "time": event_time.isoformat(),
    }
    return json.dumps(fields)


class PipelineWorkspace:
    """Test directory with an append-only feed table and frame dump. ``@`` in a command expands to its path."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.heard = 0
        capture_run = dict(
            zip(CAPTURE_RUN_SCHEMA.names, (1, timestamp_at(0), ["BTC-USD"], ["ticker"]))
        )
        write_parquet_file(
            folder / "captures" / "runs.parquet", [capture_run], CAPTURE_RUN_SCHEMA
        )
        (folder / "frames").mkdir()

    def hear(self, *frames: str) -> None:
        indexed_frames = enumerate(frames, self.heard)
        messages = [
            dict(zip(FEED_MESSAGE_SCHEMA.names, (n, 1, timestamp_at(2), value)))
            for n, value in indexed_frames
        ]
        write_parquet_file(
            self.folder / "feed" / f"{self.heard:04d}.parquet",
            messages,
            FEED_MESSAGE_SCHEMA,
        )
        dump_path = self.folder / "frames" / f"{self.heard:04d}.txt"
        dump_path.write_text("\n".join(frames))
        os.utime(dump_path, (timestamp_at(2).timestamp() + self.heard,) * 2)
        self.heard += len(frames)

    def run(self, command: str) -> None:
        run_cli(self.spark, command.replace("@", f"{self.folder}/"))

    def table(self, name: str):
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def candles(self, lake: str = "lake"):
        return read_lake(self.spark, f"{self.folder}/{lake}").select(
            "open", "high", "close"
        )

    def topic(self):
        return decode_trades(FileTopic(f"{self.folder}/topic").read(self.spark))


@pytest.fixture
def site(spark, tmp_path) -> PipelineWorkspace:
    return PipelineWorkspace(spark, tmp_path)


def test_late_trades_correct_candles_and_decoded_trades_feed_downstream_jobs(site):
    first_batch = [
        make_ticker_json(timestamp_at(0, 10), 100),
        make_ticker_json(timestamp_at(3, 30), 101),
    ]
    for frames in (
        first_batch,
        [
            make_ticker_json(timestamp_at(0, 20), 500),
            make_ticker_json(timestamp_at(3, 40), 102),
        ],
    ):
        site.hear(*frames)
        site.run(
            "ingest --feed @feed --captures @captures --topic @topic --checkpoint @c1"
        )
        site.run("candles --topic @topic --lake @lake --checkpoint @c2")
    assert_rows_equal(site.candles(), [(100.0, 100.0, 100.0)])

    site.run("late-trades --records @topic --table @late --checkpoint @c3")
    assert_rows_equal(
        site.table("late")["price", "delivery", "watermark"],
        [(500.0, 1, timestamp_at(1, 30))],
    )
    site.run("compact --lake @lake --target @compacted")
    site.run("correct-late --records @topic --lake @compacted")
    assert_rows_equal(site.candles("compacted"), [(100.0, 500.0, 500.0)])

    site.run("decode --topic @topic --table @trades --checkpoint @c4")
    site.run(
        "price-board --trades @trades --table @board --checkpoint @c5 --symbol-groups 3"
    )
    assert_rows_equal(site.table("board")["last_price", "max_price"], [(102.0, 500.0)])
    site.run(
        "guarded-candles --trades @trades --lake @guarded --quarantine @held --checkpoint @c6"
    )
    assert_rows_equal(site.candles("guarded"), [(100.0, 500.0, 500.0)])
    assert site.table("held").isEmpty()


def test_each_run_is_one_delivery_when_delivery_column_is_missing(site):
    for run_id, event_time in enumerate([timestamp_at(9), timestamp_at(0)]):
        write_parquet_file(
            site.folder / f"archive{run_id}.parquet",
            [trade(run_id, event_time, 7.0)],
            TRADE_SCHEMA,
        )
        site.run(f"republish --trades @archive{run_id}.parquet --topic @topic")
        site.run("late-trades --records @topic --table @late --checkpoint @state")
    assert_rows_equal(
        site.table("late")["timestamp", "delivery"], [(timestamp_at(0), 1)]
    )


@pytest.mark.parametrize(
    ("line", "needed"),
    [
        (
            "price-board --trades @trades --table @board --checkpoint @state",
            "received_at",
        ),
        (
            "guarded-candles --trades @trades --lake @l --quarantine @q --checkpoint @c",
            "received",
        ),
        ("correct-late --records @records --lake @lake", "delivery"),
    ],
)
def test_rejects_input_missing_required_column(site, line, needed):
    record = {"record_offset": 1, "value": b'{"timestamp":"2025-01-01T00:00:00Z"}'}
    write_parquet_file(site.folder / "records" / "a.parquet", [record], RECORD_SCHEMA)
    write_parquet_file(
        site.folder / "trades" / "a.parquet",
        [trade(1, timestamp_at(0), 7.0)],
        TRADE_SCHEMA,
    )
    with pytest.raises(Exception, match=f"this job needs {needed}"):
        site.run(line)


def test_frame_order_is_preserved_across_files_batches_restarts_and_time_limits(
    site, capsys
):
    # Event times decrease, so the candle opens at 100 and closes at 109 only in arrival order.
    frames = [
        make_ticker_json(timestamp_at(0, 50 - n), 100 + n, "AAA") for n in range(10)
    ]
    command = "frames-to-alert --frames @frames --topic @topic --lake @lake --checkpoint @state"
    command += " --symbols AAA --threshold 105"
    site.hear(*frames[:3])
    site.hear(*frames[3:5], "pong")
    site.run(f"{command} --time-limit 0")
    assert "no_data" in capsys.readouterr().out
    site.run(command)
    delete_last_commit(site.folder / "state" / "ingest")

    site.hear(*frames[5:8], make_ticker_json(timestamp_at(0), 999))
    site.hear(*frames[8:], make_ticker_json(timestamp_at(3), 1, "AAA"))
    site.run(f"{command} --source-options maxFilesPerTrigger=1")
    assert "Alert: 109.00" in capsys.readouterr().out
    assert_rows_equal(site.candles(), [(100.0, 109.0, 109.0)])
    published = rows(site.topic().orderBy("seq")["seq", "price", "delivery"])
    offsets = [0, 1, 2, 3, 4, 6, 7, 8, 10, 11, 12]
    deliveries = [0] * 5 + [1] * 3 + [2] * 3
    assert published == list(zip(offsets, [*range(100, 110), 1], deliveries))


def test_message_ids_are_sequential_across_file_splits(spark, site):
    site.hear(*map(str, range(3000)))
    site.hear(*map(str, range(3000, 9000)))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4k"):
        frames_df = read_frames(spark, f"{site.folder}/frames")["message_id", "value"]
        assert_rows_equal(frames_df, [(n, str(n)) for n in range(9000)])


def test_feed_to_alert_honors_arrival_order_batch_size_and_time_limit(site):
    site.hear(
        make_ticker_json(timestamp_at(0, 50), 1),
        make_ticker_json(timestamp_at(0, 5), 2),
    )
    site.hear(make_ticker_json(timestamp_at(3), 3))
    command = (
        "feed-to-alert --feed @feed --captures @captures --topic @topic --lake @lake"
    )
    command += (
        " --checkpoint @state --arrival-order --source-options maxFilesPerTrigger=1"
    )
    site.run(f"{command} --time-limit 0")
    assert_rows_equal(site.candles(), [])
    site.run(f"{command} --time-limit 600")
    assert_rows_equal(site.candles(), [(1.0, 2.0, 2.0)])
    assert site.topic().select("delivery").distinct().count() == 2
