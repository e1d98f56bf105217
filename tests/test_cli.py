import inspect

import pytest

from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    timestamp_at,
    trade,
    write_parquet_file,
)
from tickbars.cli import build_parser, run
from tickbars.commands import COMMANDS
from tickbars.schemas import FEED_MESSAGE_SCHEMA, TRADE_SCHEMA
from tickbars.sources.frames import read_frames
from tickbars.sources.lake import read_lake


def run_cli(spark, command: str) -> None:
    run(spark, build_parser().parse_args(command.split()))


def test_archive_to_topic_to_lake_to_alert(spark, tmp_path, capsys, caplog):
    trades = [
        trade(1, timestamp_at(0), 7.0),
        trade(2, timestamp_at(4), 9.0),
        trade(3, timestamp_at(5, 30), 99.0),
    ]
    write_parquet_file(tmp_path / "trades" / "a.parquet", trades, TRADE_SCHEMA)
    topic_arg = f"--topic {tmp_path}/topic"
    lake_arg = f"--lake {tmp_path}/lake"

    run_cli(spark, f"republish --trades {tmp_path}/trades {topic_arg}")
    run_cli(
        spark,
        f"candles {topic_arg} {lake_arg} --checkpoint {tmp_path}/state --width 300 --delay 30",
    )
    run_cli(spark, f"monitor {lake_arg} --threshold 8.5")

    expected = [(timestamp_at(0), timestamp_at(5), "AAA", 7.0, 9.0, 7.0, 9.0, 2.0)]
    assert_rows_equal(read_lake(spark, f"{tmp_path}/lake"), expected)
    assert "Alert: 9.00 is above the limit of 8.50" in capsys.readouterr().out
    assert caplog.records[-1].levelname == "WARNING"


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    run_cli(
        spark, f"query --name top_movers --tables {awkward_dir} --output {tmp_path}"
    )
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path)), "top_movers", awkward_dir
    )


def test_exported_frames_are_ordered_by_message_id(spark, tmp_path):
    # Synthetic frames, deliberately out of order.
    payloads = {3: "third", 1: "first\nof all", 2: None}
    messages = [
        {"message_id": message_id, "value": payload}
        for message_id, payload in payloads.items()
    ]
    write_parquet_file(tmp_path / "feed.parquet", messages, FEED_MESSAGE_SCHEMA)
    run_cli(
        spark,
        f"export-frames --feed {tmp_path}/feed.parquet --frames {tmp_path}/frames",
    )
    frames_df = read_frames(spark, f"{tmp_path}/frames").drop("received_at")
    assert_rows_equal(frames_df, [(0, "first of all"), (1, "third")])


def test_rejects_output_path_containing_input_path(spark, tmp_path):
    with pytest.raises(ValueError, match="apart"):
        run_cli(spark, f"backfill --trades {tmp_path}/trades --lake {tmp_path}")


@pytest.mark.parametrize(
    "name", sorted(COMMANDS.keys() - {"query", "monitor", "export-frames"})
)
def test_every_job_writes_its_output(spark, awkward_dir, tmp_path, name):
    (tmp_path / "frames").mkdir()
    (tmp_path / "frames" / "a.txt").write_text("a made-up frame\n")
    tables = {
        "feed": "feed_messages",
        "captures": "capture_runs",
        "records": "topic_records",
        "trades": "trades",
        "products": "products",
        "rules": "alert_rules",
    }
    parameters = list(inspect.signature(COMMANDS[name]).parameters)[1:]
    if parameters[0] in ("topic", "lake"):
        tables[parameters[0]] = {"topic": "topic_records", "lake": "candle_lake"}[
            parameters[0]
        ]
    input_paths = {
        option: f"{awkward_dir}/{table}.parquet" for option, table in tables.items()
    }
    output_options = {
        "topic",
        "lake",
        "table",
        "target",
        "clean",
        "quarantine",
    } - input_paths.keys()
    option_values = {
        option: tmp_path / option
        for option in (*output_options, "frames", "checkpoint")
    }
    option_values |= {
        **input_paths,
        "widths": "60 300",
        "source_options": "maxFilesPerTrigger=5",
    }

    cli_args = (
        f"--{p.replace('_', '-')} {option_values[p]}"
        for p in parameters
        if p in option_values
    )
    run_cli(spark, " ".join([name, *cli_args]))
    for output in output_options.intersection(parameters):
        assert list((tmp_path / output).rglob("*.parquet"))
