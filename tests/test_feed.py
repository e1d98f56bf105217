"""Tests for feed message parsing and classification. All frames, including corrupt ones, are synthetic."""

import json
from datetime import timedelta

from tests.support import assert_rows_equal, timestamp_at, frame, records
from tickbars.operators.feed import (
    classify_messages,
    parse_messages,
    select_rejects,
    select_valid_trades,
)
from tickbars.operators.feed_audit import profile_fields, find_trade_id_gaps
from tickbars.schemas import CAPTURE_RUN_SCHEMA, FEED_MESSAGE_SCHEMA
from tickbars.sources.frames import read_frames

TRADES = {
    '{"product_id":"AAA","price":"100.5","last_size":"0.25","time":"T","x":{"y":1}}': (
        "AAA",
        100.5,
        0.25,
        "T",
    ),
    '{"product_id":"BBB","price":20,"last_size":2,"time":"soon"}': (
        "BBB",
        20.0,
        2.0,
        "soon",
    ),
    '{"product_id":"AAA","price":"101"}': ("AAA", 101.0, 0.0, None),
    '{"product_id":null,"price":"-1"}': (None, -1.0, 0.0, None),
    ' \n{"product_id":" é ","price":" +1.5E2 ","last_size":".5"}\t': (
        " é ",
        150.0,
        0.5,
        None,
    ),
    '{"product_id":"AAA","price":"bad","price":3,"x":NaN}': ("AAA", 3.0, 0.0, None),
    '{"\\u0070roduct_id":"\\u0041","price":1e-7}': ("A", 1e-7, 0.0, None),
}
SKIPPED_MESSAGES = [
    '{"type":"subscriptions","channels":[]}',
    '{"product_id":"AAA","last_size":null}',
    '{"product_id":"AAA","Price":1}',
    '{"relay":{"product_id":"AAA","price":"bad"}}',
    "{}",
]
BAD_NUMBERS = ["null", "true", "NaN", "-Infinity", "1e999", "[1]", '{"a":1}'] + [
    json.dumps(text)
    for text in ("", "abc", "NaN", "inf", "1_000", "1,5", "1.5d", "0x1p3", "1 2")
]
REJECTED_MESSAGES = {
    **{
        f'{{"product_id":"A","price":{bad},"last_size":null}}': "bad_price"
        for bad in BAD_NUMBERS
    },
    **{
        f'{{"product_id":"A","price":1,"last_size":{bad}}}': "bad_volume"
        for bad in BAD_NUMBERS
    },
    **dict.fromkeys(
        [None, "", " ", "null", "7", '"a"', "[1]", "[{}]", '{"a":'], "malformed"
    ),
    **dict.fromkeys(["{} x", "{}{}", "{},{}", "{}]", "{},null"], "malformed"),
    **dict.fromkeys(["{},null] x", "{},null]", '{},{"type":"x"}] x'], "malformed"),
    **dict.fromkeys(["{'a':1}", '{"a":1,}'], "malformed"),
}


def make_messages_df(spark, payloads, capture_id=1, times=None):
    rows = [
        dict(
            zip(
                FEED_MESSAGE_SCHEMA.names,
                (n, capture_id, times[n] if times else timestamp_at(n), payload),
            )
        )
        for n, payload in enumerate(payloads)
    ]
    return frame(spark, rows, FEED_MESSAGE_SCHEMA)


def test_every_message_is_parsed_rejected_or_skipped(spark):
    parsed_df = parse_messages(
        make_messages_df(spark, [*TRADES, *SKIPPED_MESSAGES, *REJECTED_MESSAGES])
    )
    assert_rows_equal(select_valid_trades(parsed_df).drop("seq"), list(TRADES.values()))
    assert_rows_equal(
        select_rejects(parsed_df).drop("message_id"), list(REJECTED_MESSAGES.items())
    )


def test_capture_window_bounds_are_inclusive(spark):
    ticker = '{"type":"ticker","product_id":"AAA","price":1}'
    messages_df = make_messages_df(
        spark,
        [ticker] * 4,
        times=[timestamp_at(0, s) for s in (-1e-6, 0, 30, 30 + 1e-6)],
    )
    runs_df = frame(
        spark,
        [dict(zip(CAPTURE_RUN_SCHEMA.names, (1, timestamp_at(), ["AAA"], ["ticker"])))],
        CAPTURE_RUN_SCHEMA,
    )
    classified_df = classify_messages(
        messages_df, runs_df, box=timedelta(seconds=30)
    ).orderBy("message_id")
    outcomes = [row["outcome"] for row in records(classified_df)]
    assert outcomes == ["outside_box", "published", "published", "outside_box"]


def test_duplicate_json_key_is_counted_once_using_last_value(spark):
    payloads = [
        '{"type":"x","a":1,"a":null,"type":"t"}',
        '{"type":"t","a":null,"a":"null"}',
    ]
    assert_rows_equal(
        profile_fields(make_messages_df(spark, payloads)),
        [
            ("t", "type", 2, 0, timestamp_at(0), timestamp_at(1)),
            ("t", "a", 2, 1, timestamp_at(0), timestamp_at(1)),
        ],
    )


def test_trade_id_gap_up_to_int64_max_does_not_overflow(spark):
    payloads = [
        json.dumps({"product_id": "A", "trade_id": trade_id})
        for trade_id in (2**63 - 1, "0", 0, -5)
    ]
    assert_rows_equal(
        find_trade_id_gaps(make_messages_df(spark, payloads)),
        [(1, "A", 1, 2**63 - 2, 2**63 - 2)],
    )


def test_frames_are_read_from_text_files(spark, tmp_path):
    (tmp_path / "frames.txt").write_text('{"product_id":"AAA","price":"101"}\npong\n')
    parsed_df = parse_messages(read_frames(spark, str(tmp_path)))
    assert_rows_equal(
        select_valid_trades(parsed_df).drop("seq"), [("AAA", 101.0, 0.0, None)]
    )
    assert_rows_equal(
        select_rejects(parsed_df).drop("message_id"), [("pong", "malformed")]
    )
