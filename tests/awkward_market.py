"""Generate a small synthetic market dataset that is far dirtier and more skewed than real data.

Timestamps are coarse and prices take only a few values, so ties and boundary values are common. One
hot symbol accounts for half the rows, and one trade is duplicated hundreds of times. Each table is
split across several files of uneven size.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from itertools import pairwise
from pathlib import Path

from tests.support import timestamp_at, make_candle, trade, write_parquet_file
from tickbars.schemas import (
    ALERT_RULE_SCHEMA,
    CAPTURE_RUN_SCHEMA,
    FEED_MESSAGE_SCHEMA,
    PRODUCT_SCHEMA,
    TABLE_SCHEMAS,
)

PRODUCTS = [
    ("HOT-USD", "HOT", "USD", 0.5, "online"),
    ("HOT.USD", "HOT", "USD", 100.0, "online"),
    ("MID-USD", "MID", "USD", 0.01, "online"),
    ("MID-HOT", "MID", "HOT", 1e-5, "online"),
    ("FAR-MID", "FAR", "MID", None, "paused"),
    ("USD-ÖRE", "USD", "ÖRE", 1e-20, None),
    ("OFF-MAP", "OFF", "MAP", 1.0, "delisted"),
    ("MID-MID", "MID", "MID", math.nan, "online"),
]
BASE_PRICES = {
    "HOT-USD": 100_000.0,
    "HOT.USD": 100_000.0,
    "MID-USD": 4_000.0,
    "MID-HOT": 0.04,
}
SYMBOLS = [product[0] for product in PRODUCTS] + [
    None,
    "",
    "hot-usd",
    " HOT-USD",
    "𝔘-USD",
    "ﬁ",
]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -3.0]


class EdgeCaseMarketGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, output_dir: Path) -> str:
        for name, schema in TABLE_SCHEMAS.items():
            rows = getattr(self, name)()
            self.random.shuffle(rows)
            boundaries = [0, len(rows) // 50, len(rows) // 5, len(rows) // 3, len(rows)]
            for file_index, (start, end) in enumerate(pairwise(boundaries)):
                write_parquet_file(
                    output_dir / f"{name}.parquet/{file_index}.parquet",
                    rows[start:end],
                    schema,
                )
        return str(output_dir)

    def sometimes(self, default, edge_cases: list, probability: float = 0.05):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def symbol(self) -> str | None:
        return self.sometimes("HOT-USD", SYMBOLS, 0.5)

    def price(self, symbol: str | None, step: int | None = None) -> float | None:
        step = self.random.choice([-1, 0, 0, 0, 1]) if step is None else step
        normal_price = BASE_PRICES.get(symbol, 8.0) * (1 + step / 256)
        return self.sometimes(
            normal_price, [*INVALID_NUMBERS, normal_price * 10, normal_price / 10]
        )

    def volume(self) -> float | None:
        return self.sometimes(
            self.random.randint(1, 16) / 8, [*INVALID_NUMBERS, 1e-9, 512.0]
        )

    def time(self, received_at: datetime) -> datetime | None:
        edge_case_lags = [-120, -130, 120, 180, 600, 7200]
        lag = self.sometimes(self.random.choice([0, 0, 10]), edge_case_lags, 0.15)
        return self.sometimes(received_at - timedelta(seconds=lag), [None], 0.03)

    def time_text(self, timestamp: datetime | None) -> str | None:
        if timestamp is None:
            invalid_timestamps = [
                None,
                "",
                "soon",
                "2025",
                "2025-02-30T00:00:00Z",
                "12:00:00",
            ]
            return self.random.choice(invalid_timestamps)
        naive_iso = timestamp.strftime("%Y-%m-%dT%H:%M:%S")
        offset_iso = timestamp.astimezone(
            timezone(timedelta(hours=-5, minutes=-30))
        ).isoformat()
        return self.random.choice(
            [f"{naive_iso}Z", naive_iso, offset_iso, f"{naive_iso}.000000999Z"]
        )

    def json_text(self, fields: dict) -> str | None:
        payload = {
            key: value for key, value in fields.items() if self.random.random() > 0.02
        }
        text = json.dumps(self.sometimes(payload, [{**payload, "relay": {"price": 1}}]))
        # Synthetic messages, deliberately malformed for testing.
        malformed = [
            None,
            "",
            "null",
            "7",
            f"[{text}]",
            text[:-9],
            text + ",null] x",
            text * 2,
        ]
        return self.sometimes(
            text, [*malformed, text.replace('"', "'"), f" {text}\n"], 0.08
        )

    def products(self) -> list[dict]:
        return [dict(zip(PRODUCT_SCHEMA.names, product)) for product in PRODUCTS]

    def trades(self) -> list[dict]:
        rows = []
        for index in range(1600):
            received_at = timestamp_at(-40, 30 * (index // 8))
            symbol = self.symbol()
            outlier_times = [
                datetime(1970, 1, 1, tzinfo=UTC),
                received_at - timedelta(hours=24),
                timestamp_at(900),
            ]
            event_time = self.sometimes(self.time(received_at), outlier_times, 0.02)
            delivery = self.sometimes(1 + index // 400, [1, 2, 3, 4], 0.002)
            seq = (index - 200) * 2**33
            rows.append(
                trade(
                    seq,
                    event_time,
                    self.price(symbol),
                    self.volume(),
                    symbol,
                    delivery,
                    received_at,
                )
            )
        redelivered = [
            {**row, "seq": row["seq"] + 1, "delivery": 4} for row in rows[::37]
        ]
        return (
            rows
            + redelivered
            + rows[::11]
            + [trade(5, timestamp_at(1), 100_001.0, symbol="HOT-USD")] * 800
        )

    def topic_records(self) -> list[dict]:
        rows = []
        for index in range(1200):
            appended_at = timestamp_at(-30, 20 * (index // 6))
            symbol = self.symbol()
            fields = {
                "symbol": symbol,
                "price": self.sometimes(self.price(symbol), ["1.5", True, {"a": 1}, 7]),
                "volume": self.volume(),
                "timestamp": self.time_text(self.time(appended_at)),
            }
            text = self.json_text(fields)
            value = (
                text
                if text is None
                else self.sometimes(text.encode(), [b'{"symbol":"\xff"}'])
            )
            metadata = {"record_offset": 3 * index, "delivery": 1 + index // 300}
            rows.append(
                {
                    **metadata,
                    "record_key": None,
                    "value": value,
                    "appended_at": appended_at,
                }
            )
        pre_epoch_fields = {
            "symbol": "OLD",
            "price": 2e6,
            "timestamp": "1970-01-01T00:00:10+01:00",
        }
        pre_epoch_row = {
            **rows[0],
            "record_offset": 1,
            "value": json.dumps(pre_epoch_fields).encode(),
        }
        return [
            *rows,
            pre_epoch_row,
            {**pre_epoch_row, "record_offset": 3001, "delivery": 4},
        ]

    def capture_runs(self) -> list[dict]:
        runs = [
            (1, timestamp_at(-1), ["HOT-USD", "MID-USD", "HOT-USD", None], ["ticker"]),
            (2, timestamp_at(0), ["HOT-USD", ""], ["ticker", "match", None]),
            (3, timestamp_at(70), SYMBOLS, ["ticker"]),
            (4, timestamp_at(71), None, ["ticker"]),
            (5, timestamp_at(72), ["HOT-USD"], []),
            (6, timestamp_at(99), ["HOT-USD"], ["ticker"]),
        ]
        return [dict(zip(CAPTURE_RUN_SCHEMA.names, run)) for run in runs]

    def feed_messages(self) -> list[dict]:
        def fuzz_numeric_string(number):
            edge_cases = [
                number,
                " 1e2 ",
                "+.5",
                "1.5d",
                "0x10",
                "1,5",
                "",
                True,
                [1],
                "1e999",
            ]
            return self.sometimes(str(number), edge_cases, 0.15)

        rows = []
        for capture_id, minute in (
            (1, -1),
            (2, 0),
            (3, 70),
            (4, 71),
            (5, 72),
            (99, 50_000),
        ):
            for index in range(150):
                received_at = timestamp_at(minute, 10 * (index // 10 - 1))
                symbol = self.symbol()
                fields = {
                    "type": self.sometimes(
                        "ticker", ["match", "heartbeat", None, "null"], 0.2
                    ),
                    "product_id": symbol,
                    "price": fuzz_numeric_string(self.price(symbol)),
                    "last_size": fuzz_numeric_string(self.volume()),
                    "best_bid": fuzz_numeric_string(self.price(symbol)),
                    "best_ask": fuzz_numeric_string(self.price(symbol)),
                    "side": self.random.choice(
                        ["buy", "sell", "BUY", "Sell", "hold", None]
                    ),
                    "time": self.time_text(self.time(received_at)),
                    "trade_id": self.sometimes(
                        index // 2, ["7", -4, 2**63 - 1, 2**63, 1.5, None]
                    ),
                }
                rows += [
                    (capture_id, received_at, self.json_text(fields))
                ] * self.sometimes(1, [2, 9])
        return [
            dict(zip(FEED_MESSAGE_SCHEMA.names, (message_id, *row)))
            for message_id, row in enumerate(rows)
        ]

    def candle_lake(self) -> list[dict]:
        intervals = [(-160, 60), (120, 125), (186, 190), (1330, 1470), (30_000, 30_050)]
        rows = []
        for minute in (minute for interval in intervals for minute in range(*interval)):
            market_step = self.random.randint(-3, 3)
            for index, symbol in enumerate(SYMBOLS):
                if self.random.random() < (0.98 if index < 6 else 0.3):
                    step = (
                        market_step + self.random.randint(0, 1) if index < 3 else None
                    )
                    close = self.sometimes(
                        self.steady_price(symbol, step), INVALID_NUMBERS, 0.02
                    )
                    fields = {
                        "open": self.price(symbol),
                        "high": self.price(symbol, self.random.randint(0, 5)),
                        "low": self.price(symbol, self.random.randint(-5, 0)),
                        "volume": self.volume(),
                    }
                    rows.append(make_candle(minute, close, symbol, **fields))
            rows.append(make_candle(minute, 1.0, "FLAT"))
        return rows

    def steady_price(self, symbol: str | None, step: int | None) -> float:
        step = (
            self.sometimes(self.random.randint(-1, 1), [40], 0.01)
            if step is None
            else step
        )
        return BASE_PRICES.get(symbol, 8.0) * (1 + step / 256)

    def alert_rules(self) -> list[dict]:
        rules = []
        for rule_id in range(300):
            symbol = self.symbol()
            start = self.random.randint(-60, 70)
            direction = self.sometimes(
                self.random.choice(["above", "below"]), [None, "Above"]
            )
            threshold = self.price(symbol, self.random.randint(-2, 2))
            period = (
                timestamp_at(start),
                timestamp_at(start + self.random.choice([-5, 0, 0.5, 1, 3, 40, 2000])),
            )
            bounds = (self.sometimes(bound, [None], 0.15) for bound in period)
            rules.append((rule_id, symbol, direction, threshold, *bounds))
        return [dict(zip(ALERT_RULE_SCHEMA.names, rule)) for rule in rules]
