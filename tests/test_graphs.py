"""Tests for currency conversion paths, arbitrage cycles and connected components."""

import math
import random

import numpy as np
import pytest

from tests import plain
from tests.support import assert_rows_equal, timestamp_at, make_candle, frame, records
from tickbars.operators.arbitrage import find_arbitrage_cycles
from tickbars.operators.conversion import compute_usd_rates
from tickbars.plans.components import component_roots
from tickbars.queries import analytics
from tickbars.schemas import CANDLE_SCHEMA, LONG, PRODUCT_SCHEMA, schema


def make_product(base: str, quote: str) -> dict:
    return {"symbol": f"{base}-{quote}", "base_asset": base, "quote_asset": quote}


def reference_conversion_rates(
    products: list[dict], candles: list[dict]
) -> list[tuple]:
    prices = {
        s: h[-1]["close"]
        for s, h in plain.group_candles_by_symbol(candles, "close").items()
    }
    priced_products = sorted(
        (p for p in products if p["symbol"] in prices), key=lambda p: p["symbol"]
    )
    visited, next_frontier = {}, {"USD": (0, None, 1.0)}
    while next_frontier:
        visited, frontier, next_frontier = visited | next_frontier, next_frontier, {}
        for pair in priced_products:
            symbol = pair["symbol"]
            base = pair["base_asset"]
            quote = pair["quote_asset"]
            for src, dst, exponent in ((quote, base, 1), (base, quote, -1)):
                if src in frontier and dst not in visited:
                    hops, _, rate = frontier[src]
                    next_frontier.setdefault(
                        dst, (hops + 1, symbol, rate * prices[symbol] ** exponent)
                    )
    assets = {pair[side] for pair in products for side in ("base_asset", "quote_asset")}
    return [(asset, *visited.get(asset, (None, None, None))) for asset in assets]


def test_usd_rates_match_reference_bfs(spark, market_dir):
    tables = (plain.table(market_dir, name) for name in ("products", "candle_lake"))
    assert_rows_equal(
        analytics.usd_conversion_rates(spark, market_dir),
        reference_conversion_rates(*tables),
    )


def test_usd_rates_traverse_long_cycle_in_both_directions(spark):
    cycle = ["USD", *(f"A{n}" for n in range(22)), "USD"]
    products = [make_product(*sorted(pair)) for pair in zip(cycle, cycle[1:])] + [
        make_product("X", "Y")
    ]
    candles = [
        make_candle(0, 1 + n / 7, pair["symbol"]) for n, pair in enumerate(products)
    ]
    candles.append(make_candle(1, math.nan, products[0]["symbol"]))
    result = compute_usd_rates(
        frame(spark, products, PRODUCT_SCHEMA), frame(spark, candles, CANDLE_SCHEMA)
    )
    assert_rows_equal(result, reference_conversion_rates(products, candles))


def assert_arbitrage_cycles(result, products: list[dict], candles: list[dict]) -> None:
    pairs = {p["symbol"]: (p["base_asset"], p["quote_asset"]) for p in products}
    pair_candles = (c for c in candles if len(set(pairs.get(c["symbol"], ()))) == 2)
    valid_candles = (c for c in pair_candles if plain.all_positive(c["close"]))
    candles_by_minute = plain.group_rows(valid_candles, lambda c: c["start_time"])
    actual_rows = records(result)
    assert sorted(row["start_time"] for row in actual_rows) == sorted(candles_by_minute)
    for row in actual_rows:
        markets = candles_by_minute[row["start_time"]]
        assets = sorted(
            {asset for market in markets for asset in pairs[market["symbol"]]}
        )
        log_gains = np.full((len(assets), len(assets)), -np.inf)
        for market in markets:
            base, quote = map(assets.index, pairs[market["symbol"]])
            log_gains[base, quote] = max(
                log_gains[base, quote], math.log(0.9998 * market["close"])
            )
            log_gains[quote, base] = max(
                log_gains[quote, base], math.log(0.9998 / market["close"])
            )
        max_gains = log_gains
        for via in range(len(assets)):
            max_gains = np.maximum(max_gains, max_gains[:, [via]] + max_gains[[via], :])

        assert (row["markets"], row["has_loop"]) == (
            len(markets),
            max_gains.diagonal().max() > 0,
        )
        if row["has_loop"]:
            cycle = [assets.index(asset) for asset in row["loop_assets"]]
            assert cycle[0] == cycle[-1] and len(set(cycle)) == len(cycle) - 1
            assert log_gains[cycle[:-1], cycle[1:]].sum() > 0
        else:
            assert row["loop_assets"] is None


def test_arbitrage_cycles_match_floyd_warshall(spark, market_dir):
    tables = (plain.table(market_dir, name) for name in ("products", "candle_lake"))
    assert_arbitrage_cycles(analytics.arbitrage_cycles(spark, market_dir), *tables)


def test_long_cycle_is_detected_only_when_gain_exceeds_fees(spark):
    products = [make_product(f"A{n}", f"A{(n + 1) % 40}") for n in range(40)]
    break_even = 0.9998**-40
    candles = [
        make_candle(minute, price if n == 7 else 1.0, pair["symbol"])
        for minute, price in enumerate([break_even + 1e-8, break_even - 1e-8, 0.5])
        for n, pair in enumerate(products)
    ]
    result = find_arbitrage_cycles(
        frame(spark, candles, CANDLE_SCHEMA), frame(spark, products, PRODUCT_SCHEMA)
    )
    assert_arbitrage_cycles(result, products, candles)
    expected = [
        (timestamp_at(0), True),
        (timestamp_at(1), False),
        (timestamp_at(2), True),
    ]
    assert_rows_equal(result.select("start_time", "has_loop"), expected)


@pytest.mark.usefixtures("without_broadcasts")
def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 450)),
        (777, 777),
    ]
    edges_df = frame(
        spark, [{"a": a, "b": b} for a, b in edges], schema(a=LONG, b=LONG)
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (n, 400) for n in (*range(401, 450), 999)
    ]
    assert_rows_equal(component_roots(edges_df, "a", "b"), expected)
