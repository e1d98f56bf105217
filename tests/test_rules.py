import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    timestamp_at,
    frame,
    trade,
)
from tickbars.operators import rule_search
from tickbars.operators.rules import first_candle_triggers, first_trade_matches
from tickbars.schemas import ALERT_RULE_SCHEMA, ARCHIVED_TRADE_SCHEMA
from tickbars.session import session_setting
from tickbars.sources.tables import read_table

MATCHERS = {
    "rule_first_triggers": (first_candle_triggers, "candle_lake"),
    "stream_rule_alerts": (first_trade_matches, "trades"),
}
ALL_BY_TREE, ALL_BROADCAST = 0, 10_000


@pytest.mark.parametrize("max_broadcast_rules", [ALL_BY_TREE, 8, ALL_BROADCAST])
@pytest.mark.parametrize("name", MATCHERS)
def test_tree_and_broadcast_searches_match_reference_sql(
    spark, awkward_dir, name, max_broadcast_rules
):
    matcher, price_table = MATCHERS[name]
    rules_df, prices_df = (
        read_table(spark, awkward_dir, table) for table in ("alert_rules", price_table)
    )
    assert_matches_reference_sql(
        matcher(rules_df, prices_df, max_broadcast_rules), name, awkward_dir
    )


@pytest.mark.parametrize("max_broadcast_rules", [ALL_BY_TREE, ALL_BROADCAST])
def test_thresholds_are_strict_and_end_times_are_exclusive(spark, max_broadcast_rules):
    trades = [
        trade(1, timestamp_at(2), 12.0, delivery=2),
        trade(2, timestamp_at(3), 11.0),
        trade(3, timestamp_at(1), 10.0),
    ]
    rules = [
        (1, "AAA", "above", 10.0, None, None),
        (2, "AAA", "above", 10.0, timestamp_at(2), timestamp_at(3)),
        (3, "AAA", "above", 10.0, None, timestamp_at(2)),
        (4, "AAA", "below", 10.0, None, None),
        (5, "AAA", "below", 11.0, timestamp_at(1), None),
        (6, "AAA", "below", 99.0, timestamp_at(3), timestamp_at(1)),
    ]
    matches_df = first_trade_matches(
        frame(
            spark,
            [dict(zip(ALERT_RULE_SCHEMA.names, rule)) for rule in rules],
            ALERT_RULE_SCHEMA,
        ),
        frame(spark, trades, ARCHIVED_TRADE_SCHEMA),
        max_broadcast_rules,
    )
    assert_rows_equal(matches_df.select("rule_id", "seq"), [(1, 2), (2, 1), (5, 3)])


def test_search_is_independent_of_price_chunking(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(rule_search, "_PRICES_PER_CHUNK", 100)
    rules_df, trades_df = (
        read_table(spark, awkward_dir, table) for table in ("alert_rules", "trades")
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "30"):
        matches_df = first_trade_matches(rules_df, trades_df.repartition(3))
        assert_matches_reference_sql(matches_df, "stream_rule_alerts", awkward_dir)


SMALL_INTEGERS = st.integers(-12, 12)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(SMALL_INTEGERS, SMALL_INTEGERS)),
    st.lists(st.tuples(SMALL_INTEGERS, SMALL_INTEGERS, SMALL_INTEGERS)),
)
def test_search_matches_brute_force(points, rules):
    def find_first_match(start: int, end: int, threshold: int) -> int:
        matching_indices = (
            n for n, (x, y) in enumerate(points) if start <= x < end and y > threshold
        )
        return next(matching_indices, len(points))

    actual = rule_search.find_first_above_threshold(
        *np.reshape(points, (-1, 2)).T, *np.reshape(rules, (-1, 3)).T
    )
    assert actual.tolist() == [find_first_match(*rule) for rule in rules]
