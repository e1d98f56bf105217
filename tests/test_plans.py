"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tickbars.operators.candles import candles
from tickbars.operators.feed import parse_messages, select_valid_trades
from tickbars.plans.joins import lookup_join
from tickbars.queries import get_query_catalog
from tickbars.session import session_setting
from tickbars.sources.tables import read_table
from tickbars.workspace import materialize


@pytest.fixture
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(autouse=True)
def whole_plans(spark):
    """Disable adaptive query execution and avoid truncating plan metadata."""
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.maxMetadataStringLength", "10000"),
    ):
        yield


def test_price_alert_reads_only_high_column(spark, small_dir):
    plan = get_physical_plan(get_query_catalog()["lake_price_alert"](spark, small_dir))
    assert "ReadSchema: struct<high:double>" in plan


def test_candles_use_partial_hash_aggregation_before_shuffle(spark, small_dir):
    plan = get_physical_plan(candles(read_table(spark, small_dir, "trades")))
    assert (
        plan.count("Exchange") == 1 and "HashAggregate" in plan.partition("Exchange")[2]
    )
    assert "Sort" not in plan and "Python" not in plan and "Arrow" not in plan


def test_triangular_gaps_use_one_scan_and_one_shuffle(spark, small_dir):
    plan = get_physical_plan(get_query_catalog()["triangular_gaps"](spark, small_dir))
    assert (
        plan.count("candle_lake.parquet")
        == plan.count("Exchange hashpartitioning")
        == 1
    )


@pytest.mark.parametrize("name", ["macd_signals", "relative_strength"])
def test_smoothing_scans_and_shuffles_candles_once(spark, small_dir, name):
    plan = get_physical_plan(get_query_catalog()[name](spark, small_dir))
    assert plan.count("candle_lake.parquet") == plan.count("ReusedExchange") == 1
    # The other two exchanges shuffle only one summary row per slice: by symbol, then back by slice.
    assert plan.count("- Exchange hashpartitioning") == 3


def test_backtest_does_not_sort_candles_per_span_pair(spark, small_dir):
    plan = get_physical_plan(
        get_query_catalog()["crossover_backtest"](spark, small_dir)
    )
    candle_sorts = re.findall(r"Sort \[.*position#", plan)
    assert len(candle_sorts) == 1 and "fast_span" not in candle_sorts[0]


def test_symbol_pairs_are_never_shuffled(spark, small_dir):
    plan = get_physical_plan(
        get_query_catalog()["return_correlations"](spark, small_dir)
    )
    assert plan.startswith("MapInArrow") and "symbol_a" not in plan.partition("\n")[2]


def test_return_replication_is_independent_of_partition_count(spark, small_dir):
    def count_replicated_rows(num_partitions: int) -> int:
        with session_setting(
            spark, "spark.sql.shuffle.partitions", str(num_partitions)
        ):
            result = get_query_catalog()["return_correlations"](spark, small_dir)
            result.collect()
        node = result._jdf.queryExecution().executedPlan()
        while node.nodeName() != "Generate":
            node = node.children().head()
        return node.metrics().apply("numOutputRows").value()

    assert count_replicated_rows(32) == count_replicated_rows(1) > 0


def test_returns_are_grouped_by_day_without_extra_shuffle(spark, small_dir):
    plan = get_physical_plan(
        get_query_catalog()["return_correlations"](spark, small_dir)
    )
    assert "Exchange" not in plan[plan.index("collect_list") : plan.index("Window")]


def test_prices_are_filtered_by_threshold_before_python_udf(spark, small_dir):
    plan = get_physical_plan(
        get_query_catalog()["rule_first_triggers"](spark, small_dir)
    )
    assert re.search(r"BroadcastHashJoin .* > above#", plan.partition("MapInArrow")[2])


def test_filters_do_not_duplicate_message_parsing(spark, small_dir):
    parsed_df = parse_messages(read_table(spark, small_dir, "feed_messages"))
    filtered_df = select_valid_trades(parsed_df).filter(
        F.col("price") > F.col("volume")
    )
    for expensive_expr in ("from_json", "RLIKE"):
        assert (
            get_physical_plan(filtered_df).count(expensive_expr)
            == get_physical_plan(parsed_df).count(expensive_expr)
            > 0
        )


@pytest.mark.parametrize(
    "name",
    ["average_prices", "tick_bars", "volume_bars", "trade_markouts", "usd_turnover"],
)
def test_ordered_queries_scan_and_shuffle_trades_once_after_slicing(
    spark, small_dir, name
):
    plan = get_physical_plan(get_query_catalog()[name](spark, small_dir))
    assert plan.count("trades.parquet") == 1
    assert re.search(r"ReusedExchange .* hashpartitioning\(.*_slice", plan)
    assert re.search(r"PushedFilters: \[.*GreaterThan\(price,0.0\)", plan)


class TestLookupJoin:
    @pytest.fixture
    def trades(self, spark, small_dir):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "8k"):
            yield read_table(spark, small_dir, "trades")

    def test_broadcasts_small_aggregate_of_large_table(self, trades):
        totals_df = trades.groupBy("delivery").count()
        plan = get_physical_plan(
            lookup_join(trades, totals_df, ["delivery"], spread="seq")
        )
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan

    def test_joins_large_lookup_on_salted_key(self, trades):
        totals_df = trades.groupBy("received_at").agg(F.sum("volume"))
        joined_df = lookup_join(trades, totals_df, ["received_at"], spread="seq")
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert re.search(
            r"hashpartitioning\(received_at#\d+, _salt", get_physical_plan(joined_df)
        )
        assert joined_df.count() == trades.count()

    def test_reuses_materialized_lookup(self, trades):
        times_df = materialize(trades.select("received_at").distinct())
        joined_df = lookup_join(
            trades, times_df, ["received_at"], spread="seq", measured=True
        )
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert set(joined_df.inputFiles()) == {
            *trades.inputFiles(),
            *times_df.inputFiles(),
        }
