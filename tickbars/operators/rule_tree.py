"""Match many rules against a symbol's prices with a segment tree, avoiding a quadratic join.

The cost is O((rules + prices) * log(rules)):

1. The start and end times of a symbol's rules split its timeline into numbered segments. Each
   rule covers a range of whole segments.
2. Within a segment, only a price that sets a new running high or low in arrival order can be the
   first to cross any threshold. The others are dropped.
3. The segments are the leaves of a binary tree. A price belongs to one node per level, and a
   rule's range decomposes into at most two nodes per level.
4. The rules and prices of a node are sorted together, most extreme value first. A running minimum
   then gives each rule the earliest arrival among the prices that cross its threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.operators.series import ARRIVAL_ORDER
from tickbars.plans.joins import lookup_join
from tickbars.plans.scans import min_before, with_scans, series_sum, sum_before
from tickbars.plans.slices import SLICE, assign_balanced_slices
from tickbars.workspace import materialize


def match_with_segment_tree(periods: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each rule's first ``match`` per tree node. The minimum is its first overall.

    The inputs must have the columns prepared by the ``rules`` module.
    """
    relevant_prices = lookup_join(
        prices, periods.select("symbol").distinct(), ["symbol"], "seq", "semi"
    )
    segmented = materialize(_assign_segments(periods, relevant_prices))
    node_keys = ["symbol", "direction", "level", "node"]
    # Rules sort before prices on ties, which makes the threshold comparison strict.
    order_cols = ["mildness", "is_price", "rule_id", "match"]
    entries = materialize(
        _build_rule_entries(segmented).unionByName(
            _build_price_entries(segmented), allowMissingColumns=True
        )
    )
    sliced = assign_balanced_slices(entries, *node_keys, *order_cols)
    return (
        with_scans(sliced, node_keys, order_cols, first=min_before(F.col("match")))
        .filter(~F.col("is_price") & F.col("first").isNotNull())
        .select("rule_id", "symbol", F.col("first").alias("match"))
    )


def _assign_segments(periods: DataFrame, prices: DataFrame) -> DataFrame:
    """Return rule boundaries and new highs or lows, each with the ``segment`` it starts or is in."""
    is_price = F.col("is_price")
    bounds = periods.withColumn("time", F.explode(F.array("start", "end"))).drop(
        "start", "end"
    )
    timeline = bounds.withColumn("is_price", F.lit(False)).unionByName(
        prices.withColumn("is_price", F.lit(True)), allowMissingColumns=True
    )
    # Boundaries sort before prices on ties, so a period includes its start and excludes its end.
    order_cols = ["time", "is_price", "rule_id", *ARRIVAL_ORDER]
    boundary_flag = (~is_price).cast("long")
    segmented = with_scans(
        assign_balanced_slices(timeline, "symbol", *order_cols),
        ["symbol"],
        order_cols,
        segment=sum_before(boundary_flag),
        segments=series_sum(boundary_flag),
    ).withColumn("segment", F.col("segment") + boundary_flag)

    preceding_window = (
        Window.partitionBy("symbol", SLICE, "segment")
        .orderBy(*ARRIVAL_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high, low = F.col("high"), F.col("low")
    running_extremes = segmented.withColumns(
        {
            "high": F.when(high <= F.max(high).over(preceding_window), None).otherwise(
                high
            ),
            "low": F.when(low >= F.min(low).over(preceding_window), None).otherwise(
                low
            ),
        }
    )
    return running_extremes.filter(~is_price | high.isNotNull() | low.isNotNull()).drop(
        SLICE
    )


def _explode_tree_levels(df: DataFrame) -> DataFrame:
    """Replicate each row once per ``level`` of its symbol's tree. Leaves are level 0."""
    max_level = F.length(F.bin("segments")) - 1
    return df.withColumn("level", F.explode(F.sequence(F.lit(0), max_level)))


def _ancestor(segment: Column) -> Column:
    return F.call_function("shiftright", segment, F.col("level"))


def _directional_sort_key(value_col: str) -> Column:
    """Return a sort key that orders values descending for "above" and ascending for "below"."""
    return F.when(F.col("direction") == "above", -F.col(value_col)).otherwise(
        F.col(value_col)
    )


def _build_price_entries(segmented: DataFrame) -> DataFrame:
    """Assign each new high or low to its segment's leaf node and all of that node's ancestors."""
    unpivoted = F.stack(F.lit(2), F.lit("above"), "high", F.lit("below"), "low")
    id_cols = ["symbol", "segment", "segments", *ARRIVAL_ORDER, "time"]
    prices = (
        segmented.filter("is_price")
        .select(*id_cols, unpivoted.alias("direction", "price"))
        .filter(F.col("price").isNotNull())
    )
    return _explode_tree_levels(prices).select(
        "symbol",
        "direction",
        "level",
        _ancestor(F.col("segment")).alias("node"),
        _directional_sort_key("price").alias("mildness"),
        F.lit(True).alias("is_price"),
        F.struct(*ARRIVAL_ORDER, "time", "price").alias("match"),
    )


def _build_rule_entries(segmented: DataFrame) -> DataFrame:
    """Assign each rule to the nodes it fully covers whose parents it does not fully cover."""
    ranges = (
        segmented.filter(~F.col("is_price"))
        .groupBy("rule_id", "symbol", "direction", "threshold", "segments")
        .agg(F.min("segment").alias("start"), F.max("segment").alias("end"))
    )
    first_node = -_ancestor(-F.col("start"))
    last_node = _ancestor(F.col("end")) - 1
    boundary_nodes = F.array(
        F.when(first_node % 2 == 1, first_node), F.when(last_node % 2 == 0, last_node)
    )
    return (
        _explode_tree_levels(ranges)
        .filter(first_node <= last_node)
        .select(
            "symbol",
            "direction",
            "level",
            F.explode(boundary_nodes).alias("node"),
            _directional_sort_key("threshold").alias("mildness"),
            F.lit(False).alias("is_price"),
            "rule_id",
        )
        .filter(F.col("node").isNotNull())
    )
