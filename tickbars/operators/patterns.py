"""Approximate nearest neighbours of each symbol's latest price pattern, with a proven error bound.

Patterns are shuffled once to co-locate similar ones, then indexed with ``pattern_cells``. The
probes (query patterns) are broadcast in blocks of bounded size and searched in two passes. The
first finds good initial matches in each probe's own neighbourhood. The second scans the cells that
could still contain a match ``slack`` times closer. No pruned pattern can be closer than a reported
match by more than that factor.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import Accumulator, Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.times import minute_start
from tickbars.operators.pattern_cells import (
    BUNDLE_SCHEMA,
    NearestNeighbourSearch,
    build_bundles,
)
from tickbars.operators.series import build_close_series, log_return
from tickbars.plans.lookback import Lookback
from tickbars.workspace import materialize

_MATCHES_SCHEMA = "symbol string, minute bigint, match_symbol string, match_minute bigint, distance double"

# Maximum number of returns that fit in the 64-bit sort key, at two bits each.
_SORT_KEY_RETURNS = 31


def find_similar_patterns(
    candles: DataFrame,
    length: int = 15,
    top_k: int = 3,
    slack: float = 1.2,
    probes_per_block: int = 100_000,
    pairs_compared: Accumulator | None = None,
) -> DataFrame:
    """Find the ``top_k`` patterns, across all symbols, most similar to each symbol's latest one.

    A pattern is ``length`` consecutive one-minute returns scaled to unit norm. A match must end
    before the probe begins. With a ``slack`` of 1 the search is exact. ``pairs_compared`` counts
    the probe-pattern pairs that could not be pruned.
    """
    patterns = materialize(_extract_patterns(candles, length))
    bundles = materialize(_bundle_patterns(patterns, length))
    latest = materialize(
        patterns.groupBy("symbol").agg(
            F.max("minute").alias("minute"), F.max_by("shape", "minute").alias("shape")
        )
    )
    n_blocks = latest.count() // probes_per_block + 1

    def scan_partition(
        block: Broadcast, inside_box: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator:
        for probes in filter(len, block.value.combine_chunks().to_batches()):
            searcher = NearestNeighbourSearch(probes, top_k, slack)
            for row in (row for batch in batches for row in batch.to_struct_array()):
                searcher.visit(
                    {name: row[name].values.to_numpy(False) for name in row}, inside_box
                )
            if pairs_compared is not None:
                pairs_compared.add(searcher.pairs_compared)
            yield searcher.matches()

    def search(probes: DataFrame, inside_box: bool) -> DataFrame:
        block_results = []
        for block_id in range(n_blocks):
            block_probes = probes.filter(
                F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)) == block_id
            ).toArrow()
            block = candles.sparkSession.sparkContext.broadcast(block_probes)
            block_results.append(
                bundles.mapInArrow(
                    partial(scan_partition, block, inside_box), _MATCHES_SCHEMA
                )
            )
        return reduce(DataFrame.union, block_results)

    initial_matches = materialize(
        _best(search(latest.withColumn("bound", F.lit(math.inf)), True), top_k)
    )
    bounds = initial_matches.filter(F.col("place") == top_k).selectExpr(
        "symbol", "distance AS bound"
    )
    extra_matches = search(
        latest.join(bounds, "symbol", "left").fillna({"bound": math.inf}), False
    )
    return _best(
        extra_matches.unionByName(initial_matches.drop("place")), top_k
    ).select(
        "symbol",
        "place",
        minute_start(F.col("minute")).alias("pattern_time"),
        "match_symbol",
        minute_start(F.col("match_minute")).alias("match_time"),
        "distance",
    )


def _extract_patterns(candles: DataFrame, length: int) -> DataFrame:
    """Build ``shape``, the unit vector of trailing returns, for each symbol and minute."""
    lookback = Lookback("minute", reach=length)
    trailing_window = lookback.window.rangeBetween(1 - length, 0)
    with_returns = (
        lookback.spread(build_close_series(candles))
        .withColumn("log_return", log_return(lookback.window))
        .withColumn("moves", F.collect_list("log_return").over(trailing_window))
    )
    returns = [F.get("moves", index) for index in range(length)]
    norm = F.col("norm")
    return (
        lookback.settle(with_returns)
        .withColumn("norm", F.sqrt(sum(x * x for x in returns)))
        .filter(norm > 0)
        .select(
            "symbol", "minute", F.array(*(x / norm for x in returns)).alias("shape")
        )
    )


def _bundle_patterns(patterns: DataFrame, length: int) -> DataFrame:
    """Sort patterns by the signs and then the magnitudes of their returns, and bundle each batch."""
    returns = [f"shape[{index}]" for index in range(min(length, _SORT_KEY_RETURNS))]
    median_magnitude = 0.675 / math.sqrt(length)
    predicates = [f"abs({x}) > {median_magnitude}" for x in returns] + [
        f"{x} > 0" for x in returns
    ]
    sort_key = F.expr(
        " + ".join(f"if({pred}, {1 << bit}L, 0)" for bit, pred in enumerate(predicates))
    )

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from build_bundles(batch)

    return (
        patterns.withColumn("place", sort_key)
        # Include symbol and minute to avoid skew when many patterns share a sort key.
        .repartitionByRange("place", "symbol", "minute")
        .sortWithinPartitions("place")
        .mapInArrow(bundle_partition, BUNDLE_SCHEMA)
    )


def _best(matches: DataFrame, top_k: int) -> DataFrame:
    rank_window = Window.partitionBy("symbol").orderBy(
        "distance", "match_minute", "match_symbol"
    )
    ranked = matches.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= top_k)
