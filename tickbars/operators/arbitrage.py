"""Detection of arbitrage cycles that are profitable after fees.

Each minute forms a small graph, since the lake holds at most one candle per listed product and
minute. Spark groups the markets by minute, and each task runs a vectorized Bellman-Ford search
over its minutes, using log exchange rates as edge weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.market import get_listed_closes

_RESULT_SCHEMA = (
    "start_time timestamp, markets bigint, has_loop boolean, loop_assets array<string>"
)

# Relax an edge only if it improves the log value by more than floating-point error.
_GAIN_TOLERANCE = 1e-13


def find_arbitrage_cycles(
    candles: DataFrame, products: DataFrame, fee: float = 0.0002
) -> DataFrame:
    """Check each minute's closes for a profitable cycle of any length and return one if found."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_cycles_in_batch(batch, fee) for batch in batches)

    valid_products = products.filter(F.col("base_asset") != F.col("quote_asset"))
    market = F.struct("base_asset", "quote_asset", "close")
    return (
        get_listed_closes(candles, valid_products)
        .groupBy("start_time")
        .agg(F.sort_array(F.collect_list(market)).alias("markets"))
        .mapInArrow(search_partition, _RESULT_SCHEMA)
    )


def _find_cycles_in_batch(batch: pa.RecordBatch, fee: float) -> pa.RecordBatch:
    """Search a batch of minutes as a single graph with (minute, asset) nodes."""
    market_counts = batch["markets"].value_lengths().to_numpy().astype(np.int64)
    markets = batch["markets"].flatten()
    source_assets = pa.concat_arrays(
        [markets.field("base_asset"), markets.field("quote_asset")]
    )
    source_assets = source_assets.dictionary_encode()
    asset_names = source_assets.dictionary.to_pylist()
    edge_minutes = np.tile(np.repeat(np.arange(len(batch)), market_counts), 2)
    nodes, source = np.unique(
        edge_minutes * len(asset_names) + source_assets.indices.to_numpy(),
        return_inverse=True,
    )
    node_minutes, node_assets = np.divmod(nodes, len(asset_names))
    log_close = np.log(markets.field("close").to_numpy())
    weights = np.concatenate([log_close, -log_close]) + np.log1p(-fee)

    cycles = [None] * len(batch)
    for cycle in find_positive_cycles(
        source, np.roll(source, len(markets)), weights, node_minutes
    ):
        cycles[node_minutes[cycle[0]]] = [
            asset_names[asset] for asset in node_assets[cycle]
        ]
    return pa.record_batch(
        {
            "start_time": batch["start_time"],
            "markets": market_counts,
            "has_loop": [cycle is not None for cycle in cycles],
            "loop_assets": pa.array(cycles, pa.list_(pa.string())),
        }
    )


def find_positive_cycles(
    source: np.ndarray, target: np.ndarray, weights: np.ndarray, graph_ids: np.ndarray
) -> Iterator[list[int]]:
    """Yield one positive-weight cycle per graph, if any, with its first node repeated at the end.

    ``graph_ids`` maps each node to its graph. Each node tracks the predecessor that last improved
    its distance. Any cycle of predecessors has positive weight, and one must appear unless the
    distances converge, so a graph is dropped from the search as soon as either happens.
    """
    num_nodes = len(graph_ids)
    doubling_steps = int(np.bincount(graph_ids).max()).bit_length()
    distance = np.zeros(num_nodes)
    predecessor = np.arange(num_nodes)
    while len(source):
        candidate = distance[source] + weights
        relaxed_edges = np.flatnonzero(candidate > distance[target] + _GAIN_TOLERANCE)
        np.maximum.at(distance, target[relaxed_edges], candidate[relaxed_edges])
        best_edges = relaxed_edges[
            candidate[relaxed_edges] == distance[target[relaxed_edges]]
        ]
        predecessor[target[best_edges]] = source[best_edges]

        ancestor = predecessor
        for _ in range(doubling_steps):
            ancestor = ancestor[ancestor]
        reached_nodes = np.unique(ancestor[target[best_edges]])
        cycle_nodes = reached_nodes[predecessor[reached_nodes] != reached_nodes]
        solved_graphs, first_indices = np.unique(
            graph_ids[cycle_nodes], return_index=True
        )
        for start in cycle_nodes[first_indices]:
            cycle = [start, predecessor[start]]
            while cycle[-1] != start:
                cycle.append(predecessor[cycle[-1]])
            yield cycle[::-1]

        is_active = np.isin(
            graph_ids[source],
            np.setdiff1d(graph_ids[target[best_edges]], solved_graphs),
        )
        source = source[is_active]
        target = target[is_active]
        weights = weights[is_active]
