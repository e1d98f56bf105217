"""Match a bounded set of broadcast rules against each price partition, without a shuffle.

Every task receives the rules and searches its partition one chunk at a time, using an array-based
version of the segment tree in ``rule_tree``. It emits at most one match per rule and chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.series import ARRIVAL_ORDER

_MATCHES_SCHEMA = (
    "rule_id bigint, symbol string, delivery int, seq bigint, time bigint, price double"
)
_PRICES_PER_CHUNK = 250_000

# Maps each direction to its price column and the sign that makes the comparison "greater than".
_DIRECTIONS = {"above": ("high", 1.0), "below": ("low", -1.0)}


def match_broadcast_rules(periods: pa.Table, prices: DataFrame) -> DataFrame:
    """Return each rule's first ``match`` per chunk of prices. The minimum is its first overall.

    The inputs must have the columns prepared by the ``rules`` module.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [_RuleIndex(periods, direction) for direction in _DIRECTIONS]
        for chunk in _iter_chunks(batches):
            sorted_chunk = chunk.sort_by(
                [(name, "ascending") for name in ARRIVAL_ORDER]
            )
            for index in indexes:
                yield from index.first_matches(sorted_chunk).to_batches()

    match = F.struct(*ARRIVAL_ORDER, "time", "price")
    return prices.mapInArrow(search_partition, _MATCHES_SCHEMA).select(
        "rule_id", "symbol", match.alias("match")
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _PRICES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


class _RuleIndex:
    """An index of the rule periods for one direction, built once per task and reused per chunk."""

    def __init__(self, periods: pa.Table, direction: str):
        self._tested, self._sign = _DIRECTIONS[direction]
        self._rules = rules = periods.filter(pc.equal(periods["direction"], direction))
        self._symbols = rules["symbol"].unique()
        self._bounds = np.union1d(rules["start"], rules["end"])
        self._starts, self._ends = self._moments(rules, "start"), self._moments(
            rules, "end"
        )

    def first_matches(self, prices: pa.Table) -> pa.Table:
        """Return the first match for each rule. ``prices`` must be sorted by arrival order."""
        first_indices = find_first_above_threshold(
            self._moments(prices, "time"),
            self._sign
            * prices[self._tested].fill_null(-self._sign * np.inf).to_numpy(),
            self._starts,
            self._ends,
            self._sign * self._rules["threshold"].to_numpy(),
        )
        is_matched = first_indices < len(prices)
        matches = prices.take(first_indices[is_matched])
        return pa.table(
            {
                "rule_id": self._rules["rule_id"].filter(is_matched),
                **{name: matches[name] for name in ("symbol", *ARRIVAL_ORDER, "time")},
                "price": matches[self._tested],
            }
        )

    def _moments(self, table: pa.Table, time: str) -> np.ndarray:
        """Encode each (symbol, time) as a sortable integer, with a disjoint range per rule symbol."""
        symbol_index = (
            pc.index_in(table["symbol"], self._symbols)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        return symbol_index * (len(self._bounds) + 1) + np.searchsorted(
            self._bounds, table[time], "right"
        )


def find_first_above_threshold(
    times: np.ndarray,
    values: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the index of the first value above the threshold for each period [start, end).

    Periods with no match get ``len(values)``. The period boundaries split time into the leaves of
    a segment tree, which is traversed bottom-up for all periods at once.
    """
    bounds = np.union1d(starts, ends)
    unique_thresholds = np.unique(thresholds)
    # Each value belongs to one node, and each period covers the node range [low, high).
    node, low, high = (
        np.searchsorted(bounds, points, "right") for points in (times, starts, ends)
    )
    # A value's rank is the number of distinct thresholds it exceeds.
    rank = np.searchsorted(unique_thresholds, values)
    min_rank = np.searchsorted(unique_thresholds, thresholds, "right")
    stride = len(unique_thresholds) + 1

    first_indices = np.full(len(thresholds), len(values))
    candidates = np.flatnonzero(rank)
    while len(candidates) and (low < high).any():
        # Keep only values that set a new running maximum in their node. Their ranks increase with
        # their index, so one binary search finds a node's first value of at least a given rank.
        candidates = candidates[np.lexsort((candidates, node[candidates]))]
        keys = np.maximum.accumulate(node[candidates] * stride + rank[candidates])
        is_new_max = np.diff(keys, prepend=-1) > 0
        candidates = candidates[is_new_max]
        keys = keys[is_new_max]

        # Query a period's boundary node at this level if the period doesn't also cover its sibling.
        for boundary, boundary_node in ((low, low), (high, high - 1)):
            query_indices = np.flatnonzero((low < high) & (boundary % 2 == 1))
            search_keys = (
                boundary_node[query_indices] * stride + min_rank[query_indices]
            )
            found = candidates.take(np.searchsorted(keys, search_keys), mode="clip")
            is_match = (node[found] == boundary_node[query_indices]) & (
                rank[found] >= min_rank[query_indices]
            )
            np.minimum.at(first_indices, query_indices[is_match], found[is_match])
        node = node // 2
        low = (low + 1) // 2
        high = high // 2
    return first_indices
