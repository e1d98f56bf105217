"""Pairwise correlations between symbol returns.

A self-join on the minute would produce a row for every pair of symbols in every minute.
Instead, the symbol-by-minute matrix is split into tiles of one symbol block by one day. Each task
takes two blocks, multiplies their tiles day by day, and merges the moments as matrices. A symbol
pair is emitted as a row only once, and only if it meets the thresholds.

Each additional block replicates all returns once more, so blocks are used only to limit matrix
size. Extra parallelism comes from hashing days into buckets, whose matrices are merged row by row.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.numbers import truncating_divide
from tickbars.functions.times import MINUTES_PER_DAY
from tickbars.operators.series import build_close_series, compute_minute_returns
from tickbars.plans.components import component_roots
from tickbars.plans.joins import lookup_join
from tickbars.session import get_shuffle_partitions
from tickbars.workspace import materialize

PAIR_KEYS = ("symbol_a", "symbol_b")
SYMBOLS_PER_BLOCK = 256

_STATISTICS_SCHEMA = (
    "symbol_a string, symbol_b string, minutes bigint, correlation double, beta double"
)
_MATRIX_ROW_SCHEMA = (
    "task int, symbol string, partners array<string>, sums array<double>"
)
_SUMS_PER_PAIR = 6

# A sum of squared deviations below this fraction of the raw sum of squares has lost too much
# precision to catastrophic cancellation and is recomputed.
_CANCELLATION_THRESHOLD = 1e-4


class _DailySeries(NamedTuple):
    """One day of a symbol's returns, routed to a ``task`` that pairs left and right symbols."""

    task: int
    day: int
    symbol: str
    is_left: bool
    is_right: bool
    minutes: np.ndarray
    returns: np.ndarray


class _Moments(NamedTuple):
    """Pairwise moments. Each pair of row indices ``a`` and ``b`` has a column in ``sums``: the
    overlap count, both means, both sums of squared deviations (M2), and the co-moment.
    """

    a: np.ndarray
    b: np.ndarray
    sums: np.ndarray


class _MatrixRow(NamedTuple):
    """Partial moments from one ``task`` for a symbol and the ``partners`` that sort after it."""

    task: int
    symbol: str
    partners: np.ndarray
    sums: np.ndarray


def compute_correlations(
    candles: DataFrame,
    min_minutes: int = 30,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Compute each pair's correlation and hedge ratio over the minutes where both have a return.

    Both statistics are null if either series is constant over those minutes.
    """
    # Filter out symbols with too few candles before tiling, since none of their pairs can qualify.
    candle_counts = build_close_series(candles).groupBy("symbol").count()
    eligible_symbols = materialize(candle_counts.filter(F.col("count") > min_minutes))
    eligible_candles = lookup_join(
        candles, eligible_symbols.select("symbol"), ["symbol"], "start_time", "semi"
    )
    returns = compute_minute_returns(eligible_candles, with_day=True)
    return _compute_pair_statistics(
        returns, eligible_symbols, symbols_per_block, min_minutes
    )


def _compute_pair_statistics(
    returns: DataFrame,
    symbols: DataFrame,
    symbols_per_block: int,
    min_minutes: int,
    min_correlation: float | None = None,
) -> DataFrame:
    """Compute statistics for pairs that reach ``min_minutes`` and exceed ``min_correlation``, if set.

    ``symbols`` has one row per symbol with its approximate return ``count``, used to size tasks.
    """
    num_partitions = get_shuffle_partitions(returns.sparkSession)
    symbol_count, return_count = symbols.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    num_blocks = max(2, math.ceil(symbol_count / symbols_per_block))
    num_block_pairs = math.comb(num_blocks, 2)
    # Each day bucket emits partial sums for all pairs. These must not outnumber the input returns.
    max_day_buckets = return_count // max(
        1, _SUMS_PER_PAIR * math.comb(symbol_count, 2)
    )
    num_day_buckets = max(1, min(num_partitions // num_block_pairs, max_day_buckets))

    def aggregate_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, task_series in groupby(
            _iter_records(batches, _DailySeries), lambda record: record.task
        ):
            yield _build_statistics_batch(
                *_merge_daily_moments(task_series), min_minutes, min_correlation
            )

    def merge_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for symbol, rows in groupby(
            _iter_records(batches, _MatrixRow), lambda record: record.symbol
        ):
            yield _build_statistics_batch(
                *_merge_matrix_rows(symbol, rows), min_minutes, min_correlation
            )

    series = (
        _replicate_series_to_tasks(returns, num_blocks, num_day_buckets)
        .repartitionById(min(num_block_pairs * num_day_buckets, num_partitions), "task")
        .sortWithinPartitions("task", "day")
    )
    if num_day_buckets == 1:
        return series.mapInArrow(aggregate_series, _STATISTICS_SCHEMA)
    return (
        series.mapInArrow(_iter_matrix_rows, _MATRIX_ROW_SCHEMA)
        .repartition("symbol")
        .sortWithinPartitions("symbol", "task")
        .mapInArrow(merge_partial_moments, _STATISTICS_SCHEMA)
    )


def _replicate_series_to_tasks(
    returns: DataFrame, num_blocks: int, num_day_buckets: int
) -> DataFrame:
    """Build a ``_DailySeries`` row per symbol and day, replicated once for every other block."""
    minute = F.pmod("minute", F.lit(MINUTES_PER_DAY)).cast("short").alias("minute")
    block, partner = F.col("block"), F.col("partner")
    left = F.least(block, partner)
    right = F.greatest(block, partner)
    block_pair = truncating_divide(right * (right - 1), 2) + left
    day_bucket = F.pmod(F.xxhash64("day"), F.lit(num_day_buckets))
    # When paired with the next block, a block goes on both sides to produce its intra-block pairs.
    is_next_block = partner == (block + 1) % num_blocks
    return (
        returns.groupBy("symbol", "day")
        .agg(F.collect_list(F.struct(minute, "log_return")).alias("points"))
        .withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(num_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .filter(partner != block)
        .select(
            (block_pair * num_day_buckets + day_bucket).cast("int").alias("task"),
            "day",
            "symbol",
            ((block == left) | is_next_block).alias("is_left"),
            ((block == right) | is_next_block).alias("is_right"),
            F.col("points.minute").alias("minutes"),
            F.col("points.log_return").alias("returns"),
        )
    )


def _iter_records(batches: Iterator[pa.RecordBatch], record_type: type) -> Iterator:
    """Yield batch rows as ``record_type`` named tuples, converting lists to NumPy arrays."""

    def convert_column(column: pa.Array) -> Iterable:
        if pa.types.is_list(column.type):
            return (cell.values.to_numpy(zero_copy_only=False) for cell in column)
        return column.to_pylist()

    for batch in batches:
        yield from map(
            record_type, *(convert_column(batch[name]) for name in record_type._fields)
        )


def _iter_tiles(task_series: Iterable[_DailySeries]) -> Iterator[list[_DailySeries]]:
    """Yield daily tiles, packing sparse days together up to ``MINUTES_PER_DAY`` distinct minutes."""
    tile, width = [], 0
    for _, day_records in groupby(task_series, lambda record: record.day):
        series = list(day_records)
        num_minutes = len(
            np.unique(np.concatenate([record.minutes for record in series]))
        )
        if width + num_minutes > MINUTES_PER_DAY:
            yield tile
            tile, width = [], 0
        tile += series
        width += num_minutes
    yield tile


def _build_return_matrices(
    series: list[_DailySeries], row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a symbol-by-minute return matrix and 0/1 presence mask, with series at ``row_indices``."""
    lengths = [len(record.minutes) for record in series]
    times = np.repeat([record.day * MINUTES_PER_DAY for record in series], lengths)
    times += np.concatenate([record.minutes for record in series])
    minutes = np.unique(times)
    row = np.repeat(row_indices, lengths)
    column = np.searchsorted(minutes, times)
    values, mask = np.zeros((2, row_indices.max() + 1, len(minutes)))
    values[row, column] = np.concatenate([record.returns for record in series])
    mask[row, column] = 1
    return values, mask


def _compute_tile_moments(series: list[_DailySeries]) -> tuple[list[str], _Moments]:
    """Return a tile's sorted symbols and the moments between its left and right symbols."""
    names = np.array([record.symbol for record in series], object)
    symbols, row_indices = np.unique(names, return_inverse=True)
    values, mask = _build_return_matrices(series, row_indices)
    left = np.unique(row_indices[[record.is_left for record in series]])
    right = np.unique(row_indices[[record.is_right for record in series]])

    def pairwise_dot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        result = np.zeros((len(symbols), len(symbols)))
        result[np.ix_(left, right)] = first[left] @ second[right].T
        if first is second:
            result[np.ix_(right, left)] = result[np.ix_(left, right)].T
        elif not np.array_equal(left, right):
            result[np.ix_(right, left)] = first[right] @ second[left].T
        return result

    overlap_counts = pairwise_dot(mask, mask)
    a, b = np.nonzero(np.triu(overlap_counts, 1))
    count = overlap_counts[a, b]
    sums = pairwise_dot(values, mask)
    squares = pairwise_dot(values**2, mask)
    means = np.stack([sums[a, b], sums[b, a]]) / count
    sum_squares = np.stack([squares[a, b], squares[b, a]])
    m2 = sum_squares - count * means**2
    comoment = pairwise_dot(values, values)[a, b] - count * means[0] * means[1]

    # Shifting by the first value makes M2 exactly 0 for a constant series.
    for pair in np.flatnonzero(
        (count > 1) & (m2 < _CANCELLATION_THRESHOLD * sum_squares).any(axis=0)
    ):
        rows = [a[pair], b[pair]]
        pair_returns = values[rows][:, mask[rows].all(axis=0)]
        shifted = pair_returns - pair_returns[:, :1]
        centred = shifted - shifted.mean(axis=1, keepdims=True)
        means[:, pair] = pair_returns[:, 0] + shifted.mean(axis=1)
        m2[:, pair], comoment[pair] = (centred**2).sum(axis=1), centred[0] @ centred[1]
    return list(symbols), _Moments(a, b, np.vstack([count, means, m2, comoment]))


def _merge_daily_moments(
    task_series: Iterable[_DailySeries],
) -> tuple[list[str], _Moments]:
    """Return a task's symbols and their moments merged across all of its days."""
    row_by_symbol: dict[str, int] = {}
    merged = np.zeros((_SUMS_PER_PAIR, 0, 0))
    for symbols, tile_moments in map(_compute_tile_moments, _iter_tiles(task_series)):
        row_indices = np.array(
            [row_by_symbol.setdefault(symbol, len(row_by_symbol)) for symbol in symbols]
        )
        if num_added := len(row_by_symbol) - merged.shape[1]:
            merged = np.pad(merged, [(0, 0), (0, num_added), (0, num_added)])
        a = row_indices[tile_moments.a]
        b = row_indices[tile_moments.b]
        merged[:, a, b] = _merge_moment_sums(merged[:, a, b], tile_moments.sums)
    a, b = np.nonzero(merged[0])
    return list(row_by_symbol), _Moments(a, b, merged[:, a, b])


def _iter_matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each task's days and emit the moments as ``_MatrixRow``s to merge in parallel."""
    for task, task_series in groupby(
        _iter_records(batches, _DailySeries), lambda record: record.task
    ):
        symbols, moments = _merge_daily_moments(task_series)
        names = pa.array(symbols, pa.string())
        rows, starts = np.unique(moments.a, return_index=True)
        offsets = np.append(starts, len(moments.a))
        yield pa.record_batch(
            {
                "task": np.full(len(rows), task, np.int32),
                "symbol": names.take(rows),
                "partners": pa.ListArray.from_arrays(offsets, names.take(moments.b)),
                "sums": pa.ListArray.from_arrays(
                    offsets * _SUMS_PER_PAIR, moments.sums.T.ravel()
                ),
            }
        )


def _merge_matrix_rows(
    symbol: str, rows: Iterable[_MatrixRow]
) -> tuple[list[str], _Moments]:
    """Return a symbol, the partners that sort after it, and their moments across all day buckets."""
    column_by_symbol = {symbol: 0}
    merged = np.zeros((_SUMS_PER_PAIR, 0))
    for row in rows:
        b = [
            column_by_symbol.setdefault(partner, len(column_by_symbol))
            for partner in row.partners
        ]
        if num_added := len(column_by_symbol) - merged.shape[1]:
            merged = np.pad(merged, [(0, 0), (0, num_added)])
        merged[:, b] = _merge_moment_sums(
            merged[:, b], row.sums.reshape(-1, _SUMS_PER_PAIR).T
        )
    b = np.flatnonzero(merged[0])
    return list(column_by_symbol), _Moments(np.zeros_like(b), b, merged[:, b])


def _merge_moment_sums(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two disjoint sets of minutes using Chan's parallel algorithm."""
    count, means, m2, comoment = _unpack_sums(first)
    other_count, other_means, other_m2, other_comoment = _unpack_sums(second)
    delta = other_means - means
    weight = other_count / (count + other_count)
    return np.vstack(
        [
            count + other_count,
            means + weight * delta,
            m2 + other_m2 + count * weight * delta**2,
            comoment + other_comoment + count * weight * delta[0] * delta[1],
        ]
    )


def _unpack_sums(sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split ``sums`` into counts, means, sums of squared deviations (M2) and co-moments."""
    return sums[0], sums[1:3], sums[3:5], sums[5]


def _build_statistics_batch(
    symbols: list[str],
    moments: _Moments,
    min_minutes: int,
    min_correlation: float | None,
) -> pa.RecordBatch:
    count, _, m2, comoment = _unpack_sums(moments.sums)
    has_variance = (m2 > 0).all(axis=0)
    m2 = np.where(has_variance, m2, 1)
    pearson = np.clip(comoment / np.sqrt(m2).prod(axis=0), -1, 1)
    selected = count >= min_minutes
    if min_correlation is not None:
        selected &= has_variance & (pearson > min_correlation)
    names = pa.array(symbols, pa.string())
    return pa.record_batch(
        {
            "symbol_a": names.take(moments.a[selected]),
            "symbol_b": names.take(moments.b[selected]),
            "minutes": count[selected].astype(np.int64),
            "correlation": pa.array(pearson[selected], mask=~has_variance[selected]),
            "beta": pa.array(
                (comoment / m2[1])[selected], mask=~has_variance[selected]
            ),
        }
    )


def find_comovement_groups(
    candles: DataFrame, min_minutes: int = 100, min_correlation: float = 0.6
) -> DataFrame:
    """Find connected components of strongly correlated symbols, labelled by their smallest symbol."""
    returns = materialize(
        compute_minute_returns(candles, with_day=True).drop("start_time")
    )
    symbols = materialize(returns.groupBy("symbol").count())
    eligible_symbols = symbols.filter(F.col("count") >= min_minutes)
    candidates = lookup_join(
        returns, eligible_symbols, ["symbol"], spread="minute", how="semi"
    )
    correlated_pairs = _compute_pair_statistics(
        candidates, eligible_symbols, SYMBOLS_PER_BLOCK, min_minutes, min_correlation
    )
    edges = materialize(correlated_pairs.select(*PAIR_KEYS))
    roots = component_roots(edges, *PAIR_KEYS).toDF("symbol", "root")
    non_root_counts = roots.groupBy(F.col("root").alias("group_symbol")).count()
    degrees = (
        edges.select(F.explode(F.array(*PAIR_KEYS)).alias("symbol"))
        .groupBy("symbol")
        .agg(F.count("*").alias("links"))
    )
    members = (
        symbols.select("symbol")
        .join(roots, "symbol", "left")
        .join(degrees, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("root", "symbol"))
    )
    return lookup_join(
        members, non_root_counts, ["group_symbol"], spread="symbol", how="left"
    ).select(
        "symbol",
        "group_symbol",
        (F.zeroifnull("count") + 1).alias("group_size"),
        F.zeroifnull("links").alias("links"),
    )
