"""Exact running aggregates over entire series, computed slice by slice.

A regular window computes the aggregate within each slice. Each slice is also reduced to one
summary row, and the same window over the summaries yields the carry: the contribution of the other
slices. Joining the carry back reuses the rows' partitioning, so they are shuffled only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickbars.plans.slices import SLICE, deduplicate_slices

_CARRY = "_carry"


@dataclass(frozen=True)
class Scan:
    """An aggregate of ``value`` over other rows in the same series. Nulls are ignored.

    - ``run`` computes it over an ordered window of rows or slice summaries.
    - ``summarize`` aggregates a slice, given the value and each row's sort key.
    - ``combine`` merges the slice-local result with the carry from the other slices.
    """

    value: Column
    run: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _make_prefix_scan(value: Column, agg_func: Callable, combine: Callable) -> Scan:
    return Scan(
        value,
        run=lambda values, window: agg_func(values).over(_preceding_rows(window)),
        summarize=lambda values, _sort_key: agg_func(values),
        combine=combine,
    )


def _make_series_scan(value: Column, agg_func: Callable) -> Scan:
    return Scan(
        value,
        run=lambda values, window: agg_func(values).over(_whole(window)),
        summarize=lambda values, _sort_key: agg_func(values),
        combine=lambda _local, carry: carry,
    )


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum over all preceding rows, or 0 if there are none."""
    return _make_prefix_scan(
        value, F.sum, lambda local, carry: F.zeroifnull(carry) + F.zeroifnull(local)
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum over all preceding rows."""
    return _make_prefix_scan(value, F.max, F.greatest)


def min_before(value: Column) -> Scan:
    """Build a scan for the minimum over all preceding rows."""
    return _make_prefix_scan(value, F.min, F.least)


def series_sum(value: Column) -> Scan:
    """Build a scan for the sum over the entire series."""
    return _make_series_scan(value, F.sum)


def series_max(value: Column) -> Scan:
    """Build a scan for the maximum over the entire series."""
    return _make_series_scan(value, F.max)


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null value among the preceding rows."""
    return Scan(
        value,
        run=lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summarize=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> Scan:
    """Build a scan for the next row's value. ``value`` must be non-null and non-decreasing."""
    return Scan(
        value,
        run=lambda values, window: F.lead(values).over(window),
        summarize=lambda values, _sort_key: F.min(values),
        combine=F.coalesce,
    )


def with_scans(
    sliced: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    distinct: bool = False,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan to a sliced DataFrame, deduplicating rows first if ``distinct``.

    A series is the rows with the same non-null ``keys``, sorted ascending by ``order_cols``.
    """
    df = deduplicate_slices(sliced, keys, order_cols) if distinct else sliced
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_cols)
    local_cols = {
        name: scan.run(scan.value, slice_window) for name, scan in scans.items()
    }
    combined_cols = {
        name: scan.combine(F.col(name), F.col(_CARRY)[name])
        for name, scan in scans.items()
    }
    # The rows are already sorted for a sort-merge join, and neither side is safe to broadcast.
    carries = _compute_carries(df, keys, order_cols, scans).hint("merge")
    return (
        df.withColumns(local_cols)
        .join(carries, [*keys, SLICE])
        .withColumns(combined_cols)
        .drop(_CARRY)
    )


def with_row_numbers(
    sliced: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    distinct: bool = False,
    **scans: Scan,
) -> DataFrame:
    """Like ``with_scans``, but also add each row's zero-based ``position`` in its series."""
    return with_scans(
        sliced, keys, order_cols, distinct, position=sum_before(F.lit(1)), **scans
    )


def _compute_carries(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Return one row per slice with a struct of the other slices' contribution to each scan."""
    sort_key = F.struct(*order_cols)
    summary_window = Window.partitionBy(*keys).orderBy(SLICE)
    summary_cols = (
        scan.summarize(scan.value, sort_key).alias(name) for name, scan in scans.items()
    )
    carry_cols = (
        scan.run(F.col(name), summary_window).alias(name)
        for name, scan in scans.items()
    )
    return (
        df.groupBy(*keys, SLICE)
        .agg(*summary_cols)
        .select(*keys, SLICE, F.struct(*carry_cols).alias(_CARRY))
    )
