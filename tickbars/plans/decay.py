"""Exponentially decaying sums over full histories, shuffling the rows only once.

The recurrence ``y[n] = decay * y[n - 1] + term[n]`` is the weighted sum of
``term[j] * decay ** (n - j)``. Within a time slice, terms are rescaled relative to the slice's
first row, which reduces this to a cumulative sum. The recurrence itself runs only over a symbol's
slice summaries, about one per day, and yields the initial state of each slice.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.numbers import floor_divide
from tickbars.functions.times import MINUTES_PER_DAY
from tickbars.plans.slices import SLICE

_OFFSET = "_offset"
_AGE = "_age"
_SCALE = "_scale"
_INITIAL_STATE = "_opening"

# Rescaling multiplies a term by at most this factor, which determines the slice length.
_MAX_GROWTH = 1e140
_MAX_MINUTES = 7 * MINUTES_PER_DAY

# A slice with a term large enough to overflow when rescaled is scaled down before summing. The
# scale factor is a power of two, so it introduces no rounding error.
_HUGE, _SHRINK = 1e150, 2.0**-512


class DecayingSum(NamedTuple):
    """A running sum that is multiplied by ``decay`` at each step. Rows are passed as structs.

    - ``seed`` returns the value at a symbol's first row, given an array of its leading rows.
    - ``term`` returns the amount each later row adds, given that row and the previous one.
    """

    decay: float
    seed: Callable[[Column], Column]
    term: Callable[[Column, Column], Column]


def with_decaying_sums(
    series: DataFrame,
    numeric_cols: Sequence[str],
    seed_rows: int = 1,
    **sums: DecayingSum
) -> DataFrame:
    """Add one column per decaying sum, plus a zero-based ``position``.

    ``series`` must have one row per ``symbol`` and ``minute``. Term and seed functions can read
    ``numeric_cols``, and seed functions receive at most ``seed_rows`` rows.
    """
    if not all(0 < spec.decay < 1 for spec in sums.values()):
        raise ValueError("a decay must lie strictly between 0 and 1")
    max_decay_rate = max(-math.log(spec.decay) for spec in sums.values())
    slice_minutes = min(
        max(1, int(math.log(_MAX_GROWTH) / max_decay_rate)), _MAX_MINUTES
    )

    slice_window = Window.partitionBy("symbol", SLICE).orderBy("minute")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset, scale, initial_state = map(F.col, (_OFFSET, _SCALE, _INITIAL_STATE))
    row = F.struct(*numeric_cols)
    prev_row = F.struct(
        *(F.lag(name).over(slice_window).alias(name) for name in numeric_cols)
    )
    term_cols = {
        name: F.when(offset > 0, spec.term(row, prev_row)).otherwise(0.0)
        for name, spec in sums.items()
    }
    terms = (
        series.withColumn(SLICE, floor_divide("minute", slice_minutes))
        # Otherwise the join would add this filter to only one branch, preventing shuffle reuse.
        .filter(F.col("symbol").isNotNull() & F.col(SLICE).isNotNull())
        .withColumn(_OFFSET, F.row_number().over(slice_window) - 1)
        .withColumns(term_cols)
    )
    terms_with_age = terms.withColumn(_AGE, F.count("*").over(full_window) - 1 - offset)
    initial_states = _compute_initial_states(
        _summarize_slices(terms_with_age, numeric_cols, seed_rows, sums),
        seed_rows,
        sums,
    )

    def sum_within_slice(name: str, decay: float) -> Column:
        rescaled = F.col(name) * scale * F.pow(decay, -offset)
        return (
            F.zeroifnull(F.sum(rescaled).over(running_window))
            * F.pow(decay, offset)
            / scale
        )

    def add_initial_state(name: str, decay: float) -> Column:
        return F.col(name) + initial_state[name] * F.pow(decay, offset)

    max_abs_term = F.max(F.greatest(F.lit(0.0), *map(F.abs, sums))).over(full_window)
    return (
        terms.withColumn(_SCALE, F.when(max_abs_term > _HUGE, _SHRINK).otherwise(1.0))
        .withColumns(
            {name: sum_within_slice(name, spec.decay) for name, spec in sums.items()}
        )
        .join(initial_states.hint("merge"), ["symbol", SLICE])
        .withColumns(
            {name: add_initial_state(name, spec.decay) for name, spec in sums.items()}
        )
        .withColumn("position", initial_state.position + offset)
        .drop(SLICE, _OFFSET, _SCALE, _INITIAL_STATE)
    )


def _summarize_slices(
    terms: DataFrame,
    numeric_cols: Sequence[str],
    seed_rows: int,
    sums: Mapping[str, DecayingSum],
) -> DataFrame:
    """Return each slice's row count, leading rows, last row and term sums decayed to its end."""
    head_row = F.when(F.col(_OFFSET) < seed_rows, F.struct("minute", *numeric_cols))
    return terms.groupBy("symbol", SLICE).agg(
        F.count("*").alias("rows"),
        F.sort_array(F.collect_list(head_row)).alias("head"),
        F.struct(
            *(F.max_by(name, "minute").alias(name) for name in numeric_cols)
        ).alias("last"),
        *(
            F.sum(F.col(name) * F.pow(spec.decay, _AGE)).alias(name)
            for name, spec in sums.items()
        ),
    )


def _compute_initial_states(
    summaries: DataFrame, seed_rows: int, sums: Mapping[str, DecayingSum]
) -> DataFrame:
    """Return a struct per slice holding the ``position`` and the sums at its first row."""
    slices = F.col("slices")
    first_rows = F.slice(F.flatten(slices.head), 1, seed_rows)
    seeds = (spec.seed(first_rows).alias(name) for name, spec in sums.items())
    first_state = F.struct(
        slices[0][SLICE].alias(SLICE), F.lit(0).cast("long").alias("position"), *seeds
    )

    def append_next_state(states: Column, current_slice: Column) -> Column:
        prev_slice = slices[F.size(states) - 1]
        prev_state = F.element_at(states, -1)

        def compute_initial_sum(name: str, spec: DecayingSum) -> Column:
            carry = (
                prev_state[name] * F.pow(spec.decay, prev_slice.rows)
                + prev_slice[name] * spec.decay
            )
            return (carry + spec.term(current_slice.head[0], prev_slice.last)).alias(
                name
            )

        position_fields = current_slice[SLICE].alias(SLICE), (
            prev_state.position + prev_slice.rows
        ).alias("position")
        return F.concat(
            states,
            F.array(
                F.struct(
                    *position_fields, *map(compute_initial_sum, sums, sums.values())
                )
            ),
        )

    initial_states = F.aggregate(
        F.slice(slices, 2, F.size(slices)), F.array(first_state), append_next_state
    )
    summary = F.struct(SLICE, "rows", "head", "last", *sums)
    return (
        summaries.groupBy("symbol")
        .agg(F.sort_array(F.collect_list(summary)).alias("slices"))
        .select("symbol", F.explode(initial_states).alias(_INITIAL_STATE))
        .withColumn(SLICE, F.col(_INITIAL_STATE)[SLICE])
    )
