"""Range-partition ordered series into slices that can be processed in parallel.

A window partitioned only by symbol sends the busiest symbol's entire history through one task.
To avoid this skew, ordered operations partition by symbol and slice, where the slice ID is
non-decreasing in sort order. ``scans`` and ``lookback`` handle dependencies across slices.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickbars.functions.columns import with_columns_evaluated_once
from tickbars.functions.numbers import floor_divide, truncating_divide
from tickbars.functions.times import MINUTES_PER_DAY
from tickbars.session import get_shuffle_partitions

SLICE = "_slice"

# Fraction of rows sampled to choose slice boundaries. It affects balance, never results.
SAMPLE_FRACTION_SETTING = "spark.tickbars.sliceSampleFraction"
SAMPLE_FRACTION = 0.002

_ROWS_PER_SLICE = 250_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
_SAMPLE_SIZES = (2**16, 2**20)
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class _Sample(NamedTuple):
    """Uniformly sampled sort keys (JSON-encoded, ascending) and the estimated total row count."""

    places: list[str]
    rows: float


def assign_daily_slices(df: DataFrame) -> DataFrame:
    """Slice by UTC day. With at most one row per ``minute``, a series has up to 1,440 per slice."""
    return df.withColumn(SLICE, floor_divide("minute", MINUTES_PER_DAY))


def assign_balanced_slices(
    df: DataFrame, *order_cols: str, fit_in_memory: bool = False
) -> DataFrame:
    """Assign rows to ranges of ``order_cols`` with roughly equal row counts, regardless of skew.

    ``order_cols`` lists the key columns followed by the sort columns within each key. Boundaries
    are quantiles over all of these columns, so hot symbols, bursts and large runs of tied
    timestamps are all split, while a low-volume symbol stays in one slice.

    Rows that match on all of ``order_cols`` must be duplicates, of which the caller needs only one.
    No boundary can separate them, so if one row's duplicates would fill a slice, the input is
    deduplicated before the shuffle.

    Boundaries are computed eagerly and embedded in the plan as literals. A row's slice therefore
    depends only on its values, and is deterministic across plan branches and task retries.

    The number of boundaries in a plan is capped, so slices of a very large table grow with it.
    Window functions tolerate this by spilling to disk. With ``fit_in_memory``, oversized slices
    are split further at the cost of an extra shuffle.
    """
    min_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    size = min(max(min_slices * _SAMPLES_PER_SLICE, _SAMPLE_SIZES[0]), _SAMPLE_SIZES[1])
    sample = _draw_sample(df, order_cols, size)
    target_slices = max(min_slices, sample.rows / _ROWS_PER_SLICE)
    max_slices = size // _SAMPLES_PER_SLICE
    if max(Counter(sample.places).values(), default=0) >= _SAMPLES_PER_SLICE:
        df = df.distinct()
    sliced_df = _bisect_slices(
        df,
        order_cols,
        sample.places,
        min(target_slices, max_slices, len(sample.places)),
    )
    if fit_in_memory and sample.rows > max_slices * _ROWS_PER_SLICE:
        return _split_by_count(sliced_df, order_cols)
    return sliced_df


def deduplicate_slices(
    sliced_df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Drop duplicate rows. Unlike ``distinct``, this shares the slice windows' shuffle and sort."""
    other_cols = [
        name for name in sliced_df.columns if name not in (*keys, SLICE, *order_cols)
    ]
    dedup_window = Window.partitionBy(*keys, SLICE).orderBy(*order_cols, *other_cols)
    is_first = F.rank().over(dedup_window) == F.row_number().over(dedup_window)
    return (
        sliced_df.withColumn("_is_first", is_first)
        .filter("_is_first")
        .drop("_is_first")
    )


def _draw_sample(df: DataFrame, order_cols: Sequence[str], size: int) -> _Sample:
    """Sample sort keys into ``size`` random buckets, keeping one per bucket to bound the collect."""
    fraction = float(
        df.sparkSession.conf.get(SAMPLE_FRACTION_SETTING, str(SAMPLE_FRACTION))
    )
    buckets = (
        df.sample(fraction=fraction, seed=0)
        .select(
            F.struct(*order_cols).alias("place"),
            (F.rand(seed=2**32) * size).alias("lot"),
        )
        .groupBy(F.floor("lot"))
        .agg(F.min_by("place", "lot").alias("place"), F.count("*").alias("drawn"))
        .orderBy("place")
        .limit(size)
        .select(F.to_json("place", _JSON_TIMESTAMP_OPTIONS), "drawn")
        .collect()
    )
    return _Sample(
        [sort_key for sort_key, _ in buckets],
        sum(count for _, count in buckets) / fraction,
    )


def _bisect_slices(
    df: DataFrame, order_cols: Sequence[str], places: list[str], target_slices: float
) -> DataFrame:
    """Assign slices by binary search, splitting at medians until ``target_slices`` is reached."""
    sort_key = F.struct(*order_cols)
    slice_id = F.col(SLICE)
    boundaries_type = ArrayType(df.select(*order_cols).schema)
    sliced_df = df.withColumn(SLICE, F.lit(0))
    num_slices = 1
    while num_slices < target_slices:
        medians = (
            places[(2 * i + 1) * len(places) // (2 * num_slices)]
            for i in range(num_slices)
        )
        boundaries = F.from_json(
            F.lit(f"[{','.join(medians)}]"), boundaries_type, _JSON_TIMESTAMP_OPTIONS
        )
        half = F.when(sort_key >= F.get(boundaries, slice_id), 1).otherwise(0)
        sliced_df = sliced_df.withColumn(SLICE, 2 * slice_id + half)
        num_slices *= 2
    return with_columns_evaluated_once(sliced_df, **{SLICE: slice_id.cast("long")})


def _split_by_count(sliced_df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Deduplicate rows and split each slice into chunks of at most ``_ROWS_PER_SLICE`` rows."""
    row_number = F.row_number().over(Window.partitionBy(SLICE).orderBy(*order_cols))
    subslice_id = F.shiftleft(SLICE, 32) + truncating_divide(
        row_number, _ROWS_PER_SLICE
    )
    return deduplicate_slices(sliced_df, [], order_cols).withColumn(SLICE, subslice_id)
