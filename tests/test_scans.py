"""Test that slices stay small on skewed data and prefix scans match a sequential reference."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import assert_rows_equal, frame, rows
from tickbars.plans import scans, slices
from tickbars.plans.slices import SAMPLE_FRACTION_SETTING, SLICE, assign_balanced_slices
from tickbars.schemas import LONG, STRING, schema
from tickbars.session import session_setting

POINT_SCHEMA = schema(key=STRING, step=LONG, value=LONG)


def reference_scan(points: list[dict]) -> list[tuple]:
    results = []
    for key, series in plain.group_rows(points, lambda point: point["key"]).items():
        values = [point["value"] for point in series]
        non_null_values = [value for value in values if value is not None]
        series_stats = (
            (sum(non_null_values), max(non_null_values))
            if non_null_values
            else (None, None)
        )
        next_steps = [point["step"] for point in series[1:]] + [None]
        for position, point in enumerate(series):
            preceding = [value for value in values[:position] if value is not None]
            preceding_stats = (
                (max(preceding), min(preceding), preceding[-1])
                if preceding
                else (None, None, None)
            )
            window_values = (
                position,
                sum(preceding),
                *preceding_stats,
                next_steps[position],
            )
            results.append(
                (key, point["step"], point["value"], *window_values, *series_stats)
            )
    return results


@pytest.mark.parametrize("fraction", ["1.0", "0.01", "1e-12"])
def test_scans_are_independent_of_slice_boundaries(spark, fraction):
    rng = random.Random(0)
    lengths = {"hot": 600, "": 40, 'q"\\é𝔘': 40, "lone": 1}
    points = [
        {
            "key": key,
            "step": step,
            "value": rng.randint(-9, 9) if step % 70 > 50 else None,
        }
        for key, length in lengths.items()
        for step in range(-5, length - 5)
    ] + [{"key": "unknown", "step": 2**63 - 1, "value": None}]
    with session_setting(spark, SAMPLE_FRACTION_SETTING, fraction):
        sliced_df = assign_balanced_slices(
            frame(spark, points[::-1] + points[::7], POINT_SCHEMA), "key", "step"
        )
    value = F.col("value")
    result = scans.with_row_numbers(
        sliced_df,
        ["key"],
        ["step"],
        distinct=True,
        sum=scans.sum_before(value),
        max=scans.max_before(value),
        min=scans.min_before(value),
        last=scans.last_before(value),
        next=scans.next_value(F.col("step")),
        total=scans.series_sum(value),
        top=scans.series_max(value),
    )
    assert_rows_equal(result.drop(SLICE), reference_scan(points))


@pytest.mark.parametrize(
    ("key", "time", "seq"),
    [
        pytest.param("if(id % 3 = 0, -1, id % 50)", "id", "id", id="one key"),
        pytest.param("0", "if(id % 3 = 0, -1, id)", "id", id="one instant"),
        pytest.param("0", "0", "if(id % 3 = 0, -1, id)", id="copies of one row"),
        pytest.param(
            "0", "0", "if(id % 3 = 0, -(id % 500), id)", id="copies of adjacent rows"
        ),
    ],
)
def test_slice_size_is_bounded_on_skewed_data(spark, key, time, seq):
    points_df = spark.range(60_000).selectExpr(
        f"{key} AS key", f"{time} AS time", f"{seq} AS seq"
    )
    with session_setting(spark, SAMPLE_FRACTION_SETTING, "0.05"):
        sliced_df = assign_balanced_slices(points_df, *points_df.columns)
    assert (
        max(count for _, count in rows(sliced_df.groupBy(SLICE).count())) < 60_000 / 16
    )
    assert sliced_df.distinct().count() == points_df.distinct().count()


def test_slice_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(slices, "_ROWS_PER_SLICE", 100)
    sliced_df = assign_balanced_slices(spark.range(20_000), "id")
    assert max(count for _, count in rows(sliced_df.groupBy(SLICE).count())) <= 100


@pytest.mark.usefixtures("few_cuts")
def test_slices_fit_in_memory_when_boundary_limit_is_reached(spark):
    ids_df = spark.range(20_000).union(spark.range(0, 20_000, 7))
    sliced_df = assign_balanced_slices(ids_df, "id", fit_in_memory=True)
    slice_stats = sorted(
        rows(sliced_df.groupBy(SLICE).agg(F.min("id"), F.max("id"), F.count("*")))
    )
    assert max(count for *_, count in slice_stats) <= 100
    assert all(previous[2] < current[1] for previous, current in pairwise(slice_stats))
