"""Watermarks and windows that support event times before 1970.

Spark's initial watermark is the Unix epoch, so a stream would drop any earlier trade as late. To
avoid this, event time is shifted forward by 2,000 years ("stream time"), which covers every
four-digit year. Window bounds are shifted back on output, but Spark's own progress reports show
the shifted years.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.times import to_interval_string, add_duration
from tickbars.operators.candles import clean_timestamped_trades

# The Gregorian calendar repeats every 400 years (146,097 days), so the shift only changes the year.
STREAM_TIME_OFFSET_YEARS = 2000
_STREAM_TIME_OFFSET = timedelta(days=146_097 * STREAM_TIME_OFFSET_YEARS // 400)


def to_stream_time(event_time: Column | str) -> Column:
    return add_duration(event_time, _STREAM_TIME_OFFSET)


def from_stream_time(stream_time: Column | str) -> Column:
    return add_duration(stream_time, -_STREAM_TIME_OFFSET)


def from_stream_time_iso(stream_time: str) -> str | None:
    """Convert an ISO timestamp in a progress report from stream time back to event time.

    Return None for a watermark that has not advanced yet.
    """
    year, rest = stream_time.split("-", 1)
    event_year = int(year) - STREAM_TIME_OFFSET_YEARS
    return f"{event_year:04d}-{rest}" if event_year >= 0 else None


def with_watermark(trades: DataFrame, delay: timedelta) -> DataFrame:
    """Drop trades without a timestamp, shift the rest to stream time and apply a watermark."""
    shifted_trades = clean_timestamped_trades(trades).withColumn(
        "timestamp", to_stream_time("timestamp")
    )
    return shifted_trades.withWatermark("timestamp", to_interval_string(delay))


def time_window(length: timedelta, slide: timedelta | None = None) -> Column:
    """Build windows over ``with_watermark`` output, aligned to the Unix epoch in unshifted time."""
    slide = slide or length
    return F.window(
        "timestamp",
        to_interval_string(length),
        to_interval_string(slide),
        to_interval_string(_STREAM_TIME_OFFSET % slide),
    )


def with_window_bounds(windows: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with unshifted ``start_time`` and ``end_time``, placed first."""
    bounds = (
        from_stream_time(f"window.{bound}").alias(f"{bound}_time")
        for bound in ("start", "end")
    )
    return windows.select(*bounds, *windows.drop("window").columns)
