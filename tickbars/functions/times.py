"""UTC timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars.functions.numbers import floor_divide

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MINUTES_PER_DAY = DAY // MINUTE

# An ISO 8601 timestamp with up to nine fractional digits, and its optional UTC offset. A plain
# cast would also accept a bare year, or a bare time with the date defaulting to today.
_ISO_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_ISO_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the Unix epoch."""
    return floor_divide(F.unix_micros(timestamp), to_micros(period))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
    )


def minute_start(epoch_minute: Column) -> Column:
    """Convert minutes since the Unix epoch to a timestamp."""
    return F.timestamp_micros(epoch_minute * to_micros(MINUTE))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, truncated to microseconds and UTC by default; null if invalid."""
    text_with_zone = F.when(
        text.rlike(rf"{_ISO_TIME_PATTERN}{_ISO_ZONE_PATTERN}\z"), text
    ).when(text.rlike(rf"{_ISO_TIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return text_with_zone.try_cast("timestamp")
