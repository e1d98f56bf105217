"""Numeric predicates and conversions.

Spark orders NaN above infinity, so a comparison with infinity excludes both. Unlike ``isnan``,
such comparisons are pushed down to Parquet.
"""

import math
import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, exponent and surrounding whitespace. A plain cast would
# also accept hexadecimal numbers and suffixes such as "1.5d".
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _all_finite_above(lower_bound: float, values: tuple[Column | str, ...]) -> Column:
    conditions = (
        (value > lower_bound) & (value < math.inf) for value in map(_to_column, values)
    )
    return reduce(operator.and_, conditions)


def is_finite(*values: Column | str) -> Column:
    """Check that no value is NaN or infinite. Never true if any value is null."""
    return _all_finite_above(-math.inf, values)


def is_positive(*values: Column | str) -> Column:
    """Check that all values are finite and greater than 0. Never true if any value is null."""
    return _all_finite_above(0.0, values)


def is_non_negative(value: Column | str) -> Column:
    """Check that the value is finite and at least 0."""
    return (_to_column(value) >= 0.0) & (_to_column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, _to_column(value))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals using exact arithmetic, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_divide(value: Column | str, divisor: int) -> Column:
    """Divide integers using exact arithmetic, rounding towards negative infinity."""
    return truncating_divide(_to_column(value) - F.pmod(value, F.lit(divisor)), divisor)


def composite_sort_key(primary: Column | str, secondary: Column | str) -> Column:
    """Pack an integer of up to 18 digits and a 64-bit tiebreaker into one decimal sort key.

    This lets ``min_by`` and ``max_by`` use hash aggregation, whereas a struct would force a sort.
    """
    return _to_column(primary).cast("decimal(18,0)") * Decimal(2**64) + _to_column(
        secondary
    )
