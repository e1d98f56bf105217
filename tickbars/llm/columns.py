"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns for a run of ASCII whitespace and for a whitespace-delimited word.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse the result throughout ``body``.

    Catalyst does not eliminate common subexpressions inside lambdas, so it would otherwise
    recompute the value for each element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def fingerprint(*values: Column | str) -> Column:
    """Return a 128-bit hash of the values. A 64-bit hash would collide at a trillion rows."""
    high, low = (F.xxhash64(F.lit(seed), *values) for seed in range(2))
    return F.struct(high.alias("high"), low.alias("low"))


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
