"""Lookup joins that handle skewed keys and lookup tables of any size."""

import operator
import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.session import get_shuffle_partitions
from tickbars.workspace import materialize

_SALT = "_salt"
_MIN_SALTS = 4
_MAX_SALTS = 32


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> Column:
    """Build an equi-join condition that treats null keys as equal."""
    return reduce(
        operator.and_, (left[key].eqNullSafe(right[key]) for key in join_keys)
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread: str,
    how: str = "inner",
    measured: bool = False,
) -> DataFrame:
    """Join a batch or streaming ``df`` with a ``lookup`` that has few rows per key.

    A lookup within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. Catalyst estimates an
    aggregate to be as large as its input, so a lookup that appears too large is first materialized
    to get its actual size, which is far cheaper than shuffling ``df`` unnecessarily. Set
    ``measured`` if the lookup is already materialized.

    A lookup that is still too large is joined on a salted key. ``spread`` names a column of ``df``
    that varies within a key; its hash distributes the rows of a hot key across several tasks.
    Adaptive query execution splits any partition that remains too large. ``how`` may be any join
    type that returns no unmatched lookup rows.
    """
    broadcast_threshold = _get_broadcast_threshold(lookup)
    if not measured and 0 < broadcast_threshold < _estimate_size_in_bytes(lookup):
        lookup = materialize(lookup)
    if _estimate_size_in_bytes(lookup) <= broadcast_threshold:
        return df.join(F.broadcast(lookup), list(join_keys), how)

    # The lookup is replicated once per salt, and the result should not be much larger than `df`.
    salt_budget = max(
        _estimate_size_in_bytes(df) // _estimate_size_in_bytes(lookup), _MIN_SALTS
    )
    num_salts = min(salt_budget, get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
    salted = df.withColumn(_SALT, F.pmod(F.hash(spread), F.lit(num_salts)))
    replicated_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated_lookup, [*join_keys, _SALT], how).drop(_SALT)


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, which has no public PySpark API."""
    if df.isStreaming:
        return sys.maxsize
    return max(1, df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
