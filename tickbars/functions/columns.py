"""Helpers for single evaluation of column expressions and non-null checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression only once per row.

    The columns pass through a single-row generator. Otherwise Catalyst would inline their
    expressions into every downstream filter on them, including filters inferred from joins.
    """
    passthrough_cols = (name for name in df.columns if name not in columns)
    return df.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )


def require_non_null(df: DataFrame, *col_names: str) -> DataFrame:
    """Make the given columns raise an error when they evaluate to null.

    A schema column that is missing from the files is read as null, so a job that depends on it
    would otherwise silently return no results.
    """

    def raise_if_null(name: str) -> Column:
        return F.coalesce(
            name, F.raise_error(f"this job needs {name}, which its input lacks")
        )

    return df.withColumns({name: raise_if_null(name) for name in col_names})
