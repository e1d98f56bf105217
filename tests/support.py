"""Test data builders and assertions that ignore row order."""

import math
from datetime import UTC, datetime, timedelta
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.queries import sql
from tickbars.schemas import ARCHIVED_TRADE_SCHEMA, CANDLE_SCHEMA, TABLE_SCHEMAS

MIDNIGHT = datetime(2025, 1, 1, tzinfo=UTC)


def timestamp_at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(minutes=minutes, seconds=seconds)


def trade(
    seq, time, price, volume=1.0, symbol="AAA", delivery=1, received_at=None
) -> dict:
    values = (
        seq,
        symbol,
        price,
        volume,
        time,
        received_at or time or MIDNIGHT,
        delivery,
    )
    return dict(zip(ARCHIVED_TRADE_SCHEMA.names, values))


def make_candle(minute, close, symbol="AAA", **overrides) -> dict:
    values = (
        timestamp_at(minute),
        timestamp_at(minute + 1),
        symbol,
        close,
        close,
        close,
        close,
        1.0,
    )
    return {**dict(zip(CANDLE_SCHEMA.names, values)), **overrides}


def make_candles_from_returns(log_returns, symbol="AAA", first_minute=0) -> list[dict]:
    """Build consecutive one-minute candles with the given log returns."""
    cumulative_returns = accumulate(log_returns, initial=0.0)
    return [
        make_candle(first_minute + n, 100 * math.exp(x), symbol)
        for n, x in enumerate(cumulative_returns)
    ]


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet_file(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in records(df)]


def _sort_key(row: tuple) -> tuple:
    def format_value(value):
        return (
            value.astimezone(UTC).isoformat()
            if isinstance(value, datetime)
            else repr(value)
        )

    exact_values = [
        format_value(value) for value in row if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: list[tuple], tolerance=1e-13
) -> None:
    """Assert that rows match in any order; floats may differ by 1e-9 (relative) or ``tolerance`` (absolute)."""
    actual_rows = rows(actual) if isinstance(actual, DataFrame) else actual
    for left, right in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert rows_match, f"found {left}\nexpected {right}"
    assert len(actual_rows) == len(
        expected
    ), f"found {len(actual_rows)} rows, expected {len(expected)}"


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            # Use a table instead of a view: Parquet statistics ignore NaN and would mislead the optimizer.
            table_path = Path(data_dir, f"{name}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_reference_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the output of the query's reference SQL."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql.load_query_sql(query_name))
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"found {schemas[0]}\nexpected {schemas[1]}"
    assert_rows_equal(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
