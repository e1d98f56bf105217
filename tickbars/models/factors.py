"""Extract the leading common factors from the returns of all symbols.

Each symbol is a unit vector over all minutes, with missing returns filled with 0. The factors are
the leading eigenvectors of the Gram matrix of these vectors, which is never built. Returns are
materialized once as time-partitioned tiles, and a restarted block Krylov iteration multiplies them
by a small block of vectors in one pass per step.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.numbers import floor_divide
from tickbars.operators.series import compute_minute_returns
from tickbars.plans.joins import lookup_join
from tickbars.schemas import DOUBLE, INT, STRING, schema
from tickbars.sources.tables import create_empty_df
from tickbars.workspace import materialize

LOADING_SCHEMA = schema(
    symbol=STRING, factor=INT, eigenvalue=DOUBLE, explained_share=DOUBLE, loading=DOUBLE
)

# The iteration converges when every requested eigenvector's residual norm is within this tolerance.
_RESIDUAL_TOLERANCE = 1e-5

# Extra vectors add little cost per pass and reduce the number of passes.
_BLOCK_VECTORS = 32
_BLOCKS_BEFORE_RESTART = 6

# One block of vectors is broadcast per pass. This limit allows about half a million symbols.
_MAX_BLOCK_BYTES = 128 << 20

# Maximum number of returns per tile, which determines how many minutes a tile spans.
_TILE_CELLS = 1 << 20


def compute_return_factors(
    candles: DataFrame, n_factors: int = 3, min_returns: int = 30
) -> DataFrame:
    """Compute each symbol's factor loadings, with eigenvalues and explained variance ratios."""
    spark = candles.sparkSession
    log_ret = F.col("log_return")
    returns = materialize(compute_minute_returns(candles).drop("start_time"))
    max_symbols = _MAX_BLOCK_BYTES // (8 * max(_BLOCK_VECTORS, n_factors))
    symbols = (
        returns.groupBy("symbol")
        .agg(
            F.count("*").alias("returns"),
            F.sqrt(F.sum(log_ret * log_ret)).alias("norm"),
        )
        .filter((F.col("returns") >= min_returns) & (F.col("norm") > 0))
        .orderBy("symbol")
        .limit(max_symbols + 1)
        .toArrow()
    )
    n_symbols = len(symbols)
    if n_symbols > max_symbols:
        raise ValueError(
            f"the vectors of more than {max_symbols} symbols are too large to broadcast"
        )
    if n_symbols == 0:
        return create_empty_df(spark, LOADING_SCHEMA)

    symbol_lookup = spark.createDataFrame(
        symbols.append_column("row", pa.array(range(n_symbols)))
    )
    cell = F.struct("row", "minute", (log_ret / F.col("norm")).alias("value"))
    tiles = materialize(
        lookup_join(returns, symbol_lookup, ["symbol"], spread="minute")
        .groupBy(floor_divide("minute", _TILE_CELLS // n_symbols).alias("period"))
        .agg(F.collect_list(cell).alias("cells"))
    )
    eigenvalues, eigenvectors = compute_leading_eigenpairs(
        partial(_multiply_gram_matrix, tiles), n_symbols, min(n_factors, n_symbols)
    )
    symbol_indices, factor_indices = np.indices(eigenvectors.shape).reshape(2, -1)
    columns = [
        symbols["symbol"].take(symbol_indices),
        factor_indices.astype(np.int32) + 1,
        eigenvalues[factor_indices],
        eigenvalues[factor_indices] / n_symbols,
        eigenvectors.ravel(),
    ]
    return spark.createDataFrame(pa.table(columns, LOADING_SCHEMA.names))


def compute_leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the ``k`` largest eigenpairs of a symmetric matrix using only matrix products."""
    block_size = min(max(_BLOCK_VECTORS, k), size)
    basis = products = np.empty((size, 0))
    directions = np.random.default_rng(0).normal(size=(size, block_size))
    while True:
        new_vectors = _orthonormalize_against(basis, directions)
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, multiply(new_vectors)])
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1][:block_size]
        coefficients = coefficients[:, ::-1]
        eigenvectors = basis @ coefficients[:, :block_size]
        directions = (
            products @ coefficients[:, :block_size] - eigenvectors * eigenvalues
        )
        if np.linalg.norm(directions[:, :k], axis=0).max() <= _RESIDUAL_TOLERANCE:
            return eigenvalues[:k], eigenvectors[:, :k]
        if basis.shape[1] >= _BLOCKS_BEFORE_RESTART * block_size:
            basis = basis @ coefficients[:, : 2 * block_size]
            products = products @ coefficients[:, : 2 * block_size]


def _orthonormalize_against(basis: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Orthonormalize ``directions`` against ``basis``. A second pass corrects rounding error."""
    for _ in range(2):
        left_vectors, singular_values, _ = np.linalg.svd(
            directions - basis @ (basis.T @ directions), False
        )
        directions = left_vectors[:, singular_values > _RESIDUAL_TOLERANCE / 100]
    return directions


def _multiply_gram_matrix(tiles: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix by ``vectors`` by summing each tile's partial product."""
    vectors_broadcast = tiles.sparkSession.sparkContext.broadcast(vectors)
    product_columns = [f"product_{index}" for index in range(vectors.shape[1])]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_product = np.zeros_like(vectors_broadcast.value)
        for cells in (cells for batch in batches for cells in batch["cells"]):
            row_indices, minutes, values = (
                field.to_numpy() for field in cells.values.flatten()
            )
            symbol_indices, row_indices = np.unique(row_indices, return_inverse=True)
            unique_minutes, column_indices = np.unique(minutes, return_inverse=True)
            tile = np.zeros((len(symbol_indices), len(unique_minutes)))
            tile[row_indices, column_indices] = values
            partial_product[symbol_indices] += tile @ (
                tile.T @ vectors_broadcast.value[symbol_indices]
            )
        nonzero_rows = np.flatnonzero(partial_product.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *partial_product[nonzero_rows].T], ["row", *product_columns]
        )

    output_schema = ", ".join(
        ["row long", *(f"{name} double" for name in product_columns)]
    )
    row_indices, *sums = (
        tiles.mapInArrow(multiply_partition, output_schema)
        .groupBy("row")
        .sum(*product_columns)
        .toArrow()
        .columns
    )
    vectors_broadcast.destroy()
    product = np.zeros_like(vectors)
    product[row_indices.to_numpy()] = np.column_stack(sums)
    return product
