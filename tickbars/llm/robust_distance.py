"""Per-group minimum covariance determinant (MCD) estimation using DataFrame functions.

The estimate is the mean and covariance of the subset of a group's points whose covariance has the
smallest determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen, 1999)
from two deterministic initial estimates, with ridge regularisation as in Boudt et al. (2020).

Each step is one aggregation. Points are pre-aggregated into narrow distance buckets before the
shuffle, so selecting the nearest subset sorts buckets rather than points, whatever the group size.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.plans.joins import lookup_join
from tickbars.workspace import materialize

# Distance buckets (shells) per unit of log(1 + squared distance). The last selected bucket gets a
# fractional weight.
_SHELL_RESOLUTION = 32

# Stop iterating once no log-determinant decreases by more than this.
_CONVERGENCE_TOLERANCE = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    exponents = (shape + n for n in range(int(4 * half_value) + 60))
    return sum(
        math.exp(k * math.log(half_value) - half_value - math.lgamma(k + 1))
        for k in exponents
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 4 * dof
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Compute the squared Mahalanobis distance of ``point`` given ``centre`` and ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_dims + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.greatest(
        F.expr(" + ".join(terms)), F.when(F.col("centre").isNotNull(), 0.0)
    )


def fit_robust_models(
    points_df: DataFrame, tolerances: Sequence[float], support: float, min_points: int
) -> DataFrame:
    """Fit ``centre``, ``precision`` and ``log_det`` per ``scope`` with at least ``min_points``.

    ``points_df`` must have a non-null ``scope`` and a ``point`` array of finite numbers.
    ``support`` is the fraction of points used for each estimate. Squared ``tolerances`` are added
    to the variances, so a near-constant feature doesn't make every other value an outlier.
    """
    if not 0.5 <= support < 1 or min(tolerances) <= 0:
        raise ValueError("support must lie in [0.5, 1), and tolerances above 0")
    n_dims = len(tolerances)
    # The central subset of a normal sample underestimates the full covariance by this factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )

    models_df = materialize(
        _invert_scatter(_starts(points_df, n_dims, min_points), tolerances, 1.0)
    )
    models_df = models_df.withColumn("log_det", F.lit(math.inf))
    while True:
        joined_df = lookup_join(points_df, models_df, ["scope"], spread="point")
        estimates_df = _run_concentration_step(joined_df, n_dims, support)
        models_df = materialize(
            _invert_scatter(estimates_df, tolerances, consistency_factor)
        )
        if models_df.filter(
            F.col("log_det") < F.col("lowest_before") - _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
        models_df = models_df.withColumn("log_det", F.least("log_det", "lowest_before"))

    best_model = F.min(F.struct("log_det", "start", "centre", "precision")).alias(
        "best"
    )
    return (
        models_df.groupBy("scope")
        .agg(best_model)
        .select("scope", "best.*")
        .drop("start")
    )


def _array_expr(elements) -> Column:
    return F.expr(f"array({', '.join(elements)})")


def _moments(n_dims: int) -> dict[str, str]:
    """Map column names to SQL expressions whose means are the first and second moments."""
    pairs = combinations_with_replacement(range(n_dims), 2)
    first_moments = {f"m{i}": f"point[{i}]" for i in range(n_dims)}
    return first_moments | {f"m{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}


def _centre_and_scatter(n_dims: int) -> list[Column]:
    indices = product(range(n_dims), repeat=2)
    return [
        _array_expr(f"m{i}" for i in range(n_dims)).alias("centre"),
        _array_expr(
            f"m{min(i, j)}_{max(i, j)} - m{i} * m{j}" for i, j in indices
        ).alias("scatter"),
    ]


def _starts(points_df: DataFrame, n_dims: int, min_points: int) -> DataFrame:
    """Build two initial estimates: the classical one, and a spherical one around the medians.

    Values are rounded to bound the size of the median's aggregation state.
    """
    summary_df = points_df.groupBy("scope").agg(
        F.count("*").alias("n"),
        _array_expr(
            f"median(rint(point[{i}] * 100)) / 100" for i in range(n_dims)
        ).alias("medians"),
        *(
            F.expr(f"avg({term})").alias(name)
            for name, term in _moments(n_dims).items()
        ),
    )
    mean_estimate = F.struct(F.lit("mean").alias("start"), *_centre_and_scatter(n_dims))
    median_estimate = F.struct(
        F.lit("median").alias("start"),
        F.col("medians").alias("centre"),
        F.array_repeat(F.lit(0.0), n_dims * n_dims).alias("scatter"),
    )
    eligible_df = summary_df.filter(F.col("n") >= min_points)
    return eligible_df.select(
        "scope", "n", F.inline(F.array(mean_estimate, median_estimate))
    )


def _run_concentration_step(
    joined_df: DataFrame, n_dims: int, support: float
) -> DataFrame:
    """Refit each model on the ``support`` fraction of points nearest to its current estimate."""
    model_columns = ["scope", "start", "n", "log_det"]
    moments = _moments(n_dims)
    bucket = F.floor(
        F.log1p(squared_mahalanobis_distance(n_dims)) * _SHELL_RESOLUTION
    ).alias("shell")
    buckets_df = joined_df.groupBy(*model_columns, bucket).agg(
        F.count("*").alias("members"),
        *(F.expr(f"sum({term})").alias(name) for name, term in moments.items()),
    )
    distance_window = Window.partitionBy("scope", "start").orderBy("shell")
    n_remaining = F.col("n") * support - (
        F.sum("members").over(distance_window) - F.col("members")
    )
    weighted_df = buckets_df.withColumn(
        "weight", F.least(n_remaining / F.col("members"), F.lit(1.0))
    )
    means = (
        F.expr(f"sum(weight * {name}) / sum(weight * members) AS {name}")
        for name in moments
    )
    return (
        weighted_df.filter(F.col("weight") > 0)
        .groupBy(*model_columns)
        .agg(*means)
        .select(*model_columns, *_centre_and_scatter(n_dims))
        .withColumnRenamed("log_det", "lowest_before")
    )


def _invert_scatter(
    estimates_df: DataFrame, tolerances: Sequence[float], scale: float
) -> DataFrame:
    """Scale and regularise ``scatter``, then replace it with its ``precision`` and ``log_det``."""
    n_dims = len(tolerances)
    covariance = _array_expr(
        f"{scale!r}D * scatter[{i * n_dims + j}] + {float(tolerances[i]) ** 2 * (i == j)!r}D"
        for i, j in product(range(n_dims), repeat=2)
    )

    def eliminate(state: Column, k: Column) -> Column:
        """Apply one pivot step of in-place Gauss-Jordan inversion."""
        matrix = state.matrix
        pivot = matrix[k * n_dims + k]

        def update_cell(cell: Column, index: Column) -> Column:
            row = (index / n_dims).cast("int")
            column = index % n_dims
            return (
                F.when((row == k) & (column == k), 1 / pivot)
                .when(row == k, cell / pivot)
                .when(column == k, -cell / pivot)
                .otherwise(
                    cell
                    - matrix[row * n_dims + k] * matrix[k * n_dims + column] / pivot
                )
            )

        log_det = state.log_det + F.log(pivot)
        return F.struct(
            F.transform(matrix, update_cell).alias("matrix"), log_det.alias("log_det")
        )

    initial_state = F.struct(covariance.alias("matrix"), F.lit(0.0).alias("log_det"))
    inverse = F.aggregate(
        F.sequence(F.lit(0), F.lit(n_dims - 1)), initial_state, eliminate
    )
    return estimates_df.select(
        "*", F.inline(F.array(inverse)).alias("precision", "log_det")
    ).drop("scatter")
