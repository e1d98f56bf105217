"""Detect per-symbol multivariate outliers in candle return, range and volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.numbers import is_positive
from tickbars.operators.series import build_candle_series
from tickbars.plans.joins import lookup_join
from tickbars.schemas import OHLCV_COLUMNS

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27

_MIN_DETERMINANT = 1e-6


def compute_anomaly_scores(
    candles: DataFrame, min_candles: int = 30, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute each candle's squared Mahalanobis distance from its symbol's mean.

    Symbols with too few candles, or with constant or nearly collinear features, are excluded. The
    3 x 3 correlation matrix is inverted in closed form, so fitting takes a single aggregation.
    """
    features = {
        "x": F.log(F.col("close") / F.col("open")),
        "y": F.log(F.col("high") / F.col("low")),
        "z": F.log("volume"),
    }
    valid_candles = build_candle_series(
        candles, is_positive(*OHLCV_COLUMNS), *OHLCV_COLUMNS
    )
    features_df = valid_candles.withColumns(features)

    xy, xz, yz = map(F.col, ("xy", "xz", "yz"))
    symbol_stats = (
        features_df.groupBy("symbol")
        .agg(
            F.count("*").alias("candles"),
            *(F.avg(name).alias(f"mean_{name}") for name in features),
            *(F.stddev_samp(name).alias(f"deviation_{name}") for name in features),
            # Detect constants by range: merging partial aggregates adds rounding error to stddev.
            F.least(*(F.max(name) - F.min(name) for name in features)).alias(
                "least_range"
            ),
            *(
                F.try_divide(
                    F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)
                ).alias(a + b)
                for a, b in ("xy", "xz", "yz")
            ),
        )
        .filter(F.col("least_range") > 0)
        .withColumn("determinant", 1 + 2 * xy * xz * yz - xy**2 - xz**2 - yz**2)
        .filter(
            (F.col("candles") >= min_candles)
            & (F.col("determinant") >= _MIN_DETERMINANT)
        )
    )

    x, y, z = (
        (F.col(name) - F.col(f"mean_{name}")) / F.col(f"deviation_{name}")
        for name in features
    )
    squared_terms = (1 - yz**2) * x**2 + (1 - xz**2) * y**2 + (1 - xy**2) * z**2
    cross_terms = (
        (xz * yz - xy) * x * y + (xy * yz - xz) * x * z + (xy * xz - yz) * y * z
    )
    return (
        lookup_join(features_df, symbol_stats, ["symbol"], spread="minute")
        .withColumn("score", (squared_terms + 2 * cross_terms) / F.col("determinant"))
        .withColumn("is_anomaly", F.col("score") > threshold)
        .select("symbol", "start_time", "score", "is_anomaly")
    )
