"""USD conversion rates for all assets, computed by breadth-first search over the traded pairs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.defaults import USD_ASSET
from tickbars.operators.series import build_close_series
from tickbars.plans.joins import lookup_join
from tickbars.workspace import materialize


def compute_usd_rates(products: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute each asset's USD rate along the shortest path of pairs, using their latest closes.

    Ties go to the path whose first pair has the smallest symbol. Assets with no path to USD get
    nulls. The search takes one pass over the pairs per hop.
    """
    assets = products.select(
        F.explode(F.array("base_asset", "quote_asset")).alias("asset")
    )
    latest_closes = (
        build_close_series(candles)
        .groupBy("symbol")
        .agg(F.max_by("close", "minute").alias("price"))
    )
    edge_directions = F.stack(
        F.lit(2),
        *(F.col("base_asset"), F.col("quote_asset"), F.lit(True)),
        *(F.col("quote_asset"), F.col("base_asset"), F.lit(False)),
    )
    edges = materialize(
        products.join(latest_closes, "symbol").select(
            "symbol",
            "price",
            edge_directions.alias("farther", "asset", "farther_is_base"),
        )
    )
    frontiers = [
        products.sparkSession.range(1).select(
            F.lit(USD_ASSET).alias("asset"),
            F.lit(0).alias("hops"),
            F.lit(None).cast("string").alias("via_symbol"),
            F.lit(1.0).alias("usd_rate"),
        )
    ]
    while not (frontier := materialize(_expand_frontier(edges, frontiers))).isEmpty():
        frontiers.append(frontier)
    return assets.distinct().join(
        reduce(DataFrame.unionByName, frontiers), "asset", "left"
    )


def _expand_frontier(edges: DataFrame, frontiers: list[DataFrame]) -> DataFrame:
    """Return the unvisited assets one hop from the last frontier, with their USD rates."""
    parent_rate = F.col("usd_rate")
    price = F.col("price")
    rate = F.when(F.col("farther_is_base"), parent_rate * price).otherwise(
        parent_rate / price
    )
    # Edges are bidirectional, so any visited neighbor is in one of the last two frontiers.
    visited = reduce(DataFrame.unionByName, frontiers[-2:])
    return (
        lookup_join(edges, frontiers[-1], ["asset"], spread="symbol")
        .groupBy(F.col("farther").alias("asset"), (F.col("hops") + 1).alias("hops"))
        .agg(
            F.min("symbol").alias("via_symbol"),
            F.min_by(rate, "symbol").alias("usd_rate"),
        )
        .join(visited, "asset", "anti")
    )
