"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.session import Stage

EDGE_SCHEMA = "high BIGINT, low BIGINT"


def compute_star_edges(links: DataFrame, stage: Stage) -> DataFrame:
    """Rewrite edges (`EDGE_SCHEMA`, with `high` > `low`) until each points to its component's minimum node id.

    The result has one edge per non-root node. Adjacency lists are never collected: each node's minimum neighbour is
    aggregated, materialised and joined back, and Spark splits any join partitions skewed by high-degree nodes.
    """
    links = stage(links.distinct())
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(links):
        min_neighbours = stage(
            links.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("smallest")
            )
        )
        links = stage(next(steps)(links, min_neighbours).distinct())
    return links


def with_component_id(
    df: DataFrame, star_edges: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the minimum node id in the component of `node_col`. Isolated nodes use their own id."""
    node_roots = star_edges.select(F.col("high").alias(node_col), "low")
    return (
        df.join(node_roots, node_col, "left")
        .withColumn(output_col, F.coalesce("low", node_col))
        .drop("low")
    )


def _large_star(links: DataFrame, smallest: DataFrame) -> DataFrame:
    joined = links.join(smallest, F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(links: DataFrame, smallest: DataFrame) -> DataFrame:
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        links.join(smallest, F.col("high") == F.col("node"))
        .select(high, "smallest")
        .toDF("high", "low")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has degree one."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n_links")
    )
    return not degrees.filter("is_high = 1 AND n_links > 1").count()
