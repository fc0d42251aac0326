"""Connected components of a graph given as an edge list.

The algorithm alternates large-star and small-star steps (Kiveris et al. 2014,
"Connected Components in MapReduce and Beyond"), which converge in few iterations even for
a long chain and never increase the number of edges. Between iterations, each edge is a row
``(node, lower)`` with ``lower < node``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from playtide.operators.joins import join_lookup
from playtide.sources.storage import iterate


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed(
        "node", "lower"
    )
    joined_df = join_lookup(edges_df, min_neighbours_df, ["lower"], "left")
    return joined_df.select("node", coalesce("least", "lower").alias("lower"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    joined_df = join_lookup(edges_df, _find_min_neighbours(edges_df), ["node"])
    source_node = when(col("lower") == col("least"), col("node")).otherwise(
        col("lower")
    )
    return joined_df.select(
        source_node.alias("node"), col("least").alias("lower")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("lower", "node")).alias("is_upper", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        count("*").alias("n"), F.max("is_upper").alias("is_upper")
    )
    return degrees_df.filter((col("is_upper") == 1) & (col("n") > 1)).isEmpty()


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each non-root node; a component's id is its minimum node.

    ``edges_df`` has two columns of the same orderable type; edge direction is ignored.
    """
    endpoint_columns = edges_df.columns
    oriented_df = edges_df.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("lower"),
    )
    stars_df = iterate(
        oriented_df.filter(col("node") != col("lower")),
        lambda df: _small_star(_large_star(df)),
        _is_star_forest,
    )
    return stars_df.withColumnRenamed("lower", "component")
