"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step adds edges, and
a path of n edges converges in about log n iterations, whereas label propagation would need n.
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

from martworks.operators.joins import lookup_join
from martworks.storage import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` of an undirected graph to its `root`, the minimum node in its component.

    `input_edges` has two columns of non-null nodes. Roots get no row of their own in the result.
    """
    cols = input_edges.columns
    edges = input_edges.select(
        greatest(*cols).alias("node"), least(*cols).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum node that its target points to, if any."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_roots, "root")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum target, and connect its other targets to that one."""
    is_min_root = col("root") == col("least")
    node = when(is_min_root, col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _get_min_roots(edges), "node")
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has exactly one, and no incoming edges."""
    nodes = edges.select(posexplode(array("root", "node")).alias("outgoing", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("outgoing").alias("outgoing"), count("*").alias("n")
    )
    return degrees.filter((col("outgoing") == 1) & (col("n") > 1)).isEmpty()
