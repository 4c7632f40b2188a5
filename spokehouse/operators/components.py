"""Connected components of a graph given as an edge list.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Long paths shrink geometrically with each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from spokehouse.operators.frames import union_by_name
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.tables import ScratchCopy


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node id in its connected component.

    ``edges`` has two columns of node ids, in either order. The result has one (``node``, ``root``)
    row for each node that is not itself the minimum of its component.
    """
    endpoints = [col(name) for name in edges.columns]
    directed = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    current = ScratchCopy(
        directed.filter(col("node") != col("root")).distinct(), "links"
    )
    while not _has_converged(current.rows):
        for step in (_apply_large_star, _apply_small_star):
            previous = current
            current = ScratchCopy(step(current.rows), "links")
            previous.release()
    return current.rows


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node has exactly one root and no root has an outgoing edge."""
    occurrences = union_by_name(
        [edges.select("node"), edges.select(col("root").alias("node")).distinct()]
    )
    return occurrences.groupBy("node").count().filter(col("count") > 1).isEmpty()


def _find_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: replace each root with its own minimum root, if it has one."""
    min_roots = _find_min_roots(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_roots, ["root"])
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: connect each node and its other roots to its minimum root."""
    joined = lookup_join(edges, _find_min_roots(edges), ["node"], "inner")
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()
