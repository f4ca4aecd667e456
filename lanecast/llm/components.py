"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from lanecast.llm.corpus import materialise


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component. Roots get no row of their own.

    ``pairs`` is an edge list with columns ``one`` and ``other``. In each iteration, every node takes its smallest
    neighbour as its parent. The edge to the parent is redirected to the grandparent, and its other edges to the
    parents of both endpoints, until every component is a star. Path lengths roughly halve per iteration, the edge
    count never grows, and high-degree nodes are only ever processed by aggregations and joins.
    """
    node, root = col("node"), col("root")
    edges = pairs.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    edges = edges.filter(node != root).withColumn("moved", lit(True))
    while not edges.filter("moved").isEmpty():
        parents = materialise(edges.groupBy("node").agg(F.min("root").alias("parent")))
        new_src = when(root == col("parent"), node).otherwise(col("parent"))
        new_dst = coalesce("parent_of_root", "root")
        is_changed = (new_src != node) | (new_dst != root)
        edges = materialise(
            edges.join(parents, "node")
            .join(parents.toDF("root", "parent_of_root"), "root", "left")
            .filter(new_src != new_dst)
            .groupBy(
                greatest(new_src, new_dst).alias("node"),
                least(new_src, new_dst).alias("root"),
            )
            .agg(bool_or(is_changed).alias("moved"))
        )
    return edges.drop("moved")
