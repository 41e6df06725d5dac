"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is roughly logarithmic in the longest path, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, posexplode

from scorebook.operators.joins import lookup_join, aggregate_by_key
from scorebook.runtime import scratch


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node id in it.

    ``input_edges`` has two columns of node ids. A component's smallest node gets no output row.
    """
    edges = (
        input_edges.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS child", "least(one, other) AS parent")
    )
    with scratch.workspace(input_edges.sparkSession, "components") as workspace:
        while True:
            edges = workspace.table(edges.distinct(), "edges")
            if _is_star_forest(edges):
                return scratch.written_table(
                    edges.toDF("node", "component"), "components"
                )
            edges = _small_star(_large_star(edges))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, ["child"], F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each child to its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).toDF("parent", "lowest")
    return lookup_join(edges, grandparents).selectExpr(
        "child", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each child and all its other parents to its smallest parent."""
    return edges.join(_get_min_parents(edges), "child").selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child appears in exactly one edge, the one to its parent."""
    return (
        edges.select(posexplode(array("parent", "child")).alias("is_child", "node"))
        .groupBy("node")
        .agg(expr("max(is_child) = 1 AND count(*) > 1").alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
