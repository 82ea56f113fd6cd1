"""Connected components for graphs of any size and topology."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from gradewell.operators.skew import lookup_join
from gradewell.storage.scratch import checkpoint


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest id in its component.

    Root nodes have no output row. In each iteration, every node selects its smallest neighbour as parent and then
    shortcuts to its grandparent, and all other edges move to the parents of their endpoints (Liu and Tarjan, 2019).
    The edge count never grows, and the iteration count is logarithmic in component size. Neighbours are only used
    in min aggregations and salted joins, so nodes can have any degree.
    """
    edges = _canonicalize_edges(edge_list, *map(col, edge_list.columns))
    while True:
        parents = _find_parents(edges)
        if parents.filter("is_inner").isEmpty():
            return parents.selectExpr("node", "parent AS root")
        for endpoint in ("high", "low"):
            edges = lookup_join(
                edges,
                parents.selectExpr(
                    f"node AS {endpoint}", f"parent AS above_{endpoint}"
                ),
                [endpoint],
            )
        edges = _canonicalize_edges(
            edges,
            expr("if(low = above_high, high, above_high)"),
            coalesce("above_low", "low"),
        )


def _canonicalize_edges(edge_list: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = edge_list.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return checkpoint(edges.filter("high > low").distinct())


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return the parent of each node with a smaller neighbour. In a star forest, none is `is_inner` (degree > 1)."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, smaller)")
    nodes = endpoints.groupBy("node").agg(
        F.min("smaller").alias("parent"), (count("*") > 1).alias("is_inner")
    )
    return checkpoint(nodes.filter("parent IS NOT NULL"))
