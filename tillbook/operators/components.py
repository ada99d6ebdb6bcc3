"""Connected components of a graph defined by (group, node) memberships."""

from pyspark.sql import DataFrame

from tillbook.functions.expressions import named
from tillbook.operators.duplicates import count_rows_per_key, find_duplicate_rows
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import explode_records
from tillbook.session import materialize

# Invariant: every edge points from a ``node`` to a ``parent`` with a smaller ID.


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named(least="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), "parent"
    )
    return joined.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = lookup(edges, _min_parents(edges), "node", "inner", match_null=True)
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf whose only neighbour is its parent."""
    endpoints = edges.select(
        explode_records(
            [
                {"vertex": "node", "hangs": "true"},
                {"vertex": "parent", "hangs": "false"},
            ]
        )
    )
    return (
        count_rows_per_key(endpoints, ["vertex"], hangs="bool_or(hangs)")
        .filter("hangs AND copies > 1")
        .isEmpty()
    )


def connected_components(
    memberships: DataFrame, group_col: str, node_col: str
) -> DataFrame:
    """Label each non-isolated node with the smallest node ID in its connected component.

    Each group becomes a star centred on its smallest node, so the edge count is linear in group size. The graph
    is then contracted by alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The edge count never grows, and a chain converges in a
    number of iterations that is logarithmic in its length.

    Returns:
        The node column and ``component``. Rows with a null group or node are ignored.
    """
    members = (
        memberships.select(group_col, node_col)
        .toDF("group", "node")
        .dropna()
        .distinct()
    )
    star_edges = find_duplicate_rows(members, ["group"], parent="min(node)").filter(
        "node != parent"
    )
    edges = materialize(star_edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.selectExpr("parent AS node", "parent").distinct()
    return edges.unionByName(roots).toDF(node_col, "component")
