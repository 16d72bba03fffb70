"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in path length, and a node's neighbours are only aggregated or
joined, never collected into a list. The root of a very large component is salted to mitigate skew.
"""

from pyspark.sql import DataFrame

from erario.operators.frames import project, summarize
from erario.operators.skew import Lookup
from erario.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own.
    """
    src, dst = edges.columns
    directed_edges = project(
        edges.where(f"{src} <> {dst}"),
        node=f"greatest({src}, {dst})",
        root=f"least({src}, {dst})",
    )
    directed_edges = materialize(directed_edges.distinct(), "links")
    while not (
        unconverged_nodes := materialize(
            _find_unconverged_nodes(directed_edges), "unsettled"
        )
    ).isEmpty():
        directed_edges = materialize(
            _small_star(_large_star(directed_edges, unconverged_nodes)), "links"
        )
    return directed_edges


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return each node (``member``) that has a root and at least one other edge, with its ``lowest`` neighbour."""
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (member, lower)")
    node_stats = summarize(
        endpoints, ["member"], lowest="min(lower)", n_links="count(*)"
    )
    return node_stats.where("lowest IS NOT NULL AND n_links > 1").drop("n_links")


def _large_star(edges: DataFrame, unconverged_nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = Lookup.shuffled(
        unconverged_nodes.withColumnRenamed("member", "root"), ["root"]
    )
    return project(
        min_neighbours.join(edges, spread_by="node", how="left"),
        "node",
        root="coalesce(lowest, root)",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(summarize(edges, ["node"], lowest="min(root)"), "node")
    return project(
        joined, node="if(root = lowest, node, root)", root="lowest"
    ).distinct()
