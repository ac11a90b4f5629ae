"""Connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected components in MapReduce and beyond", 2014. The edge count never
grows, path lengths shrink geometrically, and adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from starcast.operators.skew import skew_safe_join
from starcast.sources.scratch import IterationCheckpointer


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest ID in its component.

    Root nodes have no row of their own in the result.
    """
    checkpointer = IterationCheckpointer(edge_list.sparkSession)
    metric_exprs = {
        "edges": count("*"),
        "checksum": F.sum(xxhash64("node", "root").cast("decimal(38, 0)")),
    }
    edges, previous_metrics = checkpointer.store_and_measure(
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root"),
        **metric_exprs,
    )
    while True:
        edges, metrics = checkpointer.store_and_measure(
            _small_star(_large_star(edges)), **metric_exprs
        )
        if metrics == previous_metrics:
            return edges
        previous_metrics = metrics


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its smaller endpoint and that endpoint's neighbors."""
    min_neighbors = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .toDF("root", "smallest")
    )
    return (
        skew_safe_join(edges, min_neighbors, "root")
        .selectExpr("node", "coalesce(smallest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return skew_safe_join(edges, min_neighbors, "node").selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
