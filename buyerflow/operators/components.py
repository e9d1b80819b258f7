"""Connected components of a graph represented as an edge list."""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.operators.joins import lookup_join
from buyerflow.sources.scratch import Workspace

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every `node` to the minimum node of its connected component.

    Edges point from a larger `node` to a smaller `target`. A component's minimum node gets no row.
    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and the number of iterations is
    logarithmic in the path length.
    """
    previous_workspace = Workspace(edges.sparkSession, "links")
    edges = previous_workspace.table(edges)
    for iteration in count(1):
        current_workspace = Workspace(edges.sparkSession, "links")
        edges = current_workspace.table(
            _small_star(previous_workspace.table(_large_star(edges)))
        )
        previous_workspace.remove()
        if edges.filter("moved").isEmpty():
            log.info("Found the components in %d passes", iteration)
            return edges.drop("moved")
        previous_workspace = current_workspace


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum node that its target points to, if any."""
    next_hops = (
        edges.groupBy("node")
        .agg(F.min("target").alias("onward"))
        .toDF("target", "onward")
    )
    return lookup_join(
        edges.select("node", "target"), next_hops, ["target"]
    ).selectExpr(
        "node", "coalesce(onward, target) AS target", "onward IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum target and connect its other targets to that minimum."""
    min_targets = edges.groupBy("node").agg(F.min("target").alias("smallest"))
    return (
        lookup_join(edges, min_targets, ["node"])
        .selectExpr(
            "if(target = smallest, node, target) AS node",
            "moved OR target <> smallest AS moved",
            "smallest AS target",
        )
        .groupBy("node", "target")
        .agg(F.max("moved").alias("moved"))
    )
