"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import saved


def _stars(edges: DataFrame, toward_larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest node that it sees.

    ``toward_larger`` re-ties the larger neighbours of every node; otherwise each
    node re-ties its smaller neighbours and itself. Every edge has node > root.
    """
    if toward_larger:
        seen = edges.select("node", "root").union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    else:
        seen = edges
    least = seen.groupBy("node").agg(F.min("root").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    tied = seen.join(least, "node")
    if toward_larger:
        tied = tied.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        tied = tied.select(F.col("root").alias("node"), F.col("least").alias("root")).union(
            least.select("node", F.col("least").alias("root"))
        )
    return tied.where("node > root").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node that reaches a smaller one.

    ``links`` has two columns of 64-bit ids, in either order; self-links and
    repeated links are ignored. ``root`` is the smallest id reachable from
    ``node``. Large and small stars alternate until nothing changes, which takes a
    number of passes logarithmic in the longest chain. No pass gathers a node's
    neighbours in one place: minima combine before the shuffle.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct())
    state = None
    while True:
        count, digest = edges.agg(
            F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))
        ).first()
        if state == (count, digest):
            return edges
        state = (count, digest)
        edges = saved(_stars(_stars(edges, toward_larger=True), toward_larger=False))
