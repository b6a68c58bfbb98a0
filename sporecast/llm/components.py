"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sporecast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, longs); the component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones,
    on the smallest node around it.  Links turn into stars after about
    log(n) rounds, however long the chains or large the hubs are.  Links with
    a null end or from a node to itself say nothing.
    """
    a, b = F.col("a"), F.col("b")
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    while True:
        both = links.union(links.select(b, a))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        hung = small.select(F.explode(F.array(F.struct(a, "least"), F.struct(b.alias("a"), "least"))).alias("x"))
        links = materialize(hung.select("x.a", F.col("x.least").alias("b")).where(a != b).distinct())
        # Done when all links are stars: a node hangs on one other node, or others hang on it.
        child = F.struct(a.alias("node"), F.lit(1).alias("hung"))
        parent = F.struct(b.alias("node"), F.lit(0).alias("hung"))
        ends = links.select(F.explode(F.array(child, parent)).alias("x"))
        places = ends.groupBy("x.node").agg((F.sum("x.hung") + F.max(1 - F.col("x.hung"))).alias("places"))
        if places.where("places > 1").isEmpty():
            return links.select(a.alias("node"), b.alias("component")).union(
                links.select(b.alias("node"), b.alias("component")).distinct()
            )
