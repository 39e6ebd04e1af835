"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (``a``, ``b``, both BIGINT).

    Returns ``node`` and ``component``, one row per node that has a link; the
    component's value is one of its nodes, the same for all of them.  Each
    round merges every node into the neighbour that a fresh random order puts
    first, or into that neighbour's own choice if it has one, which shrinks
    chains and stars alike by a constant factor, so the number of rounds grows
    with the logarithm of the longest chain.  Every round is aggregation and
    joins on single nodes; no neighbour list is built.  The rounds' merges are
    followed from first to last once all are known.
    """
    edges = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    merges = []
    turn = 0
    while not edges.isEmpty():
        turn += 1
        order = F.struct(F.xxhash64(F.col("b"), F.lit(turn)).alias("rank"), F.col("b").alias("to"))
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order).alias("best"))
        own = F.struct(F.xxhash64(F.col("a"), F.lit(turn)).alias("rank"), F.col("a").alias("to"))
        chosen = first.select(F.col("a").alias("node"), F.least("best", own)["to"].alias("next"))
        merged = saved(chosen.join(chosen.toDF("next", "to"), "next").select("node", "to"), "merged")
        left, right = merged.toDF("a", "x"), merged.toDF("b", "y")
        edges = saved(
            edges.join(left, "a").join(right, "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links",
        )
        merges.append(merged)
    if not merges:
        return edges.toDF("node", "component")
    labels = merges[0].toDF("node", "component")
    for merged in merges[1:]:
        labels = labels.join(merged.toDF("component", "to"), "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return labels
