"""Connected components of a graph given as a table of links.

The links are rewritten in rounds.  In a large-star round every node points
its larger neighbours at the smallest node it knows, in a small-star round it
does so with its smaller neighbours and itself.  Every round keeps the
components as they are and shortens the paths, until each node is linked to
the smallest node of its component and to nothing else.  All steps are
aggregations and joins of links, so a node with very many links is reduced
before it is shuffled or split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def _star(pairs: DataFrame) -> DataFrame:
    """Pairs (node, neighbour), each with ``least``, the smallest of the node and its neighbours."""
    least = pairs.groupBy("node").agg(F.min("neighbour").alias("least"))
    return pairs.join(least.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node")).select(
        "node", "neighbour", F.least("node", "least").alias("least")
    )


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (node, neighbour) with node > neighbour."""
    both = links.unionByName(links.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
    large = (
        _star(both)
        .where(F.col("neighbour") > F.col("node"))
        .select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
        .distinct()
    )
    small = _star(large)
    return (
        small.select("node", F.col("least").alias("neighbour"))
        .unionByName(small.select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour")))
        .where(F.col("node") != F.col("neighbour"))
        .distinct()
    )


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "neighbour"))).first())


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """Every node that can reach a smaller one, with ``component``, the smallest it can reach.

    Links have no direction; repeated links, links of a node to itself and
    links to NULL don't matter.  Nodes that are the smallest of their
    component, or without links, are not in the result.
    """
    a, b = F.col(first), F.col(second)
    current = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("neighbour"), (a != b).alias("_real"))
        .where("_real")
        .drop("_real")
        .distinct(),
        "links",
    )
    before = _signature(current)
    while before[0]:
        current = stored(_round(current), "links")
        after = _signature(current)
        if after == before:
            break
        before = after
    return current.select("node", F.col("neighbour").alias("component"))
