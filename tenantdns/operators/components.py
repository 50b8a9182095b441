"""Connected components of a graph given as a table of links, and org clusters built on them.

The links are rewritten until every node links straight to the smallest id of its
component. One round is a large-star step (each node's larger neighbours link to
its smallest neighbour) followed by a small-star step (its smaller neighbours do);
the number of rounds grows with the logarithm of the longest chain, not with the
chain, and links never outnumber those of the input. A round ends in the session's
reliable checkpoint folder, so plans stay short and a lost executor costs one round.
Minima are pre-aggregated and joined back, so a node with very many links is a
skewed join key, which adaptive execution splits, and never one task's group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that reaches a smaller one; component is the smallest it reaches.

    Links are undirected; repeated links, links to oneself and links with a null end add nothing.
    """
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")) \
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct()
    edges = edges.checkpoint(eager=True)
    before, after = None, _fingerprint(edges)
    while before != after:
        edges = _small_star(_large_star(edges)).checkpoint(eager=True)
        before, after = after, _fingerprint(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    digest = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(digest.cast("decimal(38,0)"))).first())


def shared_origin_components(identities: DataFrame) -> DataFrame:
    """``orgId, component, size`` for every distinct org id of the identity directory.

    Orgs that list the same origin id are linked; the component is its smallest org id.
    """
    orgs = identities.where(F.col("orgId").isNotNull()).select("orgId").distinct()
    pairs = identities.where(F.col("orgId").isNotNull() & F.col("originId").isNotNull()) \
        .select("originId", "orgId").distinct()
    smallest = pairs.groupBy("originId").agg(F.min("orgId").alias("first_org"))
    found = connected_components(pairs.join(smallest, "originId"), "orgId", "first_org")
    labels = orgs.join(found, orgs["orgId"] == found["node"], "left") \
        .select("orgId", F.coalesce("component", "orgId").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("orgId", "component", "size")
