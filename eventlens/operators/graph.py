"""Connected components of a graph given as a table of edges.

Alternating star operations shrink every component to a star around its
smallest node.  The number of rounds grows with the logarithm of the longest
chain, not with its length.  Each round is one minimum per node, which
combines before the shuffle, and one join that adaptive execution can split,
so a node with very many neighbours does not end up in one task.  Every
round's edges are checkpointed to the shared checkpoint folder, which keeps the
plan short and lets a lost executor recompute one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import ensure_checkpoint_dir


def component_labels(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an edge between two different nodes.

    `component` is the smallest node reachable.  Edges with a null end and
    edges from a node to itself are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = (edges.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct().checkpoint())
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        stars = _link_to_smallest(_link_to_smallest(stars, upwards=True), upwards=False).checkpoint()
    return stars.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
        stars.select("parent", "parent").distinct())


def _link_to_smallest(stars: DataFrame, upwards: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node next to it.

    Upwards, the larger neighbours move to the smallest of all neighbours;
    otherwise the node and its smaller neighbours move to the smallest of them.
    """
    down = stars.select(F.col("child").alias("node"), F.col("parent").alias("other"))
    if upwards:
        up = stars.select(F.col("parent").alias("node"), F.col("child").alias("other"))
        smallest = down.union(up).groupBy("node").agg(F.min("other").alias("least"))
        moved = (up.join(smallest, "node")
                 .select(F.col("other").alias("child"), F.least("node", "least").alias("parent")))
    else:
        smallest = down.groupBy("node").agg(F.min("other").alias("least"))
        moved = (down.join(smallest, "node")
                 .select(F.col("other").alias("child"), F.col("least").alias("parent"))
                 .union(smallest.select("node", "least")))
    return moved.where(F.col("child") != F.col("parent")).distinct()


def _fingerprint(stars: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent"))).first())


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """``(node, group_id)`` of nodes joined through shared link values.

    Nodes (accounts) belong together when they share a link value (a client
    address), directly or through others; group_id is the smallest node.
    """
    pairs = edges.select(node, link).where(F.col(node).isNotNull() & F.col(link).isNotNull())
    first = pairs.groupBy(link).agg(F.min(node).alias("first"))
    labels = component_labels(pairs.join(first, link).select(node, "first").distinct(), node, "first")
    return (pairs.select(node).distinct()
            .join(labels.withColumnRenamed("node", node), node, "left")
            .select(node, F.coalesce("component", node).alias("group_id")))
