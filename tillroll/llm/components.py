"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.stage import materialize


def _nearest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest id around that node.

    Neighbours are reduced to their minimum before the join, so a node with
    very many links is never gathered in one place.
    """
    both = links if smaller_only else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if smaller_only:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    else:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link.

    ``links`` holds pairs of ids in its first two columns. The component is
    the smallest id that a node can reach. Each step hangs neighbours onto the
    smallest id near them; the number of steps grows with the logarithm of
    the longest chain. Every step is a written table, so a lost executor
    costs no earlier work. Nulls and links to itself are ignored.
    """
    x, y = (F.col(c) for c in links.columns[:2])
    now = materialize(
        links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
        .where(x.isNotNull() & y.isNotNull() & (x != y)).distinct(), "links")
    mark = None
    while True:
        now = materialize(_nearest(_nearest(now, smaller_only=False), smaller_only=True), "links")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
