"""Connected components of an edge table by alternating stars; no step gathers a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodewatch.session import written


def _pull(links: DataFrame, down: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself.

    ``down`` looks at smaller neighbours (small star), else at larger ones.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    if down:
        kept = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        kept = kept.union(least.select("a", F.col("root").alias("b")))
    else:
        kept = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        kept = kept.union(least.select("a", F.col("root").alias("b")))
    kept = kept.where("a <> b")
    return kept.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``edges`` (columns a, b), root being its component's least node.

    Self-links and repeated links are harmless; an empty table gives an empty
    table.  Rounds grow with the logarithm of the longest chain, and each one
    is written so that a lost executor repeats no earlier round.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = written(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = written(_pull(_pull(links, down=False), down=True), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
