"""Connected components of a set of links, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from weatherlens.llm.storage import checkpointed, hinted

MOST_SENT = 300_000  # nodes whose roots are sent to all executors instead of shuffling their links


def components(links: DataFrame) -> DataFrame:
    """For links (a, b): every linked ``id`` and a ``root`` that its component shares.

    In each round every node joins the neighbour, or itself, whose hash is
    smallest, and links are redrawn between what the nodes have joined.  A hub's
    neighbours meet in two rounds, and since hashes follow no order of the ids,
    long chains shrink by a large part in each.  A node with very many links
    costs one aggregated row.
    """
    def kept(df: DataFrame) -> DataFrame:
        return checkpointed(df.coalesce(8 + most // 200_000))

    most = 2 * links.count()
    edges = kept(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    roots = None
    while True:
        rank = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("id"))
        joined = kept(edges.groupBy("a").agg(F.min(rank("b")).alias("first"))
                      .select(F.col("a").alias("id"), F.least("first", rank("a"))["id"].alias("root")))
        near = hinted(joined, MOST_SENT)
        if roots is None:
            roots = joined
        else:
            later = near.select(F.col("id").alias("root"), F.col("root").alias("next"))
            roots = kept(roots.join(later, "root", "left").select("id", F.coalesce("next", "root").alias("root")))
        for end in ("a", "b"):
            edges = edges.join(near.select(F.col("id").alias(end), F.col("root").alias(f"_{end}")), end)
        edges = kept(edges.select(F.col("_a").alias("a"), F.col("_b").alias("b")).where("a != b").distinct())
        if edges.isEmpty():
            return roots
