"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of links (a, b), component being the smallest node reachable.

    Alternates two steps until nothing changes: every node ties its larger neighbours to its
    smallest one, then its smaller neighbours. Neighbours are never gathered in one place: the
    smallest comes from an aggregate and is joined back, so a node with very many links is split
    like any skewed join key. Each round's links are kept in the checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        larger = both.where("b > a").join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, F.col("a") == F.col("node")).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.union(lowest).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
