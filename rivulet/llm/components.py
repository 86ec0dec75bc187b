"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import work_dir


def _written(edges: DataFrame, folder: str, step: int) -> tuple[DataFrame, tuple]:
    """Write one step's edges, cutting the lineage, and sum them up to see when nothing changes."""
    path = f"{folder}/{step}"
    edges.write.parquet(path)
    edges = edges.sparkSession.read.parquet(path)
    digest = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return edges, tuple(edges.agg(F.count("*"), digest).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)``, the root being the component's smallest node.

    Each step hangs the neighbours of every node on the smallest of them, first
    those above the node, then those below it; the graph shrinks to stars in a
    number of steps that grows with the logarithm of its size.  Only edges are
    shuffled, and no component is gathered in one place.  Self-links and null ends
    are ignored; no links give no rows.
    """
    folder = work_dir(links.sparkSession, "components")
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges, seen = _written(edges.distinct(), folder, 0)
    step = 0
    while True:
        step += 1
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        above = (
            both.join(low, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        low = above.groupBy("node").agg(F.min("root").alias("low"))
        below = above.join(low, "node")
        edges, now = _written(
            below.select("node", F.col("low").alias("root"))
            .unionByName(below.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root")))
            .distinct(),
            folder,
            step,
        )
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)
