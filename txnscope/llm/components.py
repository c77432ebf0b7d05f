"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.session import checkpoint_dir

MAX_STEPS = 100


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), the component being its smallest node.

    Each step hangs every node's larger neighbours, and then its smaller ones, on the
    smallest neighbour, until nothing changes. Links are only replaced, never multiplied: a
    node with millions of links adds no rows. Each step is written to the checkpoint folder,
    so a lost executor costs one step at most. Nulls and links of a node to itself are ignored.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    for _ in range(MAX_STEPS):
        links = _hang(_hang(links, larger=True), larger=False).checkpoint()
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
        state = new
    raise RuntimeError(f"components did not settle in {MAX_STEPS} steps")


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Links from neighbours to the smallest neighbour; ``a > b`` in and out."""
    if larger:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        joined = links.join(least, "a")
        hung = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return hung.where("a != b").distinct()
