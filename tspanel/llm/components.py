"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tspanel.llm.storage import checkpointed


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """One row ``(node, root)`` per linked node; ``root`` is the smallest node
    reachable from it.  Links without both ends are ignored.

    Each pass hangs every node's larger neighbours, then its smaller ones,
    under the smallest node seen, which roughly halves the depth of the trees.
    A hub's links are only aggregated (``min``) and joined, never gathered
    into one row."""
    edges = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u is not null and v is not null and u != v")
    edges = checkpointed(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        edges = checkpointed(_hang(_hang(edges, larger=True), larger=False))
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Links (larger, smaller) after one half pass."""
    if larger:
        around = edges.union(edges.select("v", "u"))
    else:
        around = edges
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = around.join(least, "u")
    if larger:
        out = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return out.where("u != v").distinct()
