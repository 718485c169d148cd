"""Connected components of a graph held in DataFrames.

Alternating large-star and small-star steps: each step points nodes at the
smallest neighbour they know of, until every component is one star around its
smallest node. Only per-node minima are aggregated, so no neighbourhood is
ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import written


def _with_least(links: DataFrame) -> DataFrame:
    """Add `least`, the smallest of each node and its others.

    Both sides of the join are read from written tables, so that Spark can
    split the rows of a node with very many links.
    """
    links = written(links, "links")
    least = written(links.groupBy("node").agg(F.min("other").alias("least")), "least")
    return links.join(least.withColumn("least", F.least("node", "least")), "node")


def _all_stars(links: DataFrame) -> bool:
    """True when each node has one link, to a node that has none itself."""
    ends = links.select(F.col("node").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("other", F.lit(0), F.lit(1))
    )
    counts = ends.groupBy("id").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return counts.filter("up > 1 OR (up = 1 AND down > 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link in `edges` (columns a, b of
    one ordered type); root is the smallest node of its component. Loops and
    repeated edges do no harm; rows with a NULL are ignored."""
    links = edges.dropna(subset=["a", "b"]).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    links = written(links.filter("node > other").distinct(), "links")
    while not _all_stars(links):
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        # Large star: the neighbours above each node move to its smallest.
        large = _with_least(both).filter("other > node")
        large = large.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        # Small star: each node and its neighbours below move to the smallest.
        small = _with_least(large)
        moved = small.select(F.col("other").alias("node"), F.col("least").alias("other"))
        own = small.select("node", F.col("least").alias("other"))
        links = written(moved.union(own).filter("node > other").distinct(), "links")
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return links.select("node", F.col("other").alias("root")).union(roots)
