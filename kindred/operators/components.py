"""Connected components of a link table that may be too large for one machine."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred._worker import ship_by_value
from kindred.session import stored

ship_by_value(__name__)

# Nodes that a task remembers at a time.
KNOWN_NODES = 1_000_000


def _joining(batches):
    parent = {}

    def root(node):
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    for batch in batches:
        joining = []
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            x, y = root(a), root(b)
            if x != y:
                parent[max(x, y)] = min(x, y)
                joining.append((a, b))
        if len(parent) > KNOWN_NODES:
            parent.clear()
        yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in joining], pa.int64()) for i in (0, 1)], ["a", "b"])


def spanning_links(links: DataFrame) -> DataFrame:
    """The links (a, b) without those whose ends earlier links of their partition join already.

    The components stay the same, and a table with very many links for each
    node shrinks to about one for each node and partition before it is shuffled.
    """
    return links.select("a", "b").mapInArrow(_joining, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but the smallest of each component, which names it.

    Alternates two steps until every component is a star: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Paths shorten
    by half or better, so rounds grow with the logarithm of the longest one.
    Both steps are a grouped minimum and a join, so a node with very many links
    is combined before the shuffle and split by adaptive execution after it.
    Each round is written to the shared folder and read again, which cuts its
    lineage and survives lost executors.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return (df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())

    edges = stored(ordered(links), "links")
    while not _are_stars(edges):
        # Larger neighbours: each node's neighbours beyond it link to the smallest one around it.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours: they and the node itself link to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(ordered(small.union(least.select("a", F.col("m").alias("b")))), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _are_stars(edges: DataFrame) -> bool:
    """True when every node links to one smaller node that itself links to none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")) \
        .where("below + above > 1").isEmpty()
