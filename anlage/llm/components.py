"""Connected components of an edge table, by alternating star contractions.

Each pass points every node's larger neighbours, then its smaller ones, at the
least node it knows, until every component is a star around its least node. The
number of passes grows with the logarithm of the longest path, whatever the
shape, and no node's neighbours are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anlage.operators.keys import stage_table


def _all_stars(links: DataFrame) -> bool:
    """Whether no node has two links down, or links both up and down."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        links.select(F.col("v").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    )
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.where("down > 1 or (down = 1 and up = 1)").agg(F.count("node")).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the component's least node) for every node of
    ``edges`` (``a``, ``b``: bigint). Repeated, reversed and self edges are
    allowed; an edge with a null end is ignored."""
    links = stage_table(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stage_table(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(roots)
