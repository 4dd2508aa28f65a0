"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.session import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach.

    Returns ``node, component`` for every node that an edge with two different
    ends touches.  Edges are redrawn towards the smallest neighbour, first from
    larger nodes and then from smaller ones, until every node points at the
    smallest of its component; the number of turns grows with the logarithm of
    the longest path.  Each turn is written to the checkpoint folder, so a lost
    executor costs one turn.  An edge with a null end is ignored.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")) \
        .where("a is not null and b is not null and a <> b").distinct().checkpoint()
    seen = None
    while (now := _digest(pairs)) != seen:
        seen = now
        ends = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(pairs.select("lo", "hi"))
        least = ends.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = ends.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        pairs = large.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")) \
            .union(least).distinct().checkpoint()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")) \
        .union(pairs.select("lo", "lo").distinct())


def _digest(pairs: DataFrame) -> tuple:
    """A row count and a checksum that any change of the edges alters."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.hash("lo", "hi").cast("long"))).first())
