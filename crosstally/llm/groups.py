"""Connected groups of linked things, without ever holding one group in a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm.common import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id of its group, for every end of ``links`` (columns ``a`` and ``b``).

    Alternating star contractions: every node hands its larger neighbours to the smallest node it knows, then its
    smaller ones, until each group is one star. The number of rounds grows with the logarithm of a group's diameter.
    Each round only takes minima and joins on single nodes, so a node with very many links is split like any hot key.
    Links from a node to itself, repeated links and null ends change nothing.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = stored(edges, "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = stored(small.select("e.u", F.col("e.m").alias("v")).where("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("root")).unionByName(roots.select("id", F.col("id").alias("root")))
