"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _toward_smallest(links: DataFrame, reach: DataFrame) -> DataFrame:
    """Join every link ``(node, other)`` with the smallest node that ``node`` reaches."""
    return links.join(reach, "node")


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node, as ``node, component``.

    ``links`` has two long columns ``a`` and ``b``, in any order and with repeats; links of
    a node with itself are ignored. Alternates large-star and small-star steps (Kiveris and
    others), which turn each component into a star around its smallest node in a number of
    steps that grows with the logarithm of its size. Each step is two aggregates and joins,
    so a node with very many links is never gathered in one task. No links give no rows.
    """
    star = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    before = None
    while True:
        both = star.unionByName(star.select(F.col("other").alias("node"), F.col("node").alias("other")))
        reach = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("least"))
        large = _toward_smallest(both, reach).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        reach = large.groupBy("node").agg(F.min("other").alias("least"))
        small = _toward_smallest(large, reach).select(
            F.explode(F.array(F.struct("node", F.col("least").alias("other")), F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("link")
        ).select("link.*").where("node <> other").distinct()
        star = stored(small, "links")
        now = star.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other")), F.sum(F.col("other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    own = star.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return star.select("node", F.col("other").alias("component")).unionByName(own)
