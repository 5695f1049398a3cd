"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: rows ``(node, root)``.

    ``links`` has two columns of node ids; direction, repeats, loops and links
    with a null end do not matter.  No links give no rows.  Each round hangs every node's larger neighbours, then its smaller
    ones, under the smallest of them, until only stars are left.  That takes a
    number of rounds that grows with the logarithm of the longest chain.  Each
    round is written out, so its work is never repeated.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = saved(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before, state = None, _fingerprint(stars)
    while state != before:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.join(least, "node").where("root > node").selectExpr("root AS node", "least AS root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root > least").selectExpr("root AS node", "least AS root")
        stars = saved(smaller.union(least).distinct())
        before, state = state, _fingerprint(stars)
    return stars


def _fingerprint(stars: DataFrame) -> tuple:
    """Changes whenever the links do."""
    mixed = F.xxhash64("node", "root")
    return tuple(stars.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftrightunsigned(mixed, 32))).first())
