"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import unbroadcast
from quarry.session import written

# A node's links are dealt over this many slots, one bit of a long each.
SLOTS = 64


def with_least(links: DataFrame) -> DataFrame:
    """Add to each link (u, v) ``m``, the smallest v among all links of u.

    The links of a node are joined slot by slot, so those of a node that most
    links share are spread over several tasks.  A node has a row only for the
    slots in which it has links.
    """
    links = links.withColumn("slot", F.pmod(F.xxhash64("v"), F.lit(SLOTS)).cast("int"))
    used = F.bit_or(F.expr("shiftleft(1L, slot)"))
    least = links.groupBy("u").agg(F.min("v").alias("m"), used.alias("used"))
    slots = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda slot: F.getbit("used", slot) == 1)
    least = least.select("u", "m", F.explode(slots).alias("slot"))
    return links.join(unbroadcast(least), ["u", "slot"]).select("u", "v", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (a, b) with the smallest node of its component.

    Alternates the large-star and small-star steps of Kiveris et al.: each node
    hands its neighbours over to its smallest one, until every component is a
    star around its smallest node.  Steps are aggregates by node and joins
    by node and slot, written out so that neither plans nor recomputation
    grow.  Returns (node, component); nodes without links are absent.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = written(edges.distinct())
    directions = F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
    mark = None
    while True:
        both = edges.select(F.inline(directions))
        # Large star: larger neighbours move to the smallest node around, or to the node itself.
        large = with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        # Small star: smaller neighbours and the node itself move there, too.
        moved = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
        edges = written(with_least(large).select(moved.alias("u"), F.col("m").alias("v")).distinct())
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if row == mark:
            break
        mark = row
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
