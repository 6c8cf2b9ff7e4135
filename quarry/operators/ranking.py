"""Exact ranks in groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

# Steps per power of two in which scores are counted.
STEPS = 256


def numbered(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``place``, from 0 by ``order`` within the group, and ``size``, the group's number of rows.

    Sorts over the cluster in slices and counts within each, so a group of any
    size is spread.  Keys must not be null.  Equal rows are numbered in any order.
    """
    checkpoint_dir(rows.sparkSession)
    # Written once, a row keeps its slice even if executors are lost; the row's number splits equal rows.
    rows = rows.withColumn("_tie", F.monotonically_increasing_id()).checkpoint()
    rows = rows.repartitionByRange(*keys, *order, "_tie").withColumn("_slice", F.spark_partition_id()).checkpoint()
    slices = rows.groupBy(*keys, "_slice").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = slices.select(*keys, "_slice", (F.sum("_n").over(upto) - F.col("_n")).alias("_before"), F.sum("_n").over(whole).alias("size"))
    within = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order, "_tie"))
    placed = rows.withColumn("_within", within).join(slices, [*keys, "_slice"])
    return placed.withColumn("place", F.col("_before") + F.col("_within") - 1).drop("_tie", "_slice", "_before", "_within")


def largest(rows: DataFrame, keys: Sequence[str], score: str, tie: str, want: Column) -> DataFrame:
    """Of each group the ``want`` rows of largest ``score``, ties to the smallest ``tie``, with their ``place`` from 0.

    ``want`` may use ``n``, the group's number of rows.  Scores are finite and not
    negative.  Rows are first counted by the size of their score, so that only
    those near the wanted ones are moved and sorted.  ``rows`` is read twice.
    """
    bucket = F.coalesce(F.floor(F.log2(score) * STEPS).cast("int"), F.lit(-(1 << 30)))
    counts = rows.groupBy(*keys, bucket.alias("_bucket")).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    above = group.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, "_bucket", F.sum("_n").over(group).alias("n"), F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"))
    counts = counts.withColumn("_want", want).where("_above < _want")
    cuts = counts.groupBy(*keys).agg(F.min("_bucket").alias("_cut"), F.first("_want").alias("_want"))
    near = rows.join(cuts, list(keys)).where(bucket >= F.col("_cut")).drop("_cut").withColumn("_down", -F.col(score))
    return numbered(near, keys, ["_down", tie]).where("place < _want").drop("_down", "_want", "size")


def medians(rows: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """The exact median of ``value`` per group: the middle one, or the mean of the two in the middle."""
    placed = numbered(rows.select(*keys, value), keys, [value])
    middle = F.expr("place between (size - 1) div 2 and size div 2")
    return placed.where(middle).groupBy(*keys).agg(F.avg(value).alias(out))
