"""Numeric column statistics: counts, maxima, sums of squares, value distributions.

Global scalars (a maximum, a total) are computed as one-row aggregates and
joined back with a broadcast, so the plan never sends values to the driver.
Per-group scalars are joined back on the group key, broadcast only when the
number of groups is checked to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import normalized_key
from quarry.session import checkpoint_dir


def _with_scalars(df: DataFrame, scalars: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    if not keys:
        return df.crossJoin(F.broadcast(scalars))  # one row by construction
    return df.join(scalars, list(keys))


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n``, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def sum_of_squares(df: DataFrame, col: str, *keys: str) -> DataFrame:
    """``n`` (non-null values) and ``sum_sq`` (0 when there are none)."""
    aggs = [
        F.count(col).alias("n"),
        F.coalesce(F.sum(F.col(col) * F.col(col)), F.lit(0.0)).alias("sum_sq"),
    ]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def column_max(df: DataFrame, col: str, *keys: str) -> DataFrame:
    """Maximum of ``col`` (NaN is greatest, nulls skipped, null if none).

    The maximum is idempotent, so repeated rows need no deduplication.
    """
    agg = F.max(col).alias("max_value")
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def value_counts(df: DataFrame, col: str, *keys: str) -> DataFrame:
    """Occurrences of each exact non-null value: ``value``, ``n``.

    Grouping merges 0.0 with -0.0 and all NaNs into one key.
    """
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(*keys, F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def normalize_by_max(df: DataFrame, col: str, out: str = "normalized") -> DataFrame:
    """Divide ``col`` by the signed global maximum M of ``col``.

    Null when the value or M is null or M is 0.  A negative M reverses the
    order; this is not min-max scaling.
    """
    m = df.agg(F.max(col).alias("_max"))
    joined = df.crossJoin(F.broadcast(m))
    ratio = F.when(F.col("_max") != 0, F.col(col) / F.col("_max"))
    return joined.withColumn(out, ratio).drop("_max")


def value_probabilities(df: DataFrame, col: str, *keys: str, normalize: bool = True) -> DataFrame:
    """Empirical probability of each (max-normalised) value within its group.

    Returns ``keys..., normalized, n, probability, max_value, total``.  A group
    whose maximum is 0, or that has no values, gives no rows.
    """
    vals = df.filter(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    stats = vals.groupBy(*keys).agg(F.max(col).alias("max_value"), F.sum("_n").alias("total"))
    stats = stats.filter((F.col("total") > 0) & (F.col("max_value") != 0))
    joined = _with_scalars(vals, stats, keys)
    v = F.col(col) / F.col("max_value") if normalize else F.col(col)
    counted = joined.groupBy(*keys, v.alias("normalized"), "max_value", "total").agg(F.sum("_n").alias("n"))
    return counted.select(
        *keys, "normalized", "n", (F.col("n") / F.col("total")).alias("probability"),
        "max_value", "total",
    )


def sum_sq_of(x: Column) -> Column:
    """Sum of squares aggregate that is 0 over no values."""
    return F.coalesce(F.sum(x * x), F.lit(0.0))


def numeric_profile(df: DataFrame, col: str, *keys: str) -> DataFrame:
    """Per group: ``n`` rows, ``n_null``, ``max_value``, ``sum_sq``, ``n_distinct``.

    ``sum_sq`` is over non-null values (NaN if any is NaN); ``n_distinct``
    counts non-null values with one zero and one NaN.
    """
    v = F.col(col)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
        F.max(v).alias("max_value"),
        sum_sq_of(v).alias("sum_sq"),
        F.count_distinct(normalized_key(v)).alias("n_distinct"),
    ]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def distribution_shift(values: DataFrame, value_col: str, recent: Column, key: str) -> DataFrame:
    """How far the distribution of ``recent`` rows has moved from that of the earlier ones, per ``key``.

    ``shift`` is the largest difference, over all numbers v, between the two
    groups' shares of values that are at most v (the Kolmogorov-Smirnov
    distance); null where a group is empty.  ``values`` holds finite numbers.

    Distinct values are sorted over the cluster in slices.  Running counts
    start within a slice and then add the slices before it, so no task needs
    to hold a whole series.  Returns key, n_earlier, n_recent and shift.
    """
    counts = values.groupBy(key, normalized_key(value_col).alias("_v")).agg(
        F.count(F.when(~recent, 1)).alias("_old"), F.count(F.when(recent, 1)).alias("_new")
    )
    checkpoint_dir(values.sparkSession)
    # Written once, a slice keeps its number even if executors are lost.
    counts = counts.repartitionByRange(key, "_v").withColumn("_slice", F.spark_partition_id()).checkpoint()

    slices = counts.groupBy(key, "_slice").agg(F.sum("_old").alias("_a"), F.sum("_new").alias("_b"))
    series = Window.partitionBy(key)
    before = series.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        key, "_slice",
        F.sum("_a").over(series).alias("n_earlier"), F.sum("_b").over(series).alias("n_recent"),
        F.coalesce(F.sum("_a").over(before), F.lit(0)).alias("_a"), F.coalesce(F.sum("_b").over(before), F.lit(0)).alias("_b"),
    )
    upto = Window.partitionBy(key, "_slice").orderBy("_v")
    old, new = F.col("_a") + F.sum("_old").over(upto), F.col("_b") + F.sum("_new").over(upto)
    gap = F.abs(F.try_divide(old, "n_earlier") - F.try_divide(new, "n_recent"))
    gaps = counts.join(slices, [key, "_slice"]).select(key, "n_earlier", "n_recent", gap.alias("_gap"))
    return gaps.groupBy(key, "n_earlier", "n_recent").agg(F.max("_gap").alias("shift"))
