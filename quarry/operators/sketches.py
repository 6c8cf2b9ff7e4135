"""One-pass, bounded-memory summaries: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import normalized_key


def approx_distinct(df: DataFrame, col: str, *keys: str, rsd: float = 0.01, out: str = "n_distinct_est") -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values of ``col`` per group.

    Doubles are canonicalised first (one zero, one NaN) so that equal values
    hash alike.  The estimate is independent of row order and of repeats.
    """
    c = F.col(col)
    key = normalized_key(c) if dict(df.dtypes)[col] in ("double", "float") else c
    agg = F.approx_count_distinct(key, rsd).cast("long").alias(out)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


# Summaries of tasks meet in this many places before the last merge, so no merge takes in more than a share of them.
MERGES = 1024


def with_merge(df: DataFrame) -> DataFrame:
    """Add ``_merge``, the place where the summary of a row's task meets those of other tasks."""
    return df.withColumn("_merge", F.pmod(F.spark_partition_id(), F.lit(MERGES)))


# Ranks asked of the quantile summary, in thousandths.
GRID = 1000


def approx_quantiles(df: DataFrame, col: str, probs: list[float], *keys: str, accuracy: int = 4000) -> DataFrame:
    """Exact count ``n`` and quantiles ``q0..`` of the doubles ``col`` per group, with rank error at most 1%.

    KLL summaries of the tasks are merged in two steps.  They are exact for up to
    ``accuracy`` values and err by about 0.1% of the ranks beyond.  One summary per
    group answers a grid of ranks; a quantile takes the grid entry nearest to the
    middle of its rank round(q * n), so the same rule holds for groups of any size.
    """
    parts = with_merge(df).groupBy(*keys, "_merge").agg(
        F.count(F.lit(1)).alias("_n"), F.kll_sketch_agg_double(col, accuracy).alias("_sketch")
    )
    whole = parts.groupBy(*keys).agg(F.sum("_n").alias("n"), F.kll_merge_agg_double("_sketch", accuracy).alias("_sketch"))
    grid = F.array(*[F.lit(i / GRID) for i in range(GRID + 1)])
    summary = whole.select(*keys, "n", F.kll_sketch_get_quantile_double("_sketch", grid).alias("_grid"))
    rank = lambda q: F.greatest(F.round(F.lit(q) * F.col("n")), F.lit(1.0))
    at = lambda q: F.round(F.lit(GRID) * (rank(q) - 0.5) / F.col("n")).cast("int")
    return summary.select(*keys, "n", *[F.get("_grid", at(q)).alias(f"q{i}") for i, q in enumerate(probs)])


def heavy_hitters(tokens: DataFrame, support: float = 0.001, tolerance: float = 0.0005, word_col: str = "word") -> DataFrame:
    """Words making up at least ``support`` of all tokens, with estimated counts.

    One pass with a frequent-items sketch per task, merged in two steps.  Its
    counts never fall below the true ones and exceed them by at most
    ``tolerance`` of all tokens, so no frequent word is missed and none below
    (support - tolerance) is reported.
    """
    if not 0 < tolerance < support:
        raise ValueError("need 0 < tolerance < support")
    # The sketch errs by up to 3.5 / items of all tokens.
    items = math.ceil(4 / tolerance)
    most = math.ceil(1 / (support - tolerance))
    parts = with_merge(tokens).groupBy("_merge").agg(
        F.count(word_col).alias("_n"), F.expr(f"approx_top_k_accumulate(`{word_col}`, {items})").alias("_sketch")
    )
    whole = parts.agg(F.sum("_n").alias("_t"), F.expr(f"approx_top_k_combine(_sketch, {items})").alias("_sketch"))
    found = whole.where("_t > 0").select("_t", F.inline(F.expr(f"approx_top_k_estimate(_sketch, {most})")).alias("word", "n_est"))
    return found.filter(F.col("n_est") >= F.lit(support) * F.col("_t")).select("word", F.col("n_est").cast("long"))


# HyperLogLog sketches with 2^14 registers: a standard error of 0.8%.
REGISTERS = 14


def day_sketches(words: DataFrame, day_col: str, word_col: str) -> DataFrame:
    """One mergeable summary per day of the distinct words seen: day, sketch."""
    return words.groupBy(F.col(day_col).alias("day")).agg(F.hll_sketch_agg(word_col, REGISTERS).alias("sketch"))


def rolling_distinct(sketches: DataFrame, periods: dict[str, int]) -> DataFrame:
    """Estimated distinct words per day over the periods (column: days, up to and with that day).

    Counts calendar days, with or without a sketch; each day of ``sketches`` has a row.
    """
    back = F.explode(F.sequence(F.lit(0), F.lit(max(periods.values()) - 1))).alias("back")
    spread = sketches.select("day", "sketch", back).select(F.date_add("day", F.col("back")).alias("day"), "back", "sketch")
    within = lambda days: F.hll_union_agg(F.when(F.col("back") < days, F.col("sketch")))
    counts = [F.hll_sketch_estimate(within(days)).alias(name) for name, days in periods.items()]
    return spread.join(sketches.select("day"), "day", "left_semi").groupBy("day").agg(*counts)
