"""Numeric profiling jobs over order lines, events, readings and number files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import is_finite, parse_number_token, parse_plain_decimal
from quarry.operators import numeric, ranking, sketches
from quarry.sources.numbers import number_tokens
from quarry.sources.tables import read_table

RECENT_SINCE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings with repeated deliveries removed.

    Copies of a reading are exact, so whole-row ``distinct`` (a hash
    aggregate) removes them without sorting.
    """
    return read_table(spark, root, "measurements").distinct()


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


# ---------------------------------------------------------------- order lines

def sum_of_squares(spark: SparkSession, root: str) -> DataFrame:
    """Sum of squared quantities over all order lines (repeats count)."""
    return numeric.sum_of_squares(read_table(spark, root, "lineitem"), "l_quantity")


SUM_OF_SQUARES_SQL = """
SELECT count(l_quantity) AS n, coalesce(sum(l_quantity * l_quantity), 0.0) AS sum_sq FROM lineitem
"""


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each exact quantity value over all order lines."""
    return numeric.value_counts(read_table(spark, root, "lineitem"), "l_quantity")


VALUE_COUNTS_SQL = """
SELECT l_quantity AS value, count(*) AS n FROM lineitem WHERE l_quantity IS NOT NULL GROUP BY 1
"""


def value_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Empirical probability of each max-normalised quantity value."""
    out = numeric.value_probabilities(read_table(spark, root, "lineitem"), "l_quantity")
    return out.select("normalized", "n", "probability")


VALUE_PROBABILITIES_SQL = """
WITH v AS (SELECT l_quantity AS x FROM lineitem WHERE l_quantity IS NOT NULL),
     s AS (SELECT max(x) AS m, count(*) AS t FROM v)
SELECT x / m AS normalized, count(*) AS n, count(*) / any_value(t) AS probability
FROM v, s WHERE m <> 0 GROUP BY 1
"""


# --------------------------------------------------------------------- events

def normalize_by_max(spark: SparkSession, root: str) -> DataFrame:
    """Every event value divided by the signed maximum of all event values."""
    events = read_table(spark, root, "events").select("event_id", "value")
    return numeric.normalize_by_max(events, "value")


NORMALIZE_BY_MAX_SQL = """
WITH m AS (SELECT max(value) AS m FROM events)
SELECT event_id, value, CASE WHEN m <> 0 THEN value / m END AS normalized FROM events, m
"""


# ------------------------------------------------------------------- readings

def column_max(spark: SparkSession, root: str) -> DataFrame:
    """Maximum reading of each series; repeats need no removal for a maximum."""
    return numeric.column_max(read_table(spark, root, "measurements"), "value", "series")


COLUMN_MAX_SQL = "SELECT series, max(value) AS max_value FROM measurements GROUP BY 1"


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Readings per series: raw rows, distinct readings, distinct readings with a value.

    The first aggregate is keyed by (series, measure_id), a near-unique key,
    so a hot series spreads evenly before its per-series totals are summed.
    """
    m = read_table(spark, root, "measurements")
    per_reading = m.groupBy("series", "measure_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("value").isNotNull().cast("int")).alias("has_value")
    )
    return per_reading.groupBy("series").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n"), F.sum("has_value").cast("long").alias("n_values")
    )


ROW_COUNT_SQL = """
SELECT series, count(*) AS n_rows, count(DISTINCT measure_id) AS n,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN measure_id END) AS n_values
FROM measurements GROUP BY 1
"""


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per series: readings, nulls, maximum, sum of squares and distinct values."""
    return numeric.numeric_profile(_readings(spark, root), "value", "series")


SERIES_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (measure_id) * FROM measurements)
SELECT series, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS n_null, max(value) AS max_value,
       coalesce(sum(value * value), 0.0) AS sum_sq,
       count(DISTINCT CASE WHEN value = 0 THEN 0.0 ELSE value END) AS n_distinct
FROM r GROUP BY 1
"""


def series_value_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Per series, the empirical probability of each value over the series maximum."""
    finite = _readings(spark, root).filter(is_finite("value"))
    out = numeric.value_probabilities(finite, "value", "series")
    return out.select("series", "normalized", "n", "probability")


SERIES_VALUE_PROBABILITIES_SQL = """
WITH r AS (SELECT DISTINCT ON (measure_id) series, value FROM measurements
           WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
     s AS (SELECT series, max(value) AS m, count(*) AS t FROM r GROUP BY 1)
SELECT series, value / m AS normalized, count(*) AS n, count(*) / any_value(t) AS probability
FROM r JOIN s USING (series) WHERE m <> 0 GROUP BY 1, 2
"""


def measurement_daily_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per series and UTC day of measurement: readings, finite readings, max, sum of squares."""
    r = _readings(spark, root)
    fin = F.when(is_finite("value"), F.col("value"))
    return r.groupBy("series", utc_day("measured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(fin).alias("n_finite"),
        F.max(fin).alias("max_value"),
        numeric.sum_sq_of(fin).alias("sum_sq"),
    )


MEASUREMENT_DAILY_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (measure_id) series, measured_at,
                  CASE WHEN NOT isnan(value) AND NOT isinf(value) THEN value END AS v
           FROM measurements)
SELECT series, CAST(timezone('UTC', measured_at) AS DATE) AS day, count(*) AS n, count(v) AS n_finite,
       max(v) AS max_value, coalesce(sum(v * v), 0.0) AS sum_sq
FROM r GROUP BY 1, 2
"""


def approx_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the distinct values of each series (one pass)."""
    m = read_table(spark, root, "measurements")
    return sketches.approx_distinct(m, "value", "series", rsd=0.01)


def approx_series_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each series' finite readings."""
    r = _readings(spark, root).filter(is_finite("value"))
    q = sketches.approx_quantiles(r, "value", [0.5, 0.9, 0.99], "series")
    return q.select("series", "n", F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99"))


def series_distribution_shift(spark: SparkSession, root: str, since: dt.datetime = RECENT_SINCE) -> DataFrame:
    """Per series, how far the values measured from ``since`` on have moved from the earlier ones."""
    finite = _readings(spark, root).filter(is_finite("value"))
    return numeric.distribution_shift(finite, "value", F.col("measured_at") >= F.lit(since), "series")


SERIES_DISTRIBUTION_SHIFT_SQL = """
WITH r AS (SELECT DISTINCT ON (measure_id) series, CASE WHEN value = 0 THEN 0.0 ELSE value END AS v,
                  measured_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AS recent
           FROM measurements WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
     c AS (SELECT series, count(*) FILTER (NOT recent) OVER s AS n_earlier, count(*) FILTER (recent) OVER s AS n_recent,
                  count(*) FILTER (NOT recent) OVER u AS a, count(*) FILTER (recent) OVER u AS b
           FROM r WINDOW s AS (PARTITION BY series), u AS (PARTITION BY series ORDER BY v))
SELECT series, n_earlier, n_recent, max(abs(a / nullif(n_earlier, 0) - b / nullif(n_recent, 0))) AS shift
FROM c GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------- number files

def _number_tokens(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "number_lines")
    return number_tokens(lines, "line", ("line_id", "file_name"))


def read_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every white-space separated token with its value (NaN and infinities accepted)."""
    toks = _number_tokens(spark, root)
    return toks.select("line_id", F.col("pos").cast("int"), "token", parse_number_token("token").alias("value"))


def numbers_and_bad_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the number files with ``value`` set only for plain finite decimals."""
    toks = _number_tokens(spark, root)
    return toks.withColumn("value", parse_plain_decimal("token"))


def number_file_sum_of_squares(spark: SparkSession, root: str) -> DataFrame:
    """Count and sum of squares of the valid numbers, and the count of bad tokens."""
    t = numbers_and_bad_tokens(spark, root)
    return t.agg(
        F.count("value").alias("n"),
        numeric.sum_sq_of(F.col("value")).alias("sum_sq"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_bad"),
    )


def number_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of the max-normalised valid numbers of the number files.

    Parses every line into the values table, with bad tokens set aside in a
    quarantine (line_id, pos, text), then profiles the values; every row
    reports the count (``total``) and the maximum (``max_value``).
    """
    from quarry.plans.loads import load_number_files
    from quarry.session import table_dir

    vals = load_number_files(spark, root, table_dir(spark, "number_file_profile", root))
    return numeric.value_probabilities(vals, "value")


def number_file_profile_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Per kind of number file (second path element): count, bad tokens, max, sum of squares, distinct."""
    t = numbers_and_bad_tokens(spark, root).withColumn("kind", F.split("file_name", "/").getItem(1))
    v = F.col("value")
    kinds = read_table(spark, root, "number_lines").select(F.split("file_name", "/").getItem(1).alias("kind")).distinct()
    prof = t.groupBy("kind").agg(
        F.count(v).alias("n"),
        F.count(F.when(v.isNull(), 1)).alias("n_bad"),
        F.max(v).alias("max_value"),
        numeric.sum_sq_of(v).alias("sum_sq"),
        F.count_distinct(F.when(v == 0, F.lit(0.0)).otherwise(v)).alias("n_distinct"),
    )
    return kinds.join(prof, "kind", "left").select(
        "kind",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_bad", F.lit(0)).cast("long").alias("n_bad"),
        "max_value",
        F.coalesce("sum_sq", F.lit(0.0)).alias("sum_sq"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
    )


def unusual_readings(spark: SparkSession, root: str, limit: float = 6.0) -> DataFrame:
    """Readings far outside the usual range of their series.

    The score is a value's distance from the series' median, in units of the median
    such distance; above ``limit`` a reading is reported.  Where that unit is 0,
    all values but the median are, without a score.
    """
    r = _readings(spark, root).filter(is_finite("value")).select("measure_id", "series", "value").checkpoint()
    middle = ranking.medians(r, ["series"], "value", "median")
    away = r.join(middle, "series").withColumn("_away", F.abs(F.col("value") - F.col("median"))).checkpoint()
    usual = ranking.medians(away, ["series"], "_away", "mad")
    score = F.round(F.try_divide("_away", "mad"), 6)
    found = away.join(usual, "series").withColumn("score", score)
    found = found.where((F.col("score") > limit) | ((F.col("mad") == 0) & (F.col("_away") > 0)))
    return found.select("measure_id", "series", "value", "median", "mad", "score")


UNUSUAL_READINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (measure_id) measure_id, series, value FROM measurements
           WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
     m AS (SELECT *, median(value) OVER (PARTITION BY series) AS median FROM r),
     d AS (SELECT *, median(abs(value - median)) OVER (PARTITION BY series) AS mad FROM m)
SELECT measure_id, series, value, median, mad, CASE WHEN mad > 0 THEN round(abs(value - median) / mad, 6) END AS score
FROM d WHERE CASE WHEN mad > 0 THEN round(abs(value - median) / mad, 6) > 6 ELSE value <> median END
"""
