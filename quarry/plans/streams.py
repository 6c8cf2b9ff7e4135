"""Streaming jobs over a folder of tables: each table is read as a file stream.

The checkpoint and result of every job live under the session's shared
checkpoint folder, keyed by job and input, so calling a job again resumes
from its checkpoint and neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.points import given_centers
from quarry.session import table_dir
from quarry.sources.tables import read_table, table_path
from quarry.streaming import jobs


def _out(spark: SparkSession, name: str, root: str) -> str:
    return table_dir(spark, name, root)


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Corpus word counts kept current as corpus lines arrive."""
    return jobs.run_word_count(spark, table_path(root, "corpus_lines"), _out(spark, "streaming_word_count", root))


def streaming_hourly_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per hour of arrival."""
    return jobs.run_hourly_word_count(spark, table_path(root, "corpus_lines"),
                                      _out(spark, "streaming_hourly_word_count", root))


def streaming_new_words_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Words first seen each day, and words seen each day."""
    return jobs.run_new_words_by_day(spark, table_path(root, "corpus_lines"),
                                     _out(spark, "streaming_new_words_by_day", root))


def streaming_series_max(spark: SparkSession, root: str) -> DataFrame:
    """Running maximum of each series."""
    return jobs.run_series_max(spark, table_path(root, "measurements"), _out(spark, "streaming_series_max", root))


def streaming_series_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute statistics per series by measurement time."""
    return jobs.run_series_window_stats(spark, table_path(root, "measurements"),
                                        _out(spark, "streaming_series_window_stats", root))


def streaming_silent_series(spark: SparkSession, root: str) -> DataFrame:
    """Spans of more than an hour in which a series had no reading."""
    return jobs.run_silent_series(spark, table_path(root, "measurements"), _out(spark, "streaming_silent_series", root))


def streaming_measurement_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Readings appended once each to a clean table."""
    return jobs.run_measurement_ingest(spark, table_path(root, "measurements"),
                                       _out(spark, "streaming_measurement_ingest", root))


def streaming_point_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Arriving valid points labelled with their nearest given center."""
    return jobs.run_point_assignment(spark, table_path(root, "points"), read_table(spark, root, "point_sets"),
                                     given_centers(spark, root), _out(spark, "streaming_point_assignment", root))


def streaming_daily_objective(spark: SparkSession, root: str) -> DataFrame:
    """Per set and observation day, the mean distance to the given centers."""
    return jobs.run_daily_objective(spark, table_path(root, "points"), read_table(spark, root, "point_sets"),
                                    given_centers(spark, root), _out(spark, "streaming_daily_objective", root))


def streaming_coreset_kmedian(spark: SparkSession, root: str) -> DataFrame:
    """Maintain a per-set coreset as points arrive, then re-cluster it into 8 centers."""
    cs = jobs.run_coreset_maintenance(spark, table_path(root, "points"), read_table(spark, root, "point_sets"),
                                      _out(spark, "streaming_coreset_kmedian", root))
    return jobs.recluster(cs).select("set_id", "center_id", "center", "weight")


# Final results, stated in SQL over the whole table.

_CORPUS_TOKENS = (
    "(SELECT loaded_at, unnest(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(text, ' '), ' ') END) AS word FROM (SELECT DISTINCT ON (line_id) * FROM corpus_lines))"
)

STREAMING_HOURLY_WORD_COUNT_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, loaded_at) AS window_start, word, count(*) AS n FROM {_CORPUS_TOKENS} GROUP BY 1, 2
"""

STREAMING_NEW_WORDS_BY_DAY_SQL = f"""
WITH p AS (SELECT DISTINCT word, CAST(timezone('UTC', loaded_at) AS DATE) AS day FROM {_CORPUS_TOKENS}),
     f AS (SELECT word, min(day) AS day FROM p GROUP BY 1),
     n AS (SELECT day, count(*) AS n_new FROM f GROUP BY 1),
     s AS (SELECT day, count(*) AS n_seen FROM p GROUP BY 1)
SELECT n.day, n_new, n_seen FROM n LEFT JOIN s USING (day)
"""

STREAMING_SERIES_MAX_SQL = """
SELECT series, max(value) AS max_value, count(*) AS n, max(received_at) AS last_received
FROM (SELECT DISTINCT ON (measure_id) * FROM measurements) WHERE value IS NOT NULL GROUP BY 1
"""

STREAMING_SERIES_WINDOW_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (measure_id) series, measured_at,
                  CASE WHEN NOT isnan(value) AND NOT isinf(value) THEN value END AS v FROM measurements)
SELECT series, time_bucket(INTERVAL 10 MINUTE, measured_at) AS window_start, count(*) AS n, count(v) AS n_finite,
       max(v) AS max_value, coalesce(sum(v * v), 0.0) AS sum_sq
FROM r GROUP BY 1, 2
"""

STREAMING_SILENT_SERIES_SQL = """
WITH r AS (SELECT series, measured_at AS silent_from,
                  lead(measured_at) OVER (PARTITION BY series ORDER BY measured_at) AS silent_until,
                  max(measured_at) OVER () AS latest FROM measurements),
     s AS (SELECT *, epoch_us(coalesce(silent_until, latest)) - epoch_us(silent_from) AS micros FROM r)
SELECT series, silent_from, silent_until, micros / 1e6 AS seconds FROM s WHERE micros > 3600000000
"""
