"""Jobs that parse raw inputs and maintain clean tables.

Each job writes its tables under the folder given as ``out`` (by default a
folder named after the job beneath the session's shared checkpoint folder,
keyed by the input folder) and returns the main table as written.  Bad input
goes to a quarantine table with the reason, never silently away.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_plain_decimal
from quarry.operators import coreset, text
from quarry.plans.numbers import utc_day
from quarry.plans.sql import tokens_sql
from quarry.plans.points import ITERS, K, SEED
from quarry.session import stable, table_dir
from quarry.sources.numbers import number_tokens
from quarry.sources.points import classify_points, parse_point_line, point_line_problem, strict_point_vector, with_set_dim
from quarry.sources.tables import append_new, read_table, write_table

ROWS_PER_PART = 2000

log = logging.getLogger(__name__)


def _out(spark: SparkSession, name: str, root: str, out: str | None) -> str:
    return out or table_dir(spark, name, root)


# ------------------------------------------------------------------ points

def read_points(spark: SparkSession, root: str) -> DataFrame:
    """Every raw point line parsed into a vector (null when a piece fails) and its length."""
    lines = read_table(spark, root, "point_lines")
    vec = parse_point_line("line")
    return lines.select("line_id", "set_id", vec.alias("vec")).withColumn(
        "dim", F.when(F.col("vec").isNotNull(), F.size("vec"))
    )


READ_POINTS_SQL = r"""
WITH p AS (SELECT line_id, set_id, rtrim(line, ' ') AS l FROM point_lines),
     v AS (SELECT line_id, set_id, l,
                  list_transform(string_split(l, ' '), lambda x: CASE
                      WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(x AS DOUBLE)
                      WHEN x = 'NaN' THEN 'NaN'::DOUBLE WHEN x IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE
                      WHEN x = '-Infinity' THEN '-Infinity'::DOUBLE END) AS xs FROM p)
SELECT line_id, set_id,
       CASE WHEN l <> '' AND list_bool_and(list_transform(xs, lambda x: x IS NOT NULL)) THEN xs END AS vec,
       CASE WHEN l <> '' AND list_bool_and(list_transform(xs, lambda x: x IS NOT NULL)) THEN CAST(len(xs) AS INTEGER) END AS dim
FROM v
"""


def _point_lines_checked(spark: SparkSession, root: str) -> DataFrame:
    lines = with_set_dim(read_table(spark, root, "point_lines"), read_table(spark, root, "point_sets"))
    return lines.withColumn("reason", point_line_problem("line", "dim"))


def point_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per raw point file: lines, valid lines and failures by reason."""
    c = _point_lines_checked(spark, root)
    r = F.col("reason")
    return c.groupBy("file_name").agg(
        F.first("set_id").alias("set_id"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(r == "ok", 1)).alias("n_valid"),
        F.count(F.when(r == "empty", 1)).alias("n_empty"),
        F.count(F.when(r == "format", 1)).alias("n_format"),
        F.count(F.when(r == "dim", 1)).alias("n_dim"),
    )


_POINT_REASON_SQL = r"""
WITH p AS (SELECT l.*, s.dim, rtrim(l.line, ' ') AS t FROM point_lines l LEFT JOIN point_sets s USING (set_id))
SELECT *, CASE WHEN t = '' THEN 'empty'
               WHEN list_bool_or(list_transform(string_split(t, ' '), lambda x: NOT coalesce(
                    regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(TRY_CAST(x AS DOUBLE)), false))) THEN 'format'
               WHEN dim IS NULL OR len(string_split(t, ' ')) <> dim THEN 'dim'
               ELSE 'ok' END AS reason
FROM p
"""

POINT_FILE_AUDIT_SQL = f"""
SELECT file_name, any_value(set_id) AS set_id, count(*) AS n_lines,
       count(*) FILTER (WHERE reason = 'ok') AS n_valid, count(*) FILTER (WHERE reason = 'empty') AS n_empty,
       count(*) FILTER (WHERE reason = 'format') AS n_format, count(*) FILTER (WHERE reason = 'dim') AS n_dim
FROM ({_POINT_REASON_SQL}) GROUP BY 1
"""


def load_point_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write valid point lines as a points table partitioned by set, bad lines to quarantine.

    The counts per file go to the table ``report``.  Returns the points table:
    line_id, set_id, file_name, line_no, vec.
    """
    base = _out(spark, "point_file_load", root, out)
    checked = _point_lines_checked(spark, root)  # re-read per output; lines are cheap to re-check
    good = checked.filter(F.col("reason") == "ok").select(
        "line_id", "set_id", "file_name", "line_no", strict_point_vector("line").alias("vec")
    )
    bad = checked.filter(F.col("reason") != "ok").select("line_id", "set_id", "file_name", "line_no", "line", "reason")
    write_table(bad, f"{base}/quarantine")
    table = write_table(good, f"{base}/points", partition_by=["set_id"])
    write_table(point_file_audit(spark, root), f"{base}/report")
    return table.select("line_id", "set_id", "file_name", "line_no", "vec")


def point_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Parse raw point files into a typed point table per set (see :func:`load_point_files`)."""
    return load_point_files(spark, root)


POINT_FILE_LOAD_SQL = f"""
SELECT line_id, set_id, file_name, line_no, list_transform(string_split(t, ' '), lambda x: CAST(x AS DOUBLE)) AS vec
FROM ({_POINT_REASON_SQL}) WHERE reason = 'ok'
"""


def cluster_point_files(spark: SparkSession, root: str, out: str | None = None, k: int = K,
                        rows_per_part: int = ROWS_PER_PART, iters: int = ITERS, seed: int = SEED) -> DataFrame:
    """Check raw point files and cluster each set's points, every line a point of weight 1.

    Bad lines go to quarantine (see :func:`load_point_files`).  The table
    ``clusters`` holds, per set, the points, the objective and the seconds that
    each round took over all sets.
    """
    base = _out(spark, "point_file_kmedian", root, out)
    points = load_point_files(spark, root, base)
    res = coreset.coreset_kmedian_by_worker(points, k, rows_per_part, iters, seed, id_col="line_id")
    report = res.centers.groupBy("set_id").agg(F.sum("n_served").alias("n"), F.first("objective").alias("objective"))
    seconds = {f"{name}_seconds": F.lit(value) for name, value in res.timings.items()}
    write_table(report.withColumns(seconds), f"{base}/clusters")
    return res.centers


def point_file_kmedian(spark: SparkSession, root: str) -> DataFrame:
    """From raw point files to k-median centers per set (see :func:`cluster_point_files`)."""
    return cluster_point_files(spark, root)


def validate_points(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify every point_id; write valid points to a table and the rest to quarantine."""
    base = _out(spark, "point_validation", root, out)
    c = stable(classify_points(read_table(spark, root, "points"), read_table(spark, root, "point_sets")))
    ok = F.col("status") == "ok"
    write_table(c.filter(ok).drop("status"), f"{base}/valid", partition_by=["set_id"])
    write_table(c.filter(~ok), f"{base}/quarantine")
    return c.select("point_id", "set_id", "status", "weight", "copies")


# ----------------------------------------------------------------- numbers

def load_number_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each valid number token as a row of the values table; bad tokens to quarantine.

    A rerun replaces both tables.  Returns the values table.
    """
    base = _out(spark, "number_file_load", root, out)
    toks = number_tokens(read_table(spark, root, "number_lines"), "line", ("line_id", "file_name"))
    # Both outputs re-read the raw lines: cheaper than materialising every token.
    toks = toks.withColumn("value", parse_plain_decimal("token")).withColumn("pos", F.col("pos").cast("int"))
    write_table(toks.filter(F.col("value").isNull()).select("line_id", "pos", F.col("token").alias("text")),
                f"{base}/quarantine")
    return write_table(toks.filter(F.col("value").isNotNull()).select("line_id", "pos", "file_name", "value"),
                       f"{base}/values")


def number_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Parse raw number files into a typed values table (see :func:`load_number_files`)."""
    return load_number_files(spark, root)


_NUMBER_TOKENS_SQL = r"""
WITH l AS (SELECT line_id, file_name, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t FROM number_lines),
     k AS (SELECT line_id, file_name, CASE WHEN t = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(t, '[ \t\r\n]+') END AS ts FROM l)
SELECT line_id, file_name, CAST(generate_subscripts(ts, 1) - 1 AS INTEGER) AS pos, unnest(ts) AS token FROM k
"""

_NUMBER_VALUES_SQL = rf"""
SELECT *, CASE WHEN regexp_full_match(token, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(token AS DOUBLE)) THEN TRY_CAST(token AS DOUBLE) END AS value
FROM ({_NUMBER_TOKENS_SQL})
"""

NUMBER_FILE_LOAD_SQL = f"SELECT line_id, pos, file_name, value FROM ({_NUMBER_VALUES_SQL}) WHERE value IS NOT NULL"

NUMBER_FILE_SUM_OF_SQUARES_SQL = f"""
SELECT count(value) AS n, coalesce(sum(value * value), 0.0) AS sum_sq, count(*) FILTER (WHERE value IS NULL) AS n_bad
FROM ({_NUMBER_VALUES_SQL})
"""

NUMBER_FILE_PROFILE_SQL = f"""
WITH v AS (SELECT value AS x FROM ({_NUMBER_VALUES_SQL}) WHERE value IS NOT NULL),
     s AS (SELECT max(x) AS m, count(*) AS t FROM v)
SELECT x / m AS normalized, count(*) AS n, count(*) / any_value(t) AS probability, any_value(m) AS max_value,
       any_value(t) AS total
FROM v, s WHERE m <> 0 GROUP BY 1
"""

NUMBER_FILE_PROFILE_BY_KIND_SQL = f"""
WITH k AS (SELECT DISTINCT split_part(file_name, '/', 2) AS kind FROM number_lines),
     v AS (SELECT split_part(file_name, '/', 2) AS kind, value FROM ({_NUMBER_VALUES_SQL}))
SELECT k.kind, count(value) AS n, count(*) FILTER (WHERE v.kind IS NOT NULL AND value IS NULL) AS n_bad,
       max(value) AS max_value, coalesce(sum(value * value), 0.0) AS sum_sq,
       count(DISTINCT CASE WHEN value = 0 THEN 0.0 ELSE value END) AS n_distinct
FROM k LEFT JOIN v USING (kind) GROUP BY 1
"""

READ_NUMBERS_SQL = rf"""
SELECT line_id, pos, token,
       CASE WHEN regexp_full_match(token, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(token AS DOUBLE)
            WHEN lower(token) = 'nan' THEN 'NaN'::DOUBLE
            WHEN lower(token) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE
            WHEN lower(token) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE END AS value
FROM ({_NUMBER_TOKENS_SQL})
"""


# ------------------------------------------------------------ measurements

@dataclass
class LoadReport:
    rows_in: int
    rows_out: int

    @property
    def repeats_dropped(self) -> int:
        return self.rows_in - self.rows_out


def load_measurements(spark: SparkSession, root: str, out: str | None = None) -> tuple[DataFrame, LoadReport]:
    """Write one row per reading, partitioned by UTC day of measurement, and the row counts as ``report``.

    Copies of a reading share its measure_id and are dropped.  The table is
    replaced on a rerun, so it never holds a reading twice.
    """
    base = _out(spark, "measurement_load", root, out)
    m = read_table(spark, root, "measurements")
    # Spread by day and id, a task writes few days and a busy day has many writers.
    clean = m.distinct().withColumn("day", utc_day("measured_at"))
    clean = clean.repartition("day", F.pmod(F.xxhash64("measure_id"), F.lit(16)))
    table = write_table(clean, f"{base}/readings", partition_by=["day"])
    report = LoadReport(m.count(), table.count())
    counts = [(report.rows_in, report.rows_out, report.repeats_dropped)]
    write_table(spark.createDataFrame(counts, "rows_in long, rows_out long, repeats_dropped long"), f"{base}/report")
    log.info("readings loaded: %d rows in, %d kept, %d repeats dropped",
             report.rows_in, report.rows_out, report.repeats_dropped)
    return table.select("measure_id", "series", "value", "measured_at", "received_at"), report


def measurement_load(spark: SparkSession, root: str) -> DataFrame:
    """Load readings into a clean table, one row per measure_id."""
    return load_measurements(spark, root)[0]


MEASUREMENT_LOAD_SQL = """
SELECT DISTINCT ON (measure_id) measure_id, series, value, measured_at, received_at FROM measurements
"""


# ------------------------------------------------------------------ corpus

def load_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append new documents (one per line_id) to the documents table.

    A rerun or a late delivery of a line already loaded adds nothing.
    """
    path = f"{_out(spark, 'corpus_load', root, out)}/documents"
    lines = read_table(spark, root, "corpus_lines")
    docs = lines.select(
        F.col("line_id").alias("doc_id"), "file_name", "line_no", "text",
        F.size(text.space_tokens("text")).cast("long").alias("n_tokens"),
    )
    return append_new(docs, path, ["doc_id"])


def corpus_load(spark: SparkSession, root: str) -> DataFrame:
    """Load raw corpus lines into a documents table (see :func:`load_corpus`)."""
    return load_corpus(spark, root)


CORPUS_LOAD_SQL = f"""
SELECT line_id AS doc_id, file_name, line_no, text, CAST(len({tokens_sql('text')}) AS BIGINT) AS n_tokens
FROM (SELECT DISTINCT ON (line_id) * FROM corpus_lines)
"""


def write_corpus_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the corpus word count table, and the token and distinct-word totals as ``report``."""
    from quarry.plans.words import corpus_word_counts

    base = _out(spark, "corpus_word_count", root, out)
    table = write_table(corpus_word_counts(spark, root), f"{base}/word_counts")
    totals = table.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_tokens"), F.count(F.lit(1)).alias("n_words"))
    write_table(totals, f"{base}/report")
    return table


def corpus_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over the whole corpus, written as a table."""
    return write_corpus_word_count(spark, root)
