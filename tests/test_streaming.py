"""Streaming jobs: input arriving in several files over two runs gives the batch answer."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans import loads, points, streams, words
from quarry.sources.tables import read_table
from quarry.session import table_dir
from quarry.streaming import jobs
from quarry.streaming.common import latest_rows
from tests.compare import assert_same_rows, duck_rows, duckdb_over, spark_rows


def _split(spark, root, table, order_col, n_files):
    """Cut ``table`` into n_files slices in ``order_col`` order, to arrive one by one."""
    src = tempfile.mkdtemp(prefix="quarry-stream-src-")
    df = read_table(spark, root, table)
    ranked = df.withColumn("_b", F.ntile(n_files).over(Window.orderBy(order_col)))
    parts = [ranked.filter(F.col("_b") == i + 1).drop("_b") for i in range(n_files)]
    return src, parts


def _arrive(part, src, i):
    part.coalesce(1).write.mode("overwrite").parquet(f"{src}/batch={i:03d}")


CASES = [
    ("corpus_lines", "loaded_at", jobs.run_word_count, words.WORD_COUNT_SQL),
    ("corpus_lines", "loaded_at", jobs.run_hourly_word_count, streams.STREAMING_HOURLY_WORD_COUNT_SQL),
    ("corpus_lines", "loaded_at", jobs.run_new_words_by_day, streams.STREAMING_NEW_WORDS_BY_DAY_SQL),
    ("measurements", "received_at", jobs.run_series_max, streams.STREAMING_SERIES_MAX_SQL),
    ("measurements", "received_at", jobs.run_series_window_stats, streams.STREAMING_SERIES_WINDOW_STATS_SQL),
    ("measurements", "received_at", jobs.run_silent_series, streams.STREAMING_SILENT_SERIES_SQL),
    ("measurements", "received_at", jobs.run_measurement_ingest, loads.MEASUREMENT_LOAD_SQL),
]


@pytest.mark.parametrize("table,order,job,sql", CASES, ids=[c[2].__name__ for c in CASES])
def test_restart_gives_batch_result(spark, sf001, table, order, job, sql):
    src, parts = _split(spark, sf001, table, order, 4)
    out = tempfile.mkdtemp(prefix="quarry-stream-out-")
    for i in range(2):
        _arrive(parts[i], src, i)
    job(spark, f"{src}/*", out, max_files=1)
    for i in range(2, 4):
        _arrive(parts[i], src, i)
    _arrive(parts[1], src, 9)  # the same rows delivered again, later
    result = job(spark, f"{src}/*", out, max_files=1)
    # a rerun with nothing new leaves the result as it is
    again = job(spark, f"{src}/*", out, max_files=1)
    con = duckdb_over(sf001)
    expected = duck_rows(con, sql, result.columns)
    assert_same_rows(spark_rows(result), expected)
    assert_same_rows(spark_rows(again), expected)


@pytest.mark.parametrize("job,sql", [(jobs.run_point_assignment, points.LABELS_WITH_OBSERVATION_SQL),
                                     (jobs.run_daily_objective, points.DAILY_OBJECTIVE_SQL)])
def test_point_streams(spark, sf001, job, sql):
    src, parts = _split(spark, sf001, "points", "ingested_at", 3)
    out = tempfile.mkdtemp(prefix="quarry-stream-out-")
    sets = read_table(spark, sf001, "point_sets")
    centers = points.given_centers(spark, sf001)
    _arrive(parts[0], src, 0)
    job(spark, f"{src}/*", sets, centers, out, max_files=1)
    _arrive(parts[1], src, 1)
    _arrive(parts[2], src, 2)
    result = job(spark, f"{src}/*", sets, centers, out, max_files=1)
    con = duckdb_over(sf001)
    assert_same_rows(spark_rows(result), duck_rows(con, sql, result.columns))


def test_registered_stream_matches_batch(spark, sf001):
    a = spark_rows(streams.streaming_word_count(spark, sf001))
    b = spark_rows(words.corpus_word_counts(spark, sf001))
    assert a == b
    assert os.path.isdir(sf001)


def test_streaming_coreset_stays_bounded_and_keeps_weight(spark, sf001):
    src, parts = _split(spark, sf001, "points", "ingested_at", 4)
    out = tempfile.mkdtemp(prefix="quarry-stream-out-")
    sets = read_table(spark, sf001, "point_sets")
    bound = 2 * 8 * 4
    for i in range(4):
        _arrive(parts[i], src, i)
        cs = jobs.run_coreset_maintenance(spark, f"{src}/*", sets, out, n_parts=4, max_files=1,
                                          max_rows_per_set=bound)
    sizes = {r["set_id"]: r["count"] for r in cs.groupBy("set_id").count().collect()}
    assert max(sizes.values()) <= bound
    weight = {r["set_id"]: r["w"] for r in cs.groupBy("set_id").agg(F.sum("weight").alias("w")).collect()}
    n = {r["set_id"]: r["n"] for r in points.points(spark, sf001).groupBy("set_id").count()
         .withColumnRenamed("count", "n").collect()}
    assert weight == n
    final = jobs.recluster(cs, n_parts=4).collect()
    assert {r["set_id"]: 0 for r in final} == {s: 0 for s in n}
    per_set = {}
    for r in final:
        per_set[r["set_id"]] = per_set.get(r["set_id"], 0) + r["weight"]
    assert per_set == n


def test_valid_delivery_after_an_invalid_one_is_labelled(spark):
    """A made-up point arrives first with a broken vector, then whole, then again."""
    src, out = tempfile.mkdtemp(prefix="quarry-src-"), tempfile.mkdtemp(prefix="quarry-out-")
    schema = "point_id long, set_id int, vec array<double>, observed_at timestamp"
    sets = spark.createDataFrame([(1, 2)], "set_id int, dim int")
    centers = spark.createDataFrame([(1, 0, [0.0, 0.0])], "set_id int, center_id int, center array<double>")
    for vec in ([3.0], [3.0, 4.0], [3.0, 4.0]):
        rows = spark.createDataFrame([(7, 1, vec, None)], schema)
        rows.coalesce(1).write.mode("append").parquet(src)
        labels = jobs.run_point_assignment(spark, src, sets, centers, out)
    assert [(r["point_id"], r["dist"]) for r in labels.collect()] == [(7, 5.0)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_state_folder_depends_on_the_input_only(spark, monkeypatch, tmp_path):
    before = table_dir(spark, "counts", "s3a://bucket/tables/")
    monkeypatch.chdir(tmp_path)
    assert table_dir(spark, "counts", "s3a://bucket/tables") == before
    assert table_dir(spark, "counts", "s3a://bucket/other") != before


def test_latest_rows_of_a_changing_table(spark):
    """Made-up counts of three batches, one of them written again."""
    folder = tempfile.mkdtemp(prefix="quarry-changes-")
    schema = "word string, n long"
    current = lambda: {r["word"]: r["n"] for r in latest_rows(spark, folder, ["word"], schema).collect()}
    assert latest_rows(spark, f"{folder}/none", ["word"], schema).count() == 0
    for batch, rows in ((0, [("a", 1), ("b", 1)]), (1, [("a", 2), ("c", None)]), (1, [("a", 2), ("c", None)]), (2, [("b", 5)])):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/batch={batch}")
    assert current() == {"a": 2, "b": 5, "c": None}
