"""Jobs that maintain tables: reruns add no copies, bad input lands in quarantine."""

import re
import tempfile

from pyspark.sql import functions as F

from quarry.plans import loads, points
from quarry.sources.tables import append_new, read_table


def test_corpus_load_rerun_and_late_delivery(spark, sf001):
    out = tempfile.mkdtemp(prefix="quarry-corpus-")
    first = loads.load_corpus(spark, sf001, out).count()
    again = loads.load_corpus(spark, sf001, out)
    assert again.count() == first == read_table(spark, sf001, "corpus_lines").select("line_id").distinct().count()
    assert again.groupBy("doc_id").count().filter("count > 1").count() == 0


def test_append_new_keeps_first_copy(spark):
    out = tempfile.mkdtemp(prefix="quarry-append-") + "/t"
    a = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    b = spark.createDataFrame([(2, "b"), (3, "c"), (3, "c")], "k long, v string")
    append_new(a, out, ["k"])
    t = append_new(b, out, ["k"])
    assert sorted((r["k"], r["v"]) for r in t.collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_measurement_load_report(spark, sf001):
    out = tempfile.mkdtemp(prefix="quarry-readings-")
    table, report = loads.load_measurements(spark, sf001, out)
    raw = read_table(spark, sf001, "measurements")
    assert report.rows_in == raw.count()
    n = table.count()
    assert report.rows_out == raw.select("measure_id").distinct().count() == n
    table2, report2 = loads.load_measurements(spark, sf001, out)
    assert table2.count() == n and report2.repeats_dropped == report.repeats_dropped


def test_number_and_point_quarantines(spark, odd):
    out = tempfile.mkdtemp(prefix="quarry-numbers-")
    values = loads.load_number_files(spark, odd, out)
    bad = spark.read.parquet(f"{out}/quarantine")
    lines = [r["line"] or "" for r in read_table(spark, odd, "number_lines").select("line").collect()]
    tokens = [token for line in lines for token in re.split(r"[ \t\r\n]+", line) if token]
    assert values.count() + bad.count() == len(tokens)
    assert bad.filter(F.col("text") == "1,5").count() == tokens.count("1,5")
    assert values.filter(F.isnan("value") | (F.abs("value") == float("inf"))).count() == 0
    pout = tempfile.mkdtemp(prefix="quarry-points-")
    good = loads.load_point_files(spark, odd, pout)
    q = spark.read.parquet(f"{pout}/quarantine")
    assert good.count() + q.count() == read_table(spark, odd, "point_lines").count()
    assert set(r["reason"] for r in q.select("reason").distinct().collect()) <= {"empty", "format", "dim"}


def test_reports_beside_results(spark, sf001):
    out = tempfile.mkdtemp(prefix="quarry-reports-")
    counts = loads.write_corpus_word_count(spark, sf001, out).collect()
    report = spark.read.parquet(f"{out}/report").collect()
    assert [tuple(r) for r in report] == [(sum(r["n"] for r in counts), len(counts))]
    points.coreset_kmedian(spark, sf001, out)
    rounds = {r["round"]: r["seconds"] for r in spark.read.parquet(f"{out}/rounds").collect()}
    assert set(rounds) == {"round1", "round2", "round3"} and min(rounds.values()) > 0


def test_validation_tables(spark, odd):
    out = tempfile.mkdtemp(prefix="quarry-valid-")
    status = loads.validate_points(spark, odd, out)
    valid = spark.read.parquet(f"{out}/valid")
    ok = status.filter("status = 'ok'")
    assert valid.count() == ok.count()
    # Status follows the earliest delivery; scoring jobs use the earliest valid delivery.
    # They differ only for points whose earliest delivery is invalid and a later one valid.
    extra = points.points(spark, odd).select("point_id").subtract(ok.select("point_id"))
    late_fix = status.filter("status <> 'ok'").select("point_id").intersect(extra)
    assert extra.count() == late_fix.count()
    assert ok.select("point_id").subtract(points.points(spark, odd).select("point_id")).count() == 0


def test_measurement_load_reports_repeats(spark, odd, tmp_path):
    table, _ = loads.load_measurements(spark, odd, str(tmp_path))
    rows = read_table(spark, odd, "measurements")
    kept = rows.select("measure_id").distinct().count()
    assert table.count() == kept
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/report").collect()] == [(rows.count(), kept, rows.count() - kept)]
