"""Text readers round-trip the tables they were written from."""

import os
import tempfile

from pyspark.sql import functions as F

from quarry.functions.vectors import vector_problem
from quarry.plans import points as plans
from quarry.sources import read_documents, read_points
from quarry.sources.tables import read_table


def _fmt(v: float) -> str:
    return repr(float(v))


def test_points_round_trip(spark, sf001):
    pts = plans.points(spark, sf001).select("vec").collect()
    folder = tempfile.mkdtemp(prefix="quarry-points-text-")
    with open(os.path.join(folder, "points.txt"), "w") as f:
        for r in pts:
            f.write(" ".join(_fmt(x) for x in r["vec"]) + "\n")
    back = read_points(spark, folder)
    assert back.filter(vector_problem("vec", F.size("vec")) != "ok").count() == 0
    assert sorted(tuple(r["vec"]) for r in back.collect()) == sorted(tuple(r["vec"]) for r in pts)


def test_point_line_failures(spark):
    folder = tempfile.mkdtemp(prefix="quarry-points-bad-")
    with open(os.path.join(folder, "p.txt"), "w") as f:
        f.write("1 2\n1  2\n 1 2\n1\t2\nnan 1\n-Infinity 1\n1 2 \n\n")
    vecs = [r["vec"] for r in read_points(spark, folder).orderBy("id").collect()]
    assert vecs[0] == [1.0, 2.0] and vecs[1] is None and vecs[2] is None and vecs[3] is None
    assert vecs[4] is None and vecs[5] == [float("-inf"), 1.0] and vecs[6] == [1.0, 2.0] and vecs[7] is None


def test_documents_round_trip(spark, sf001):
    lines = read_table(spark, sf001, "corpus_lines").select("text").distinct()
    # one document per line: texts holding a line break would become several documents
    texts = [r["text"] for r in lines.filter(~F.col("text").rlike("[\r\n]")).collect()]
    folder = tempfile.mkdtemp(prefix="quarry-docs-text-")
    with open(os.path.join(folder, "docs.txt"), "w", encoding="utf-8", newline="\n") as f:
        for t in texts:
            f.write(t + "\n")
    back = read_documents(spark, folder)
    assert sorted(r["text"] for r in back.collect()) == sorted(texts)
    assert back.select("doc_id").distinct().count() == len(texts)
