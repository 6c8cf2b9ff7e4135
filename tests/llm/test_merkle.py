"""The Merkle manifest against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quarry.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def top(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout, levels", [(2, 1), (3, 2), (16, 3)])
def test_every_proof_leads_to_the_root(spark, fanout, levels):
    """Sources of uneven size, among them null, an empty name and one with a single row."""
    sizes = {"a": 71, None: 9, "": 5, "é": 1, "b": 16, "Z": 27}
    rows = [(i, source, digest(str((source, i))), "x") for source, size in sizes.items() for i in range(size)]
    rows += [rows[3], (None, "b", digest("no id"), None)]  # a repeated row and one without an id
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, Root string").repartition(5)
    proven = merkle.prove(leaves, fanout, levels).withColumn("folded", merkle.fold("leaf", "proof")).collect()
    in_order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    subroots = {source: top([r[2] for r in in_order if r[1] == source], fanout) for source in sizes}
    root = top([subroots[s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))], fanout)
    assert sorted(r["leaf"] for r in proven) == sorted(r[2] for r in rows)
    assert {(r["source"], r["subroot"], r["root"], r["folded"]) for r in proven} == {(s, subroots[s], root, root) for s in sizes}


def test_altered_rows_fail(spark):
    docs = spark.createDataFrame([(1, "One"), (2, None), (3, ""), (4, "four")], "doc_id long, text string")
    leaves = docs.select(
        "doc_id", F.lit("s").alias("source"), merkle.leaf(F.col("doc_id"), F.col("text")).alias("leaf"),
        merkle.leaf(F.col("doc_id"), F.lower("text")).alias("received"),
    )
    proven = merkle.prove(leaves).withColumn("right", merkle.fold("received", "proof") == F.col("root")).collect()
    assert {r["doc_id"]: r["right"] for r in proven} == {1: False, 2: True, 3: True, 4: True}
    assert {r["doc_id"]: r["leaf"] for r in proven} == {
        1: digest("1:13:One"), 2: digest("1:2-"), 3: digest("1:30:"), 4: digest("1:44:four")
    }


def test_a_single_leaf_and_none(spark):
    leaves = spark.createDataFrame([(1, None, digest("x"))], "doc_id long, source string, leaf string")
    row = merkle.prove(leaves).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []
    assert merkle.prove(leaves.where("false")).count() == 0
