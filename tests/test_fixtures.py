"""Hand-worked cases for the numeric, word and clustering operators."""

import math
import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.operators import clustering, coreset, kernels, numeric, sampling, text, vectors
from quarry.sources.numbers import read_numbers

NUMBERS = [1.0, 2.0, 3.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 10.0, 10.0]


def _values(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "value double")


def test_numbers_profile(spark):
    df = _values(spark, NUMBERS)
    assert numeric.sum_of_squares(df, "value").first().asDict() == {"n": 13, "sum_sq": 594.0}
    assert numeric.column_max(df, "value").first()[0] == 10.0
    probs = {round(r["normalized"], 9): r["probability"] for r in numeric.value_probabilities(df, "value").collect()}
    assert len(probs) == 10
    assert probs[0.3] == pytest.approx(2 / 13) and probs[1.0] == pytest.approx(3 / 13)
    assert probs[0.1] == pytest.approx(1 / 13)
    assert sum(probs.values()) == pytest.approx(1.0)


def test_numbers_edges(spark):
    neg = numeric.normalize_by_max(_values(spark, [-4.0, -2.0]), "value").orderBy("value").collect()
    assert [r["normalized"] for r in neg] == [2.0, 1.0]
    zero = numeric.normalize_by_max(_values(spark, [-1.0, 0.0]), "value").collect()
    assert [r["normalized"] for r in zero] == [None, None]
    assert numeric.column_max(_values(spark, []), "value").first()[0] is None
    assert math.isnan(numeric.column_max(_values(spark, [1.0, float("nan"), 3.0]), "value").first()[0])
    counts = numeric.value_counts(_values(spark, [0.0, -0.0]), "value").collect()
    assert len(counts) == 1 and counts[0]["n"] == 2
    assert numeric.value_probabilities(_values(spark, [0.0, 0.0]), "value").count() == 0


def test_read_numbers_text(spark):
    folder = tempfile.mkdtemp(prefix="quarry-numbers-")
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("1 2\t3\n\n  4.5e1   -0.5\r\n")
    assert sorted(r[0] for r in read_numbers(spark, folder).collect()) == [-0.5, 1.0, 2.0, 3.0, 45.0]
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("1,5\n")
    with pytest.raises(Exception):
        read_numbers(spark, folder).collect()


DOCS = [(0, "a b a"), (1, "b  c "), (2, ""), (3, "   "), (4, "A a,")]


def test_tokenizer_cases(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    toks = text.tokenize(docs, "doc_id", "text").orderBy("doc_id", "pos").collect()
    by_doc = {}
    for r in toks:
        by_doc.setdefault(r["doc_id"], []).append(r["word"])
    assert by_doc == {0: ["a", "b", "a"], 1: ["b", "", "c"], 2: [""], 4: ["A", "a,"]}
    expected = {"a": 2, "b": 2, "": 2, "c": 1, "A": 1, "a,": 1}
    for counts in (text.word_count(docs, "text"),
                   text.word_count_salted(docs, "doc_id", "text", 1),
                   text.word_count_salted(docs, "doc_id", "text", 3),
                   text.word_count_partitioned(docs, "doc_id", "text", 8)):
        assert {r["word"]: r["n"] for r in counts.collect()} == expected
    summary = text.avg_distinct_word_length(docs, "text").first()
    assert summary["n_words"] == 6 and summary["avg_length"] == pytest.approx(1.0)


def test_tokenizer_more_cases(spark):
    docs = spark.createDataFrame([(0, " a"), (1, "x\ty z\nw"), (2, "a\U0001F600")], "doc_id long, text string")
    toks = {r["doc_id"]: r["w"] for r in text.tokenize(docs, "doc_id", "text").groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("w")).collect()}
    assert [t["word"] for t in toks[0]] == ["", "a"]
    assert [t["word"] for t in toks[1]] == ["x\ty", "z\nw"]
    vocab = {r["word"]: r["length"] for r in text.vocabulary(docs, "text").collect()}
    assert vocab["a\U0001F600"] == 3


# -------------------------------------------------------------- points

def _points(spark, coords, weights=None, extra=None):
    rows = [(i, 1, [float(c) for c in v], (weights[i] if weights else 1)) for i, v in enumerate(coords)]
    return spark.createDataFrame(rows, "point_id long, set_id int, vec array<double>, weight long")


def _centers(spark, coords):
    return spark.createDataFrame([(1, i, [float(c) for c in v]) for i, v in enumerate(coords)],
                                 "set_id int, center_id int, center array<double>")


F3 = [(0, 0), (2, 0), (10, 0), (12, 0)]


def _lloyd_centers(spark, pts, centers, iters, carry=False, weight="weight"):
    res = clustering.lloyd(pts, centers, iters, ["set_id"], weight, carry_previous=carry, checkpoint=False)
    stats = clustering.final_stats(pts, res.centers, ["set_id"], weight).orderBy("center_id").collect()
    return [tuple(r["center"]) for r in stats], stats[0]["objective"], [r["n"] for r in stats]


def test_lloyd_cases(spark):
    pts, c0 = _points(spark, F3), _centers(spark, [(0, 0), (10, 0)])
    assert _lloyd_centers(spark, pts, c0, 0) == ([(0.0, 0.0), (10.0, 0.0)], 1.0, [2, 2])
    assert _lloyd_centers(spark, pts, c0, 1)[:2] == ([(1.0, 0.0), (11.0, 0.0)], 1.0)
    assert _lloyd_centers(spark, pts, c0, 1, carry=True)[:2] == ([(1.0, 0.0), (11.0, 0.0)], 1.0)
    assert _lloyd_centers(spark, pts, c0, 2)[:2] == ([(1.0, 0.0), (11.0, 0.0)], 1.0)
    assert _lloyd_centers(spark, pts, c0, 2, carry=True)[:2] == ([(1.5, 0.0), (16.5, 0.0)], 3.25)
    weighted = _points(spark, F3, weights=[3, 1, 1, 1])
    assert _lloyd_centers(spark, weighted, c0, 1)[0] == [(0.5, 0.0), (11.0, 0.0)]


def test_ties_empty_centers_and_rising_objective(spark):
    c0 = _centers(spark, [(0, 0), (10, 0)])
    a = vectors.assign_nearest(_points(spark, [(5, 0)]), c0).first()
    assert a["center_id"] == 0
    three = _centers(spark, [(0, 0), (10, 0), (100, 0)])
    res = clustering.update_centroids(_points(spark, F3), three).orderBy("center_id").collect()
    assert res[2]["weight"] == 0 and res[2]["center"] == [100.0, 0.0]
    line = _points(spark, [(0,), (0,), (0,), (100,)])
    before = clustering.final_stats(line, _centers(spark, [(0,)])).first()["objective"]
    centers, after, _ = _lloyd_centers(spark, line, _centers(spark, [(0,)]), 1)
    assert centers == [(25.0,)] and before == 25.0 and after == 37.5


def test_seeding_stops_when_no_mass_left(spark):
    pts = _points(spark, [(1, 1), (1, 1), (1, 1)])
    seeds = sampling.seed_centers(pts, 2, ["set_id"], "weight", seed=7, checkpoint=False)
    assert seeds.count() == 1


def test_race_follows_weight_times_distance(spark):
    """Candidates at distances 1, 3, 3 with weights 1, 1, 2 are drawn 10%, 30%, 60% of the time."""
    trials = 4000
    rows = [(t * 10 + j, t, [x], w) for t in range(trials) for j, (x, w) in enumerate([(1.0, 1), (3.0, 1), (-3.0, 2)])]
    pts = spark.createDataFrame(rows, "point_id long, trial int, vec array<double>, weight long")
    centers = spark.createDataFrame([(t, 0, [0.0]) for t in range(trials)], "trial int, center_id int, center array<double>")
    won = sampling.pick_rows(pts, centers, ["trial"], "point_id", "vec", "weight", 42, "test", 1)
    share = [sum(1 for r in won if r["point_id"] % 10 == j) / trials for j in range(3)]
    for got, want in zip(share, [0.1, 0.3, 0.6]):
        assert abs(got - want) < 4 * math.sqrt(want * (1 - want) / trials)


def test_parameter_checks(spark):
    pts = _points(spark, F3)
    with pytest.raises(ValueError):
        coreset.coreset_kmedian(pts, 0, 4, 1)
    with pytest.raises(ValueError):
        coreset.coreset_kmedian(pts, 1, 0, 1)
    with pytest.raises(ValueError):
        coreset.coreset_kmedian(pts, 1, 4, -1)


@pytest.mark.parametrize("n_parts", [2, 16])
def test_coreset_single_center_is_the_mean(spark, n_parts):
    pts = _points(spark, F3)
    res = coreset.coreset_kmedian(pts, 1, n_parts, 1, seed=3)
    row = res.centers.first()
    assert row["center"] == pytest.approx([6.0, 0.0]) and row["objective"] == pytest.approx(5.0)
    assert row["n_served"] == 4
    assert sum(r["weight"] for r in res.coreset.collect()) == 4


def test_sweep_agrees_with_single_runs(spark, sf001):
    from quarry.plans import points as plans

    pts = plans.points(spark, sf001).select("point_id", "set_id", "vec").filter(F.col("set_id") <= 2)
    sweep = coreset.coreset_kmedian_sweep(pts, [1, 3], 16, 3, 42).collect()
    for k in (1, 3):
        single = coreset.coreset_kmedian(pts, k, 16, 3, 42).centers.collect()
        got = {(r["set_id"], r["center_id"]): r for r in sweep if r["k"] == k}
        assert len(got) == len(single)
        for r in single:
            assert got[(r["set_id"], r["center_id"])]["center"] == pytest.approx(r["center"], abs=1e-9)
            assert got[(r["set_id"], r["center_id"])]["objective"] == pytest.approx(r["objective"])
    means = {r["set_id"]: r["m"] for r in pts.groupBy("set_id").agg(
        F.array(*[F.avg(F.col("vec")[i]) for i in range(2)]).alias("m")).collect()}
    for r in sweep:
        if r["k"] == 1:
            assert r["center"][:2] == pytest.approx(means[r["set_id"]], abs=1e-9)


def test_draws_send_one_candidate_per_task_and_group(spark):
    """Many small Arrow batches in a task still give one candidate per group."""
    pts = spark.range(0, 4000, 1, 4).select(
        F.col("id").alias("point_id"), F.lit(1).alias("set_id"), F.array(F.col("id").cast("double")).alias("vec"), F.lit(0.5).alias("_u"))
    schema = pa.schema([("set_id", pa.int32()), ("point_id", pa.int64()), ("_key", pa.float64()), ("vec", pa.list_(pa.float64()))])
    body = kernels.race_batches(None, ["set_id"], "point_id", "vec", None, "_u", None, 0, schema)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = pts.mapInArrow(body, "set_id int, point_id long, _key double, vec array<double>").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    # All keys are equal, so each task sends its smallest id.
    assert sorted(r["point_id"] for r in found) == [0, 1000, 2000, 3000]


def test_sweep_has_at_most_k_centers_for_every_k(spark):
    pts = _points(spark, [(float(i * i), float(i % 7)) for i in range(60)]).withColumn("set_id", F.lit(1))
    sweep = coreset.coreset_kmedian_sweep(pts, [1, 3, 5], 4, 2).groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in sweep} == {1: 1, 3: 3, 5: 5}


def test_first_center_is_uniform_whatever_the_weights(spark):
    """Weights 1, 1, 10: the first center is still each point one time in three."""
    trials = 3000
    rows = [(t * 10 + j, t, [float(j)], w) for t in range(trials) for j, w in enumerate([1, 1, 10])]
    pts = spark.createDataFrame(rows, "point_id long, trial int, vec array<double>, weight long")
    won = sampling.pick_rows(pts, None, ["trial"], "point_id", "vec", None, 42, "seed", 0)
    assert len(won) == trials
    for j in range(3):
        share = sum(1 for r in won if r["point_id"] % 10 == j) / trials
        assert abs(share - 1 / 3) < 4 * math.sqrt((1 / 3) * (2 / 3) / trials)


def test_unequal_lengths_are_an_error(spark):
    pts = _points(spark, [(0, 0), (1, 2, 3)])
    with pytest.raises(Exception, match="coordinates"):
        vectors.assign_nearest(pts, _centers(spark, [(0, 0)])).collect()
