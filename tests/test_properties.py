"""Properties of the approximate and randomised jobs, checked against exact answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.random import keyed_uniform
from quarry.operators import clustering, coreset, sampling, text
from quarry.plans import numbers, points, words
from quarry.sources import corpus_documents_by_id


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_approx_distinct_words(spark, root):
    est = words.approx_distinct_words(spark, root).first()["n_words_est"]
    exact = words.vocabulary(spark, root).count()
    assert abs(est - exact) <= 0.05 * exact


def test_rolling_vocabulary_reads_new_days_only(spark, tmp_path):
    """Invented lines of three days; the third arrives after the first run."""
    lines = lambda rows: spark.createDataFrame([(i, text, f"2026-01-0{day} 12:00:00") for i, (day, text) in enumerate(rows)],
                                               "line_id long, text string, loaded_at string").withColumn("loaded_at", F.to_timestamp("loaded_at"))
    first = [(1, "a b c"), (1, "a a"), (3, "c d")]
    run = lambda: {r["day"].day: tuple(r)[1:] for r in words.keep_vocabulary(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    lines(first).write.parquet(f"{tmp_path}/corpus_lines.parquet")
    assert run() == {1: (3, 3, 3), 3: (2, 4, 4)}
    lines([(1, "late words are not read"), (9, "c e")]).write.mode("overwrite").parquet(f"{tmp_path}/corpus_lines.parquet")
    assert run() == {1: (3, 3, 3), 3: (2, 4, 4), 9: (2, 3, 5)}


def test_approx_heavy_words(spark, root):
    exact = {r["word"]: r["n"] for r in words.corpus_word_counts(spark, root).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["n_est"] for r in words.approx_heavy_words(spark, root).collect()}
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in got
    for w, n in got.items():
        assert exact[w] >= 0.0005 * total
        assert abs(n - exact[w]) <= 0.0005 * total


def test_approx_distinct_values(spark, root):
    est = {r["series"]: r["n_distinct_est"] for r in numbers.approx_distinct_values(spark, root).collect()}
    exact = {r["series"]: r["n_distinct"] for r in numbers.series_profile(spark, root).collect()}
    for s, n in exact.items():
        assert abs(est[s] - n) <= max(0.05 * n, 0)


def test_approx_quantiles_rank(spark, root):
    vals = (numbers._readings(spark, root).filter(F.col("value").isNotNull() & ~F.isnan("value")
                                                  & (F.abs("value") != float("inf")))
            .groupBy("series").agg(F.sort_array(F.collect_list("value")).alias("v")).collect())
    by = {r["series"]: np.array(r["v"]) for r in vals}
    for r in numbers.approx_series_quantiles(spark, root).collect():
        v = by[r["series"]]
        n = len(v)
        assert r["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = np.searchsorted(v, r[col], "left") + 1
            hi = np.searchsorted(v, r[col], "right")
            # Below about 100 values the window of +-1% may hold no whole rank;
            # then the nearest rank is the best any answer can do.
            slack = max(0.01 * n, 0.5) + 1e-9
            assert lo <= q * n + slack and hi >= q * n - slack


def test_sampled_objective_close(spark, root):
    exact = {r["set_id"]: r["objective"] for r in points.kmedian_objective(spark, root).collect()}
    for r in points.sampled_kmedian_objective(spark, root).collect():
        assert abs(r["objective_est"] - exact[r["set_id"]]) <= 0.1 * exact[r["set_id"]]


def test_parts_balanced_and_repeatable(spark, root):
    a = points.assign_parts(spark, root)
    per = a.groupBy("set_id", "part").count().collect()
    sizes = {}
    for r in per:
        sizes.setdefault(r["set_id"], []).append(r["count"])
    for s, counts in sizes.items():
        n = sum(counts)
        sd = np.sqrt(n / 16 * 15 / 16)
        assert all(abs(c - n / 16) <= 5 * sd for c in counts)
    b = sampling.assign_parts(a.select("point_id", "set_id").repartition(7), "point_id", 16, 42)
    assert sorted(a.collect()) == sorted(b.select("point_id", "set_id", "part").collect())


def test_coreset_weights_sum_to_points(spark, sf001):
    cs = points.build_coreset(spark, sf001)
    w = {r["set_id"]: r["w"] for r in cs.groupBy("set_id").agg(F.sum("weight").alias("w")).collect()}
    n = {r["set_id"]: r["n"] for r in points.points(spark, sf001).groupBy("set_id").agg(F.count("*").alias("n")).collect()}
    assert w == n
    assert cs.groupBy("set_id", "part").count().agg(F.max("count")).first()[0] <= 8


def test_seeds_distinct_and_independent_of_partitioning(spark, sf001):
    pts = points.points(spark, sf001).select("point_id", "set_id", "vec", "weight")
    a = sampling.seed_centers(pts, 8, seed=5).collect()
    b = sampling.seed_centers(pts.repartition(3, "vec"), 8, seed=5).collect()
    assert sorted(a) == sorted(b)
    for s in {r["set_id"] for r in a}:
        vecs = [tuple(r["center"]) for r in a if r["set_id"] == s]
        assert len(vecs) == len(set(vecs))


def _brute_force(xs, ws, ids, us_by_step, k, iters):
    """Brute-force seeding and Lloyd in NumPy, using the same keyed uniforms."""
    chosen = [int(np.argmin(us_by_step[0]))]
    for i in range(1, k):
        c = xs[chosen]
        d = np.sqrt(((xs[:, None, :] - c[None]) ** 2).sum(-1)).min(1)
        mass = ws * d
        if not (mass > 0).any():
            break
        score = np.where(mass > 0, -np.log(us_by_step[i]) / np.where(mass > 0, mass, 1), np.inf)
        chosen.append(int(np.argmin(score)))
    centers = xs[chosen].copy()
    for _ in range(iters):
        d = np.sqrt(((xs[:, None, :] - centers[None]) ** 2).sum(-1))
        lab = d.argmin(1)
        for j in range(len(centers)):
            m = lab == j
            if ws[m].sum() > 0:
                centers[j] = (ws[m, None] * xs[m]).sum(0) / ws[m].sum()
    return centers


def test_weighted_clustering_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    n = 300
    xs = np.concatenate([rng.normal(c, 0.5, size=(n // 3, 3)) for c in (0, 4, 9)])
    ws = rng.integers(0, 4, size=len(xs)).astype(float)
    rows = [(i, 1, xs[i].tolist(), int(ws[i])) for i in range(len(xs))]
    pts = spark.createDataFrame(rows, "point_id long, set_id int, vec array<double>, weight long")
    us = [np.array([r["u"] for r in pts.select(keyed_uniform(11, "seed", i, "point_id").alias("u"))
                    .orderBy("point_id").collect() if True]) for i in range(5)]
    ref = _brute_force(xs, ws, np.arange(len(xs)), us, 5, 3)
    got = clustering.weighted_clustering(pts, 5, 3, seed=11, checkpoint=False).orderBy("center_id").collect()
    assert np.allclose(np.array([r["center"] for r in got]), ref, atol=1e-9)


def test_clustering_rejects_negative_weights_and_no_points(spark):
    schema = "point_id long, set_id int, vec array<double>, weight long"
    pts = spark.createDataFrame([(1, 1, [0.0], 1), (2, 1, [1.0], -1)], schema)
    with pytest.raises(Exception, match="weights must not be negative"):
        clustering.weighted_clustering(pts, 2, 1)
    with pytest.raises(ValueError, match="no points"):
        coreset.coreset_kmedian(pts.where("false"), 2, 2, 1)


def test_next_center_has_mass(spark, sf001):
    """A drawn point has positive weight and is not at a given center."""
    drawn = points.sample_next_center(spark, sf001).collect()
    assert drawn
    pts = {r["point_id"]: r for r in points.points(spark, sf001).select("point_id", "weight").collect()}
    centers = {}
    for r in points.given_centers(spark, sf001).collect():
        centers.setdefault(r["set_id"], []).append(np.array(r["center"]))
    for r in drawn:
        assert pts[r["point_id"]]["weight"] > 0
        assert min(np.linalg.norm(np.array(r["vec"]) - c) for c in centers[r["set_id"]]) > 0


def test_groups_of_many_pieces_keep_their_weight(spark):
    """A tree of several levels against a single piece, over two uneven groups."""
    rng = np.random.default_rng(3)
    rows = [(g, i, (rng.normal(size=2) * 0.3 + 9 * (i % 3)).tolist(), 1 + i % 4) for g, n in ((1, 4000), (2, 30)) for i in range(n)]
    df = spark.createDataFrame(rows, "set_id int, row_id long, vec array<double>, weight long")
    for piece_rows in (300, 1 << 16):
        got = coreset.cluster_groups(df, ["set_id"], [8], 3, 7, piece_rows=piece_rows).collect()
        for g in (1, 2):
            own = [r for r in got if r["set_id"] == g]
            assert sum(r["weight"] for r in own) == sum(r[3] for r in rows if r[0] == g)
            assert len(own) <= 8
            xs = np.array([r[2] for r in rows if r[0] == g])
            dist = np.sqrt(((xs[:, None] - np.array([r["vec"] for r in own])[None]) ** 2).sum(-1)).min(1)
            assert dist.mean() < 0.6
    with pytest.raises(ValueError, match="piece_rows"):
        coreset.cluster_groups(df, ["set_id"], [8], 3, 7, piece_rows=200)


def test_words_of_a_document_are_counted_without_a_table_of_pairs(spark):
    rows = [(1, "b a b  b"), (1, "a"), (2, ""), (3, None), (None, "a a"), (4, "   ")]
    counts = text.doc_term_counts(spark.createDataFrame(rows, "id long, text string"), "id", "text")
    want = {(1, "b", 3), (1, "a", 2), (1, "", 1), (2, "", 1), (None, "a", 2)}
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(want, key=str)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "word" in line.partition("keys=[")[2].partition("]")[0]]


def test_document_frequency_groups_by_word_only(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, "a"), (3, None)], "id long, text string")
    found = text.word_document_frequency(docs, "id", "text")
    assert sorted(map(tuple, found.collect())) == [("a", 2, 3), ("b", 1, 1)]
    keys = [line.partition("keys=[")[2].partition("]")[0] for line in found._jdf.queryExecution().executedPlan().toString().splitlines()]
    assert not [key for key in keys if "word" in key and "id#" in key]


def test_copies_of_lines_are_removed_part_by_part(spark):
    """No task holds the texts it reads, and one shuffle of the texts serves both copies and documents."""
    rows = [(1, "a b a"), (1, "a b a"), (2, "a"), (3, None), (3, None)]
    docs = corpus_documents_by_id(spark.createDataFrame(rows, "line_id long, text string"))
    assert sorted(map(tuple, docs.collect()), key=str) == [(1, "a b a"), (2, "a"), (3, None)]
    found = text.word_document_frequency(docs, "line_id", "text")
    assert sorted(map(tuple, found.collect())) == [("a", 2, 3), ("b", 1, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    plan = plan.partition("Initial Plan")[2] or plan
    assert plan.count("Exchange") == 2
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
