"""Clustering by distance, exact ranks and nearest rows against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import coreset, joins, ranking, robust

SCHEMA = "point_id long, set_id int, vec array<double>"


@pytest.fixture(scope="module")
def sets():
    """Made-up points: three tight groups with a few far outliers, a small set and one of equal points."""
    rng = np.random.default_rng(5)
    near = np.concatenate([rng.normal(c, 0.3, size=(300, 3)) for c in (0, 8, 20)])
    far = rng.normal(0, 1, size=(9, 3)) * 50 + 900
    return {1: np.concatenate([near, far]), 2: rng.normal(size=(40, 3)), 3: np.ones((5, 3))}


@pytest.fixture(scope="module")
def points(spark, sets):
    rows = [(1000 * s + i, s, v.tolist()) for s, x in sets.items() for i, v in enumerate(x)]
    return spark.createDataFrame(rows, SCHEMA).checkpoint()


def distances(x, centers):
    return np.sqrt(((x[:, None] - np.array(centers)[None]) ** 2).sum(-1)).min(1)


def test_planted_outliers_are_left_out(points, sets):
    centers, out = robust.clustering_with_outliers(points, 3, 0.01, n_parts=4)
    found = out.collect()
    assert {r["point_id"] for r in found} == {1900 + i for i in range(9)}
    rows = centers.collect()
    for s, x in sets.items():
        own = [r for r in rows if r["set_id"] == s]
        dist = np.sort(distances(x, [r["center"] for r in own]))
        left = len(x) // 100
        assert sum(r["n_served"] for r in own) == len(x) - left and own[0]["n_outliers"] == left
        assert own[0]["objective"] == pytest.approx(dist[: len(x) - left].mean(), abs=1e-9)
        assert own[0]["cutoff"] == (pytest.approx(dist[len(x) - left]) if left else None)
    assert next(r["objective"] for r in rows if r["set_id"] == 1) < 0.6


def test_medians_never_raise_the_objective(spark, points, sets):
    start = [(s, i, x[i].tolist()) for s, x in sets.items() for i in range(2)]
    centers = spark.createDataFrame(start, "set_id int, center_id int, center array<double>")
    rows = robust.refine_to_medians(points, centers).collect()
    for s, x in sets.items():
        own = sorted((r for r in rows if r["set_id"] == s), key=lambda r: r["center_id"])
        assert own[0]["start_objective"] == pytest.approx(distances(x, x[:2]).mean(), abs=1e-9)
        assert own[0]["objective"] == pytest.approx(distances(x, [r["center"] for r in own]).mean(), abs=1e-9)
        assert own[0]["objective"] <= own[0]["start_objective"] and sum(r["n_served"] for r in own) == len(x)


def test_median_of_a_point_held_by_most(spark):
    """Three of five points coincide, which makes their place the median; the center starts on another point."""
    rows = [(i, 1, v) for i, v in enumerate([[0.0, 0.0]] * 3 + [[4.0, 0.0], [0.0, 3.0]])]
    start = spark.createDataFrame([(1, 0, [4.0, 0.0])], "set_id int, center_id int, center array<double>")
    row = robust.refine_to_medians(spark.createDataFrame(rows, SCHEMA), start).first()
    assert row["objective"] == pytest.approx(7 / 5, rel=1e-3)


def test_importance_sample_is_unbiased(spark, points, sets):
    """Estimates for a center far from all seeds average out over seeds; small sets stay whole."""
    errors = []
    for seed in range(6):
        rows = robust.importance_coreset(points, 100, k=3, n_parts=2, seed=seed).collect()
        x, own = sets[1], [r for r in rows if r["set_id"] == 1]
        assert len(own) == 100 and min(r["weight"] for r in own) >= 1
        dist = distances(np.array([r["vec"] for r in own]), [[5.0, 5.0, 5.0]])
        errors.append((dist @ [r["weight"] for r in own]) / len(x) / distances(x, [[5.0, 5.0, 5.0]]).mean() - 1)
        assert sorted(r["weight"] for r in rows if r["set_id"] != 1) == [1.0] * 45
    assert abs(np.mean(errors)) < 0.05 and max(map(abs, errors)) < 0.2


def test_largest_rows_with_ties(spark):
    rows = [(g, i, float(i % 10)) for g, n in ((1, 400), (2, 9), (3, 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "g int, id long, score double").repartition(5)
    best = ranking.largest(df, ["g"], "score", "id", F.floor(F.col("n") / 3)).collect()
    for g in (1, 2, 3):
        own = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want = [r[1] for r in own[: len(own) // 3]]
        assert [r["id"] for r in sorted((r for r in best if r["g"] == g), key=lambda r: r["place"])] == want


def test_medians_of_even_and_odd_groups(spark):
    values = {1: [3.0, 1.0, 2.0, 10.0], 2: [5.0], 3: [1.0, 1.0, 7.0]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g int, v double")
    assert {r["g"]: r["m"] for r in ranking.medians(df, ["g"], "v", "m").collect()} == {1: 2.5, 2: 5.0, 3: 1.0}


def test_counted_join_finds_frequent_and_rare_keys(spark):
    rows = spark.createDataFrame([(i % 7 if i < 30_000 else i, i) for i in range(30_100)], "u long, v long")
    facts = rows.groupBy("u").agg(F.max("v").alias("m"), F.count("*").alias("n"))
    joined = joins.join_counted(rows, facts, "u", 30_100)
    assert joined.count() == 30_100
    assert {tuple(r) for r in joined.select("u", "m").distinct().collect()} == {tuple(r) for r in facts.select("u", "m").collect()}


def test_importance_sample_where_a_center_serves_no_point(spark):
    """The means of these points leave one of the four centers without any."""
    places = [(9, 10), (6, 2), (2, 10), (8, 11), (8, 3), (4, 9), (3, 7), (1, 11), (8, 10), (10, 1), (11, 3), (6, 3)]
    pts = spark.createDataFrame([(220_000 + i, 220, [float(v) for v in place]) for i, place in enumerate(places)], SCHEMA)
    assert coreset.coreset_kmedian(pts, 4, 3, 3).centers.where("n_served = 0").count() == 1
    # As where there are too many points to broadcast.
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = robust.importance_coreset(pts, 5, k=4, n_parts=3, iters=3).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert len(rows) == 5 and min(r["weight"] for r in rows) >= 1
